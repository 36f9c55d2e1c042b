"""Command-line interface: one command per batch job, `query` for queries and `watch` for streaming jobs."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from tallymap.audits.revisions import diff_buckets
from tallymap.catalog import get_all_queries
from tallymap.errors import InputError
from tallymap.jobs import build, refresh
from tallymap.jobs.backfill import Backfill
from tallymap.maps.publish import (
    publish_features,
    publish_layer,
    read_turnout_export,
    resolve_election_date,
)
from tallymap.plans.dataset import OUTPUT_SETTING, Dataset
from tallymap.plans.elections import Election
from tallymap.schemas import ANY_STATS_FILE
from tallymap.session import create_session, default_settings
from tallymap.sources.store import Store
from tallymap.streaming.commands import STREAM_JOBS

log = logging.getLogger(__name__)

_ARGUMENT_HELP = {
    "history": "tab-delimited voting history",
    "roster": "tab-delimited voter roster",
    "stats": "folder of voter_stats_YYYYMMDD.txt files",
    "stats-file": "the election's statistics file",
    "deliveries": "folder with one subfolder of raw files per delivery",
    "tables": "folder of Parquet source tables",
    "history-landing": "folder in which Parquet files of voting records land",
    "changes-landing": "folder in which Parquet files of roster changes land",
    "turnout-csv": "turnout export, or any CSV file with its columns",
    "features": "GeoJSON feature collection of the counties",
    "election": "election day, as MM/DD/YYYY or YYYY-MM-DD",
    "csv": "the one CSV file to write or replace",
    "qa-folder": "folder that receives the QA summary",
    "earlier-build": "output folder of the earlier build",
    "later-build": "output folder of the later build",
    "earlier-tables": "folder of source tables with the earlier roster",
    "later-tables": "folder of source tables with the later roster",
    "output": "folder that receives the tables, exports and reports",
}


def _build_all(store: Store, args: Namespace) -> None:
    """Build turnout for every election that has a statistics file."""
    build.build_all_elections(
        store, build.InputFiles(args.history, args.roster, args.stats), args.pattern
    )


def _publish(store: Store, args: Namespace) -> None:
    """Build turnout and write it as one CSV file at a fixed path."""
    inputs = build.InputFiles(args.history, args.roster, args.stats)
    build.publish_elections(store, inputs, args.pattern, args.csv, args.qa_folder)


def _compare_builds(store: Store, args: Namespace) -> None:
    """Export the buckets that differ between two stored builds."""
    builds = (
        build.get_turnout_table(Store(store.spark, root)).read()
        for root in (args.earlier_build, args.later_build)
    )
    store.export_file("revisions", diff_buckets(*builds))


def _diff_roster(store: Store, args: Namespace) -> None:
    """Store the inserts, updates and deletes between two roster snapshots."""
    old_roster, new_roster = (
        Dataset(store.spark, data_dir).roster
        for data_dir in (args.earlier_tables, args.later_tables)
    )
    refresh.derive_changes(store, old_roster, new_roster)


def _build_one(store: Store, args: Namespace) -> None:
    """Build turnout for one election, with diagnostics and exception lists."""
    inputs = build.InputFiles(args.history, args.roster, args.stats_file)
    build.build_one_election(store, inputs, Election.parse(args.election))


def _build_deliveries(store: Store, args: Namespace) -> None:
    """Load and merge raw deliveries, then build turnout from them."""
    build.build_from_deliveries(store, args.deliveries)


def _rebuild(store: Store, args: Namespace) -> None:
    """Refresh one election in the stored turnout table."""
    refresh.rebuild_election(
        store, Dataset(store.spark, args.tables), Election.parse(args.election)
    )


def _backfill(store: Store, args: Namespace) -> None:
    """Build all elections that earlier runs have not finished."""
    Backfill(store, Dataset(store.spark, args.tables)).run(args.max_elections)


def _build_map(store: Store, args: Namespace) -> None:
    """Store the county features and one election's choropleth layer for every filter combination."""
    requested_date = Election.parse(args.election).date if args.election else None
    election_date = resolve_election_date(
        read_turnout_export(store.spark, args.turnout_csv), requested_date
    )
    publish_layer(
        store, args.turnout_csv, publish_features(store, args.features), election_date
    )


def _run_query(store: Store, args: Namespace) -> None:
    """Run a query on a folder of source tables and export its result."""
    with default_settings(store.spark, {OUTPUT_SETTING: store.root}):
        result = get_all_queries()[args.name](
            store.spark, args.tables, **_get_options(args)
        )
    store.export(f"{args.name}/result", result)


def _run_stream(store: Store, args: Namespace) -> None:
    """Run a streaming job on the files in its landing folders."""
    job = STREAM_JOBS[args.name](store, **_get_options(args))
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()


def _get_options(args: Namespace) -> dict[str, object]:
    return {option: getattr(args, option) for option in args.options}


def _add_required_args(parser: ArgumentParser, *names: str) -> ArgumentParser:
    for name in (*names, "output"):
        parser.add_argument(f"--{name}", required=True, help=_ARGUMENT_HELP[name])
    return parser


def _add_query_subcommands(parser: ArgumentParser) -> None:
    """Add one subcommand per query, exposing its keyword parameters as options."""
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in get_all_queries().items():
        command = _add_required_args(
            subparsers.add_parser(name, help=query.__doc__, description=query.__doc__),
            "tables",
        )
        options = list(inspect.signature(query).parameters.values())[2:]
        for option in options:
            arg_type = str if option.default is None else type(option.default)
            flag = f"--{option.name.replace('_', '-')}"
            command.add_argument(
                flag, type=arg_type, default=option.default, help="default: %(default)s"
            )
        command.set_defaults(
            run=_run_query, options=[option.name for option in options]
        )


def _add_stream_subcommands(parser: ArgumentParser) -> None:
    """Add one subcommand per streaming job, exposing its input folders as options."""
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, job_factory in STREAM_JOBS.items():
        folder_params = list(inspect.signature(job_factory).parameters)[1:]
        command = subparsers.add_parser(
            name, help=job_factory.__doc__, description=job_factory.__doc__
        )
        _add_required_args(
            command, *(param.replace("_", "-") for param in folder_params)
        )
        command.add_argument(
            "--every",
            help="keep running at this interval, such as '1 minute'; default: run once",
        )
        command.set_defaults(run=_run_stream, options=folder_params)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallymap", description="Build, audit and map election turnout with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    jobs = {
        "build-all": (_build_all, "history", "roster", "stats"),
        "build-one": (_build_one, "election", "history", "roster", "stats-file"),
        "build-deliveries": (_build_deliveries, "deliveries"),
        "publish": (_publish, "history", "roster", "stats", "csv", "qa-folder"),
        "compare": (_compare_builds, "earlier-build", "later-build"),
        "diff-roster": (_diff_roster, "earlier-tables", "later-tables"),
        "rebuild": (_rebuild, "election", "tables"),
        "backfill": (_backfill, "tables"),
        "map": (_build_map, "turnout-csv", "features"),
    }
    for name, (handler, *required_args) in jobs.items():
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        _add_required_args(command, *required_args).set_defaults(run=handler)
    for name in ("build-all", "publish"):
        subparsers.choices[name].add_argument(
            "--pattern",
            default=ANY_STATS_FILE,
            help="which statistics files to build; default: %(default)s",
        )
    subparsers.choices["backfill"].add_argument(
        "--max-elections", type=int, help="leave the rest to a later run"
    )
    subparsers.choices["map"].add_argument(
        "--election", help=f"{_ARGUMENT_HELP['election']}; default: the newest"
    )
    _add_query_subcommands(subparsers.add_parser("query", help=_run_query.__doc__))
    _add_stream_subcommands(subparsers.add_parser("watch", help=_run_stream.__doc__))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if the input is invalid or missing."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallymap").setLevel(logging.INFO)
    try:
        args.run(Store(create_session(), args.output.rstrip("/")), args)
    except InputError as exc:
        log.error("%s", exc)
        return 1
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        log.error("There is nothing at %s.", exc.getMessageParameters()["path"])
        return 1
    return 0
