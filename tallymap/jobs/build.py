"""Turnout build jobs that read tab-delimited files and write a table, a CSV export and QA reports."""

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.audits.coverage import coverage
from tallymap.audits.history import (
    count_rows_by_label,
    get_last_sorted_labels,
    count_rows_matching_label,
)
from tallymap.audits.matching import (
    filter_county_conflicts,
    extract_match_exceptions,
    match_pairs,
    summarize_matches,
    build_match_counts,
    aggregate_match_counts,
    filter_unmatched_voters,
)
from tallymap.errors import InputError
from tallymap.jobs import ingest
from tallymap.operators.skew import detect_hot_keys
from tallymap.plans.buckets import (
    merge_bucket_counts,
    turnout_from_counts,
    registration_counts,
)
from tallymap.plans.elections import (
    Calendar,
    Election,
    discover_calendar,
    require_stats_files,
)
from tallymap.plans.voters import distinct_voters, roster_profiles
from tallymap.schemas import (
    ANY_STATS_FILE,
    BALLOT_FIELDS,
    BUCKET_KEY,
    HISTORY_FIELDS,
    REGISTRATION_FIELDS,
    ROSTER_FIELDS,
    STATS_FIELDS,
)
from tallymap.session import literal_table, materialize, run_concurrently
from tallymap.sources import files
from tallymap.sources.census import LineStats, collect_line_stats
from tallymap.sources.delimited import (
    parse_strictly,
    parse_tolerantly,
    read_lines,
    refusing_malformed,
)
from tallymap.sources.store import CURRENT_CSV, Store, StoredTable
from tallymap.sources.tables import clean_county_stats, clean_fields, clean_value

log = logging.getLogger(__name__)

QA_FILE = "qa_summary_ALL.csv"


@dataclass(frozen=True)
class InputFiles:
    """Input paths for a build. `stats` is the statistics directory, or one file for a single-election build."""

    history: str
    roster: str
    stats: str


@dataclass(frozen=True)
class PersonFiles:
    """Parsed history and roster DataFrames, with the line statistics for each file."""

    history: DataFrame
    roster: DataFrame
    history_census: LineStats
    roster_census: LineStats

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        inputs: InputFiles,
        counted_fields: Sequence[str] = (),
        only: Calendar | None = None,
        keep_until: ExitStack | None = None,
    ) -> "PersonFiles":
        """Parse both files and collect line statistics, including value counts for the history's `counted_fields`.

        `only` filters the history to the given elections. With `keep_until`, each file is scanned once: the few
        parsed columns are persisted to executor disk for the statistics and the join until that stack closes.
        """
        history_lines = _read_required_lines(spark, inputs.history)
        roster_lines = _read_required_lines(spark, inputs.roster)
        use_cache = keep_until is not None
        history = parse_tolerantly(
            history_lines, HISTORY_FIELDS, BALLOT_FIELDS, keep_skipped=use_cache
        )
        roster = parse_tolerantly(
            roster_lines, ROSTER_FIELDS, REGISTRATION_FIELDS, keep_skipped=use_cache
        )
        if only is not None:
            election_filter = clean_value("election_lbl").isin(only.labels)
            history = history.filter(
                (election_filter | F.isnotnull("reason"))
                if use_cache
                else election_filter
            )
        if use_cache:
            for df in (history, roster):
                keep_until.callback(df.persist(StorageLevel.DISK_ONLY).unpersist)
        line_stats = run_concurrently(
            spark,
            lambda: collect_line_stats(
                history if use_cache else history_lines, HISTORY_FIELDS, counted_fields
            ),
            lambda: collect_line_stats(
                roster if use_cache else roster_lines, ROSTER_FIELDS
            ),
        )
        return cls(history, roster, *line_stats)

    def pairs(self, calendar: Calendar) -> DataFrame:
        """Join the voters in the calendar's elections to the roster, shuffling each side once."""
        history = clean_fields(self.history)
        roster = clean_fields(self.roster)
        voters = distinct_voters(history, calendar, self.history_census.hot_ids)
        return match_pairs(
            voters, roster_profiles(roster, hot=self.roster_census.hot_ids)
        )

    def report_skipped(self, store: Store) -> None:
        """Export skipped line counts by input and reason as `skipped_totals`, and warn about non-empty lines."""
        line_stats = {"history": self.history_census, "roster": self.roster_census}
        rows = [
            (name, *entry)
            for name, stats in line_stats.items()
            for entry in sorted(stats.skipped.items())
        ]
        for name, reason, count in rows:
            if reason != "empty":
                log.warning(
                    "Skipped %d %s lines of the %s; their records are not counted.",
                    count,
                    reason,
                    name,
                )
        schema = "input string, reason string, skipped_lines bigint"
        store.export_file(
            "skipped_totals", literal_table(store.spark, rows, schema).coalesce(1)
        )


def _read_required_lines(
    spark: SparkSession, path: str, origin: Sequence[str] = ()
) -> DataFrame:
    if not files.exists(spark, path):
        raise InputError(f"There is no file at {path}.")
    return read_lines(spark, path, origin)


def _read_stats(spark: SparkSession, folder: str, calendar: Calendar) -> DataFrame:
    if calendar:
        lines = read_lines(
            spark, f"{folder}/{{{','.join(calendar.stats_files)}}}", ["file_name"]
        )
    else:
        lines = literal_table(spark, [], "file_name string, line string")
    return clean_county_stats(parse_strictly(lines, STATS_FIELDS))


def _build_ledger(pairs: DataFrame, stats: DataFrame, calendar: Calendar) -> DataFrame:
    """Materialize the ledger: the per-bucket registration and match counts that the build's outputs derive from.

    All input is read before anything is published, so a malformed file leaves the previous run's outputs intact.
    """
    with refusing_malformed():
        return materialize(
            merge_bucket_counts(
                registration_counts(stats, calendar), build_match_counts(pairs)
            )
        )


class LedgerReader:
    """Builds a ledger from input files and caches it for later builds of any subset of its elections.

    The cache is not invalidated when a file changes, so only share a reader between builds of the same delivery.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._inputs = self._calendar = self._people = self._ledger = None

    def read(
        self, inputs: InputFiles, calendar: Calendar
    ) -> tuple[DataFrame, PersonFiles]:
        """Return the ledger for the calendar's elections, and the parsed history and roster it was built from."""
        if inputs != self._inputs or not set(calendar).issubset(self._calendar):
            stats = _read_stats(self._spark, inputs.stats, calendar)
            with ExitStack() as stack:
                person_files = PersonFiles.read(
                    self._spark, inputs, only=calendar, keep_until=stack
                )
                self._ledger = _build_ledger(
                    person_files.pairs(calendar), stats, calendar
                )
            self._inputs, self._calendar, self._people = inputs, calendar, person_files
        return (
            self._ledger.filter(F.col("election_date").isin(calendar.dates)),
            self._people,
        )


def get_turnout_table(store: Store) -> StoredTable:
    """Return the turnout table, partitioned by election date."""
    return store.table("turnout", partition_by="election_date")


def export_turnout(store: Store, buckets: DataFrame) -> str:
    """Export buckets as `turnout_csv`, sorted by bucket key with nulls last, and return the output directory."""
    return store.export_file(
        "turnout_csv", buckets.orderBy(*map(F.asc_nulls_last, BUCKET_KEY))
    )


def _publish(
    store: Store,
    ledger: DataFrame,
    calendar: Calendar,
    *extra_reports: Callable[[], object],
) -> DataFrame:
    """Write the turnout table, CSV export, QA summary, coverage report and any `extra_reports` concurrently."""
    buckets = turnout_from_counts(ledger)
    stored_df, *_ = run_concurrently(
        store.spark,
        lambda: get_turnout_table(store).replace(buckets),
        lambda: export_turnout(store, buckets),
        lambda: store.report("qa_summary", summarize_matches(ledger, calendar)),
        lambda: store.report("coverage", coverage(ledger, calendar)),
        *extra_reports,
    )
    return stored_df


def build_all_elections(
    store: Store,
    inputs: InputFiles,
    pattern: str = ANY_STATS_FILE,
    reader: LedgerReader | None = None,
) -> DataFrame:
    """Build every election whose statistics file matches the pattern, and return the stored turnout table.

    Pass the `reader` from an earlier build of the same delivery to reuse its cached counts.
    """
    calendar = discover_calendar(
        files.list_names(store.spark, f"{inputs.stats}/*"), inputs.stats, pattern
    )
    ledger, person_files = (reader or LedgerReader(store.spark)).read(inputs, calendar)
    return _publish(store, ledger, calendar, lambda: person_files.report_skipped(store))


def publish_elections(
    store: Store,
    inputs: InputFiles,
    pattern: str,
    csv_path: str,
    qa_folder: str,
    reader: LedgerReader | None = None,
) -> None:
    """Build the matching elections and copy the turnout CSV and QA summary to the paths the map page reads."""
    build_all_elections(store, inputs, pattern, reader)
    for export_name, path in (
        ("turnout_csv", csv_path),
        ("qa_summary", f"{qa_folder}/{QA_FILE}"),
    ):
        files.concat_files(
            store.spark, b"", [f"{store.output(export_name).path}/{CURRENT_CSV}"], path
        )
        log.info("Wrote %s", path)


def build_one_election(
    store: Store, inputs: InputFiles, election: Election
) -> DataFrame:
    """Build one election with label diagnostics and exception lists, and return the stored turnout table.

    The statistics file is assigned to this election regardless of its name. If the output is empty, first
    check how the election labels are formatted in the history file.
    """
    spark = store.spark
    calendar = Calendar([election])
    stats = clean_county_stats(
        parse_strictly(
            _read_required_lines(spark, inputs.stats, ["file_name"]), STATS_FIELDS
        )
    )
    person_files = PersonFiles.read(spark, inputs, ["election_lbl"])
    label_counts = count_rows_by_label(
        person_files.history_census.counts, weight="lines"
    )
    match_counts = materialize(aggregate_match_counts(person_files.pairs(calendar)))
    return _publish(
        store,
        _build_ledger(
            match_counts,
            stats.withColumn("file_name", F.lit(election.stats_file)),
            calendar,
        ),
        calendar,
        lambda: person_files.report_skipped(store),
        lambda: store.report("last_labels", get_last_sorted_labels(label_counts)),
        lambda: store.report(
            "labels_with_year",
            count_rows_matching_label(label_counts, str(election.year)),
        ),
        lambda: store.export_lists(
            "unmatched_voters",
            filter_unmatched_voters(extract_match_exceptions(match_counts)),
            calendar.dates,
        ),
        lambda: store.export_lists(
            "county_conflicts",
            filter_county_conflicts(extract_match_exceptions(match_counts)),
            calendar.dates,
        ),
    )


def build_from_deliveries(store: Store, delivery_root: str) -> DataFrame:
    """Load and combine all deliveries, build turnout, and return the stored turnout table.

    An election with a rejected statistics file in any delivery is excluded because its denominator
    would be incomplete; the other elections are still built.
    """
    file_names = ingest.list_stats_file_names(store, delivery_root)
    require_stats_files(file_names, delivery_root)
    history, roster, stats = run_concurrently(
        store.spark,
        lambda: ingest.load_history(store, delivery_root),
        lambda: ingest.load_roster(store, delivery_root),
        lambda: ingest.load_stats(store, delivery_root),
    )
    for election in stats.incomplete:
        log.warning(
            "Election %s failed: one of its statistics files was rejected.",
            election.date,
        )

    calendar = Calendar(
        set(Calendar.from_file_names(file_names)).difference(stats.incomplete)
    )
    hot_keys = detect_hot_keys(
        history.rows.select("ncid").union(roster.rows.select("ncid")), "ncid"
    )
    profiles = roster_profiles(
        roster.rows.withColumnRenamed("reg_county_desc", "county_desc"), hot=hot_keys
    )
    pairs = match_pairs(distinct_voters(history.rows, calendar, hot_keys), profiles)
    return _publish(
        store,
        _build_ledger(
            pairs,
            stats.rows.withColumn("total_voters", F.col("total_voters").cast("string")),
            calendar,
        ),
        calendar,
        lambda: store.export(
            "skipped_lines", history.skipped.unionByName(roster.skipped)
        ),
        lambda: store.export("failed_elections", stats.incomplete.table(store.spark)),
    )
