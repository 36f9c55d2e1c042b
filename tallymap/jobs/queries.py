"""Job entry points that run on a directory of source tables. File-based jobs first stage the tables as files."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.audits.revisions import diff_buckets
from tallymap.errors import NoMatchingStatsError
from tallymap.functions.dates import is_late_arrival, try_label_to_iso
from tallymap.jobs import build, ingest, refresh
from tallymap.plans.buckets import turnout_buckets
from tallymap.plans.dataset import Dataset, query_store
from tallymap.plans.elections import Election, is_stats_file
from tallymap.schemas import (
    ANY_STATS_FILE,
    HISTORY_FIELDS,
    HISTORY_FILE,
    ROSTER_FIELDS,
    ROSTER_FILE,
    TURNOUT_SCHEMA,
)
from tallymap.session import literal_table, run_concurrently, scratch_folder
from tallymap.sources import files
from tallymap.sources.csv_files import read_csv, read_csv_numbered
from tallymap.sources.layout import restore_raw_files, write_records, write_stats_files
from tallymap.sources.store import Store

log = logging.getLogger(__name__)


def _stage_input_files(
    dataset: Dataset, stats_files: Sequence[str]
) -> build.InputFiles:
    """Write the history, roster and given statistics files as a delivery in the shared scratch directory."""
    root = scratch_folder(dataset.spark, "delivery")
    paths = run_concurrently(
        dataset.spark,
        lambda: write_records(
            dataset.raw("vote_history"), HISTORY_FIELDS, f"{root}/{HISTORY_FILE}"
        ),
        lambda: write_records(
            dataset.raw("voter_roster"), ROSTER_FIELDS, f"{root}/{ROSTER_FILE}"
        ),
        lambda: write_stats_files(
            dataset.raw("voter_stats"), f"{root}/voter_stats", stats_files
        ),
    )
    return build.InputFiles(*paths)


def _restore_matching_deliveries(
    spark: SparkSession, data_dir: str, predicate: Column
) -> str:
    archived_lines = Dataset(spark, data_dir).raw("extract_lines")
    return restore_raw_files(
        archived_lines.filter(predicate), scratch_folder(spark, "deliveries")
    )


def _get_history_before(dataset: Dataset, cutoff: str) -> DataFrame:
    return dataset.history.filter(
        F.col("loaded_at") < datetime.combine(date.fromisoformat(cutoff), time(), UTC)
    )


def turnout_all_elections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish turnout by county and demographic group for every election with a statistics file."""
    dataset = Dataset(spark, data_dir)
    inputs = _stage_input_files(dataset, dataset.stats_listing)
    return build.build_all_elections(
        query_store(spark, "turnout_all_elections"), inputs
    )


def turnout_single_election(
    spark: SparkSession, data_dir: str, election: str = "11/04/2025"
) -> DataFrame:
    """Build and publish one election's turnout with its QA summary, exception lists and coverage report."""
    target_election = Election.parse(election)
    staged_files = _stage_input_files(
        Dataset(spark, data_dir), [target_election.stats_file]
    )
    inputs = replace(
        staged_files, stats=f"{staged_files.stats}/{target_election.stats_file}"
    )
    return build.build_one_election(
        query_store(spark, "turnout_single_election"), inputs, target_election
    )


def publish_selected_elections(
    spark: SparkSession, data_dir: str, pattern: str = "voter_stats_2024*.txt"
) -> DataFrame:
    """Publish all elections to one CSV file, overwrite it with those matching `pattern`, and read it back."""
    dataset = Dataset(spark, data_dir)
    store = query_store(spark, "publish_selected_elections")
    inputs = _stage_input_files(dataset, dataset.stats_listing)
    csv_path = f"{store.root}/page/turnout.csv"
    reader = build.LedgerReader(spark)
    for file_pattern in (ANY_STATS_FILE, pattern):
        try:
            build.publish_elections(
                store, inputs, file_pattern, csv_path, f"{store.root}/page/qa", reader
            )
        except NoMatchingStatsError as exc:
            log.warning("%s The published file stays as it is.", exc)
    if not files.exists(spark, csv_path):
        return literal_table(spark, [], TURNOUT_SCHEMA)
    return read_csv(spark, csv_path, TURNOUT_SCHEMA)


def turnout_from_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish turnout from the archived deliveries, which may contain malformed lines."""
    is_input_file = F.col("file_name").isin(HISTORY_FILE, ROSTER_FILE) | is_stats_file(
        "file_name"
    )
    return build.build_from_deliveries(
        query_store(spark, "turnout_from_extracts"),
        _restore_matching_deliveries(spark, data_dir, is_input_file),
    )


def load_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered history files into a cleaned table, quarantining malformed lines."""
    root = _restore_matching_deliveries(
        spark, data_dir, F.col("file_name") == HISTORY_FILE
    )
    return ingest.load_history(query_store(spark, "load_history_files"), root).rows


def load_roster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the columns needed for turnout from the delivered roster files, quarantining malformed lines."""
    root = _restore_matching_deliveries(
        spark, data_dir, F.col("file_name") == ROSTER_FILE
    )
    return ingest.load_roster(query_store(spark, "load_roster_files"), root).rows


def load_stats_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered statistics files, rejecting any file with a malformed line."""
    root = _restore_matching_deliveries(spark, data_dir, is_stats_file("file_name"))
    return ingest.load_stats(query_store(spark, "load_stats_files"), root).rows


def export_sorted_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the turnout table as globally sorted CSV and read it back with row numbers in file order."""
    store = query_store(spark, "export_sorted_buckets")
    return read_csv_numbered(
        spark,
        build.export_turnout(store, Dataset(spark, data_dir).turnout()),
        TURNOUT_SCHEMA,
    )


def rebuild_one_election(
    spark: SparkSession,
    data_dir: str,
    election: str = "2025-11-04",
    cutoff: str = "2025-11-10",
) -> DataFrame:
    """Write turnout from history loaded before the cutoff date (UTC), then rebuild one election from all records."""
    dataset = Dataset(spark, data_dir)
    store = query_store(spark, "rebuild_one_election")
    initial_turnout = turnout_buckets(
        _get_history_before(dataset, cutoff),
        dataset.roster,
        dataset.county_stats,
        dataset.listed_elections,
    )
    build.get_turnout_table(store).replace(initial_turnout)
    return refresh.rebuild_election(store, dataset, Election.parse(election))


def turnout_revisions(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-11-10"
) -> DataFrame:
    """Write turnout as of the start of the cutoff date (UTC) and as of now, and return the buckets that differ."""
    dataset = Dataset(spark, data_dir)
    root = query_store(spark, "turnout_revisions").root
    stats_at_cutoff = dataset.stats.filter(
        F.coalesce(try_label_to_iso("update_date_raw") < cutoff, F.lit(True))
    )
    turnout_at_cutoff = turnout_buckets(
        _get_history_before(dataset, cutoff),
        dataset.roster,
        stats_at_cutoff,
        dataset.listed_elections,
    )
    snapshots = run_concurrently(
        spark,
        lambda: build.get_turnout_table(Store(spark, f"{root}/earlier")).replace(
            turnout_at_cutoff
        ),
        lambda: build.get_turnout_table(Store(spark, f"{root}/later")).replace(
            dataset.turnout()
        ),
    )
    return diff_buckets(*snapshots)


def merge_late_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the `voters` table from on-time records, then upsert the late-arriving records."""
    history = Dataset(spark, data_dir).history
    store = query_store(spark, "merge_late_ballots")
    refresh.store_voters(store, history.filter(~is_late_arrival()))
    return refresh.merge_ballots(store, history.filter(is_late_arrival()))


def merge_roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the roster snapshot, then apply the inserts, updates and deletes from the change log."""
    dataset = Dataset(spark, data_dir)
    store = query_store(spark, "merge_roster_changes")
    refresh.store_roster(store, dataset.roster)
    return refresh.merge_changes(store, dataset.changes)


def roster_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the roster before and after applying changes, and derive a change log by diffing the two snapshots."""
    dataset = Dataset(spark, data_dir)
    store = query_store(spark, "roster_snapshot_diff")
    old_snapshot = refresh.store_roster(store, dataset.roster)
    return refresh.derive_changes(
        store, old_snapshot, refresh.merge_changes(store, dataset.changes)
    )
