"""Ingest deliveries, laid out as `<root>/<delivery>/<file>`, into cleaned tables.

History and roster files are parsed permissively, since a malformed line loses only one record. Statistics
files are parsed strictly, since a partially loaded file would silently understate a denominator.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.text import is_data_value, to_integer
from tallymap.plans.elections import Calendar, warn_misnamed_files
from tallymap.plans.voters import filter_valid_ids
from tallymap.schemas import (
    ANY_STATS_FILE,
    BALLOT_FIELDS,
    DATED_STATS_FILE,
    HISTORY_FIELDS,
    HISTORY_FILE,
    REGISTRATION_FIELDS,
    ROSTER_FIELDS,
    ROSTER_FILE,
    STATS_FIELDS,
)
from tallymap.session import materialize, run_concurrently
from tallymap.sources import files
from tallymap.sources.delimited import (
    FILE_KEY,
    malformed_reason,
    read_lines,
    skip_reason,
    split_fields,
)
from tallymap.sources.store import Store
from tallymap.sources.tables import clean_fields

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PermissiveLoadResult:
    """The loaded rows and the `skipped_lines` count per file and `reason`."""

    rows: DataFrame
    skipped: DataFrame


@dataclass(frozen=True)
class StrictLoadResult:
    """The loaded rows, the table of rejected files, and the elections left incomplete by those rejections."""

    rows: DataFrame
    rejected: DataFrame
    incomplete: Calendar


def _parse_with_skip_reason(
    lines: DataFrame, all_fields: Sequence[str], selected_fields: Sequence[str]
) -> DataFrame:
    """Parse lines into cleaned fields in a single scan. Skipped lines get `line_bytes` and a `reason` instead."""
    line = F.col("line")
    is_skipped = F.isnotnull("reason")
    flagged_df = lines.withColumn("reason", skip_reason()).withColumns(
        {
            "line_bytes": F.when(is_skipped, line.cast("binary")),
            "line": F.when(~is_skipped, line),
        }
    )
    return materialize(
        clean_fields(split_fields(flagged_df, all_fields, selected_fields))
    )


def _store_with_quarantine(
    store: Store, table: str, parsed_df: DataFrame, valid_df: DataFrame
) -> PermissiveLoadResult:
    skipped_df = parsed_df.dropna(subset="reason").select(
        *FILE_KEY, "reason", "line_bytes"
    )
    stored_df, _ = run_concurrently(
        store.spark,
        lambda: store.table(table).replace(valid_df),
        lambda: store.table(f"{table}_quarantine").replace(
            skipped_df.filter(F.col("reason") != "empty")
        ),
    )
    return PermissiveLoadResult(
        stored_df,
        skipped_df.groupBy(*FILE_KEY, "reason").agg(
            F.count("*").alias("skipped_lines")
        ),
    )


def load_history(store: Store, delivery_root: str) -> PermissiveLoadResult:
    """Load voting records from all deliveries into `history`, and malformed lines into `history_quarantine`.

    Header rows and rows missing a voter ID or election label are dropped.
    """
    lines = read_lines(store.spark, f"{delivery_root}/*/{HISTORY_FILE}")
    parsed_df = _parse_with_skip_reason(lines, HISTORY_FIELDS, BALLOT_FIELDS)
    valid_df = (
        filter_valid_ids(parsed_df)
        .filter(is_data_value("election_lbl"))
        .select("folder", *BALLOT_FIELDS)
    )
    return _store_with_quarantine(store, "history", parsed_df, valid_df)


def load_roster(store: Store, delivery_root: str) -> PermissiveLoadResult:
    """Load roster records from all deliveries into `roster`, and malformed lines into `roster_quarantine`.

    Only the columns needed for turnout are kept. Header rows and rows missing a voter ID are dropped.
    """
    lines = read_lines(store.spark, f"{delivery_root}/*/{ROSTER_FILE}")
    parsed_df = _parse_with_skip_reason(lines, ROSTER_FIELDS, REGISTRATION_FIELDS)
    valid_df = filter_valid_ids(parsed_df).select("folder", *REGISTRATION_FIELDS)
    return _store_with_quarantine(
        store,
        "roster",
        parsed_df,
        valid_df.withColumnRenamed("county_desc", "reg_county_desc"),
    )


def list_stats_file_names(store: Store, delivery_root: str) -> list[str]:
    """Return the distinct statistics file names across all deliveries, including misnamed files."""
    return files.list_names(store.spark, f"{delivery_root}/*/{ANY_STATS_FILE}")


def _report_rejections(rejected_df: DataFrame) -> Calendar:
    """Log one warning per election with rejected files, and return those elections."""
    summary_rows = (
        rejected_df.groupBy("file_name")
        .agg(F.count("*"), F.min(F.struct("folder", "reason")))
        .collect()
    )
    for file_name, num_deliveries, (folder, reason) in sorted(summary_rows):
        log.warning(
            "Rejected %s of %d deliveries, first in %s: %s lines.",
            file_name,
            num_deliveries,
            folder,
            reason,
        )
    return Calendar.from_file_names(row.file_name for row in summary_rows)


def load_stats(store: Store, delivery_root: str) -> StrictLoadResult:
    """Load statistics files with no malformed lines into `stats`, and list the rest in `stats_rejected`."""
    warn_misnamed_files(list_stats_file_names(store, delivery_root), delivery_root)
    lines = read_lines(store.spark, f"{delivery_root}/*/{DATED_STATS_FILE}")

    errors_df = lines.select(
        *FILE_KEY, malformed_reason(STATS_FIELDS).alias("fault")
    ).filter(F.col("fault").isNotNull())
    reason = F.array_join(F.sort_array(F.collect_set("fault")), ", ")
    file_errors_df = errors_df.groupBy(*FILE_KEY).agg(
        reason.alias("reason"), F.count("*").alias("malformed_lines")
    )
    rejected_df = store.table("stats_rejected").replace(file_errors_df)

    accepted_df = clean_fields(
        split_fields(lines.join(rejected_df, list(FILE_KEY), "left_anti"), STATS_FIELDS)
    )
    valid_df = accepted_df.withColumn(
        "total_voters", to_integer("total_voters")
    ).dropna(subset="total_voters")
    return StrictLoadResult(
        store.table("stats").replace(valid_df),
        rejected_df,
        _report_rejections(rejected_df),
    )
