"""Ingestion audits for source file names, line structure and statistics rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.dates import iso_year, label_to_iso
from tallymap.functions.rates import or_zero
from tallymap.functions.text import parse_leading_integer, to_integer
from tallymap.plans.buckets import is_registration_stat, matches_file_election
from tallymap.plans.elections import (
    Calendar,
    is_dated_stats_file,
    is_stats_file,
    stats_file_label,
)
from tallymap.schemas import (
    HISTORY_FIELDS,
    HISTORY_FILE,
    ROSTER_FIELDS,
    ROSTER_FILE,
    STATS_FIELDS,
)
from tallymap.sources.delimited import LINE_CLASSES, line_class


def audit_file_lines(lines: DataFrame) -> DataFrame:
    """Count the lines a reader would skip, pad, truncate or accept unchanged in each file with a known schema."""
    file_name = F.col("file_name")
    expected_fields = (
        F.when(file_name == HISTORY_FILE, len(HISTORY_FIELDS))
        .when(file_name == ROSTER_FILE, len(ROSTER_FIELDS))
        .when(is_stats_file("file_name"), len(STATS_FIELDS))
    )
    known_schema_lines = lines.withColumn("expected_fields", expected_fields).filter(
        F.col("expected_fields").isNotNull()
    )
    classified = known_schema_lines.withColumn(
        "line_class", line_class(F.col("expected_fields"))
    )
    return classified.groupBy("folder", "file_name", "expected_fields").agg(
        F.count("*").alias("line_count"),
        *(
            F.count_if(F.col("line_class") == kind).alias(f"{kind}_lines")
            for kind in LINE_CLASSES
        ),
    )


def describe_stats_files(
    listing: DataFrame, stats: DataFrame, history: DataFrame, calendar: Calendar
) -> DataFrame:
    """List each statistics file with the election parsed from its name and its statistics and history row counts."""
    is_recognized = F.col("recognized")
    stats_files = (
        listing.filter(is_stats_file("file_name"))
        .withColumn("recognized", is_dated_stats_file("file_name"))
        .withColumn(
            "election_lbl", F.when(is_recognized, stats_file_label("file_name"))
        )
        .withColumn("election_date", label_to_iso("election_lbl"))
    )
    stats_counts = stats.groupBy("file_name").agg(F.count("*").alias("stats_rows"))
    calendar_history = history.filter(F.col("election_lbl").isin(calendar.labels))
    history_counts = calendar_history.groupBy("election_lbl").agg(
        F.count("*").alias("history_rows")
    )
    return (
        stats_files.join(stats_counts, "file_name", "left")
        .join(history_counts, "election_lbl", "left")
        .select(
            "file_name",
            is_recognized,
            "election_date",
            "election_lbl",
            iso_year("election_date").alias("election_year"),
            or_zero("stats_rows").alias("stats_rows"),
            F.when(is_recognized, or_zero("history_rows")).alias("history_rows"),
        )
    )


def audit_stats_rows(stats: DataFrame, calendar: Calendar) -> DataFrame:
    """Count statistics rows and sum their leniently parsed registration counts, by file and validation outcome."""
    outcome = (
        F.when(~F.col("file_name").isin(calendar.stats_files), "unlisted_file")
        .when(to_integer("total_voters").isNull(), "bad_count")
        .when(~matches_file_election(), "other_date")
        .when(~is_registration_stat(), "other_type")
        .otherwise("counted")
    )
    return stats.groupBy("file_name", outcome.alias("outcome")).agg(
        F.count("*").alias("row_count"),
        F.sum(parse_leading_integer("total_voters")).alias("lenient_total"),
    )
