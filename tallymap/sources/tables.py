"""Read the Parquet source tables and clean their raw fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.functions.arrays import with_pushdown_barrier
from tallymap.schemas import (
    COUNT_FIELDS,
    HISTORY_FIELDS,
    ROSTER_FIELDS,
    STATS_FIELDS,
    TABLE_SCHEMAS,
)

_RAW_FIELDS = frozenset((*HISTORY_FIELDS, *ROSTER_FIELDS, *STATS_FIELDS))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, without cleaning any fields."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def _clean_field_sql(field: str) -> str:
    unquoted = f"replace(trim({field}), '\"', '')"
    return f"upper({unquoted})" if field == "county_desc" else unquoted


def clean_value(field: str) -> Column:
    """Return the `clean_fields` expression for one raw field, for filtering rows before they are cleaned."""
    return F.expr(_clean_field_sql(field))


def clean_fields(df: DataFrame) -> DataFrame:
    """Trim each raw field, then remove its double quotes. County names are also upper-cased.

    This is not idempotent: spaces inside quotes are part of the value, so rows must be cleaned exactly once.
    Other columns pass through unchanged, and unused fields are still pruned from the scan.
    """
    return df.selectExpr(
        *(
            (
                f"{_clean_field_sql(name)} AS {name}"
                if name in _RAW_FIELDS
                else f"`{name}`"
            )
            for name in df.columns
        )
    )


def clean_county_stats(raw_stats: DataFrame) -> DataFrame:
    """Drop the precinct, then deduplicate and clean statistics rows, recording each row's count in `copies`.

    A county's precincts repeat the same few codes and small counts, so identical raw rows are aggregated first
    and only distinct rows are cleaned and parsed. Filters on `file_name` are still pushed down to the scan.
    """
    row_counts = raw_stats.groupBy("file_name", *COUNT_FIELDS).agg(
        F.count("*").alias("copies")
    )
    barrier_df = row_counts.select(
        "file_name",
        "copies",
        with_pushdown_barrier(F.struct(*COUNT_FIELDS)).alias("fields"),
    )
    return clean_fields(barrier_df.select("file_name", "copies", "fields.*"))
