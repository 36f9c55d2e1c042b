"""Combine and expand tables of counts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.session import shuffle_partitions

_COPIES_PER_CHUNK = 10_000


def sum_by_key(key: Sequence[str], *tables: DataFrame) -> DataFrame:
    """Union the tables and sum every non-key column per key.

    This aligns counts like a null-safe full outer join, but needs only a single shuffle of
    partial sums. A measure is null for keys that only occur in tables without that column.
    """
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    return unioned.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in unioned.columns if name not in key)
    )


def is_non_null_key(key: Sequence[str]) -> Column:
    """Return whether every key column is non-null, as an equi-join requires for a match."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in key))


def repartition_for_explode(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by key into the full number of shuffle partitions before a step that multiplies rows.

    Otherwise, Spark would size the partitions for the small input instead of the large output.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *key)


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times. Counts must be positive; very large ones are split across tasks."""
    chunks = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), count_col, F.lit(_COPIES_PER_CHUNK)))
    )
    copy_indices = F.sequence(
        "_first", F.least(F.col("_first") + _COPIES_PER_CHUNK - 1, count_col)
    )
    return (
        repartition_for_explode(chunks, *chunks.columns)
        .withColumn("_copy", F.explode(copy_indices))
        .drop("_first", "_copy", count_col)
    )
