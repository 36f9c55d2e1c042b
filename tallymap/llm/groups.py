"""Helpers for joining and replicating rows with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.session import materialize, shuffle_partitions

COPIES_PER_BLOCK = 1000


def join_summary(
    df: DataFrame, summary: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a summary with one row per key to `df`, allowing adaptive query execution to split hot keys across tasks.

    Skew join optimization only applies when both sides come directly from a shuffle, so the summary is materialized first.
    """
    return df.join(
        materialize(summary), keys if isinstance(keys, str) else list(keys), how
    )


def split_copy_ranges(df: DataFrame, max_copies: int | None = None) -> DataFrame:
    """Replace the `copies` count of each `document` with ranges of copy indices, from `first_copy` to `last_copy`.

    Large counts are split into multiple ranges and repartitioned so that no single task generates every copy.
    Rows with no copies are dropped. Pass `max_copies` if known: a small enough value avoids a second scan of `df`.
    """
    copies = F.col("copies").cast("bigint")
    ranges = df.filter(copies.between(1, COPIES_PER_BLOCK)).withColumn(
        "first_copy", F.lit(0).cast("bigint")
    )
    if max_copies is None or max_copies > COPIES_PER_BLOCK:
        starts = F.sequence(F.lit(0), copies - 1, F.lit(COPIES_PER_BLOCK))
        skewed_ranges = df.filter(copies > COPIES_PER_BLOCK).withColumn(
            "first_copy", F.explode(starts)
        )
        repartitioned = skewed_ranges.repartition(
            shuffle_partitions(df.sparkSession), "document", "first_copy"
        )
        ranges = ranges.unionByName(repartitioned)
    return ranges.withColumn(
        "last_copy", F.least(F.col("first_copy") + COPIES_PER_BLOCK, copies) - 1
    ).drop("copies")


def explode_copy_ranges(ranges: DataFrame) -> DataFrame:
    """Explode the ranges from `split_copy_ranges` into one row per `copy` index."""
    return ranges.withColumn(
        "copy", F.explode(F.sequence("first_copy", "last_copy"))
    ).drop("first_copy", "last_copy")
