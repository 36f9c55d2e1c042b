"""Compute medians and frequent values without shuffling all of a group's rows to one task."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.rates import clamp

_SKETCH_ACCURACY = 10_000
_BRACKET_HALF_WIDTH = 5 / _SKETCH_ACCURACY

# Per-task sketches are first merged into this many groups, so that no single task has to read them all.
_MERGE_GROUPS = 256


def with_group_median(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the exact median of `value_col` for each non-null `key`.

    A quantile sketch bounds the middle 0.1% of each group. Clamping values to those bounds preserves the
    median and leaves only a few distinct values for the exact aggregate to count. One row per key is
    broadcast, so the key must have low cardinality, as elections do. `df` is read three times.
    """
    quantiles = [0.5 - _BRACKET_HALF_WIDTH, 0.5 + _BRACKET_HALF_WIDTH]
    bounds = df.groupBy(key).agg(
        F.percentile_approx(value_col, quantiles, _SKETCH_ACCURACY).alias("bracket")
    )
    clamped = clamp(F.col(value_col), F.get("bracket", 0), F.get("bracket", 1))
    medians = (
        df.join(F.broadcast(bounds), key)
        .groupBy(key)
        .agg(F.median(clamped).alias(output_col))
    )
    return df.join(F.broadcast(medians), key)


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return `value`, `estimated_rows` and `total_rows` for values in at least `min_share` of the non-null rows.

    Builds a fixed-size frequent-items sketch in one pass. Estimates never undercount, and overcount by less
    than `min_share / 2` of the total rows, so a value slightly below `min_share` may be reported.
    """
    max_items = F.lit(math.ceil(8 / min_share))
    partial_sketches = (
        df.dropna(subset=column)
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.call_function("approx_top_k_accumulate", column, max_items).alias(
                "sketch"
            ),
            F.count("*").alias("seen"),
        )
    )
    # Group by a constant so that empty input yields no rows. A global combine would fail on empty input.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", max_items).alias("sketch"),
        F.sum("seen").alias("total_rows"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_share))
    )
    estimates = merged.select(
        F.inline(top_k).alias("value", "estimated_rows"), "total_rows"
    )
    return estimates.filter(F.try_divide("estimated_rows", "total_rows") >= min_share)
