"""Hot key detection, and joins and window operations that tolerate data skew.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, and never on
the nullable side of an outer join. It does not handle skewed windows. These operators cover the remaining
cases, and fall back to a plain join or window when there are no hot keys.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.rates import or_zero
from tallymap.operators.joins import sort_merge_join
from tallymap.session import register_module_by_value, shuffle_partitions

register_module_by_value(__name__)

HOT_KEY_ROWS = 100_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_MIN_SHARDS = 256


def _shard_count(df: DataFrame) -> int:
    return max(_MIN_SHARDS, shuffle_partitions(df.sparkSession))


def hot_key_sample_fraction(hot_rows: int = HOT_KEY_ROWS) -> float:
    """Return the sampling fraction needed to detect a key with `hot_rows` rows."""
    return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_rows)


def top_hot_keys(counts: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Select the hot keys from per-key `sampled` counts, most frequent first.

    The limit scales with the shuffle partition count, at four keys per task. Any key beyond it has less than a
    quarter of an average task's rows, and of its pairs in a self-join, so splitting it gains nothing.
    """
    hot_keys = counts.filter(
        F.col("sampled") > hot_rows * hot_key_sample_fraction(hot_rows)
    )
    return hot_keys.orderBy(F.desc("sampled")).limit(4 * _shard_count(counts))


def detect_hot_keys(
    df: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS
) -> list[object]:
    """Return the most frequent non-null keys estimated from a sample to have more than `hot_rows` rows.

    The estimate only affects how work is partitioned, so sampling error never changes query results.
    """
    counts = (
        df.sample(fraction=hot_key_sample_fraction(hot_rows), seed=0)
        .groupBy(key)
        .agg(F.count(key).alias("sampled"))
    )
    return [row[key] for row in top_hot_keys(counts, hot_rows).collect()]


def preaggregate_hot_keys(
    df: DataFrame,
    key: str,
    hot: Sequence[object],
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Pre-aggregate only the rows with hot keys, so that all other rows need just one shuffle by key."""
    if not hot:
        return df
    is_hot = F.col(key).isin(list(hot)).eqNullSafe(True)
    return df.filter(~is_hot).unionByName(aggregate(df.filter(is_hot)))


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Run `skewed.join(other, key, how)`, salting the hot keys of `skewed` and broadcasting neither side.

    Rows of `other` with a hot key are replicated to every shard. `skewed` is read twice, so it should be a
    scan or materialized. The salt is independent of row order, so a retried task assigns the same shards.
    """
    if how not in ("inner", "left", "right", "left_semi", "left_anti"):
        raise ValueError(f"Unsupported join type: {how}")
    key_hash = F.when(
        F.col(key).isNotNull(),
        F.xxhash64(F.col(key).cast(skewed.schema[key].dataType.simpleString())),
    )
    hot_hashes = detect_hot_keys(skewed.select(key_hash.alias(key)), key, hot_rows)
    if not hot_hashes:
        return sort_merge_join(skewed, other, key, how)

    num_shards = _shard_count(skewed)
    is_hot = key_hash.isin(hot_hashes).eqNullSafe(True)
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *skewed.columns), F.lit(num_shards)
    )
    salted = skewed.withColumns(
        {"_shard": F.when(is_hot, salt).otherwise(0).cast("int"), "_found": F.lit(True)}
    )
    replicated = other.withColumn(
        "_shard",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_shards - 1).otherwise(0))),
    )
    joined = sort_merge_join(salted, replicated, [key, "_shard"], how)
    if how == "right":
        # A hot key always matches in some shard, so its unmatched replicas in other shards are spurious.
        joined = joined.filter(F.col("_found").isNotNull() | ~is_hot)
    return joined.drop("_shard", "_found")


def with_sequence(
    df: DataFrame,
    key: str,
    order: str,
    block: Column,
    counted: Column,
    hot: list[object],
) -> DataFrame:
    """Add, within each key, the `running_count` of rows matching `counted` and the lead of `order` as `next_value`.

    `order` must be unique within a key. Keys in `hot` are sub-partitioned by `block`, an integer that must be
    non-decreasing in `order`. Blocks are sorted independently and combined using one summary row per block.
    """
    is_hot = F.col(key).isin(hot)
    blocked = df.withColumn("_block", F.when(is_hot, block).otherwise(0))

    key_window = Window.partitionBy(key).orderBy("_block")
    block_boundaries = (
        blocked.filter(is_hot)
        .groupBy(key, "_block")
        .agg(F.count_if(counted).alias("size"), F.min(order).alias("first"))
        .select(
            key,
            "_block",
            (F.sum("size").over(key_window) - F.col("size")).alias("_counted_before"),
            F.lead("first").over(key_window).alias("_first_after"),
        )
    )

    block_window = Window.partitionBy(key, "_block").orderBy(order)
    sequence_cols = {
        "running_count": F.count_if(counted).over(block_window)
        + or_zero("_counted_before"),
        "next_value": F.coalesce(F.lead(order).over(block_window), "_first_after"),
    }
    sequenced = blocked.join(block_boundaries, [key, "_block"], "left").withColumns(
        sequence_cols
    )
    return sequenced.drop("_block", "_counted_before", "_first_after")


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Stateful streaming operators do no map-side aggregation, so this keeps a burst of duplicates from
    overloading one task. It does not replace the downstream deduplication.
    """
    return df.mapInArrow(_deduplicate_batches, df.schema)
