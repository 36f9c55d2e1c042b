"""Count agreement patterns over all pairs of roster records without materializing the pairs.

A pair's agreement pattern is its comparison level for each field. Pairs that agree at or above given levels
share a blocking key built from those fields. Counting records per key therefore gives cumulative pair counts,
and differencing gives the count for each exact pattern. Pairs are also grouped by null mask (`gaps`), because
a field missing from either record is no evidence for or against a match.

Each record has a key for each of nearly a hundred patterns, but is only shuffled on a few short keys. Records
that share an extended key also share its prefix, so extended keys are computed locally within each partition.
"""

from collections.abc import Callable, Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.identity.duplicates import normalize_identity_fields
from tallymap.operators.skew import HOT_KEY_ROWS, top_hot_keys, hot_key_sample_fraction
from tallymap.session import materialize, register_module_by_value

register_module_by_value(__name__)

# Levels per field. Level 0 is a mismatch and the highest is an exact match; first names have a Soundex level in
# between, which tolerates most typos. Keys are built in this order, so the most selective fields come first.
COMPARISON_LEVELS = {
    "phone": 2,
    "address": 2,
    "last_name": 2,
    "first_name": 3,
    "middle_name": 2,
    "birth_year": 2,
}

# Every combination of levels, one row per pattern.
AGREEMENT_PATTERNS = np.array(list(np.ndindex(*COMPARISON_LEVELS.values())))

# Every combination of null fields, one row per value of the `gaps` bitmask.
NULL_MASKS = (
    np.arange(2 ** len(COMPARISON_LEVELS))[:, None] >> np.arange(len(COMPARISON_LEVELS))
    & 1
    == 1
)

_FIELD_LEVELS = [
    (field, level)
    for field, num_levels in COMPARISON_LEVELS.items()
    for level in range(1, num_levels)
]
_HASH_COLUMNS = [f"{field}_{level}" for field, level in _FIELD_LEVELS]

# Target rows per partition. Actual sizes vary because a key is never split across partitions.
POOL_ROWS = 200_000


def get_pattern_index(field: str, level: int) -> int:
    """Return the index of the pattern with `field` at `level` and all others at 0. Additive across fields."""
    return int(
        np.ravel_multi_index(
            [level * (name == field) for name in COMPARISON_LEVELS],
            tuple(COMPARISON_LEVELS.values()),
        )
    )


def _hash_field(field: str, level: int) -> Column:
    value = F.col(field) if level == COMPARISON_LEVELS[field] - 1 else F.soundex(field)
    return F.when(
        value.isNotNull(), F.xxhash64(F.lit(f"{field} {level}"), value)
    ).alias(f"{field}_{level}")


def hash_records(roster: DataFrame) -> DataFrame:
    """Return each distinct `record` with its null mask (`gaps`) and a hash per field and level, null if missing."""
    null_mask = sum(
        F.isnull(field).cast("int") * 2**bit
        for bit, field in enumerate(COMPARISON_LEVELS)
    )
    record_hash = F.xxhash64("ncid", null_mask, *COMPARISON_LEVELS)
    field_hashes = (_hash_field(*field_level) for field_level in _FIELD_LEVELS)
    return (
        normalize_identity_fields(roster)
        .distinct()
        .select(
            "ncid", record_hash.alias("record"), null_mask.alias("gaps"), *field_hashes
        )
    )


def _get_key_extensions(pattern: int) -> list[tuple[str, int]]:
    """Return the (field, level) pairs that can extend a pattern's key: those after its last agreeing field."""
    return [
        (field, level)
        for field, level in _FIELD_LEVELS
        if not AGREEMENT_PATTERNS[pattern, list(COMPARISON_LEVELS).index(field) :].any()
    ]


def _generate_blocking_keys(records: DataFrame, should_extend: Column) -> DataFrame:
    """Explode records by `key` and `pattern`, starting from the empty key and adding a field where `should_extend`."""
    keys_df = records.withColumns({"pattern": F.lit(0), "key": F.lit(0).cast("bigint")})
    for field, num_levels in COMPARISON_LEVELS.items():
        max_level = F.when(
            should_extend & F.isnotnull(f"{field}_1"), num_levels - 1
        ).otherwise(0)
        level, hashes = F.col("level"), [
            F.col(f"{field}_{i}") for i in range(1, num_levels)
        ]
        extended_keys = [
            F.when(field_hash.isNotNull(), F.xxhash64("key", field_hash))
            for field_hash in hashes
        ]
        updated_cols = {
            "pattern": F.col("pattern") + level * get_pattern_index(field, 1),
            "key": F.array("key", *extended_keys)[level],
        }
        keys_df = (
            keys_df.withColumn("level", F.explode(F.sequence(F.lit(0), max_level)))
            .withColumns(updated_cols)
            .dropna(subset="key")
        )
    return keys_df.drop("level")


def find_shared_keys(records: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Return one row per record and blocking `key`, with the key's `pattern`.

    Each record gets the empty key and its single-field keys. Hot keys, with too many records for one task, are
    flagged `is_crowded` and also extended by one field. This only affects partitioning, not the results.
    """
    sample_df = _generate_blocking_keys(
        records.sample(fraction=hot_key_sample_fraction(hot_rows), seed=0), F.lit(True)
    )
    hot_keys = top_hot_keys(
        sample_df.groupBy("key").agg(F.count("*").alias("sampled")), hot_rows
    ).collect()
    is_hot_key = F.col("key").isin(sorted({0, *(row.key for row in hot_keys)}))
    return _generate_blocking_keys(records, is_hot_key).withColumn(
        "is_crowded", is_hot_key
    )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values. Values must be non-negative."""
    return np.diff(values, prepend=-1) != 0


def _iter_agreeing_rows(
    pool: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (pattern, row indices, key ids) for rows that share one of the batch's keys or their extensions.

    Rows are grouped by key and keep their batch order within a key. Single-row keys are pruned, not extended.
    """
    codes = {
        name: pool[name].dictionary_encode().indices.fill_null(-1).to_numpy()
        for name in ("key", *_HASH_COLUMNS)
    }
    patterns = pool["pattern"].to_numpy()
    stack = [
        (
            base_pattern,
            np.flatnonzero(patterns == base_pattern),
            codes["key"][patterns == base_pattern],
        )
        for base_pattern in np.unique(patterns)
    ]
    while stack:
        pattern, rows, key_ids = stack.pop()
        order = np.argsort(key_ids, kind="stable")
        is_run_start = _find_run_starts(key_ids[order])
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        rows = rows[order][is_shared]
        key_ids = np.cumsum(is_run_start[is_shared]) - 1
        if len(rows):
            yield int(pattern), rows, key_ids
            for field, level in _get_key_extensions(pattern):
                field_codes = codes[f"{field}_{level}"][rows]
                extended_keys = key_ids * len(pool) + field_codes
                stack.append(
                    (
                        pattern + get_pattern_index(field, level),
                        rows[field_codes >= 0],
                        extended_keys[field_codes >= 0],
                    )
                )


def _group_by_null_mask(
    pool: pa.RecordBatch, rows: np.ndarray, key_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row offsets of each (key, null mask) group, and the group offsets of each key."""
    starts = np.flatnonzero(
        _find_run_starts(key_ids) | _find_run_starts(pool["gaps"].to_numpy()[rows])
    )
    return np.append(starts, len(rows)), np.append(
        np.flatnonzero(_find_run_starts(key_ids[starts])), len(starts)
    )


def _map_key_buckets(
    keys_df: DataFrame,
    passthrough_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition non-hot keys and apply `func` to each partition, nulling hashes that cannot extend a row's key."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            yield from func(pa.concat_batches(partition_batches))

    def mask_unused_hash(field_level: tuple[str, int], hash_col: str) -> Column:
        extensible_patterns = [
            pattern
            for pattern in range(len(AGREEMENT_PATTERNS))
            if field_level in _get_key_extensions(pattern)
        ]
        return F.when(
            F.col("pattern").isin(extensible_patterns), F.col(hash_col)
        ).alias(hash_col)

    non_hot_df = keys_df.filter(~F.col("is_crowded")).select(
        "key",
        "pattern",
        "gaps",
        *map(mask_unused_hash, _FIELD_LEVELS, _HASH_COLUMNS),
        *passthrough_cols,
    )
    return non_hot_df.repartition(
        non_hot_df.count() // POOL_ROWS + 1, "key"
    ).mapInArrow(process_partition, schema)


def _count_extended_key_records(pool: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    pool = pool.sort_by("gaps")
    for pattern, rows, key_ids in _iter_agreeing_rows(pool):
        if pattern != pool["pattern"][rows[0]].as_py():
            row_offsets, group_offsets = _group_by_null_mask(pool, rows, key_ids)
            mask_counts = pa.record_batch(
                {
                    "gaps": pool["gaps"].take(rows[row_offsets[:-1]]),
                    "records": np.diff(row_offsets),
                }
            )
            key_counts = pa.ListArray.from_arrays(
                group_offsets, mask_counts.to_struct_array()
            )
            yield pa.record_batch(
                {
                    "pattern": np.full(len(key_counts), pattern, np.int32),
                    "holders": key_counts,
                }
            )


def count_records_per_key(keys_df: DataFrame) -> DataFrame:
    """Return one row per shared key of any length, with its `pattern` and record counts by null mask (`holders`).

    Only the keys in `keys_df` are materialized and have a non-null `key`. Extended keys are computed lazily.
    """
    mask_counts_df = keys_df.groupBy("key", "pattern", "gaps").agg(
        F.count("*").alias("records")
    )
    counts_by_mask = F.collect_list(F.struct("gaps", "records")).alias("holders")
    base_df = mask_counts_df.groupBy("key", "pattern").agg(
        counts_by_mask, F.sum("records").alias("records")
    )
    extended_df = _map_key_buckets(
        keys_df,
        [],
        _count_extended_key_records,
        "pattern int, holders array<struct<gaps: int, records: bigint>>",
    )
    return materialize(base_df.filter("records > 1").drop("records")).unionByName(
        extended_df, allowMissingColumns=True
    )


def _find_hot_key_anchors(
    keys_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    mask_groups = keys_df.groupBy("key", F.col("gaps").alias("other_gaps"))
    id_bounds_df = mask_groups.agg(
        F.min("ncid").alias("first"), F.max("ncid").alias("last")
    )
    anchor = (
        F.when(F.col("first") == F.col("ncid"), F.col("last"))
        .otherwise(F.col("first"))
        .alias("anchor")
    )
    # Safe to broadcast: the hot key count scales with shuffle partitions, and each has at most one row per null mask.
    joined_df = keys_df.join(F.broadcast(id_bounds_df), "key")
    return joined_df.select(
        "ncid",
        *passthrough_cols,
        "pattern",
        anchor,
        F.expr("gaps | other_gaps").alias("gaps"),
    )


def find_key_anchors(
    keys_df: DataFrame, patterns: Collection[int], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Pair each record with another id (`anchor`) per null mask group, for each of its keys matching `patterns`.

    The anchor is the group's minimum id, or its maximum if the record has the minimum id. `gaps` is the bitwise OR
    of both null masks. The output also includes the record's `ncid` and `passthrough_cols`.
    """

    def find_partition_anchors(pool: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        pool = pool.sort_by([("gaps", "ascending"), ("ncid", "ascending")])
        ids = pool["ncid"].dictionary_encode().indices.to_numpy()
        null_masks = pool["gaps"].to_numpy()
        for pattern, rows, key_ids in _iter_agreeing_rows(pool):
            if pattern not in patterns:
                continue
            row_offsets, group_offsets = _group_by_null_mask(pool, rows, key_ids)
            group_counts = np.diff(group_offsets)[key_ids]
            for i in range(group_counts.max()):
                source_rows, target_groups = (
                    rows[group_counts > i],
                    group_offsets[key_ids[group_counts > i]] + i,
                )
                first_rows = rows[row_offsets[target_groups]]
                last_rows = rows[row_offsets[target_groups + 1] - 1]
                anchor = pool["ncid"].take(
                    np.where(ids[first_rows] == ids[source_rows], last_rows, first_rows)
                )
                anchor_cols = {
                    "pattern": np.full(len(source_rows), pattern, np.int32),
                    "anchor": anchor,
                }
                source_cols = {
                    name: pool[name].take(source_rows)
                    for name in ("ncid", *passthrough_cols)
                }
                yield pa.record_batch(
                    {
                        **source_cols,
                        **anchor_cols,
                        "gaps": null_masks[source_rows] | null_masks[first_rows],
                    }
                )

    hot_df = _find_hot_key_anchors(
        keys_df.filter(F.col("is_crowded") & F.col("pattern").isin(sorted(patterns))),
        passthrough_cols,
    )
    non_hot_df = _map_key_buckets(
        keys_df,
        ["ncid", *passthrough_cols],
        find_partition_anchors,
        ", ".join(map(" ".join, hot_df.dtypes)),
    )
    return non_hot_df.unionByName(hot_df).filter(F.col("anchor") != F.col("ncid"))


def count_patterns(holders: DataFrame) -> np.ndarray:
    """Count record pairs by null mask (rows, `NULL_MASKS`) and exact pattern (columns, `AGREEMENT_PATTERNS`)."""
    mask_pairs_df = holders.withColumn("a", F.explode("holders")).withColumn(
        "b", F.explode("holders")
    )
    pairs_per_record = F.col("b.records") - (F.col("a.gaps") == F.col("b.gaps")).cast(
        "int"
    )
    counts_df = mask_pairs_df.groupBy(F.expr("a.gaps | b.gaps"), "pattern").agg(
        F.sum(F.col("a.records").cast("decimal(18,0)") * pairs_per_record)
    )
    # Use Python integers to avoid losing precision when differencing very large counts.
    cumulative_counts = np.zeros(
        (len(NULL_MASKS), len(AGREEMENT_PATTERNS)), dtype=object
    )
    for null_mask, pattern, ordered_pairs in counts_df.collect():
        cumulative_counts[null_mask, pattern] = int(ordered_pairs) // 2

    exact_counts = cumulative_counts.reshape(
        len(NULL_MASKS), *COMPARISON_LEVELS.values()
    )
    for axis in range(1, exact_counts.ndim):
        exact_counts = -np.diff(exact_counts, axis=axis, append=0)
    return exact_counts.reshape(cumulative_counts.shape).astype(float).clip(min=0)
