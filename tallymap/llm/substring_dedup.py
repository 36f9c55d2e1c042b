"""Exact substring deduplication of a corpus using partitioned suffix arrays.

1. Assign an anchor to every byte window. A window whose anchor occurs only once cannot be a duplicate.
2. Extract the remaining windows as regions, keyed by anchor group (`home`) so identical windows are co-located.
3. Hash the groups into small buckets (pools), then use each bucket's suffix array and Burrows-Wheeler transform
   to find the repeated windows.

A hot anchor has too many regions for one bucket. Its regions are deduplicated and then searched recursively
as a separate corpus, using longer, more selective anchors.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.llm.anchors import AnchorFinder
from tallymap.llm.batches import (
    Columns,
    lengths_to_offsets,
    map_batches,
    map_hash_buckets,
    is_run_start,
    concat_ranges,
    to_raw_bytes,
)
from tallymap.llm.burrows_wheeler import find_repeated_windows
from tallymap.llm.groups import join_summary
from tallymap.llm.tables import document_key, id_from_key, null_to_empty
from tallymap.session import materialize

MIN_BYTES = 400
POOL_BYTES = 2**19
HOT_ANCHOR_RUNS = 1000

# An anchor with few runs is grouped by a chunk of one text that contains it. Adjacent anchors of a duplicated
# passage then share a group, so the passage is shuffled as one region instead of several overlapping ones.
_SMALL_RUN_COUNT = 48
_CHUNK_BYTES = 8192

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def _key_type(texts: DataFrame) -> str:
    return texts.schema["key"].dataType.simpleString()


def _find_anchor_runs(
    texts: DataFrame, window_size: int, anchor_length: int
) -> DataFrame:
    def find_anchors(batch: pa.RecordBatch) -> Columns:
        finder, (data, offsets) = AnchorFinder(
            window_size, anchor_length
        ), to_raw_bytes(batch["data"])
        row_indices = [0]
        run_arrays = [np.empty((4, 0), np.int64)]
        for row in range(len(batch)):
            for runs in finder.runs(data[offsets[row] : offsets[row + 1]]):
                row_indices.append(row)
                run_arrays.append(runs)
        keys = batch["key"].take(
            np.repeat(row_indices, [runs.shape[1] for runs in run_arrays])
        )
        return dict(
            zip(
                ("anchor", "start", "windows", "places"),
                np.hstack(run_arrays),
                strict=True,
            ),
            key=keys,
        )

    schema = (
        f"key {_key_type(texts)}, anchor bigint, start int, windows int, places int"
    )
    return map_batches(texts, find_anchors, schema)


def _assign_anchor_groups(runs: DataFrame, crowded_runs: int) -> DataFrame:
    """Assign a group key (`home`) to each anchor that occurs more than once. Hot anchors get null."""
    chunk_hash = F.xxhash64("key", F.floor(F.col("start") / _CHUNK_BYTES))
    count = F.count("*")
    group_key = (
        F.when(count > crowded_runs, None)
        .when(count > _SMALL_RUN_COUNT, F.col("anchor"))
        .otherwise(F.min(chunk_hash))
    )
    anchors = runs.groupBy("anchor").agg(
        F.sum("places").alias("all_places"), group_key.alias("home")
    )
    return anchors.filter(F.col("all_places") > 1).drop("all_places")


def _cut_regions(batch: pa.RecordBatch) -> Columns:
    """Merge each text's consecutive runs in the same anchor group and extract their bytes.

    Hot anchor runs are not merged, so a passage yields identical regions wherever it occurs.
    """
    rows = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["runs"]).to_numpy()
    )
    starts, window_counts, group_keys = batch["runs"].flatten().flatten()
    starts, stops = starts.to_numpy(), pc.add(starts, window_counts).to_numpy()
    is_hot = group_keys.is_null().to_numpy(zero_copy_only=False)
    is_region_start = (
        is_run_start(rows)
        | is_run_start(group_keys.fill_null(0).to_numpy())
        | is_hot
        | (starts != np.roll(stops, 1))
    )
    rows, starts, ends = (
        rows[is_region_start],
        starts[is_region_start],
        stops[np.roll(is_region_start, -1)] + batch["window"][0].as_py() - 1,
    )

    texts = batch["data"].to_pylist()
    regions = [
        texts[row][start:end]
        for row, start, end in zip(rows, starts, ends, strict=True)
    ]
    return {
        "key": batch["key"].take(rows),
        "start": starts,
        "home": group_keys.filter(is_region_start),
        "data": regions,
    }


def _find_candidate_regions(
    texts: DataFrame, window_size: int, anchor_length: int, crowded_runs: int
) -> DataFrame:
    """Return regions (`key`, `start`, `home`, `data`) whose windows may repeat. No two regions share a window."""
    runs = materialize(_find_anchor_runs(texts, window_size, anchor_length))
    shared_runs = join_summary(
        runs, _assign_anchor_groups(runs, crowded_runs), "anchor"
    )
    runs_by_text = shared_runs.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "windows", "home"))).alias("runs")
    )
    with_runs = join_summary(texts, runs_by_text, "key").withColumn(
        "window", F.lit(window_size)
    )
    return map_batches(
        with_runs,
        _cut_regions,
        f"key {_key_type(texts)}, start int, home bigint, data binary",
    )


def _search_pools(regions: DataFrame, window_size: int, num_buckets: int) -> DataFrame:
    def search_bucket(bucket: pa.RecordBatch) -> Columns:
        encoded = bucket["data"].dictionary_encode()
        string_ids = encoded.indices.to_numpy()
        matched_ids, starts, ends = find_repeated_windows(
            encoded.dictionary.to_pylist(), np.bincount(string_ids), window_size
        )
        span_counts = np.bincount(matched_ids, minlength=len(encoded.dictionary))
        rows = np.repeat(np.arange(len(bucket)), span_counts[string_ids])
        span_indices = concat_ranges(
            lengths_to_offsets(span_counts)[string_ids], span_counts[string_ids]
        )
        offsets = bucket["start"].to_numpy()[rows]
        return {
            "key": bucket["key"].take(rows),
            "start": offsets + starts[span_indices],
            "end": offsets + ends[span_indices],
        }

    return map_hash_buckets(
        regions,
        F.xxhash64("home"),
        num_buckets,
        search_bucket,
        f"key {_key_type(regions)}, start int, end int",
    )


def _merge_spans(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    merged: list[dict[str, int]] = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _merge_spans_by_key(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans into one sorted `spans` array per `key`."""

    def merge_spans(batch: pa.RecordBatch) -> Columns:
        return {
            "key": batch["key"],
            "spans": list(map(_merge_spans, batch["spans"].to_pylist())),
        }

    sorted_spans = spans.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    return map_batches(
        sorted_spans, merge_spans, f"key {_key_type(spans)}, spans {_SPANS_TYPE}"
    )


def _search_hot_regions(
    regions: DataFrame,
    window_size: int,
    anchor_lengths: Sequence[int],
    crowded_runs: int,
) -> DataFrame:
    """Find repeated spans in hot anchor regions by deduplicating them and recursing with longer anchors.

    A region with an exact duplicate is repeated in full. When no longer anchors remain, each region is a single window.
    """
    hashed = regions.withColumn("region", F.unhex(F.sha2("data", 256)))
    region_counts = hashed.groupBy(F.col("region").alias("key"), "data").agg(
        F.count("*").alias("copies")
    )
    distinct = materialize(region_counts)
    spans = distinct.filter(F.col("copies") > 1).select(
        "key", F.lit(0).alias("start"), F.length("data").alias("end")
    )
    if anchor_lengths:
        spans = spans.unionByName(
            _find_repeated_spans(
                distinct.drop("copies"), window_size, anchor_lengths, crowded_runs
            )
        )
    region_spans = _merge_spans_by_key(spans).withColumnRenamed("key", "region")
    exploded = join_summary(hashed.drop("data"), region_spans, "region").withColumn(
        "span", F.explode("spans")
    )
    return exploded.select(
        "key",
        *(
            (F.col("start") + F.col("span")[bound]).alias(bound)
            for bound in ("start", "end")
        ),
    )


def _find_repeated_spans(
    texts: DataFrame, window_size: int, anchor_lengths: Sequence[int], crowded_runs: int
) -> DataFrame:
    """Return possibly overlapping spans (`key`, `start`, `end`) that cover the repeated windows of `data`."""
    regions = materialize(
        _find_candidate_regions(texts, window_size, anchor_lengths[0], crowded_runs)
    )
    is_hot = F.isnull("home")
    grouped_bytes, hot_count = regions.agg(
        F.sum(F.when(~is_hot, F.length("data"))), F.count_if(is_hot)
    ).first()
    spans = _search_pools(
        regions.filter(~is_hot), window_size, (grouped_bytes or 0) // POOL_BYTES + 1
    )
    if hot_count:
        spans = spans.unionByName(
            _search_hot_regions(
                regions.filter(is_hot), window_size, anchor_lengths[1:], crowded_runs
            )
        )
    return spans


def _cut_out(batch: pa.RecordBatch) -> Columns:
    removed_spans = [spans or [] for spans in batch["spans"].to_pylist()]
    retained_bytes = []
    for data, spans in zip(batch["data"].to_pylist(), removed_spans, strict=True):
        offsets = [
            0,
            *(span[bound] for span in spans for bound in ("start", "end")),
            len(data),
        ]
        retained_bytes.append(
            b"".join(
                data[start:end]
                for start, end in zip(offsets[::2], offsets[1::2], strict=True)
            )
        )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": pc.binary_length(batch["data"]),
        "removed": removed_spans,
        "kept": retained_bytes,
    }


def drop_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, crowded_runs: int = HOT_ANCHOR_RUNS
) -> DataFrame:
    """Remove every occurrence of each repeated substring of at least `min_bytes` bytes from the UTF-8 `text`.

    Returns one row per input row with `doc_id`, `n_bytes`, the maximal `removed` spans (`start`, `end`) and the
    `kept` bytes. Repeats are detected both within and across rows. A span boundary can split a multi-byte
    character, so `kept` is binary: use `make_valid_utf8` to read it as text.

    Null text is treated as empty, duplicate rows count as repeats, ids may be null or non-unique, and other columns
    are ignored. `crowded_runs` is the hot anchor threshold; it affects only partitioning, not the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    anchor_lengths = sorted(
        {min_bytes // 8 + 1, min_bytes - min_bytes // 12, min_bytes}
    )
    texts = docs.select(
        document_key().alias("key"), null_to_empty("text").cast("binary").alias("data")
    )
    spans = _find_repeated_spans(
        texts.filter(F.length("data") >= min_bytes),
        min_bytes,
        anchor_lengths,
        crowded_runs,
    )
    with_spans = join_summary(
        texts, _merge_spans_by_key(spans), "key", "left"
    ).withColumn("doc_id", id_from_key(F.col("key")))
    return map_batches(
        with_spans,
        _cut_out,
        f"doc_id bigint, n_bytes bigint, removed {_SPANS_TYPE}, kept binary",
    )
