"""Pack documents into training sequences of several allowed lengths.

Documents are split only when they exceed the maximum length, as in Ding et al., "Fewer Truncations Improve
Language Modeling" (2024). The chunks are hash-partitioned into buckets of a fixed target size, and each bucket
is packed with best-fit decreasing. A chunk that fits no existing sequence opens one of the length with the lowest
cost per token. Finally, each sequence is resized to the cheapest length that holds its contents.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.llm.batches import (
    Columns,
    to_list_array,
    lengths_to_offsets,
    from_raw_bytes,
    map_batches,
    map_hash_buckets,
    concat_ranges,
    to_raw_bytes,
)
from tallymap.llm.groups import split_copy_ranges, explode_copy_ranges
from tallymap.llm.tables import null_to_empty
from tallymap.llm.tokens import Tokenizer

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
BUCKET_BYTES = 8 * 2**20

# Per-row overhead excluding the text, so that buckets of very short documents are also bounded.
_ROW_BYTES = 64

_PIECE_SCHEMA = "doc_id bigint, document bigint, first_copy bigint, last_copy bigint, start bigint, tokens binary"
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, capacity int, n_tokens int, doc_ids array<bigint>, copies array<bigint>, "
    "piece_starts array<bigint>, piece_lengths array<int>, input_ids array<int>"
)


def compute_training_costs(
    lengths: Iterable[int], overhead: int = 128, attention_parity: int = 32768
) -> dict[int, float]:
    """Return the training cost of each sequence length, in tokens.

    The cost is the length plus a fixed `overhead` and an attention term that equals the length at `attention_parity`.
    """
    return {
        length: overhead + length * (1 + length / attention_parity)
        for length in lengths
    }


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int]]:
    """Run best-fit bin packing in input order, returning each item's bin index and each bin's final capacity."""
    sizes, remaining_tokens = sorted(costs), sum(lengths)
    bin_ids: list[int] = []
    bin_loads: list[int] = []
    open_bins: list[tuple[int, int]] = []
    for length in lengths:
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            _, free_space = min(
                (costs[size] / min(size, remaining_tokens), size)
                for size in sizes
                if size >= length
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
        bin_ids.append(bin_id)
        bin_loads[bin_id] += length
        remaining_tokens -= length
    return bin_ids, [
        min((size for size in sizes if size >= load), key=costs.get)
        for load in bin_loads
    ]


def _tokenize_and_chunk(
    texts: DataFrame, tokenizer: Tokenizer, max_length: int, token_dtype: np.dtype
) -> DataFrame:
    """Return the `tokens` of each document copy in chunks of at most `max_length`. Copies are tokenized together."""

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        tokens, offsets = tokenizer.encode(batch["text"])
        counts = -(-np.diff(offsets) // max_length)
        rows = np.repeat(np.arange(len(batch)), counts)
        starts = concat_ranges(np.zeros_like(counts), counts) * max_length
        byte_offsets = (
            np.append(offsets[rows] + starts, len(tokens)) * token_dtype.itemsize
        )
        passthrough = {
            name: batch[name].take(rows)
            for name in ("doc_id", "document", "first_copy", "last_copy")
        }
        return passthrough | {
            "start": starts,
            "tokens": from_raw_bytes(
                pa.binary(), tokens.astype(token_dtype), byte_offsets
            ),
        }

    distinct_docs = texts.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    copy_ranges = split_copy_ranges(
        distinct_docs.withColumn("document", F.xxhash64("doc_id", "text"))
    )
    return explode_copy_ranges(map_batches(copy_ranges, chunk_batch, _PIECE_SCHEMA))


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] | None = None,
    pool_bytes: int = BUCKET_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Pack a table with `doc_id` and `text` into one row per training sequence.

    `costs` maps each allowed length to its cost, and defaults to `compute_training_costs(SEQUENCE_LENGTHS)`.
    Each sequence has a `sequence_id`, a `capacity`, and `n_tokens` unpadded `input_ids`. Its chunks are described
    in order by `doc_ids`, `copies`, `piece_starts` (token offsets within the document) and `piece_lengths`.

    Every row is packed: duplicate rows get zero-based copy indices, null or empty text yields only the end-of-text
    token, and null ids are preserved. Other columns are ignored. The result is independent of input partitioning.
    """
    costs = compute_training_costs(SEQUENCE_LENGTHS) if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "At least one sequence length is needed, and all must be positive."
        )
    token_dtype = np.min_scalar_type(tokenizer.end_of_text)

    def pack_bucket(bucket: pa.RecordBatch) -> Columns:
        bucket = bucket.sort_by([("length", "descending"), ("lot", "ascending")])
        bin_ids, capacities = pack_best_fit(bucket["length"].to_pylist(), costs)
        bucket = bucket.take(np.argsort(bin_ids, kind="stable"))
        bin_offsets = lengths_to_offsets(np.bincount(bin_ids))
        token_bytes, byte_offsets = to_raw_bytes(bucket["tokens"])
        token_offsets = byte_offsets[bin_offsets] // token_dtype.itemsize

        # Bins were opened longest chunk first, so shuffle them to avoid biasing the training order.
        bucket_id = bucket["pool"][0].as_py()
        permutation = np.random.default_rng([seed, bucket_id]).permutation(
            len(capacities)
        )
        sequences = {
            "capacity": pa.array(capacities),
            "n_tokens": pa.array(np.diff(token_offsets)),
            "doc_ids": to_list_array(bucket["doc_id"], bin_offsets),
            "copies": to_list_array(bucket["copy"], bin_offsets),
            "piece_starts": to_list_array(bucket["start"], bin_offsets),
            "piece_lengths": to_list_array(bucket["length"], bin_offsets),
            "input_ids": to_list_array(
                token_bytes.view(token_dtype).astype(np.int32), token_offsets
            ),
        }
        ids = {"sequence_id": (bucket_id << 32) + np.arange(len(capacities))}
        return ids | {
            name: values.take(permutation) for name, values in sequences.items()
        }

    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    num_buckets = (
        texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    ) // pool_bytes + 1
    chunk_hash = F.xxhash64(F.lit(seed), "document", "copy", "start")
    length = (F.length("tokens") / token_dtype.itemsize).cast("int")
    chunks = _tokenize_and_chunk(texts, tokenizer, max(costs), token_dtype).withColumns(
        {"lot": chunk_hash, "length": length}
    )
    return map_hash_buckets(
        chunks.drop("document"),
        F.col("lot"),
        num_buckets,
        pack_bucket,
        _SEQUENCE_SCHEMA,
    )
