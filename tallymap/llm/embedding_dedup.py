"""Find near-duplicate embeddings with multi-pass random-hyperplane LSH.

Each pass computes a bit signature per vector and sorts the signatures lexicographically, following
Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002). The sorted rows are split into
windows, and each window is compared with itself and the next. Verified pairs are unioned across passes.

A group of similar vectors can exceed any window size, so vectors with the same signature prefix (a run) are also
compared across all the windows they span, one pair of windows per task. This gives a known per-pass probability of
finding a pair, so the number of passes can be derived from the target recall. Close duplicates in a large group
are first assigned to a core, and windows containing only that core need not be compared with each other.
"""

import math
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.arrays import literal_array
from tallymap.llm.batches import (
    Columns,
    to_list_array,
    to_matrix,
    map_batches,
    map_groups,
)
from tallymap.llm.cores import exclude_same_core_pairs, build_core_links, find_cores
from tallymap.llm.groups import join_summary
from tallymap.llm.links import (
    LINK_SCHEMA,
    assign_clusters,
    build_distinct_nodes,
    summarize_pairs,
)
from tallymap.llm.tables import row_key
from tallymap.llm.vectors import is_normalizable, normalize_vectors
from tallymap.session import materialize, shuffle_partitions

MIN_COSINE = 0.93

_SIGNATURE_BITS = 48

# Identifies a run: the vectors with the same label, dimension and signature prefix in one pass.
_RUN_KEY = ("pass", "family", "leading")

# Prevents floating-point error from admitting a vector to a core.
_FLOAT_TOLERANCE = 1e-9


def passes_for_recall(min_cosine: float, prefix_bits: int, recall: float) -> int:
    """Return the number of passes needed for a pair at the threshold to share a prefix with probability `recall`."""
    collision_prob = (1 - math.acos(min_cosine) / math.pi) ** prefix_bits
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    )


def _with_signatures(nodes: DataFrame, num_passes: int, seed: int) -> DataFrame:
    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        dims = pc.list_value_length(batch["embedding"]).to_numpy()
        signatures = np.empty((len(batch), num_passes), np.int64)
        for dim in np.unique(dims):
            indices = np.flatnonzero(dims == dim)
            vectors = normalize_vectors(batch["embedding"].take(indices))
            for pass_id in range(num_passes):
                hyperplanes = np.random.default_rng([seed, pass_id]).standard_normal(
                    (dim, _SIGNATURE_BITS)
                )
                signatures[indices, pass_id] = (vectors @ hyperplanes > 0) @ (
                    1 << np.arange(_SIGNATURE_BITS)
                )
        signature_lists = to_list_array(
            signatures.ravel(), num_passes * np.arange(len(batch) + 1)
        )
        return dict(
            zip(batch.column_names, batch.columns, strict=True),
            signatures=signature_lists,
        )

    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in nodes.dtypes)
    return map_batches(
        nodes, compute_signatures, f"{input_schema}, signatures array<bigint>"
    )


def _explode_signatures(hashed_nodes: DataFrame, suffix_bits: int) -> DataFrame:
    """Return one row per node and `pass` with the `signature` and its prefix (`leading`), dropping the embedding."""
    entries = hashed_nodes.select(
        "*", F.posexplode("signatures").alias("pass", "signature")
    )
    return entries.withColumn("leading", F.shiftright("signature", suffix_bits)).drop(
        "signatures", "embedding"
    )


def _find_vector_cores(
    hashed_nodes: DataFrame, min_cosine: float, window: int, suffix_bits: int
) -> DataFrame:
    """Find cores in runs larger than two windows, grouping each node by the minimum node hash across those runs.

    A group's center is the mean of the best-connected sampled vector's neighbors in the sample, which excludes outliers.
    """
    min_core_cosine = math.cos(math.acos(min_cosine) / 2) + _FLOAT_TOLERANCE

    def is_near_center(block: pa.RecordBatch, sample_indices: np.ndarray) -> np.ndarray:
        vectors = normalize_vectors(block["embedding"])
        adjacency = vectors[sample_indices] @ vectors[sample_indices].T >= min_cosine
        center = vectors[sample_indices[adjacency[adjacency.sum(axis=1).argmax()]]].sum(
            axis=0
        )
        return vectors @ center > min_core_cosine * np.linalg.norm(center)

    entries = _explode_signatures(hashed_nodes, suffix_bits)
    run_stats = entries.groupBy(*_RUN_KEY).agg(
        F.count("*").alias("size"), F.min(F.xxhash64("node")).alias("crowd")
    )
    oversized_runs = join_summary(
        entries, run_stats.filter(F.col("size") > 2 * window), _RUN_KEY
    )
    node_groups = oversized_runs.groupBy("node").agg(
        F.min("crowd").alias("crowd"), F.lit(1).alias("weight")
    )
    members = materialize(
        node_groups.join(hashed_nodes.select("node", "copies", "embedding"), "node")
    )
    return find_cores(members, is_near_center, 2 * window)


def _assign_windows(entries: DataFrame, window: int) -> DataFrame:
    """Assign each entry a `window`, with cores first in each run. The total order makes this independent of partitioning."""
    sort_keys = (*_RUN_KEY, F.asc_nulls_last("core"), "signature", "node")
    # The lower 33 bits of this id hold the row's index within its partition.
    position_columns = {
        "partition": F.spark_partition_id(),
        "offset": F.monotonically_increasing_id() % 2**33,
    }
    sorted_entries = entries.repartitionByRange(
        shuffle_partitions(entries.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    indexed = materialize(sorted_entries.withColumns(position_columns))
    partition_sizes = dict(indexed.groupBy("partition").count().collect())
    partition_offsets = accumulate(
        (
            partition_sizes.get(partition, 0)
            for partition in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    position = literal_array(partition_offsets, "bigint")[F.col("partition")] + F.col(
        "offset"
    )
    return indexed.select(
        *_RUN_KEY,
        "core",
        "node",
        F.call_function("div", position, F.lit(window)).alias("window"),
    )


def _build_tiles(
    hashed_nodes: DataFrame, pass_ids: range, window: int, suffix_bits: int
) -> DataFrame:
    """Replicate each node to every window pair (`lower`, `upper`) in which it is compared.

    A node is compared with both adjacent windows and every window of its run. For members of the run's first core,
    that range starts at the core's last window instead.
    """
    entries = _assign_windows(
        _explode_signatures(hashed_nodes, suffix_bits).filter(
            F.col("pass").isin(*pass_ids)
        ),
        window,
    )
    window_id = F.col("window")
    first_core = F.min(
        F.when(
            F.isnotnull("core"), F.struct("core", (-window_id).alias("negated_window"))
        )
    )
    run_bounds = entries.groupBy(*_RUN_KEY).agg(
        F.min(window_id).alias("first"),
        F.max(window_id).alias("last"),
        first_core["core"].alias("lead_core"),
        (-first_core["negated_window"]).alias("lead_end"),
    )
    start = F.when(F.col("core") == F.col("lead_core"), F.col("lead_end")).otherwise(
        F.col("first")
    )
    window_ranges = join_summary(entries, run_bounds, _RUN_KEY).select(
        "node", "pass", "window", start.alias("start"), "last"
    )
    other_windows = F.array_remove(
        F.array_union(
            F.sequence("start", "last"), F.array(window_id - 1, window_id + 1)
        ),
        window_id,
    )
    window_pairs = window_ranges.join(hashed_nodes, "node").withColumn(
        "other", F.explode(other_windows)
    )
    tiles = window_pairs.withColumns(
        {"lower": F.least(window_id, "other"), "upper": F.greatest(window_id, "other")}
    )
    return tiles.drop("start", "last", "other")


def _verify_candidate_pairs(
    tiles: DataFrame, min_cosine: float, suffix_bits: int
) -> DataFrame:
    """Return the verified links outside the cores, without double-counting pairs across passes.

    A pair is counted in the first pass where its signature prefixes match. The rare pairs that never match but were
    sorted next to each other by chance are emitted individually and flagged `is_stray` for later deduplication.
    """

    def compare_windows(tile: pa.RecordBatch) -> Columns:
        lower, upper, current_pass = (
            tile[name][0].as_py() for name in ("lower", "upper", "pass")
        )
        tile = tile.sort_by("window")
        vectors = normalize_vectors(tile["embedding"])
        lower_size = np.count_nonzero(tile["window"].to_numpy() == lower)
        left, right = np.nonzero(vectors[:lower_size] @ vectors.T >= min_cosine)
        pair_mask = right > left if upper == lower + 1 else right >= lower_size
        left, right = exclude_same_core_pairs(tile, left[pair_mask], right[pair_mask])

        first_matching_pass = np.full(len(left), -1)
        for pass_id, prefixes in reversed(
            list(enumerate(to_matrix(tile["signatures"]).T >> suffix_bits))
        ):
            first_matching_pass[prefixes[left] == prefixes[right]] = pass_id
        is_first_match = first_matching_pass == current_pass
        is_incidental = first_matching_pass < 0

        summary = summarize_pairs(tile, left[is_first_match], right[is_first_match])
        src = np.append(left[is_incidental], right[is_incidental])
        dst = np.append(right[is_incidental], left[is_incidental])
        incidental_links = (
            tile["node"].take(src),
            tile["node"].take(dst),
            tile["copies"].take(dst),
        )
        columns = {
            name: pa.concat_arrays([summary[name], values])
            for name, values in zip(summary, incidental_links, strict=True)
        }
        return columns | {
            "is_stray": np.repeat([False, True], [len(summary["node"]), len(src)])
        }

    keys = ("pass", "family", "lower", "upper")
    return map_groups(tiles, keys, compare_windows, f"{LINK_SCHEMA}, is_stray boolean")


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = 0.9999,
    window: int = 256,
    passes_at_once: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `vec_id`, `embedding` and `label`.

    Rows are linked if their labels match and their double-precision cosine similarity is at least `min_cosine`.
    A pair at the threshold is found with probability `recall`, and more similar pairs with higher probability. Each
    connected component is identified by its smallest id, and that row is kept. Each pass shuffles every vector
    twice, and `passes_at_once` limits the number of concurrent passes.

    Rows with a null label or a vector that cannot be normalized are never linked, nor are vectors of different
    dimensions. Duplicate rows are linked to each other. Ids need not be unique, null ids sort last, and other
    columns are ignored.
    """
    if not (
        -1 < min_cosine <= 1 and 0 < recall < 1 and min(window, passes_at_once) > 0
    ):
        raise ValueError(
            "Expected -1 < min_cosine <= 1, 0 < recall < 1, and a positive window and number of passes."
        )
    hashes = (
        F.xxhash64(F.lit(half), "label", "embedding").alias(half)
        for half in ("high", "low")
    )
    members = vectors.select(
        row_key("vec_id", "label", "embedding").alias("key"),
        F.when(
            F.isnotnull("label") & is_normalizable("embedding"), F.struct(*hashes)
        ).alias("fingerprint"),
        F.xxhash64("label", F.size("embedding")).alias("family"),
        "embedding",
    )
    nodes = materialize(build_distinct_nodes(members, "family", "embedding"))

    max_family_size = (
        nodes.groupBy("family").count().agg(F.max("count")).first()[0] or 1
    )
    prefix_bits = ((max_family_size - 1) // window).bit_length()
    num_passes = passes_for_recall(min_cosine, prefix_bits, recall)
    suffix_bits = _SIGNATURE_BITS - prefix_bits
    hashed_nodes = materialize(
        _with_signatures(nodes.drop("fingerprint"), num_passes, seed)
    )
    cores = _find_vector_cores(hashed_nodes, min_cosine, window, suffix_bits)
    hashed_nodes = materialize(
        hashed_nodes.join(cores.select("node", "core"), "node", "left")
    )

    pass_batches = (
        range(num_passes)[start : start + passes_at_once]
        for start in range(0, num_passes, passes_at_once)
    )
    tile_batches = (
        _build_tiles(hashed_nodes, pass_ids, window, suffix_bits)
        for pass_ids in pass_batches
    )
    verified = reduce(
        DataFrame.union,
        (
            materialize(_verify_candidate_pairs(tiles, min_cosine, suffix_bits))
            for tiles in tile_batches
        ),
    )
    links = (
        verified.filter(~F.col("is_stray"))
        .union(verified.filter("is_stray").distinct())
        .drop("is_stray")
    )
    return assign_clusters(
        members.select("key", "fingerprint"),
        nodes,
        links.unionByName(build_core_links(cores)),
    ).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        F.coalesce(F.col("id") == F.col("class_id"), "kept").alias("kept"),
    )
