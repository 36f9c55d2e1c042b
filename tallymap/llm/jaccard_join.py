"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

Documents with identical n-gram sets are collapsed into one node. Band hashes are shuffled to find bucket
collisions, and candidate pairs are verified against their full sets. Three optimizations keep this cheap:

* Similar nodes share many buckets. Each bucket is assigned to an owner, the member with the smallest hash, so
  a text is shuffled once per owner instead of once per band.
* Each owner's candidates are partitioned into blocks of bounded size. A task compares two blocks and emits one
  row per node rather than one per pair.
* Buckets larger than a block are pruned first, without losing links. Close duplicates form a core, whose pairs
  need no comparison. Texts that only share a passage have too many unique shingles to reach the threshold and
  are filtered out. Only the remaining texts are compared with the whole bucket.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.rates import or_zero
from tallymap.llm.batches import Columns, map_batches, map_groups
from tallymap.llm.cores import exclude_same_core_pairs, build_core_links, find_cores
from tallymap.llm.groups import join_summary
from tallymap.llm.links import (
    LINK_SCHEMA,
    assign_clusters,
    build_distinct_nodes,
    summarize_pairs,
)
from tallymap.llm.minhash import (
    MAX_BANDS,
    BandHasher,
    choose_banding,
    compute_intersection_sizes,
    hash_shingles,
)
from tallymap.llm.tables import (
    ROW_KEY_TYPE,
    document_key,
    wrap_with_document_key,
    null_to_empty,
)
from tallymap.session import materialize

# Base weight of a text when sizing blocks. Each shingle adds one.
_TEXT_WEIGHT = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose `words`-word shingle sets have a Jaccard similarity of at least `threshold`.

    A pair at the threshold is found with probability `recall`, and more similar pairs with higher probability.
    Pairs below the threshold are never linked. `block_documents` only affects how the work is partitioned.
    """

    threshold: float = 0.8
    words: int = 5
    recall: float = 0.9999
    max_hashes: int = 192
    block_documents: int = 500
    seed: int = 0

    @property
    def block_weight(self) -> int:
        """The weight budget for the texts in one block."""
        return self.block_documents * _TEXT_WEIGHT

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the hashed shingles of each text."""
        return [hash_shingles(text, self.words) for text in texts.to_pylist()]

    def band_hasher(self) -> BandHasher:
        """Build a band hasher that meets the target recall."""
        return BandHasher(
            *choose_banding(self.threshold, self.recall, self.max_hashes), self.seed
        )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    band_hasher = config.band_hasher()

    def sketch_texts(batch: pa.RecordBatch) -> Columns:
        shingle_sets = config.shingle_sets(batch["text"])
        return {
            "key": batch["key"],
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
            "weight": [_TEXT_WEIGHT + len(shingles) for shingles in shingle_sets],
            "bands": [
                band_hasher(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
        }

    schema = f"key {ROW_KEY_TYPE}, fingerprint binary, weight int, bands array<bigint>"
    return map_batches(texts, sketch_texts, schema)


def _find_colliding_nodes(
    nodes: DataFrame, texts: DataFrame, block_weight: int
) -> DataFrame:
    """Return nodes that share a bucket, with their `text`, shared `buckets`, and a `crowd` id if any bucket is oversized.

    The id is the smallest owner of the node's oversized buckets. Almost all near-duplicates of a text collide with
    that owner in some band.
    """
    entries = nodes.select(
        "node", "copies", "weight", F.posexplode("bands").alias("band", "bucket")
    )
    bucket_stats = entries.groupBy("bucket").agg(
        (F.count("*") > 1).alias("is_shared"),
        (F.sum("weight") > block_weight).alias("is_crowded"),
        F.min(F.xxhash64("node")).alias("owner"),
    )
    return (
        join_summary(entries, bucket_stats.filter("is_shared"), "bucket")
        .groupBy("node")
        .agg(
            *(F.first(name).alias(name) for name in ("copies", "weight")),
            F.collect_list(F.struct("band", "owner", "is_crowded")).alias("buckets"),
            F.min(F.when(F.col("is_crowded"), F.col("owner"))).alias("crowd"),
        )
        .join(texts.withColumnRenamed("key", "node").dropDuplicates(["node"]), "node")
    )


def _find_shingle_cores(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find cores, using the shingles present in a majority of each group's sample as its center.

    Two sets are linked if their symmetric difference is at most `max_diff_ratio` of their combined size. This is
    guaranteed when each differs from the center by less than that fraction of its own size.
    """
    max_diff_ratio = (1 - config.threshold) / (1 + config.threshold)

    def is_near_center(block: pa.RecordBatch, sample_indices: np.ndarray) -> np.ndarray:
        shingle_sets = config.shingle_sets(block["text"])
        shingles, counts = np.unique(
            np.concatenate([shingle_sets[row] for row in sample_indices]),
            return_counts=True,
        )
        center = shingles[2 * counts > len(sample_indices)]
        sizes = np.array(list(map(len, shingle_sets)))
        return (
            sizes
            + len(center)
            - 2 * compute_intersection_sizes(shingle_sets, [center])[:, 0]
            < max_diff_ratio * sizes
        )

    return find_cores(nodes, is_near_center, config.block_weight)


def _find_isolated_nodes(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return nodes that share too few shingles with all other nodes combined to reach the threshold with any of them."""

    def extract_shingles(batch: pa.RecordBatch) -> Columns:
        shingle_sets = config.shingle_sets(batch["text"])
        return {
            "node": batch["node"],
            "shingles": [shingles.view(np.int64) for shingles in shingle_sets],
        }

    node_shingles = map_batches(
        nodes.select("node", "text"),
        extract_shingles,
        f"node {ROW_KEY_TYPE}, shingles array<bigint>",
    )
    exploded = node_shingles.select(
        "node.*",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    node_aggs = (F.min(name).alias(name) for name in ("id", "content", "size"))
    unique_shingles = (
        exploded.groupBy("shingle")
        .agg(F.count("*").alias("holders"), *node_aggs)
        .filter(F.col("holders") == 1)
    )
    shared_fraction = ((F.min("size") - F.count("*")) / F.min("size")).alias(
        "shared_part"
    )
    node_overlap = unique_shingles.groupBy(F.struct("id", "content").alias("node")).agg(
        shared_fraction
    )
    return node_overlap.filter(F.col("shared_part") < config.threshold).select(
        "node", F.lit(True).alias("is_loner")
    )


def _build_candidates(
    colliding_nodes: DataFrame, cores: DataFrame, isolated_nodes: DataFrame
) -> DataFrame:
    """Return one row per node and bucket `owner`, with the node's `core` and an `owned_bands` bitmask."""
    annotated = colliding_nodes.join(cores.select("node", "core"), "node", "left").join(
        isolated_nodes, "node", "left"
    )
    eligible_buckets = F.filter(
        "buckets", lambda bucket: F.isnull("is_loner") | ~bucket["is_crowded"]
    )
    owned_bands = F.aggregate(
        F.filter("buckets", lambda bucket: bucket["owner"] == F.col("owner"))["band"],
        F.lit(0).cast("bigint"),
        lambda acc, band: acc
        + F.call_function("shiftleft", F.lit(1).cast("bigint"), band),
    )
    candidates = annotated.withColumn(
        "owner", F.explode(F.array_distinct(eligible_buckets["owner"]))
    )
    return candidates.select(
        "owner", "node", "copies", "weight", "core", owned_bands.alias("owned_bands")
    )


def _build_tiles(
    candidates: DataFrame, texts: DataFrame, block_weight: int
) -> DataFrame:
    """Replicate each candidate's text to every block pair (`lower`, `upper`) in which it is compared.

    Each owner's largest core gets dedicated blocks, numbered after the outer blocks and compared only with them.
    """
    core_weights = candidates.groupBy("owner", "core").agg(
        F.sum("weight").alias("weight")
    )
    largest_core = F.max(F.when(F.isnotnull("core"), F.struct("weight", "core")))
    block_counts = core_weights.groupBy("owner").agg(
        largest_core["core"].alias("largest_core"),
        F.ceil(or_zero(largest_core["weight"]) / block_weight).alias("core_blocks"),
        F.ceil(
            (F.sum("weight") - or_zero(largest_core["weight"])) / block_weight
        ).alias("outer_blocks"),
    )

    in_core = F.col("core") == F.col("largest_core")
    node_hash = F.xxhash64("owner", "node")
    outer_blocks = F.col("outer_blocks")
    block = F.when(in_core, outer_blocks + F.pmod(node_hash, "core_blocks")).otherwise(
        F.pmod(node_hash, outer_blocks)
    )
    blocks_to_compare = F.when(in_core, outer_blocks).otherwise(
        outer_blocks + F.col("core_blocks")
    )
    return (
        join_summary(candidates, block_counts.filter(outer_blocks > 0), "owner")
        .join(texts, "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks_to_compare - 1)))
        .withColumns(
            {
                "block": block,
                "lower": F.least(block, "other"),
                "upper": F.greatest(block, "other"),
            }
        )
        .select(
            "owner",
            "lower",
            "upper",
            "block",
            "node",
            "copies",
            "core",
            "owned_bands",
            "text",
        )
    )


def _verify_candidate_pairs(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the verified links outside the cores, counting each pair once under the owner of its first shared bucket."""
    band_hasher = config.band_hasher()

    def compare_blocks(tile: pa.RecordBatch) -> Columns:
        blocks = tile["block"].to_numpy()
        lower, upper = (
            np.flatnonzero(blocks == tile[side][0].as_py())
            for side in ("lower", "upper")
        )
        if not len(lower) or not len(upper):
            return {"node": [], "partner": [], "links": []}
        shingle_sets = config.shingle_sets(tile["text"])

        bands = np.stack([band_hasher(shingles) for shingles in shingle_sets])
        band_matches = bands[lower, None] == bands[upper]
        first_matching_band = np.where(
            band_matches.any(axis=2), band_matches.argmax(axis=2), MAX_BANDS
        )
        is_owned = (
            tile["owned_bands"].to_numpy()[lower, None] >> first_matching_band & 1 == 1
        )
        if tile["lower"][0] == tile["upper"][0]:
            is_owned = np.triu(is_owned, 1)

        sizes = np.array(list(map(len, shingle_sets)))
        intersections = compute_intersection_sizes(
            [shingle_sets[row] for row in lower], [shingle_sets[row] for row in upper]
        )
        jaccard = intersections / (sizes[lower, None] + sizes[upper] - intersections)
        left, right = np.nonzero(is_owned & (jaccard >= config.threshold))
        return summarize_pairs(
            tile, *exclude_same_core_pairs(tile, lower[left], upper[right])
        )

    return map_groups(tiles, ("owner", "lower", "upper"), compare_blocks, LINK_SCHEMA)


def _compute_cluster_assignments(
    docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    texts = docs.select(
        document_key().alias("key"), null_to_empty("text").alias("text")
    )
    sketches = materialize(_compute_sketches(texts, config))
    nodes = materialize(build_distinct_nodes(sketches, "weight", "bands"))
    colliding_nodes = materialize(
        _find_colliding_nodes(nodes, texts, config.block_weight)
    )

    oversized_bucket_nodes = colliding_nodes.dropna(subset="crowd").drop("buckets")
    cores = _find_shingle_cores(oversized_bucket_nodes, config)
    candidates = materialize(
        _build_candidates(
            colliding_nodes, cores, _find_isolated_nodes(oversized_bucket_nodes, config)
        )
    )

    tiles = _build_tiles(
        candidates, colliding_nodes.select("node", "text"), config.block_weight
    )
    links = _verify_candidate_pairs(tiles, config).unionByName(build_core_links(cores))
    return assign_clusters(sketches.select("key", "fingerprint"), nodes, links)


def cluster_similar_documents(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the smallest id in the connected component), `n_links` and `kept` for each row.

    Texts that are null or contain no words are never linked. Duplicate rows are linked to each other. Ids need not
    be unique, null ids sort last, and columns other than `doc_id` and `text` are ignored.
    """
    return _compute_cluster_assignments(docs, config).select(
        F.col("id").alias("doc_id"), "class_id", "n_links", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster from `cluster_similar_documents`, preserving all columns regardless of their names."""
    duplicate_keys = (
        _compute_cluster_assignments(docs, config)
        .filter(~F.col("kept"))
        .select(F.col("key").alias("document"))
        .distinct()
    )
    # Break ties deterministically between rows with the same id and text.
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    distinct_docs = (
        wrap_with_document_key(docs)
        .groupBy("document")
        .agg(F.min_by("row", tiebreaker).alias("row"))
    )
    return distinct_docs.join(duplicate_keys, "document", "left_anti").select("row.*")
