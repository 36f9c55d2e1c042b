"""Approximate nearest neighbor search by cosine similarity, using a small random projection index.

The search follows Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional
Euclidean Space with a Tiny Index" (2014). Unit vectors are projected onto a few Gaussian (2-stable)
directions, which multiplies a squared distance by a chi-square variable. A kd-tree yields candidates in order
of projected distance. Each is scored on its full vector, and the search stops once a better neighbor is
unlikely to have a larger projected distance.

The corpus is hash-partitioned into shards and the queries into blocks. Each task searches one shard for one
block, and the per-shard top-k results are merged.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymap.llm.batches import Columns, map_groups
from tallymap.llm.kd_tree import KdTree
from tallymap.llm.tables import ROW_KEY_TYPE, row_key
from tallymap.llm.vectors import is_normalizable, normalize_vectors

# Prevents early termination on vectors that tie with the k-th neighbor up to rounding error.
_FLOAT_TOLERANCE = 1e-12


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection. `probability` must be less than 1."""

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class ProjectedIndex:
    """An index of one shard's unit vectors, backed by a kd-tree over their random projections."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, dimensions: int, seed: int
    ) -> None:
        self._ids, self._vectors = ids, vectors
        self._directions = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1], dimensions)
        )
        self._tree = KdTree(vectors @ self._directions)

    def search(
        self, query_id: int, query: np.ndarray, k: int, max_distortion: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the top `k` neighbors, excluding `query_id`.

        Assumes the projection scales squared distances by at most `max_distortion`.
        """
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for rows, squared_radius in self._tree.nearest_first(query @ self._directions):
            # Unlike a matrix product, einsum rounds identical vectors the same way regardless of row position.
            cosines = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)
            mask = (self._ids[rows] != query_id) & (
                cosines >= (scores[-1] if len(scores) == k else -np.inf)
            )
            ids = np.concatenate([ids, self._ids[rows[mask]]])
            scores = np.concatenate([scores, cosines[mask]])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(scores) == k and squared_radius > max_distortion * (
                2 - 2 * scores[-1] + _FLOAT_TOLERANCE
            ):
                break
        return ids, scores


def _shard_and_replicate(
    vectors: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash each distinct valid vector into `bucket_col` and replicate it once per value of `replica_col`."""
    valid = (
        vectors.filter(F.isnotnull("vec_id") & is_normalizable("embedding"))
        .select("vec_id", "embedding")
        .distinct()
    )
    key = row_key("vec_id", "embedding")
    bucketed = valid.select(
        key.alias("key"),
        "embedding",
        F.pmod(F.xxhash64(key), F.lit(num_buckets)).alias(bucket_col),
    )
    return bucketed.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )


def find_nearest_neighbors(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    confidence: float = 0.98,
    dimensions: int = 12,
    shard_rows: int = 8192,
    block_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return each query's `k` nearest corpus vectors as `query_id`, one-based `rank`, `vec_id` and exact cosine `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Each true neighbor is found with
    probability at least `confidence`. Ties are broken by the smaller id, and a query never matches its own id.
    Rows with a null id or an embedding that cannot be normalized are skipped, and only vectors of equal dimension
    are compared. Rows are deduplicated, but different vectors sharing an id are treated separately in both inputs.
    A query with fewer than `k` candidates returns all of them.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError("k must be positive, and confidence between 0 and 1.")
    max_distortion = chi_square_quantile(confidence, dimensions)

    def search_shard(group: pa.RecordBatch) -> Columns:
        query_batch = group.filter(group["is_query"])
        corpus_batch = group.filter(pc.invert(group["is_query"]))
        if not len(query_batch) or not len(corpus_batch):
            return {"query": [], "vec_id": [], "score": []}
        ids = corpus_batch["key"].field("id").to_numpy()
        vectors = normalize_vectors(corpus_batch["embedding"])
        index = ProjectedIndex(ids, vectors, dimensions, seed)
        query_rows = zip(
            query_batch["key"].field("id").to_numpy(),
            normalize_vectors(query_batch["embedding"]),
            strict=True,
        )
        neighbor_ids, scores = zip(
            *(
                index.search(query_id, query, k, max_distortion)
                for query_id, query in query_rows
            ),
            strict=True,
        )
        return {
            "query": query_batch["key"].take(
                np.repeat(np.arange(len(query_batch)), list(map(len, neighbor_ids)))
            ),
            "vec_id": np.concatenate(neighbor_ids),
            "score": np.concatenate(scores),
        }

    num_shards = corpus.count() // shard_rows + 1
    num_blocks = queries.count() // block_rows + 1
    corpus_shards = _shard_and_replicate(
        corpus, "shard", num_shards, "block", num_blocks
    ).withColumn("is_query", F.lit(False))
    query_blocks = _shard_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).withColumn("is_query", F.lit(True))
    candidates = map_groups(
        corpus_shards.unionByName(query_blocks).withColumn(
            "length", F.size("embedding")
        ),
        ("shard", "block", "length"),
        search_shard,
        f"query {ROW_KEY_TYPE}, vec_id bigint, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select(
        F.col("query.id").alias("query_id"), rank.alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)
