import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallymap.llm import queries
from tallymap.llm.kd_tree import KdTree
from tallymap.llm.neighbors import (
    ProjectedIndex,
    chi_square_quantile,
    find_nearest_neighbors,
)
from tallymap.session import literal_table
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def assert_recall(result, vectors, query_ids):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-cosines[query_id])[:5]
    }
    rows = sorted(result.collect())
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score))
    assert [row.score for row in rows] == pytest.approx(
        [cosines[row.query_id, row.vec_id] for row in rows], abs=1e-12
    )
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.95 * len(ground_truth)


@pytest.mark.parametrize(
    ("probability", "degrees", "value"),
    [(0.95, 1, 3.841), (0.99, 12, 26.217), (0.5, 7, 6.346)],
)
def test_chi_square_quantiles(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)


def test_kd_tree_yields_all_points_in_distance_order():
    points = np.random.default_rng(0).standard_normal((3000, 3)).round(1)
    distances = ((points - points[0]) ** 2).sum(axis=1)
    order = np.concatenate(
        [indices for indices, _ in KdTree(points).nearest_first(points[0])]
    )
    assert (
        sorted(order) == list(range(3000))
        and (np.diff(distances[order]) > -1e-12).all()
    )


def test_search_terminates_early_on_clustered_data(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = np.repeat(
        rng.standard_normal((200, 32)), 30, axis=0
    ) + 0.1 * rng.standard_normal((6000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    visited, nearest_first = [], KdTree.nearest_first

    def nearest_first_spy(tree, point):
        for indices, distance_bound in nearest_first(tree, point):
            visited.extend(indices)
            yield indices, distance_bound

    monkeypatch.setattr(KdTree, "nearest_first", nearest_first_spy)
    neighbor_ids, _ = ProjectedIndex(np.arange(6000), vectors, 12, 0).search(
        0, vectors[0], 5, chi_square_quantile(0.98, 12)
    )
    assert (
        list(neighbor_ids) == list(np.argsort(-vectors @ vectors[0])[1:6])
        and len(visited) < 600
    )


def test_recall_across_shards_and_blocks(spark):
    vectors = (
        np.random.default_rng(1).standard_normal((4000, 24))
        * np.arange(1, 4001)[:, None]
    )
    corpus = literal_table(spark, enumerate(vectors.tolist()), SCHEMA)
    result = find_nearest_neighbors(
        corpus.filter("vec_id % 20 = 0"), corpus, shard_rows=2500, block_rows=90
    )
    assert_recall(result, vectors, range(0, 4000, 20))


def test_handles_edge_cases_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [2.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    corpus = with_clashing_columns(
        literal_table(
            spark, [*rows, (5, [1.0]), *enumerate(invalid_vectors, 10)], SCHEMA
        )
    )
    result = find_nearest_neighbors(corpus.filter("vec_id NOT IN (2, 3, 4)"), corpus)
    assert sorted(map(tuple, result.collect())) == [
        (1, 1, 3, 1.0),
        (1, 2, 4, 1.0),
        (1, 3, 2, -1.0),
    ]
    assert (
        find_nearest_neighbors(corpus, corpus.limit(0)).isEmpty()
        and find_nearest_neighbors(corpus.limit(0), corpus).isEmpty()
    )


def test_duplicate_vectors_break_ties_by_smallest_id(spark):
    corpus = literal_table(
        spark, [(vec_id, [0.3, 0.1, 0.7]) for vec_id in range(2000)], SCHEMA
    )
    result = find_nearest_neighbors(corpus.filter("vec_id = 2"), corpus)
    assert [row.vec_id for row in sorted(result.collect())] == [0, 1, 3, 4, 5]


def test_query_recall(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert_recall(
        queries.embedding_neighbors(spark, medium_dir),
        vectors,
        range(0, len(vectors), 50),
    )
