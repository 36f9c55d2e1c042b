import math
from collections import Counter

import numpy as np
import pytest

from tallymap.llm import queries
from tallymap.llm.embedding_dedup import find_near_duplicate_vectors, passes_for_recall
from tallymap.llm.tables import CORPUS_SCHEMAS
from tallymap.session import literal_table
from tests.llm.corpus import reference_components, with_clashing_columns
from tests.support import to_multiset


def embeddings(spark, rows):
    return with_clashing_columns(
        literal_table(spark, rows, CORPUS_SCHEMAS["embeddings"])
    )


@pytest.fixture(scope="module")
def planted():
    """Return rows (a dense cluster, near-threshold groups, exact duplicates, a chain) and their true components."""
    rng = np.random.default_rng(7)
    dense_cluster = rng.standard_normal(16) + 0.05 * rng.standard_normal((150, 16))
    groups = np.repeat(
        rng.standard_normal((80, 16)), 4, axis=0
    ) + 0.25 * rng.standard_normal((320, 16))
    chain = np.pad(
        [(math.cos(step / 4), math.sin(step / 4)) for step in range(20)],
        ((0, 0), (0, 14)),
    )
    vectors = (
        rng.permutation(np.concatenate([dense_cluster, groups, groups[:30], chain]))
        .astype(np.float32)
        .astype(float)
    )
    labels = (rng.random(len(vectors)) < 0.15).astype(int)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels), 1
    )
    ids = list(range(len(vectors)))
    rows = list(zip(ids, vectors.tolist(), labels.tolist(), strict=True))
    return rows, reference_components(
        ids, set(map(tuple, np.argwhere(adjacency).tolist()))
    )


@pytest.mark.parametrize("window", [24, 1000])
def test_matches_brute_force(spark, planted, window):
    rows, expected = planted
    result = find_near_duplicate_vectors(embeddings(spark, rows), window=window)
    assert to_multiset(result) == Counter(
        (node, degree, root, node == root) for node, (degree, root) in expected.items()
    )


def test_chance_neighbors_are_not_double_counted(spark, planted):
    rows, expected = planted
    result = find_near_duplicate_vectors(
        embeddings(spark, rows), window=100, recall=0.85
    ).collect()
    assert all(row.n_links <= expected[row.vec_id][0] for row in result)
    assert sum(row.n_links == expected[row.vec_id][0] for row in result) > 0.9 * len(
        rows
    )


def test_dense_cluster_preserves_external_edges(spark):
    """Use 3,000 vectors in a narrow arc of the unit circle, plus a few outside it that match only a subset."""
    angles = np.concatenate([np.linspace(-0.05, 0.05, 3000), [0.35, 0.4, -0.38, 2.0]])
    vectors = (
        np.column_stack([np.cos(angles), np.sin(angles)])
        .astype(np.float32)
        .astype(float)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    node_degrees = (unit_vectors @ unit_vectors.T >= 0.93).sum(axis=1) - 1
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    result = find_near_duplicate_vectors(
        embeddings(spark, rows), window=100, passes_at_once=20
    )
    expected = (
        (vec_id, degree, 0 if degree else vec_id)
        for vec_id, degree in enumerate(node_degrees)
    )
    assert to_multiset(result.drop("kept")) == Counter(expected)


def test_longer_prefixes_need_more_passes():
    assert [passes_for_recall(0.93, bits, 0.9999) for bits in (0, 5, 20)] == [
        1,
        13,
        114,
    ]


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    singletons = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors, 10)
    ]
    singletons += [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], 1),
        (8, [1.0, 0.0, 0.0], 0),
    ]
    duplicates = [
        (2, [1.0, 0.0], 0),
        (2, [1.0, 0.0], 0),
        (None, [1.0, 0.1], 0),
        (3, [9.0, 0.0], 0),
    ]
    expected = [(2, 3, 2, True), (2, 3, 2, True), (None, 3, 2, False), (3, 3, 2, False)]
    result = find_near_duplicate_vectors(embeddings(spark, singletons + duplicates))
    assert to_multiset(result) == Counter(
        expected + [(row[0], 0, row[0], True) for row in singletons]
    )
    assert find_near_duplicate_vectors(embeddings(spark, [])).isEmpty()


def test_query_returns_every_vector(spark, small_dir):
    result = queries.embedding_duplicates(spark, small_dir)
    assert (
        result.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert to_multiset(result.select("vec_id")) == to_multiset(
        spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id")
    )
