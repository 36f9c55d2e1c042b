import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallymap.llm import queries
from tallymap.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_similar_documents,
)
from tallymap.llm.minhash import BandHasher, choose_banding, hash_shingles
from tests.llm.corpus import (
    reference_components,
    documents,
    edited,
    random_text,
    with_clashing_columns,
)
from tests.support import to_multiset, physical_plan, shuffle_keys


def reference_clusters(rows):
    shingles = {}
    for doc_id, text in rows:
        words = text.lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        }
    edges = {
        (left, right)
        for left, right in combinations(shingles, 2)
        if 9 * len(shingles[left] & shingles[right])
        >= 4 * (len(shingles[left]) + len(shingles[right]))
    }
    return Counter(
        (node, root, degree, node == root)
        for node, (degree, root) in reference_components(list(shingles), edges).items()
    )


def test_banding_maximizes_rows_per_band_at_target_recall():
    assert choose_banding(0.8, 0.9999, 192) == (31, 6)
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.9999, 8)


def test_long_text_is_split_on_word_boundaries():
    assert np.array_equal(
        hash_shingles("One two three " * 100_000, 5),
        hash_shingles("one two three " * 3, 5),
    )


def test_band_collision_rate_matches_theory():
    rng = random.Random(8)
    hasher = BandHasher(31, 6, 0)
    collisions = []
    for _ in range(400):
        words = random_text(rng, 104).split()
        full_bands, prefix_bands = (
            hasher(hash_shingles(" ".join(tokens), 5)) for tokens in (words, words[:84])
        )
        collisions.append(full_bands == prefix_bands)
    assert (
        np.mean(collisions) == pytest.approx(0.8**6, abs=0.02)
        and np.any(collisions, axis=1).all()
    )


@pytest.mark.parametrize("block_documents", [500, 12])
def test_matches_brute_force(spark, block_documents):
    rng = random.Random(9)
    template = random_text(rng, 150)
    long_text = random_text(rng, 12_000)
    chain = [random_text(rng, 100)]
    while len(chain) < 30:
        chain.append(edited(rng, chain[-1], 2))
    texts = (
        [edited(rng, template, rng.randint(0, 4)) for _ in range(90)]
        + chain
        + [long_text, edited(rng, long_text, 50)]
    )
    texts += [random_text(rng, 50) for _ in range(40)] + [
        "Two  words",
        "two\nWORDS",
        "two words more",
    ]
    texts += ["a b c d e f g h", "a b c d e f g h i", "a b c d e f g"]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -3))
    result = cluster_similar_documents(
        documents(spark, rows), SimilarityConfig(block_documents=block_documents)
    )
    assert to_multiset(result) == reference_clusters(rows)


def test_large_near_duplicate_and_shared_passage_groups_avoid_pairwise_comparison(
    spark,
):
    """At this block size, a self-join of either group would require half a million block comparisons."""
    rng = random.Random(13)
    template = random_text(rng, 100)
    passage = random_text(rng, 100)
    near_duplicates = [
        (doc_id, f"{template} no{doc_id // 2}") for doc_id in range(8000)
    ]
    passage_docs = [
        (doc_id, f"{passage} no{doc_id} {random_text(rng, 30)}")
        for doc_id in range(8000, 12_000)
    ]
    result = cluster_similar_documents(
        documents(spark, near_duplicates + passage_docs),
        SimilarityConfig(block_documents=4),
    )
    expected = [
        (doc_id, 0, len(near_duplicates) - 1, doc_id == 0)
        for doc_id, _ in near_duplicates
    ]
    assert to_multiset(result) == Counter(
        expected + [(doc_id, doc_id, 0, True) for doc_id, _ in passage_docs]
    )


def test_handles_edge_cases(spark):
    unique_rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "twice"),
        (4, "reused id"),
        (None, "no id"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*unique_rows, (4, "twice"), (None, "twice")])
    )
    expected = [(doc_id, doc_id, 0, True) for doc_id in (1, 2, 3, 4, None)]
    expected += [(4, 4, 2, True)] * 2 + [(None, 4, 2, False)]
    assert to_multiset(cluster_similar_documents(docs)) == Counter(expected)
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        with_clashing_columns(documents(spark, unique_rows))
    )
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_deduplication_shuffles_documents_once(spark):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = physical_plan(
        drop_near_duplicates(
            documents(no_broadcast_session, [(1, "twice"), (2, "twice")])
        )
    )
    assert [key for key in shuffle_keys(plan) if "document" in key] == [
        "document",
        "document",
    ]


def test_query_matches_brute_force(spark, medium_dir):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    assert to_multiset(
        queries.similar_documents(spark, medium_dir)
    ) == reference_clusters((d["doc_id"], d["text"]) for d in docs)
