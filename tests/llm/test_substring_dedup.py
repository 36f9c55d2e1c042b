import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymap.llm import queries
from tallymap.llm.anchors import AnchorFinder
from tallymap.llm.burrows_wheeler import compute_lcp_array, sort_suffixes
from tallymap.llm.substring_dedup import drop_repeated_substrings
from tests.llm.corpus import documents, edited, random_text, with_clashing_columns


def reference_dedup(rows, window_size):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(data[i : i + window_size])
        for _, data in encoded_docs
        for i in range(len(data) - window_size + 1)
    )
    for doc_id, data in encoded_docs:
        duplicate_mask = np.zeros(len(data), bool)
        for i in range(len(data) - window_size + 1):
            if window_counts[hash(data[i : i + window_size])] > 1:
                duplicate_mask[i : i + window_size] = True
        spans = tuple(
            match.span() for match in re.finditer(b"\x01+", duplicate_mask.tobytes())
        )
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def assert_matches_reference(spark, rows, window_size, **options):
    result = drop_repeated_substrings(
        with_clashing_columns(documents(spark, rows)), window_size, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    )
    assert actual == Counter(reference_dedup(rows, window_size))


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from(["a", "b", "c", "abababab", "aaaaaaaaa"]),
        min_size=1,
        max_size=20,
    ),
    st.integers(1, 30),
)
def test_lcp_array_matches_brute_force(fragments, limit):
    text = "".join(fragments)
    symbols = np.array(list(text.encode()), np.uint16)
    suffix_array = sort_suffixes(symbols, limit)
    prefixes = [(text * (limit + 1))[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [
        len(os.path.commonprefix(prefixes[i : i + 2])) for i in range(len(prefixes) - 1)
    ]
    assert compute_lcp_array(symbols[suffix_array - 1], limit).tolist() == [
        0,
        *expected,
        0,
    ]


def test_periodic_text_yields_few_runs_covering_all_windows():
    _, starts, window_counts, _ = np.hstack(
        list(AnchorFinder(400, 51).runs(np.frombuffer(b"ab" * 50_000, np.uint8)))
    )
    assert len(starts) < 400 and [*starts, 100_000 - 399] == [
        0,
        *np.cumsum(window_counts),
    ]


def test_handles_window_boundaries_long_texts_and_edge_case_rows(spark):
    rng = random.Random(5)
    exact, short, split, long = (
        rng.randbytes(size).hex() for size in (200, 200, 300, 50_000)
    )
    rows = [
        (1, f"<{exact}>"),
        (2, f"é{exact}ü"),
        (3, f"<{short[1:]}>"),
        (4, f"[{short[1:]}]"),
    ]
    rows += [
        (5, split),
        (6, split[:300]),
        (7, split[300:]),
        (8, "=" * 400),
        (9, "-" * 401),
        (10, "xyz" * 30_000),
    ]
    rows += [
        (11, long + long[32_500:33_300]),
        (12, None),
        (13, ""),
        (None, long[65_000:66_000]),
        (1, "reused id"),
    ]
    assert_matches_reference(spark, rows + [(14, random_text(rng, 100))] * 2, 400)
    assert_matches_reference(spark, [], 400)


@pytest.mark.parametrize("crowded_runs", [1000, 4])
def test_deduplicates_near_duplicates_and_shared_passages_regardless_of_partitioning(
    spark, crowded_runs
):
    rng = random.Random(6)
    original = random_text(rng, 60)
    shared_passage = random_text(rng, 14)
    texts = [edited(rng, original, rng.randint(0, 6)) for _ in range(70)]
    texts += [
        f"{random_text(rng, 10)} {shared_passage} {random_text(rng, 10)}"
        for _ in range(70)
    ]
    texts += [
        "".join(rng.choices(["ab" * 9, "a", "\0"], k=rng.randint(0, 30)))
        for _ in range(40)
    ]
    assert_matches_reference(
        spark, list(enumerate(texts)), 48, crowded_runs=crowded_runs
    )


def test_query_matches_reference(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_bytes in reference_dedup(
            [(doc["doc_id"], doc["text"]) for doc in docs], 400
        )
    ]
    assert sorted(
        map(tuple, queries.repeated_substrings(spark, small_dir).collect())
    ) == sorted(expected)
