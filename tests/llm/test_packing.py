import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymap.llm import queries
from tallymap.llm.packing import (
    SEQUENCE_LENGTHS,
    pack_best_fit,
    pack_documents,
    compute_training_costs,
)
from tallymap.llm.tokens import load_tokenizer
from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import physical_plan

SNIPPETS = [" ", " ", "\n", "\t", "\u00a0", "\u3000", "\x1c", "\x85"]
SNIPPETS += ["a", "the", "'s", "é", "1", ".", "😀", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def unpack_sequences(sequences, tokenizer):
    """Decode packed sequences into a multiset of `(doc_id, text)` pairs."""
    chunks_by_doc = defaultdict(list)
    for sequence in sequences:
        assert (
            sum(sequence.piece_lengths)
            == len(sequence.input_ids)
            == sequence.n_tokens
            <= sequence.capacity
        )
        tokens = iter(sequence.input_ids)
        for doc_id, copy, start, length in zip(*sequence[3:7], strict=True):
            chunks_by_doc[doc_id, copy].append((start, list(islice(tokens, length))))
    texts = Counter()
    for (doc_id, _), chunks in chunks_by_doc.items():
        *tokens, last_token = (token for _, chunk in sorted(chunks) for token in chunk)
        assert last_token == tokenizer.end_of_text
        texts[doc_id, tokenizer.encoding.decode(tokens)] += 1
    return texts


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(SNIPPETS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    tokens, offsets = tokenizer.encode(pa.array(["skipped", *texts])[1:])
    expected = [
        [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_of_text]
        for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(tokens, offsets[1:-1])
    ] == expected


def test_best_fit_selects_bin_with_least_remaining_capacity():
    assert pack_best_fit([7, 5, 4, 1], {10: 1.0}) == ([0, 1, 1, 1], [10, 10])


def test_best_fit_selects_cheapest_capacity_and_shrinks_bins():
    assert pack_best_fit([3, 3, 3], {4: 4.0, 8: 9.0}) == ([0, 1, 2], [4, 4, 4])
    assert pack_best_fit([3, 3, 3], {4: 4.0, 8: 6.0}) == ([0, 0, 1], [8, 4])
    assert pack_best_fit([5, 5, 5], {5: 5.0, 8: 6.0}) == ([0, 1, 2], [5, 5, 5])


def test_packing_is_lossless_and_independent_of_partitioning(spark, tokenizer):
    rng = random.Random(4)
    rows = [
        (doc_id, random_text(rng, rng.choice([1, 5, 20, 90]))) for doc_id in range(200)
    ]
    rows += [
        (None, "no id"),
        (300, None),
        (301, ""),
        (302, random_text(rng, 20_000)),
        (303, "x" * 100_000),
    ]
    rows += [(304, "a flood")] * 2100
    docs = with_clashing_columns(documents(spark, rows))
    costs = compute_training_costs((16, 32, 128), overhead=2, attention_parity=512)
    sequences = sorted(
        pack_documents(docs, tokenizer, costs, pool_bytes=100_000).collect()
    )
    assert unpack_sequences(sequences, tokenizer) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert all(
        row.capacity == min(size for size in costs if size >= row.n_tokens)
        for row in sequences
    )
    assert all(start % 128 == 0 for row in sequences for start in row.piece_starts)
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert sequences == sorted(
        pack_documents(
            docs.repartition(5), tokenizer, costs, pool_bytes=100_000
        ).collect()
    )
    assert pack_documents(documents(spark, []), tokenizer).isEmpty()


def test_text_is_read_and_shuffled_once(spark, small_dir):
    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    plan = physical_plan(queries.packed_sequences(no_aqe_session, small_dir))
    assert plan.count("FileScan") == plan.count("ReusedExchange") == 1


def test_query_has_high_packing_efficiency(spark, medium_dir):
    sequences = (
        queries.packed_sequences(spark, medium_dir)
        .select("capacity", "n_tokens")
        .collect()
    )
    assert 1 < len({row.capacity for row in sequences}) and {
        row.capacity for row in sequences
    } <= set(SEQUENCE_LENGTHS)
    assert sum(row.n_tokens for row in sequences) > 0.98 * sum(
        row.capacity for row in sequences
    )
