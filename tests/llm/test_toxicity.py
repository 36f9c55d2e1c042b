"""Tests for toxicity scoring and filtering. The insults are made-up words used only for testing."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tallymap.llm import queries
from tallymap.llm.toxicity import drop_toxic, train_toxicity_model
from tallymap.session import literal_table
from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import to_multiset

INSULTS = ("grumblewort", "snarfwit", "quibblex")


def labels_table(spark, rows):
    return literal_table(spark, rows, "doc_id bigint, toxic int")


def score_texts(spark, model, texts):
    scored_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    rows = [
        (
            doc_id,
            " ".join([random_text(rng, 30), *rng.choices(INSULTS, k=2 * is_toxic)]),
        )
        for doc_id, is_toxic in labels
    ]
    rows += [(None, "no id"), (400, None), (401, ""), rows[0]]
    labels += [(None, 1), (400, 0), (401, None), (0, 0), (5, 1), (999, 1)]
    docs_df = with_clashing_columns(documents(spark, rows))
    return train_toxicity_model(
        docs_df, labels_table(spark, labels), max_training_rows=350
    )


def test_detects_unseen_word_forms_at_any_position(spark, model):
    rng = random.Random(11)
    toxic_texts = [
        "You SNARFWITS, quibblexes!",
        "be an " * 100_000 + "grumblewort snarfwit",
    ]
    clean_texts = [None, "", "?", *(random_text(rng, 30) for _ in range(50))]
    assert (
        min(score_texts(spark, model, toxic_texts))
        >= 0.7
        > 0.5
        > max(score_texts(spark, model, clean_texts))
    )


def test_drop_toxic_preserves_clean_rows(spark, model):
    clean_rows = [(1, "fa go"), (1, "fa go"), (None, None)]
    docs_df = with_clashing_columns(
        documents(spark, [*clean_rows, (1, "snarfwit quibblex")])
    )
    assert to_multiset(drop_toxic(docs_df, model)) == to_multiset(
        with_clashing_columns(documents(spark, clean_rows))
    )
    assert drop_toxic(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_scores_are_neutral_when_a_training_class_is_missing(spark, labels):
    untrained_model = train_toxicity_model(
        documents(spark, [(0, "snarfwit"), (1, "hello")]), labels_table(spark, labels)
    )
    assert score_texts(spark, untrained_model, ["snarfwit", None]) == [0.5, 0.5]


def test_query_is_accurate_on_held_out_labels(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    rows = queries.toxicity_scores(spark, large_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    clean_scores, toxic_scores = (
        np.array([row.score for row in rows if row.held_out and row.toxic == label])
        for label in (0, 1)
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert np.mean(np.sign(toxic_scores[:, None] - clean_scores) + 1) / 2 > 0.95
    assert confusion_matrix[1, 1] > 0.8 * len(toxic_scores) and confusion_matrix[
        0, 1
    ] < 0.02 * len(clean_scores)
