"""Tests for the corpus pipeline. The insults are made-up words used only for testing."""

import random

import pytest

import corpus_pipeline
from tallymap.llm.tables import CORPUS_SCHEMAS
from tallymap.session import literal_table, materialize
from tests.llm.corpus import edited, random_text, with_clashing_columns


def write_corpus(spark, data_dir, documents, labels):
    rows = [
        (doc_id, text, None, f"source {(doc_id or 0) % 2}", len(text or ""))
        for doc_id, text in documents
    ]
    docs_df = with_clashing_columns(
        literal_table(spark, rows, CORPUS_SCHEMAS["documents"])
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    literal_table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return docs_df


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(12)
    clean_docs = {doc_id: random_text(rng, 80) for doc_id in range(150)} | {
        150: None,
        151: "",
        None: "be fa go",
    }
    toxic_docs = {
        doc_id: f"{random_text(rng, 80)} snarfwit quibblex"
        for doc_id in range(200, 240)
    }
    line_duplicates = {
        doc_id: f"{clean_docs[doc_id]}\nAll rights reserved" for doc_id in range(20)
    } | {300: "ALL RIGHTS RESERVED"}
    line_duplicates |= dict.fromkeys(range(500, 512), clean_docs[40])
    clean_docs[0] = line_duplicates[0]
    doc_duplicates = [
        (400, clean_docs[1]),
        (401, edited(rng, clean_docs[30], 1)),
        (31, clean_docs[31]),
    ]
    labels = [
        (doc_id, int(doc_id in toxic_docs))
        for doc_id in [*range(100), *range(200, 230)]
    ]
    docs_df = input_df = write_corpus(
        spark,
        tmp_path,
        [*(clean_docs | toxic_docs | line_duplicates).items(), *doc_duplicates],
        labels,
    )

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        rows = docs_df.collect()
        assert docs_df.dtypes == input_df.dtypes
        assert all(
            row.n_chars == len(row.text or "") and row.row == "own row" for row in rows
        )
        stage_outputs[name] = sorted((row[:2] for row in rows), key=str)
    assert stage_outputs["toxicity"] == sorted(
        [*(clean_docs | line_duplicates).items(), *doc_duplicates], key=str
    )
    assert stage_outputs["line_dedup"] == sorted(
        [*clean_docs.items(), *doc_duplicates], key=str
    )
    assert stage_outputs["ngram_jaccard_join"] == sorted(clean_docs.items(), key=str)
    assert set(stage_outputs["source_mixing"]) < set(clean_docs.items())
    assert len(stage_outputs["source_mixing"]) == pytest.approx(
        len(clean_docs), rel=0.3
    )

    sequences = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)).collect()
    packed_ids = [doc_id for sequence in sequences for doc_id in sequence.doc_ids]
    assert sorted(packed_ids, key=str) == sorted(
        (doc_id for doc_id, _ in stage_outputs["source_mixing"]), key=str
    )
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(
        sequences
    )


def test_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
