"""Queries that apply each corpus operator to its full table, returning digests in place of transformed text."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallymap.llm.chat import format_conversations, parse_turns, extract_loss_span_texts
from tallymap.llm.embedding_dedup import find_near_duplicate_vectors
from tallymap.llm.jaccard_join import cluster_similar_documents
from tallymap.llm.line_dedup import drop_shared_lines
from tallymap.llm.mixing import mix_sources, tempered_weights
from tallymap.llm.neighbors import find_nearest_neighbors
from tallymap.llm.packing import pack_documents
from tallymap.llm.pii import BASE_RECOGNIZERS, redact_pii
from tallymap.llm.substring_dedup import drop_repeated_substrings
from tallymap.llm.tables import null_to_empty, read_corpus_table
from tallymap.llm.tokens import load_tokenizer
from tallymap.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    train_toxicity_model,
)
from tallymap.session import to_struct_type

QUERY_ID_DIVISOR = 50

_CONVERSATION_DIGEST_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP, card and phone counts, a digest of those spans, and all detected PII spans."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("personal_spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return redact_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans_by_kind(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans("personal_spans").alias("spans"),
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents; return per-document line counts and a digest of the remaining text."""
    cleaned = drop_shared_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("row.text"), 256).alias("kept_sha256"),
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors of each embedding whose id is a multiple of QUERY_ID_DIVISOR."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbors(
        embeddings.where(F.col("vec_id") % QUERY_ID_DIVISOR == 0), embeddings
    )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
    parts = (part for batch in batches for part in batch.to_pylist())
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        for part in conv_parts:
            counts = {name: count + part[name] for name, count in counts.items()}
            turns_hash.update(part["turns"])
            loss_hash.update(part["loss"])
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **counts,
        }


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, returning sizes and digests of their turns and loss span text.

    A digest cannot be computed in parallel, so the parts of a long conversation are hashed sequentially.
    """
    schema = to_struct_type(_CONVERSATION_DIGEST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def digest_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        digests = _compute_digests(batches)
        while rows := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    parts = (
        format_conversations(turns)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    parsed = parts.withColumns(
        {
            "turns": parse_turns("text"),
            "loss": F.array_join(extract_loss_span_texts("text", "loss_spans"), ""),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").alias("n_turns"),
        F.length("loss").alias("loss_chars"),
        F.length("text").alias("formatted_chars"),
        F.array_join(lines, "").cast("binary").alias("turns"),
        F.col("loss").cast("binary"),
    ).mapInArrow(digest_conversations, schema)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 512 to 8,192 tokens."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), load_tokenizer()
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the removal of repeated substrings of at least 400 bytes.

    Returns each document's total bytes, removed bytes, removed span count, and a digest of the remaining bytes.
    """
    return drop_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster and near-duplicate count (same label, cosine similarity of at least 0.93)."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and near-duplicate count (Jaccard similarity >= 0.8 on five-word shingles)."""
    return cluster_similar_documents(read_corpus_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, holding out a third of them for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    return train_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score and predicted label."""
    score = corpus_toxicity_model(spark, data_dir).score("text")
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus at the same expected size, weighting each source by the square root of its size."""
    sampling_cols = ("rate", "copy", "shuffle_key")
    docs = read_corpus_table(spark, data_dir, "documents").drop(*sampling_cols)
    return mix_sources(docs, tempered_weights()).select("row.*", *sampling_cols)
