"""Toxicity scoring with a linear classifier over character n-grams.

The model follows Wang and Manning, "Baselines and Bigrams" (2012): binary n-gram features are scaled by their
naive Bayes log-count ratios and fed to a logistic regression. N-grams are limited to one word and its two
boundaries, so they generalize to inflected and misspelt forms. Spark counts the n-grams, Spark ML fits the
weights, and scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymap.llm.batches import Columns, map_batches, sorted_distinct
from tallymap.llm.tables import null_to_empty
from tallymap.operators.lookups import MAX_BROADCAST_BYTES
from tallymap.session import materialize

TOXICITY_THRESHOLD = 0.7
MAX_TRAINING_ROWS = 100_000
MAX_FEATURES = 2**16 - 1

_SHORTEST, _LONGEST = 4, 6
_HASH_BITS = 24
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_CHARS = 2**18

# Word character lookup by code point: ASCII letters and digits, plus a final entry for all non-ASCII characters.
_IS_WORD_CHAR = np.array([chr(code).isalnum() for code in range(128)] + [True])

# Feature selection keeps n-grams that differ by class (G-test, p < 0.001), and at least the top `_MIN_FEATURES`.
_SIGNIFICANCE_THRESHOLD = 10.83
_MIN_FEATURES = 500

_SMOOTHING = 8.0

# Divided by the example count and added to the penalty, so small training sets are regularized more strongly.
_PRIOR_PRECISION = 4.0

_LABEL_BYTES = 64
_EXAMPLES_PER_TASK = 4000


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield the text's n-gram hashes, including duplicates, in chunks of bounded size."""
    padded = f" {text.lower()} "
    for start in range(0, len(padded), _CHUNK_CHARS):
        codes = np.frombuffer(
            padded[start : start + _CHUNK_CHARS + _LONGEST].encode("utf-32-le"),
            np.uint32,
        )
        is_word_char = _IS_WORD_CHAR.take(codes, mode="clip")
        codes = codes * is_word_char
        hashes = (codes[:-1] * _HASH_MULTIPLIER + codes[1:]) * _HASH_MULTIPLIER
        within_word = np.ones(len(codes) - 1, bool)
        hash_arrays = []
        for length in range(3, _LONGEST + 1):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + codes[length - 1 :] + length
            ) * _HASH_MULTIPLIER
            within_word = within_word[:-1] & is_word_char[length - 2 : -1]
            if length >= _SHORTEST:
                hash_arrays.append(hashes[within_word])
        yield np.concatenate(hash_arrays) >> 32 - _HASH_BITS


def _unique_hashes(chunks: Iterator[np.ndarray]) -> np.ndarray:
    seen = sorted_distinct(next(chunks))
    for chunk in chunks:
        seen = sorted_distinct(np.concatenate([seen, chunk]))
    return seen


def _feature_indices(texts: pa.Array, ngrams: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, for each text, the sorted indices of the `ngrams` it contains."""
    index_by_hash = np.zeros(2**_HASH_BITS, np.min_scalar_type(len(ngrams)))
    index_by_hash[ngrams] = np.arange(1, len(ngrams) + 1)
    for text in texts:
        index_chunks = (
            index_by_hash.take(hashes) for hashes in _hash_ngrams(text.as_py())
        )
        yield _unique_hashes(indices[indices > 0] for indices in index_chunks).astype(
            np.int32
        ) - 1


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier defined by hashed n-grams, their log-odds weights and an intercept."""

    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Score the full text from 0 to 1. Null and empty texts are scored from the intercept alone."""

        @F.arrow_udf("double")
        def log_odds(texts: pa.Array) -> pa.Array:
            sums = (
                self.weights[indices].sum()
                for indices in _feature_indices(texts, self.ngrams)
            )
            return pa.array(np.fromiter(sums, np.float64, len(texts)) + self.intercept)

        return 1 / (1 + F.exp(-log_odds(null_to_empty(text))))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample (`text`, `toxic`) pairs, deduplicated so that frequently copied texts do not bias the model."""
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.isnotnull("toxic"))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    if max_rows * _LABEL_BYTES <= MAX_BROADCAST_BYTES:
        sample = F.broadcast(sample)
    return (
        docs.select("doc_id", null_to_empty("text").alias("text"))
        .join(sample, "doc_id")
        .drop("doc_id")
        .distinct()
    )


def _count_ngrams(batch: pa.RecordBatch) -> Columns:
    rows = zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True)
    labelled_hashes = np.concatenate(
        [_unique_hashes(_hash_ngrams(text)) << 1 | toxic for text, toxic in rows]
    )
    keys, counts = np.unique(labelled_hashes, return_counts=True)
    return {
        "ngram": keys >> 1,
        "toxic": counts * (keys & 1),
        "clean": counts * (~keys & 1),
    }


def _log_count_ratios(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative n-grams and their toxic-to-clean log-count ratios."""
    partial_counts = map_batches(
        examples, _count_ngrams, "ngram int, toxic bigint, clean bigint"
    )
    counts = materialize(
        partial_counts.groupBy("ngram").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    totals = (
        counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .first()
        .asDict()
    )
    if not all(totals.values()):
        return np.empty(0, np.int32), np.empty(0)

    scaled = {
        name: F.col(name) * (sum(totals.values()) / total)
        for name, total in totals.items()
    }
    ratio = F.log((scaled["toxic"] + _SMOOTHING) / (scaled["clean"] + _SMOOTHING))
    doc_frequency = F.col("toxic") + F.col("clean")
    g_statistic = sum(
        F.coalesce(2 * F.col(name) * F.log(scaled[name] / doc_frequency), F.lit(0.0))
        for name in totals
    )
    scored = counts.select("ngram", ratio.alias("ratio"), g_statistic.alias("evidence"))
    top_ngrams = (
        scored.orderBy(F.desc("evidence"), "ngram").limit(max_features).toArrow()
    )
    num_features = max(
        _MIN_FEATURES,
        np.count_nonzero(top_ngrams["evidence"].to_numpy() > _SIGNIFICANCE_THRESHOLD),
    )
    return (
        top_ngrams["ngram"].to_numpy()[:num_features],
        top_ngrams["ratio"].to_numpy()[:num_features],
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_features: int = MAX_FEATURES,
    regularization: float = 1e-3,
) -> ToxicityModel:
    """Train a classifier on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1.

    At most `max_training_rows` labelled ids are sampled by hash, and class weights are balanced. The model keeps
    up to `max_features` of the most discriminative n-grams.

    Null ids and labels are ignored, an id with conflicting labels counts as toxic, and no other column is read.
    If either class has no n-grams, the model scores every text 0.5.
    """
    examples = materialize(_build_training_examples(docs, labels, max_training_rows))
    ngrams, ratios = _log_count_ratios(examples, max_features)
    if not len(ngrams):
        return ToxicityModel(ngrams, ratios, 0.0)

    def scale_features(batch: pa.RecordBatch) -> Columns:
        # Use the struct representation of a Spark ML sparse vector.
        vectors = [
            {
                "type": 0,
                "size": len(ngrams),
                "indices": indices,
                "values": ratios[indices],
            }
            for indices in _feature_indices(batch["text"], ngrams)
        ]
        return {"features": vectors, "toxic": batch["toxic"], "lot": batch["lot"]}

    class_counts = dict(examples.groupBy("toxic").count().collect())
    num_examples = sum(class_counts.values())
    schema = (
        StructType()
        .add("features", VectorUDT())
        .add("toxic", "boolean")
        .add("lot", "long")
    )
    scaled = map_batches(
        examples.withColumn("lot", F.xxhash64("text", "toxic")), scale_features, schema
    )
    # Few partitions keep per-iteration overhead low, and a fixed row order makes floating-point sums deterministic.
    num_partitions = num_examples // _EXAMPLES_PER_TASK + 1
    partitioned = scaled.repartitionById(
        num_partitions, F.pmod("lot", F.lit(num_partitions)).cast("int")
    ).sortWithinPartitions("lot")
    training = materialize(partitioned).select(
        "features",
        F.col("toxic").cast("double").alias("label"),
        F.when(F.col("toxic"), class_counts[False] / class_counts[True])
        .otherwise(1.0)
        .alias("weight"),
    )
    penalty = regularization + _PRIOR_PRECISION / num_examples
    model = LogisticRegression(
        weightCol="weight", regParam=penalty, standardization=False
    ).fit(training)
    return ToxicityModel(ngrams, model.coefficients.toArray() * ratios, model.intercept)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose `text` scores below `threshold`, unchanged. Each row is scored independently."""
    return docs.filter(model.score("text") < threshold)
