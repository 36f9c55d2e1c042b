"""Remove lines duplicated across many documents, using only native Spark expressions.

Only 128-bit line hashes are sorted. They are range-partitioned, ordered by document and position
within each hash, and scanned to find first occurrences. The results are aggregated into one sparse bitmap per
document, so text is shuffled only when the bitmaps are applied.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.arrays import with_pushdown_barrier
from tallymap.llm.expressions import let
from tallymap.llm.groups import join_summary
from tallymap.llm.tables import document_key, wrap_with_document_key, null_to_empty
from tallymap.operators.skew import detect_hot_keys
from tallymap.session import materialize, shuffle_partitions

MIN_DOCUMENTS = 10

_WORD_BITS = 64
_KEEP_ALL_MASK = -1
_HASH_COLUMNS = ("hash", "check")
_MIN_HOT_LINES = 500


def _lines(text: Column | str) -> Column:
    return F.split(null_to_empty(text), "\n")


def _word_index(position: Column) -> Column:
    return F.floor(position / _WORD_BITS).cast("int")


def normalize_line(line: Column) -> Column:
    """Strip leading and trailing ASCII whitespace and lowercase ASCII letters."""
    stripped = F.btrim(line, F.lit(string.whitespace))
    lowercased = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    # `lower` is much faster but also changes non-ASCII letters, so use it only for ASCII lines.
    return F.when(F.octet_length(line) == F.length(line), F.lower(stripped)).otherwise(
        lowercased
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    keyed_docs = docs.select(document_key().alias("document"), "text")
    lines = keyed_docs.select(
        "document", F.posexplode(_lines("text")).alias("position", "line")
    )
    normalized = lines.select(
        "document",
        "position",
        with_pushdown_barrier(normalize_line(F.col("line"))).alias("key"),
    )
    return normalized.filter(F.length("key") >= min_length).select(
        F.xxhash64("key").alias("hash"),
        F.xxhash64(F.lit("check"), "key").alias("check"),
        "document",
        "position",
    )


def _with_document_frequency(lines: DataFrame) -> DataFrame:
    """Add each line's document frequency (`documents`) and flag its first occurrence in the corpus (`is_first`).

    Hot keys too large for one partition are split by document, and get both values from a separate aggregation.
    """
    num_partitions = shuffle_partitions(lines.sparkSession)
    is_hot = F.col("hash").isin(
        detect_hot_keys(
            lines, "hash", max(_MIN_HOT_LINES, lines.count() // num_partitions)
        )
    )
    location = F.struct("document", "position")
    hot_key_stats = (
        lines.filter(is_hot)
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.count_distinct("document").alias("hot_documents"),
            F.min(location).alias("hot_first"),
        )
    )

    window = Window.partitionBy(*_HASH_COLUMNS, "stretch").orderBy(
        "document", "position"
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    line_stats = (
        lines.withColumn("stretch", F.when(is_hot, F.col("document")))
        .repartitionByRange(num_partitions, *_HASH_COLUMNS, "stretch")
        .withColumn(
            "opens_document",
            ~F.lag("document").over(window).eqNullSafe(F.col("document")),
        )
        .withColumn("documents", F.count_if("opens_document").over(unbounded_window))
        .withColumn("first", F.first(location).over(unbounded_window))
    )
    # Safe to broadcast: there is at most about one hot key per partition.
    return line_stats.join(
        F.broadcast(hot_key_stats), list(_HASH_COLUMNS), "left"
    ).select(
        "document",
        "position",
        F.coalesce("hot_documents", "documents").alias("documents"),
        (location == F.coalesce("hot_first", "first")).alias("is_first"),
    )


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return `document` and a `keep` bitmap for each document with lines to drop.

    A line is dropped if, after `normalize_line`, it has at least `min_length` code points and occurs in at least
    `min_documents` documents. `keep_first` retains the occurrence with the smallest id and position. Bit `i % 64` of
    `keep[i // 64]` is set if line `i` is kept, and words with all bits set are omitted.
    """
    lines = _with_document_frequency(materialize(_hash_lines(docs, min_length)))
    dropped_lines = lines.filter(
        (F.col("documents") >= min_documents) & ~(F.col("is_first") & F.lit(keep_first))
    )
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("position") % _WORD_BITS
    )
    bitmap_words = dropped_lines.groupBy(
        "document", _word_index(F.col("position")).alias("word")
    ).agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
    entries = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return bitmap_words.groupBy("document").agg(
        F.map_from_entries(entries).alias("keep")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines by its bitmap, returning the `row` struct, the original `n_lines` and `n_dropped`."""
    text = F.col("original.text")
    bitmap = F.col("keep")

    def filter_lines(lines: Column) -> Column:
        word_indices = F.sequence(F.lit(0), _word_index(F.size(lines)))
        dense_bitmap = F.transform(
            word_indices,
            lambda i: F.coalesce(F.try_element_at(bitmap, i), F.lit(_KEEP_ALL_MASK)),
        )
        return let(
            dense_bitmap,
            lambda words: F.filter(
                lines, lambda _, i: F.getbit(words[_word_index(i)], i % _WORD_BITS) == 1
            ),
        )

    num_dropped = F.aggregate(
        F.map_values(bitmap),
        F.lit(0),
        lambda acc, bits: acc + F.bit_count(F.bitwise_not(bits)),
    )
    filtered_text = F.when(bitmap.isNull(), text).otherwise(
        F.array_join(let(_lines(text), filter_lines), "\n")
    )
    keyed_docs = wrap_with_document_key(docs).withColumnRenamed("row", "original")
    return join_summary(keyed_docs, bitmaps, "document", "left").select(
        with_pushdown_barrier(F.col("original").withField("text", filtered_text)).alias(
            "row"
        ),
        F.size(_lines(text)).cast("bigint").alias("n_lines"),
        F.coalesce(num_dropped, F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def drop_shared_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Drop the lines identified by `build_keep_bitmaps` from a DataFrame with `doc_id` and `text`.

    A null or empty text counts as one empty line and is returned unchanged. Rows with the same id and text count as
    one document and get the same result; rows with a null or duplicate id are distinguished by their text. Select
    `row.*` to recover all the original columns, regardless of their names.
    """
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents, min_length, keep_first)
    )
