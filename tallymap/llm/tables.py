"""Corpus table schemas and row key helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

ROW_KEY_TYPE = "struct<id: bigint, content: bigint>"

# Represents a null id in a row key and sorts after all real ids.
_NULL_ID_SENTINEL = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet, including any columns beyond those in `CORPUS_SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a key that sorts by id and joins one-to-one even with null or non-unique ids. Duplicate rows share a key."""
    row_id = F.col(id_column).cast("bigint")
    key = F.struct(
        F.coalesce(row_id, F.lit(_NULL_ID_SENTINEL)),
        F.xxhash64(row_id, *content_columns),
    )
    # Match the nullable fields of a stored key. Otherwise a join would add a cast and an extra shuffle.
    return key.cast(ROW_KEY_TYPE)


def document_key() -> Column:
    """Build the row key for a table with `doc_id` and `text` columns."""
    return row_key("doc_id", "text")


def id_from_key(key: Column) -> Column:
    """Extract the original id from a row key."""
    return F.nullif(key["id"], F.lit(_NULL_ID_SENTINEL))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def wrap_with_document_key(docs: DataFrame) -> DataFrame:
    """Return the row key as `document` and nest the input columns in a `row` struct to avoid name collisions."""
    return docs.select(document_key().alias("document"), F.struct("*").alias("row"))
