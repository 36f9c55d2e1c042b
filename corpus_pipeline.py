"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory of corpus tables.
All stages except the last preserve the input columns. Every stage accepts null or empty text, null or
duplicate IDs, and extra columns. Duplicate rows are removed during near-duplicate removal, and empty
input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.llm.jaccard_join import drop_near_duplicates
from tallymap.llm.line_dedup import drop_shared_lines
from tallymap.llm.mixing import mix_sources, tempered_weights
from tallymap.llm.packing import pack_documents
from tallymap.llm.queries import corpus_toxicity_model
from tallymap.llm.tables import read_corpus_table
from tallymap.llm.tokens import load_tokenizer
from tallymap.llm.toxicity import drop_toxic
from tallymap.session import create_session, scratch_folder


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus labels."""
    return drop_toxic(docs, corpus_toxicity_model(spark, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in ten or more documents, and drop documents that become blank as a result.

    The first occurrence of each line is kept; otherwise a document with ten copies would be removed entirely.
    """
    row = F.col("row")
    has_dropped_lines = F.col("n_dropped") > 0
    deduplicated = drop_shared_lines(docs, keep_first=True).filter(
        ~has_dropped_lines | row["text"].rlike(r"\S")
    )
    n_chars = F.when(has_dropped_lines, F.length(row["text"])).otherwise(row["n_chars"])
    return deduplicated.select(row.withField("n_chars", n_chars).alias("row")).select(
        "row.*"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and shuffle, weighting each source by the square root of its size. Upsampled rows keep their ID."""
    return mix_sources(docs, tempered_weights()).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 512 to 8,192 tokens."""
    return pack_documents(docs, load_tokenizer())


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_shared_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result as Parquet to the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line or `spark-submit`."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    run(create_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
