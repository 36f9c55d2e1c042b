"""Find string pairs at edit distance 1 without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.operators.joins import sort_merge_join


def _with_wildcard_variants(df: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Explode each string into hashed variants, with a wildcard substituted or inserted at each position."""
    value = F.col(text_col)
    position = F.col("at")
    width = F.col("width")
    variants = (
        df.withColumn("at", F.explode(F.sequence(F.lit(0), F.length(value))))
        .withColumn("width", F.explode(F.lit([0, 1])))
        .filter(position + width <= F.length(value))
    )
    signature = F.xxhash64(
        position, F.left(value, position), F.substr(value, position + width + 1)
    )
    return variants.select(signature.alias("signature"), block_col, text_col)


def one_edit_pairs(df: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Return `block_col`, `text_a` and `text_b` for same-block strings at edit distance 1, in both orders.

    An edit inserts, deletes or replaces a code point. Two distinct strings are one edit apart if and only if
    they share a wildcard variant, so joining on variants yields only true matches, regardless of block size.
    """
    variants = _with_wildcard_variants(
        df.select(block_col, text_col).distinct(), block_col, text_col
    )
    left = variants.withColumnRenamed(text_col, "text_a")
    right = variants.withColumnRenamed(text_col, "text_b")
    matches = sort_merge_join(left, right, ["signature", block_col]).filter(
        F.col("text_a") != F.col("text_b")
    )
    confirmed = matches.filter(F.levenshtein("text_a", "text_b", 1) == 1)
    return confirmed.select(block_col, "text_a", "text_b").distinct()
