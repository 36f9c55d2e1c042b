"""Deterministic sampling based on a hash of each row's ID columns, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deterministic_uniform(*id_cols: Column | str, seed: int) -> Column:
    """Return a uniformly distributed value in [0, 1) determined by `id_cols` and `seed`."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *id_cols), 11) / float(2**53)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample `size` rows per stratum, or all if it has fewer, adding `stratum_size` and the sampling `weight`.

    Spark applies the rank limit in each task before the shuffle, so a task receives at most `size` rows
    per stratum from each upstream task. Null is treated as a regular stratum value.
    """
    keyed = df.withColumn("_stratum", F.struct(*strata))
    sample_window = Window.partitionBy(*strata).orderBy(
        deterministic_uniform(*id_cols, seed=seed), *id_cols
    )
    sampled = keyed.withColumn("_rank", F.row_number().over(sample_window)).filter(
        F.col("_rank") <= size
    )
    stratum_sizes = keyed.groupBy("_stratum").agg(F.count("*").alias("stratum_size"))
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(size))
    return sampled.join(stratum_sizes, "_stratum").select(
        *df.columns, "stratum_size", weight.alias("weight")
    )
