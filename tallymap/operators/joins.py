"""Joins between large tables that both scale with the population."""

from pyspark.sql import DataFrame


def sort_merge_join(
    left: DataFrame, right: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Run `left.join(right, key, how)` as a sort-merge join, so that neither side has to fit in memory.

    Spark estimates a narrow projection of a wide table from its share of the compressed file size, even after a
    checkpoint. Millions of IDs can then be estimated at a few megabytes and broadcast through the driver.
    """
    return left.join(right.hint("merge"), key, how)
