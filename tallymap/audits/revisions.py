"""Diff two builds of the turnout table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.rates import or_zero
from tallymap.operators.reshape import sum_by_key
from tallymap.schemas import BUCKET_KEY


def _select_suffixed_measures(buckets: DataFrame, suffix: str) -> DataFrame:
    aliases = {
        "registered_count": "registered",
        "voted_count": "voted",
        "turnout_rate": "rate",
    }
    return buckets.select(
        *BUCKET_KEY,
        *(F.col(column).alias(f"{name}_{suffix}") for column, name in aliases.items()),
    )


def diff_buckets(old_buckets: DataFrame, new_buckets: DataFrame) -> DataFrame:
    """Return buckets that were `added` or `removed` or whose counts `changed`, with the values from both builds.

    Key matching is null-safe. A missing bucket counts as 0, so the deltas sum to the change in the totals.
    """
    deltas = {
        name: or_zero(f"{name}_after") - or_zero(f"{name}_before")
        for name in ("registered", "voted")
    }
    change_type = (
        F.when(F.isnull("registered_before"), "added")
        .when(F.isnull("registered_after"), "removed")
        .when((deltas["registered"] != 0) | (deltas["voted"] != 0), "changed")
    )
    count_columns = [
        column
        for name, delta in deltas.items()
        for column in (f"{name}_before", f"{name}_after", delta.alias(f"{name}_change"))
    ]
    merged = sum_by_key(
        BUCKET_KEY,
        _select_suffixed_measures(old_buckets, "before"),
        _select_suffixed_measures(new_buckets, "after"),
    )
    diff = merged.select(
        *BUCKET_KEY,
        change_type.alias("revision"),
        *count_columns,
        "rate_before",
        "rate_after",
    )
    return diff.dropna(subset="revision")
