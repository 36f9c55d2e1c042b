"""Turnout comparisons by demographic group, and small-cell suppression for public release."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.rates import (
    safe_divide,
    safe_turnout_rate,
    sum_counts,
    turnout_rate,
)
from tallymap.functions.text import is_not_blank
from tallymap.plans.buckets import county_buckets
from tallymap.schemas import BUCKET_KEY, CODES, COUNTS, COUNTY_KEY


def _compute_marginal_counts(buckets: DataFrame, area_key: Sequence[str]) -> DataFrame:
    """Sum counts by area, `dimension` and `group_value`, adding the area totals `all_registered` and `all_voted`."""
    unpivoted = buckets.unpivot(
        [*area_key, *COUNTS], list(CODES), "dimension", "group_value"
    )
    group_totals = unpivoted.groupBy(*area_key, "dimension", "group_value").agg(
        *sum_counts()
    )
    area_window = Window.partitionBy(*area_key, "dimension")
    return group_totals.withColumns(
        {
            "all_registered": F.sum("registered_count").over(area_window),
            "all_voted": F.sum("voted_count").over(area_window),
        }
    )


def compute_turnout_gaps(buckets: DataFrame) -> DataFrame:
    """Compute turnout for each group and for the rest of its county, and the gap between the two."""
    registered, voted = map(F.col, COUNTS)
    rest_turnout = safe_divide(
        F.col("all_voted") - voted, F.col("all_registered") - registered
    )
    group_totals = _compute_marginal_counts(county_buckets(buckets), COUNTY_KEY).filter(
        is_not_blank("group_value")
    )
    rates = {
        "turnout": safe_turnout_rate(),
        "rest_turnout": rest_turnout,
        "gap": safe_turnout_rate() - rest_turnout,
    }
    return group_totals.withColumns(rates).drop("all_registered", "all_voted")


def compute_group_shares(buckets: DataFrame) -> DataFrame:
    """Compute each group's share of registrations and votes. `representation` above 1 means over-represented."""
    registered_share = safe_divide(F.col("registered_count"), F.col("all_registered"))
    voted_share = safe_divide(F.col("voted_count"), F.col("all_voted"))
    shares = {
        "registered_share": registered_share,
        "voted_share": voted_share,
        "representation": safe_divide(voted_share, registered_share),
    }
    return (
        _compute_marginal_counts(buckets, ["election_date"])
        .withColumns(shares)
        .drop("all_registered", "all_voted")
    )


def _roll_up_small_buckets(
    buckets: DataFrame, is_small: Column, level: str, columns_to_mask: Sequence[str]
) -> DataFrame:
    masked_columns = {
        column: F.when(~is_small, F.col(column)) for column in columns_to_mask
    }
    masked = buckets.withColumns(
        {
            "release_level": F.when(is_small, level).otherwise(F.col("release_level")),
            **masked_columns,
        }
    )
    return masked.groupBy("release_level", *BUCKET_KEY).agg(*sum_counts())


def suppress_small_buckets(buckets: DataFrame, min_registered: int) -> DataFrame:
    """Roll up buckets below `min_registered` by county, then by election if still too small, preserving totals."""
    is_small = F.col("registered_count") < min_registered
    by_county = _roll_up_small_buckets(
        buckets.withColumn("release_level", F.lit("bucket")),
        is_small,
        "county_rest",
        CODES,
    )
    return _roll_up_small_buckets(
        by_county, is_small, "state_rest", ("county_desc", *CODES)
    ).withColumn("turnout_rate", turnout_rate())
