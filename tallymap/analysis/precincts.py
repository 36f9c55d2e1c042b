"""Precinct-level turnout, with outlier detection to flag possible missing or duplicate records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.text import nulls_last
from tallymap.operators.reshape import is_non_null_key, sum_by_key
from tallymap.operators.summaries import with_group_median
from tallymap.plans.buckets import turnout_from_counts, registration_counts
from tallymap.plans.elections import Calendar
from tallymap.plans.voters import filter_calendar_records
from tallymap.schemas import COUNTY_KEY
from tallymap.session import materialize

PRECINCT_KEY = (*COUNTY_KEY, "precinct_abbrv")

# Median absolute deviation (MAD) of the standard normal distribution; makes scores comparable to z-scores.
_MAD_SCALE_FACTOR = 0.6745


def compute_precinct_turnout(
    history: DataFrame, stats: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute precinct turnout. Each voter counts once per election, in the county and precinct that sort first."""
    precinct_sort_key = F.struct(*nulls_last("county_desc"), *nulls_last("pct_label"))
    voters = (
        filter_calendar_records(history, calendar)
        .groupBy("ncid", "election_date")
        .agg(F.min(precinct_sort_key).alias("place"))
    )
    votes = voters.select(
        "election_date",
        "place.county_desc",
        F.col("place.pct_label").alias("precinct_abbrv"),
        F.lit(1).alias("voted_count"),
    )
    registrations = registration_counts(stats, calendar, PRECINCT_KEY)
    return turnout_from_counts(
        sum_by_key(PRECINCT_KEY, registrations, votes), PRECINCT_KEY
    )


def score_outliers(
    precincts: DataFrame, min_registered: int, threshold: float
) -> DataFrame:
    """Flag precinct turnout outliers per election using the MAD-based modified z-score, which is robust to outliers."""
    eligible_precincts = precincts.filter(
        is_non_null_key(PRECINCT_KEY) & (F.col("registered_count") >= min_registered)
    )
    rates = materialize(eligible_precincts.select(*PRECINCT_KEY, "turnout_rate"))
    deviation = F.col("turnout_rate") - F.col("median_rate")
    with_median = with_group_median(
        rates, "election_date", "turnout_rate", "median_rate"
    )
    abs_deviations = materialize(with_median.withColumn("distance", F.abs(deviation)))
    with_mad = with_group_median(abs_deviations, "election_date", "distance", "mad")
    score = F.try_divide(_MAD_SCALE_FACTOR * deviation, F.col("mad"))
    is_outlier = (F.abs(score) > threshold).eqNullSafe(True)
    return with_mad.select(
        *rates.columns,
        "median_rate",
        score.alias("score"),
        is_outlier.alias("is_outlier")
    )
