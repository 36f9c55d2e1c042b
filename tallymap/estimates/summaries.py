"""Fast aggregates based on mergeable sketches, histograms and sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.dates import iso_year
from tallymap.functions.demographics import age_in_year, plausible_age
from tallymap.functions.display import round_half_up
from tallymap.functions.rates import sum_counts
from tallymap.functions.text import is_not_blank
from tallymap.operators.joins import sort_merge_join
from tallymap.operators.sampling import deterministic_uniform
from tallymap.operators.skew import detect_hot_keys
from tallymap.plans.buckets import turnout_buckets
from tallymap.plans.elections import Calendar
from tallymap.plans.voters import dated_records, roster_profiles, collect_vote_dates
from tallymap.schemas import COUNTY_KEY

# 2^14 registers take 16 KB and give a standard error of 0.8%.
_SKETCH_BITS = 14


def voter_sketches(history: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of voter IDs per election and reporting county."""
    valid_records = dated_records(history).filter(is_not_blank("county_desc"))
    return valid_records.groupBy(*COUNTY_KEY).agg(
        F.hll_sketch_agg("ncid", _SKETCH_BITS).alias("sketch")
    )


def estimate_distinct_voters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct voters per year and county by merging sketches. Null means all years or all counties."""
    cube = sketches.withColumn("election_year", iso_year("election_date")).cube(
        "election_year", "county_desc"
    )
    return cube.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimated_voters")
    )


def age_quantiles(
    history: DataFrame, roster: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute voter age quantiles per election and party.

    There are fewer than 100 plausible ages, so a histogram is both exact and smaller than any sketch.
    """
    group_cols = ("election_date", "party_cd")
    profiles = roster_profiles(
        roster, ["party_cd", "birth_year"], detect_hot_keys(roster, "ncid")
    )
    voters = sort_merge_join(profiles, collect_vote_dates(history), "ncid")
    age = plausible_age(age_in_year(iso_year("election_date"), F.col("birth_year")))
    voter_ages = (
        voters.withColumn("election_date", F.explode("voted_on"))
        .withColumn("age", age)
        .dropna(subset="age")
    )
    histogram = voter_ages.groupBy(*group_cols, "age").agg(
        F.sum("copies").alias("voters")
    )

    window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "age_count": F.sum("voters").over(window),
            "up_to_age": F.sum("voters").over(window.orderBy("age")),
        }
    )
    with_percentiles = cumulative.withColumn(
        "percent", F.explode(F.lit(list(percentiles)))
    )
    candidates = with_percentiles.filter(
        F.col("up_to_age") * 100 >= F.col("percent") * F.col("age_count")
    )
    return candidates.groupBy(*group_cols, "percent").agg(
        F.min("age").alias("age"), F.max("age_count").alias("age_count")
    )


def estimate_party_turnout(
    history: DataFrame,
    roster: DataFrame,
    stats: DataFrame,
    calendar: Calendar,
    fraction: float,
    seed: int,
) -> DataFrame:
    """Estimate statewide turnout by party by scaling up a sampled `fraction` of registrants.

    Both tables are sampled on the same hash of the ID before any shuffle, so a sampled registrant keeps all
    their rows and the join size scales with the sample.
    """
    in_sample = deterministic_uniform("ncid", seed=seed) < fraction
    buckets = turnout_buckets(
        history.filter(in_sample), roster.filter(in_sample), stats, calendar
    )
    party_counts = buckets.groupBy("election_date", "party_cd").agg(*sum_counts())
    scaled = party_counts.withColumn(
        "estimated_votes", round_half_up(F.col("voted_count") / fraction)
    ).drop("voted_count")
    return scaled.withColumn(
        "estimated_turnout", F.try_divide("estimated_votes", "registered_count")
    )
