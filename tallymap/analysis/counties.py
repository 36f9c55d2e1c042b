"""County turnout rankings, trends and demographic standardization."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.rates import (
    clamp,
    safe_divide,
    safe_turnout_rate,
    sum_counts,
    turnout_rate,
)
from tallymap.functions.text import is_not_blank
from tallymap.plans.buckets import county_buckets, county_totals
from tallymap.plans.elections import Calendar, Election
from tallymap.schemas import COUNTS, COUNTY_KEY, SLICE_KEY
from tallymap.session import materialize


def rank_counties(buckets: DataFrame, k: int, min_registered: int) -> DataFrame:
    """Return the top and bottom `k` counties by turnout for each election and party."""
    by_party = (
        county_buckets(buckets)
        .filter(is_not_blank("party_cd"))
        .groupBy(*COUNTY_KEY, "party_cd")
    )
    party_totals = by_party.agg(*sum_counts()).filter(
        F.col("registered_count") >= min_registered
    )
    exploded = party_totals.withColumn("turnout", clamp(turnout_rate())).withColumn(
        "side", F.explode(F.lit(["top", "bottom"]))
    )

    sort_key = F.when(F.col("side") == "top", -F.col("turnout")).otherwise(
        F.col("turnout")
    )
    rank_window = Window.partitionBy("election_date", "party_cd", "side").orderBy(
        sort_key, "county_desc"
    )
    ranked = exploded.withColumn("position", F.row_number().over(rank_window)).filter(
        F.col("position") <= k
    )
    return ranked.select(
        "election_date",
        "party_cd",
        "side",
        "position",
        "county_desc",
        *COUNTS,
        "turnout"
    )


def compute_turnout_trend(buckets: DataFrame, window_size: int = 3) -> DataFrame:
    """Compute each county's turnout, the change since its previous election, and a pooled rolling rate."""
    county_window = Window.partitionBy("county_desc").orderBy("election_date")
    rolling_window = county_window.rowsBetween(1 - window_size, Window.currentRow)
    rolling_registrations, rolling_votes = (
        F.sum(count_col).over(rolling_window) for count_col in COUNTS
    )
    county_turnout = county_totals(buckets).withColumn("turnout", safe_turnout_rate())
    return county_turnout.withColumns(
        {
            "previous_election": F.lag("election_date").over(county_window),
            "turnout_change": F.col("turnout") - F.lag("turnout").over(county_window),
            "running_turnout": safe_divide(rolling_votes, rolling_registrations),
        }
    )


def compute_standardized_turnout(buckets: DataFrame) -> DataFrame:
    """Compute each county's ratio of observed to expected votes, using statewide turnout rates per group."""
    statewide_window = Window.partitionBy(*SLICE_KEY)
    group_rate = F.sum("voted_count").over(statewide_window) / F.sum(
        "registered_count"
    ).over(statewide_window)
    nonempty_buckets = county_buckets(buckets).filter(F.col("registered_count") > 0)
    with_expected = nonempty_buckets.withColumn(
        "expected_votes", F.col("registered_count") * group_rate
    )
    counties = with_expected.groupBy(*COUNTY_KEY).agg(
        *sum_counts(), F.sum("expected_votes").alias("expected_votes")
    )
    return counties.withColumn(
        "standardized_ratio", F.try_divide("voted_count", "expected_votes")
    )


def decompose_turnout_change(buckets: DataFrame) -> DataFrame:
    """Decompose each county's turnout change since the previous election into rate and composition effects.

    `same_mix_turnout` weights the current rate of each party and age group by its previous registrations. Its
    difference from `previous_turnout` is the rate effect, and its difference from `turnout` is the composition effect.
    """
    group_key = ("county_desc", "party_cd", "age_group")
    group_totals = materialize(
        county_buckets(buckets).groupBy("election_date", *group_key).agg(*sum_counts())
    )
    calendar = Calendar(
        Election(date)
        for (date,) in group_totals.select("election_date").distinct().collect()
    )

    def lag_within_group(column: Column | str) -> Column:
        return F.lag(column).over(
            Window.partitionBy(*group_key).orderBy("election_date")
        )

    election_index = calendar.first_position_from("election_date")
    with_previous = group_totals.filter(F.col("registered_count") > 0).withColumns(
        {
            "previous_election": lag_within_group("election_date"),
            "elections_apart": election_index - lag_within_group(election_index),
            "previous_registered": lag_within_group("registered_count"),
            "previous_voted": lag_within_group("voted_count"),
        }
    )
    previous_total = F.sum("previous_registered")
    return (
        with_previous.filter(F.col("elections_apart") == 1)
        .groupBy(*COUNTY_KEY, "previous_election")
        .agg(
            F.count("*").alias("group_count"),
            (F.sum("previous_voted") / previous_total).alias("previous_turnout"),
            (
                F.sum(F.col("previous_registered") * turnout_rate()) / previous_total
            ).alias("same_mix_turnout"),
            (F.sum("voted_count") / F.sum("registered_count")).alias("turnout"),
        )
    )
