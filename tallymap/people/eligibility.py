"""Turnout with the roster as the denominator, for dimensions that the statistics files lack.

A roster row is eligible for every election on or after its registration date, regardless of status.
Numerators come directly from the vote records, and denominators are running totals over registration dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.dates import is_valid_date, iso_year, label_to_iso
from tallymap.functions.demographics import age_in_year, plausible_age
from tallymap.functions.rates import sum_counts, turnout_rate
from tallymap.functions.text import composite_key, fold, is_not_blank
from tallymap.operators.joins import sort_merge_join
from tallymap.operators.reshape import sum_by_key
from tallymap.operators.skew import detect_hot_keys, salted_join
from tallymap.plans.election_days import (
    distinct_election_dates,
    cumulative_totals_by_election,
)
from tallymap.plans.voters import filter_valid_ids, roster_profiles, collect_vote_dates
from tallymap.schemas import COUNTS
from tallymap.session import materialize

DISTRICT_FIELDS = {
    "congress_dist": "congress",
    "senate_dist": "senate",
    "house_dist": "house",
}

# Households of this size or larger are reported in a single bucket.
MAX_HOUSEHOLD_SIZE_BUCKET = 6


def dated_registrations(roster: DataFrame) -> DataFrame:
    """Return roster rows with a valid voter ID and registration date, adding the ISO date as `registered_on`."""
    return (
        filter_valid_ids(roster)
        .filter(is_valid_date("registr_dt"))
        .withColumn("registered_on", label_to_iso("registr_dt"))
    )


def _eligible_votes() -> Column:
    return F.filter("voted_on", lambda vote_date: vote_date >= F.col("registered_on"))


def _count_by(
    history: DataFrame, registrations: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Count eligible registrations, their votes and first-time votes, grouped by election and `fields`."""
    profiles = roster_profiles(
        registrations,
        [*fields, "registered_on"],
        detect_hot_keys(registrations, "ncid"),
    )
    deltas = profiles.select(
        *fields,
        F.col("registered_on").alias("day"),
        F.col("copies").alias("registered_count"),
    )
    registered = cumulative_totals_by_election(
        deltas, fields, distinct_election_dates(history)
    )

    election_date = F.col("election_date")
    all_votes = sort_merge_join(
        profiles, collect_vote_dates(history), "ncid"
    ).withColumn("election_date", F.explode("voted_on"))
    votes = all_votes.filter(election_date >= F.col("registered_on")).select(
        election_date,
        *fields,
        F.col("copies").alias("voted_count"),
        F.when(election_date == F.get("voted_on", 0), F.col("copies")).alias(
            "first_time_count"
        ),
    )
    return sum_by_key(["election_date", *fields], registered, votes).fillna(
        0, ["voted_count", "first_time_count"]
    )


def turnout_per_district(history: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute turnout for every congress, senate and house district."""
    counts = _count_by(history, dated_registrations(roster), list(DISTRICT_FIELDS))
    wide_counts = counts.withColumnsRenamed(DISTRICT_FIELDS)
    district_types = list(DISTRICT_FIELDS.values())
    districts = wide_counts.unpivot(
        ["election_date", *COUNTS], district_types, "district_type", "district"
    )
    by_district = districts.filter(is_not_blank("district")).groupBy(
        "election_date", "district_type", "district"
    )
    return by_district.agg(*sum_counts()).withColumn("turnout", turnout_rate())


def turnout_per_age(history: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute turnout by sex and single year of age. Implausible ages are grouped under null."""
    by_birth_year = _count_by(
        history, dated_registrations(roster), ["sex_code", "birth_year"]
    )
    age = plausible_age(
        age_in_year(iso_year("election_date"), F.col("birth_year"))
    ).alias("age")
    counts = by_birth_year.groupBy("election_date", "sex_code", age).agg(*sum_counts())
    return counts.withColumn("turnout", turnout_rate())


def turnout_per_cohort(history: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute turnout and first-time voter counts by registration-year cohort."""
    cohorts = dated_registrations(roster).withColumn(
        "cohort_year", iso_year("registered_on")
    )
    counts = _count_by(history, cohorts, ["cohort_year"])
    return counts.select(
        "cohort_year",
        "election_date",
        *COUNTS,
        "first_time_count",
        turnout_rate().alias("turnout"),
    )


def _household_daily_changes(history: DataFrame, roster: DataFrame) -> DataFrame:
    """Count `households` by `day`, new members (`joined`), members who voted (`voters`) and end-of-day `size`.

    Events are aggregated to one row per household and day before the window sort, which limits skew by address.
    """
    address = composite_key(fold("street_address"), fold("zip_code")).alias("household")
    residents = (
        dated_registrations(roster)
        .select("ncid", address, "registered_on")
        .dropna(subset="household")
    )
    members = materialize(
        residents.groupBy("ncid", "household").agg(
            F.min("registered_on").alias("registered_on")
        )
    )

    event_dates = F.concat(
        F.array("registered_on"), F.coalesce(_eligible_votes(), F.array())
    )
    events = salted_join(members, collect_vote_dates(history), "ncid", "left").select(
        "household", F.posexplode(event_dates).alias("number", "day")
    )
    daily = events.groupBy("household", "day").agg(
        F.count_if(F.col("number") == 0).alias("joined"),
        F.count_if(F.col("number") > 0).alias("voters"),
    )
    with_size = daily.withColumn(
        "size", F.sum("joined").over(Window.partitionBy("household").orderBy("day"))
    )
    return with_size.groupBy("day", "size", "joined", "voters").agg(
        F.count("*").alias("households")
    )


def turnout_per_household_size(history: DataFrame, roster: DataFrame) -> DataFrame:
    """Count households, members, votes and households where all or none voted, per election and household size."""
    daily_changes = materialize(_household_daily_changes(history, roster))
    size, new_members, voters, households = map(
        F.col, ("size", "joined", "voters", "households")
    )

    def to_size_bucket(members: Column) -> Column:
        return (
            F.least(members, F.lit(MAX_HOUSEHOLD_SIZE_BUCKET))
            .cast("int")
            .alias("household_size")
        )

    def build_deltas(members: Column, household_delta: Column) -> DataFrame:
        counts = (
            household_delta.alias("household_count"),
            (household_delta * members).alias("member_count"),
        )
        return daily_changes.filter((new_members > 0) & (members > 0)).select(
            "day", to_size_bucket(members), *counts
        )

    # When a household grows, add it to its new size bucket and subtract it from the previous one.
    deltas = build_deltas(size, households).union(
        build_deltas(size - new_members, -households)
    )
    household_totals = cumulative_totals_by_election(
        deltas, ["household_size"], distinct_election_dates(history)
    )
    votes = daily_changes.filter(voters > 0).select(
        F.col("day").alias("election_date"),
        to_size_bucket(size),
        (households * voters).alias("voted_count"),
        F.when(voters == size, households).alias("all_voted"),
        households.alias("any_voted"),
    )
    counts = (
        sum_by_key(["election_date", "household_size"], household_totals, votes)
        .filter("household_count > 0")
        .fillna(0)
    )
    return counts.withColumn(
        "none_voted", F.col("household_count") - F.col("any_voted")
    ).drop("any_voted")
