"""Deduplicate voting records into voters and join voters to their registrations.

Skewed ids are reduced by partial aggregation before the shuffle. When the caller passes the `hot` ids,
only those are pre-aggregated, and all other rows are shuffled once, by id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.functions.arrays import with_pushdown_barrier
from tallymap.functions.bitsets import collect_bits
from tallymap.functions.dates import is_valid_date, iso_year, label_to_iso
from tallymap.functions.demographics import age_group, age_in_year
from tallymap.functions.text import is_data_value, to_integer
from tallymap.operators.skew import preaggregate_hot_keys, salted_join
from tallymap.plans.elections import Calendar
from tallymap.schemas import PERSON_CODES, PROFILE_FIELDS, REGISTRATION_FIELDS


def filter_valid_ids(df: DataFrame) -> DataFrame:
    """Drop rows whose `ncid` is null, blank or a header value."""
    return df.withColumn("ncid", with_pushdown_barrier("ncid")).filter(
        is_data_value("ncid")
    )


def filter_calendar_records(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Keep records with a valid id and an exact label match in `calendar`, adding `position` and `election_date`."""
    indexed = history.withColumn(
        "position", with_pushdown_barrier(calendar.position_of_label("election_lbl"))
    )
    return filter_valid_ids(indexed.filter("position >= 0")).withColumn(
        "election_date", calendar.date_at("position")
    )


def dated_records(history: DataFrame) -> DataFrame:
    """Keep records with a valid id and a label that is any valid `MM/DD/YYYY` date, adding `election_date`."""
    return filter_valid_ids(history.filter(is_valid_date("election_lbl"))).withColumn(
        "election_date", label_to_iso("election_lbl")
    )


def distinct_voters(
    history: DataFrame, calendar: Calendar, hot: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate to one row per election and voter, keeping the alphabetically first reporting county.

    If `hot` is given, the result is partitioned by `ncid`, so a join to the roster does not reshuffle it.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy("ncid", "election_date").agg(
            F.min("county_desc").alias("county_desc")
        )

    records = filter_calendar_records(history, calendar).select(
        "ncid", "election_date", "county_desc"
    )
    if hot is not None:
        records = preaggregate_hot_keys(records, "ncid", hot, deduplicate).repartition(
            "ncid"
        )
    return deduplicate(records).select(
        "election_date", "ncid", F.col("county_desc").alias("voted_county_desc")
    )


def collect_vote_dates(history: DataFrame) -> DataFrame:
    """Return one row per voter, partitioned by `ncid`, with their sorted, distinct vote dates in `voted_on`."""
    return (
        dated_records(history)
        .groupBy("ncid")
        .agg(F.sort_array(F.collect_set("election_date")).alias("voted_on"))
    )


def build_participation_bitsets(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one row per voter with `voted_in`, a bitset of the positions of the elections they voted in.

    This deduplicates all elections in one shuffle and leaves the rows partitioned by `ncid`, so a join
    to the roster does not reshuffle the history.
    """
    by_voter = filter_calendar_records(history, calendar).groupBy("ncid")
    return by_voter.agg(collect_bits("position", len(calendar)).alias("voted_in"))


def birth_year() -> Column:
    """Parse `birth_year` as an integer, returning null if it is invalid."""
    return to_integer("birth_year", "int")


def roster_profiles(
    roster: DataFrame,
    fields: Sequence[str] = PROFILE_FIELDS,
    hot: Sequence[str] | None = None,
) -> DataFrame:
    """Return each id's `fields`, with `birth_year` as an integer and the number of roster rows represented in `copies`.

    Duplicate ids count once per row in every result. Collapsing them into a weight keeps a heavily duplicated id
    from skewing the join. If `hot` is given, identical rows are aggregated only for those ids.
    """

    def count_copies(df: DataFrame) -> DataFrame:
        return df.groupBy("ncid", *fields).agg(F.count("*").alias("copies"))

    profile_cols = (
        birth_year().alias(field) if field == "birth_year" else field
        for field in fields
    )
    profiles = filter_valid_ids(roster).select(
        "ncid", *profile_cols, F.lit(1).cast("bigint").alias("copies")
    )
    return (
        count_copies(profiles)
        if hot is None
        else preaggregate_hot_keys(profiles, "ncid", hot, count_copies)
    )


def attach_registrations(voters: DataFrame, roster: DataFrame) -> DataFrame:
    """Join voters to the roster on `ncid`, returning one row per match and null roster columns for unmatched voters.

    `age_group` is null when there is no registration county, since those voters belong to no bucket.
    """
    registrations = filter_valid_ids(roster).select(*REGISTRATION_FIELDS)
    age = age_in_year(iso_year("election_date"), birth_year())
    return salted_join(registrations, voters, "ncid", "right").select(
        *voters.columns,
        F.col("county_desc").alias("reg_county_desc"),
        *PERSON_CODES,
        "birth_year",
        F.when(F.col("county_desc").isNotNull(), age_group(age)).alias("age_group"),
    )
