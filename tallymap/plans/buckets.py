"""Turnout per bucket, keyed by election, county and the five demographic codes.

The statistics files provide the denominators and determine which buckets exist. Votes are assigned to the
bucket of the voter's registration. Both sides stay unaggregated, as rows of bucket key and count, until a
single aggregation merges them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.functions.bitsets import has_bit
from tallymap.functions.dates import label_to_iso
from tallymap.functions.demographics import age_group, age_in_year
from tallymap.functions.rates import or_zero, sum_counts, turnout_rate
from tallymap.functions.text import is_not_blank, to_integer
from tallymap.operators.joins import sort_merge_join
from tallymap.operators.reshape import is_non_null_key, sum_by_key
from tallymap.plans.elections import Calendar, is_dated_stats_file, stats_file_label
from tallymap.plans.voters import build_participation_bitsets, roster_profiles
from tallymap.schemas import BUCKET_KEY, COUNTY_KEY, PERSON_CODES


def matches_file_election() -> Column:
    """Return whether a statistics row's election label matches the election in its file name."""
    return F.col("election_date_raw").eqNullSafe(stats_file_label("file_name"))


def is_registration_stat() -> Column:
    """Return whether a statistics row's `stats_type` marks it as a count of registered voters."""
    return F.lower("stats_type").eqNullSafe("voter")


def _registration_rows(stats: DataFrame, calendar: Calendar | None) -> DataFrame:
    if calendar is None:
        matched_stats = stats.filter(
            is_dated_stats_file("file_name") & matches_file_election()
        )
        election_date = label_to_iso("election_date_raw")
    else:
        position = calendar.position_of_file("file_name")
        calendar_stats = stats.filter(F.col("file_name").isin(calendar.stats_files))
        matched_stats = calendar_stats.filter(
            F.col("election_date_raw").eqNullSafe(calendar.label_at(position))
        )
        election_date = calendar.date_at(position)
    copies = F.col("copies") if "copies" in stats.columns else 1
    derived_cols = {
        "election_date": election_date,
        "registered_count": to_integer("total_voters") * copies,
    }
    return matched_stats.filter(is_registration_stat()).withColumns(derived_cols)


def counted_stats(stats: DataFrame, calendar: Calendar | None = None) -> DataFrame:
    """Return the statistics rows used for denominators, adding `election_date` and `registered_count`.

    Without a calendar, every file with a valid name is included. Zero and negative counts are kept, and each
    count is multiplied by `copies` if that column is present.
    """
    return _registration_rows(stats, calendar).dropna(subset="registered_count")


def latest_election_with_registrations(
    stats: DataFrame, calendar: Calendar
) -> Calendar:
    """Return a calendar of only the latest election with a denominator, or an empty calendar if there is none."""
    candidates = (Calendar([election]) for election in reversed(calendar.elections))
    return next(
        (
            candidate
            for candidate in candidates
            if not counted_stats(stats, candidate).isEmpty()
        ),
        Calendar([]),
    )


def registration_counts(
    stats: DataFrame, calendar: Calendar, key: Sequence[str] = BUCKET_KEY
) -> DataFrame:
    """Return unaggregated rows of `key` and `registered_count`. Unparseable counts are null, so sums ignore them."""
    return _registration_rows(stats, calendar).select(*key, "registered_count")


def registered_buckets(stats: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the turnout denominators: total `registered_count` per bucket."""
    return sum_by_key(BUCKET_KEY, registration_counts(stats, calendar)).dropna(
        subset="registered_count"
    )


def bucket_votes(
    profiles: DataFrame, calendar: Calendar, applies: Column | None = None
) -> DataFrame:
    """Explode roster profiles with `voted_in` bitsets into unaggregated rows of bucket key and `voted_count`.

    `applies` optionally restricts a profile to certain values of `position`. Profiles with a null county are dropped.
    """
    profile_elections = profiles.dropna(subset="county_desc").withColumn(
        "position", calendar.each_position()
    )
    votes = profile_elections.filter(has_bit("voted_in", "position"))
    return (votes if applies is None else votes.filter(applies)).select(
        calendar.date_at("position").alias("election_date"),
        "county_desc",
        *PERSON_CODES,
        age_group(age_in_year(calendar.year_at("position"), F.col("birth_year"))).alias(
            "age_group"
        ),
        F.col("copies").alias("voted_count"),
    )


def vote_counts(history: DataFrame, roster: DataFrame, calendar: Calendar) -> DataFrame:
    """Return unaggregated rows of bucket key and `voted_count`. A voter is counted once per roster row."""
    return bucket_votes(
        sort_merge_join(
            roster_profiles(roster),
            build_participation_bitsets(history, calendar),
            "ncid",
        ),
        calendar,
    )


def merge_bucket_counts(registrations: DataFrame, votes: DataFrame) -> DataFrame:
    """Sum the counts for every bucket in either input. A count is null if its input lacks the bucket."""
    return sum_by_key(BUCKET_KEY, registrations, votes)


def turnout_from_counts(
    merged_counts: DataFrame, key: Sequence[str] = BUCKET_KEY
) -> DataFrame:
    """Compute turnout for the keys that have a denominator. Keys with a null column get zero votes."""
    matched_votes = or_zero(F.when(is_non_null_key(key), F.col("voted_count")))
    registered = merged_counts.filter(F.col("registered_count").isNotNull())
    counts = registered.select(
        *key, "registered_count", matched_votes.alias("voted_count")
    )
    return counts.withColumn("turnout_rate", turnout_rate())


def turnout_buckets(
    history: DataFrame, roster: DataFrame, stats: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build the turnout table for all elections in the calendar, scanning each input once."""
    merged_counts = merge_bucket_counts(
        registration_counts(stats, calendar), vote_counts(history, roster, calendar)
    )
    return turnout_from_counts(merged_counts)


def county_buckets(buckets: DataFrame) -> DataFrame:
    """Keep buckets with a non-blank county and trim the county name. Trimming may produce duplicate keys."""
    return buckets.filter(is_not_blank("county_desc")).withColumn(
        "county_desc", F.trim("county_desc")
    )


def county_totals(buckets: DataFrame) -> DataFrame:
    """Sum registrations and votes per election and county."""
    return county_buckets(buckets).groupBy(*COUNTY_KEY).agg(*sum_counts())
