"""Coverage and reconciliation checks across vote counts, published registration counts and the roster."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.dates import try_label_to_iso
from tallymap.functions.demographics import age_group, age_in_year
from tallymap.functions.rates import or_zero, turnout_rate
from tallymap.operators.reshape import is_non_null_key, sum_by_key
from tallymap.plans.buckets import counted_stats
from tallymap.plans.elections import Calendar, Election
from tallymap.plans.voters import birth_year, filter_valid_ids
from tallymap.schemas import BUCKET_KEY, CODES, COUNTS, COUNTY_KEY
from tallymap.session import materialize


def _has_denominator() -> Column:
    return F.col("registered_count").isNotNull() & is_non_null_key(BUCKET_KEY)


def coverage(bucket_counts: DataFrame, calendar: Calendar) -> DataFrame:
    """Summarize matched buckets, lost votes, zero denominators and overall turnout for each calendar election."""
    # The input may include unmatched voters with a null county; they count as dropped, not as `lost_votes`.
    registered = F.col("registered_count")
    voted = F.when(F.col("county_desc").isNotNull(), F.col("voted_count"))
    measures = bucket_counts.select(
        "election_date",
        voted.isNotNull().cast("int").alias("numerator_buckets"),
        (voted.isNotNull() & _has_denominator()).cast("int").alias("matched_buckets"),
        F.when(~_has_denominator(), voted).alias("lost_votes"),
        registered,
        F.when(
            registered.isNotNull(), or_zero(F.when(_has_denominator(), voted))
        ).alias("voted_count"),
        (registered == 0).cast("int").alias("zero_registered_buckets"),
    )
    return sum_by_key(
        ["election_date"], measures, calendar.table(bucket_counts.sparkSession)
    ).select(
        "election_date",
        or_zero("numerator_buckets").alias("numerator_buckets"),
        or_zero("matched_buckets").alias("matched_buckets"),
        "lost_votes",
        *COUNTS,
        turnout_rate().alias("turnout"),
        or_zero("zero_registered_buckets").alias("zero_registered_buckets"),
    )


def lost_votes(bucket_counts: DataFrame) -> DataFrame:
    """Return buckets that have votes but no denominator, with the most general applicable `reason`."""
    county_window = Window.partitionBy(*COUNTY_KEY)
    bucket_counts = materialize(
        bucket_counts.withColumn(
            "county_denominators", F.count("registered_count").over(county_window)
        )
    )
    election_counts = bucket_counts.groupBy("election_date").agg(
        F.count("registered_count").alias("election_denominators")
    )
    reason = (
        F.when(F.col("election_denominators") == 0, "no_election")
        .when(F.col("county_denominators") == 0, "no_county")
        .when(~is_non_null_key(CODES), "null_code")
        .otherwise("no_group")
    )
    unmatched_buckets = bucket_counts.filter(
        F.col("voted_count").isNotNull() & ~_has_denominator()
    )
    # Safe to broadcast: there is only one row per election.
    joined = unmatched_buckets.join(F.broadcast(election_counts), "election_date")
    return joined.select(*BUCKET_KEY, "voted_count", reason.alias("reason"))


def reconcile_roster(
    roster: DataFrame, stats: DataFrame, calendar: Calendar, election: Election
) -> DataFrame:
    """Reconcile roster registrations in effect at an election with its published counts, by county and group."""
    group_key = ("county_desc", *CODES)
    is_removed = F.col("status_cd").eqNullSafe("R")
    registered_after_election = (
        try_label_to_iso("registr_dt") > election.date
    ).eqNullSafe(True)
    registrations = filter_valid_ids(roster).filter(
        ~is_removed & ~registered_after_election
    )
    registrations = registrations.withColumn(
        "age_group", age_group(age_in_year(F.lit(election.year), birth_year()))
    )
    merged_counts = sum_by_key(
        group_key,
        registrations.select(*group_key, F.lit(1).alias("on_roster")),
        counted_stats(stats, calendar.only(election)).select(
            *group_key, "registered_count"
        ),
    )

    roster_count = F.col("on_roster")
    stats_count = F.col("registered_count")
    status = (
        F.when(stats_count.isNull(), "roster_only")
        .when(roster_count.isNull(), "stats_only")
        .when(roster_count == stats_count, "equal")
        .otherwise("differs")
    )
    return merged_counts.select(
        *group_key,
        or_zero(roster_count).alias("roster_count"),
        or_zero(stats_count).alias("stats_count"),
        (or_zero(roster_count) - or_zero(stats_count)).alias("difference"),
        status.alias("status"),
    )
