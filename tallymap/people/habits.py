"""Voting habits: per-voter history, retention, lapsed registrants and frequent election sets."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.bitsets import (
    to_bit_string,
    first_member,
    last_member,
    longest_run,
    member_count,
)
from tallymap.functions.rates import or_zero
from tallymap.operators.joins import sort_merge_join
from tallymap.operators.reshape import repartition_for_explode
from tallymap.people.eligibility import dated_registrations
from tallymap.plans.election_days import (
    distinct_election_dates,
    with_election_positions,
)
from tallymap.plans.elections import Calendar
from tallymap.plans.voters import build_participation_bitsets, collect_vote_dates
from tallymap.session import materialize


def summarize_voter_history(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each voter's vote count, first and last election, 0/1 `pattern` over all elections and longest streak."""
    voters = build_participation_bitsets(history, calendar).withColumn(
        "pattern", to_bit_string("voted_in", len(calendar))
    )
    return voters.select(
        "ncid",
        member_count("pattern").alias("vote_count"),
        calendar.date_at(first_member("pattern")).alias("first_election"),
        calendar.date_at(last_member("pattern")).alias("last_election"),
        "pattern",
        longest_run("pattern").alias("longest_streak"),
    )


def retention(history: DataFrame) -> DataFrame:
    """For each pair of elections, count the voters in the earlier one who also voted in the later one.

    Voters are first aggregated by voting pattern, so date pairs are only generated once per distinct pattern.
    """
    patterns = (
        collect_vote_dates(history)
        .groupBy("voted_on")
        .agg(F.count("*").alias("people"))
    )
    exploded = patterns.select(
        "*", F.posexplode("voted_on").alias("place", "earlier_election")
    )
    same_or_later_date = F.explode(
        F.slice("voted_on", F.col("place") + 1, F.size("voted_on"))
    )
    pair_key = ["earlier_election", "later_election"]
    pairs = exploded.withColumn("later_election", same_or_later_date)
    overlaps = materialize(
        pairs.groupBy(*pair_key).agg(F.sum("people").alias("both_voters"))
    )

    self_pairs = overlaps.filter("earlier_election = later_election")
    elections = with_election_positions(
        self_pairs.selectExpr(
            "later_election AS day", "both_voters AS voters", "true AS is_election"
        )
    )
    earlier = repartition_for_explode(
        elections.filter("position + 1 < elections"), "position"
    ).selectExpr(
        "day AS earlier_election",
        "voters AS earlier_voters",
        "explode(sequence(position + 1, elections - 1)) AS later",
    )
    later = elections.selectExpr(
        "day AS later_election", "voters AS later_voters", "position AS later"
    )
    retained_count = or_zero("both_voters")
    return (
        earlier.join(later, "later")
        .join(overlaps, pair_key, "left")
        .select(
            *pair_key,
            "earlier_voters",
            "later_voters",
            retained_count.alias("both_voters"),
            (retained_count / F.col("earlier_voters")).alias("retention"),
        )
    )


def lapsed_registrants(
    history: DataFrame, roster: DataFrame, recent_elections: int
) -> DataFrame:
    """Return active registrants who were eligible for all of the most recent elections but voted in none."""
    recent = (
        distinct_election_dates(history)
        .orderBy(F.desc("election_date"))
        .take(recent_elections)
    )
    cutoff_date = F.lit(recent[-1].election_date if recent else None)
    active = dated_registrations(roster).filter(
        (F.col("status_cd") == "A") & (F.col("registered_on") <= cutoff_date)
    )
    registrants = active.groupBy("ncid").agg(F.min("county_desc").alias("county_desc"))
    vote_summaries = sort_merge_join(
        registrants, collect_vote_dates(history), "ncid", "left"
    ).select(
        "ncid",
        "county_desc",
        or_zero(F.array_size("voted_on")).alias("earlier_votes"),
        F.array_max("voted_on").alias("last_election"),
    )
    return vote_summaries.filter(
        F.isnull("last_election") | (F.col("last_election") < cutoff_date)
    )


def frequent_sets(history: DataFrame, min_support: float) -> DataFrame:
    """Mine the sets of elections where at least `min_support` of all voters voted in every election in the set."""
    baskets = materialize(
        collect_vote_dates(history).select(F.col("voted_on").alias("items"))
    )
    num_voters = baskets.count()

    # Lower the threshold by half a voter so that borderline itemsets are decided by the exact filter below.
    itemsets = (
        FPGrowth(minSupport=max(0.0, min_support - 0.5 / max(num_voters, 1)))
        .fit(baskets)
        .freqItemsets
    )
    election_sets = itemsets.select(
        F.array_join(F.sort_array("items"), ",").alias("elections"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("voter_count"),
        F.try_divide("freq", F.lit(num_voters)).alias("support"),
    )
    return election_sets.filter(F.col("support") >= min_support)
