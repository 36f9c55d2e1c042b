"""Voting method breakdowns and party transitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.text import fold, nulls_last, trim_to_null
from tallymap.plans.voters import dated_records
from tallymap.schemas import COUNTY_KEY

UNKNOWN_METHOD = "UNKNOWN"


def _share(count_col: str, *partition_cols: str) -> Column:
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*partition_cols))


def count_votes_by_method(history: DataFrame) -> DataFrame:
    """Count votes per election, county and method, deduplicating to the first record by county, then load time."""
    method = F.coalesce(fold("voting_method"), F.lit(UNKNOWN_METHOD)).alias(
        "voting_method"
    )
    first_record = F.min(F.struct(*nulls_last("county_desc"), "loaded_at", method))
    votes = (
        dated_records(history)
        .groupBy("ncid", "election_date")
        .agg(first_record.alias("report"))
    )
    by_method = votes.groupBy(
        "election_date", "report.county_desc", "report.voting_method"
    )
    method_counts = by_method.agg(F.count("*").alias("vote_count"))
    return method_counts.withColumn("share", _share("vote_count", *COUNTY_KEY))


def party_switches(history: DataFrame) -> DataFrame:
    """Count voters per election by their party at the previous and current vote, including unchanged parties."""
    party = F.upper(trim_to_null("voted_party_cd"))
    with_party = (
        dated_records(history).withColumn("party", party).dropna(subset="party")
    )
    votes = with_party.groupBy("ncid", "election_date").agg(
        F.min("party").alias("to_party")
    )

    # The aggregation above leaves at most one row per voter and election.
    lagged = votes.withColumn(
        "from_party",
        F.lag("to_party").over(Window.partitionBy("ncid").orderBy("election_date")),
    )
    transitions = lagged.dropna(subset="from_party").groupBy(
        "election_date", "from_party", "to_party"
    )
    matrix = transitions.agg(F.count("*").alias("voter_count"))
    return matrix.withColumn(
        "share", _share("voter_count", "election_date", "from_party")
    )
