"""Incrementally update voters and turnout from a stream of voting records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.operators.joins import sort_merge_join
from tallymap.operators.lookups import narrowed_to
from tallymap.operators.reshape import sum_by_key
from tallymap.operators.skew import deduplicate_within_batches
from tallymap.plans.buckets import (
    merge_bucket_counts,
    bucket_votes,
    turnout_from_counts,
    registration_counts,
)
from tallymap.plans.elections import Calendar
from tallymap.plans.voters import (
    dated_records,
    filter_calendar_records,
    build_participation_bitsets,
    roster_profiles,
)
from tallymap.schemas import BUCKET_KEY
from tallymap.session import materialize
from tallymap.sources.store import Store
from tallymap.streaming.runner import StreamJob


def _deduplicate_votes(votes: DataFrame, thin_floods: bool) -> DataFrame:
    """Deduplicate votes across micro-batches, emitting each one only when it first appears."""
    return (
        deduplicate_within_batches(votes) if thin_floods else votes
    ).dropDuplicates()


def voters_job(store: Store, history: DataFrame, thin_floods: bool = True) -> StreamJob:
    """Build a job that appends each new vote in a history stream to the Parquet table `votes`, exactly once.

    `thin_floods` drops nearby duplicates before the shuffle to reduce skew. It passes the rows through Python,
    so disable it for feeds without heavily duplicated votes.
    """
    votes = _deduplicate_votes(
        dated_records(history).select("election_date", "ncid"), thin_floods
    )
    path = f"{store.root}/votes"
    writer = votes.writeStream.format("parquet").option("path", path)
    return StreamJob(
        store,
        "votes",
        writer,
        lambda: store.spark.read.schema(votes.schema).parquet(path),
    )


def _add_votes(buckets: DataFrame, votes: DataFrame) -> DataFrame:
    return turnout_from_counts(merge_bucket_counts(buckets.drop("turnout_rate"), votes))


def turnout_job(
    store: Store,
    history: DataFrame,
    roster: DataFrame,
    stats: DataFrame,
    calendar: Calendar,
    thin_floods: bool = True,
) -> StreamJob:
    """Build a job that adds a history stream's new voters to `live_turnout`, where every bucket starts at 0 votes.

    The stream uses a dedicated table: adding to one populated by a batch build would double-count voters.
    See `voters_job` for `thin_floods`.
    """
    table = store.table("live_turnout", partition_by="election_date")
    if not table.exists():
        initial_counts = registration_counts(stats, calendar).withColumn(
            "voted_count", F.lit(0)
        )
        table.replace(turnout_from_counts(sum_by_key(BUCKET_KEY, initial_counts)))
    profiles = materialize(roster_profiles(roster))

    def merge_batch(new_voters: DataFrame, batch_id: int) -> None:
        # Streaming state is only committed if the whole micro-batch is consumed, which a join does not guarantee.
        new_voters = materialize(new_voters)
        voters = sort_merge_join(
            narrowed_to(profiles, new_voters, "ncid"),
            build_participation_bitsets(new_voters, calendar),
            "ncid",
        )
        table.merge(
            sum_by_key(BUCKET_KEY, bucket_votes(voters, calendar)), _add_votes, batch_id
        )

    votes = _deduplicate_votes(
        filter_calendar_records(history, calendar).select("election_lbl", "ncid"),
        thin_floods,
    )
    return StreamJob(
        store, "live_turnout", votes.writeStream.foreachBatch(merge_batch), table.read
    )
