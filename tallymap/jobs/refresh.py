"""Incremental updates to stored tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.jobs.build import get_turnout_table
from tallymap.plans.changes import (
    apply_changes,
    current_registrations,
    diff_snapshots,
    snapshot_to_cdc_table,
)
from tallymap.plans.dataset import Dataset
from tallymap.plans.elections import Calendar, Election
from tallymap.plans.voters import dated_records
from tallymap.sources.store import Store, StoredTable

log = logging.getLogger(__name__)

_VOTE_KEY = ["election_date", "ncid"]


def rebuild_election(store: Store, dataset: Dataset, election: Election) -> DataFrame:
    """Overwrite one election's partition of the turnout table, leaving other partitions untouched."""
    table = get_turnout_table(store)
    if election in dataset.listed_elections:
        table.replace_partitions(dataset.turnout(Calendar([election])), [election.date])
    else:
        log.warning(
            "Election %s has no statistics file; the turnout table stays as it is.",
            election.date,
        )
    return table.read()


def _get_voters_table(store: Store) -> StoredTable:
    return store.table("voters", partition_by="election_date")


def _prepare_votes(history: DataFrame, merge_action: str) -> DataFrame:
    votes = (
        dated_records(history)
        .groupBy("ncid", "election_date")
        .agg(
            F.min("county_desc").alias("voted_county_desc"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
    )
    return votes.select(
        *_VOTE_KEY,
        "voted_county_desc",
        "first_loaded_at",
        F.lit(merge_action).alias("merge_action"),
    )


def store_voters(store: Store, history: DataFrame) -> DataFrame:
    """Deduplicate `history` by voter and election, and overwrite the `voters` table with the result."""
    return _get_voters_table(store).replace(_prepare_votes(history, "kept"))


def _upsert_votes(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    county = F.least("stored.voted_county_desc", "arriving.voted_county_desc")
    is_updated = (F.col("stored.merge_action") == "kept") & ~county.eqNullSafe(
        F.col("stored.voted_county_desc")
    )
    action = F.when(is_updated, "updated").otherwise(
        F.coalesce("stored.merge_action", "arriving.merge_action")
    )
    return (
        stored.alias("stored")
        .join(arriving.alias("arriving"), ["ncid", "election_date"], "full")
        .select(
            *_VOTE_KEY,
            county.alias("voted_county_desc"),
            F.least("stored.first_loaded_at", "arriving.first_loaded_at").alias(
                "first_loaded_at"
            ),
            action.alias("merge_action"),
        )
    )


def merge_ballots(store: Store, history: DataFrame) -> DataFrame:
    """Upsert voting records into the `voters` table, rewriting only the affected election partitions.

    `merge_action` records how a vote differs from the initial load, so merging the same records
    is idempotent.
    """
    table = _get_voters_table(store)
    table.merge(_prepare_votes(history, "inserted"), _upsert_votes)
    return table.read()


def store_roster(store: Store, roster: DataFrame) -> DataFrame:
    """Overwrite the `registrations` table with a cleaned roster snapshot."""
    return store.table("registrations").replace(snapshot_to_cdc_table(roster))


def merge_changes(store: Store, changes: DataFrame) -> DataFrame:
    """Apply changes to the `registrations` table and return the current roster.

    The result is the same regardless of how the change log is batched, ordered or replayed.
    """
    table = store.table("registrations")
    return current_registrations(table.replace(apply_changes(table.read(), changes)))


def derive_changes(
    store: Store, old_snapshot: DataFrame, new_snapshot: DataFrame
) -> DataFrame:
    """Overwrite the `derived_changes` table with the diff of two cleaned snapshots."""
    return store.table("derived_changes").replace(
        diff_snapshots(old_snapshot, new_snapshot)
    )
