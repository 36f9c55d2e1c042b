"""Registry of streaming jobs by name, each built from its input folders."""

from tallymap.plans.dataset import Dataset
from tallymap.sources.store import Store
from tallymap.streaming import newcomers, registrations, uploads, votes
from tallymap.streaming.runner import StreamJob, stream_table


def _build_votes_job(store: Store, history_landing: str) -> StreamJob:
    """Deduplicate incoming votes and append them to a table."""
    return votes.voters_job(
        store, stream_table(store.spark, history_landing, "vote_history")
    )


def _build_turnout_job(store: Store, history_landing: str, tables: str) -> StreamJob:
    """Incrementally update the turnout table."""
    dataset = Dataset(store.spark, tables)
    history = stream_table(store.spark, history_landing, "vote_history")
    return votes.turnout_job(
        store, history, dataset.roster, dataset.county_stats, dataset.listed_elections
    )


def _build_arrivals_job(store: Store, history_landing: str, tables: str) -> StreamJob:
    """Count each county's daily uploads and their data quality issues."""
    history = stream_table(store.spark, history_landing, "vote_history")
    return uploads.arrivals_job(store, history, Dataset(store.spark, tables).roster)


def _build_sessions_job(store: Store, history_landing: str) -> StreamJob:
    """Group each county's records into upload sessions."""
    return uploads.sessions_job(
        store, stream_table(store.spark, history_landing, "vote_history")
    )


def _build_stats_totals_job(store: Store, stats: str) -> StreamJob:
    """Aggregate registrations per county as statistics files land."""
    return registrations.stats_totals_job(store, stats)


def _build_registrations_job(store: Store, changes_landing: str) -> StreamJob:
    """Maintain live registration counts by county and party."""
    return registrations.counts_job(
        store, stream_table(store.spark, changes_landing, "roster_changes")
    )


def _build_new_registrants_job(
    store: Store, history_landing: str, changes_landing: str
) -> StreamJob:
    """Match incoming voting records with recent registrations."""
    history = stream_table(store.spark, history_landing, "vote_history")
    return newcomers.new_registrants_job(
        store, history, stream_table(store.spark, changes_landing, "roster_changes")
    )


STREAM_JOBS = {
    "votes": _build_votes_job,
    "turnout": _build_turnout_job,
    "arrivals": _build_arrivals_job,
    "sessions": _build_sessions_job,
    "stats-totals": _build_stats_totals_job,
    "registrations": _build_registrations_job,
    "new-registrants": _build_new_registrants_job,
}
