"""Run the streaming jobs by replaying source tables. Each query returns its output table after the last batch."""

from pyspark.sql import DataFrame, SparkSession

from tallymap.plans.dataset import Dataset
from tallymap.sources.layout import write_stats_files
from tallymap.streaming import newcomers, registrations, uploads, votes
from tallymap.streaming.replay import Feed, replay, create_replay_store
from tallymap.streaming.runner import stream_table


def _create_replay_stream(
    dataset: Dataset, table: str, *columns: str
) -> tuple[Feed, DataFrame]:
    """Return a replay feed for the given table columns and a stream that reads its landing folder."""
    feed = Feed.of_rows(dataset.raw(table).select(*columns))
    return feed, stream_table(dataset.spark, feed.landing, table).select(*columns)


def stream_election_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streaming history records to one row per voter and election."""
    feed, history = _create_replay_stream(
        Dataset(spark, data_dir), "vote_history", "ncid", "election_lbl", "loaded_at"
    )
    return replay(votes.voters_job(create_replay_store(spark), history), feed)


def stream_turnout_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the turnout table as voting records stream in."""
    dataset = Dataset(spark, data_dir)
    store = create_replay_store(spark)
    feed, history = _create_replay_stream(
        dataset, "vote_history", "ncid", "election_lbl", "loaded_at"
    )
    return replay(
        votes.turnout_job(
            store,
            history,
            dataset.roster,
            dataset.county_stats,
            dataset.listed_elections,
        ),
        feed,
    )


def stream_stats_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the statistics folder and update county registration totals as files land."""
    stats = Dataset(spark, data_dir).raw("voter_stats")
    feed = Feed.of_files(spark, lambda folder: write_stats_files(stats, folder))
    return replay(
        registrations.stats_totals_job(create_replay_store(spark), feed.landing), feed
    )


def stream_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each county's daily uploads for volume, invalid ids, unmatched ids and late records."""
    dataset = Dataset(spark, data_dir)
    feed, history = _create_replay_stream(
        dataset, "vote_history", "ncid", "election_lbl", "county_desc", "loaded_at"
    )
    return replay(
        uploads.arrivals_job(create_replay_store(spark), history, dataset.roster), feed
    )


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each county's incoming records into upload sessions."""
    feed, history = _create_replay_stream(
        Dataset(spark, data_dir), "vote_history", "county_desc", "loaded_at"
    )
    return replay(uploads.sessions_job(create_replay_store(spark), history), feed)


def stream_registration_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain registration counts by county and party as voters register, move, switch party or are removed."""
    feed, changes = _create_replay_stream(
        Dataset(spark, data_dir), "roster_changes", "*"
    )
    return replay(registrations.counts_job(create_replay_store(spark), changes), feed)


def stream_new_registrant_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming voting records with recent registrations, which may be missing from the statistics."""
    dataset = Dataset(spark, data_dir)
    store = create_replay_store(spark)
    history_feed, history = _create_replay_stream(
        dataset, "vote_history", "ncid", "election_lbl", "loaded_at"
    )
    change_feed, changes = _create_replay_stream(
        dataset, "roster_changes", "ncid", "change_id", "change_type", "changed_at"
    )
    return replay(
        newcomers.new_registrants_job(store, history, changes),
        history_feed,
        change_feed,
    )
