"""Test streaming jobs, including recovery from a crash after a micro-batch is written but before Spark commits it."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallymap.cli import main
from tallymap.plans.dataset import Dataset
from tallymap.session import default_settings, literal_table
from tallymap.sources.layout import write_stats_files
from tallymap.sql_specs import sql_spec
from tallymap.streaming import newcomers, registrations, uploads, votes
from tallymap.streaming.batch_log import BatchLog
from tallymap.streaming.replay import REPLAY_BATCHES, Feed
from tallymap.streaming.runner import CHANGELOG_SETTING, STREAM_SETTINGS, stream_table
from tests.support import (
    assert_same_table,
    to_multiset,
    read_tables,
    run_duckdb,
    write_tables,
)

# Maps each SQL specification to its source tables and a factory that builds the job from their streams.
JOBS = {
    "streamed_votes": (
        ["vote_history"],
        lambda store, dataset, history: votes.voters_job(store, history),
    ),
    "live_turnout": (
        ["vote_history"],
        lambda store, dataset, history: votes.turnout_job(
            store, history, dataset.roster, dataset.stats, dataset.listed_elections
        ),
    ),
    "daily_arrivals": (
        ["vote_history"],
        lambda store, dataset, history: uploads.arrivals_job(
            store, history, dataset.roster
        ),
    ),
    "upload_sessions": (
        ["vote_history"],
        lambda store, dataset, history: uploads.sessions_job(store, history, 60),
    ),
    "registration_counts": (
        ["roster_changes"],
        lambda store, dataset, changes: registrations.counts_job(
            store, changes, compaction_interval=1
        ),
    ),
    "new_registrant_ballots": (
        ["vote_history", "roster_changes"],
        lambda store, dataset, history, changes: newcomers.new_registrants_job(
            store, history, changes, 45, 1
        ),
    ),
}


def run_with_simulated_crash(make_job, feeds):
    """Restart the job for each input batch, deleting the second batch's commit file to force a replay."""
    for batch_index in range(REPLAY_BATCHES):
        for feed in feeds:
            feed.land(batch_index)
        job = make_job()
        job.catch_up()
        if batch_index == 1:
            for file_name in ("1", ".1.crc"):
                Path(job.checkpoint, "commits", file_name).unlink()
    return job.result().toArrow()


@pytest.mark.parametrize("spec", JOBS)
def test_replayed_batch_is_counted_exactly_once(spark, store, odd_dir, spec):
    dataset, (tables, make_job) = Dataset(spark, odd_dir), JOBS[spec]
    feeds = [Feed.of_rows(dataset.raw(table)) for table in tables]
    streams = [
        stream_table(spark, feed.landing, table) for feed, table in zip(feeds, tables)
    ]
    result = run_with_simulated_crash(lambda: make_job(store, dataset, *streams), feeds)
    assert_same_table(result, run_duckdb(odd_dir, sql_spec(spec)))


def test_stats_file_is_counted_exactly_once(spark, store, odd_dir):
    feed = Feed.of_files(
        spark,
        lambda folder: write_stats_files(
            Dataset(spark, odd_dir).raw("voter_stats"), folder
        ),
    )
    Path(feed.landing, "notes.txt").write_text("not a statistics file")
    totals = run_with_simulated_crash(
        lambda: registrations.stats_totals_job(store, feed.landing), [feed]
    )
    assert_same_table(totals, run_duckdb(odd_dir, sql_spec("county_registrations")))
    assert all(spark.conf.get(setting, None) is None for setting in STREAM_SETTINGS)


@pytest.fixture
def landing(tmp_path):
    """Return a landing directory and a function that writes table rows to it as a new Parquet file."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_rows(table, *rows):
        staged_file = Path(
            write_tables(tmp_path / "next", **{table: list(rows)}), f"{table}.parquet"
        )
        staged_file.rename(landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet")

    return str(landing_dir), write_rows


def test_live_turnout_is_isolated_from_batch_output_in_same_store(
    store, odd_dir, landing
):
    landing_dir, write_rows = landing
    write_rows("vote_history", *read_tables(odd_dir)["vote_history"])
    assert main(["backfill", "--tables", odd_dir, "--output", store.root]) == 0
    assert (
        main(
            [
                "watch",
                "turnout",
                "--history-landing",
                landing_dir,
                "--tables",
                odd_dir,
                "--output",
                store.root,
            ]
        )
        == 0
    )
    for table in ("turnout", "live_turnout"):
        assert_same_table(
            store.table(table).read().toArrow(),
            run_duckdb(odd_dir, sql_spec("turnout_buckets")),
        )


def test_catch_up_snapshots_state_and_deduplicates_votes_across_runs(
    spark, store, odd_dir, landing
):
    def get_state_file_suffixes(version):
        return {
            path.suffix for path in Path(job.checkpoint, "state").rglob(f"{version}.*")
        } - {".crc"}

    landing_dir, write_rows = landing
    dataset = Dataset(spark, odd_dir)
    records = read_tables(odd_dir)["vote_history"]
    history = stream_table(spark, landing_dir, "vote_history")
    job = votes.turnout_job(
        store, history, dataset.roster, dataset.stats, dataset.listed_elections
    )
    # Each file redelivers earlier records. The second run uses changelog checkpointing, as a long-running job would.
    runs = [
        (4, {}, ".zip"),
        (2, {CHANGELOG_SETTING: "true"}, ".changelog"),
        (1, {}, ".zip"),
    ]
    for version, (step, settings, expected_suffix) in enumerate(runs, 1):
        write_rows("vote_history", *records[::step])
        with default_settings(spark, settings):
            job.catch_up()
        assert expected_suffix in get_state_file_suffixes(version)
    assert_same_table(
        job.result().toArrow(), run_duckdb(odd_dir, sql_spec("live_turnout"))
    )


def test_late_record_merges_adjacent_sessions(spark, store, landing):
    def make_record(offset_minutes):
        return {
            "county_desc": "ASH",
            "loaded_at": datetime(2020, 1, 1) + timedelta(minutes=offset_minutes),
        }

    landing_dir, write_rows = landing
    job = uploads.sessions_job(
        store, stream_table(spark, landing_dir, "vote_history"), gap_minutes=60
    )
    duration_minutes = (
        F.unix_seconds("session_end") - F.unix_seconds("session_start")
    ) / 60

    write_rows("vote_history", make_record(0), make_record(120), make_record(1_000_000))
    job.catch_up()
    assert to_multiset(job.result().select(duration_minutes, "record_count")) == {
        (0, 1): 3
    }
    files_before = set(store.table("upload_sessions").read().inputFiles())
    write_rows("vote_history", make_record(60))
    job.catch_up()
    assert (
        len(files_before & set(store.table("upload_sessions").read().inputFiles())) == 1
    )
    assert to_multiset(job.result().select(duration_minutes, "record_count")) == {
        (120, 3): 1,
        (0, 1): 1,
    }


def test_registration_counts_reflect_latest_state_and_ignore_stale_changes(
    store, landing
):
    landing_dir, write_rows = landing
    steps = [
        (1, "add", "ASH", ["ASH"]),
        (2, "update", "ELM", ["ELM"]),
        (2, "update", "ELM", ["ELM"]),
        (1, "add", "ASH", ["ELM"]),
        (4, "remove", None, []),
        (3, "update", "FIR", []),
    ]
    for day, change_type, county, expected_counties in steps:
        change = {
            "change_id": day,
            "changed_at": datetime(2020, 1, day),
            "change_type": change_type,
        }
        write_rows("roster_changes", {**change, "ncid": "P1", "county_desc": county})
        assert (
            main(
                [
                    "watch",
                    "registrations",
                    "--changes-landing",
                    landing_dir,
                    "--output",
                    store.root,
                ]
            )
            == 0
        )
        assert to_multiset(store.table("registration_counts").read()) == {
            (name, None, 1): 1 for name in expected_counties
        }


def test_batch_log_reads_and_compacts_only_affected_partitions(spark, store):
    def make_df(*partitions):
        return literal_table(
            spark,
            [(partition, "same") for partition in partitions],
            "part int, value string",
        )

    table = store.table("log", partition_by="part")
    log = BatchLog(
        table, make_df().schema, lambda df: df.distinct(), compaction_interval=2
    )
    log.append(make_df(1, 2), [1, 2], batch_id=0)
    unaffected_files = log.before(1, [2]).inputFiles()
    for batch_id in (1, 2, 3, 3):
        log.append(make_df(1), [1], batch_id)
    assert (
        log.before(4, [2]).inputFiles() == unaffected_files
        and len(table.read().inputFiles()) == 3
    )
    # Batch 2 compacted batches 0 and 1 into a single row.
    assert to_multiset(log.before(3, [1])) == {(1, "same"): 2} and to_multiset(
        log.before(4, [1])
    ) == {(1, "same"): 3}


def test_backlog_is_processed_in_size_limited_batches(spark, store, landing):
    landing_dir, write_rows = landing
    for ncid in ("P1", "P2", "P1"):
        write_rows("vote_history", {"ncid": ncid, "election_lbl": "11/04/2025"})
    job = votes.voters_job(
        store,
        stream_table(spark, landing_dir, "vote_history", max_batch_bytes=1),
        thin_floods=False,
    )
    job.catch_up()
    assert Path(job.checkpoint, "commits", "2").exists()
    assert to_multiset(job.result()) == {
        ("2025-11-04", "P1"): 1,
        ("2025-11-04", "P2"): 1,
    }
