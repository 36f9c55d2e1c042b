"""Test table refreshes, merges and backfills, including idempotency and recovery from interrupted runs."""

import pytest
from pyspark.errors import SparkRuntimeException

from tallymap.functions.dates import is_late_arrival
from tallymap.jobs import refresh
from tallymap.jobs.backfill import Backfill
from tallymap.jobs.build import get_turnout_table
from tallymap.plans.buckets import turnout_buckets
from tallymap.plans.changes import registration_versions
from tallymap.plans.dataset import Dataset
from tallymap.plans.elections import Election
from tallymap.sources.store import VersionedOutput
from tallymap.sql_specs import sql_spec
from tests.support import assert_same_table, to_multiset, run_duckdb


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


def assert_matches_sql_spec(df, dataset, spec_name):
    assert_same_table(df.toArrow(), run_duckdb(dataset.data_dir, sql_spec(spec_name)))


def test_rebuild_overwrites_only_target_election_and_is_idempotent(store, data):
    def get_other_election_files(df):
        return {path for path in df.inputFiles() if "2025-11-04" not in path}

    zero_turnout_df = turnout_buckets(
        data.history.limit(0), data.roster, data.stats, data.listed_elections
    )
    initial_df = get_turnout_table(store).replace(zero_turnout_df)
    rebuilt_df = refresh.rebuild_election(store, data, Election("2025-11-04"))
    assert get_other_election_files(rebuilt_df) == get_other_election_files(initial_df)
    assert set(
        to_multiset(rebuilt_df.filter("voted_count > 0").select("election_date"))
    ) == {("2025-11-04",)}
    assert to_multiset(
        refresh.rebuild_election(store, data, Election("2025-11-04"))
    ) == to_multiset(rebuilt_df)
    assert to_multiset(
        refresh.rebuild_election(store, data, Election("2010-01-05"))
    ) == to_multiset(rebuilt_df)


def test_ballot_merge_is_idempotent(store, data):
    refresh.store_voters(store, data.history.filter(~is_late_arrival()))
    for _ in range(2):
        merged_df = refresh.merge_ballots(store, data.history.filter(is_late_arrival()))
    assert set(to_multiset(merged_df.select("merge_action"))) == {
        ("inserted",),
        ("updated",),
        ("kept",),
    }
    assert_matches_sql_spec(merged_df, data, "merged_voters")


def test_roster_merge_is_atomic_and_idempotent(store, data):
    snapshot_df = refresh.store_roster(store, data.roster)
    with pytest.raises(SparkRuntimeException):
        refresh.merge_changes(
            store, data.changes.filter("raise_error('stopped') IS NULL")
        )
    assert to_multiset(store.table("registrations").read()) == to_multiset(snapshot_df)

    refresh.merge_changes(store, data.changes)
    assert_matches_sql_spec(
        refresh.merge_changes(store, data.changes), data, "merged_roster"
    )


def test_merging_out_of_order_and_duplicate_batches_matches_single_merge(store, data):
    refresh.store_roster(store, data.roster)
    for hash_buckets in ("2", "0, 2", "1", "0"):
        merged_df = refresh.merge_changes(
            store, data.changes.filter(f"pmod(hash(change_id), 3) IN ({hash_buckets})")
        )
    assert_matches_sql_spec(merged_df, data, "merged_roster")


def test_registration_versions_are_correct_for_skewed_keys(data):
    assert_matches_sql_spec(
        registration_versions(data.changes, hot_rows=5), data, "roster_versions"
    )


def test_backfill_resumes_after_interruption_between_write_and_progress_commit(
    store, data, monkeypatch
):
    backfill = Backfill(store, data)
    original_publishing = VersionedOutput.publishing
    backfill.run(max_elections=3, elections_per_step=2)
    committed_files = set(get_turnout_table(store).read().inputFiles())

    def interrupt_before_progress_commit(output):
        if output.path.endswith("backfill_progress"):
            raise KeyboardInterrupt
        return original_publishing(output)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(VersionedOutput, "publishing", interrupt_before_progress_commit)
        backfill.run(elections_per_step=1)
    assert set(get_turnout_table(store).read().inputFiles()) > committed_files

    backfill.run()
    dates = data.listed_elections.dates
    assert backfill.finished() == dict.fromkeys(dates[:3], 1) | dict.fromkeys(
        dates[3:], 2
    )
    assert set(get_turnout_table(store).read().inputFiles()) > committed_files
    assert_matches_sql_spec(get_turnout_table(store).read(), data, "turnout_buckets")
    assert_matches_sql_spec(store.table("qa").read(), data, "qa_summary")

    version = get_turnout_table(store).current()
    backfill.run()
    assert get_turnout_table(store).current() == version
