"""Run every query on sample, edge-case and empty tables, comparing it with its SQL specification if it has one."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymap.catalog import get_all_queries
from tallymap.errors import InputError
from tallymap.sql_specs import sql_spec
from tests.support import assert_same_table, run_duckdb

# Queries whose SQL specification is named after their output table.
SPEC_NAMES = {
    "turnout_all_elections": "all_elections_turnout",
    "turnout_single_election": "single_election_turnout",
    "turnout_from_extracts": "delivered_turnout",
    "load_history_files": "delivered_history",
    "load_roster_files": "delivered_roster",
    "load_stats_files": "delivered_stats",
    "load_county_features": "feature_extents",
    "export_sorted_buckets": "numbered_turnout",
    "rebuild_one_election": "partly_rebuilt_turnout",
    "merge_late_ballots": "merged_voters",
    "merge_roster_changes": "merged_roster",
    "publish_selected_elections": "selected_elections_turnout",
    "consolidate_roster": "consolidated_roster",
    "discover_elections": "stats_file_overview",
    "rake_roster_weights": "raked_roster_weights",
    "approx_age_quantiles": "age_quantiles",
    "stream_election_voters": "streamed_votes",
    "stream_turnout_buckets": "live_turnout",
    "stream_stats_files": "county_registrations",
    "stream_daily_arrivals": "daily_arrivals",
    "stream_upload_sessions": "upload_sessions",
    "stream_registration_counts": "registration_counts",
    "stream_new_registrant_ballots": "new_registrant_ballots",
}

# Samples, sketches and fitted models. Their accuracy is tested in their own modules.
QUERIES_WITHOUT_SPEC = {
    "audit_sample",
    "approx_crowded_addresses",
    "approx_distinct_voters",
    "bucket_turnout_model",
    "precinct_segments",
    "probabilistic_person_linkage",
    "sampled_turnout_preview",
    "small_group_turnout_model",
    "turnout_odds_ratios",
    "vote_propensity_model",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases, run concurrently because single-threaded planning dominates each one."""

    def run_query(query_name, data_dir):
        return get_all_queries()[query_name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["tables"], case["name"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", get_all_queries())
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_query(request, results, tables, name):
    future = results[tables, name]
    if (tables, name) == ("empty_dir", "turnout_from_extracts"):
        assert isinstance(future.exception(), InputError)
    elif name in QUERIES_WITHOUT_SPEC:
        assert (len(future.result()) == 0) == (tables == "empty_dir")
    else:
        expected = run_duckdb(
            request.getfixturevalue(tables), sql_spec(SPEC_NAMES.get(name, name))
        )
        assert_same_table(future.result(), expected)
