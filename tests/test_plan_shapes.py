"""Test the physical plan properties that determine whether jobs scale."""

import re
from datetime import date, timedelta

import pytest

from tallymap.catalog import get_all_queries
from tallymap.maps.slices import county_cube
from tallymap.plans.dataset import Dataset
from tallymap.schemas import COUNT_FIELDS
from tallymap.sql_specs import sql_spec
from tests.support import (
    assert_same_table,
    physical_plan,
    read_tables,
    run_duckdb,
    shuffle_keys,
    write_tables,
)
from tests.test_queries import SPEC_NAMES

LAZY_QUERIES = [
    "audit_sample",
    "county_flows",
    "coverage_report",
    "district_turnout",
    "group_turnout_gaps",
    "household_turnout",
    "lapsed_voters",
    "map_legend",
    "precinct_turnout",
    "slice_scaled_rates",
    "slice_totals",
    "turnout_as_of_election",
    "voter_retention",
]
ELECTION_DAY_QUERIES = [
    "approx_age_quantiles",
    "district_turnout",
    "household_turnout",
    "lapsed_voters",
    "registration_cohort_turnout",
    "turnout_by_age",
    "voter_retention",
]


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_turnout_scans_each_table_once_and_shuffles_history_once(large, small_dir):
    plan = physical_plan(Dataset(large, small_dir).turnout())
    assert plan.count("FileScan") == 3
    assert "ReadSchema: struct<election_lbl:string,ncid:string>" in plan
    assert "PushedFilters: [In(file_name" in plan
    assert "Python" not in plan
    assert shuffle_keys(plan) == [
        "election_date, county_desc, party_cd, race_code, ethnic_code, sex_code, age_group",
        f"file_name, {', '.join(COUNT_FIELDS)}",
        "ncid",
        "ncid",
        "ncid, county_desc, party_cd, race_code, ethnic_code, sex_code, birth_year",
    ]


def test_cube_is_expanded_after_final_shuffle(large, small_dir):
    post_shuffle_plan = physical_plan(
        county_cube(Dataset(large, small_dir).turnout())
    ).partition("Exchange")[0]
    assert post_shuffle_plan.count("Generate") == 5


def test_audit_sample_applies_group_limit_before_shuffle(large, small_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        physical_plan(get_all_queries()["audit_sample"](large, small_dir)),
    )


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_cartesian_product_broadcast_single_partition_or_python_udf(
    large, small_dir, name
):
    plan = physical_plan(get_all_queries()[name](large, small_dir))
    assert not re.search("CartesianProduct|Broadcast|SinglePartition|Python", plan)


@pytest.fixture(scope="module")
def stray_dir(small_dir, tmp_path_factory):
    """Write the sample tables with 300 vote records duplicated under incorrect election dates."""
    tables = read_tables(small_dir)
    spurious_dates = (date(2012, 1, 1) + timedelta(days=19 * i) for i in range(300))
    history = tables["vote_history"]
    history += [
        row | {"election_lbl": f"{day:%m/%d/%Y}"}
        for row, day in zip(history, spurious_dates)
    ]
    return write_tables(tmp_path_factory.mktemp("stray"), **tables)


@pytest.mark.parametrize("name", ELECTION_DAY_QUERIES)
def test_spurious_election_dates_are_counted_without_growing_plan(
    large, small_dir, stray_dir, name
):
    baseline_df, noisy_df = (
        get_all_queries()[name](large, data_dir) for data_dir in (small_dir, stray_dir)
    )
    assert len(physical_plan(noisy_df)) < 1.1 * len(physical_plan(baseline_df))
    assert_same_table(
        noisy_df.toArrow(), run_duckdb(stray_dir, sql_spec(SPEC_NAMES.get(name, name)))
    )


def test_reading_tables_does_not_modify_session_config(spark, small_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    Dataset(session, small_dir).turnout()
    assert session.conf.getAll == original_conf
