"""Tests that voter-level tables are never broadcast, regardless of estimated size.

These tables grow with the population. All records are synthetic.
"""

import re
from datetime import date, datetime
from functools import partial

import pytest

from tallymap.catalog import get_all_queries
from tallymap.streaming import uploads
from tests.support import to_multiset, physical_plan, write_tables


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    household = dict(
        last_name="VELD",
        birth_year="1990",
        street_address="1 MAIN ST",
        zip_code="9",
        county_desc="ASH",
    )
    registration = dict(registr_dt="01/02/2010", party_cd="UNA", status_cd="A")
    vote = dict(election_lbl="11/04/2025", loaded_at=datetime(2025, 11, 5, 12))
    return write_tables(
        tmp_path_factory.mktemp("people"),
        voter_roster=[
            dict(ncid=name, first_name=name, **household, **registration)
            for name in ("ANN", "ANNE")
        ],
        vote_history=[
            dict(ncid=ncid, county_desc=county, **vote)
            for ncid, county in (("ANN", "ASH"), ("ANNE", "BIRCH"), ("GONE", "ASH"))
        ],
        stats_files=[{"file_name": "voter_stats_20251104.txt"}],
    )


@pytest.fixture
def without_broadcasts(spark, tables, monkeypatch):
    """Return a helper that runs a query by name and returns its rows.

    The helper fails if the final plan or any checkpointed plan broadcasts voter records or names.
    """
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def capture_plan_and_checkpoint(df):
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    def run_query(name):
        result_df = get_all_queries()[name](spark, tables)
        plan_text = "".join([*plans, physical_plan(result_df)])
        assert not re.findall(
            r"BroadcastHashJoin \[(ncid|block|signature|name_[ab])#", plan_text
        )
        return to_multiset(result_df)

    monkeypatch.setattr(df_class, "checkpoint", capture_plan_and_checkpoint)
    return run_query


def test_similar_registrations(without_broadcasts):
    assert without_broadcasts("similar_registrations") == {("ANN", "ANNE", 1): 1}


def test_county_conflicts_and_qa_summary(without_broadcasts):
    assert without_broadcasts("county_conflicts") == {
        ("2025-11-04", "ANNE", "BIRCH", "ASH"): 1
    }
    assert without_broadcasts("qa_summary") == {
        ("2025-11-04", "11/04/2025", 3, 1, 1 / 3, 1, 0.5): 1
    }


def test_unmatched_voters(without_broadcasts):
    assert without_broadcasts("unmatched_voters") == {("2025-11-04", "GONE", "ASH"): 1}


def test_cohort_turnout(without_broadcasts):
    assert without_broadcasts("registration_cohort_turnout") == {
        (2010, "2025-11-04", 2, 2, 2, 1.0): 1
    }


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("voted_by_bucket", 1),
        ("lapsed_voters", 0),
        ("doubtful_ballots", 0),
        ("consolidate_roster", 2),
    ],
)
def test_other_roster_to_vote_joins(without_broadcasts, name, rows):
    assert without_broadcasts(name).total() == rows


def test_county_flows(without_broadcasts):
    assert without_broadcasts("county_flows") == {
        ("2025-11-04", "BIRCH", "ASH", 1, 0, 1): 1
    }


def test_age_quantiles(without_broadcasts):
    expected = {
        ("2025-11-04", "UNA", percentile, 35, 2): 1
        for percentile in (10, 25, 50, 75, 90)
    }
    assert without_broadcasts("approx_age_quantiles") == expected


def test_daily_arrivals_when_batch_exceeds_broadcast_threshold(
    without_broadcasts, monkeypatch
):
    monkeypatch.setattr(
        uploads, "narrowed_to", partial(uploads.narrowed_to, max_bytes=-1)
    )
    day = date(2025, 11, 5)
    assert without_broadcasts("stream_daily_arrivals") == {
        (day, "ASH", 2, 0, 1, 0): 1,
        (day, "BIRCH", 1, 0, 0, 0): 1,
    }
