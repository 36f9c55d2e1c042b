"""Test voting behaviour and roster audit queries on small synthetic datasets with hand-computed results."""

from collections import Counter
from datetime import date, datetime

import pytest

from tallymap.catalog import get_all_queries
from tests.support import to_multiset, write_tables

FIRST = "2020-11-03"
SECOND = "2022-11-08"
THIRD = "2024-11-05"

ROSTER_COLUMNS = (
    "ncid",
    "registr_dt",
    "birth_year",
    "street_address",
    "house_dist",
    "status_cd",
)
ROSTER = [
    ("A", "01/01/2010", "1980", "1 Elm St", "7", "A"),
    (
        "B",
        "11/08/2022",
        "2004",
        "1 ELM  ST",
        "7",
        "A",
    ),  # registered on an election day, in the same household as A
    ("C", "01/01/2010", "unk", "2 Oak St", " ", "A"),
    (
        "C",
        "01/01/2010",
        "unk",
        "2 Oak St",
        " ",
        "A",
    ),  # a duplicate row is counted twice, except in household counts
    (
        "D",
        "01/01/2025",
        "1990",
        "3 Fir St",
        "8",
        "A",
    ),  # registered after the last election
    ("E", "00/00/0000", "1990", "4 Ash St", "8", "A"),
]
VOTES = [
    ("A", "11/03/2020", "DEM", "postal"),
    ("A", "11/03/2020", "DEM", "postal"),
    ("B", "11/03/2020", "REP", None),  # vote predates registration
    ("C", "11/03/2020", "UNA", "POSTAL"),
    ("A", "11/08/2022", "rep", "EARLY"),
    ("B", "11/08/2022", "REP", "EARLY"),
    ("X", "11/05/2024", "DEM", "EARLY"),  # not on the roster
    ("A", "11/5/2024", "DEM", "EARLY"),
]


def run(spark, query_name, data_dir, **options):
    return to_multiset(get_all_queries()[query_name](spark, data_dir, **options))


def records(columns, rows, **defaults):
    return [defaults | dict(zip(columns, row, strict=True)) for row in rows]


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    vote_columns = ("ncid", "election_lbl", "voted_party_cd", "voting_method")
    return write_tables(
        tmp_path_factory.mktemp("town"),
        voter_roster=records(
            ROSTER_COLUMNS, ROSTER, zip_code="9", sex_code="F", county_desc="ASH"
        ),
        vote_history=records(
            vote_columns, VOTES, county_desc="ASH", loaded_at=datetime(2025, 1, 1)
        ),
    )


EXPECTED = {
    "district_turnout": [
        (FIRST, "house", "7", 1, 1, 1.0),
        (SECOND, "house", "7", 2, 2, 1.0),
        (THIRD, "house", "7", 2, 0, 0.0),
    ],
    "turnout_by_age": [
        (FIRST, "F", 40, 1, 1, 1.0),
        (FIRST, "F", None, 2, 2, 1.0),
        (SECOND, "F", 42, 1, 1, 1.0),
        (SECOND, "F", 18, 1, 1, 1.0),
        (SECOND, "F", None, 2, 0, 0.0),
        (THIRD, "F", 44, 1, 0, 0.0),
        (THIRD, "F", 20, 1, 0, 0.0),
        (THIRD, "F", None, 2, 0, 0.0),
    ],
    "registration_cohort_turnout": [
        (2010, FIRST, 3, 3, 3, 1.0),
        (2010, SECOND, 3, 1, 0, 1 / 3),
        (2010, THIRD, 3, 0, 0, 0.0),
        (2022, SECOND, 1, 1, 0, 1.0),
        (2022, THIRD, 1, 0, 0, 0.0),
    ],
    "household_turnout": [
        (FIRST, 1, 2, 2, 2, 2, 0),
        (SECOND, 1, 1, 1, 0, 0, 1),
        (SECOND, 2, 1, 2, 2, 1, 0),
        (THIRD, 1, 1, 1, 0, 0, 1),
        (THIRD, 2, 1, 2, 0, 0, 1),
    ],
    "voter_retention": [
        (FIRST, SECOND, 3, 2, 2, 2 / 3),
        (FIRST, THIRD, 3, 1, 0, 0.0),
        (SECOND, THIRD, 2, 1, 0, 0.0),
    ],
    "voter_participation_profile": [
        ("A", 2, FIRST, SECOND, "110", 2),
        ("B", 2, FIRST, SECOND, "110", 2),
        ("C", 1, FIRST, FIRST, "100", 1),
        ("X", 1, THIRD, THIRD, "001", 1),
    ],
    "voting_method_mix": [
        (FIRST, "ASH", "POSTAL", 2, 2 / 3),
        (FIRST, "ASH", "UNKNOWN", 1, 1 / 3),
        (SECOND, "ASH", "EARLY", 2, 1.0),
        (THIRD, "ASH", "EARLY", 1, 1.0),
    ],
    "party_switch_matrix": [
        (SECOND, "DEM", "REP", 1, 1.0),
        (SECOND, "REP", "REP", 1, 1.0),
    ],
    "frequent_election_sets": [
        (FIRST, 1, 3, 0.75),
        (SECOND, 1, 2, 0.5),
        (THIRD, 1, 1, 0.25),
        (f"{FIRST},{SECOND}", 2, 2, 0.5),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_voting_behaviour(spark, town, name):
    assert run(spark, name, town) == Counter(EXPECTED[name])


def test_lapsed_voters(spark, town):
    assert run(spark, "lapsed_voters", town, recent_elections=2) == {
        ("C", "ASH", 1, FIRST): 1
    }
    assert not run(spark, "lapsed_voters", town, recent_elections=9)


def test_ballot_is_flagged_only_if_it_conflicts_with_all_roster_rows(spark, tmp_path):
    roster = [
        ("mixed", "2010", "01/01/2015"),
        ("mixed", "1970", "01/01/2024"),
        ("late", "1970", "11/04/2020"),
        ("minor", "2003", "01/01/2020"),
        ("placeholder", "2091", "01/01/2000"),
        ("huge", "2147483647", None),
        ("just in time", "2002", "11/03/2020"),
        ("one good row", "2091", "01/01/2024"),
        ("one good row", "unk", "n/a"),
    ]
    data_dir = write_tables(
        tmp_path,
        voter_roster=records(("ncid", "birth_year", "registr_dt"), roster),
        vote_history=[{"ncid": row[0], "election_lbl": "11/03/2020"} for row in roster],
    )
    reasons = {"mixed": "mixed", "late": "registered_later", "minor": "under_age"}
    reasons |= dict.fromkeys(("placeholder", "huge"), "impossible_birth_year")
    assert run(spark, "doubtful_ballots", data_dir) == Counter(
        (FIRST, *entry) for entry in reasons.items()
    )


def test_reporting_progress_uses_earliest_load_time_per_vote(spark, tmp_path):
    arrivals = [
        ("A", datetime(2020, 11, 4, 23, 59)),
        ("A", datetime(2021, 6, 1)),
        ("B", datetime(2020, 11, 10)),
    ]
    arrivals += [("C", datetime(2020, 11, 11)), ("D", datetime(2021, 6, 1))]
    history = records(
        ("ncid", "loaded_at"), arrivals, election_lbl="11/03/2020", county_desc="ASH"
    )
    cumulative_votes = {1: 1, 3: 1, 7: 2, 21: 3, 90: 3}
    expected = Counter(
        (FIRST, "ASH", days, votes, 4, votes / 4)
        for days, votes in cumulative_votes.items()
    )
    assert (
        run(spark, "reporting_progress", write_tables(tmp_path, vote_history=history))
        == expected
    )


def test_roster_churn_and_snapshot_diff(spark, tmp_path):
    changes = [
        (1, datetime(2020, 1, 5), "add", "new", "ASH", None),
        (2, datetime(2020, 2, 5), "update", "new", "ASH", "DEM"),
        (3, datetime(2020, 3, 5), "update", "new", "ELM", "DEM"),
        (4, datetime(2020, 3, 6), "update", "blanked", "ELM", '""'),
        (5, datetime(2020, 3, 7), "remove", "gone", None, None),
        (6, datetime(2020, 3, 8), "update", "twice", "ASH", "DEM"),
    ]
    roster = [
        ("blanked", "ASH", None),
        ("gone", "ASH", "REP"),
        ("twice", "ASH", "DEM"),
        ("twice", None, "DEM"),
    ]
    state_columns = ("ncid", "county_desc", "party_cd")
    data_dir = write_tables(
        tmp_path,
        voter_roster=records(state_columns, roster),
        roster_changes=records(
            ("change_id", "changed_at", "change_type", *state_columns), changes
        ),
    )
    january = date(2020, 1, 1)
    march = date(2020, 3, 1)
    expected_churn = [
        (january, "ASH", 1, 0, 1),
        (march, "ASH", 1, 1, 1),
        (march, "ELM", 2, 0, 2),
    ]
    assert run(spark, "roster_churn", data_dir) == Counter(expected_churn)
    assert {
        (*row[:4], row[-1]) for row in run(spark, "roster_snapshot_diff", data_dir)
    } == {
        ("new", "add", "ELM", "DEM", None),
        ("blanked", "update", "ELM", "", "county_desc,party_cd"),
        ("gone", "remove", None, None, None),
    }


def test_consolidation_keeps_latest_non_removed_row_and_merges_votes_across_ids(
    spark, tmp_path
):
    identity = {
        "first_name": "ANN",
        "last_name": "VELD",
        "birth_year": "1990",
        "phone_number": "5550100",
    }
    rows = [
        ("P1", "R", "01/01/2024", "ASH"),
        ("P2", None, "01/01/2020", "ELM"),
        ("P2", "A", "01/01/2019", "FIR"),
    ]
    roster = records(
        ("ncid", "status_cd", "registr_dt", "county_desc"),
        [*rows, ("P3", "A", "n/a", "ASH")],
        **identity,
    )
    votes = records(
        ("ncid", "election_lbl"),
        [("P1", "11/03/2020"), ("P2", "11/03/2020"), ("P3", "11/08/2022")],
    )
    data_dir = write_tables(
        tmp_path, voter_roster=[*roster, {"ncid": "Q"}], vote_history=votes
    )
    assert {
        (*row[:3], *row[-3:]) for row in run(spark, "consolidate_roster", data_dir)
    } == {
        ("P1", "P2", "ELM", 3, 4, 2),
        ("Q", "Q", None, 1, 1, 0),
    }
