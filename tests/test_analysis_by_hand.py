"""Tests for county, group and precinct analyses on small inputs with hand-computed expected results."""

from collections import Counter

import pytest

from tallymap.analysis import counties, groups, precincts
from tallymap.schemas import TURNOUT_SCHEMA, string_columns_ddl
from tallymap.session import literal_table
from tests.support import to_multiset


def buckets(spark, *rows):
    """Build a turnout DataFrame from (election, county, party, registered, voted) tuples."""
    return literal_table(
        spark,
        [(*row[:3], "W", "NL", "F", "any", *row[3:], None) for row in rows],
        TURNOUT_SCHEMA,
    )


def test_rankings_clamp_rates_and_break_ties_by_name(spark):
    rows = [
        ("ELM", 10, 15),
        ("ASH", 10, 10),
        ("OAK", 20, 5),
        ("FIR", 40, 10),
        ("TINY", 9, 0),
        (None, 50, 1),
    ]
    ranked_df = counties.rank_counties(
        buckets(spark, *(("1", county, "DEM", *counts) for county, *counts in rows)),
        2,
        10,
    )
    assert to_multiset(
        ranked_df.select("side", "position", "county_desc", "turnout")
    ) == Counter(
        [
            ("top", 1, "ASH", 1.0),
            ("top", 2, "ELM", 1.0),
            ("bottom", 1, "FIR", 0.25),
            ("bottom", 2, "OAK", 0.25),
        ]
    )


def test_trend_rate_is_null_for_non_positive_denominator(spark):
    rows = [("1", 8, 2), ("2", 8, 6), ("3", 0, 4), ("4", -9, 0)]
    trend_df = counties.compute_turnout_trend(
        buckets(
            spark, *((election, "ASH", "DEM", *counts) for election, *counts in rows)
        )
    )
    assert sorted(
        trend_df.select(
            "election_date", "turnout", "turnout_change", "running_turnout"
        ).collect()
    ) == [
        ("1", 0.25, None, 0.25),
        ("2", 0.75, 0.5, 0.5),
        ("3", None, None, 0.75),
        ("4", None, None, None),
    ]


def test_expected_votes_use_statewide_rates_of_populated_buckets(spark):
    rows = [("ASH", "DEM", 4, 3), ("ELM", "DEM", 4, 1), ("ELM", None, 8, 2)]
    rows += [("FIR", "REP", 2, 0), ("ASH", "REP", -1, 5)]
    standardized_df = counties.compute_standardized_turnout(
        buckets(spark, *(("1", *row) for row in rows))
    )
    assert sorted(
        standardized_df.select(
            "county_desc", "expected_votes", "standardized_ratio"
        ).collect()
    ) == [
        ("ASH", 2.0, 1.5),
        ("ELM", 4.0, 0.75),
        ("FIR", 0.0, None),
    ]


def test_composition_shift_alone_does_not_change_same_mix_turnout(spark):
    rows = [
        ("1", "DEM", 4, 4),
        ("1", "REP", 4, 0),
        ("2", "DEM", 12, 12),
        ("2", "REP", 4, 0),
        ("2", "new", 9, 9),
    ]
    turnout_df = buckets(
        spark, *((f"202{year}-01-01", "ASH", *rest) for year, *rest in rows)
    )
    assert counties.decompose_turnout_change(turnout_df).collect() == [
        ("2022-01-01", "ASH", "2021-01-01", 2, 0.5, 0.5, 0.75)
    ]


def test_null_groups_are_included_in_rest_turnout_and_totals(spark):
    turnout_df = buckets(
        spark,
        ("1", "ASH", "DEM", 4, 3),
        ("1", "ASH", None, 4, 0),
        ("1", "ASH", "REP", 0, 1),
    )
    gaps_df = groups.compute_turnout_gaps(turnout_df).filter(
        "dimension IN ('party_cd', 'sex_code')"
    )
    assert sorted(
        gaps_df.select("group_value", "turnout", "rest_turnout", "gap").collect()
    ) == [
        ("DEM", 0.75, 0.25, 0.5),
        ("F", 0.5, None, None),
        ("REP", None, 0.375, None),
    ]
    shares_df = groups.compute_group_shares(turnout_df).filter("dimension = 'party_cd'")
    assert dict(shares_df.select("group_value", "representation").collect()) == {
        "DEM": 1.5,
        None: 0.0,
        "REP": None,
    }


def test_small_buckets_roll_up_to_county_then_state(spark):
    rows = [("ASH", "DEM", 10, 5), ("ASH", "REP", 9, 1), ("ASH", "UNA", 1, 1)]
    rows += [("ELM", "DEM", 9, 2), ("FIR", "DEM", -1, 0)]
    release_df = groups.suppress_small_buckets(
        buckets(spark, *(("1", *row) for row in rows)), min_registered=10
    )
    assert sorted(
        release_df.select(
            "release_level", "county_desc", "party_cd", "turnout_rate"
        ).collect()
    ) == [
        ("bucket", "ASH", "DEM", 0.5),
        ("county_rest", "ASH", None, 0.2),
        ("state_rest", None, None, 0.25),
    ]


def test_outlier_score_uses_median_absolute_deviation_unless_zero(spark):
    rates = {"spread": [0.25, 0.5, 0.5, 0.75, 3.0], "tied": [0.5, 0.5, 3.0]}
    rows = [
        (election, "ASH", str(i), 10, rate)
        for election in rates
        for i, rate in enumerate(rates[election])
    ]
    schema = f"{string_columns_ddl(precincts.PRECINCT_KEY)}, registered_count bigint, turnout_rate double"
    scored_df = precincts.score_outliers(
        literal_table(spark, rows, schema), min_registered=10, threshold=3.5
    )
    high_turnout_df = scored_df.filter("turnout_rate = 3").select(
        "election_date", "score", "is_outlier"
    )
    assert sorted(high_turnout_df.collect()) == [
        ("spread", pytest.approx(6.745), True),
        ("tied", None, False),
    ]
