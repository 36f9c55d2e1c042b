"""Tests for turnout slices and color scales using hand-picked inputs."""

import pytest

from tallymap.errors import InputError
from tallymap.functions.demographics import ALL
from tallymap.maps import scale, slices
from tallymap.maps.publish import read_turnout_export
from tallymap.plans.dataset import Dataset
from tallymap.schemas import BUCKET_KEY, CODES, COUNTS, string_columns_ddl
from tallymap.session import literal_table, materialize
from tests.support import to_multiset


def make_turnout_cube(spark, rates):
    rows = [
        ("2025-11-04", f"C{i:03}", *[ALL] * len(CODES), rate)
        for i, rate in enumerate(rates)
    ]
    return literal_table(
        spark, rows, f"{string_columns_ddl(BUCKET_KEY)}, turnout double"
    )


@pytest.mark.parametrize(
    ("count", "positions"), [(5, (0, 3)), (21, (1, 19)), (25, (1, 22)), (100, (4, 94))]
)
def test_scale_bounds_round_percentile_indices_down(spark, count, positions):
    bounds = scale.scale_bounds(
        make_turnout_cube(spark, [i / 128 for i in reversed(range(count))])
    ).first()
    assert (bounds.rated_counties, bounds.lo * 128, bounds.hi * 128) == (
        count,
        *positions,
    )


@pytest.mark.parametrize(
    ("rates", "scaled"),
    [
        ([0.125, 0.25, 0.375, 0.625, 1.0, None], [0, 0.25, 0.5, 1, 1, None]),
        ([0.2, 0.4, 0.6, 0.8, None], [0.2, 0.4, 0.6, 0.8, None]),
        ([0.3, 0.3, 0.3, 0.3, 0.9, None], [0.5, 0.5, 0.5, 0.5, 0.5, None]),
    ],
)
def test_rate_scaling(spark, rates, scaled):
    counties = sorted(
        scale.with_scaled_rates(make_turnout_cube(spark, rates)).collect()
    )
    assert [county.scaled for county in counties] == scaled


def test_legend_labels_round_half_up(spark):
    legend_df = scale.build_legend(
        scale.scale_bounds(make_turnout_cube(spark, [0.125, 0.25, 0.375, 0.625, 1.0]))
    ).orderBy("stop_no")
    assert [row.stop_label for row in legend_df.collect()] == [
        "13%",
        "25%",
        "38%",
        "50%",
        "63%",
    ]


def test_cube_matches_directly_computed_slices(spark, odd_dir):
    buckets_df = materialize(Dataset(spark, odd_dir).turnout())
    cube_df = materialize(
        slices.county_cube(buckets_df).filter("election_date = '2024-11-05'")
    )
    for filters in (
        {},
        {"party_cd": "REP"},
        {"party_cd": ALL, "sex_code": "F", "age_group": "Age 26 - 40"},
    ):
        predicate = " AND ".join(
            f"{code} = '{filters.get(code, ALL)}'" for code in CODES
        )
        expected = to_multiset(
            slices.compute_slice_turnout(buckets_df, "2024-11-05", filters).dropna(
                subset="county_desc"
            )
        )
        assert expected
        assert (
            to_multiset(
                cube_df.filter(predicate).select("county_desc", *COUNTS, "turnout")
            )
            == expected
        )
    with pytest.raises(InputError, match="Cannot filter"):
        slices.compute_slice_turnout(buckets_df, "2024-11-05", {"party": "DEM"})


def test_read_turnout_export_resolves_columns_by_name_and_parses_leniently(
    spark, tmp_path
):
    path = tmp_path / "edited.csv"
    path.write_text(
        f"voted_count,note,registered_count,{','.join(BUCKET_KEY)}\nn/a,x,12.9,2025-11-04 ,ash,a,b,c,d,e\n"
    )
    assert to_multiset(read_turnout_export(spark, str(path))) == {
        ("2025-11-04", "ASH", *"abcde", 12, 0): 1
    }

    path.write_text("election_date,voted_count\n")
    with pytest.raises(InputError, match="county_desc"):
        read_turnout_export(spark, str(path))
