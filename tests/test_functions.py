"""Tests for column expressions using hand-picked inputs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallymap.functions import bitsets, dates, demographics, display, rates, text
from tallymap.session import literal_table
from tallymap.sources.tables import clean_fields

X = "x"


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression over column `x` maps each input to its expected output."""

    def assert_outputs(expression, cases, data_type="string"):
        rows = (
            literal_table(spark, zip(cases), f"{X} {data_type}")
            .select(expression)
            .collect()
        )
        assert [value for (value,) in rows] == list(cases.values())

    return assert_outputs


def test_clean_fields_trims_before_unquoting_and_uppercases_only_counties(spark):
    schema = "county_desc string, party_cd string, file_name string"
    raw_df = literal_table(
        spark, [(' " ash "  ', ' "d"em ', ' "a" '), ('""', None, "")], schema
    )
    assert [tuple(row) for row in clean_fields(raw_df).collect()] == [
        (" ASH ", "dem", ' "a" '),
        ("", None, ""),
    ]


def test_to_integer_returns_null_for_malformed_or_overflowing_values(check):
    valid_cases = {
        "7": 7,
        " +7 ": 7,
        "-0": 0,
        "0" * 30 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid_cases = dict.fromkeys(
        [str(2**63), "1.0", "1e3", "1,024", "7\n", "\x0b7", "٧", "+", "", None]
    )
    check(text.to_integer(X), valid_cases | invalid_cases)
    check(text.to_integer(X, "int"), {str(2**31 - 1): 2**31 - 1, str(2**31): None})


def test_parse_leading_integer(check):
    cases = {
        "12": 12,
        "12.9": 12,
        " -3 est": -3,
        "1,024": 1,
        "abc": 0,
        "": 0,
        None: 0,
        "9" * 20: 0,
    }
    check(text.parse_leading_integer(X), cases)


def test_data_value_detection_normalization_and_composite_keys(check):
    check(
        text.is_data_value(X),
        {"A1": True, " X ": False, "  ": False, "": False, None: False},
    )
    check(
        text.fold(X),
        {" 1  main   st ": "1 MAIN ST", "zoë": "ZOË", "  ": None, None: None},
    )
    check(text.composite_key(X, F.lit("b")), {"a": "a\tb", "": "\tb", None: None})


def test_date_validation_matches_python_datetime(check):
    def is_calendar_date(year, month, day):
        try:
            return bool(date(year, month, day))
        except ValueError:
            return False

    cases = [
        (year, month, day)
        for year in (0, 1, 2023, 2024)
        for month in range(14)
        for day in range(33)
    ]
    cases += [(year, 2, 29) for year in range(10_000)]
    check(
        dates.is_valid_date(X),
        {
            f"{month:02}/{day:02}/{year:04}": is_calendar_date(year, month, day)
            for year, month, day in cases
        },
    )


def test_date_label_conversions(check):
    check(
        dates.try_label_to_iso(X),
        {
            "11/04/2025": "2025-11-04",
            "11/4/2025": None,
            "11/04/2025 ": None,
            "11/04/2025\n": None,
        },
    )
    check(
        dates.lenient_label_to_iso(X),
        {" 1/4/2025 ": "2025-01-04", "00/99/0000": "0000-00-99", "2025-11-04": None},
    )
    check(dates.iso_to_label(X), {"2025-11-04": "11/04/2025"})


def test_age_group_boundaries(check):
    invalid = demographics.INVALID_AGE_GROUP
    cases = {
        None: invalid,
        -5: invalid,
        17: invalid,
        18: "Age 18 - 25",
        25: "Age 18 - 25",
        26: "Age 26 - 40",
    }
    cases |= {
        40: "Age 26 - 40",
        41: "Age 41 - 65",
        65: "Age 41 - 65",
        66: "Age Over 66",
        2025: "Age Over 66",
    }
    check(demographics.age_group(F.col(X)), cases, "int")


def test_code_labels_depend_on_dimension(check):
    check(
        demographics.code_label(F.lit("sex_code"), F.col(X)),
        {"M": "Male", "m": "m", "All": "All"},
    )
    check(
        demographics.code_label(F.lit("race_code"), F.col(X)),
        {"M": "Two or More Races"},
    )


def test_clamp_returns_null_for_null_and_nan(check):
    check(
        rates.clamp(F.col(X)),
        {-0.1: 0.0, 0.4: 0.4, 1.5: 1.0, None: None, float("nan"): None},
        "double",
    )


def test_fill_color(check):
    colors = {
        0.0: "#fee5d9",
        0.25: "#fdcab5",
        0.5: "#fcae91",
        0.75: "#d52823",
        1.0: "#a50f15",
        None: "#cccccc",
    }
    check(display.fill_color(F.col(X)), colors, "double")


def test_percent_and_count_formatting(check):
    percent_cases = {
        0.5: "50.0%",
        1.5: "150.0%",
        -1.0: "-100.0%",
        -0.0004: "0.0%",
        -0.004: "-0.4%",
        0.0625: "6.3%",
    }
    missing_cases = dict.fromkeys([None, float("nan"), float("inf")], "No data")
    check(display.format_percent(F.col(X)), percent_cases | missing_cases, "double")
    check(
        display.format_count(X),
        {0: "0", 1234567: "1,234,567", -1000: "-1,000"},
        "bigint",
    )


@pytest.mark.parametrize("members", [{0}, {63}, {1, 62, 63, 64, 65, 129}])
def test_bitsets_span_multiple_words(spark, members):
    size = max(members) + 1
    bits_df = literal_table(spark, zip([*members, *members]), "x int").agg(
        bitsets.collect_bits(X, size).alias("bits")
    )
    bit_string = bitsets.to_bit_string("bits", size)
    stat_funcs = (
        bitsets.member_count,
        bitsets.first_member,
        bitsets.last_member,
        bitsets.longest_run,
    )
    row = bits_df.select(
        bit_string,
        bitsets.has_bit("bits", 63),
        *(func(bit_string) for func in stat_funcs),
    ).first()

    expected = "".join("1" if member in members else "0" for member in range(size))
    longest_run = max(map(len, expected.split("0")))
    assert tuple(row) == (
        expected,
        63 in members,
        len(members),
        min(members),
        max(members),
        longest_run,
    )
