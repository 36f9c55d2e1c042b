"""Helpers for ages, age groups and the display labels of demographic codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymap.functions.arrays import literal_array

ALL = "All"
VOTING_AGE = 18
MAX_PLAUSIBLE_AGE = 115

# Age groups and their minimum ages. The names are join keys and must match the statistics files exactly.
INVALID_AGE_GROUP = "Age < 18 Or Invalid Birth Dates"
ADULT_AGE_GROUPS = {
    "Age 18 - 25": 18,
    "Age 26 - 40": 26,
    "Age 41 - 65": 41,
    "Age Over 66": 66,
}

# Display label for each code in the map's filters.
CODE_LABELS = {
    "party_cd": {
        "CST": "Constitution",
        "DEM": "Democratic",
        "GRE": "Green",
        "LIB": "Libertarian",
        "NLB": "No Labels",
        "REP": "Republican",
        "UNA": "Unaffiliated",
    },
    "race_code": {
        "A": "Asian",
        "B": "Black or African American",
        "I": "Indian American or Alaska Native",
        "M": "Two or More Races",
        "O": "Other",
        "P": "Native Hawaiian or Pacific Islander",
        "U": "Undesignated",
        "W": "White",
    },
    "ethnic_code": {
        "HL": "Hispanic or Latino",
        "NL": "Not Hispanic or Not Latino",
        "UN": "Undesignated",
    },
    "sex_code": {"F": "Female", "M": "Male", "U": "Undesignated"},
    "age_group": {
        INVALID_AGE_GROUP: "Age < 18 or invalid birth dates",
        "Age 18 - 25": "Age 18–25",
        "Age 26 - 40": "Age 26–40",
        "Age 41 - 65": "Age 41–65",
        "Age Over 66": "Age 66+",
    },
}


def age_in_year(year: Column, birth_year: Column) -> Column:
    """Return year minus birth year, using bigint so that an out-of-range birth year cannot overflow."""
    return year - birth_year.cast("bigint")


def age_group(age: Column) -> Column:
    """Map an age to its age group. Minors and null ages map to `INVALID_AGE_GROUP`."""
    oldest_first = reversed(ADULT_AGE_GROUPS.items())
    return F.coalesce(
        *(F.when(age >= min_age, group) for group, min_age in oldest_first),
        F.lit(INVALID_AGE_GROUP),
    )


def plausible_age(age: Column) -> Column:
    """Return the age if it is between `VOTING_AGE` and `MAX_PLAUSIBLE_AGE` inclusive, otherwise null."""
    return F.when(age.between(VOTING_AGE, MAX_PLAUSIBLE_AGE), age).cast("int")


def code_label(dimension: Column, code: Column) -> Column:
    """Look up the display label for a dimension's code, falling back to the code itself."""
    labels = {
        f"{name}={key}": label
        for name, mapping in CODE_LABELS.items()
        for key, label in mapping.items()
    }
    lookup = F.map_from_arrays(
        literal_array(labels, "string"), literal_array(labels.values(), "string")
    )
    return F.coalesce(
        F.try_element_at(lookup, F.concat(dimension, F.lit("="), code)), code
    )
