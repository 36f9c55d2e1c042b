"""String column helpers: blank and header detection, normalization and integer parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_not_blank(col_name: str) -> Column:
    """Return true unless the value is null, empty or only spaces. Never returns null."""
    return F.expr(f"coalesce(trim({col_name}) != '', false)")


def is_data_value(col_name: str) -> Column:
    """Return true unless the value is null, blank or the column name (a header row). Never returns null."""
    return F.expr(f"coalesce(lower(trim({col_name})) NOT IN ('', '{col_name}'), false)")


def trim_to_null(col_name: str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.expr(f"nullif(trim({col_name}), '')")


def fold(col_name: str) -> Column:
    """Normalize a name or address for comparison: trim, uppercase and collapse spaces. Blanks become null."""
    single_spaced = f"if(contains({col_name}, '  '), regexp_replace({col_name}, ' +', ' '), {col_name})"
    return F.expr(f"if(trim({col_name}) = '', NULL, upper(trim({single_spaced})))")


def composite_key(*cols: Column | str) -> Column:
    """Concatenate columns into a key, null if any is null. Tab is the delimiter because no value can contain one."""
    delimiter = F.lit("\t")
    return F.concat(*[part for col in cols for part in (delimiter, col)][1:])


def to_integer(col_name: str, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, ignoring surrounding spaces; null on invalid input or overflow."""
    return F.expr(
        rf"if({col_name} RLIKE r'\A *[+-]?[0-9]+ *\z', try_cast({col_name} AS {data_type}), NULL)"
    )


def parse_leading_integer(col_name: str) -> Column:
    """Parse the leading integer, defaulting to 0. For example, `12.9` gives 12 and `1,024` gives 1."""
    digits = F.regexp_substr(col_name, F.lit(r"\A *[+-]?[0-9]+"))
    return F.coalesce(digits.try_cast("bigint"), F.lit(0))


def nulls_last(col_name: str) -> tuple[Column, Column]:
    """Return struct fields that sort a column nulls last, for selecting the first row with `min(struct(...))`."""
    return F.isnull(col_name).alias(f"{col_name}_missing"), F.col(col_name)
