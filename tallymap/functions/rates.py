"""Helpers for counts and rates. A rate is always a ratio of sums, never an average of rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymap.schemas import COUNTS


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_counts() -> list[Column]:
    """Return sum aggregations for `registered_count` and `voted_count`, preserving the column names."""
    return [F.sum(col_name).alias(col_name) for col_name in COUNTS]


def turnout_rate() -> Column:
    """Divide votes by registrations; null for zero registrations. May exceed 1 if the sources disagree."""
    return F.try_divide("voted_count", "registered_count")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def safe_turnout_rate() -> Column:
    """Divide votes by registrations, returning null unless `registered_count` is positive."""
    return safe_divide(F.col("voted_count"), F.col("registered_count"))


def clamp(
    value: Column, low: Column | float = 0.0, high: Column | float = 1.0
) -> Column:
    """Clamp a value to `low..high`. Null and NaN return null, whereas `least` alone would return a bound."""
    return F.when(
        value.isNotNull() & ~F.isnan(value),
        F.greatest(F.lit(low), F.least(F.lit(high), value)),
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
