"""Per-map colour scales, bounded by the 5th and 95th percentiles so outliers do not reduce contrast.

Each window partition is one slice, which has one row per county regardless of population.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.display import fill_color, round_half_up
from tallymap.functions.rates import clamp
from tallymap.schemas import SLICE_KEY

LOW_PERCENTILE = 0.05
HIGH_PERCENTILE = 0.95
LEGEND_STOPS = 5

# If fewer counties than this have a turnout rate, percentiles are not meaningful and the scale defaults to 0..1.
MIN_RATED_COUNTIES = 5


def _with_rate_rank(cube: DataFrame) -> DataFrame:
    """Add each county's zero-based turnout `rank` in its slice and `rated_counties`, the count of non-null rates."""
    rank_window = Window.partitionBy(*SLICE_KEY).orderBy(F.asc_nulls_last("turnout"))
    slice_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return cube.withColumns(
        {
            "rank": F.row_number().over(rank_window) - 1,
            "rated_counties": F.count("turnout").over(slice_window),
        }
    )


def _percentile_bound(percentile: float, fallback: float) -> Column:
    """Build an aggregate that selects the rate at `percentile`, rounding the rank down without interpolation."""
    count = F.col("rated_counties")
    at_percentile = F.col("rank") == F.floor(percentile * (count - 1))
    return F.max(
        F.when(count < MIN_RATED_COUNTIES, fallback).when(
            at_percentile, F.col("turnout")
        )
    )


def _bound_aggregates() -> dict[str, Column]:
    return {
        "lo": _percentile_bound(LOW_PERCENTILE, 0.0),
        "hi": _percentile_bound(HIGH_PERCENTILE, 1.0),
    }


def scale_bounds(cube: DataFrame) -> DataFrame:
    """Compute each slice's scale bounds (`lo`, `hi`) and its number of counties with a turnout rate."""
    slices = _with_rate_rank(cube).groupBy(*SLICE_KEY, "rated_counties")
    return slices.agg(
        *(bound.alias(name) for name, bound in _bound_aggregates().items())
    )


def with_scaled_rates(cube: DataFrame) -> DataFrame:
    """Add `scaled`: turnout rescaled to 0..1 between the slice's bounds, or 0.5 if the bounds are equal."""
    slice_window = Window.partitionBy(*SLICE_KEY)
    with_bounds = _with_rate_rank(cube).withColumns(
        {name: bound.over(slice_window) for name, bound in _bound_aggregates().items()}
    )

    turnout = F.col("turnout")
    low = F.col("lo")
    high = F.col("hi")
    scaled = F.when(low == high, 0.5).otherwise(
        (clamp(turnout, low, high) - low) / (high - low)
    )
    return with_bounds.select(
        *cube.columns, F.when(turnout.isNotNull(), scaled).alias("scaled")
    )


def build_legend(bounds: DataFrame) -> DataFrame:
    """Build evenly spaced legend stops between each slice's bounds, with a rounded percentage and a colour."""
    t = F.col("t")
    low, high = (clamp(F.col(bound) * 100, 0.0, 100.0) for bound in ("lo", "hi"))
    percent = F.when(t == 1, high).otherwise(low + (high - low) * t)
    stops = bounds.withColumn("stop_no", F.explode(F.lit(list(range(LEGEND_STOPS)))))
    return stops.withColumn("t", F.col("stop_no") / (LEGEND_STOPS - 1)).select(
        *SLICE_KEY,
        "stop_no",
        t,
        F.concat(round_half_up(percent).cast("string"), F.lit("%")).alias("stop_label"),
        fill_color(t).alias("fill_color"),
    )
