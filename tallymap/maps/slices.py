"""Turnout aggregated by slice: one election plus a value or `All` for each of the five demographic codes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.errors import InputError
from tallymap.functions.demographics import ALL
from tallymap.functions.display import format_percent
from tallymap.functions.rates import clamp, sum_counts, turnout_rate
from tallymap.operators.reshape import repartition_for_explode, sum_by_key
from tallymap.plans.buckets import county_buckets
from tallymap.schemas import BUCKET_KEY, CODES, COUNTS, COUNTY_KEY, SLICE_KEY
from tallymap.session import literal_table


def compute_slice_turnout(
    buckets: DataFrame, election_date: str | None, filters: Mapping[str, str]
) -> DataFrame:
    """Compute turnout per county for one filter combination, plus a statewide row with a null county.

    Codes omitted from `filters` default to `All`. County rates are clamped to 0..1 for the map; the statewide
    rate is not, so that excess votes stay visible.
    """
    if unknown := set(filters).difference(CODES):
        raise InputError(
            f"Cannot filter by {sorted(unknown)}; the filters are {list(CODES)}."
        )
    filtered = county_buckets(buckets).filter(F.col("election_date") == election_date)
    for code, value in filters.items():
        if value != ALL:
            filtered = filtered.filter(F.col(code) == value)

    county_and_state = filtered.select(
        F.explode(F.array("county_desc", F.lit(None))).alias("county_desc"), *COUNTS
    )
    zero_state_total = literal_table(
        buckets.sparkSession, [(0, 0)], "registered_count bigint, voted_count bigint"
    )
    turnout = F.when(F.col("county_desc").isNull(), turnout_rate()).otherwise(
        clamp(turnout_rate())
    )
    return sum_by_key(["county_desc"], county_and_state, zero_state_total).withColumn(
        "turnout", turnout
    )


def _explode_slices(df: DataFrame) -> DataFrame:
    """Explode each code column into `All` and, if it is a valid filter option, its original value."""
    for code in CODES:
        is_selectable = f"{code} = trim({code}) AND {code} NOT IN ('', '{ALL}')"
        df = df.withColumn(
            code,
            F.expr(
                f"explode(if({is_selectable}, array('{ALL}', {code}), array('{ALL}')))"
            ),
        )
    return df


def county_cube(buckets: DataFrame) -> DataFrame:
    """Compute counts and turnout, clamped to 0..1, for every county in every slice.

    A bucket belongs to up to 32 slices, all within its election and county. Repartitioning by those keys first
    keeps the explode and aggregation within one task, so the exploded rows are never shuffled.
    """
    colocated = repartition_for_explode(
        county_buckets(buckets).select(*BUCKET_KEY, *COUNTS), *COUNTY_KEY
    )
    counts = _explode_slices(colocated).groupBy(*BUCKET_KEY).agg(*sum_counts())
    return counts.withColumn("turnout", clamp(turnout_rate()))


def statewide_cube(buckets: DataFrame) -> DataFrame:
    """Compute counts, unclamped turnout and display text per slice, aggregating across counties before exploding."""
    state_totals = county_buckets(buckets).groupBy(*SLICE_KEY).agg(*sum_counts())
    counts = _explode_slices(state_totals).groupBy(*SLICE_KEY).agg(*sum_counts())
    return counts.withColumn("turnout", turnout_rate()).withColumn(
        "turnout_text", format_percent(F.col("turnout"))
    )
