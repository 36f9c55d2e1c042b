"""A forward as-of join whose cost stays linear when both sides are skewed on the same key."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.dates import MICROS_PER_DAY, epoch_period
from tallymap.session import materialize

# Timestamps are bucketed into periods of this length to split a hot key into many small groups.
_PERIOD_DAYS = 15


def _bucket_by_period(
    starts: DataFrame, events: DataFrame, within_days: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate each start row to every `period` its time range may overlap, and assign each event its own period."""
    first_period = epoch_period("start_time", _PERIOD_DAYS)
    periods = F.explode(
        F.sequence(first_period, first_period + math.ceil(within_days / _PERIOD_DAYS))
    )
    return starts.withColumn("period", periods), events.withColumn(
        "period", epoch_period("event_time", _PERIOD_DAYS)
    )


def filter_candidate_events(
    starts: DataFrame, events: DataFrame, key: str, within_days: int
) -> DataFrame:
    """Prefilter events to those `asof_join_forward` could match. May include events just outside the time range."""
    bucketed_starts, bucketed_events = _bucket_by_period(starts, events, within_days)
    return bucketed_events.join(
        bucketed_starts.select(key, "period").distinct(), [key, "period"], "left_semi"
    ).drop("period")


def asof_join_forward(
    starts: DataFrame, events: DataFrame, key: str, series: str, within_days: int
) -> DataFrame:
    """Join each start row on `key` to the earliest `event_time` per series from `start_time` to `within_days` later.

    A plain join on the key would pair every start with every event in range. Instead, starts and events are
    unioned and sorted within each period, and a window function finds the next event.
    """
    candidate_events = materialize(
        filter_candidate_events(starts, events, key, within_days)
    )
    bucketed_starts, bucketed_events = _bucket_by_period(
        starts, candidate_events, within_days
    )
    probes = bucketed_starts.join(
        bucketed_events.select(key, "period", series).distinct(), [key, "period"]
    )

    latest_first = Window.partitionBy(key, "period", series).orderBy(
        F.coalesce("start_time", "event_time").desc()
    )
    timeline = probes.unionByName(bucketed_events, allowMissingColumns=True)
    with_next_event = timeline.withColumn(
        "next_event", F.min("event_time").over(latest_first)
    )
    matches = with_next_event.filter(
        F.unix_micros("next_event") - F.unix_micros("start_time")
        <= within_days * MICROS_PER_DAY
    )
    return matches.groupBy(*starts.columns, series).agg(
        F.min("next_event").alias("event_time")
    )
