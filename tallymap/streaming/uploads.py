"""Monitor county uploads: daily volume, data quality metrics and upload sessions."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymap.functions.dates import is_late_arrival, epoch_period, to_utc_date
from tallymap.functions.text import is_not_blank, is_data_value
from tallymap.operators.joins import sort_merge_join
from tallymap.operators.lookups import narrowed_to
from tallymap.operators.reshape import sum_by_key
from tallymap.plans.voters import filter_valid_ids
from tallymap.session import materialize
from tallymap.sources.store import Store
from tallymap.streaming.runner import StreamJob

SESSION_GAP_MINUTES = 60

_SESSION_PERIOD_DAYS = 120
_MICROS_PER_MINUTE = 60_000_000
_DAY_KEY = ("arrival_day", "county_desc")


def daily_counts(history: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Count total, invalid-id, unmatched and late records per arrival day and county.

    Records are pre-aggregated by id to avoid skew: a hot key reaches the join only once per day and county.
    """
    valid_id = F.when(is_data_value("ncid"), F.col("ncid")).alias("ncid")
    counts_by_id = history.groupBy(
        to_utc_date("loaded_at").alias("arrival_day"), "county_desc", valid_id
    ).agg(
        F.count("*").alias("record_count"),
        F.count_if(is_late_arrival()).alias("late_count"),
    )
    record_count = F.col("record_count")
    is_invalid = F.col("ncid").isNull()
    is_known = F.col("known").isNotNull()
    metrics = sort_merge_join(
        counts_by_id, known_ids.withColumn("known", F.lit(True)), "ncid", "left"
    ).select(
        *_DAY_KEY,
        record_count,
        F.when(is_invalid, record_count).otherwise(0).alias("bad_id_count"),
        F.when(is_invalid | is_known, 0)
        .otherwise(record_count)
        .alias("unmatched_count"),
        "late_count",
    )
    return sum_by_key(_DAY_KEY, metrics)


def arrivals_job(store: Store, history: DataFrame, roster: DataFrame) -> StreamJob:
    """Build a job that merges each history micro-batch's counts into `daily_arrivals`; any past day can change."""
    known_ids = materialize(
        filter_valid_ids(roster).dropna(subset="county_desc").select("ncid").distinct()
    )
    table = store.table("daily_arrivals")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = daily_counts(batch_df, narrowed_to(known_ids, batch_df, "ncid"))
        table.merge(counts, partial(sum_by_key, _DAY_KEY), batch_id)

    table.create_if_missing(daily_counts(history, known_ids).schema)
    return StreamJob(
        store,
        "daily_arrivals",
        history.writeStream.foreachBatch(merge_batch),
        table.read,
    )


def _preaggregate_spans(history: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate to one span per county and `gap_minutes` tumbling window, which is too short to hold a session gap."""
    time_bucket = F.floor(F.unix_seconds("loaded_at") / (60 * gap_minutes)).alias(
        "slot"
    )
    period = epoch_period("loaded_at", _SESSION_PERIOD_DAYS).alias("period")
    spans = (
        history.filter(is_not_blank("county_desc"))
        .groupBy("county_desc", period, time_bucket)
        .agg(
            F.min("loaded_at").alias("session_start"),
            F.max("loaded_at").alias("session_end"),
            F.count("*").alias("record_count"),
        )
    )
    return spans.drop("slot")


def _merge_session_spans(spans: DataFrame, gap_minutes: int, *key: str) -> DataFrame:
    """Sessionize spans per key, merging those that overlap or are at most `gap_minutes` apart."""
    window = Window.partitionBy(*key).orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        F.unix_micros("session_start") - F.unix_micros(prev_max_end)
        > gap_minutes * _MICROS_PER_MINUTE
    )
    sessionized = spans.withColumn("opens", is_new_session).withColumn(
        "session", F.count_if("opens").over(window)
    )
    sessions = sessionized.groupBy(*key, "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("record_count").alias("record_count"),
    )
    return sessions.drop("session")


def sessions_job(
    store: Store, history: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> StreamJob:
    """Build a job that groups each county's records into sessions with gaps of at most `gap_minutes`.

    The `upload_sessions` table is partitioned by period, and a micro-batch rewrites only the partitions its records
    fall in, however late they arrive. The job's result merges sessions that cross a period boundary.
    """
    table = store.table("upload_sessions", partition_by="period")
    table.create_if_missing(_preaggregate_spans(history, gap_minutes).schema)

    def merge_sessions(existing: DataFrame, new_spans: DataFrame) -> DataFrame:
        return _merge_session_spans(
            existing.unionByName(new_spans).repartition("period"),
            gap_minutes,
            "county_desc",
            "period",
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            _preaggregate_spans(batch_df, gap_minutes), merge_sessions, batch_id
        )

    writer = history.writeStream.foreachBatch(merge_batch)
    return StreamJob(
        store,
        "upload_sessions",
        writer,
        lambda: _merge_session_spans(table.read(), gap_minutes, "county_desc"),
    )
