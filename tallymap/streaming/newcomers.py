"""Find ballots cast by newly registered voters, who may be missing from the statistics.

To avoid dropping late matches, Spark's stream-stream join would have to keep the entire history in its
state store, and for a hot key it would pair every registration with every record.
Instead, both streams are logged to Parquet, partitioned by period, and each batch is joined only against
the periods within its match window.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.dates import epoch_period
from tallymap.operators.asof import filter_candidate_events, asof_join_forward
from tallymap.plans.voters import dated_records, filter_valid_ids
from tallymap.session import materialize, run_concurrently
from tallymap.sources.store import Store
from tallymap.streaming.batch_log import COMPACTION_INTERVAL, BatchLog
from tallymap.streaming.runner import StreamJob

# Number of days after registration that a voter is considered new.
NEW_REGISTRANT_WINDOW_DAYS = 45

_LOG_PERIOD_DAYS = 120

_MATCH_SCHEMA = "change_id bigint, election_date string, ncid string, registered_at timestamp, first_loaded_at timestamp"


def _union_event_streams(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Union additions (with `change_id`) and ballots (with `election_date`). All rows have `time` and `log_period`."""
    add_changes = filter_valid_ids(changes).filter(F.col("change_type") == "add")
    additions = add_changes.select(
        "ncid", "change_id", F.col("changed_at").alias("time")
    )
    ballots = dated_records(history).select(
        "ncid", "election_date", F.col("loaded_at").alias("time")
    )
    events = additions.unionByName(ballots, allowMissingColumns=True)
    return events.withColumn("log_period", epoch_period("time", _LOG_PERIOD_DAYS))


def _select_additions(events: DataFrame) -> DataFrame:
    return events.filter("change_id IS NOT NULL").select(
        "ncid", "change_id", F.col("time").alias("start_time")
    )


def _select_ballots(events: DataFrame) -> DataFrame:
    return events.filter("change_id IS NULL").select(
        "ncid", "election_date", F.col("time").alias("event_time")
    )


def _find_new_matches(
    prior_events: DataFrame, new_events: DataFrame, within_days: int
) -> DataFrame:
    """Find matches involving a new event. Prior ballots are considered only if they could match a new addition."""
    ballots = _select_ballots(new_events).unionByName(
        filter_candidate_events(
            _select_additions(new_events),
            _select_ballots(prior_events),
            "ncid",
            within_days,
        )
    )
    return asof_join_forward(
        _select_additions(prior_events.unionByName(new_events)),
        ballots,
        "ncid",
        "election_date",
        within_days,
    ).select(
        "change_id",
        "election_date",
        "ncid",
        F.col("start_time").alias("registered_at"),
        F.col("event_time").alias("first_loaded_at"),
    )


def _keep_earliest(stored: DataFrame, found: DataFrame) -> DataFrame:
    matches = stored.unionByName(found).groupBy(
        "change_id", "election_date", "ncid", "registered_at"
    )
    return matches.agg(F.min("first_loaded_at").alias("first_loaded_at"))


def new_registrants_job(
    store: Store,
    history: DataFrame,
    changes: DataFrame,
    within_days: int = NEW_REGISTRANT_WINDOW_DAYS,
    compaction_interval: int = COMPACTION_INTERVAL,
) -> StreamJob:
    """Maintain `new_registrant_ballots` from the two streams. Either side of a match may arrive first."""
    events = _union_event_streams(history, changes)
    log_table = store.table("new_registrant_arrivals", partition_by="log_period")
    event_log = BatchLog(
        log_table, events.schema, lambda df: df.distinct(), compaction_interval
    )
    max_offset = math.ceil(within_days / _LOG_PERIOD_DAYS)
    matches_table = store.table("new_registrant_ballots", partition_by="election_date")
    matches_table.create_if_missing(_MATCH_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = materialize(batch_df.distinct())
        periods = event_log.partitions_of(new_events)
        candidate_periods = {
            period + offset
            for period in periods
            for offset in range(-max_offset, max_offset + 1)
        }
        prior_events = event_log.before(batch_id, candidate_periods)
        run_concurrently(
            store.spark,
            lambda: event_log.append(new_events, periods, batch_id),
            lambda: matches_table.merge(
                _find_new_matches(prior_events, new_events, within_days),
                _keep_earliest,
                batch_id,
            ),
        )

    return StreamJob(
        store,
        "new_registrant_ballots",
        events.writeStream.foreachBatch(process_batch),
        matches_table.read,
    )
