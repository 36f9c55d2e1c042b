"""Streaming registration counts: published totals from statistics files and live counts from the change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.operators.lookups import narrowed_to
from tallymap.operators.reshape import sum_by_key
from tallymap.plans.buckets import counted_stats
from tallymap.plans.changes import is_registered, last_changes
from tallymap.plans.elections import is_dated_stats_file
from tallymap.plans.voters import filter_valid_ids
from tallymap.schemas import COUNTY_KEY, STATS_FIELDS, string_columns_ddl
from tallymap.session import materialize, run_concurrently
from tallymap.sources.delimited import parse_strictly, stream_lines
from tallymap.sources.store import Store
from tallymap.sources.tables import clean_fields
from tallymap.streaming.batch_log import COMPACTION_INTERVAL, BatchLog
from tallymap.streaming.runner import StreamJob

ID_BUCKETS = 16

_GROUP_KEY = ("county_desc", "party_cd")
_STATE_COLUMNS = ("changed_at", "change_id", "change_type", *_GROUP_KEY)


def _upsert_totals(stored: DataFrame, changed: DataFrame) -> DataFrame:
    join_condition = [
        F.col(f"stored.{column}").eqNullSafe(F.col(f"changed.{column}"))
        for column in COUNTY_KEY
    ]
    return (
        stored.alias("stored")
        .join(changed.alias("changed"), join_condition, "left_anti")
        .unionByName(changed)
    )


def stats_totals_job(store: Store, stats_folder: str) -> StreamJob:
    """Update `county_registrations` as statistics files land. A malformed file fails the job."""
    lines = stream_lines(store.spark, stats_folder).filter(
        is_dated_stats_file("file_name")
    )
    totals = (
        counted_stats(clean_fields(parse_strictly(lines, STATS_FIELDS)))
        .groupBy(*COUNTY_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.sum("registered_count").alias("registered_count"),
        )
    )
    table = store.table("county_registrations")
    table.create_if_missing(totals.schema)

    def upsert_batch(changed: DataFrame, batch_id: int) -> None:
        table.merge(changed, _upsert_totals, batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(store, "county_registrations", writer, table.read)


def _find_state_transitions(states: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the `before` and `after` states of each voter whose latest change is in `changes`."""
    prior_states = narrowed_to(states, changes, "ncid").withColumn("known", F.lit(True))
    state = F.struct(*_STATE_COLUMNS)
    voter_states = (
        prior_states.unionByName(changes, allowMissingColumns=True)
        .groupBy("ncid")
        .agg(
            F.max(F.when(F.col("known"), state)).alias("before"),
            F.max(state).alias("after"),
        )
    )
    return voter_states.filter(
        ~F.col("after.change_id").eqNullSafe(F.col("before.change_id"))
    )


def _compute_count_deltas(transitions: DataFrame) -> DataFrame:
    """Compute the net change in registration count for each county and party."""
    deltas = (
        transitions.select(f"{state_column}.*")
        .filter(is_registered())
        .select(*_GROUP_KEY, F.lit(delta).alias("registered_count"))
        for state_column, delta in (("before", -1), ("after", 1))
    )
    return sum_by_key(_GROUP_KEY, *deltas)


def _apply_count_deltas(stored: DataFrame, moved: DataFrame) -> DataFrame:
    return sum_by_key(_GROUP_KEY, stored, moved).filter(F.col("registered_count") != 0)


def counts_job(
    store: Store,
    changes: DataFrame,
    num_buckets: int = ID_BUCKETS,
    compaction_interval: int = COMPACTION_INTERVAL,
) -> StreamJob:
    """Maintain `registration_counts` by county and party from a stream of roster changes.

    A move must decrement the voter's previous group, so each batch looks up its voters in `registration_states`
    and appends their new states. Removals are kept as tombstones so that an older change cannot restore a voter.
    State is hash-partitioned into `num_buckets` (fixed by the first run); a batch reads only the buckets it affects.
    """
    bucket_column = f"bucket_of_{num_buckets}"
    bucket_expr = F.pmod(F.hash("ncid"), F.lit(num_buckets))
    changes = filter_valid_ids(changes).select(
        "ncid", *_STATE_COLUMNS, bucket_expr.alias(bucket_column)
    )
    state_log = BatchLog(
        store.table("registration_states", bucket_column),
        changes.schema,
        last_changes,
        compaction_interval,
    )
    counts_table = store.table("registration_counts")
    counts_table.create_if_missing(
        f"{string_columns_ddl(_GROUP_KEY)}, registered_count bigint"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        buckets = state_log.partitions_of(batch_df)
        transitions = materialize(
            _find_state_transitions(state_log.before(batch_id, buckets), batch_df)
        )
        run_concurrently(
            store.spark,
            lambda: state_log.append(
                transitions.select("ncid", "after.*", bucket_expr.alias(bucket_column)),
                buckets,
                batch_id,
            ),
            lambda: counts_table.merge(
                _compute_count_deltas(transitions), _apply_count_deltas, batch_id
            ),
        )

    return StreamJob(
        store,
        "registration_counts",
        changes.writeStream.foreachBatch(process_batch),
        counts_table.read,
    )
