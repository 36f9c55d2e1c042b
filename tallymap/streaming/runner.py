"""Read landing directories as streams, and run streaming jobs continuously or until caught up."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymap.schemas import TABLE_SCHEMAS
from tallymap.session import default_settings
from tallymap.sources.delimited import MAX_BATCH_BYTES
from tallymap.sources.store import Store
from tallymap.sources.tables import clean_fields

CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

# Defaults that the session can override. Per-person state is too large for the heap, so it is stored in RocksDB.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    CHANGELOG_SETTING: "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# With changelog checkpointing, state snapshots are left to a background task. A short run exits before it runs, so the
# next run replays every logged key. With it disabled, each batch saves its new RocksDB files, which load directly.
CATCH_UP_SETTINGS = STREAM_SETTINGS | {CHANGELOG_SETTING: "false"}

_start_lock = threading.Lock()


def stream_table(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a landing directory using the source table's schema, and clean the fields."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    )
    return clean_fields(reader.schema(TABLE_SCHEMAS[table_name]).parquet(landing_dir))


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains a table in a store. `result` reads the table's current contents."""

    store: Store
    name: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for the job's offsets and state."""
        return f"{self.store.root}/{self.name}_checkpoint"

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start from the job's checkpoint with a Spark trigger, such as `processingTime="1 minute"`."""
        settings = CATCH_UP_SETTINGS if trigger.get("availableNow") else STREAM_SETTINGS
        # A streaming query copies the session config when it starts, so the settings are only needed during startup.
        with _start_lock, default_settings(self.store.spark, settings):
            return (
                self.writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()
