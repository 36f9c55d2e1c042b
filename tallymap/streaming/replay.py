"""Replay stored rows through a streaming job, to backfill a new job or test checkpoint recovery."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.session import scratch_folder
from tallymap.sources import files
from tallymap.sources.store import Store
from tallymap.streaming.runner import StreamJob

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Feed:
    """A simulated file source that moves files from `staging` to `landing` in batches."""

    spark: SparkSession
    staging: str
    landing: str
    names: tuple[str, ...]

    @classmethod
    def of_files(
        cls, spark: SparkSession, write_files: Callable[[str], object]
    ) -> "Feed":
        """Create a feed by calling `write_files` with the path of the staging directory."""
        root = scratch_folder(spark, "feed")
        write_files(f"{root}/staging")
        files.make_folder(spark, f"{root}/landing")
        return cls(
            spark,
            f"{root}/staging",
            f"{root}/landing",
            tuple(files.list_names(spark, f"{root}/staging/[!_]*")),
        )

    @classmethod
    def of_rows(cls, df: DataFrame) -> "Feed":
        """Create a Parquet feed from a DataFrame. Rows are hash-partitioned, so they arrive out of order."""
        batched_df = df.withColumn(
            "delivery", F.pmod(F.xxhash64(*df.columns), F.lit(REPLAY_BATCHES))
        )
        return cls.of_files(
            df.sparkSession, batched_df.write.partitionBy("delivery").parquet
        )

    def land(self, batch_index: int) -> None:
        """Move one batch of files to the landing directory."""
        for name in self.names[batch_index::REPLAY_BATCHES]:
            files.move(self.spark, f"{self.staging}/{name}", f"{self.landing}/{name}")


def create_replay_store(spark: SparkSession) -> Store:
    """Create an empty store. A replay reprocesses all input, so it must not resume from an existing checkpoint."""
    return Store(spark, scratch_folder(spark, "replay"))


def replay(job: StreamJob, *feeds: Feed) -> DataFrame:
    """Land each batch in turn, restarting the job from its checkpoint to process it, and return the output table."""
    for batch_index in range(REPLAY_BATCHES):
        for feed in feeds:
            feed.land(batch_index)
        job.catch_up()
    return job.result()
