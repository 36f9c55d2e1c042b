"""Table-backed streaming state, for lookups that Spark's stateful operators do not support."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallymap.errors import InputError
from tallymap.sources.store import StoredTable

# Number of appends after which a partition is compacted.
COMPACTION_INTERVAL = 16


class BatchLog:
    """A log of micro-batches stored in a partitioned table, so each batch reads only the partitions it needs.

    `compact_fn` reduces earlier batches to a smaller, equivalent set of rows. A replayed batch sees the same history.
    """

    def __init__(
        self,
        table: StoredTable,
        schema: StructType,
        compact_fn: Callable[[DataFrame], DataFrame],
        compaction_interval: int = COMPACTION_INTERVAL,
    ):
        self._table = table
        self._summarize = compact_fn
        self._compaction_interval = compaction_interval
        table.create_if_missing(
            StructType([*schema, StructField("batch_id", LongType())])
        )
        if table.partition_by not in table.read(partitions=[]).columns:
            raise InputError(
                f"{table.path} was not started with partitions by {table.partition_by}."
            )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values in `df`."""
        return [
            value
            for (value,) in df.select(self._table.partition_by).distinct().collect()
        ]

    def before(self, batch_id: int, partitions: Collection[int]) -> DataFrame:
        """Read the rows from batches before `batch_id` in the given partitions."""
        return (
            self._table.read(partitions)
            .filter(F.col("batch_id") < batch_id)
            .drop("batch_id")
        )

    def append(self, df: DataFrame, partitions: Collection[int], batch_id: int) -> None:
        """Append a batch unless it is already committed, compacting any of its partitions that are due."""
        current = self._table.require()
        if current.note["batch_id"] == batch_id:
            return
        to_compact = [
            value
            for value in partitions
            if len(self._table.folders(current, [value])) >= self._compaction_interval
        ]
        output_df = _with_batch_id(df, batch_id)
        if to_compact:
            output_df = output_df.unionByName(
                _with_batch_id(
                    self._summarize(self.before(batch_id, to_compact)), batch_id - 1
                )
            )
        self._table.replace_partitions(
            output_df.hint("rebalance", self._table.partition_by), to_compact, batch_id
        )


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
