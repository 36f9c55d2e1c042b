"""Running numpy code over Arrow batches and groups of bounded size."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymap.operators.reshape import repartition_for_explode
from tallymap.session import to_struct_type, shuffle_partitions

Columns = Mapping[str, pa.Array | np.ndarray | list]

# Working arrays are many times the size of their input, so a batch is handed over in slices.
_SLICE_BYTES = 8 * 2**20


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Apply `function` to non-empty slices of a few megabytes, without a shuffle."""
    fields = to_struct_type(schema)
    arrow_fields = to_arrow_schema(fields)

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = len(batch) // (batch.nbytes // _SLICE_BYTES + 1) + 1
            for start in range(0, len(batch), step):
                yield pa.RecordBatch.from_pydict(
                    function(batch.slice(start, step)), arrow_fields
                )

    sliced.__name__ = function.__name__
    return rows.mapInArrow(sliced, fields)


def _apply_in_arrow(
    groups: GroupedData, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    fields = to_struct_type(schema)
    arrow_fields = to_arrow_schema(fields)

    def whole(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(
            function(pa.concat_batches(group.to_batches())), arrow_fields
        )

    whole.__name__ = function.__name__
    return groups.applyInArrow(whole, fields)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply `function` to each group as one batch. The caller must choose keys that bound a group's size.

    The partition count is fixed because these groups cost far more than their bytes suggest to Spark.
    """
    return _apply_in_arrow(
        repartition_for_explode(rows, *keys).groupBy(*keys), function, schema
    )


def map_hash_buckets(
    rows: DataFrame,
    lot: Column,
    pools: int,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Deal rows into pools by a hashed `lot`, and apply `function` to each `pool` as one batch.

    Pools go to tasks in turn. Hashing them again would leave some tasks idle and give others several.
    """
    pooled = rows.withColumn("pool", F.pmod(lot, F.lit(pools)).cast("int"))
    dealt = pooled.repartitionById(shuffle_partitions(rows.sparkSession), "pool")
    return _apply_in_arrow(dealt.groupBy("pool"), function, schema)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where consecutive segments of these lengths start, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of `arange(start, start + length)` for each pair."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return opens


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; on short arrays this is several times faster than `np.unique`."""
    ordered = np.sort(values)
    return ordered[is_run_start(ordered)]


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and the bounds of each value in them."""
    _, offsets, data = values.buffers()
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    bounds = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, values.offset + len(values) + 1
    )
    bounds = bounds[values.offset :].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def from_raw_bytes(
    kind: pa.DataType, data: np.ndarray | pa.Buffer, bounds: np.ndarray
) -> pa.Array:
    """A string or binary array over existing bytes."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """The values cut into one list between each two bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)
