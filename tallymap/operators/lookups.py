"""Look up a small batch of keys in a large table without shuffling the table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 * 2**20

# Approximate overhead per hash table entry, excluding the key.
_ENTRY_BYTES = 64


def narrowed_to(
    table: DataFrame, batch: DataFrame, key: str, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Prefilter `table` for a join with `batch`, keeping at least the rows that match on the string column `key`.

    The size of the batch's keys is estimated first. If they fit in `max_bytes`, a broadcast semi-join filters the
    table during the scan. Otherwise the table is returned unfiltered, and the downstream join shuffles it as usual.
    """
    keys = batch.select(key).dropna()
    estimated_bytes = (
        keys.agg(F.sum(F.octet_length(key) + _ENTRY_BYTES)).first()[0] or 0
    )
    return (
        table.join(F.broadcast(keys), key, "left_semi")
        if estimated_bytes <= max_bytes
        else table
    )
