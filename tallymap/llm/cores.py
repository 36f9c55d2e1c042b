"""Link most of a large near-duplicate group (a `crowd`) without pairwise comparisons.

By the triangle inequality, nodes within half the distance threshold of a common center are all linked to each other.
They form a core: a clique whose link counts follow from its size. Only pairs with a node outside the core need to be
compared, so close duplicates are handled in linear time. A poor center shrinks the core but never adds a false link.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.llm.batches import Columns, map_groups
from tallymap.llm.groups import join_summary
from tallymap.llm.tables import ROW_KEY_TYPE
from tallymap.session import materialize

# Takes a block and the indices of its sampled rows, and returns a mask of the rows near the sample's center.
CorePredicate = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]

# Approximate sample size per group. The sample is replicated to every block so that all compute the same center.
_CENTER_SAMPLE_SIZE = 24


def find_cores(
    members: DataFrame, is_near_center: CorePredicate, block_weight: int
) -> DataFrame:
    """Return `node`, `copies` and `core` for the members near the center of their group.

    `members` is scanned twice. It must have one row per `node`, with `copies`, `crowd` (the group id), `weight`
    (its contribution to the block size), and any columns that `is_near_center` reads.
    """

    def select_core_members(block: pa.RecordBatch) -> Columns:
        block = block.sort_by("lot")
        sample_indices = np.flatnonzero(
            block["is_witness"].to_numpy(zero_copy_only=False)
        )
        is_primary_block = block["home"].to_numpy() == block["block"].to_numpy()
        core = (
            block.filter(is_primary_block & is_near_center(block, sample_indices))
            if len(sample_indices)
            else block[:0]
        )
        return {"node": core["node"], "copies": core["copies"], "core": core["crowd"]}

    group_sizes = members.groupBy("crowd").agg(
        F.count("*").alias("size"),
        F.ceil(F.sum("weight") / block_weight).alias("blocks"),
    )
    target_blocks = F.when(
        F.col("is_witness"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array("home"))
    block_assignments = (
        join_summary(members, group_sizes, "crowd")
        .withColumn("lot", F.xxhash64("crowd", "node"))
        .withColumns(
            {
                "home": F.pmod("lot", "blocks"),
                "is_witness": F.pmod(F.xxhash64("lot"), "size") < _CENTER_SAMPLE_SIZE,
            }
        )
        .withColumn("block", F.explode(target_blocks))
    )
    schema = f"node {ROW_KEY_TYPE}, copies bigint, core bigint"
    return materialize(
        map_groups(block_assignments, ("crowd", "block"), select_core_members, schema)
    )


def build_core_links(cores: DataFrame) -> DataFrame:
    """Return `node`, `partner` and `links`, counting one link to every row of the other nodes in the same core."""
    totals = cores.groupBy("core").agg(
        F.min("node").alias("partner"), F.sum("copies").alias("rows")
    )
    link_count = F.col("rows") - F.col("copies")
    return join_summary(cores, totals, "core").select(
        "node", "partner", link_count.alias("links")
    )


def exclude_same_core_pairs(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter out row pairs in the same `core`, which `build_core_links` already counts."""
    cores_differ = pc.not_equal(
        tile["core"].take(left), tile["core"].take(right)
    ).fill_null(True)
    mask = cores_differ.to_numpy(zero_copy_only=False)
    return left[mask], right[mask]
