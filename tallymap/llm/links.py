"""Build near-duplicate clusters from verified pairs without materializing the full edge list.

Exact duplicates collapse into a single node with a copy count. Each task aggregates its verified pairs to one
row per node, holding the number of rows it matched and one partner node that preserves connectivity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.rates import or_zero
from tallymap.llm.groups import join_summary
from tallymap.llm.tables import ROW_KEY_TYPE, id_from_key
from tallymap.operators.components import connected_components, min_reachable_nodes
from tallymap.session import materialize

LINK_SCHEMA = f"node {ROW_KEY_TYPE}, partner {ROW_KEY_TYPE}, links bigint"


def build_distinct_nodes(members: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per non-null `fingerprint`: its minimum `key` as `node`, `copies`, and the passthrough columns."""
    return (
        members.filter(F.isnotnull("fingerprint"))
        .groupBy("fingerprint")
        .agg(
            F.min("key").alias("node"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in passthrough_cols),
        )
    )


def summarize_pairs(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> dict[str, pa.Array]:
    """Aggregate distinct row index pairs into LINK_SCHEMA rows. The tile must have `node` and `copies` columns."""
    copies = tile["copies"].to_numpy()
    num_rows = len(tile)
    degrees = (
        np.bincount(left, copies[right], num_rows)
        + np.bincount(right, copies[left], num_rows)
    ).astype(np.int64)
    linked = np.flatnonzero(degrees)
    partners = min_reachable_nodes(left, right, num_rows)[linked]
    return {
        "node": tile["node"].take(linked),
        "partner": tile["node"].take(partners),
        "links": pa.array(degrees[linked]),
    }


def assign_clusters(
    members: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Assign each member to a cluster using connected components.

    Returns `key`, `id`, `n_links`, `class_id` (the cluster's minimum id) and `kept` (true for its representative).
    """
    links = materialize(links)
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("node", "partner"))
    node_clusters = nodes.join(degrees.join(components, "node"), "node", "left").select(
        "fingerprint",
        (F.col("copies") - 1 + or_zero("links")).alias("n_links"),
        F.coalesce("component", "node").alias("leader"),
    )
    representative_key = F.coalesce("leader", "key")
    return join_summary(
        members, node_clusters.filter(F.col("n_links") > 0), "fingerprint", "left"
    ).select(
        "key",
        id_from_key(F.col("key")).alias("id"),
        or_zero("n_links").alias("n_links"),
        id_from_key(representative_key).alias("class_id"),
        (F.col("key") == representative_key).alias("kept"),
    )
