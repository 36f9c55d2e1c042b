"""Connected components by alternating large-star and small-star steps.

The steps follow Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), and the number of
iterations grows logarithmically with component size. Between steps, each task contracts its local edges,
which resolves most small components immediately.
"""

from collections.abc import Iterator
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.operators.skew import HOT_KEY_ROWS, salted_join
from tallymap.session import materialize, register_module_by_value, shuffle_partitions

register_module_by_value(__name__)

# Number of Arrow batches contracted at a time. Bounds memory usage per task.
_BATCHES_PER_CHUNK = 50

# Target number of edges per task. The more of a component one task sees, the fewer iterations are needed.
EDGES_PER_TASK = 250_000

# Lower bound on the edge count above which a node is salted. The threshold scales with the edges per partition.
_MIN_HOT_EDGES = 500


def min_reachable_nodes(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index reachable from each node, given edge endpoints `left` and `right`."""
    root = np.arange(num_nodes)
    while not np.array_equal(root[left], root[right]):
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while not np.array_equal(root[root], root):
            root = root[root]
    return root


def _ordinal_encode(nodes: pa.Array) -> np.ndarray:
    """Encode nodes as integers that preserve their sort order."""
    codes = np.zeros(len(nodes), np.uint64)
    for field in nodes.flatten() if pa.types.is_struct(nodes.type) else [nodes]:
        codes = codes * len(nodes) + pc.rank(field, tiebreaker="dense").to_numpy()
        codes = pc.rank(codes, tiebreaker="dense").to_numpy()
    return codes


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("node", "parent") for batch in chunk]
        )
        _, first_indices, node_ids = np.unique(
            _ordinal_encode(endpoints), return_index=True, return_inverse=True
        )
        root = min_reachable_nodes(*np.split(node_ids, 2), len(first_indices))
        children = np.flatnonzero(root != np.arange(len(root)))
        nodes = endpoints.take(first_indices)
        yield pa.record_batch(
            {"node": nodes.take(children), "parent": nodes.take(root[children])}
        )


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(links: DataFrame, hot_links: int) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _min_parents(links).withColumnRenamed("node", "parent")
    joined = salted_join(links, grandparents, "parent", "left", hot_links)
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(links: DataFrame, hot_links: int) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that parent."""
    joined = salted_join(links, _min_parents(links), "node", "inner", hot_links)
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("lowest").alias("parent"))


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in a two-column edge list with its `component`, the smallest node it is connected to.

    A node is a scalar or a struct of non-null scalars. Nodes that have only self-loops are excluded.
    """
    links = edges.select(
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("parent"),
    )
    links = materialize(links.filter(F.col("node") != F.col("parent")))
    edge_count = links.count()
    partition_key = F.pmod(
        F.xxhash64("parent"), F.lit(edge_count // links_per_task + 1)
    )
    hot_links = min(
        HOT_KEY_ROWS,
        max(_MIN_HOT_EDGES, edge_count // shuffle_partitions(edges.sparkSession)),
    )
    steps = cycle((_large_star, _small_star))
    while True:
        rebalanced = (
            links.withColumn("task", partition_key)
            .hint("rebalance", "task")
            .drop("task")
        )
        links = materialize(
            rebalanced.mapInArrow(_contract_local_components, links.schema)
        )
        candidates = links.select(
            F.explode(F.array("node", "parent")).alias("node"), "parent"
        )
        labels = candidates.groupBy("node").agg(
            F.min("parent").alias("component"), F.max("parent").alias("rival")
        )
        if labels.filter(F.col("component") != F.col("rival")).isEmpty():
            return labels.drop("rival")
        links = next(steps)(links, hot_links)


def with_component_sizes(components: DataFrame) -> DataFrame:
    """Return `node`, `component` and the component's node count as `size`."""
    components = materialize(components)
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    return salted_join(components, sizes, "component").select(
        "node", "component", "size"
    )


def link_to_anchors(members: DataFrame, node_col: str, key: str) -> DataFrame:
    """Return rows whose non-null key is shared by distinct nodes, adding the key's smallest node as `anchor`.

    Linking each node to its anchor connects the n nodes of a key with n edges instead of n^2.
    """
    members = materialize(members.filter(F.col(key).isNotNull()))
    anchors = members.groupBy(key).agg(
        F.min(node_col).alias("anchor"), F.max(node_col).alias("last")
    )
    return salted_join(
        members, anchors.filter(F.col("anchor") != F.col("last")).drop("last"), key
    )
