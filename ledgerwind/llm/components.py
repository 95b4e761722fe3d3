"""Connected components of a graph with 64-bit integer node ids.

Edges point from the higher node id to the lower. Each iteration redirects edges to the lower node's minimum
neighbour, then contracts each task's local edges into stars. The edge count never increases, and path lengths
shrink geometrically (Kiveris et al., 2014; Park et al., 2016).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from ledgerwind.llm.batches import Batches, map_batches, rebatch_by_group
from ledgerwind.operators.joins import find_hot_keys, lookup_join
from ledgerwind.workspace import stored

EDGE_SCHEMA = "high bigint, low bigint"
_EDGE_BATCH_SIZE = 1 << 19


def connected_components(links: DataFrame) -> DataFrame:
    """Given ``(high, low)`` edges, map each non-root ``node`` to its ``root``, the minimum id in its component."""
    links = _contract(links)
    while not _is_star_forest(links):
        min_neighbours_df = links.groupBy(col("high").alias("low")).agg(
            F.min("low").alias("lower")
        )
        joined_df = lookup_join(
            links, min_neighbours_df, ["low"], hot_keys=find_hot_keys(links, ["low"])
        )
        links = _contract(
            joined_df.select("high", coalesce("lower", "low").alias("low"))
        )
    return links.toDF("node", "root")


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. On entry and exit, ``roots`` maps each element to its set's minimum."""
    while len(left):
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to the minimum node in its set. ``nodes`` must be sorted."""
    non_root_mask = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"high": nodes[non_root_mask], "low": nodes[roots[non_root_mask]]}
    )


def _contract(links: DataFrame) -> DataFrame:
    """Partition edges by ``high`` and contract each node's outgoing edges into one.

    Input emitted as stars has at most one outgoing edge per node per task, so this shuffle has no hot keys.
    """

    def contract_partition(batches: Batches) -> Batches:
        for endpoints in rebatch_by_group(batches, _EDGE_BATCH_SIZE):
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            roots = np.arange(len(nodes))
            union_sets(roots, *node_indices)
            yield build_star_edges(nodes, roots)

    return stored(
        map_batches(
            links.repartition("high").sortWithinPartitions("high"),
            contract_partition,
            EDGE_SCHEMA,
        ),
        "links",
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check that each node has a single root, which holds if every ``high`` node appears in exactly one edge.

    Tasks contract their edges independently, so several tasks can assign a root to the same node.
    """
    endpoints_df = links.select(posexplode(array("high", "low")).alias("end", "node"))
    node_status_df = endpoints_df.groupBy("node").agg(
        ((F.min("end") == 0) & (count("*") > 1)).alias("unsettled")
    )
    return node_status_df.filter("unsettled").count() == 0
