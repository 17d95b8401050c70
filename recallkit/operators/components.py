"""Compute connected components in a number of iterations logarithmic in the graph size."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from recallkit.storage.scratch import materialize

MAX_EDGES_PER_TASK = 1_000_000
_MIN_EDGES_PER_TASK = 5_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for every node with an edge to another node. A component's ID is one of its nodes.

    Each iteration range-partitions the edges into partitions of bounded size, which also splits high-degree nodes,
    and each task contracts its partition to a few roots. A node assigned different roots by different tasks becomes
    an edge between those roots, and these edges form the next, smaller graph. Roots are chosen by a hash that is
    reseeded on each iteration, so long chains shrink as fast as dense clusters.
    """
    active_edges = _clean_edges(edges)
    num_edges = active_edges.count()
    edges_per_core = ceil(
        num_edges / edges.sparkSession.sparkContext.defaultParallelism
    )
    edges_per_task = min(max(edges_per_core, _MIN_EDGES_PER_TASK), max_edges_per_task)
    contractions = []
    while num_edges > edges_per_task:
        roots = _find_local_roots(
            active_edges, ceil(num_edges / edges_per_task), seed=len(contractions)
        )
        # The collected sets are bounded, as a node has at most one root per task.
        roots_by_node = roots.groupBy("node").agg(
            F.min("root").alias("parent"), collect_set("root").alias("roots")
        )
        merged = materialize(roots_by_node)
        contractions.append(merged.select("node", "parent"))
        active_edges = _clean_edges(merged.select("parent", explode("roots")))
        num_edges = active_edges.count()
    labels = _find_local_roots(active_edges, 1, seed=len(contractions))
    for contraction in reversed(contractions):
        resolved = contraction.join(
            materialize(labels).toDF("parent", "component"), "parent", "left"
        )
        labels = resolved.select("node", coalesce("component", "parent").alias("root"))
    return labels.toDF("node", "component")


def find_group_anchors(memberships: DataFrame) -> DataFrame:
    """Materialize and return (group, anchor) from (node, group) rows, where the anchor is the group's minimum node."""
    return materialize(memberships.groupBy("group").agg(F.min("node").alias("anchor")))


def with_component(
    df: DataFrame, memberships: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Add the `component` of each row's `node`, where nodes are connected if they share a group.

    Each node is linked to its group's anchor, which takes one edge per node instead of one per pair.
    """
    components = connected_components(
        memberships.join(anchors, "group").select("node", "anchor")
    )
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _clean_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.toDF("a", "b").where("a <> b").distinct())


def _find_local_roots(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), column).alias("draw"), col(column).alias("node"))
        for column in ("a", "b")
    ]
    oriented = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    flattened = oriented.select("high.*", "low.*").toDF(
        "high_draw", "high", "low_draw", "low"
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return flattened.repartitionByRange(
        num_partitions, "high_draw", "low_draw"
    ).mapInPandas(_contract_edges, f"node {node_type}, root {node_type}")


def _contract_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run union-find on one partition of edges, mapping each node to the lowest-hash node in its local component."""
    frames = list(batches)
    if not frames:
        return
    edges = pd.concat(frames)
    hash_order = np.argsort(np.concatenate([edges["high_draw"], edges["low_draw"]]))
    nodes = pd.Index(np.concatenate([edges["high"], edges["low"]])[hash_order]).unique()
    high = nodes.get_indexer(edges["high"])
    low = nodes.get_indexer(edges["low"])
    root = np.arange(len(nodes))
    while (root[high] != root[low]).any():
        np.minimum.at(
            root, np.maximum(root[high], root[low]), np.minimum(root[high], root[low])
        )
        while (root[root] != root).any():
            root = root[root]
    yield pd.DataFrame({"node": nodes, "root": nodes[root]})
