"""Connected components by iterative graph contraction."""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.operators.joins import attach
from spokeflow.session import get_size_limit, stored

# Number of Arrow batches of edges that a task contracts at a time. Bounds task memory.
_BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node in ``node, other_node`` edges, ignoring self-loops.

    Nodes are bigints, and each component is labelled with an arbitrary member. In each iteration,
    every task contracts its local edges into star graphs. Nodes assigned to multiple centres create
    edges between those centres, which form the much smaller graph of the next iteration. No task
    needs to hold a whole component, and long chains take a logarithmic number of iterations.
    """
    label_history = []
    for seed in count():
        distinct_edges = stored(
            edges.select("node", "other_node").where("node <> other_node").distinct()
        )
        # Larger partitions contract more edges; many small partitions would need more iterations.
        num_partitions = (
            distinct_edges.count() // get_size_limit(edges.sparkSession, "busyKeyRows")
            + 1
        )
        contract = partial(_contract_partition, seed=seed)
        stars = stored(
            distinct_edges.coalesce(num_partitions).mapInArrow(
                contract, "node bigint, centre bigint"
            )
        )
        assignments = stars.groupBy("node").agg(
            F.min("centre").alias("component"), F.max("centre").alias("last_centre")
        )
        label_history.append(assignments.drop("last_centre"))
        conflicts = assignments.where("component <> last_centre")
        if conflicts.isEmpty():
            break
        edges = stars.join(conflicts, "node").selectExpr(
            "component AS node", "centre AS other_node"
        )

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        label_mapping = labels.selectExpr("node AS component", "component AS merged")
        labels = attach(previous_labels, label_mapping, ["component"]).select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return labels


def _contract_partition(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, indexes = np.unique(endpoints, return_inverse=True)
        # Rank candidate centres by a hash that is the same in all tasks and reseeded per iteration.
        priority_order = np.argsort(
            pd.util.hash_array(pd.util.hash_array(nodes) + seed)
        )
        src, dst = np.argsort(priority_order)[indexes.reshape(2, -1)]
        nodes = nodes[priority_order]
        centres = nodes[min_component_labels(src, dst, len(nodes))]
        yield pa.record_batch({"node": nodes, "centre": centres})


def min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each index below ``num_nodes`` with the smallest index in its connected component."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        src_root, dst_root = root[src], root[dst]
        np.minimum.at(
            root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while (root != root[root]).any():
            root = root[root]
    return root
