"""Connected components using per-partition union-find and graph contraction across partitions."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_risk.operators.grouped import with_group_aggregates
from ledger_risk.operators.lookup import materialized_lookup_join
from ledger_risk.sources.scratch import Workspace

LINKS_PER_TASK = 1_000_000


def _find_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map each node to its component's minimum by vectorized union-find with path compression."""
    parent = np.arange(num_nodes)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return parent


def _union_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if edges:
        nodes, node_indices = np.unique(np.concatenate(edges), return_inverse=True)
        roots = _find_roots(*node_indices.reshape(-1, 2).T, len(nodes))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def union_find(
    edges: DataFrame, workspace: Workspace, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each `node` with its `component`, the smallest node id reachable from it.

    `edges` must be materialized and have two long columns. Each task runs union-find on its own
    partition. A node that appears in several partitions connects its local roots, and this
    contracted graph is solved recursively. Edges are range-partitioned in both directions, so
    high-degree nodes are spread across tasks and paths shrink at a rate that doubles each round.
    """
    schema = "node long, component long"
    num_edges = edges.count()
    if num_edges <= edges_per_task:
        return workspace.store(edges.coalesce(1).mapInArrow(_union_partition, schema))
    symmetric = edges.toDF("a", "b").selectExpr("stack(2, a, b, b, a) AS (a, b)")
    partitioned = symmetric.repartitionByRange(
        math.ceil(2 * num_edges / edges_per_task), "a", "b"
    )
    forests = workspace.store(partitioned.mapInArrow(_union_partition, schema))
    with_roots = workspace.store(
        with_group_aggregates(forests, ["node"], root=F.min("component"))
    )
    root_edges = (
        with_roots.filter("component != root").select("component", "root").distinct()
    )
    root_labels = union_find(workspace.store(root_edges), workspace, edges_per_task)
    node_roots = workspace.store(with_roots.select("node", "root").distinct())
    labelled = materialized_lookup_join(
        node_roots, root_labels.toDF("root", "component"), ["root"], "left"
    )
    result = workspace.store(
        labelled.selectExpr("node", "coalesce(component, root) AS component")
    )
    workspace.release(forests, with_roots, node_roots, root_labels)
    return result
