"""Distributed connected components for arbitrarily large graphs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.functions.expressions import aliased_columns
from ledgerloom.llm.arrays import coalesce_batches
from ledgerloom.operators.lookups import lookup
from ledgerloom.storage.scratch import Workspace

EDGE_SCHEMA = "node bigint, parent bigint"
# Approximate upper bound on the number of edges a task merges at a time.
EDGES_PER_BATCH = 1_000_000


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each connected ``node`` with its ``root``, the smallest node in its component.

    Each iteration co-locates a node's edges, contracts each task's edges into star graphs, and
    then applies pointer jumping. Edges are partitioned by ``node``, never by ``parent``, so a giant
    component does not cause skew. The algorithm converges when every component is a star.
    """
    while True:
        star_edges = workspace.table(
            edges.hint("rebalance", "node").mapInArrow(
                _contract_local_components, EDGE_SCHEMA
            )
        )
        parents = workspace.table(
            star_edges.selectExpr("explode(array(node, parent)) AS node", "parent")
            .groupBy("node")
            .agg(
                *aliased_columns(
                    root="min(parent)", is_settled="min(parent) = max(parent)"
                )
            )
        )
        if parents.filter("NOT is_settled").isEmpty():
            return parents.drop("is_settled")
        with_grandparents = lookup(
            star_edges, parents, [("parent", "node")], grandparent="root"
        )
        edges = with_grandparents.selectExpr("node", "grandparent AS parent")


def union_find_roots(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left`` and ``right`` pairwise and return the smallest member of each node's set."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def build_star_edges(nodes: np.ndarray, root_indices: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each node to its root, omitting self-loops."""
    is_leaf = nodes != nodes[root_indices]
    return pa.record_batch(
        {"node": nodes[is_leaf], "parent": nodes[root_indices[is_leaf]]}
    )


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, EDGES_PER_BATCH):
        nodes, node_indices = np.unique(
            [edges["node"], edges["parent"]], return_inverse=True
        )
        yield build_star_edges(
            nodes, union_find_roots(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        )
