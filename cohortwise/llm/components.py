"""Distributed connected components for large graphs of any topology."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from cohortwise.functions.sql import aggregate, project
from cohortwise.operators.joins import lookup_join_materialized
from cohortwise.workspace import checkpoint, pickle_module_by_value


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce one task's edges to at most one parent edge per node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    is_child = nodes[root] != nodes
    return nodes[is_child], nodes[root[is_child]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a (``node``, ``root``) row per non-root node, given BIGINT edges (``a``, ``b``).

    Each component's root is arbitrary but deterministic. The number of iterations is logarithmic
    in the size of the largest component, and no iteration collects a component or a node's
    neighbors into one task. Duplicate edges count once; self-loops and edges with a null endpoint
    are ignored.
    """
    forest = _build_spanning_forest(edges)
    while True:
        parent_lookup = project(forest, root="node", next_root="root")
        joined = checkpoint(lookup_join_materialized(forest, parent_lookup, ["root"]))
        forest = project(joined, "node", root="coalesce(next_root, root)")
        if joined.filter("next_root IS NOT NULL").count() == 0:
            return forest


def _build_spanning_forest(edges: DataFrame) -> DataFrame:
    """Build a forest by repeatedly attaching each node's other parents to its minimum parent.

    Edges point toward the node with the lower hash. Ordering by a one-to-one hash keeps convergence
    fast regardless of how ids are ordered. To avoid skew, a high-degree node's pointers remain
    separate rows and get their minimum parent through a salted join.
    """
    a_is_higher = "xxhash64(a) > xxhash64(b)"
    pointers = project(
        edges.filter("a != b"),
        node=f"if({a_is_higher}, a, b)",
        parent=f"if({a_is_higher}, b, a)",
    )
    while True:
        distinct_pointers = checkpoint(pointers.distinct())
        parent_stats = aggregate(
            distinct_pointers,
            ["node"],
            lowest="min_by(parent, xxhash64(parent))",
            n="count(*)",
        )
        multi_parent_nodes = checkpoint(parent_stats.filter("n > 1").drop("n"))
        if multi_parent_nodes.count() == 0:
            return project(distinct_pointers, "node", root="parent")
        pointers = project(
            lookup_join_materialized(distinct_pointers, multi_parent_nodes, ["node"]),
            node="if(parent != lowest, parent, node)",
            parent="coalesce(lowest, parent)",
        )


pickle_module_by_value(__name__)
