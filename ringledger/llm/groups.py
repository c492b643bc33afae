"""Union-find and connected-component helpers for grouping near duplicates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.operators.graphs import connected_components
from ringledger.sources.workspace import ScratchSpace


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find in place so that ``roots`` maps each node to the smallest node in its component.

    This lets a task emit just one edge per node, to its root, regardless of how many links it found.
    """
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_component_minimum(
    nodes: DataFrame,
    edges: DataFrame,
    value_col: str,
    output_col: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add ``output_col``, the minimum of ``value_col`` over each node's connected component in ``edges``.

    ``nodes`` must be materialised and unique on ``node``.
    """
    components = connected_components(edges)
    component_mins = scratch.table(
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min(value_col).alias(output_col))
    )
    node_mins = scratch.table(
        components.join(component_mins, "component").select("node", output_col)
    )
    return nodes.join(node_mins, "node", "left").withColumn(
        output_col, F.coalesce(output_col, value_col)
    )
