"""Connected components for small in-memory graphs and distributed edge DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.operators.skew import skew_join
from docsync.workspace import stage, stage_with_metrics


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in the component of each node in `0 .. num_nodes - 1`."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("other").alias("lowest"), F.count("*").alias("degree")
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node id in its connected component.

    `edges` must have two integer columns. Alternates the large-star and small-star steps of
    Kiveris et al. (2014) until the graph is a forest of stars. The edge count never grows, long
    paths shrink geometrically, and neighbourhoods are reduced to their minimum, never collected.
    """
    edges = stage(
        edges.toDF("a", "b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
        .filter("node != other")
        .distinct()
    )
    while True:
        reversed_edges = edges.selectExpr("other AS node", "node AS other")
        neighbour_stats, metrics = stage_with_metrics(
            _aggregate_neighbours(edges.union(reversed_edges)),
            unsettled=F.expr("count_if(lowest < node AND degree > 1)"),
        )
        if not metrics["unsettled"]:
            return edges.withColumnRenamed("other", "root")
        large_star = stage(
            skew_join(reversed_edges, neighbour_stats, "node", "degree")
            .selectExpr("other AS node", "least(node, lowest) AS other")
            .distinct()
        )
        smaller_neighbour_stats = stage(_aggregate_neighbours(large_star))
        edges = stage(
            skew_join(large_star, smaller_neighbour_stats, "node", "degree")
            .selectExpr("if(other = lowest, node, other) AS node", "lowest AS other")
            .distinct()
        )
