"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so a high-degree node's edges are never collected in one
task, and the number of iterations is logarithmic in the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.operators.joins import look_up
from gridsentry.session import checkpoint


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its connected component, as ``root``.

    ``edges`` has the columns ``node`` and ``root``, where ``root`` is the smaller endpoint. The
    smallest node of each component has no row in the result.
    """
    edges = checkpoint(edges.where("root < node").distinct())
    while not _has_converged(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(node_alias)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges, "root")
    return look_up(edges, min_neighbours, ["root"], "left").selectExpr(
        "node", "nvl(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        look_up(edges, _min_neighbours(edges, "node"), ["node"])
        .selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
        .groupBy("id")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS is_unsettled"))
        .where("is_unsettled")
        .isEmpty()
    )
