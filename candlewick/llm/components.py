"""Connected components using only DataFrame operations.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). It converges in about log n iterations and never
increases the number of edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.staging import Workspace, is_broadcastable
from candlewick.operators.joins import salted_join


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    ``edges`` has two columns of the same orderable type, and is treated as undirected. Duplicate
    edges, self-loops and edges with a null endpoint are ignored. The result is stored in
    ``workspace`` and has no row for the smallest node of each component.
    """
    src, dst = (edges[name] for name in edges.columns)
    oriented_edges = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")
    )
    edges = workspace.store(oriented_edges.distinct())
    while not _is_star_forest(edges):
        small = is_broadcastable(edges)
        for contract in (_large_star, _small_star):
            previous_edges, edges = edges, workspace.store(contract(edges, small))
            workspace.release(previous_edges)
    return edges.toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*"))
    )
    return (
        node_stats.toDF("node", "least", "degree")
        .filter("least < node AND degree > 1")
        .isEmpty()
    )


def _with_min_neighbour(edges: DataFrame, small: bool) -> DataFrame:
    """Add each node's smallest neighbour, broadcasting or salting to avoid skew on hub nodes."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    if small:
        return edges.join(F.broadcast(min_neighbours), "node")
    return salted_join(edges, min_neighbours, ["node"], salt=["other"])


def _large_star(edges: DataFrame, small: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges), small).filter(
        "other > node"
    )
    return larger_neighbours.select("other", F.least("node", "least")).toDF(
        "node", "other"
    )


def _small_star(edges: DataFrame, small: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    src = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    new_edges = _with_min_neighbour(edges, small).select(src, "least")
    return new_edges.toDF("node", "other").distinct()
