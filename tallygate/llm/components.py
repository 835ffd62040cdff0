"""Distributed connected components for graphs too large for a single machine.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). Each step is an aggregation and a join, so adjacency lists are
never collected. Neither step increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.operators.joins import lookup
from tallygate.storage import Workspace


def connected_components(node_pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its component.

    ``node_pairs`` has two columns of node ids. Edges are undirected and may be duplicated.
    """
    edges = node_pairs.select(
        F.greatest(*node_pairs.columns).alias("node"),
        F.least(*node_pairs.columns).alias("root"),
    )
    edges = workspace.store(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = workspace.store(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(join_key, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined_df = lookup(edges, _min_neighbours(edges, "root"), ["root"])
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = lookup(edges, _min_neighbours(edges, "node"), ["node"])
    source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        source.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select("node", F.lit(True).alias("is_upper")).union(
        edges.select("root", F.lit(False))
    )
    unconverged = F.bool_or("is_upper") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(unconverged.alias("unfinished"))
        .filter("unfinished")
        .isEmpty()
    )
