"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, even for a long chain, and a node's
adjacency list is never materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.operators.joins import Dimension
from palimpsest.sources.workspace import checkpoint


def component_roots(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node, root`` for every non-root node, where the root is the smallest node in its component."""
    oriented_df = checkpoint(_orient_edges(edges_df, src_col, dst_col))
    while not _is_star_forest(oriented_df):
        oriented_df = checkpoint(_small_star(checkpoint(_large_star(oriented_df))))
    return oriented_df.withColumnRenamed("neighbour", "root")


def _orient_edges(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient edges from the larger ``node`` to the smaller ``neighbour``, dropping duplicates and self-loops."""
    endpoints = [
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("neighbour"),
    ]
    return (
        edges_df.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()
    )


def _min_neighbours(edges_df: DataFrame) -> Dimension:
    return Dimension(
        edges_df.groupBy("node").agg(F.min("neighbour").alias("smallest")), "node"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_df = edges_df.select(
        F.col("neighbour").alias("node"), F.col("node").alias("larger")
    )
    joined_df = _min_neighbours(edges_df).join(
        reversed_df, "left", spread_by=["larger"]
    )
    return _orient_edges(
        joined_df.withColumn("smallest", F.coalesce("smallest", "node")),
        "larger",
        "smallest",
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = _min_neighbours(edges_df).join(edges_df, spread_by=["neighbour"])
    members_df = joined_df.select(
        F.explode(F.array("node", "neighbour")).alias("member"), "smallest"
    )
    return _orient_edges(members_df, "member", "smallest")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "neighbour")).alias("end", "member")
    )
    degrees_df = endpoints_df.groupBy("member").agg(
        F.count("*").alias("degree"), (F.min("end") == 0).alias("is_leaf")
    )
    return degrees_df.filter(F.col("is_leaf") & (F.col("degree") > 1)).isEmpty()
