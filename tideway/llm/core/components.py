"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tideway.llm.core.frames import materialize_lookup_table
from tideway.session import materialize


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``left``, ``right``) to ``root``, its component's minimum.

    Root nodes are omitted. Each iteration makes a node's smallest neighbour its parent, redirects
    the parent edge to the grandparent, and moves every other edge to its endpoints' parents (Liu
    and Tarjan, 2019). This halves paths, so the iteration count is logarithmic in path length.
    """
    edges = materialize(_canonicalize_edges(pairs, col("left"), col("right")), "edges")
    while True:
        parents = materialize_lookup_table(
            edges.groupBy("node").agg(F.min("lower").alias("root")), "parents"
        )
        lower_parents = parents.select(
            col("node").alias("lower"), col("root").alias("above")
        )
        joined = edges.join(parents, "node").join(lower_parents, "lower", "left")
        is_parent_edge = col("lower") == col("root")
        if joined.filter(~is_parent_edge | col("above").isNotNull()).isEmpty():
            return parents
        new_src = when(is_parent_edge, col("node")).otherwise(col("root"))
        edges = materialize(
            _canonicalize_edges(joined, new_src, coalesce("above", "lower")), "edges"
        )


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("lower")
    return edges.filter(src != dst).select(*endpoints).distinct()
