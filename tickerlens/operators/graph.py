"""Connected components of a graph of any size, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _least(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the smallest b of its a.

    The minimum is taken before the shuffle and joined back, so a node with a
    large part of all edges needs no task of its own.
    """
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    near = _least(edges)
    return (near.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node with an edge can reach: node and component.

    ``edges`` has the columns a and b, ids of one orderable type, in either
    direction and with repeats; edges with a null end and loops are ignored.
    The number of rounds grows with the logarithm of the longest path.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and b is not null and a <> b").distinct()
    while True:
        edges = cut_lineage(_small_star(_large_star(edges)), "components")
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(
            edges.select(F.col("b").alias("node"), F.lit(0).alias("up")).distinct())
        ends = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.count("*").alias("n"))
        # done when every node either points at one other or is pointed at
        if ends.where("ups > 0 and n > 1").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
