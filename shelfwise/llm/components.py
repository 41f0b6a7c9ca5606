"""Connected components of an undirected graph, as Spark joins.

Alternating star contractions (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014): each step points a node's neighbours at the
smallest one, until every component is a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of the edge set, to see when it no longer changes."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
    return (both.where("b > a").join(low, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with an edge to another one;
    the component is its smallest node.

    Loops and nulls are ignored.  Rows per step never exceed the edges, and
    each step is checkpointed in the shared folder.
    """
    now = (edges.where(F.col(a) != F.col(b))
           .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint())
    state = _state(now)
    while True:
        now = _small_star(_large_star(now)).checkpoint()
        before, state = state, _state(now)
        if state == before:
            break
    members = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
