"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsift import session


def _rank(name: str):
    """Orders vertices at random, and alike in every pass."""
    return F.struct(F.xxhash64(name).alias("h"), F.col(name).alias("id"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every vertex of ``edges(a, b)``; a component is its smallest id.

    Each pass lets every vertex follow its first neighbour in a random order and replaces
    the edges by those between the followed vertices, so the number of vertices falls by a
    constant factor a pass, for chains and hubs alike. Every pass is written to the
    checkpoint folder. Self-loops and repeated edges are allowed; null ends are dropped.
    """
    edges = session.saved(edges.select("a", "b").dropna(), "edges")
    roots = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("root", F.col("id"))
    edges = edges.filter("a <> b")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        follow = both.groupBy("a").agg(F.min(_rank("b")).alias("first")) \
            .select(F.col("a").alias("root"), F.least(F.col("first"), _rank("a"))["id"].alias("next"))
        follow = session.saved(follow, "followed")
        roots = session.saved(
            roots.join(follow, "root", "left").select("id", F.coalesce("next", "root").alias("root")), "roots")
        ends = edges.join(follow.toDF("a", "next_a"), "a").join(follow.toDF("b", "next_b"), "b")
        edges = session.saved(
            ends.filter("next_a <> next_b")
            .select(F.least("next_a", "next_b").alias("a"), F.greatest("next_a", "next_b").alias("b"))
            .distinct(), "edges")
    smallest = roots.groupBy("root").agg(F.min("id").alias("component"))
    return roots.join(smallest, "root").select("id", "component")
