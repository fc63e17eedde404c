"""Connected components of a graph given as a table of edges.

Every node hands the least of its neighbours to the others, in turn to those above and to those
below it, until all nodes of a component are tied to its least node.  That takes a number of
passes that grows with the logarithm of the longest chain.  Each pass is made of aggregates and joins
and is kept in the shared checkpoint folder, so a lost executor costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow import session

# Nodes with more than this share of all edge ends are joined by broadcast: there can be no more than
# 1 / BUSY_SHARE of them.
BUSY_SHARE = 0.001


def _with_least(ends: DataFrame, total: int) -> DataFrame:
    """Each pair (a, b) of a node and a neighbour with ``least``, the least of a and all its neighbours."""
    nodes = ends.groupBy("a").agg(F.min("b").alias("_b"), F.count(F.lit(1)).alias("_ends"))
    nodes = nodes.select("a", F.least("a", "_b").alias("least"), (F.col("_ends") > total * BUSY_SHARE).alias("_busy"))
    busy = F.broadcast(nodes.where("_busy").drop("_busy"))
    calm = nodes.where("not _busy").drop("_busy")
    return ends.join(busy, "a").unionByName(ends.join(busy, "a", "left_anti").join(calm, "a"))


def _pairs(a: str, b: str, df: DataFrame) -> DataFrame:
    return df.select(F.col(a).alias("a"), F.col(b).alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node of the edges (a, b).

    Nodes may be of any type that can be ordered.  Repeated edges, both directions of an edge and
    edges from a node to itself are allowed; an edge with a null end is left out.
    """
    known = edges.where("a is not null and b is not null")
    edges = session.kept(known.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                      F.least("a", "b").alias("b")).distinct())
    before, now = None, _state(edges)
    while now != before:
        ends = edges.unionByName(_pairs("b", "a", edges))
        higher = session.kept(_pairs("b", "least", _with_least(ends, 2 * now[0]).where("b > a")).distinct())
        lower = _with_least(higher, now[0])
        edges = session.kept(_pairs("b", "least", lower).unionByName(_pairs("a", "least", lower))
                             .where("a <> b").distinct())
        before, now = now, _state(edges)
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    alone = _pairs("a", "b", known).select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return alone.join(nodes, "node", "left").select("node", F.coalesce("root", "node").alias("root"))


def _state(edges: DataFrame) -> tuple:
    """Number and checksum of the edges, which tell whether a pass changed any."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
