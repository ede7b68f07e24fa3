"""Connected components of a large graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridseries.session import stash


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours on the smallest node around them.

    The large star moves the larger neighbours of every node, the small star the smaller ones
    and the node itself. ``edges`` and the result point from ``node`` to the smaller ``low``.
    The smallest neighbours are written out first, which leaves a plain join of two tables that
    Spark can split where one node has very many neighbours.
    """
    if large:
        edges = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = stash(edges.groupBy("node").agg(F.min("low").alias("least")), "components")
    if large:
        least = least.withColumn("least", F.least("node", "least"))
    around = edges.join(least, "node")
    moved = around.where("low > node" if large else "low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    if not large:
        moved = moved.unionByName(least.select("node", F.col("least").alias("low")))
    return stash(moved.distinct(), "components")


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (long columns ``a`` and ``b``).

    Returns ``node`` and ``component``, the smallest node reachable. Loops, repeated edges and
    edges with nulls add nothing; a node without any other edge is not returned.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    edges, before = stash(edges.distinct(), "components"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        edges, before = _star(_star(edges, True), False), now
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select("node", F.col("low").alias("component")).unionByName(roots)
