"""Connected components of a table of links by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matwise.sources.workspace import written


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the least of them and itself.

    With ``larger_only`` the neighbours above the node move, else those below it
    together with the node.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger_only else both.where("b < a")
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = near.where("b > a") if larger_only else near
    linked = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger_only:
        linked = linked.union(least.select("a", F.col("least").alias("b")))
    return linked.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it connects to, for every node that is not a root itself.

    ``edges`` holds links ``a``, ``b`` in any direction, between numbers or texts; repeated
    links and links from a node to itself are harmless. Every round only sums and joins tables
    of at most one row per link, and writes its result, so a lost executor never
    sets the search back by more than a round.
    """
    edges = written(edges.where("a <> b").select("a", "b"), "links")
    before = None
    while True:
        edges = written(_to_least(_to_least(edges, True), False), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
