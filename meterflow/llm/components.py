"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import cut_lineage


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Per node, the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the component's smallest node.

    Each round joins every node's larger neighbours to its least neighbour,
    then every node's smaller neighbours to the least of them.  Links never
    multiply, no neighbour list is gathered in one place, and the number of
    rounds grows with the logarithm of the longest path.  A link from a node
    to itself makes a component of that node alone.  No links, no rows.
    """
    links = cut_lineage(links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL").distinct())
    alone = links.where("a = b").select("a", "b")
    links = links.where("a <> b")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.join(_least_neighbour(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .distinct()
        )
        large = cut_lineage(large)
        small = large.join(_least_neighbour(large), "a")
        links = cut_lineage(
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(small.select("a", F.col("least").alias("b")))
            .where("a <> b")
            .distinct()
        )
        now = _summary(links)
        if now == before:
            break
        before = now
    found = links.union(links.select("b", "b")).union(alone)
    return found.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
