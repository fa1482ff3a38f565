"""Connected components of a very large link table, by alternating stars.

Each round hangs every node's larger neighbours on its smallest neighbour, then
every node's smaller ones; the links end as one star per component around its
smallest node.  A round takes joins and partially aggregated minima only, so a
node with very many links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links`` (``a, b``, one link a row, direction and repeats don't matter).

    ``component`` is the smallest node reachable.  Links of a node with itself
    and links with a null end count as none.
    """
    edges = staged(
        links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        centre = staged(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")), "centres")
        outer = both.filter(F.col("b") > F.col("a")).join(centre, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        outer = staged(outer.distinct(), "links")
        centre = staged(outer.groupBy("a").agg(F.min("b").alias("m")), "centres")
        inner = outer.join(centre, "a").filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = staged(inner.unionByName(centre.select("a", F.col("m").alias("b"))).distinct(), "links")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
