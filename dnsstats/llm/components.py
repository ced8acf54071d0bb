"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsstats.llm.tables import saved


def connected(edges: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it is connected to.

    ``edges`` has long columns ``a`` and ``b``; returns ``node`` and
    ``component`` for every node of an edge between two different nodes that
    is not the smallest of its component.  Alternates large-star and
    small-star steps: every node links its larger, then its smaller,
    neighbours to the smallest node around it, until each component is a star
    around its smallest node.  The number of rounds grows with the logarithm
    of the component size, and no step gathers a node's neighbours.
    """
    links = saved(oriented(edges), "links")
    state = summary(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "nearest")
        large = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = saved(oriented(large), "links")
        nearest = saved(large.groupBy("a").agg(F.min("b").alias("least")), "nearest")
        small = large.join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = saved(oriented(small.unionByName(nearest.withColumnRenamed("least", "b"))), "links")
        before, state = state, summary(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def summary(links: DataFrame) -> tuple:
    """A number of edges and a checksum that change whenever the edges do."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
