"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.stores import Stores


def connected_components(links: DataFrame, stores: Stores) -> DataFrame:
    """``links(a, b)`` to ``(node, component)``, the smallest node reachable.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Both only
    need a minimum per node (partially aggregated) and a join on the node,
    which adaptive execution splits where one node holds many links. Nodes
    without a link are not in the result.
    """
    def smallest(both: DataFrame) -> DataFrame:
        return both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))

    edges = stores.keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        # Every link now points from the larger node to a smaller one.
        low = smallest(large)
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(low.select("a", F.col("least").alias("b")))
                 .where("a <> b").distinct())
        edges = stores.keep(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
