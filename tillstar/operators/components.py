"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import settled


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that it is linked with over any number of links.

    `links` has two columns of node numbers. Nodes that are their own component's smallest, and
    links from a node to itself, are left out. Each round hangs every node's larger neighbours, then
    its smaller ones, below the smallest node it knows; it ends when the links stop changing. Rounds
    grow with the logarithm of the longest chain. Every round is written to the shared folder.
    """
    one, two = links.columns
    edges = links.where(F.col(one) != F.col(two)).select(F.greatest(one, two).alias("node"), F.least(one, two).alias("component")).distinct()
    edges, seen = settled(edges, "components"), None
    while True:
        both = edges.union(edges.select("component", "node"))
        lowest = both.groupBy("node").agg(F.min("component").alias("low"))
        large = (both.join(lowest, "node").where("component > node")
                 .select(F.col("component").alias("node"), F.least("node", "low").alias("component")).distinct())
        lowest = large.groupBy("node").agg(F.min("component").alias("low"))
        small = (large.join(lowest, "node").where("component > low")
                 .select(F.col("component").alias("node"), F.col("low").alias("component")))
        edges = settled(small.union(lowest).distinct(), "components")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if state == seen:
            return edges
        seen = state
