"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.running_totals import kept


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of the undirected ``links``; a component is named by its smallest node.

    Alternating star contraction: neighbours are hung onto the smallest node that a node knows,
    first the larger ones, then the smaller ones, until nothing changes.  Every step is one
    aggregation and one join over links, so a node with very many links is never gathered in one
    place, and the number of steps grows with the logarithm of the longest chain.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(lowest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
        hung = edges.join(lowest, "u")
        edges = hung.select("u", F.col("m").alias("v")).unionByName(hung.filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct()
        edges = kept(edges)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
