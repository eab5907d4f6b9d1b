"""Connected components of a large, sparse graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.blocks import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    number of rounds grows with the logarithm of the longest chain, and a node
    with very many links is only ever reduced to a minimum.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")).toDF("a", "b"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        handed = edges.join(smallest, "a")
        edges = stored(handed.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest).filter("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select(F.col("b"), F.col("b")).distinct())
