"""Connected components of large graphs by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node linked to it directly or not, for each node of links (a, b).

    Each round hangs every node's larger neighbours, then the node itself and its smaller neighbours, on its least
    neighbour, until all components are stars. Rounds follow the logarithm of the longest chain. Links of a node to
    itself count for nothing, and a node with only such links is left out.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = stored(links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct(), "components")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        edges = stored(smaller.union(least).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    centres = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
