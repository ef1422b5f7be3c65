"""Connected components of a large graph, by joins and grouped minima."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorlake.plans.lineage import cut


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges(a, b)``.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest node next
    to it.  Paths shorten by half or more in a round, and the edges end as stars around the smallest
    nodes.  Rounds are cut by reliable checkpoints.
    """
    edges = cut(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                                 F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = cut(smaller.select("e.*").where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
