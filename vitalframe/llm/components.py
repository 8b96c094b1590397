"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import checkpoint_table


def connected_components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for every node of `links` (a, b: long) but the roots.

    Alternates two steps that hang each node's neighbours under the smallest
    one, until nothing changes. Both are a minimum per node and a join, so a
    node with very many links is no more work than many nodes with few.
    """
    spark = links.sparkSession
    pairs = checkpoint_table(spark, links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = checkpoint_table(spark, smaller.unionByName(least.toDF("a", "b")).distinct())
