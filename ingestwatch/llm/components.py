"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ingestwatch.llm.common import stored


def _stars(links: DataFrame) -> DataFrame:
    """Link every node and its neighbours to the smallest of them, in two steps that keep components whole."""
    # First each node's larger neighbours move to its smallest neighbour ...
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
             .distinct())
    # ... then each node and its smaller neighbours move to the smallest of those.
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return small.union(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each linked node but the roots; a root is the smallest node it can reach.

    ``links`` has two long columns.  Every round writes its links to the
    shared folder, which keeps plans short and survives lost executors.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(),
                   "links")
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, links = now, stored(_stars(links), "links")
