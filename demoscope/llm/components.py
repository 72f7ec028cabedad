"""Connected components of a link table, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demoscope.llm.store import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first())


def connected(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) reachable from every linked ``node``.

    ``links`` has long columns ``a`` and ``b``.  Each round hangs the larger
    neighbours of a node, then its smaller ones, on the smallest of them.
    Components shrink to stars in a number of rounds that grows with the
    logarithm of their size.  A node's neighbours are never gathered: every
    step is a partial minimum and a join.  Each round is written to the
    shared folder, so a lost executor costs one round at most.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        links = stored(
            large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a"))
                                        .otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
            .distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
