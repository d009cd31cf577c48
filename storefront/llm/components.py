"""Connected components of a graph whose links are a DataFrame, and cutting lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.session import shared_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, which a lost executor can't take."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def connect(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id of its component, for every id in ``links``
    (columns a and b of type long) that isn't the smallest itself.

    Each round first hangs the larger neighbours of every node on its smallest neighbour,
    then the node and its smaller ones; the links become stars within a number of rounds
    that grows with the logarithm of the longest path.  Only counts and sums of the links
    reach the driver, to see whether a round changed anything.
    """
    edges = checkpointed(links.where("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_lowest(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        lowest = _lowest(large)
        small = large.join(lowest, "u")
        edges = checkpointed(
            small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(lowest.select("u", F.col("m").alias("v"))).distinct())
