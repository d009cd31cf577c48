"""Accounts that belong together because they share delivery addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.session import shared_dir


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected(links: DataFrame) -> DataFrame:
    """(id, group): for each id in ``links`` (columns a and b, of one type) that isn't the smallest
    of its group, that smallest one.

    Each round ties the larger neighbours of an id to its smallest neighbour, and then the id
    and its smaller neighbours, until every group is a star.  The number of rounds grows with the
    logarithm of the longest chain.  Only two figures a round reach the driver, which tell
    whether anything has changed.
    """
    shared_dir(links.sparkSession)
    tied = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    known = None
    while (found := tied.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()) != known:
        known = found
        both = tied.union(tied.select("b", "a"))
        up = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = _smallest(up)
        down = up.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tied = down.union(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
    return tied.select(F.col("a").alias("id"), F.col("b").alias("group"))


def comparable_address(address: Column) -> Column:
    """Lower case, single spaces, none at the ends; NULL if nothing is left."""
    spaced = F.trim(F.regexp_replace(F.lower(address), r"[ \t\r\n]+", " "))
    return F.when(spaced != "", spaced)


def linked_accounts(transactions: DataFrame) -> DataFrame:
    """Each account with its group: accounts that share delivery addresses, directly or through
    others.  ``flagged_accounts`` counts those of the group with a flagged transaction.

    All accounts of an address are linked to the smallest of them, so an address with very many
    accounts makes no more links than it has accounts.
    """
    used = transactions.select("user_id", comparable_address(F.col("shipping_address")).alias("address")).where(
        "address IS NOT NULL").distinct()
    heads = used.groupBy("address").agg(F.min("user_id").alias("head"))
    groups = connected(used.join(heads, "address").select(F.col("user_id").alias("a"), F.col("head").alias("b")))
    accounts = transactions.groupBy("user_id").agg(F.max(F.coalesce(F.col("status") == "flagged", F.lit(False))).alias("flagged"))
    named = accounts.join(groups.withColumnRenamed("id", "user_id"), "user_id", "left").select(
        "user_id", F.coalesce("group", "user_id").alias("group_id"), "flagged")
    sizes = named.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"),
                                          F.count(F.when(F.col("flagged"), 1)).alias("flagged_accounts"))
    return named.join(sizes, "group_id").select("user_id", "group_id", "accounts", "flagged_accounts")
