"""Which products to recommend to each user, learnt from what all users viewed and bought.

Products are ranked by how many users have bought them.  A product that a user put in the cart,
viewed, or that often shares an order with one the user bought, counts for more: as many times
more as such products were bought more often than others in the period before the cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.operators.analytics import latest_transaction_per_id, transaction_items
from storefront.operators.orders import completed, products_bought_together
from storefront.session import shared_dir

# Days before the cutoff whose purchases show how much each relation counts.
PERIOD = 30

# A relation counts for more only as far as purchases prove it: so many are taken as given
# that follow popularity alone.
PRIOR = 20.0

# How a user and a product can be related, the closest first.
CARTED, VIEWED, COMPANION = range(3)

# Companions of a product: those with the highest lift of at least so many shared orders.
COMPANIONS, SHARED_ORDERS = 10, 5


def _instant(time: dt.datetime) -> Column:
    return F.lit(time.isoformat(sep=" ")).cast("timestamp")


def _large(table: DataFrame) -> DataFrame:
    """A side of a join that grows with users or products.  Estimates of what was parsed or counted fall
    far short, so Spark would take it for small and gather it on the driver to send it to all tasks."""
    return table.hint("merge")


def bought_pairs(latest_txns: DataFrame) -> DataFrame:
    """Each (user_id, product_id) of completed orders once."""
    return transaction_items(completed(latest_txns), keep=("user_id",), one_row_per_delivery=True).where(
        "user_id IS NOT NULL AND product_id IS NOT NULL").select("user_id", "product_id").distinct()


def companions(latest_txns: DataFrame) -> DataFrame:
    """(product_id, companion): the products that share orders with a product more often than chance."""
    pairs = products_bought_together(latest_txns).where((F.col("orders_together") >= SHARED_ORDERS) & (F.col("lift") > 1))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("product_a").alias("product_id"), F.col("product_b").alias("companion"), "lift"),
        F.struct(F.col("product_b").alias("product_id"), F.col("product_a").alias("companion"), "lift"))).alias("x")).select("x.*")
    closest = Window.partitionBy("product_id").orderBy(F.desc("lift"), "companion")
    return both.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= COMPANIONS).select(
        "product_id", "companion")


def related_pairs(clicks: DataFrame, latest_txns: DataFrame, bought: DataFrame) -> DataFrame:
    """(user_id, product_id, relation): the closest relation of users to products not yet bought."""
    seen = clicks.where("user_id IS NOT NULL AND product_id IS NOT NULL").select(
        "user_id", "product_id", F.when(F.col("event_type") == "add_to_cart", CARTED).otherwise(VIEWED).alias("relation"))
    near = bought.join(_large(companions(latest_txns)), "product_id").select(
        "user_id", F.col("companion").alias("product_id"), F.lit(COMPANION).alias("relation"))
    return seen.unionByName(near).groupBy("user_id", "product_id").agg(F.min("relation").alias("relation")).join(
        _large(bought), ["user_id", "product_id"], "left_anti")


def relation_weights(related: DataFrame, later: DataFrame) -> dict[int, float]:
    """How many times more often related products are bought than their popularity explains.

    ``later`` has the pairs bought afterwards.  Had a user chosen by popularity alone, a product
    would have had its share of all later purchases in each of the user's.  Nothing counts for
    less than one.
    """
    total = later.count()
    users = later.groupBy("user_id").agg(F.count(F.lit(1)).alias("by_user"))
    products = later.groupBy("product_id").agg(F.count(F.lit(1)).alias("of_product"))
    found = (related.join(_large(users), "user_id").join(_large(products), "product_id")
             .join(_large(later.withColumn("hit", F.lit(1))), ["user_id", "product_id"], "left")
             .groupBy("relation").agg(F.count("hit").alias("hits"),
                                      F.sum(F.col("by_user") * F.col("of_product") / F.lit(float(total or 1))).alias("expected")))
    return {r["relation"]: max(1.0, (r["hits"] + PRIOR) / (r["expected"] + PRIOR)) for r in found.collect()}


def best_products(users: DataFrame, bought: DataFrame, related: DataFrame, catalog: DataFrame,
                  weights: dict[int, float], k: int) -> DataFrame:
    """The ``k`` best catalog products that each user hasn't bought.

    No weight is below one.  So whoever has bought n products finds the best unrelated ones among
    the k + n most popular, and only those and the related ones need to be compared.
    """
    popularity = catalog.select("product_id").where("product_id IS NOT NULL").distinct().join(
        _large(bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))), "product_id", "left").select(
        "product_id", F.coalesce("buyers", F.lit(0)).alias("buyers"))
    reach = users.join(_large(bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))), "user_id", "left").select(
        "user_id", (F.coalesce("n", F.lit(0)) + k).cast("int").alias("reach"))
    most = reach.agg(F.max("reach")).first()[0] or k
    order = [F.desc("buyers"), F.col("product_id")]
    # No more rows than the longest list of a user.
    popular = popularity.orderBy(*order).limit(most).select(
        "product_id", F.row_number().over(Window.orderBy(*order)).alias("place"))
    general = reach.select("user_id", F.explode(F.sequence(F.lit(1), "reach")).alias("place")).join(popular, "place").select(
        "user_id", "product_id", F.lit(None).cast("int").alias("relation"))
    weight = F.coalesce(F.element_at(F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)), F.col("relation")),
                        F.lit(1.0)) if weights else F.lit(1.0)
    ranked = Window.partitionBy("user_id").orderBy(F.desc("score"), F.desc("buyers"), "product_id")
    return (general.unionByName(related.join(_large(users), "user_id", "left_semi"))
            .groupBy("user_id", "product_id").agg(F.min("relation").alias("relation"))
            .join(_large(bought), ["user_id", "product_id"], "left_anti").join(_large(popularity), "product_id")
            .withColumn("score", (F.col("buyers") + 1) * weight)
            .withColumn("rank", F.row_number().over(ranked).cast("bigint")).where(F.col("rank") <= k)
            .select("user_id", "rank", "product_id"))


def product_recommendations(events: DataFrame, stg_clicks: DataFrame, stg_txns: DataFrame, catalog: DataFrame,
                            cutoff: dt.datetime, k: int = 10) -> DataFrame:
    """``k`` products, best first, for every user with an event before ``cutoff``.

    Only what is timestamped before the cutoff has any influence.
    """
    shared_dir(events.sparkSession)

    def known(until: dt.datetime) -> tuple[DataFrame, DataFrame]:
        latest = latest_transaction_per_id(stg_txns.where(F.col("timestamp") < _instant(until)))
        bought = bought_pairs(latest).checkpoint()
        return bought, related_pairs(stg_clicks.where(F.col("event_timestamp") < _instant(until)), latest, bought).checkpoint()

    bought, related = known(cutoff)
    earlier, related_earlier = known(cutoff - dt.timedelta(days=PERIOD))
    weights = relation_weights(related_earlier, bought.join(_large(earlier), ["user_id", "product_id"], "left_anti").checkpoint())
    users = events.where(F.col("user_id").isNotNull() & (F.col("event_timestamp") < _instant(cutoff))).select(
        "user_id").distinct().checkpoint()
    return best_products(users, bought, related, catalog, weights, k)
