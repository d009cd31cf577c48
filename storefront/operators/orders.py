"""What completed orders tell: revenue in one currency, its referrers, baskets, stock and gaps.

Orders are the newest delivery of each transaction, if its status is exactly 'completed'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions.money import SUM_TYPE
from storefront.operators.analytics import transaction_items
from storefront.operators.asof import join_latest

# Products of a basket that one task pairs with as many others.
BLOCK = 200


def completed(latest_txns: DataFrame) -> DataFrame:
    return latest_txns.where(F.col("status") == "completed")


# ---------------------------------------------------------------- one currency

def rate_periods(fx_rates: DataFrame) -> DataFrame:
    """Daily quotes as periods: a rate holds from its date to the day before the next quote."""
    quotes = Window.partitionBy("currency").orderBy("rate_date")
    return fx_rates.select("currency", "rate_to_usd", F.col("rate_date").alias("valid_from"),
                           F.lead("rate_date").over(quotes).alias("valid_until"))


def revenue_in_usd(orders: DataFrame, fx_rates: DataFrame, by: list[str | Column]) -> DataFrame:
    """Per group and day: ``orders``, ``revenue_usd`` and ``unconverted_orders``.

    An order takes the last rate quoted on or before its UTC date.  Orders without an amount or
    a rate add no revenue.  Amounts are first added up per currency and day, so few rows are
    left to be matched with the periods of the rates, and a common currency weighs no more than
    a rare one.
    """
    groups = [F.col(c) if isinstance(c, str) else c for c in by]
    daily = orders.groupBy(F.to_date("timestamp").alias("revenue_date"), F.upper(F.trim("currency")).alias("_code"),
                           *groups).agg(
        F.count(F.lit(1)).alias("orders"), F.count("amount").alias("_priced"),
        F.sum(F.col("amount").cast(SUM_TYPE)).cast("double").alias("_amount"))
    rates = rate_periods(fx_rates)
    holds = ((F.col("_code") == rates["currency"]) & (F.col("revenue_date") >= F.col("valid_from"))
             & (F.col("valid_until").isNull() | (F.col("revenue_date") < F.col("valid_until"))))
    names = [c for c in daily.columns if not c.startswith("_") and c != "orders"]
    return daily.join(rates, holds, "left").groupBy(*names).agg(
        F.sum("orders").alias("orders"),
        F.sum(F.col("_amount") * F.col("rate_to_usd")).alias("revenue_usd"),
        F.sum(F.when(F.col("rate_to_usd").isNull(), F.col("orders")).otherwise(F.col("orders") - F.col("_priced")))
        .alias("unconverted_orders"))


def daily_revenue_usd(latest_txns: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Orders and revenue in US dollars per date and billing country."""
    return revenue_in_usd(completed(latest_txns), fx_rates, ["billing_country"])


def revenue_by_referrer(latest_txns: DataFrame, stg_clicks: DataFrame, fx_rates: DataFrame,
                        partitions: int | None = None) -> DataFrame:
    """Orders, buyers and revenue per referrer of the buyer's last referred visit before the order.

    Orders without such a visit are credited to NULL.
    """
    credited = join_latest(
        completed(latest_txns).select("user_id", "timestamp", "currency", "amount"),
        stg_clicks.select("user_id", "event_timestamp", "referrer"),
        "user_id", "timestamp", "event_timestamp", "referrer", partitions)
    totals = revenue_in_usd(credited, fx_rates, ["referrer"]).groupBy("referrer").agg(
        F.sum("orders").alias("orders"), F.sum("revenue_usd").alias("revenue_usd"))
    buyers = credited.groupBy(F.col("referrer").alias("_from")).agg(F.count_distinct("user_id").alias("buyers"))
    return totals.join(buyers, F.col("referrer").eqNullSafe(F.col("_from"))).select(
        "referrer", "orders", "buyers", "revenue_usd")


# ---------------------------------------------------------------- products

def _pairs(baskets: DataFrame) -> DataFrame:
    """Pairs of different products in sorted ``products``, each with the basket's ``orders``.

    Large baskets are cut into blocks, and pairs of blocks are spread over tasks.
    """
    def paired(left: Column, right: Column) -> Column:
        return F.explode(F.flatten(F.transform(left, lambda a: F.transform(
            F.filter(right, lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b"))))))

    small = baskets.where(F.size("products") <= BLOCK).select(
        "orders", paired(F.col("products"), F.col("products")).alias("pair"))
    blocks = F.transform(F.sequence(F.lit(0), F.ceil(F.size("products") / BLOCK).cast("int") - 1),
                         lambda i: F.slice("products", i * BLOCK + 1, BLOCK))
    large = (baskets.where(F.size("products") > BLOCK).select("orders", blocks.alias("blocks"))
             .select("orders", "blocks", F.posexplode("blocks").alias("i", "left"))
             .select("orders", "left", F.explode(F.slice("blocks", F.col("i") + 1, F.size("blocks"))).alias("right"))
             .repartition(F.xxhash64("left", "right"))
             .select("orders", paired(F.col("left"), F.col("right")).alias("pair")))
    return small.union(large).select("pair.a", "pair.b", "orders")


def products_bought_together(latest_txns: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with the lift: how many times more often they
    do than if they were bought independently.

    Equal baskets are counted before they are paired, so a basket that very many orders repeat
    is paired once.
    """
    items = transaction_items(completed(latest_txns), one_row_per_delivery=True).where("product_id IS NOT NULL")
    baskets = (items.groupBy("transaction_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
               .groupBy("products").agg(F.count(F.lit(1)).alias("orders")))
    total = baskets.agg(F.sum("orders")).first()[0] or 0
    single = baskets.select(F.explode("products").alias("product"), "orders").groupBy("product").agg(
        F.sum("orders").alias("orders"))
    together = _pairs(baskets).groupBy("a", "b").agg(F.sum("orders").alias("orders_together"))
    return (together.join(single.select(F.col("product").alias("a"), F.col("orders").alias("orders_a")), "a")
            .join(single.select(F.col("product").alias("b"), F.col("orders").alias("orders_b")), "b")
            .select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * F.lit(float(total))
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def stock_cover(products: DataFrame, latest_txns: DataFrame, as_of: dt.date | str, days: int = 28) -> DataFrame:
    """Days that each product's stock lasts at the rate of sale of the ``days`` before ``as_of``.

    Unknown stock lasts an unknown time, none or less no day; otherwise a product that isn't
    sold has no figure.
    """
    day, end = F.to_date("timestamp"), F.lit(str(as_of)).cast("date")
    recent = completed(latest_txns).where((day >= F.date_sub(end, days)) & (day < end))
    sold = transaction_items(recent, one_row_per_delivery=True).groupBy("product_id").agg(
        F.sum("quantity").alias("_sold"))
    stock, units = F.col("stock_quantity"), F.col("units_sold")
    return (products.select("product_id", "supplier_id", "stock_quantity").join(sold, "product_id", "left")
            .withColumn("units_sold", F.coalesce("_sold", F.lit(0)).cast("bigint"))
            .select("product_id", "supplier_id", "stock_quantity", "units_sold",
                    F.when(stock <= 0, 0.0).when(units > 0, stock.cast("double") * days / units).alias("days_left")))


# ---------------------------------------------------------------- buyers

def purchases(events: DataFrame) -> DataFrame:
    """(user_id, day, purchases): what each user buys on a day.

    Rows of the event fact with the same user, source and event id are one purchase, on the
    earliest date; one without an event id is a purchase of its own.
    """
    buys = events.where((F.col("is_purchase") == 1) & (F.col("revenue") > 0) & F.col("user_id").isNotNull()
                        & F.col("event_date").isNotNull())
    once = buys.where("event_id IS NOT NULL").groupBy("user_id", "source_system", "event_id").agg(
        F.min("event_date").alias("day")).select("user_id", "day")
    return once.union(buys.where("event_id IS NULL").select("user_id", "event_date")).groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("purchases"))


def purchase_gap_distribution(events: DataFrame, user_purchases: DataFrame) -> DataFrame:
    """Median and 90th percentile of the days between consecutive purchases, per segment.

    Equal gaps are counted first, within a user and then within a segment, so the exact
    percentiles come from a few thousand counted values however many purchases there are.
    """
    # A user has at most one row per calendar day here.
    days = Window.partitionBy("user_id").orderBy("day")
    bought = purchases(events).withColumn("gap", F.datediff("day", F.lag("day").over(days)))
    gaps = bought.select("user_id", F.explode(F.array(
        F.struct("gap", F.lit(1).cast("bigint").alias("n")),
        F.struct(F.lit(0).alias("gap"), (F.col("purchases") - 1).alias("n")))).alias("x")) \
        .select("user_id", "x.gap", "x.n").where("gap IS NOT NULL AND n > 0")
    segments = user_purchases.select("user_id", "customer_segment")
    counted = gaps.join(segments, "user_id").groupBy("customer_segment", "gap").agg(F.sum("n").alias("n"))
    spread = counted.groupBy("customer_segment").agg(
        F.sum("n").alias("gaps"), F.percentile("gap", F.array(F.lit(0.5), F.lit(0.9)), F.col("n")).alias("q"))
    return (segments.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("buyers"))
            .join(spread, "customer_segment", "left")
            .select("customer_segment", "buyers", F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"),
                    F.col("q")[0].alias("median_gap_days"), F.col("q")[1].alias("p90_gap_days")))
