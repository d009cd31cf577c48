"""How many units of each product will sell in the coming weeks, learnt from the weeks before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.operators.analytics import latest_transaction_per_id, transaction_items
from storefront.operators.orders import completed
from storefront.session import shared_dir

# Days before a cutoff over which sales are averaged.  The first tells how much is sold of all
# products together; a product's share of that comes from the others.
SPANS = (14, 28, 56, 112)

# Earlier cutoffs to learn from, two weeks apart.
PERIODS = 8


def daily_units(stg_txns: DataFrame) -> DataFrame:
    """(product_id, day, units): units of completed orders, by the newest delivery of each."""
    orders = completed(latest_transaction_per_id(stg_txns)).withColumn("day", F.to_date("timestamp"))
    return transaction_items(orders, keep=("day",), one_row_per_delivery=True).groupBy("product_id", "day").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))


def recent_sales(units: DataFrame, products: DataFrame, cutoffs: list[dt.date], days: int) -> DataFrame:
    """One row per product and cutoff: mean units a day over each of ``SPANS`` before it as
    ``features``, and over the ``days`` from it on as ``label``.  Unsold products have zeros."""
    dated = units.withColumn("cutoff", F.explode(F.array(*(F.lit(str(c)).cast("date") for c in cutoffs))))
    age = F.datediff("cutoff", "day")
    sums = dated.groupBy("product_id", "cutoff").agg(
        F.array(*(F.sum(F.when((age > 0) & (age <= span), F.col("units") / span).otherwise(0.0)) for span in SPANS)).alias("sold"),
        F.sum(F.when((age <= 0) & (age > -days), F.col("units") / days).otherwise(0.0)).alias("next"))
    grid = products.select("product_id", F.explode(F.array(*(F.lit(str(c)).cast("date") for c in cutoffs))).alias("cutoff"))
    return grid.join(sums, ["product_id", "cutoff"], "left").select(
        "product_id", "cutoff", F.coalesce("sold", F.array(*(F.lit(0.0) for _ in SPANS))).alias("features"),
        F.coalesce("next", F.lit(0.0)).alias("label"))


def at_recent_level(sales: DataFrame) -> DataFrame:
    """Turn each product's means into what they would be if as much had been sold of all products
    together as in the shortest span."""
    totals = sales.groupBy("cutoff").agg(F.array(*(F.sum(F.col("features")[i]) for i in range(len(SPANS)))).alias("all"))
    # One row per cutoff.
    scaled = F.array(*(F.coalesce(F.try_divide(F.col("features")[i] * F.col("all")[0], F.col("all")[i]), F.lit(0.0))
                       for i in range(1, len(SPANS))))
    return sales.join(F.broadcast(totals), "cutoff").withColumn("features", scaled).drop("all")


def weekday_factors(units: DataFrame) -> Column:
    """How sales of a day in ``forecast_date`` compare with an average day, by its weekday."""
    daily = units.groupBy("day").agg(F.sum("units").alias("units"))
    means = {r["weekday"]: r["mean"] for r in daily.groupBy(F.dayofweek("day").alias("weekday"))
             .agg(F.avg("units").alias("mean")).collect()}
    average = sum(means.values()) / max(len(means), 1)
    factors = F.array(*(F.lit(means.get(i, average) / average if average > 0 else 1.0) for i in range(1, 8)))
    return F.get(factors, F.dayofweek("forecast_date") - 1)


def demand_forecast(stg_txns: DataFrame, catalog: DataFrame, cutoff: dt.date, days: int = 28) -> DataFrame:
    """``forecast_units`` for every product of the catalog and each of the ``days`` from ``cutoff``
    on, and the units that were sold.

    A regression weighs shorter and longer spans of past sales against each other, as earlier
    periods teach; the current level of all sales and the weekday scale the result.  Forecasts
    see only transactions timestamped before the cutoff: a later status of an older order has no
    influence.
    """
    shared_dir(stg_txns.sparkSession)
    start = F.lit(str(cutoff)).cast("date")
    products = catalog.select("product_id").distinct()
    known = daily_units(stg_txns.where(F.col("timestamp") < start.cast("timestamp"))).checkpoint()
    earlier = [cutoff - dt.timedelta(days=days + 14 * i) for i in range(PERIODS)]
    rows = at_recent_level(recent_sales(known, products, [cutoff, *earlier], days)).withColumn(
        "features", array_to_vector("features")).checkpoint()
    past, now = rows.where(F.col("cutoff") < start), rows.where(F.col("cutoff") == start)
    if past.where("label > 0").isEmpty():
        level = now.select("product_id", F.lit(0.0).alias("prediction"))
    else:
        level = LinearRegression(regParam=1e-6, fitIntercept=False).fit(past.select("features", "label")).transform(now)
    dates = F.explode(F.sequence(start, F.date_add(start, days - 1)))
    sold = daily_units(stg_txns).withColumnRenamed("day", "forecast_date")
    return (level.select("product_id", F.greatest("prediction", F.lit(0.0)).alias("level"), dates.alias("forecast_date"))
            .join(sold, ["product_id", "forecast_date"], "left")
            .select("product_id", "forecast_date", (F.col("level") * weekday_factors(known)).alias("forecast_units"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units_sold")))
