"""How likely each user is to buy soon, learnt from what users did after earlier days."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.operators.orders import purchases
from storefront.session import shared_dir

# Days after a cutoff within which a purchase counts.
HORIZON = 30

# Earlier cutoffs to learn from, one horizon apart.
PERIODS = 4


def daily_activity(events: DataFrame) -> DataFrame:
    """(user_id, day, events, views, carts, purchases): what each user does on a day."""
    seen = events.where("user_id IS NOT NULL AND event_date IS NOT NULL").groupBy("user_id", F.col("event_date").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("is_page_view").alias("views"), F.sum("is_cart_add").alias("carts"))
    both = seen.unionByName(purchases(events), allowMissingColumns=True)
    return both.groupBy("user_id", "day").agg(*(
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("events", "views", "carts", "purchases")))


def features(activity: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """One row per cutoff and user seen before it: ``features``, all from the days before the
    cutoff, and ``bought``, whether the user buys within the horizon from the cutoff on.

    All cutoffs are served by one pass, which adds up each user's days.
    """
    days = F.array(*(F.lit(str(c)).cast("date") for c in cutoffs))
    dated = activity.withColumn("cutoff", F.explode(F.filter(
        days, lambda c: F.col("day") < F.date_add(c, HORIZON))))
    age = F.datediff("cutoff", "day")

    def total(column: str, within: int | None = None) -> Column:
        recent = age > 0 if within is None else (age > 0) & (age <= within)
        return F.sum(F.when(recent, F.col(column)).otherwise(0))

    bought = (age > 0) & (F.col("purchases") > 0)
    figures = [total("purchases"), total("purchases", 90), total("purchases", 30), total("events"), total("events", 30),
               total("views", 30), total("carts"), total("carts", 30), F.count(F.when((age > 0) & (age <= 30), 1)),
               F.max(F.when(age > 0, age)), F.min(F.when(age > 0, age)), F.coalesce(F.min(F.when(bought, age)), F.lit(1000))]
    return dated.groupBy("user_id", "cutoff").agg(
        F.max((age <= 0) & (F.col("purchases") > 0)).alias("bought"), total("events").alias("_seen"),
        F.array(*(F.log1p(f.cast("double")) for f in figures)).alias("features")) \
        .where("_seen > 0").drop("_seen")


def purchase_propensity(events: DataFrame, cutoff: dt.date) -> DataFrame:
    """``probability`` that a user seen before ``cutoff`` buys within 30 days from it, and whether
    the user did.

    A logistic regression learns from the same features and outcomes at earlier cutoffs, whose
    horizons all end before ``cutoff``: nothing later has any influence.  If nobody or everybody
    bought then, all users get the share of buyers.
    """
    shared_dir(events.sparkSession)
    earlier = [cutoff - dt.timedelta(days=HORIZON * i) for i in range(1, PERIODS + 1)]
    rows = features(daily_activity(events), [cutoff, *earlier]).checkpoint()
    past, now = (rows.where((F.col("cutoff") < F.lit(str(cutoff)).cast("date")) == before) for before in (True, False))
    count, buyers = past.agg(F.count(F.lit(1)), F.count(F.when(F.col("bought"), 1))).first()
    if buyers in (0, count):
        return now.select("user_id", F.lit(buyers / count if count else 0.0).alias("probability"), "bought")
    model = LogisticRegression(labelCol="label", maxIter=50, regParam=1e-4).fit(past.select(
        array_to_vector("features").alias("features"), F.col("bought").cast("double").alias("label")))
    return model.transform(now.withColumn("features", array_to_vector("features"))).select(
        "user_id", vector_to_array("probability")[1].alias("probability"), "bought")
