"""Linked accounts and demand forecasts.  Small rows are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from storefront.operators import accounts, forecast
from storefront.plans import reports as R
from storefront.plans import warehouse as W
from tests.compare import diff, rows_of_spark

CUTOFF = dt.date(2024, 12, 1)


def _groups(rows):
    """Groups by joining sets, in plain Python."""
    group = {u: {u} for u, _, _ in rows}
    first = {}
    for user, address, _ in rows:
        address = " ".join((address or "").lower().split())
        if address:
            other = group[first.setdefault(address, user)]
            if other is not group[user]:
                other |= group[user]
                for member in group[user]:
                    group[member] = other
    flagged = {u for u, _, status in rows if status == "flagged"}
    return [(u, min(g), len(g), len(g & flagged)) for u, g in group.items()]


def test_groups_equal_plain_sets(spark, sf0001, data_root):
    rng = random.Random(9)
    streets = [None, "", " \n", *(f"{i} Main  St" for i in range(60))]
    rows = [(f"u{rng.randint(0, 99)}", rng.choice(streets), rng.choice(["ok", "flagged", None])) for _ in range(150)]
    # One address that many use, with other spacing and case, and a long chain.
    rows += [(f"v{i}", rng.choice(["1 Hot\tRoad", " 1 hot road"]), "ok") for i in range(300)]
    rows += [(f"w{i:03}", f"chain {j}", "ok") for i in range(60) for j in (i, i + 1)]
    schema = "user_id string, shipping_address string, status string"
    got = accounts.linked_accounts(spark.createDataFrame(rows, schema))
    assert diff(rows_of_spark(got), _groups(rows)) == []
    for base in (sf0001, f"{data_root}/odd"):
        table = spark.read.parquet(f"{base}/transaction_events.parquet").select("user_id", "shipping_address", "status")
        assert diff(rows_of_spark(R.linked_accounts(spark, base)), _groups(table.collect())) == []
    assert accounts.linked_accounts(spark.createDataFrame([], schema)).count() == 0


def test_forecast_beats_last_months_mean(spark, data_root):
    base = f"{data_root}/sf0.1"
    rows = R.demand(spark, base).collect()
    txns = W.staged_transactions(spark, base)
    known = forecast.daily_units(txns.where(F.col("timestamp") < F.lit(str(CUTOFF)).cast("timestamp")))
    mean = {r["product_id"]: r["n"] / 28 for r in known.where(F.col("day") >= F.lit(CUTOFF - dt.timedelta(days=28)))
            .groupBy("product_id").agg(F.sum("units").alias("n")).collect()}
    products = spark.read.parquet(f"{base}/product_catalog.parquet").select("product_id").distinct().count()
    assert len(rows) == 28 * products == len({(r["product_id"], r["forecast_date"]) for r in rows})
    assert all(r["forecast_units"] >= 0 for r in rows) and sum(r["units_sold"] for r in rows) > 0
    learnt = sum((r["forecast_units"] - r["units_sold"]) ** 2 for r in rows)
    assert learnt <= sum((mean.get(r["product_id"], 0) - r["units_sold"]) ** 2 for r in rows)


def test_later_transactions_change_no_forecast(spark, sf0001):
    txns = W.staged_transactions(spark, sf0001)
    catalog = spark.read.parquet(f"{sf0001}/product_catalog.parquet")
    early = txns.where(F.col("timestamp") < F.lit(str(CUTOFF)).cast("timestamp"))
    # A later status of every earlier order.
    failed = early.withColumn("timestamp", F.lit("2024-12-05").cast("timestamp")).withColumn("status", F.lit("failed"))
    found = [{(r["product_id"], r["forecast_date"]): round(r["forecast_units"], 9) for r in
              forecast.demand_forecast(t, catalog, CUTOFF).collect()} for t in (txns, early.unionByName(failed))]
    assert found[0] == found[1]
    assert {r["forecast_units"] for r in forecast.demand_forecast(txns.limit(0), catalog, CUTOFF).collect()} == {0.0}
