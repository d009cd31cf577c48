"""Behaviour that must not change with the size of the data.  The rows are made up."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import  StructType

from storefront.operators import analytics
from storefront.plans import warehouse


def test_totals_above_a_trillion(spark):
    purchases = spark.createDataFrame([("A", 1, 9e11, 1)] * 4 + [("B", 1, 4e11, 1)],
                                      "customer_segment string, total_purchases long, total_revenue double, "
                                      "days_since_last_purchase int")
    rows = {r["customer_segment"]: r for r in analytics.rfm_segment_summary(purchases).collect()}
    assert rows["A"]["revenue"] == 3.6e12 and rows["B"]["revenue_share_pct"] == pytest.approx(10)


def test_pairs_do_not_depend_on_reused_shuffles(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(120_000).select((F.col("id") % 7 % 3).alias("k"), F.hash("id").alias("t"), "id")
        pairs = analytics.consecutive_pairs(rows, "k", ["t", "id"], ["id"], 8)
        assert pairs.count() == 120_000 - 3
        expected = rows.selectExpr("id", "lag(id) OVER (PARTITION BY k ORDER BY t, id) AS prev_id").where("prev_id IS NOT NULL")
        assert pairs.select("id", "prev_id").exceptAll(expected).isEmpty()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_one_segment_is_written_by_several_tasks(spark):
    df = spark.range(50_000).select(F.lit("Browser").alias("user_segment"), F.format_string("usr_%06d", "id").alias("user_id"))
    folder = tempfile.mkdtemp(prefix="mart-")
    adaptive = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(adaptive, "false")
    try:
        assert warehouse.publish(df, "dim_user_segments", folder).count() == 50_000
    finally:
        spark.conf.set(adaptive, "true")
    assert len([f for f in os.listdir(f"{folder}/dim_user_segments") if f.endswith(".parquet")]) > 4


def test_an_empty_partitioned_mart_can_be_published(spark, sf0001):
    empty = warehouse.daily_summary(spark, sf0001).limit(0)
    assert warehouse.publish(empty, "fct_daily_summary", tempfile.mkdtemp(prefix="mart-")).count() == 0
