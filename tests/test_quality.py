"""Data tests find planted faults and pass clean data."""

from pyspark.sql import functions as F

from storefront.operators import quality as Q
from storefront.plans import warehouse as W


def test_checks_find_planted_faults(spark, sf0001):
    fact = W.event_fact(spark, sf0001)
    # Damage a fixed subset: revenue on page views, negated transaction amounts.
    damaged = fact.withColumn(
        "revenue",
        F.when((F.col("is_page_view") == 1) & (F.crc32("event_id") % 5 == 0), F.lit(3.0))
        .when((F.col("source_system") == "transactions") & (F.crc32("event_id") % 7 == 0),
              -F.abs(F.col("revenue")) - 1)
        .otherwise(F.col("revenue")))
    planted_views = damaged.where((F.col("is_page_view") == 1) & (F.col("revenue") == 3.0)).count()
    logic = {(r.source_system, r.event_type): r.invalid_records
             for r in Q.check_revenue_logic(damaged).collect()}
    assert logic.get(("clickstream", "page_view")) == planted_views > 0
    negative = Q.check_revenue_non_negative(damaged)
    assert negative.count() >= damaged.where(
        (F.col("source_system") == "transactions") & (F.crc32("event_id") % 7 == 0)).count() > 0
    assert Q.check_revenue_logic(fact).count() == 0


def test_not_null_names_columns(spark):
    df = spark.createDataFrame([(1, None, "x"), (None, None, None), (3, 4, "z")], "a int, b int, c string")
    got = sorted(((r.a, r.null_columns) for r in Q.check_not_null(df, ["a", "b", "c"]).collect()),
                 key=repr)
    assert got == sorted([(1, "b"), (None, "a,b,c")], key=repr)


def test_unique_ignores_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "k string")
    assert [(r.k, r.occurrences) for r in Q.check_unique(df, "k").collect()] == [("a", 2)]


def test_relationships(spark):
    child = spark.createDataFrame([("p1",), ("p2",), ("p2",), (None,), ("P1",)], "product_id string")
    parent = spark.createDataFrame([("p1",), (None,)], "product_id string")
    got = sorted(map(tuple, Q.check_relationships(child, "product_id", parent, "product_id").collect()))
    assert got == [("P1", 1), ("p2", 2)]


def test_quality_report_has_34_rows(spark, sf0001):
    from storefront.plans import history_jobs as HJ
    rows = HJ.full_quality_report(spark, sf0001).collect()
    assert len(rows) == 34
    assert len({(r.table_name, r.check_name, r.column_name) for r in rows}) == 34
    assert all(r.passed == (r.failures == 0) for r in rows)


def test_check_types_counts_values_that_do_not_convert(spark):
    df = spark.createDataFrame([("1", "2.5", "2024-01-01T00:00:00Z"), ("x", "1e3", "soon"),
                                (None, None, None), ("7", "abc", "2024-02-30")],
                               "a string, b string, c string")
    got = {r.column_name: (r.declared_type, r.present_values, r.failures)
           for r in Q.check_types(df, {"a": "bigint", "b": "double", "c": "timestamp"}).collect()}
    assert got == {"a": ("bigint", 3, 1), "b": ("double", 3, 1), "c": ("timestamp", 3, 2)}


def test_quality_report_subset(spark, sf0001):
    from storefront.plans import history_jobs as HJ
    rows = HJ.full_quality_report(spark, sf0001, tables=["fct_events", "support_tickets"]).collect()
    assert {r.table_name for r in rows} == {"fct_events", "support_tickets"}
    assert len(rows) == 12
