"""Warehouse jobs over the raw layer under one base folder.

Each job composes staging, the event fact and marts into one lazy plan, so
Catalyst prunes and pushes filters from the final query down to the Parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.operators import conform, marts, staging
from storefront.operators.marts import DEFAULT_AS_OF
from storefront.session import run_dir
from storefront.sources.layout import write_table
from storefront.sources.tables import RawLayer

# Physical layout of each published mart: partition columns, cluster columns and
# the grain label recorded beside the table.
MART_LAYOUT = {
    "fct_events": (["event_date"], ["event_type", "user_id"], "event"),
    "fct_daily_summary": (["event_date"], ["country"], "daily"),
    "fct_user_purchases": ([], ["user_id"], "user"),
    "fct_user_browsing": ([], ["user_id"], "user"),
    "fct_user_journey": ([], ["category", "user_id"], "user_category"),
    "fct_user_journey_full_funnel": ([], ["category", "user_id"], "user_category"),
    "dim_user_segments": ([], ["user_segment", "user_id"], "user"),
    "dim_customers_scd2": ([], ["customer_id"], "customer_history"),
    "dim_users": ([], ["user_id"], None),
    "dim_date": ([], ["date_day"], None),
}


def publish(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Write a mart under ``folder`` with its layout and return the written table
    (columns in the mart's order)."""
    part, cluster, grain = MART_LAYOUT.get(name, ([], [], None))
    path = f"{folder}/{name}"
    write_table(df, path, part, cluster, {"grain": grain} if grain else None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def staged_clicks(spark: SparkSession, base: str) -> DataFrame:
    raw = RawLayer(spark, base)
    return staging.stg_clickstream(raw.clickstream, raw.bad_events, raw.bad_sessions)


def staged_transactions(spark: SparkSession, base: str) -> DataFrame:
    return staging.stg_transactions(RawLayer(spark, base).transactions)


def staged_tickets(spark: SparkSession, base: str) -> DataFrame:
    return staging.stg_customer_support(RawLayer(spark, base).tickets)


def staged_catalog(spark: SparkSession, base: str) -> DataFrame:
    return staging.stg_product_catalog(RawLayer(spark, base).catalog)


def event_fact(spark: SparkSession, base: str) -> DataFrame:
    """The event fact over the raw layer (quarantine applied)."""
    return conform.fct_events(staged_clicks(spark, base), staged_transactions(spark, base))


def daily_summary(spark: SparkSession, base: str) -> DataFrame:
    return marts.fct_daily_summary(event_fact(spark, base))


def user_purchases(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return marts.fct_user_purchases(event_fact(spark, base), as_of)


def user_browsing(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return marts.fct_user_browsing(event_fact(spark, base), as_of)


def user_journey(spark: SparkSession, base: str) -> DataFrame:
    return marts.fct_user_journey(event_fact(spark, base), views_only=True)


def user_journey_full_funnel(spark: SparkSession, base: str) -> DataFrame:
    return marts.fct_user_journey(event_fact(spark, base), views_only=False)


def users(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return marts.dim_users(event_fact(spark, base), as_of)


def dates(spark: SparkSession, base: str) -> DataFrame:
    return marts.dim_date(event_fact(spark, base))


def segments_from_fact(events: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return marts.dim_user_segments(marts.fct_user_purchases(events, as_of),
                                   marts.fct_user_browsing(events, as_of), as_of)


def user_segments(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return segments_from_fact(event_fact(spark, base), as_of)


def profiles_from_fact(events: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return marts.stg_customer_profiles(segments_from_fact(events, as_of), as_of)


def customer_profiles(spark: SparkSession, base: str,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return profiles_from_fact(event_fact(spark, base), as_of)


def _published(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return publish(df, name, run_dir(spark, "marts"))


def publish_event_fact(spark: SparkSession, base: str) -> DataFrame:
    """Write the event fact partitioned by event_date, clustered by type and user."""
    return _published(spark, "fct_events", event_fact(spark, base))


def publish_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Write the daily summary partitioned by event_date, clustered by country."""
    return _published(spark, "fct_daily_summary", daily_summary(spark, base))


def publish_user_purchases(spark: SparkSession, base: str) -> DataFrame:
    return _published(spark, "fct_user_purchases", user_purchases(spark, base))


def publish_user_browsing(spark: SparkSession, base: str) -> DataFrame:
    return _published(spark, "fct_user_browsing", user_browsing(spark, base))


def publish_user_journey(spark: SparkSession, base: str) -> DataFrame:
    return _published(spark, "fct_user_journey", user_journey(spark, base))


def publish_user_journey_full_funnel(spark: SparkSession, base: str) -> DataFrame:
    return _published(spark, "fct_user_journey_full_funnel", user_journey_full_funnel(spark, base))


def publish_users(spark: SparkSession, base: str) -> DataFrame:
    """Write the user dimension (one row per user); rows come back ordered by
    lifetime value, largest first."""
    written = _published(spark, "dim_users", users(spark, base))
    return written.orderBy(F.col("lifetime_value").desc_nulls_last(), F.col("user_id"))


def publish_user_segments(spark: SparkSession, base: str) -> DataFrame:
    return _published(spark, "dim_user_segments", user_segments(spark, base))
