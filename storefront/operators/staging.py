"""Staging: rename, cast, flatten and filter the raw tables.

Staging views are not stored; they are lazy DataFrames that Catalyst inlines into
every mart that reads them, so their projections prune the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.schemas import CLICK_PROPERTIES



def lineage_out() -> list:
    """Lineage columns as staged: the attribute text is renamed pubsub_attributes."""
    return [F.col("subscription_name"), F.col("message_id"), F.col("publish_time"),
            F.col("attributes").alias("pubsub_attributes")]


def apply_quarantine(df: DataFrame, bad_events: DataFrame | None = None,
                     bad_sessions: DataFrame | None = None) -> DataFrame:
    """Drop rows whose event_id or session_id is on a block list.

    Matching is exact.  A NULL key never matches, so rows with NULL ids stay, and
    NULL or repeated list entries change nothing (an anti join never multiplies
    rows).  Spark broadcasts a list that its size estimate shows to be small and
    runs a shuffle join otherwise.
    """
    columns = df.columns
    if bad_events is not None:
        keys = bad_events.select("event_id").where(F.col("event_id").isNotNull())
        df = df.join(keys, on="event_id", how="left_anti")
    if bad_sessions is not None:
        keys = bad_sessions.select("session_id").where(F.col("session_id").isNotNull())
        df = df.join(keys, on="session_id", how="left_anti")
    return df.select(*columns)


def stg_clickstream(raw: DataFrame, bad_events: DataFrame | None = None,
                    bad_sessions: DataFrame | None = None) -> DataFrame:
    """Staged clickstream: lineage renamed, URL lower-cased, properties lifted to columns,
    quarantined events and sessions removed; repeats kept."""
    kept = apply_quarantine(raw, bad_events, bad_sessions)
    return kept.select(
        *lineage_out(),
        "event_id", "user_id", "session_id", "event_type",
        F.col("timestamp").alias("event_timestamp"),
        F.lower(F.col("page_url")).alias("page_url"),
        "user_agent", "ip_address", "referrer", "device_type", "country",
        *[F.col(f"properties.{f.name}").alias(f.name) for f in CLICK_PROPERTIES.fields],
    )


def stg_transactions(raw: DataFrame) -> DataFrame:
    """Staged transactions: lineage renamed, types fixed, every delivery kept."""
    return raw.select(
        *lineage_out(),
        "transaction_id", "user_id",
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.col("amount").cast("double").alias("amount"),
        "currency", "payment_method", "status", "items", "shipping_address", "billing_country",
    )


def stg_customer_support(raw: DataFrame) -> DataFrame:
    """Staged tickets: identity, timing, classification and text; sentiment, agent and
    resolution fields dropped."""
    return raw.select(
        *lineage_out(),
        "ticket_id", "user_id",
        F.col("created_at").cast("timestamp").alias("created_at"),
        "category", "priority", "status", "subject", "description",
    )


def stg_product_catalog(raw: DataFrame) -> DataFrame:
    """Staged catalog: eight columns, name renamed, numeric types fixed."""
    return raw.select(
        "product_id",
        F.col("name").alias("product_name"),
        "category", "subcategory",
        F.col("price").cast("double").alias("price"),
        F.col("cost").cast("double").alias("cost"),
        F.col("stock_quantity").cast("bigint").alias("stock_quantity"),
        "supplier_id",
    )
