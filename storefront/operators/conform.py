"""The event fact: clickstream and transactions conformed to one 18-column shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.schemas import FCT_EVENTS_COLUMNS


def _flag(cond):
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def conform_clickstream(stg: DataFrame) -> DataFrame:
    """Map staged clicks to the event shape.  Only event_type 'purchase' (exact
    spelling) earns revenue = price * quantity; a NULL operand gives NULL revenue."""
    is_purchase = F.col("event_type") == "purchase"
    return stg.select(
        F.lit("clickstream").alias("source_system"),
        "event_id", "user_id", "session_id", "event_type",
        F.col("event_timestamp"),
        F.to_date("event_timestamp").alias("event_date"),
        "device_type", "country", "product_id", "category",
        F.col("price").cast("double").alias("price"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.when(is_purchase, F.col("price") * F.col("quantity"))
         .otherwise(F.lit(0.0)).cast("double").alias("revenue"),
        F.when(is_purchase, F.col("quantity")).otherwise(F.lit(0)).cast("bigint")
         .alias("quantity_sold"),
        _flag(is_purchase).alias("is_purchase"),
        _flag(F.col("event_type") == "page_view").alias("is_page_view"),
        _flag(F.col("event_type") == "add_to_cart").alias("is_cart_add"),
    )


def conform_transactions(stg: DataFrame) -> DataFrame:
    """Map staged transactions to the event shape.  Only status 'completed' (exact
    spelling) earns revenue = amount; event_type is 'transaction_' + status."""
    completed = F.col("status") == "completed"
    null_str = F.lit(None).cast("string")
    return stg.select(
        F.lit("transactions").alias("source_system"),
        F.col("transaction_id").alias("event_id"),
        "user_id",
        null_str.alias("session_id"),
        F.concat(F.lit("transaction_"), F.col("status")).alias("event_type"),
        F.col("timestamp").alias("event_timestamp"),
        F.to_date("timestamp").alias("event_date"),
        null_str.alias("device_type"),
        F.col("billing_country").alias("country"),
        null_str.alias("product_id"),
        null_str.alias("category"),
        F.lit(None).cast("double").alias("price"),
        F.lit(None).cast("bigint").alias("quantity"),
        F.when(completed, F.col("amount")).otherwise(F.lit(0.0)).cast("double").alias("revenue"),
        F.lit(0).cast("bigint").alias("quantity_sold"),
        _flag(completed).alias("is_purchase"),
        F.lit(0).cast("bigint").alias("is_page_view"),
        F.lit(0).cast("bigint").alias("is_cart_add"),
    )


def fct_events(stg_clicks: DataFrame, stg_txns: DataFrame) -> DataFrame:
    """Bag union of conformed clicks and transactions; every delivery kept.

    The union is a narrow operation: no shuffle, and filters placed on the fact
    are pushed into both branches' Parquet scans.
    """
    return (conform_clickstream(stg_clicks).select(*FCT_EVENTS_COLUMNS)
            .unionByName(conform_transactions(stg_txns).select(*FCT_EVENTS_COLUMNS)))
