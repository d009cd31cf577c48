"""Keep the event fact and the daily summary current as raw rows stream in.

The quarantine lists are read once when a query starts (a stream-static anti
join).  There is no watermark anywhere: a row arriving weeks late is still added,
and the summary rows of its date are recomputed.  Stores are append-only: nothing
a previous batch wrote is deleted or rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType,
)

from storefront.operators import conform, marts, staging
from storefront.schemas import CLICKSTREAM_PAYLOAD, FCT_EVENTS_COLUMNS, TRANSACTION_PAYLOAD, raw_schema
from storefront.sources.streams import read_attempts, read_parquet_stream, write_batch

SUMMARY_COLUMNS = [
    "event_date", "country", "total_events", "daily_active_users", "daily_sessions", "page_views",
    "cart_adds", "purchases", "daily_revenue", "daily_buyers", "view_to_cart_rate",
    "cart_to_purchase_rate", "avg_order_value",
]


def streaming_fact(spark: SparkSession, clicks_path: str, txns_path: str, bad_events: DataFrame,
                   bad_sessions: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event fact as a streaming DataFrame over the two landed raw tables."""
    clicks = read_parquet_stream(spark, clicks_path, raw_schema(CLICKSTREAM_PAYLOAD),
                                 max_files_per_trigger)
    txns = read_parquet_stream(spark, txns_path, raw_schema(TRANSACTION_PAYLOAD),
                               max_files_per_trigger)
    return conform.fct_events(staging.stg_clickstream(clicks, bad_events, bad_sessions),
                              staging.stg_transactions(txns))


def run_fact_stream(fact_stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append the fact to a Parquet table partitioned by event_date.

    The file sink records each committed batch in its own log, so a restarted
    query neither repeats nor loses a row, and readers see only committed files.
    """
    q = fact_stream.writeStream.format("parquet").partitionBy("event_date") \
        .option("path", sink).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).queryName("event-fact").start()
    q.awaitTermination()


def read_fact(spark: SparkSession, sink: str) -> DataFrame:
    """The committed fact rows (read through the file sink's commit log)."""
    return spark.read.schema(FACT_SCHEMA).parquet(sink).select(*FCT_EVENTS_COLUMNS)


FACT_SCHEMA = StructType([
    StructField("source_system", StringType()), StructField("event_id", StringType()),
    StructField("user_id", StringType()), StructField("session_id", StringType()),
    StructField("event_type", StringType()), StructField("event_timestamp", TimestampType()),
    StructField("event_date", DateType()), StructField("device_type", StringType()),
    StructField("country", StringType()), StructField("product_id", StringType()),
    StructField("category", StringType()), StructField("price", DoubleType()),
    StructField("quantity", LongType()), StructField("revenue", DoubleType()),
    *[StructField(c, LongType()) for c in ("quantity_sold", "is_purchase", "is_page_view",
                                           "is_cart_add")],
])

SUMMARY_SCHEMA = StructType([
    StructField("event_date", DateType()), StructField("country", StringType()),
    *[StructField(c, LongType()) for c in ("total_events", "daily_active_users", "daily_sessions",
                                           "page_views", "cart_adds", "purchases")],
    StructField("daily_revenue", DoubleType()), StructField("daily_buyers", LongType()),
    *[StructField(c, DoubleType()) for c in ("view_to_cart_rate", "cart_to_purchase_rate",
                                             "avg_order_value")],
    StructField("batch_id", LongType()),
])


def _summary_writer(fact_store: str, summary: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Recompute every date this batch touched from all committed fact rows of
        # those dates.  The fact store is a file-sink output, so the batch read
        # goes through its commit log (no directory listing), and listing the dates, of
        # which there is one for each calendar day, prunes the date folders.
        touched = batch.select("event_date").where(F.col("event_date").isNotNull()).distinct().collect()
        rows = read_fact(spark, fact_store).where(F.col("event_date").isin([r["event_date"] for r in touched]))
        fresh = marts.fct_daily_summary(rows).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        # Append the recomputed dates tagged with the batch id; nothing is
        # rewritten, and readers take each date from the newest batch that has it.
        write_batch(fresh, summary, batch_id, partition_by=("event_date",))

    return write


def run_summary_stream(fact_stream: DataFrame, fact_store: str, summary: str,
                       checkpoint: str) -> None:
    """Maintain the daily summary as two chained queries.

    The first appends the fact to ``fact_store`` through the exactly-once file
    sink; the second streams that store's newly committed files and recomputes the
    dates they touch.  Run continuously, both progress side by side; here each runs
    over everything available and stops.
    """
    run_fact_stream(fact_stream, fact_store, f"{checkpoint}/fact")
    spark = fact_stream.sparkSession
    committed = spark.readStream.schema(FACT_SCHEMA).parquet(fact_store)
    q = committed.writeStream.foreachBatch(_summary_writer(fact_store, summary)) \
        .option("checkpointLocation", f"{checkpoint}/summary").trigger(availableNow=True) \
        .queryName("daily-summary").start()
    q.awaitTermination()


def read_summary(spark: SparkSession, summary: str) -> DataFrame:
    """The current daily summary: for every date, the rows of the newest batch that
    recomputed it."""
    log = read_attempts(spark, summary, SUMMARY_SCHEMA)
    newest = log.groupBy("event_date").agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, ["event_date", "batch_id"], "left_semi").select(*SUMMARY_COLUMNS)
