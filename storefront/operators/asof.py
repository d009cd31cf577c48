"""Joining each row with what held at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.session import shared_dir


def join_latest(rows: DataFrame, facts: DataFrame, key: str, time: str, fact_time: str, value: str,
                partitions: int | None = None) -> DataFrame:
    """Add to each row the ``value`` of the fact with the same ``key`` and the latest
    ``fact_time`` at or before the row's ``time``, however long before.

    Several facts of one key and time count as their smallest value.  Facts without a key, a
    time or a value are skipped; a row without a key or a time, or without an earlier fact, gets
    NULL.  Other columns of ``facts`` are dropped.

    Rows and facts are ranged together by key and time, so that a key which holds a third of
    all rows is spread over many tasks.  Within a range a window finds the latest fact.  Only
    one key of a range can have begun before it, so what earlier ranges pass on is one row per
    range at most and can be broadcast.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = facts.where(F.col(key).isNotNull() & F.col(fact_time).isNotNull() & F.col(value).isNotNull()) \
        .groupBy(F.col(key).alias("_key"), F.col(fact_time).alias("_time")).agg(F.min(value).alias("_value"))
    asked = rows.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.struct(*rows.columns).alias("_row"))
    both = known.unionByName(asked, allowMissingColumns=True)
    # Facts sort before the rows of the same time.
    order = [F.col("_time"), F.col("_row").isNotNull()]
    shared_dir(spark)
    ranged = both.repartitionByRange(n, F.col("_key"), *order).withColumn("_range", F.spark_partition_id()).checkpoint()

    latest = F.last("_value", ignorenulls=True)
    chunks = ranged.where(F.col("_key").isNotNull()).groupBy("_key", "_range").agg(
        F.max(F.when(F.col("_value").isNotNull(), F.struct("_time", "_value")))["_value"].alias("_value"))
    before = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    passed_on = chunks.select("_key", "_range", latest.over(before).alias("_earlier")).where("_earlier IS NOT NULL")

    within = Window.partitionBy("_range", "_key").orderBy(*order)
    found = ranged.withColumn("_found", latest.over(within)).where("_row IS NOT NULL")
    return found.join(F.broadcast(passed_on), ["_key", "_range"], "left").select(
        "_row.*", F.when(F.col("_key").isNotNull() & F.col("_time").isNotNull(),
                         F.coalesce("_found", "_earlier")).alias(value))
