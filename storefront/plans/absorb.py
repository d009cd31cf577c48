"""Bring the marts up to date with newly landed messages, without rebuilding all history.

New rows of the event fact are added to it as a part of their own.  Of the other marts only the
dates and users are computed again that new rows belong to; all other rows are taken over.  All
marts change in one step, together with the note of what has been absorbed, so a stop and a
restart count nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.operators import conform, staging
from storefront.operators import marts as M
from storefront.operators.marts import DEFAULT_AS_OF
from storefront.plans import pipeline
from storefront.plans import warehouse as W
from storefront.plans.ingest_jobs import run_ingest
from storefront.schemas import FCT_EVENTS_COLUMNS
from storefront.session import run_dir
from storefront.sources.tables import RawLayer
from storefront.sources.topic_store import TopicStore
from storefront.sources.warehouse_store import WarehouseStore
from storefront.streaming import ingest as I

CHANGES = ("event_date date, country string, events_before bigint, events_after bigint, active_users_before bigint, "
           "active_users_after bigint, revenue_before double, revenue_after double")

# What the tables of users are built from.
USER_ACTIVITY = ["user_id", "session_id", "event_type", "event_date", "country", "category", "revenue", "is_purchase",
                 "is_page_view", "is_cart_add"]


def _fact(warehouse: WarehouseStore) -> DataFrame:
    fact = warehouse.table("fct_events")
    return fact.withColumn("event_date", F.col("event_date").cast("date")).select(*FCT_EVENTS_COLUMNS)


def absorb(spark: SparkSession, warehouse: WarehouseStore, clicks: TopicStore, txns: TopicStore,
           bad_events: DataFrame, bad_sessions: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Take in what has landed since the last time, and return the daily figures that changed,
    before and after."""
    noted = warehouse.notes()
    new_clicks, clicks_mark = clicks.raw_since(noted.get("clickstream", [-1, -1]))
    new_txns, txns_mark = txns.raw_since(noted.get("transactions", [-1, -1]))
    staged, paths, before = warehouse.new_folder(), warehouse.paths(), warehouse.table("fct_daily_summary")
    old = {name: warehouse.table(name) for name in
           ("fct_user_purchases", "fct_user_browsing", "fct_user_journey", "dim_users", "dim_date")}

    new = W.publish(conform.fct_events(staging.stg_clickstream(new_clicks, bad_events, bad_sessions),
                                       staging.stg_transactions(new_txns)), "fct_events", f"{staged}/marts")
    if new.isEmpty():
        return spark.createDataFrame([], CHANGES)
    fact = _fact(warehouse).unionByName(new)

    def save(name: str, df: DataFrame) -> DataFrame:
        paths[name] = f"{staged}/marts/{name}"
        return W.publish(df, name, f"{staged}/marts")

    # One value for each calendar day, so that only those date folders are read.
    dates = [r["event_date"] for r in new.select("event_date").where("event_date IS NOT NULL").distinct().collect()]
    after = save("fct_daily_summary", M.fct_daily_summary(fact.where(F.col("event_date").isin(dates))).unionByName(
        before.where(~F.col("event_date").isin(dates))))

    def written(name: str, df: DataFrame) -> DataFrame:
        """Rows that several marts need, so that they are picked only once.  Each user's rows are
        put together, in few files, however few of the fact's rows they are."""
        df.hint("rebalance", F.col("user_id")).write.parquet(f"{staged}/work/{name}")
        return spark.read.parquet(f"{staged}/work/{name}")

    users = written("users", new.select("user_id").where("user_id IS NOT NULL").distinct())
    theirs = written("user_activity", fact.select(USER_ACTIVITY).join(users, "user_id", "left_semi"))

    def updated(name: str, computed: DataFrame) -> DataFrame:
        return save(name, computed.unionByName(old[name].join(users, "user_id", "left_anti")))

    purchases = updated("fct_user_purchases", M.fct_user_purchases(theirs, as_of))
    browsing = updated("fct_user_browsing", M.fct_user_browsing(theirs, as_of))
    updated("fct_user_journey", M.fct_user_journey(theirs))
    updated("dim_users", M.dim_users(theirs, as_of))
    save("dim_user_segments", M.dim_user_segments(purchases, browsing, as_of))
    save("dim_date", old["dim_date"].unionByName(M.dim_date(new).join(old["dim_date"], "date_day", "left_anti")))
    paths["fct_events"] = [*paths["fct_events"], f"{staged}/marts/fct_events"]
    run = warehouse.publish(staged, as_of, paths, noted | {"clickstream": clicks_mark, "transactions": txns_mark})

    def figures(df: DataFrame, when: str) -> DataFrame:
        return df.select(F.col("event_date").alias(f"d_{when}"), F.col("country").alias(f"c_{when}"),
                         F.col("total_events").alias(f"events_{when}"), F.col("daily_active_users").alias(f"active_users_{when}"),
                         F.col("daily_revenue").alias(f"revenue_{when}"))

    def same(when: str):
        return (F.col("event_date") == F.col(f"d_{when}")) & F.col("country").eqNullSafe(F.col(f"c_{when}"))

    touched = spark.read.schema(new.schema).parquet(f"{warehouse.root}/{run}/marts/fct_events").select(
        "event_date", "country").where("event_date IS NOT NULL").distinct()
    after = warehouse.table("fct_daily_summary", run)
    zero = F.lit(0).cast("bigint")
    return (touched.join(figures(before, "before"), same("before"), "left").join(figures(after, "after"), same("after"))
            .select("event_date", "country", F.coalesce("events_before", zero).alias("events_before"), "events_after",
                    F.coalesce("active_users_before", zero).alias("active_users_before"), "active_users_after",
                    "revenue_before", "revenue_after"))


def absorbed_messages(spark: SparkSession, base: str) -> DataFrame:
    """Build the warehouse, ingest the waiting clickstream and transaction messages, and absorb
    them: one row per date and country whose figures they change."""
    folder, raw = run_dir(spark, "absorb"), RawLayer(spark, base)
    warehouse = WarehouseStore(spark, f"{folder}/warehouse")
    staged = warehouse.new_folder()
    warehouse.publish(staged, DEFAULT_AS_OF, pipeline.refresh(spark, base, staged))
    clicks, txns = (I.topic_store(spark, topic, run_ingest(spark, base, topic, folder)) for topic in ("clickstream", "transactions"))
    return absorb(spark, warehouse, clicks, txns, raw.bad_events, raw.bad_sessions)
