"""Customer history jobs: the type-2 dimension, snapshots and their reports.

The snapshot replays materialise the event fact once, partitioned by event_date,
so every month's profile computation prunes to the dates it needs instead of
re-deriving the fact from the raw tables.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.operators import history as H
from storefront.operators.profiles import period_end_profiles
from storefront.operators import quality as Q
from storefront.operators.marts import DEFAULT_AS_OF
from storefront.plans import reports as R
from storefront.plans import warehouse as W
from storefront.session import run_dir
from storefront.sources.snapshot_store import SnapshotStore
from storefront.sources.tables import RawLayer

SNAPSHOT_DATES = (dt.date(2024, 6, 30), dt.date(2024, 12, 31))


def month_ends(year: int = 2024) -> list[dt.date]:
    return [dt.date(year, m, calendar.monthrange(year, m)[1]) for m in range(1, 13)]


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time())


def customer_history(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                     run_ts: dt.datetime | None = None, source: str = "dbt_model") -> DataFrame:
    """Type-2 customer dimension from the current profiles plus a derived prior version."""
    profiles = W.customer_profiles(spark, base, as_of)
    return H.dim_customers_scd2(profiles, run_ts or midnight(as_of), source, as_of)


def publish_customer_history(spark: SparkSession, base: str) -> DataFrame:
    """Write the type-2 customer dimension clustered by customer_id and read it back."""
    return W.publish(customer_history(spark, base), "dim_customers_scd2", run_dir(spark, "marts"))


def history_on_day(spark: SparkSession, base: str, day: dt.date = dt.date(2024, 12, 15)) -> DataFrame:
    """Each customer's version of the type-2 dimension valid on ``day``."""
    return H.history_as_of(customer_history(spark, base), day)


def profiles_up_to(fact: DataFrame, day: dt.date) -> DataFrame:
    """Customer profiles computed from the fact rows dated on or before ``day``."""
    return W.profiles_from_fact(fact.where(F.col("event_date") <= F.lit(day)), day)


def replay_snapshots(spark: SparkSession, dated_profiles: DataFrame, store: SnapshotStore,
                     days: Sequence[dt.date]) -> DataFrame:
    """Run the snapshot merge once per day, in order; each run reads the previous
    complete version and writes a new complete one."""
    for day in days:
        current = dated_profiles.where(F.col("profile_date") == F.lit(day))
        store.write(H.snapshot_merge(store.latest(), current, midnight(day)))
    return store.latest()


def materialised_profiles(spark: SparkSession, base: str, days: Sequence[dt.date],
                          folder: str) -> DataFrame:
    """Profiles at every day in one pass over the fact, written once partitioned by
    profile_date so that each snapshot run reads only its own day."""
    path = f"{folder}/dated_profiles"
    period_end_profiles(W.event_fact(spark, base), days).repartitionByRange("profile_date", "customer_id") \
        .write.partitionBy("profile_date").parquet(path)
    return spark.read.parquet(path)


def profile_snapshot(spark: SparkSession, base: str,
                     days: Sequence[dt.date] = SNAPSHOT_DATES) -> DataFrame:
    """The persistent snapshot after merging the profiles of each day in ``days``."""
    folder = run_dir(spark, "snapshot")
    profiles = materialised_profiles(spark, base, days, folder)
    return replay_snapshots(spark, profiles, SnapshotStore(spark, f"{folder}/snapshot"), days)


def monthly_snapshots(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Twelve month-end snapshot runs: real customer history from dated profiles."""
    return profile_snapshot(spark, base, month_ends(year))


def history_intervals(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Validity intervals from month-end profiles, one per change of tracked columns."""
    return H.profile_history_intervals(period_end_profiles(W.event_fact(spark, base),
                                                           month_ends(year)))


def transitions(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Customer counts per (previous, next) segment over the monthly snapshot history."""
    return H.segment_transitions(monthly_snapshots(spark, base, year))


def snapshot_tests(snap: DataFrame) -> DataFrame:
    """The data tests of the customer snapshot, one report row each."""
    return Q.quality_report([Q.not_null_counts("customer_profiles_snapshot", snap, ["customer_id", "scd_id"]),
                             Q.unique_count("customer_profiles_snapshot", snap, "scd_id")])


def warehouse_tests(raw_tickets: DataFrame, raw_txns: DataFrame, clicks: DataFrame,
                    txns: DataFrame, profiles: DataFrame, fact: DataFrame, scd2: DataFrame) -> DataFrame:
    """The data tests of all tables but the snapshot, one report row each."""
    parts = [
        Q.not_null_counts("support_tickets", raw_tickets, ["ticket_id", "user_id", "created_at"]),
        Q.not_null_counts("transaction_events", raw_txns,
                          ["transaction_id", "user_id", "timestamp"]),
        Q.not_null_counts("stg_clickstream", clicks,
                          ["event_id", "user_id", "session_id", "event_timestamp"]),
        Q.unique_count("stg_clickstream", clicks, "event_id"),
        Q.not_null_counts("stg_transactions", txns,
                          ["transaction_id", "user_id", "timestamp", "amount"]),
        Q.not_null_counts("stg_customer_profiles", profiles, ["customer_id"]),
        Q.unique_count("stg_customer_profiles", profiles, "customer_id"),
        Q.row_condition_counts("fct_events", fact, Q.not_null_checks(R.FCT_REQUIRED) + [
            ("revenue_non_negative", "revenue", F.col("revenue") < 0)]),
        Q.rows_count("fct_events", "revenue_logic", "revenue", Q.check_revenue_logic(fact)),
        Q.not_null_counts("dim_customers_scd2", scd2,
                          ["customer_key", "customer_id", "effective_date", "is_current"]),
        Q.unique_count("dim_customers_scd2", scd2, "customer_key"),
    ]
    return Q.quality_report(parts)


def full_quality_report(spark: SparkSession, base: str,
                        tables: Sequence[str] | None = None) -> DataFrame:
    """The warehouse's 34 data tests, one row each, models at default parameters.

    ``tables`` restricts the report to the tests of those tables; the table name is
    a constant in each test's branch, so Catalyst drops the other branches and
    their inputs are never computed.  (The event fact, the snapshot and the customer
    history are written only when their tests are asked for.)
    """
    def wanted(name: str) -> bool:
        return tables is None or name in tables

    raw = RawLayer(spark, base)
    snap = profile_snapshot(spark, base) if wanted("customer_profiles_snapshot") else \
        spark.createDataFrame([], "customer_id string, scd_id string")
    scd2 = customer_history(spark, base) if wanted("dim_customers_scd2") else \
        spark.createDataFrame([], "customer_key bigint, customer_id string, "
                                  "effective_date date, is_current boolean")
    fact = W.event_fact(spark, base)
    if wanted("fct_events") or wanted("stg_customer_profiles"):
        # Several groups of tests read the fact.
        path = f"{run_dir(spark, 'tests')}/fct_events"
        fact.write.parquet(path)
        fact = spark.read.schema(fact.schema).parquet(path)
    report = warehouse_tests(raw.tickets, raw.transactions, W.staged_clicks(spark, base),
                             W.staged_transactions(spark, base), W.profiles_from_fact(fact),
                             fact, scd2).unionByName(snapshot_tests(snap))
    return report if tables is None else report.where(F.col("table_name").isin(*tables))
