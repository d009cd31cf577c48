"""The batch refresh: seeds, staging, every mart, the data tests, the snapshot.

``refresh`` builds one complete set of tables in a new folder.  ``nightly`` does so in a lasting
warehouse, where each run replaces the tables of the one before and carries on its snapshot.

Order follows the dependency graph: seeds and raw tables, then the event fact,
which is written once and read back by every mart that needs it (rather than
re-derived six times), then the marts, the data tests and finally the snapshot.
Tables that don't need each other are written at the same time.
Each mart is written with its layout (partition folders, clustered files).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.operators import conform, staging
from storefront.operators import history as H
from storefront.operators import marts as M
from storefront.operators.marts import DEFAULT_AS_OF
from storefront.operators.quality import failing_events
from storefront.plans import file_jobs
from storefront.plans import history_jobs as HJ
from storefront.plans import warehouse as W
from storefront.session import run_dir, side_by_side
from storefront.sources import files
from storefront.sources.tables import RawLayer
from storefront.sources.warehouse_store import WarehouseStore

# Tables whose rows the nightly report counts, and which of their rows are current.
REPORTED = {
    "fct_events": None, "fct_daily_summary": None, "fct_user_purchases": None, "fct_user_browsing": None,
    "fct_user_journey": None, "dim_users": None, "dim_date": None, "dim_user_segments": None,
    "dim_customers_scd2": "is_current", "customer_profiles_snapshot": "valid_to IS NULL",
}


def refresh(spark: SparkSession, base: str, out: str, as_of: dt.date = DEFAULT_AS_OF,
            run_ts: dt.datetime | None = None, published_before: dt.datetime | None = None,
            snapshot: DataFrame | None = None, bad_events: DataFrame | None = None) -> dict[str, str]:
    """Rebuild the warehouse under ``out`` (a new folder: nothing is overwritten) and
    return the path of every table written.

    Messages published at ``published_before`` or later are left for another run.  Customer
    profiles are merged into ``snapshot``, which itself stays as it is.  ``bad_events`` takes the
    place of the raw layer's list of quarantined events.
    """
    run_ts = run_ts or HJ.midnight(as_of)
    raw = RawLayer(spark, base, published_before)
    paths: dict[str, str] = {}

    def save(name: str, df: DataFrame) -> DataFrame:
        paths[name] = f"{out}/marts/{name}"
        return W.publish(df, name, f"{out}/marts")

    def load_catalog() -> None:
        """The flat catalog file, loaded back with pinned types."""
        files.write_csv(files.flatten_records(raw.catalog), f"{out}/seeds/product_catalog")
        files.load_seed(spark, f"{out}/seeds/product_catalog", file_jobs.CATALOG_SEED_TYPES) \
            .write.parquet(paths["product_catalog"])

    # Seeds: the catalog and the block lists.
    for name in ("product_catalog", "quarantined_events", "quarantined_sessions"):
        paths[name] = f"{out}/raw/{name}"
    with side_by_side(spark) as begin:
        begin(load_catalog)
        (bad_events or raw.bad_events).write.parquet(paths["quarantined_events"])
        raw.bad_sessions.write.parquet(paths["quarantined_sessions"])
        bad_events = spark.read.parquet(paths["quarantined_events"])
        bad_sessions = spark.read.parquet(paths["quarantined_sessions"])

        # Staging views feed the fact, which is written once and shared.
        clicks = staging.stg_clickstream(raw.clickstream, bad_events, bad_sessions)
        txns = staging.stg_transactions(raw.transactions)
        fact = save("fct_events", conform.fct_events(clicks, txns))

    with side_by_side(spark) as begin:
        # The first two come first, as other tables are built from them.
        browsing = begin(save, "fct_user_browsing", M.fct_user_browsing(fact, as_of))
        purchases = begin(save, "fct_user_purchases", M.fct_user_purchases(fact, as_of))
        begin(save, "fct_user_journey", M.fct_user_journey(fact))
        # Added up once for the two tables that need it.
        M.user_days(fact).write.parquet(f"{out}/work/user_days")
        days = spark.read.parquet(f"{out}/work/user_days")
        daily = begin(save, "fct_daily_summary", M.fct_daily_summary(fact, days))
        begin(save, "dim_users", M.dim_users(fact, as_of, days))
        segments = save("dim_user_segments", M.dim_user_segments(purchases.result(), browsing.result(), as_of))
        profiles = M.stg_customer_profiles(segments, as_of)
        scd2 = save("dim_customers_scd2", H.dim_customers_scd2(profiles, run_ts, as_of=as_of))
        # The summary has every date of the fact, in far fewer rows.
        save("dim_date", M.dim_date(daily.result()))

    # Data tests over the tables just built; failures are recorded and stop nothing.
    paths["quality_report"] = f"{out}/tests/quality_report"
    HJ.warehouse_tests(raw.tickets, raw.transactions, clicks, txns, profiles, fact, scd2) \
        .coalesce(1).write.parquet(paths["quality_report"])

    # Then the snapshot, and its own tests.
    path = paths["customer_profiles_snapshot"] = f"{out}/snapshots/customer_profiles_snapshot"
    H.snapshot_merge(snapshot, profiles, run_ts).write.parquet(path)
    HJ.snapshot_tests(spark.read.parquet(path)).coalesce(1).write.mode("append").parquet(paths["quality_report"])
    return paths


def nightly(spark: SparkSession, base: str, warehouse: WarehouseStore, run_date: dt.date) -> str:
    """Refresh a lasting warehouse with what was published before ``run_date``, and return the
    name of the run.

    The snapshot goes on from the newest run of an earlier day, so repeating a run leaves the
    same tables behind.
    """
    staged, earlier = warehouse.new_folder(), warehouse.newest(before=run_date)
    snapshot = warehouse.table("customer_profiles_snapshot", earlier) if earlier else None
    midnight = HJ.midnight(run_date)
    return warehouse.publish(staged, run_date, refresh(
        spark, base, staged, run_date, midnight, published_before=midnight, snapshot=snapshot))


def two_nights(spark: SparkSession, base: str,
               days: tuple[dt.date, ...] = (dt.date(2024, 12, 30), dt.date(2024, 12, 31))) -> DataFrame:
    """Refresh one warehouse on consecutive nights; report each run's tables, their rows and, where
    a table keeps history, the current ones."""
    warehouse = WarehouseStore(spark, run_dir(spark, "nightly"))
    found = None
    for day in days:
        run = nightly(spark, base, warehouse, day)
        for name, current in REPORTED.items():
            counted = warehouse.table(name, run).agg(
                F.count(F.lit(1)).alias("row_count"),
                (F.count(F.when(F.expr(current), 1)) if current else F.lit(None).cast("bigint")).alias("current_rows")) \
                .select(F.lit(day).alias("run_date"), F.lit(name).alias("table_name"), "row_count", "current_rows")
            found = counted if found is None else found.unionByName(counted)
    return found


def quarantine_failing(spark: SparkSession, base: str, out: str, run_date: dt.date = DEFAULT_AS_OF,
                       bad_events: DataFrame | None = None) -> DataFrame:
    """Quarantine the clickstream events that fail the not-null tests, and rebuild the warehouse
    with the longer list under ``out``, data tests included.  Returns the new entries.

    The raw layer's own list stays as it is; ``bad_events`` takes its place, for instance the list
    that an earlier run wrote.
    """
    raw = RawLayer(spark, base)
    old = bad_events or raw.bad_events
    path = f"{out}/new_entries"
    failing_events(staging.stg_clickstream(raw.clickstream, old, raw.bad_sessions), run_date).write.parquet(path)
    new = spark.read.parquet(path)
    refresh(spark, base, out, bad_events=old.unionByName(new))
    return new


def quarantined_failures(spark: SparkSession, base: str) -> DataFrame:
    return quarantine_failing(spark, base, run_dir(spark, "quarantine"))


def full_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Run the refresh into a fresh folder; report each table written and its rows."""
    paths = refresh(spark, base, run_dir(spark, "warehouse"))
    out = None
    for name, path in paths.items():
        counted = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows")
        out = counted if out is None else out.unionByName(counted)
    return out
