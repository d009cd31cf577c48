"""Account deletion: remove customers who ask for it from everything the warehouse holds.

The warehouse keeps its landed tables, waiting messages and customer history beside the marts.
An erasure writes all of them anew without the customers, builds the marts again from what is
left, and publishes the result in one step.  If it is cut short, nothing has changed, and it can
be run again.

Folders of earlier runs still hold the erased rows.  Nothing here deletes them: the owner of the
storage removes them once no reader needs them, and ``superseded`` lists them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.operators.marts import DEFAULT_AS_OF
from storefront.plans import history_jobs, pipeline
from storefront.session import run_dir, shared_dir, side_by_side
from storefront.sources.tables import RawLayer
from storefront.sources.warehouse_store import WarehouseStore

# Subjects of support tickets that ask for deletion.
REQUESTS = ("delete my account", "re: delete my account")

# Tables with rows of customers, and the column that names them.
CUSTOMER_TABLES = {"clickstream_events": "user_id", "transaction_events": "user_id", "support_tickets": "user_id",
                   "customer_profiles_snapshot": "customer_id"}

MESSAGES = "topic_messages"

# What else the marts are built from.
OTHER_TABLES = ("product_catalog", "quarantined_events", "quarantined_sessions")


def leaving_users(tickets: DataFrame) -> DataFrame:
    """``user_id`` of those who ask for the deletion of their account."""
    subject = F.lower(F.trim("subject", F.lit(" \t\r\n")))
    return tickets.where(subject.isin(*REQUESTS) & (F.col("user_id") != "")).select("user_id").distinct()


def without_users(rows: DataFrame, users: DataFrame, column: str = "user_id") -> DataFrame:
    return rows.join(users.select(F.col("user_id").alias(column)), column, "left_anti").select(*rows.columns)


def without_mentions(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Messages whose data holds none of the ids in double quotes, be it valid JSON or not.

    Data is cut at its quotes, and the parts are joined with the ids, so the work doesn't grow
    with their product.  An id that has quotes itself is found by its first part.
    """
    parts = F.split("data", '"')
    named = users.select("user_id", F.split("user_id", '"')[0].alias("part"))
    found = (messages.select("message_id", "topic", "data", F.explode(F.array_distinct(F.slice(parts, F.lit(2), F.size(parts)))).alias("part"))
             .join(named, "part").where(F.contains("data", F.concat(F.lit('"'), "user_id", F.lit('"'))))
             .select("message_id", "topic").distinct())
    return messages.join(found, ["message_id", "topic"], "left_anti").select(*messages.columns)


def load(spark: SparkSession, base: str, warehouse: WarehouseStore, as_of: dt.date = DEFAULT_AS_OF) -> str:
    """Take the raw tables and the customer history into the warehouse; returns the run's name."""
    raw, staged = RawLayer(spark, base), warehouse.new_folder()
    paths = {name: f"{staged}/landed/{name}.parquet" for name in (*CUSTOMER_TABLES, MESSAGES, *OTHER_TABLES)}
    with side_by_side(spark) as begin:
        for name, path in paths.items():
            if name != "customer_profiles_snapshot":
                begin(raw.table(name).write.parquet, path)
        history_jobs.profile_snapshot(spark, base).write.parquet(paths["customer_profiles_snapshot"])
    return warehouse.publish(staged, as_of, paths)


def erase(spark: SparkSession, warehouse: WarehouseStore, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Erase all who ask for it; returns each store's rows before and after, and those deleted."""
    shared_dir(spark)
    before = warehouse.newest()
    users = leaving_users(warehouse.table("support_tickets")).checkpoint()
    if not users.isEmpty():
        staged = warehouse.new_folder()
        kept = {name: without_users(warehouse.table(name), users, column) for name, column in CUSTOMER_TABLES.items()}
        kept[MESSAGES] = without_mentions(warehouse.table(MESSAGES), users)
        kept |= {name: warehouse.table(name) for name in OTHER_TABLES}
        landed = {name: f"{staged}/landed/{name}.parquet" for name in kept}
        with side_by_side(spark) as begin:
            for name, rows in kept.items():
                begin(rows.write.parquet, landed[name])
        marts = pipeline.refresh(spark, f"{staged}/landed", staged, as_of)
        warehouse.publish(staged, as_of, marts | landed)
    after = warehouse.newest()
    report = None
    for name in (*CUSTOMER_TABLES, MESSAGES):
        old, new = (warehouse.table(name, run).agg(F.count(F.lit(1)).alias(f"rows_{when}"))
                    for run, when in ((before, "before"), (after, "after")))
        # One row each.
        row = old.join(new, F.lit(True)).select(
            F.lit(name).alias("store"), "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"), "rows_after")
        report = row if report is None else report.unionByName(row)
    return report


def superseded(warehouse: WarehouseStore) -> list[str]:
    """Folders of the runs before the newest: what to remove to make an erasure final."""
    return [f"{warehouse.root}/{run}" for run in warehouse.runs()[:-1]]


def erased_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Load the tables of a folder into a new warehouse, and erase who asks for it there."""
    warehouse = WarehouseStore(spark, run_dir(spark, "erasure"))
    load(spark, base, warehouse)
    return erase(spark, warehouse)
