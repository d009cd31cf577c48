"""Small hand-built raw tables for tests.

All rows are made up for the tests: ids, amounts and countries are invented.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from storefront.plans import warehouse
from storefront.schemas import (
    CLICKSTREAM_PAYLOAD, QUARANTINED_EVENTS, QUARANTINED_SESSIONS, TICKET_PAYLOAD,
    TRANSACTION_PAYLOAD, raw_schema,
)

DAY = dt.datetime(2024, 1, 15, 10, 0, 0)


def _lineage(i: int, sub: str) -> tuple:
    return (sub, f"m{i}", DAY + dt.timedelta(seconds=i), '{"publisher":"test"}')


def click(i, event_id, user, session, etype, country, category=None, price=None, quantity=None,
          ts=DAY, search_query=None, results_count=None, product_id=None):
    props = (product_id, category, price, quantity, None, None, results_count, search_query)
    return _lineage(i, "clickstream-warehouse-sub") + (
        event_id, user, session, ts, etype, "/Products/X", "agent", "10.0.0.1", None, "desktop",
        country, props)


def txn(i, tid, user, amount, status, country, ts=DAY, items=None, currency="USD", method="card"):
    return _lineage(i, "transactions-warehouse-sub") + (
        tid, user, ts, amount, currency, method, status, items, "1 Main St", country)


def write_raw(spark: SparkSession, base: str, clicks: list, txns: list, bad_events=(),
              bad_sessions=(), tickets=()) -> str:
    spark.createDataFrame(clicks, raw_schema(CLICKSTREAM_PAYLOAD)).write.parquet(
        f"{base}/clickstream_events.parquet")
    spark.createDataFrame(txns, raw_schema(TRANSACTION_PAYLOAD)).write.parquet(
        f"{base}/transaction_events.parquet")
    spark.createDataFrame(list(tickets), raw_schema(TICKET_PAYLOAD)).write.parquet(
        f"{base}/support_tickets.parquet")
    spark.createDataFrame([(e, "test", dt.date(2024, 2, 1)) for e in bad_events],
                          QUARANTINED_EVENTS).write.parquet(f"{base}/quarantined_events.parquet")
    spark.createDataFrame([(s, "test", dt.date(2024, 2, 1)) for s in bad_sessions],
                          QUARANTINED_SESSIONS).write.parquet(f"{base}/quarantined_sessions.parquet")
    return base


def golden(spark: SparkSession, base: str) -> str:
    """Eight clicks and nine landed transactions on one day (a tenth transaction,
    without a user, never reaches the raw table)."""
    clicks = [
        click(1, "e1", "u1", "s1", "page_view", "US", "electronics"),
        click(2, "e2", "u1", "s1", "add_to_cart", "US"),
        click(3, "e3", "u1", "s1", "page_view", "US"),
        click(4, "e4", "u2", "s2", "page_view", "CA"),
        click(5, "e5", "u2", "s2", "search", "CA"),
        click(6, "e6", "u3", "s3", "page_view", "UK", "electronics"),
        click(7, "e7", None, "s4", "page_view", "DE"),
        click(8, "e8", "u7", "s5", "add_to_cart", "XX"),
    ]
    txns = [
        txn(11, "t1", "u1", 999.99, "completed", "US"),
        txn(12, "t2", "u2", 49.99, "completed", "CA"),
        txn(13, "t3", "u3", 1499.99, "failed", "UK"),
        txn(14, "t4", "u4", 299.50, "completed", "FR"),
        txn(15, "t5", "u5", 75.00, "completed", "US"),
        txn(16, "t6", "u6", 2999.99, "pending", "US"),
        txn(17, "t7", "u1", 29.99, "completed", "US"),
        txn(19, "t9", "u7", 79999.00, "flagged", "XX"),
        txn(20, "t10", "u8", 449.95, "completed", "UK"),
    ]
    return write_raw(spark, base, clicks, txns, bad_events=["e7"], bad_sessions=["s4"])


def published_from_fact(monkeypatch) -> list[str]:
    """Names of the marts that are published from now on and read the event fact to build them."""
    found, publish = [], warehouse.publish

    def noted(df, name, folder):
        if any("/fct_events/" in f for f in df.inputFiles()):
            found.append(name)
        return publish(df, name, folder)

    monkeypatch.setattr(warehouse, "publish", noted)
    return found
