"""Locating the warehouse's input tables.

Every raw table and seed is a Parquet dataset named ``<name>.parquet`` under one
base folder.  Readers are lazy, so Catalyst prunes columns and pushes filters into
the scan of whatever a job actually uses.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront import schemas as S
from storefront.session import ensure_utc

# The declared schema of every raw table and seed.
RAW_SCHEMAS = {
    "clickstream_events": S.raw_schema(S.CLICKSTREAM_PAYLOAD),
    "transaction_events": S.raw_schema(S.TRANSACTION_PAYLOAD),
    "support_tickets": S.raw_schema(S.TICKET_PAYLOAD),
    "topic_messages": S.ENVELOPE,
    "product_catalog": S.PRODUCT_CATALOG,
    "quarantined_events": S.QUARANTINED_EVENTS,
    "quarantined_sessions": S.QUARANTINED_SESSIONS,
    "fx_rates": S.FX_RATES,
}

RAW_TABLES = (
    "clickstream_events", "transaction_events", "support_tickets", "topic_messages",
    "product_catalog", "quarantined_events", "quarantined_sessions", "fx_rates",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of the warehouse's raw layer.

    Raw tables have fixed schemas (applied when they are written), so they are read
    with the declared schema instead of inferring it from file footers on the
    driver; any other table is read with an inferred schema.
    """
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base, name))


@dataclass
class RawLayer:
    """Lazy handles on the raw layer under one base folder.  With ``published_before``, rows of
    the message streams that were published at that time or later aren't seen."""

    spark: SparkSession
    base: str
    published_before: dt.datetime | None = None

    def __post_init__(self) -> None:
        ensure_utc(self.spark)

    def table(self, name: str) -> DataFrame:
        found = read_table(self.spark, self.base, name)
        if self.published_before is None or "publish_time" not in found.columns:
            return found
        end = F.lit(self.published_before.isoformat(sep=" ")).cast("timestamp")
        return found.where(F.col("publish_time") < end)

    @property
    def clickstream(self) -> DataFrame:
        return self.table("clickstream_events")

    @property
    def transactions(self) -> DataFrame:
        return self.table("transaction_events")

    @property
    def tickets(self) -> DataFrame:
        return self.table("support_tickets")

    @property
    def messages(self) -> DataFrame:
        return self.table("topic_messages")

    @property
    def catalog(self) -> DataFrame:
        return self.table("product_catalog")

    @property
    def bad_events(self) -> DataFrame:
        return self.table("quarantined_events")

    @property
    def bad_sessions(self) -> DataFrame:
        return self.table("quarantined_sessions")

    @property
    def fx_rates(self) -> DataFrame:
        return self.table("fx_rates")
