"""Fixed schemas of the three message streams, the raw tables and the catalog.

Raw schemas are fixed and applied on write: a message whose payload does not fit
its topic's schema is dead-lettered, never coerced into the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, DateType, DoubleType, LongType, MapType, StringType,
    StructField, StructType, TimestampType,
)


def _struct(spec: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


# Lineage columns every raw stream table starts with.
LINEAGE = _struct([
    ("subscription_name", StringType()),
    ("message_id", StringType()),
    ("publish_time", TimestampType()),
    ("attributes", StringType()),
])

# Nested product details carried by a clickstream event.
CLICK_PROPERTIES = _struct([
    ("product_id", StringType()),
    ("category", StringType()),
    ("price", DoubleType()),
    ("quantity", LongType()),
    ("cart_value", DoubleType()),
    ("items_count", LongType()),
    ("results_count", LongType()),
    ("search_query", StringType()),
])

CLICKSTREAM_PAYLOAD = _struct([
    ("event_id", StringType()),
    ("user_id", StringType()),
    ("session_id", StringType()),
    ("timestamp", TimestampType()),
    ("event_type", StringType()),
    ("page_url", StringType()),
    ("user_agent", StringType()),
    ("ip_address", StringType()),
    ("referrer", StringType()),
    ("device_type", StringType()),
    ("country", StringType()),
    ("properties", CLICK_PROPERTIES),
])

TRANSACTION_PAYLOAD = _struct([
    ("transaction_id", StringType()),
    ("user_id", StringType()),
    ("timestamp", TimestampType()),
    ("amount", DoubleType()),
    ("currency", StringType()),
    ("payment_method", StringType()),
    ("status", StringType()),
    ("items", StringType()),
    ("shipping_address", StringType()),
    ("billing_country", StringType()),
])

TICKET_PAYLOAD = _struct([
    ("ticket_id", StringType()),
    ("user_id", StringType()),
    ("created_at", TimestampType()),
    ("category", StringType()),
    ("priority", StringType()),
    ("status", StringType()),
    ("subject", StringType()),
    ("description", StringType()),
    ("sentiment_score", DoubleType()),
    ("agent_id", StringType()),
    ("resolution_time_hours", DoubleType()),
    ("satisfaction_score", DoubleType()),
])

# One element of the JSON array held in transactions.items.
TRANSACTION_ITEM = _struct([
    ("product_id", StringType()),
    ("quantity", LongType()),
    ("price", DoubleType()),
])

CATALOG_ATTRIBUTES = _struct([
    ("brand", StringType()),
    ("color", StringType()),
    ("ram", StringType()),
    ("storage", StringType()),
    ("screen_size", StringType()),
    ("weight", StringType()),
    ("connectivity", StringType()),
    ("battery_life", StringType()),
    ("wireless", BooleanType()),
    ("5g", BooleanType()),
    ("size", StringType()),
])

PRODUCT_CATALOG = _struct([
    ("product_id", StringType()),
    ("name", StringType()),
    ("category", StringType()),
    ("subcategory", StringType()),
    ("price", DoubleType()),
    ("cost", DoubleType()),
    ("stock_quantity", LongType()),
    ("supplier_id", StringType()),
    ("last_updated", TimestampType()),
    ("attributes", CATALOG_ATTRIBUTES),
    ("tags", ArrayType(StringType())),
])

QUARANTINED_EVENTS = _struct([
    ("event_id", StringType()), ("reason", StringType()), ("quarantined_date", DateType()),
])
QUARANTINED_SESSIONS = _struct([
    ("session_id", StringType()), ("reason", StringType()), ("quarantined_date", DateType()),
])

# Dollars for one unit of a currency, quoted on most days.
FX_RATES = _struct([
    ("currency", StringType()), ("rate_date", DateType()), ("rate_to_usd", DoubleType()),
])

# Undecoded message as delivered by the broker.
ENVELOPE = _struct([
    ("message_id", StringType()),
    ("publish_time", TimestampType()),
    ("topic", StringType()),
    ("attributes", MapType(StringType(), StringType())),
    ("data", StringType()),
])


def raw_schema(payload: StructType) -> StructType:
    """Raw table schema: lineage columns followed by the payload columns."""
    return StructType(list(LINEAGE.fields) + list(payload.fields))


@dataclass(frozen=True)
class TopicSpec:
    """How one message topic is decoded and landed."""

    topic: str
    payload: StructType
    required: tuple[str, ...]
    subscription: str
    raw_table: str


# The three topics, their payload schemas, required fields and default subscriptions.
TOPICS: dict[str, TopicSpec] = {
    "clickstream": TopicSpec("clickstream", CLICKSTREAM_PAYLOAD, (),
                             "clickstream-warehouse-sub", "clickstream_events"),
    "transactions": TopicSpec("transactions", TRANSACTION_PAYLOAD,
                              ("transaction_id", "user_id", "timestamp"),
                              "transactions-warehouse-sub", "transaction_events"),
    "customer-support": TopicSpec("customer-support", TICKET_PAYLOAD,
                                  ("ticket_id", "user_id", "created_at"),
                                  "support-warehouse-sub", "support_tickets"),
}

# Columns of the conformed event fact, in order.
FCT_EVENTS_COLUMNS = [
    "source_system", "event_id", "user_id", "session_id", "event_type", "event_timestamp",
    "event_date", "device_type", "country", "product_id", "category", "price", "quantity",
    "revenue", "quantity_sold", "is_purchase", "is_page_view", "is_cart_add",
]
