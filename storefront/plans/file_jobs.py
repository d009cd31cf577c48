"""Jobs on files: CSV export of transactions, the flat catalog seed, and publishing record files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.operators.messages import encode_messages
from storefront.schemas import TOPICS, TRANSACTION_PAYLOAD
from storefront.session import run_dir
from storefront.sources import files
from storefront.sources.tables import RawLayer

# Pinned column types of the flat catalog seed; every other column is text.
CATALOG_SEED_TYPES = {
    "price": "double", "cost": "double", "stock_quantity": "bigint",
    "last_updated": "timestamp", "attributes_wireless": "boolean", "attributes_5g": "boolean",
}


def transactions_csv_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write transaction payloads as CSV files with a header and read them back."""
    path = f"{run_dir(spark, 'export')}/transactions_csv"
    payload = RawLayer(spark, base).transactions.select(*TRANSACTION_PAYLOAD.names)
    files.write_csv(payload, path)
    return files.read_csv_records(spark, path, TRANSACTION_PAYLOAD)


def flat_catalog_seed(spark: SparkSession, base: str) -> DataFrame:
    """Flatten the nested product feed into a CSV seed and load it with pinned types."""
    path = f"{run_dir(spark, 'seed')}/product_catalog_csv"
    flat = files.flatten_records(RawLayer(spark, base).catalog)
    attrs = [c for c in flat.columns if c.startswith("attributes_")]
    scalars = [c for c in flat.columns if c not in attrs and c != "tags"]
    files.write_csv(flat.select(*scalars, "tags", *attrs), path)
    return files.load_seed(spark, path, CATALOG_SEED_TYPES)


# What each topic's record files are called and who publishes them, and the fields that name and
# date a record.
RECORD_FILES = {
    "clickstream": ("clickstream_events.json", "clickstream_publisher", "event_id", "timestamp"),
    "transactions": ("transactions.csv", "transaction_publisher", "transaction_id", "timestamp"),
    "customer-support": ("customer_support.json", "customer_support_publisher", "ticket_id", "created_at"),
}


# Records of a compressed JSON file.
RECORDS_PER_FILE = 100_000


def export_record_files(spark: SparkSession, base: str, folder: str) -> None:
    """Write the payloads of all three raw tables as the record files of ``RECORD_FILES``."""
    raw = RawLayer(spark, base)
    for topic, (name, *_) in RECORD_FILES.items():
        payload = raw.table(TOPICS[topic].raw_table).select(*TOPICS[topic].payload.names)
        if name.endswith(".csv"):
            files.write_csv(payload, f"{folder}/{name}")
        else:
            files.write_json_arrays(payload, f"{folder}/{name}", RECORDS_PER_FILE)


def publish_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Turn every record of the record files in ``folder`` into a message ready to publish.  A
    source without records is an error."""
    found = None
    for topic, (name, source, key, time) in RECORD_FILES.items():
        read = files.read_csv_records if name.endswith(".csv") else files.read_json_arrays
        payload = TOPICS[topic].payload
        messages = encode_messages(read(spark, f"{folder}/{name}", payload), payload,
                                   {"publisher": name, "event_source": source})
        own = messages.select(F.lit(topic).alias("topic"), "attributes", "data",
                              F.get_json_object("data", f"$.{key}").alias("record_id"),
                              F.to_timestamp(F.get_json_object("data", f"$.{time}")).alias("record_time"))
        found = own if found is None else found.unionByName(own)
    return found


def published_records(spark: SparkSession, base: str) -> DataFrame:
    """Export the raw tables to record files, and publish those."""
    folder = run_dir(spark, "records")
    export_record_files(spark, base, folder)
    return publish_record_files(spark, folder)
