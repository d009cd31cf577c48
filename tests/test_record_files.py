"""Record files: what is written comes back, as records and as published messages."""

import gzip
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from storefront.plans import file_jobs
from storefront.schemas import CLICKSTREAM_PAYLOAD, TOPICS
from storefront.sources import files
from tests.compare import diff, rows_of_spark


def test_one_large_array_is_read_by_many_tasks(spark, sf0001):
    path = tempfile.mkdtemp(prefix="array-") + "/clicks.json"
    clicks = spark.read.parquet(f"{sf0001}/clickstream_events.parquet").select(*CLICKSTREAM_PAYLOAD.names).coalesce(1)
    files.write_json_arrays(clicks, path)
    written = [f for f in os.listdir(path) if f.endswith(".txt")]
    assert len(written) == 1
    with open(f"{path}/{written[0]}") as file:
        assert len(json.load(file)) == clicks.count()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        back = files.read_json_arrays(spark, path, CLICKSTREAM_PAYLOAD)
        assert back.rdd.getNumPartitions() > 4
        assert diff(rows_of_spark(back), rows_of_spark(clicks)) == []
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_compressed_files_hold_one_array_each(spark):
    rows = spark.range(25).selectExpr("concat('evt_', id) AS event_id").coalesce(1)
    for most, sizes in ((10, [5, 10, 10]), (25, [25])):
        path = tempfile.mkdtemp(prefix="array-") + "/clicks.json"
        files.write_json_arrays(rows, path, most)
        found = [json.loads(gzip.open(f"{path}/{f}").read()) for f in os.listdir(path) if f.endswith(".gz")]
        assert sorted(map(len, found)) == sizes
        back = files.read_json_arrays(spark, path, rows.schema)
        assert sorted(back.collect()) == sorted(rows.collect())


def test_exported_arrays_are_compressed(spark):
    base, folder = tempfile.mkdtemp(prefix="raw-"), tempfile.mkdtemp(prefix="export-")
    for spec in TOPICS.values():
        rows = spark.createDataFrame([(None,) * len(spec.payload)], StructType([StructField(f.name, f.dataType) for f in spec.payload]))
        rows.write.parquet(f"{base}/{spec.raw_table}.parquet")
    file_jobs.export_record_files(spark, base, folder)
    for name in ("clickstream_events.json", "customer_support.json"):
        parts = [f for f in os.listdir(f"{folder}/{name}") if f.startswith("part-")]
        assert parts and all(f.endswith(".gz") for f in parts)


def test_sources_without_records_and_broken_lines_are_errors(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="empty-")
    file_jobs.export_record_files(spark, sf0001, folder)
    none = spark.createDataFrame([], CLICKSTREAM_PAYLOAD)
    other = tempfile.mkdtemp(prefix="empty-")
    for name, *_ in file_jobs.RECORD_FILES.values():
        if name != "clickstream_events.json":
            os.symlink(f"{folder}/{name}", f"{other}/{name}")
    files.write_json_arrays(none, f"{other}/clickstream_events.json")
    with pytest.raises(ValueError, match="no rows"):
        file_jobs.publish_record_files(spark, other)
    with open(f"{other}/broken.json", "w") as file:
        file.write('[\n{"event_id": "e1"}\n,{"event_id": \n]\n')
    with pytest.raises(Exception, match="(?i)malformed"):
        files.read_json_arrays(spark, f"{other}/broken.json", CLICKSTREAM_PAYLOAD).collect()
