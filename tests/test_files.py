"""CSV round trips and flattening with awkward cells."""

import datetime as dt
import glob
import tempfile

from storefront.schemas import TRANSACTION_PAYLOAD
from storefront.sources import files


def test_csv_round_trip_with_awkward_cells(spark):
    # Made-up rows: commas, doubled quotes, line breaks, surrounding spaces, NULLs.
    rows = [
        ("t1", "u1", dt.datetime(2024, 1, 1, 0, 0, 0, 123456), 1.5, "USD", "card", "Completed ",
         '[{"product_id":"p","quantity":1,"price":8.605}]', "1 Main St,\nFlat \"B\"", " DE"),
        ("t2", "u2", None, None, None, None, None, None, None, None),
        ("t3", "u3", dt.datetime(2024, 12, 31, 23, 59, 59), -3.25, "usd", "x", "ok", "[]",
         "Straße 5, Köln", "DE"),
    ]
    df = spark.createDataFrame(rows, TRANSACTION_PAYLOAD)
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    files.write_csv(df, path)
    back = files.read_csv_records(spark, path, TRANSACTION_PAYLOAD)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_flatten_spreads_structs_and_keeps_arrays(spark):
    df = spark.createDataFrame(
        [("p1", {"brand": "B", "5g": True}, ["x", "y"]), ("p2", None, []), ("p3", None, None)],
        "product_id string, attributes struct<brand:string,`5g`:boolean>, tags array<string>")
    flat = files.flatten_records(df)
    assert flat.columns == ["product_id", "attributes_brand", "attributes_5g", "tags"]
    path = tempfile.mkdtemp(prefix="seed-") + "/c"
    files.write_csv(flat, path)
    back = files.load_seed(spark, path, {"attributes_5g": "boolean"})
    got = sorted(map(tuple, back.collect()), key=repr)
    assert got == sorted([("p1", "B", True, '["x","y"]'), ("p2", None, None, "[]"),
                          ("p3", None, None, None)], key=repr)


def test_read_json_records_array_and_lines(spark):
    import json
    import os
    from storefront.schemas import CLICK_PROPERTIES
    from pyspark.sql.types import StringType, StructField, StructType
    schema = StructType([StructField("event_id", StringType()), StructField("properties", CLICK_PROPERTIES)])
    # Made-up records.
    records = [{"event_id": "e1", "properties": {"price": 9.5, "quantity": 2}},
               {"event_id": "e2", "properties": None}, {"event_id": None}]
    folder = tempfile.mkdtemp(prefix="json-")
    with open(os.path.join(folder, "array.json"), "w") as f:
        json.dump(records, f, indent=2)
    lines = tempfile.mkdtemp(prefix="jsonl-")
    with open(os.path.join(lines, "lines.json"), "w") as f:
        f.write("\n".join(json.dumps(r) for r in records))
    for path, jl in ((folder, False), (lines, True)):
        rows = sorted(files.read_json_records(spark, path, schema, json_lines=jl).collect(), key=repr)
        assert [r.event_id for r in rows] == sorted(["e1", "e2", None], key=repr)
        e1 = [r for r in rows if r.event_id == "e1"][0]
        assert (e1.properties.price, e1.properties.quantity) == (9.5, 2)


def test_write_table_layout(spark):
    import os
    from storefront.sources.layout import write_table
    df = spark.createDataFrame([(dt.date(2024, 1, d % 3 + 1), f"u{d % 7}", d) for d in range(60)],
                               "event_date date, user_id string, n int")
    path = tempfile.mkdtemp(prefix="mart-") + "/t"
    write_table(df, path, ["event_date"], ["user_id"], {"grain": "event"})
    assert sorted(x for x in os.listdir(path) if x.startswith("event_date=")) == [
        "event_date=2024-01-01", "event_date=2024-01-02", "event_date=2024-01-03"]
    assert spark.read.json(f"{path}/_labels").collect()[0].grain == "event"
    back = spark.read.parquet(path)
    assert back.count() == 60 and back.where("event_date = '2024-01-02'").count() == 20


def test_partition_folders_are_written_in_one_pass(spark):
    """The input is computed once, and a large date is dealt out to several tasks."""
    from storefront.sources.layout import write_table
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "if(id % 100 = 0, date'2024-01-02', date'2024-01-01') AS event_date", "sha2(string(id), 256) AS user_id")
    path = tempfile.mkdtemp(prefix="once-") + "/t"
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "256k")
    try:
        write_table(rows.mapInArrow(counted, rows.schema), path, ["event_date"], ["user_id"])
    finally:
        spark.conf.set(setting, before)
    assert computed.value == 40_000
    written = spark.read.parquet(path)
    assert written.count() == 40_000 and written.select("user_id").distinct().count() == 40_000
    assert len(glob.glob(f"{path}/event_date=2024-01-01/part-*")) > 1
    assert len(glob.glob(f"{path}/event_date=2024-01-02/part-*")) >= 1
    for name in glob.glob(f"{path}/event_date=2024-01-01/part-*"):
        users = [r[0] for r in spark.read.parquet(name).collect()]
        assert users == sorted(users)
