"""Archives: what is written is read back, and conditions skip payloads."""

import base64
import glob
import gzip
import hashlib
import io

import pytest

from storefront.llm import warc
from storefront.session import run_dir

PAGES = [(3, "http://a/3", "same"), (1, "http://a/1", "same"), (2, None, None), (4, "http://a/\r\n4", ""),
         (5, "http://b/5", "WARC/1.1\r\n\r\nüñ🙂" * 1000), (6, "http://b/6", "x" * 2_000_000), (7, "u", "same")]


@pytest.fixture(scope="module")
def archive(spark):
    warc.register(spark)
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    folder = run_dir(spark, "archive")
    warc.records(pages).write.format("warc").mode("append").save(folder)
    return folder


def test_round_trip(spark, archive):
    rows = {r["record_id"]: r for r in spark.read.format("warc").load(archive).collect()}
    first = {}
    for key, _, html in sorted(PAGES, key=lambda p: p[0]):
        first.setdefault(html or "", key)
    assert len(rows) == len(PAGES)
    for key, _, html in PAGES:
        row, data = rows[f"<urn:page:{key}>"], (html or "").encode()
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row["payload_bytes"] == str(len(data))
        if first[html or ""] == key:
            assert (row["record_type"], bytes(row["payload"]), row["refers_to"]) == ("response", data, None)
        else:
            assert (row["record_type"], row["payload"], row["refers_to"]) == (
                "revisit", None, f"<urn:page:{first[html or '']}>")


def test_conditions_are_applied_to_headers(spark, archive):
    read = spark.read.format("warc").load(archive)
    assert read.where("record_type = 'revisit'").count() == 3
    assert read.where("record_id IN ('<urn:page:5>', '<urn:page:9>')").count() == 1
    assert read.where("refers_to IS NULL AND payload_bytes = '4'").count() == 1
    assert spark.read.format("warc").option("payload", "false").load(archive).where("payload IS NULL").count() == 7
    schema = spark.read.format("warc").load(archive).schema
    reader = warc.WarcReader(archive, schema, payload=True)
    assert not list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit")]))
    assert sum(1 for part in reader.partitions() for _ in reader.read(part)) == 3


def test_records_are_gzip_members(archive):
    for name in glob.glob(f"{archive.removeprefix('file:')}/*.warc.gz"):
        with gzip.open(name) as file:
            data = file.read()
        assert not data or data.startswith(b"WARC/1.1\r\n")


def test_empty_table_and_smallest_size(spark):
    warc.register(spark)
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    types = [r["record_type"] for r in warc.records(pages, least_bytes=5).collect()]
    assert types == ["response"] * len(PAGES)
    folder = run_dir(spark, "archive")
    warc.records(pages.limit(0)).write.format("warc").mode("append").save(folder)
    assert spark.read.format("warc").load(folder).count() == 0


# Records as other tools write them; their texts are made up for the test.
FOREIGN = [
    (b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Type: application/warc-fields\r\n", b"software: x\r\n"),
    (b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: http://a/\r\n b\r\nContent-Type: application/http; msgtype=response\r\n",
     b"HTTP/1.1 200 OK\r\nX: WARC/1.0\r\n\r\nbody\r\n\r\nWARC/1.0\r\n"),
    (b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: file:\xff\r\nContent-Type: text/plain\r\n", b"a\r\n\r\nb"),
    (b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: text/dns\r\n", b"dns\r\n\r\nx"),
    (b"WARC/1.0\r\nWARC-Type: revisit\r\nContent-Type: application/http\r\n", b"HTTP/1.1 200 OK\r\n\r\n"),
]


def test_reads_archives_of_other_writers(spark):
    warc.register(spark)
    folder = run_dir(spark, "foreign").removeprefix("file:")
    records = [head + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n" for head, block in FOREIGN]
    want = [("warcinfo", None, b"software: x\r\n"), ("response", "http://a/ b", b"body\r\n\r\nWARC/1.0\r\n"),
            ("resource", "file:\ufffd", b"a\r\n\r\nb"), ("response", None, b"dns\r\n\r\nx"), ("revisit", None, None)]
    spark.createDataFrame([("x",)], "x string").write.text(folder)
    for name, data in (("plain.warc", b"".join(records)), ("members.warc.gz", b"".join(map(gzip.compress, records))),
                       ("whole.warc.gz", gzip.compress(b"".join(records))), ("empty.warc", b""),
                       ("sized.warc.gz", b"".join(map(warc.gzip_member, records))),
                       ("mixed.warc.gz", warc.gzip_member(records[0]) + gzip.compress(b"".join(records[1:]))),
                       ("written-lost.warc.gz", gzip.compress(records[0]))):
        with open(f"{folder}/{name}", "wb") as file:
            file.write(data)
    read = spark.read.format("warc").load(f"{folder}/members.warc.gz").collect()
    assert [(r["record_type"], r["target_uri"], r["payload"] and bytes(r["payload"])) for r in read] == want
    found = [(r["record_type"], r["target_uri"], r["payload"] and bytes(r["payload"]))
             for r in spark.read.format("warc").load(folder).collect()]
    assert sorted(found, key=str) == sorted(want * 5, key=str)
    assert spark.read.format("warc").load(folder).where("record_type = 'resource'").count() == 5


def test_payloads_passed_over_are_not_unpacked():
    record = {"record_type": "response", "record_id": "<urn:page:1>", "payload": bytes(range(256)) * 1000}
    whole = warc.member(record)
    # The second half of the first record is deliberately damaged.
    damaged = whole[:len(whole) // 2] + b"\xff" * (len(whole) - len(whole) // 2)
    found = [(h["warc-record-id"], block if i else None)
             for i, (h, block) in enumerate(warc.stored_records(io.BytesIO(damaged + whole)))]
    assert [i for i, _ in found] == ["<urn:page:1>"] * 2
    assert found[1][1]().endswith(record["payload"]) and gzip.decompress(whole).count(b"WARC-Date") == 1
