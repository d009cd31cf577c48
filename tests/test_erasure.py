"""Account deletion: erased customers are nowhere, all other rows stay, and reruns change nothing.

Tickets and messages with odd texts are made up for the tests.
"""

import tempfile
import threading
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from storefront.plans import erasure as E
from storefront.plans import pipeline
from storefront.sources.tables import read_table
from storefront.sources.warehouse_store import WarehouseStore


def _bag(df):
    return Counter(map(str, df.select(*sorted(df.columns)).collect()))


def test_who_asks_for_deletion(spark):
    rows = [("a", "Delete my account"), ("b", "\t re: DELETE my account\r\n"), ("c", "delete my accounts"), ("", "delete my account"),
            (None, "delete my account"), ("d", None), ("a", "delete my account"), ("e", "delete  my account")]
    found = E.leaving_users(spark.createDataFrame(rows, "user_id string, subject string")).collect()
    assert sorted(r[0] for r in found) == ["a", "b"]


def test_messages_that_name_a_user(spark):
    texts = ['{"user_id":"u1"}', '{"user_id":"u10"}', '{"user_id": u1}', 'broken "u1', 'broken " x"u1" "', '"u1"', "", None,
             '{"note":"about u1"}', '{"id":"a"b"}', '{"id":"a"c"}', '"a"', '{"x":"u1","y":"u1"}']
    users = ["u1", 'a"b', "(u.*"]
    rows = [(str(i), "t", x) for i, x in enumerate(texts)]
    left = E.without_mentions(spark.createDataFrame(rows + rows[:2], "message_id string, topic string, data string"),
                              spark.createDataFrame([(u,) for u in users], "user_id string")).collect()
    want = [r for r in rows + rows[:2] if not any(f'"{u}"' in (r[2] or "") for u in users)]
    assert sorted(map(tuple, left), key=str) == sorted(want, key=str) and 0 < len(want) < len(rows)


def test_erasure_leaves_no_trace_and_can_be_repeated(spark, sf001, monkeypatch):
    warehouse = WarehouseStore(spark, tempfile.mkdtemp(prefix="erasure-") + "/warehouse")
    first = E.load(spark, sf001, warehouse)
    users = {r[0] for r in E.leaving_users(read_table(spark, sf001, "support_tickets")).collect()}
    assert users

    # Cut short before the marts are built, nothing has changed.
    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(pipeline, "refresh", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            E.erase(spark, warehouse)
    assert warehouse.newest() == first

    report = {r["store"]: r for r in E.erase(spark, warehouse).collect()}
    assert set(report) == {*E.CUSTOMER_TABLES, E.MESSAGES}
    for name, column in E.CUSTOMER_TABLES.items():
        old, new = warehouse.table(name, first), warehouse.table(name)
        assert _bag(new) == _bag(old.where(F.col(column).isNull() | ~F.col(column).isin(*users)))
        assert (report[name]["rows_before"], report[name]["rows_after"]) == (old.count(), new.count())
        assert report[name]["rows_deleted"] == old.where(F.col(column).isin(*users)).count()
    assert report["support_tickets"]["rows_deleted"] > 0

    for name in warehouse.paths():
        table = warehouse.table(name)
        for column in {"user_id", "customer_id"} & set(table.columns):
            assert table.where(F.col(column).isin(*users)).isEmpty(), name
    assert E.superseded(warehouse) == [f"{warehouse.root}/{first}"]

    again, run = E.erase(spark, warehouse).collect(), warehouse.newest()
    assert all(r["rows_deleted"] == 0 and r["rows_before"] == report[r["store"]]["rows_after"] for r in again)
    assert len(again) == 5 and warehouse.newest() == run


def test_tables_are_loaded_at_the_same_time(spark, sf0001, monkeypatch):
    both, write, seen = threading.Barrier(2), DataFrameWriter.parquet, []

    def parquet(self, path, *args, **kwargs):
        if "clickstream_events" in path or "transaction_events" in path:
            seen.append(both.wait(60))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    warehouse = WarehouseStore(spark, tempfile.mkdtemp(prefix="loading-") + "/warehouse")
    E.load(spark, sf0001, warehouse)
    assert sorted(seen) == [0, 1]
    assert warehouse.table("transaction_events").count() == read_table(spark, sf0001, "transaction_events").count()
