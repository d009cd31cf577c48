"""The full batch refresh writes every table and its data tests."""

import datetime as dt
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from storefront.operators import history as H
from storefront.operators.quality import failing_events
from storefront.plans import history_jobs as HJ
from storefront.plans import pipeline
from storefront.plans import warehouse as W
from storefront.session import side_by_side
from storefront.sources.tables import RawLayer
from storefront.sources.warehouse_store import WarehouseStore
from tests import fixtures
from tests.compare import diff, rows_of_spark


def test_refresh_writes_all_tables(spark, sf0001, monkeypatch):
    out, from_fact = tempfile.mkdtemp(prefix="refresh-"), fixtures.published_from_fact(monkeypatch)
    paths = pipeline.refresh(spark, sf0001, out)
    # Dates and users come from smaller tables.
    assert sorted(from_fact) == ["fct_daily_summary", "fct_user_browsing", "fct_user_journey", "fct_user_purchases"]
    assert {"fct_events", "fct_daily_summary", "fct_user_purchases", "fct_user_browsing",
            "fct_user_journey", "dim_users", "dim_date", "dim_user_segments",
            "dim_customers_scd2", "customer_profiles_snapshot", "quality_report",
            "product_catalog", "quarantined_events", "quarantined_sessions"} <= set(paths)
    written = spark.read.parquet(paths["fct_daily_summary"]).select(
        *W.daily_summary(spark, sf0001).columns)
    assert diff(rows_of_spark(written), rows_of_spark(W.daily_summary(spark, sf0001))) == []
    report = spark.read.parquet(paths["quality_report"])
    assert report.count() == 34
    assert report.where(F.col("passed") != (F.col("failures") == 0)).count() == 0


def test_actions_run_side_by_side(spark):
    both = threading.Barrier(2)
    with side_by_side(spark) as begin:
        first = begin(both.wait, 30)
        begin(both.wait, 30)
    assert first.result() in (0, 1)
    with pytest.raises(ZeroDivisionError):
        with side_by_side(spark) as begin:
            begin(lambda: 1 / 0)


def test_command_line_runs_a_job(spark, sf0001, capsys):
    from storefront.__main__ import main
    out = tempfile.mkdtemp(prefix="cli-") + "/daily"
    main(["run", "warehouse.daily_summary", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == W.daily_summary(spark, sf0001).count()


FIRST, SECOND = dt.date(2024, 1, 16), dt.date(2024, 3, 20)


def _two_deliveries(spark):
    """Made-up events of a first and a later day; the later ones are published after ``FIRST``."""
    base = tempfile.mkdtemp(prefix="nights-")
    later = dt.datetime(2024, 3, 18, 9)

    def late(row):
        return row[0], row[1] + "b", later, *row[3:]

    clicks = [fixtures.click(1, "e1", "u1", "s1", "page_view", "US", "toys"), fixtures.click(2, "e2", "u2", "s2", "page_view", "CA")]
    txns = [fixtures.txn(3, "t1", "u1", 50.0, "completed", "US")]
    clicks.append(late(fixtures.click(4, "e3", "u3", "s3", "page_view", "US", ts=later)))
    txns += [late(fixtures.txn(i, f"t{i}", "u2", 300.0, "completed", "CA", ts=later)) for i in (5, 6, 7)]
    return fixtures.write_raw(spark, base, clicks, txns)


def _catalog(spark, base, sf0001):
    spark.read.parquet(f"{sf0001}/product_catalog.parquet").write.parquet(f"{base}/product_catalog.parquet")
    return base


def _content(warehouse):
    return {name: sorted(map(repr, rows_of_spark(warehouse.table(name)))) for name in [*pipeline.REPORTED, "quality_report"]}


def test_nights_build_history_and_repeating_one_changes_nothing(spark, sf0001, monkeypatch):
    base = _catalog(spark, _two_deliveries(spark), sf0001)
    warehouse = WarehouseStore(spark, tempfile.mkdtemp(prefix="warehouse-") + "/w")
    with pytest.raises(LookupError):
        warehouse.table("fct_events")
    first = pipeline.nightly(spark, base, warehouse, FIRST)
    reader = warehouse.table("fct_events")
    assert reader.count() == 3
    pipeline.nightly(spark, base, warehouse, SECOND)
    assert reader.count() == 3 and warehouse.table("fct_events").count() == 7

    profiles = [W.profiles_from_fact(warehouse.table("fct_events", run), day)
                for run, day in ((first, FIRST), (warehouse.newest(), SECOND))]
    want = H.snapshot_merge(H.snapshot_merge(None, profiles[0], HJ.midnight(FIRST)), profiles[1], HJ.midnight(SECOND))
    snapshot = warehouse.table("customer_profiles_snapshot")
    assert diff(rows_of_spark(snapshot), rows_of_spark(want)) == []
    versions = {r["customer_id"]: r["count"] for r in snapshot.groupBy("customer_id").count().collect()}
    assert versions == {"u1": 2, "u2": 2, "u3": 1}

    before = _content(warehouse)
    pipeline.nightly(spark, base, warehouse, SECOND)
    assert _content(warehouse) == before

    # A run that is stopped leaves the tables of the one before.
    monkeypatch.setattr(HJ, "snapshot_tests", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        pipeline.nightly(spark, base, warehouse, dt.date(2024, 3, 21))
    assert _content(warehouse) == before


def test_quality_report_counts_planted_faults(spark, sf0001):
    """Rows damaged for the test: a missing user and session, a repeated event, a negative amount."""
    base = tempfile.mkdtemp(prefix="faults-")
    clicks = [fixtures.click(1, "e1", None, "s1", "page_view", "US"), fixtures.click(2, "e2", "u1", None, "page_view", "US"),
              fixtures.click(3, "e3", "u1", "s1", "page_view", "US"), fixtures.click(4, "e3", "u1", "s1", "page_view", "US")]
    txns = [fixtures.txn(5, "t1", "u1", -5.0, "completed", "US"), fixtures.txn(6, "t2", "u1", None, "completed", "US")]
    base = _catalog(spark, fixtures.write_raw(spark, base, clicks, txns), sf0001)
    report = {(r["table_name"], r["check_name"], r["column_name"]): r["failures"]
              for r in HJ.full_quality_report(spark, base).collect()}
    want = {("stg_clickstream", "not_null", "user_id"): 1, ("stg_clickstream", "not_null", "session_id"): 1,
            ("stg_clickstream", "unique", "event_id"): 1, ("stg_transactions", "not_null", "amount"): 1,
            ("fct_events", "revenue_non_negative", "revenue"): 1, ("fct_events", "not_null", "revenue"): 1}
    assert {k: v for k, v in report.items() if v and k in want} == want
    assert RawLayer(spark, base, dt.datetime(2024, 1, 15)).clickstream.count() == 0


def test_failing_events_are_quarantined_once(spark, sf0001):
    """Events that lack a user, a session or a time, made up for the test."""
    clicks = [fixtures.click(1, "e1", None, "s1", "page_view", "US"), fixtures.click(2, "e1", "u1", None, "page_view", "US"),
              fixtures.click(3, "e2", "u1", "s1", "page_view", "US"), fixtures.click(4, "e3", "u1", "s1", "page_view", "US", ts=None),
              fixtures.click(5, None, None, "s1", "page_view", "US"), fixtures.click(6, "e4", "u1", None, "page_view", "US"),
              fixtures.click(7, "old", None, "s1", "page_view", "US"), fixtures.click(8, "e5", "", "s1", "page_view", "US")]
    base = fixtures.write_raw(spark, tempfile.mkdtemp(prefix="failing-"), clicks, [], bad_events=["old"])
    _catalog(spark, base, sf0001)
    out = tempfile.mkdtemp(prefix="failing-") + "/w"
    new = pipeline.quarantine_failing(spark, base, out, dt.date(2025, 1, 1))
    day = dt.date(2025, 1, 1)
    assert sorted(map(tuple, new.collect())) == [
        ("e1", "missing_user_id", day), ("e3", "missing_event_timestamp", day), ("e4", "missing_session_id", day)]
    tests = {r["column_name"]: r["failures"] for r in spark.read.parquet(f"{out}/tests/quality_report").where(
        "table_name = 'stg_clickstream' AND check_name = 'not_null'").collect()}
    # What is left lacks its event id too.
    assert tests == {"event_id": 1, "user_id": 1, "session_id": 0, "event_timestamp": 0}
    again = pipeline.quarantine_failing(spark, base, out + "2", bad_events=spark.read.parquet(f"{out}/raw/quarantined_events"))
    assert again.count() == 0 and spark.read.parquet(f"{out}2/raw/quarantined_events").count() == 4


def test_deliveries_that_lack_nothing_are_not_grouped(spark):
    """Made-up deliveries, few of which lack their user."""
    rows = spark.range(1000).selectExpr("string(id) AS event_id", "if(id % 500 = 0, NULL, 'u') AS user_id",
                                        "if(id < 0, NULL, 's') AS session_id", "if(id < 0, NULL, now()) AS event_timestamp")
    kept = failing_events(rows, dt.date(2025, 1, 1)).localCheckpoint()
    assert sorted(r["event_id"] for r in kept.collect()) == ["0", "500"]
    plan = failing_events(rows, dt.date(2025, 1, 1))._jdf.queryExecution().optimizedPlan().toString()
    assert " OR " in plan[plan.index("Filter", plan.index("Aggregate")):]
