"""Snapshots, surrogate keys, intervals and period-end profiles."""

import datetime as dt
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from storefront.operators import history as H
from storefront.operators.profiles import period_end_profiles
from storefront.plans import history_jobs as HJ
from storefront.plans import warehouse as W
from storefront.sources.snapshot_store import SnapshotStore
from tests.compare import diff, rows_of_spark

PROFILE_SCHEMA = ("customer_id string, profile_date date, current_segment string, "
                  "purchase_segment string, browsing_segment string, value_tier string, "
                  "activity_status string, conversion_profile string, total_purchases bigint, "
                  "total_revenue double, total_page_views bigint, conversion_rate_pct double")


def _profiles(spark, day, rows):
    return spark.createDataFrame(
        [(cid, day, seg, None, None, tier, "Active", "Low Converter", n, 1.0, 1, 0.0)
         for cid, seg, tier, n in rows], PROFILE_SCHEMA)


def test_snapshot_cases(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="snap-") + "/s")
    runs = [
        (dt.date(2024, 1, 31), [("a", "Buyer", "Low", 1), ("b", "Buyer", "Low", 1),
                                ("c", "Buyer", "Low", 1)]),
        # a: tracked change to NULL; b: untracked change only; c: vanished; d: new
        (dt.date(2024, 2, 29), [("a", None, "Low", 1), ("b", "Buyer", "Low", 7),
                                ("d", "Buyer", "High", 1)]),
        # a: back to its first value (A -> B -> A)
        (dt.date(2024, 3, 31), [("a", "Buyer", "Low", 1), ("b", "Buyer", "Low", 7),
                                ("d", "Buyer", "High", 1)]),
    ]
    for day, rows in runs:
        store.write(H.snapshot_merge(store.latest(), _profiles(spark, day, rows),
                                     dt.datetime.combine(day, dt.time())))
    snap = store.latest()
    by = {}
    for r in snap.collect():
        by.setdefault(r.customer_id, []).append(r)
    assert len(by["a"]) == 3 and len(by["b"]) == 1 and len(by["c"]) == 1 and len(by["d"]) == 1
    assert by["b"][0].total_purchases == 1  # untracked change keeps the stored metrics
    assert by["c"][0].valid_to is None  # a vanished key stays open
    assert sum(r.valid_to is None for rs in by.values() for r in rs) == 4
    a = sorted(by["a"], key=lambda r: r.valid_from)
    assert [r.current_segment for r in a] == ["Buyer", None, "Buyer"]
    assert a[0].valid_to == a[1].valid_from and a[1].valid_to == a[2].valid_from
    # repeating the last run changes nothing
    before = rows_of_spark(snap)
    day, rows = runs[-1]
    store.write(H.snapshot_merge(store.latest(), _profiles(spark, day, rows),
                                 dt.datetime.combine(day, dt.time())))
    assert diff(rows_of_spark(store.latest()), before) == []
    assert len({r.scd_id for r in snap.collect()}) == snap.count()


def test_surrogate_keys_equal_global_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 1000).cast("string").alias("k"), (F.col("id") % 13).alias("d"))
    keyed = H.assign_surrogate_keys(df, ["k", "d"], "key", partitions=5)
    want = df.withColumn("key", F.row_number().over(Window.orderBy("k", "d")).cast("bigint"))
    got = sorted(map(tuple, keyed.select("k", "d", "key").collect()))
    assert got == sorted(map(tuple, want.collect()))


def test_period_end_profiles_equal_per_day_profiles(spark, sf0001):
    fact = W.event_fact(spark, sf0001)
    days = [dt.date(2024, 3, 31), dt.date(2024, 8, 31), dt.date(2024, 12, 31)]
    one_pass = period_end_profiles(fact, days)
    per_day = None
    for d in days:
        p = HJ.profiles_up_to(fact, d)
        per_day = p if per_day is None else per_day.unionByName(p)
    assert diff(rows_of_spark(one_pass), rows_of_spark(per_day)) == []


def test_monthly_history_invariants(spark, sf0001):
    snap = HJ.monthly_snapshots(spark, sf0001)
    rows = snap.collect()
    by = {}
    for r in rows:
        by.setdefault(r.customer_id, []).append(r)
    for versions in by.values():
        versions.sort(key=lambda r: r.valid_from)
        assert sum(v.valid_to is None for v in versions) == 1
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from
    intervals = HJ.history_intervals(spark, sf0001).collect()
    assert len(intervals) == len(rows)


def test_latest_per_key_and_newest_by_struct_agree(spark, sf0001):
    txns = W.staged_transactions(spark, sf0001)
    order = [F.col("timestamp").desc(), F.col("publish_time").desc(), F.col("message_id").desc()]
    a = H.latest_per_key(txns, ["transaction_id"], order)
    b = H.newest_by_struct(txns, ["transaction_id"],
                           [F.col("timestamp"), F.col("publish_time"), F.col("message_id")])
    assert diff(rows_of_spark(a), rows_of_spark(b)) == []


def test_snapshot_store_skips_an_incomplete_version(spark):
    import os
    root = tempfile.mkdtemp(prefix="snap-crash-") + "/s"
    store = SnapshotStore(spark, root)
    day = dt.date(2024, 1, 31)
    first = H.snapshot_merge(None, _profiles(spark, day, [("a", "Buyer", "Low", 1)]),
                             dt.datetime.combine(day, dt.time()))
    store.write(first)
    os.makedirs(f"{root}/version=00000002")  # a run that died before finishing
    assert store.versions() == [1]
    day2 = dt.date(2024, 2, 29)
    store.write(H.snapshot_merge(store.latest(), _profiles(spark, day2, [("a", "VIP Customer", "Low", 1)]),
                                 dt.datetime.combine(day2, dt.time())))
    assert store.versions() == [1, 3]
    assert store.latest().count() == 2


def test_customer_history_equals_general_interval_operators(spark, sf0001):
    profiles = W.customer_profiles(spark, sf0001, dt.date(2025, 1, 1))
    hist = H.dim_customers_scd2(profiles, dt.datetime(2025, 1, 1))
    current = profiles.select("customer_id", "profile_date", *H.PROFILE_COLUMNS)
    versions = current.unionByName(H.backfill_prior_version(current)) \
        .withColumnRenamed("profile_date", "effective_date")
    general = H.scd2_intervals(versions).select(
        "customer_id", "effective_date", "expiration_date", "is_current", *H.PROFILE_COLUMNS)
    got = hist.select(*general.columns)
    assert diff(rows_of_spark(got), rows_of_spark(general)) == []
    keys = [r.customer_key for r in hist.orderBy("customer_id", "effective_date").collect()]
    assert keys == list(range(1, len(keys) + 1))


def test_segment_transitions_equal_a_plain_count(spark):
    # Versions of three made-up customers; a missing segment is one of its own.
    versions = {"c1": ["A", "B", "A", "B"], "c2": ["A", "B", None], "c3": ["B"]}
    rows = [(c, i, s) for c, own in versions.items() for i, s in enumerate(own)]
    got = H.segment_transitions(spark.createDataFrame(rows[::-1], "customer_id string, valid_from int, current_segment string"))
    pairs = [(c, a, b) for c, own in versions.items() for a, b in zip(own, own[1:])]
    want = {(a, b, sum(p[1:] == (a, b) for p in pairs), len({p[0] for p in pairs if p[1:] == (a, b)})) for _, a, b in pairs}
    assert set(map(tuple, got.collect())) == want
