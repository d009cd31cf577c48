"""Both sides of every segment threshold, and quarantine edge cases.

All users, sessions and amounts are made up for the test.
"""

import datetime as dt
import tempfile

import pytest

from storefront.operators import marts as M
from storefront.operators.staging import apply_quarantine
from storefront.plans import warehouse as W
from tests.fixtures import click, write_raw

AS_OF = dt.date(2024, 4, 30)


def _at(days_before: int) -> dt.datetime:
    return dt.datetime.combine(AS_OF - dt.timedelta(days=days_before), dt.time(12))


@pytest.fixture(scope="module")
def fact(spark):
    rows, n = [], [0]

    def add(user, etype, days, price=None, category="toys"):
        n[0] += 1
        rows.append(click(n[0], f"e{n[0]}", user, f"s_{user}", etype, "US", category, price,
                          1 if price is not None else None, ts=_at(days)))

    def buys(user, prices, last_days):
        for i, p in enumerate(prices):
            add(user, "purchase", last_days + (len(prices) - 1 - i), p)

    buys("hv_edge", [100.0, 50.0, 50.0], 30)
    buys("hv_late", [100.0, 50.0, 50.0], 31)
    buys("hv_poor", [100.0, 50.0, 49.99], 30)
    buys("act_60", [10.0, 10.0], 60)
    buys("act_61", [10.0, 10.0], 61)
    buys("one_90", [10.0], 90)
    buys("one_91", [10.0], 91)
    buys("big_999", [999.99], 10)
    buys("big_1000", [1000.0], 10)
    for user, views in (("v9", 9), ("v10", 10), ("v49", 49), ("v50", 50)):
        for _ in range(views):
            add(user, "page_view", 5)
    for user, views in (("b19", 19), ("c20", 20), ("c21", 21), ("c100", 100), ("c101", 101)):
        buys(user, [5.0], 40)
        for _ in range(views):
            add(user, "page_view", 5)
    base = write_raw(spark, tempfile.mkdtemp(prefix="edges-"), rows, [])
    return W.event_fact(spark, base).cache()


def test_purchase_segments(fact):
    got = {r.user_id: r.customer_segment for r in M.fct_user_purchases(fact, AS_OF).collect()}
    assert {k: got[k] for k in ("hv_edge", "hv_late", "hv_poor", "act_60", "act_61", "one_90",
                                "one_91")} == {
        "hv_edge": "High Value", "hv_late": "Active", "hv_poor": "Active", "act_60": "Active",
        "act_61": "Regular", "one_90": "Regular", "one_91": "At Risk"}


def test_browsing_segments(fact):
    got = {r.user_id: r.browsing_segment for r in M.fct_user_browsing(fact, AS_OF).collect()}
    assert {k: got[k] for k in ("v9", "v10", "v49", "v50")} == {
        "v9": "Light Browser", "v10": "Regular Browser", "v49": "Regular Browser",
        "v50": "Heavy Browser"}


def test_user_segments_and_profiles(fact):
    seg = M.dim_user_segments(M.fct_user_purchases(fact, AS_OF), M.fct_user_browsing(fact, AS_OF),
                              AS_OF)
    got = {r.user_id: r.user_segment for r in seg.collect()}
    assert {k: got[k] for k in ("hv_edge", "b19", "c20", "v9", "v10", "one_91")} == {
        "hv_edge": "VIP Customer", "b19": "Buyer", "c20": "Engaged Buyer",
        "v9": "Casual Browser", "v10": "Active Browser", "one_91": "Buyer"}
    prof = {r.customer_id: r for r in M.stg_customer_profiles(seg, AS_OF).collect()}
    assert {k: prof[k].conversion_rate_pct for k in ("c20", "c21", "c100", "c101")} == {
        "c20": 5.0, "c21": 4.76, "c100": 1.0, "c101": 0.99}
    assert {k: prof[k].conversion_profile for k in ("c20", "c21", "c100", "c101")} == {
        "c20": "High Converter", "c21": "Medium Converter", "c100": "Medium Converter",
        "c101": "Low Converter"}
    assert {k: prof[k].value_tier for k in ("hv_edge", "hv_poor", "big_999", "big_1000")} == {
        "hv_edge": "Medium", "hv_poor": "Low", "big_999": "Medium", "big_1000": "High"}
    assert {k: prof[k].activity_status for k in ("hv_edge", "hv_late", "one_90", "one_91", "v9")} == {
        "hv_edge": "Active", "hv_late": "Lapsed", "one_90": "Lapsed", "one_91": "Inactive",
        "v9": "Inactive"}


def test_quarantine_edges(spark):
    clicks = spark.createDataFrame(
        [("a", "s1"), ("b", "s2"), (None, "s3"), ("c", None), (None, None), ("A", "s4"), ("a ", "s5")],
        "event_id string, session_id string")
    events = spark.createDataFrame([("a",), ("a",), (None,)], "event_id string")
    sessions = spark.createDataFrame([("s2",), (None,), ("s3",)], "session_id string")
    kept = sorted(map(tuple, apply_quarantine(clicks, events, sessions).collect()), key=repr)
    assert kept == sorted([("c", None), (None, None), ("A", "s4"), ("a ", "s5")], key=repr)
    empty = spark.createDataFrame([], "event_id string")
    assert apply_quarantine(clicks, empty, None).count() == clicks.count()


def test_session_transitions_across_partitions(spark):
    import collections
    import random

    from storefront.operators.analytics import session_transitions
    rnd = random.Random(7)
    types = ["page_view", "add_to_cart", "search", "purchase", None]
    rows = []
    # Made-up sessions: one very large session and a few small ones.
    for sid, size in (("big", 400), ("s1", 3), ("s2", 1), ("s3", 7)):
        for i in range(size):
            rows.append(("sub", f"m-{sid}-{i}", dt.datetime(2024, 1, 1), "{}",
                         f"e-{sid}-{i:04d}", "u", sid, dt.datetime(2024, 1, 1, 0, 0, 0) +
                         dt.timedelta(seconds=rnd.randint(0, 300)), rnd.choice(types)))
    stg = spark.createDataFrame(rows, "subscription_name string, message_id string, "
                                "publish_time timestamp, pubsub_attributes string, event_id string, "
                                "user_id string, session_id string, event_timestamp timestamp, "
                                "event_type string")
    got = {(r.from_event_type, r.to_event_type): (r.transitions, r.sessions)
           for r in session_transitions(stg, partitions=6).collect()}
    by_session = collections.defaultdict(list)
    for r in rows:
        by_session[r[6]].append((r[7], r[4], r[1], r[8]))
    counts, sessions = collections.Counter(), collections.defaultdict(set)
    for sid, evs in by_session.items():
        evs.sort(key=lambda e: (e[0], e[1], e[2]))
        for a, b in zip(evs, evs[1:]):
            counts[(a[3], b[3])] += 1
            sessions[(a[3], b[3])].add(sid)
    assert got == {k: (v, len(sessions[k])) for k, v in counts.items()}


def test_consecutive_pairs_with_a_hot_key(spark):
    import random

    from storefront.operators.analytics import consecutive_pairs
    rnd = random.Random(11)
    # Made-up purchases: one buyer with most of the rows, a few small buyers.
    rows = [(u, i, rnd.randint(0, 10 ** 6)) for u, n in (("hot", 500), ("b", 4), ("c", 1), ("d", 9))
            for i in range(n)]
    df = spark.createDataFrame(rows, "user_id string, seq int, t long")
    got = sorted(map(tuple, consecutive_pairs(df, "user_id", ["t", "seq"], ["t"], partitions=7)
                     .select("user_id", "prev_t", "t").collect()))
    want = []
    for u in {r[0] for r in rows}:
        seq = sorted((r[2], r[1]) for r in rows if r[0] == u)
        want += [(u, a[0], b[0]) for a, b in zip(seq, seq[1:])]
    assert got == sorted(want)
