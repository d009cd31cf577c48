"""Approximate queries against exact brute-force values, within their error bounds."""

import collections
import math
import os

import pytest
from pyspark.sql import functions as F

from storefront.plans import reports as R
from storefront.plans import warehouse as W


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_daily_distinct_estimates_within_five_percent(spark, base):
    fact = W.event_fact(spark, base).where(F.col("event_date").isNotNull())
    exact = {r.event_date: r for r in fact.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"),
        F.countDistinct("session_id").alias("sessions")).collect()}
    got = R.daily_active_users_estimate(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r.event_date]
        assert r.events == e.events
        for est, true in ((r.users_estimate, e.users), (r.sessions_estimate, e.sessions)):
            assert (est == 0) == (true == 0)
            assert abs(est - true) <= 0.05 * true


def test_primary_country_within_tolerance(spark, base):
    fact = W.event_fact(spark, base).where(F.col("user_id").isNotNull())
    counts = collections.defaultdict(collections.Counter)
    for r in fact.select("user_id", "country").collect():
        counts[r.user_id][r.country] += 1
    got = R.primary_country_estimate(spark, base).collect()
    assert len(got) == len(counts)
    for r in got:
        c = counts[r.user_id]
        n = sum(c.values())
        assert r.events == n
        assert c[r.primary_country] >= max(c.values()) - math.floor(0.01 * n)


def test_top_products_within_bounds(spark, base):
    views = W.staged_clicks(spark, base).where(
        (F.col("event_type") == "page_view") & F.col("product_id").isNotNull())
    exact = {r.product_id: r.n for r in views.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    k = 100
    e = 0.001 * total
    got = R.top_viewed_products(spark, base, k).collect()
    assert len(got) == min(k, len(exact))
    assert len({r.product_id for r in got}) == len(got)
    kth = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
    returned = {r.product_id for r in got}
    for r in got:
        assert abs(r.views_estimate - exact[r.product_id]) <= e
        assert exact[r.product_id] >= kth - 2 * e
    for pid, n in exact.items():
        if n > kth + 2 * e:
            assert pid in returned
    ranked = sorted(got, key=lambda r: (-r.views_estimate, r.product_id))
    assert [r.rank for r in ranked] == list(range(1, len(got) + 1))


def test_percentile_ranks_within_bounds(spark, base):
    latest = R.latest_transactions(spark, base).where(
        (F.col("status") == "completed") & F.col("amount").isNotNull())
    by_month = collections.defaultdict(list)
    for r in latest.select(F.date_format("timestamp", "yyyy-MM").alias("m"), "amount").collect():
        by_month[r.m].append(r.amount)
    got = R.order_value_percentiles(spark, base).collect()
    assert {r.year_month for r in got} == set(by_month)
    for r in got:
        values = sorted(by_month[r.year_month])
        n = len(values)
        assert r.transactions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            slack = max(1, 0.01 * n)
            assert lo - slack <= q * n <= hi + slack, (r.year_month, q)
