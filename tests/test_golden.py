"""A golden fixture whose results were worked out by hand from the rules."""

import datetime as dt
import tempfile

import pytest

from storefront.operators import history as H
from storefront.operators import marts as M
from storefront.plans import warehouse as W
from tests.fixtures import golden

AS_OF = dt.date(2024, 1, 31)


@pytest.fixture(scope="module")
def base(spark):
    return golden(spark, tempfile.mkdtemp(prefix="golden-"))


@pytest.fixture(scope="module")
def fact(spark, base):
    return W.event_fact(spark, base).cache()


def test_fact_rows_purchases_and_revenue(fact):
    rows = fact.collect()
    assert len(rows) == 16
    assert sum(r.is_purchase for r in rows) == 6
    assert round(sum(r.revenue for r in rows), 2) == 1904.42


def test_daily_summary(fact):
    got = {r.country: tuple(r)[2:] for r in M.fct_daily_summary(fact).collect()}
    assert got == {
        "CA": (3, 1, 1, 1, 0, 1, 49.99, 1, 0.0, None, 49.99),
        "FR": (1, 1, 0, 0, 0, 1, 299.5, 1, None, None, 299.5),
        "UK": (3, 2, 1, 1, 0, 1, 449.95, 1, 0.0, None, 449.95),
        "US": (7, 3, 1, 2, 1, 3, 1104.98, 2, 50.0, 300.0, 368.33),
        "XX": (2, 1, 1, 0, 1, 0, 0.0, 0, None, 0.0, None),
    }


def test_user_purchases(fact):
    got = {r.user_id: r for r in M.fct_user_purchases(fact, AS_OF).collect()}
    assert set(got) == {"u1", "u2", "u4", "u5", "u8"}
    u1 = got["u1"]
    assert (u1.total_purchases, u1.total_revenue, u1.avg_order_value, u1.customer_segment) == \
        (2, 1029.98, 514.99, "Active")
    assert all(r.days_since_last_purchase == 16 for r in got.values())
    assert {r.customer_segment for k, r in got.items() if k != "u1"} == {"Regular"}


def test_user_browsing_counts_cart_adds_as_views(fact):
    got = {r.user_id: r for r in M.fct_user_browsing(fact, AS_OF).collect()}
    assert set(got) == {"u1", "u2", "u3", "u7"}
    assert (got["u1"].total_page_views, got["u1"].cart_adds) == (3, 1)
    assert (got["u7"].total_page_views, got["u7"].cart_adds) == (1, 1)
    assert {r.browsing_segment for r in got.values()} == {"Light Browser"}


def test_journey_views_only(fact):
    got = sorted(tuple(r) for r in M.fct_user_journey(fact).collect())
    assert got == [("u1", "electronics", 1, 0, 0, 0.0, "Browser"),
                   ("u3", "electronics", 1, 0, 0, 0.0, "Browser")]


def test_dim_users_classes(fact):
    got = {r.user_id: r.customer_segment for r in M.dim_users(fact, AS_OF).collect()}
    assert got == {"u1": "Customer", "u2": "Customer", "u4": "Customer", "u5": "Customer",
                   "u8": "Customer", "u7": "Engaged Prospect", "u3": "Browser", "u6": "Browser"}


def test_dim_date(fact):
    (r,) = M.dim_date(fact).collect()
    assert (r.day_of_week_number, r.month_name, r.day_name, r.year_month, r.is_weekend) == \
        (2, "January", "Monday", "2024-01", False)


def test_segments_and_profiles(fact):
    seg = M.dim_user_segments(M.fct_user_purchases(fact, AS_OF), M.fct_user_browsing(fact, AS_OF),
                              AS_OF)
    got = {r.user_id: (r.user_segment, r.conversion_rate_pct) for r in seg.collect()}
    assert got == {"u1": ("Buyer", 66.67), "u2": ("Buyer", 100.0), "u4": ("Buyer", 0.0),
                   "u5": ("Buyer", 0.0), "u8": ("Buyer", 0.0), "u3": ("Casual Browser", None),
                   "u7": ("Intent Browser", None)}
    prof = {r.customer_id: r for r in M.stg_customer_profiles(seg, AS_OF).collect()}
    assert {k: r.value_tier for k, r in prof.items()} == {
        "u1": "High", "u4": "Medium", "u8": "Medium", "u2": "Low", "u5": "Low", "u3": "Low",
        "u7": "Low"}
    assert {k for k, r in prof.items() if r.activity_status == "Inactive"} == {"u3", "u7"}
    assert {k for k, r in prof.items() if r.conversion_profile == "High Converter"} == {"u1", "u2"}


def test_customer_history(spark, fact):
    seg = M.dim_user_segments(M.fct_user_purchases(fact, AS_OF), M.fct_user_browsing(fact, AS_OF),
                              AS_OF)
    hist = H.dim_customers_scd2(M.stg_customer_profiles(seg, AS_OF),
                                dt.datetime(2024, 1, 31), as_of=AS_OF).orderBy("customer_key")
    rows = hist.collect()
    assert [r.customer_key for r in rows] == list(range(1, 9))
    k1 = rows[0]
    assert (k1.customer_id, k1.effective_date, k1.expiration_date, k1.current_segment,
            k1.value_tier, k1.total_purchases, k1.total_revenue, k1.total_page_views,
            k1.conversion_rate_pct) == ("u1", dt.date(2024, 1, 1), dt.date(2024, 1, 31),
                                        "Active Browser", "Medium", 0, 929.98, 0, 65.67)
    assert all(r.is_current for r in rows[1:])
