"""Edge cases: UTC midnight, category and country ties, calendar gaps.

All rows are made up for the tests.
"""

import datetime as dt
import tempfile

import pytest

from storefront.operators import marts as M
from storefront.plans import warehouse as W
from tests.compare import diff, rows_of_spark
from tests.fixtures import click, txn, write_raw


@pytest.fixture(scope="module")
def fact(spark):
    t = dt.datetime
    rows = [
        # either side of UTC midnight
        click(1, "m1", "u_mid", "s_mid", "page_view", "US", "toys", ts=t(2024, 3, 8, 23, 59, 59, 999999)),
        click(2, "m2", "u_mid", "s_mid", "page_view", "US", "toys", ts=t(2024, 3, 9, 0, 0, 0)),
        # most frequent category is 'zebra', the alphabetically first is 'Apple'
        *[click(10 + i, f"c{i}", "u_cat", "s_cat", "page_view", "US", "zebra", ts=t(2024, 3, 4, 10))
          for i in range(5)],
        click(20, "c_a", "u_cat", "s_cat", "page_view", "US", "Apple", ts=t(2024, 3, 4, 11)),
        click(21, "c_b", "u_cat", "s_cat", "page_view", "US", "apple", ts=t(2024, 3, 4, 12)),
        # country ties: NULL, DE and AT twice each, US once -> AT
        *[click(30 + i, f"k{i}", "u_tie", "s_tie", "search", c, ts=t(2024, 3, 4, 13))
          for i, c in enumerate([None, None, "DE", "DE", "AT", "AT", "US"])],
        # mostly NULL country -> NULL
        *[click(40 + i, f"n{i}", "u_null", "s_null", "search", c, ts=t(2024, 3, 4, 14))
          for i, c in enumerate([None, None, None, "FR"])],
    ]
    base = write_raw(spark, tempfile.mkdtemp(prefix="edges2-"), rows, [])
    return W.event_fact(spark, base).cache()


def test_dates_are_utc_dates_whatever_the_session_zone(spark, fact):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        dates = sorted(r.event_date for r in fact.where("user_id = 'u_mid'").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert dates == [dt.date(2024, 3, 8), dt.date(2024, 3, 9)]


def test_top_category_is_the_smallest_not_the_commonest(fact):
    (r,) = M.fct_user_browsing(fact, dt.date(2024, 3, 31)).where("user_id = 'u_cat'").collect()
    assert (r.top_category, r.categories_browsed, r.total_page_views) == ("Apple", 3, 7)


def test_primary_country_ties(fact):
    got = {r.user_id: r.primary_country
           for r in M.dim_users(fact, dt.date(2024, 3, 31)).collect()}
    assert got["u_tie"] == "AT"
    assert got["u_null"] is None


def test_calendar_keeps_gaps_and_flags_weekends(fact):
    days = {r.date_day: r for r in M.dim_date(fact).collect()}
    assert sorted(days) == [dt.date(2024, 3, 4), dt.date(2024, 3, 8), dt.date(2024, 3, 9)]
    assert (days[dt.date(2024, 3, 9)].day_name, days[dt.date(2024, 3, 9)].is_weekend) == \
        ("Saturday", True)
    assert (days[dt.date(2024, 3, 8)].day_of_week_number, days[dt.date(2024, 3, 8)].is_weekend) == \
        (6, False)


def test_days_added_up_before_give_the_same_marts(spark, fact):
    t = dt.datetime(2024, 3, 5, 9)
    base = write_raw(spark, tempfile.mkdtemp(prefix="edges3-"), [
        click(1, "a", None, "s1", "page_view", "US", ts=t), click(2, "b", "u1", "s2", "page_view", None, ts=None),
        click(3, "c", "u1", None, "purchase", "US", price=2.5, quantity=3, ts=t), click(3, "c", "u1", None, "purchase", "US", price=2.5, quantity=3, ts=t),
        click(4, "d", "u2", "s3", "purchase", "US", ts=t), click(5, "e", "", "s3", None, None, ts=t)],
        [txn(6, "f", "u1", 0.1, "completed", "CA", ts=t), txn(7, "g", "u3", -4.0, "completed", None, ts=t), txn(8, "h", "u3", None, None, "CA", ts=t)])
    events = fact.unionByName(W.event_fact(spark, base))
    days, day = M.user_days(events), dt.date(2024, 3, 31)
    for added_up, want in ((M.fct_daily_summary(events, days), M.fct_daily_summary(events)),
                           (M.dim_users(events, day, days), M.dim_users(events, day))):
        assert added_up.schema == want.schema
        assert want.count() > 3 and diff(rows_of_spark(added_up), rows_of_spark(want)) == []
    assert diff(rows_of_spark(M.dim_date(M.fct_daily_summary(events))), rows_of_spark(M.dim_date(events))) == []
    assert M.fct_daily_summary(events.limit(0), days.limit(0)).count() == M.dim_users(events.limit(0), day, days.limit(0)).count() == 0
