"""Order reports: against SQL over the tables, and against small rows made up for the tests."""

import datetime as dt
import os
import random
from collections import Counter
from itertools import combinations

import pytest

from storefront.operators import orders
from storefront.operators.asof import join_latest
from storefront.plans import orders_sql as OS
from storefront.plans import reports as R
from tests.compare import diff, duck, rows_of_spark, rows_of_sql

CASES = [
    (R.daily_revenue_usd, OS.DAILY_REVENUE_USD_SQL),
    (R.revenue_by_referrer, OS.REVENUE_BY_REFERRER_SQL),
    (R.products_bought_together, OS.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (R.stock_cover, OS.STOCK_COVER_SQL),
    (R.purchase_gaps, OS.PURCHASE_GAP_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert diff(rows_of_spark(job(spark, base)), rows_of_sql(duck(base), sql)) == []


def test_join_latest_equals_a_plain_search_with_one_hot_key(spark):
    rng = random.Random(4)

    def key():
        return rng.choice(["hot", "hot", "a", "b", "c", None])

    facts = [(key(), rng.choice([None, *range(400)]), rng.choice(["x", "y", "z", None])) for _ in range(900)]
    rows = [(i, key(), rng.choice([None, *range(-5, 420)])) for i in range(900)]
    found = join_latest(spark.createDataFrame(rows, "i int, k string, t int"),
                        spark.createDataFrame(facts, "k string, at int, v string"), "k", "t", "at", "v", partitions=7)
    got = {r["i"]: r["v"] for r in found.collect()}
    assert len(got) == len(rows)
    for i, k, t in rows:
        before = [(-at, v) for own, at, v in facts if own == k is not None and None not in (at, v, t) and at <= t]
        assert got[i] == (min(before)[1] if before else None)


def _order(i, day, currency="USD", amount=10.0, country="US", status="completed"):
    return f"t{i}", dt.datetime.fromisoformat(f"{day} 23:59:59"), currency, amount, country, status


def test_rates_hold_until_the_next_quote(spark):
    fx = spark.createDataFrame([("EUR", dt.date(2024, 1, 5), 1.1), ("EUR", dt.date(2024, 1, 8), 1.2),
                                ("USD", dt.date(2024, 1, 1), 1.0)], "currency string, rate_date date, rate_to_usd double")
    made = [_order(1, "2024-01-04", "EUR"), _order(2, "2024-01-05", "EUR"), _order(3, "2024-01-07", " eur "),
            _order(4, "2025-06-01", "EUR"), _order(5, "2024-01-07", "XXX"), _order(6, "2024-01-07", None),
            _order(7, "2024-01-07", "usd", None), _order(8, "2024-01-07", "USD", 1.0, None), _order(9, "2024-01-07", status="Completed ")]
    got = orders.daily_revenue_usd(spark.createDataFrame(
        made, "transaction_id string, timestamp timestamp, currency string, amount double, billing_country string, status string"), fx)
    rows = {(str(r["revenue_date"]), r["billing_country"]): (r["orders"], r["revenue_usd"] and round(r["revenue_usd"], 9), r["unconverted_orders"])
            for r in got.collect()}
    assert rows == {("2024-01-04", "US"): (1, None, 1), ("2024-01-05", "US"): (1, 11.0, 0), ("2024-01-07", "US"): (4, 11.0, 3),
                    ("2025-06-01", "US"): (1, 12.0, 0), ("2024-01-07", None): (1, 1.0, 0)}


def test_pairs_of_large_and_repeated_baskets(spark, monkeypatch):
    monkeypatch.setattr(orders, "BLOCK", 4)
    rng = random.Random(2)
    baskets = [sorted({f"p{rng.randint(1, 30)}" for _ in range(rng.choice([1, 2, 5, 25]))}) for _ in range(60)] * 2
    rows = [(f"t{i}", f"m{i}", "completed", str([{"product_id": p, "quantity": 1} for p in b + b[:1]]).replace("'", '"'))
            for i, b in enumerate(baskets)]
    got = orders.products_bought_together(spark.createDataFrame(
        rows, "transaction_id string, message_id string, status string, items string"))
    single = Counter(p for b in baskets for p in b)
    pairs = Counter(pair for b in baskets for pair in combinations(b, 2))
    want = [(a, b, n, single[a], single[b], n * len(baskets) / single[a] / single[b]) for (a, b), n in pairs.items()]
    assert diff(rows_of_spark(got), want) == []
