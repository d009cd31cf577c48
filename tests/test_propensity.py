"""Purchase propensity: features against plain Python, no look ahead, and a useful ranking."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from storefront.operators import propensity as P
from storefront.plans import reports as R
from storefront.plans import warehouse as W

CUTOFF = dt.date(2024, 12, 1)


def _auc(rows, score):
    """The chance that a buyer is ranked above another user, ties counting half."""
    ranked = sorted((score(r), r["bought"]) for r in rows)
    below, pairs, i = 0, 0.0, 0
    while i < len(ranked):
        same = [b for s, b in ranked[i:] if s == ranked[i][0]] if i + 1 < len(ranked) and ranked[i + 1][0] == ranked[i][0] else [ranked[i][1]]
        others = same.count(False)
        pairs += same.count(True) * (below + others / 2)
        below += others
        i += len(same)
    return pairs / below / (len(ranked) - below)


def test_ranks_no_worse_than_the_number_of_purchases(spark, data_root):
    base = f"{data_root}/sf0.1"
    counts = {r["user_id"]: r["n"] for r in P.purchases(W.event_fact(spark, base)).where(F.col("day") < F.lit(CUTOFF))
              .groupBy("user_id").agg(F.sum("purchases").alias("n")).collect()}
    rows = R.propensity(spark, base).collect()
    assert all(0 <= r["probability"] <= 1 for r in rows) and len({r["user_id"] for r in rows}) == len(rows)
    learnt, plain = _auc(rows, lambda r: r["probability"]), _auc(rows, lambda r: counts.get(r["user_id"], 0))
    assert learnt >= plain - 0.02


def test_later_events_change_no_probability(spark, sf0001):
    fact = W.event_fact(spark, sf0001)
    later = F.col("event_date") >= F.lit(CUTOFF)
    changed = fact.where(~later).unionByName(fact.where(later).withColumn("user_id", F.lit("usr_new")))
    got, want = ({r["user_id"]: round(r["probability"], 9) for r in P.purchase_propensity(f, CUTOFF).collect()} for f in (changed, fact))
    assert got == want and len(got) > 100


def test_features_equal_plain_sums(spark):
    rng = random.Random(6)
    days = {(f"u{rng.randint(0, 9)}", CUTOFF - dt.timedelta(days=rng.randint(-40, 120))) for _ in range(200)}
    rows = [(u, d, rng.randint(1, 5), rng.randint(0, 3), rng.randint(0, 2), rng.choice([0, 0, 1, 2])) for u, d in days]
    cutoffs = [CUTOFF, CUTOFF - dt.timedelta(days=30)]
    found = P.features(spark.createDataFrame(rows, "user_id string, day date, events long, views long, carts long, purchases long"), cutoffs)
    got = {(r["user_id"], r["cutoff"]): r for r in found.collect()}
    for user, cutoff in [(f"u{i}", c) for i in range(10) for c in cutoffs]:
        own = [((cutoff - r[1]).days, r) for r in rows if r[0] == user]
        past = [(age, r) for age, r in own if age > 0]
        assert ((user, cutoff) in got) == bool(past)
        if past:
            row = got[user, cutoff]
            assert row["bought"] == any(-30 < age <= 0 and r[5] for age, r in own)
            want = [sum(r[5] for _, r in past), sum(r[5] for age, r in past if age <= 90), sum(r[5] for age, r in past if age <= 30)]
            assert [round(math.expm1(x)) for x in row["features"][:3]] == want
            assert round(math.expm1(row["features"][-1])) == min((age for age, r in past if r[5]), default=1000)


def test_without_buyers_all_get_their_share(spark, sf0001):
    fact = W.event_fact(spark, sf0001).withColumn("is_purchase", F.lit(0).cast("bigint"))
    rows = P.purchase_propensity(fact, CUTOFF).collect()
    assert {(r["probability"], r["bought"]) for r in rows} == {(0.0, False)}
    assert P.purchase_propensity(fact.limit(0), CUTOFF).count() == 0
