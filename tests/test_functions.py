"""Column helpers against plain Python on generated input."""

import decimal
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storefront.functions.money import exact_sum, round_half_up
from storefront.functions.text import normalise_term

# Letters from several scripts and several kinds of white space.
ALPHABET = "aBcXyZ\u00c0\u00c9\u00fc\u00f1\u041f\u0440\u0418\u0432\u0435\u0442\u6771\u4eac \t\n\u00a0\u3000\u2003"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=60))
def test_normalise_term_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(normalise_term(F.col("t")).alias("n")).collect()]
    assert got == [" ".join(t.split()).lower() for t in texts]


def test_exact_sum_is_independent_of_partitioning(spark):
    rnd = random.Random(3)
    values = [round(rnd.uniform(-500, 500), 3) for _ in range(3000)] + [None, 0.1, 0.2, 0.3]
    want = float(sum(decimal.Decimal(repr(v)) for v in values if v is not None))
    for parts in (1, 7, 64):
        df = spark.createDataFrame([(v,) for v in values], "v double").repartition(parts)
        assert df.agg(exact_sum("v").alias("s")).collect()[0].s == want


def test_round_half_up_on_ties(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,), (0.125,), (None,)], "v double")
    got = [r.r for r in df.select(round_half_up(F.col("v"), 2).alias("r")).collect()]
    assert got == [1.01, 2.68, -1.01, 0.13, None]
