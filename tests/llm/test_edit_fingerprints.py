"""Edit fingerprints: equal for equal texts, and less alike the more is edited."""

import random

from pyspark.sql import functions as F

from storefront.llm import edit_fingerprints as E


def likenesses(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "id long, a string, b string")
    printed = E.fingerprints(E.fingerprints(df, "a", "x"), "b", "y")
    return [r[0] for r in printed.orderBy("id").select(E.likeness(F.col("x"), F.col("y"))).collect()]


def test_likeness_follows_the_number_of_edits(spark):
    rng = random.Random(8)
    means = []
    for share in (0, 0.002, 0.02, 1):
        pairs = []
        for _ in range(60):
            text = rng.choices("abcdefghijklmnopqrstuvwxyz ", k=3000)
            other = [c if rng.random() > share else rng.choice(["", "q", c + "z"]) for c in text]
            pairs.append(("".join(text), "".join(other)))
        means.append(sum(likenesses(spark, pairs)) / 60)
    assert means[0] == 1 and means[0] > means[1] > means[2] > means[3] and means[3] < 0.35


def test_odd_texts(spark, odd_texts):
    assert likenesses(spark, [(t, t) for t in odd_texts]) == [1.0] * len(odd_texts)
    assert likenesses(spark, [("", "some text"), (None, "")]) == [0.0, 1.0]


def test_search_by_bands(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choices("abcdefghij ", k=2000)) for _ in range(40)]
    edited = [t[:1000] + "X" + t[1000:] for t in texts]
    printed = [E.fingerprints(spark.createDataFrame(list(enumerate(x)), "id long, text string")) for x in (texts, edited)]
    found = E.similar(*printed, least=0.6)
    own = printed[0].join(printed[1].withColumnRenamed("fingerprint", "other"), "id")
    assert own.join(found, ["fingerprint", "other"]).count() >= 36
    assert found.count() <= 44
