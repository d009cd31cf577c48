"""The quality classifier: accuracy on texts that it hasn't seen, and odd inputs."""

import random

import numpy as np

from storefront.llm import quality


def _made_up(count, seed):
    """Invented texts; poor ones shout, repeat words or scatter signs."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abdeilmnorst", k=rng.randint(2, 5))) for _ in range(300)]
    rows = []
    for i in range(count):
        text = rng.choices(words, k=rng.randint(8, 80))
        good = rng.random() < 0.7
        if not good:
            text = rng.choice([[w.upper() + "!!" for w in text], [w for w in text for _ in range(9)],
                               [w + rng.choice(["$$$", "###"]) for w in text]])
        rows.append((i, " ".join(text) + ".", int(good)))
    return rows


def test_accuracy_on_held_out_texts(spark):
    rows = spark.createDataFrame(_made_up(1500, 1), "doc_id long, text string, quality int")
    model = quality.fit(rows, rows.where("doc_id % 3 > 0"))
    held = quality.predict(rows.where("doc_id % 3 = 0"), model).collect()
    scores, labels = (np.array([r[c] for r in held]) for c in ("score", "quality"))
    assert ((scores >= 0.5) == labels).mean() > 0.97
    assert abs(scores.mean() - labels.mean()) < 0.05
    again = quality.predict(rows.repartition(7).where("doc_id % 3 = 0"), model).collect()
    assert {r["doc_id"]: r["score"] for r in again} == {r["doc_id"]: r["score"] for r in held}


def test_word_vectors_equal_a_plain_sum(spark):
    texts = [r[1] for r in _made_up(40, 2)] + ["", None]
    found = quality.word_vectors(spark.createDataFrame([(t,) for t in texts], "text string").repartition(5))
    places, signs = quality.index_vectors()
    plain = np.zeros((quality.BUCKETS, quality.DIMENSIONS))
    for text in texts:
        words = quality.Buckets().of(text or "")
        for i, word in enumerate(words):
            for j in range(max(0, i - quality.REACH), min(len(words), i + quality.REACH + 1)):
                if i != j:
                    np.add.at(plain[word], places[words[j]], signs[words[j]])
    plain /= np.maximum(np.linalg.norm(plain, axis=1, keepdims=True), 1e-9)
    assert np.allclose(found, plain)


def test_odd_texts_and_missing_labels(spark, documents, odd_texts):
    texts = documents(*odd_texts).withColumnRenamed("n_chars", "score")
    labelled = texts.selectExpr("doc_id", "cast(null as int) quality")
    for labels, want in ((labelled, 0.5), (labelled.limit(0), 0.5), (texts.selectExpr("doc_id", "1 quality"), None)):
        scores = {r["score"] for r in quality.predict(texts, quality.fit(texts, labels)).collect()}
        assert scores == {want or (len(odd_texts) + 1) / (len(odd_texts) + 2)}
    mixed = texts.selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    rows = quality.predict(texts, quality.fit(texts, mixed)).collect()
    assert all(0 <= r["score"] <= 1 for r in rows) and len(rows) == len(odd_texts)
    assert rows[-1]["score"] == rows[-2]["score"]
    assert quality.predict(texts.limit(0), quality.fit(texts.limit(0), labelled)).count() == 0
