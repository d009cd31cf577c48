"""Ranked lexical search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from storefront.llm import lexical_search
from storefront.llm.lexical_search import Impacts, best_documents, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return [t.translate(fold) for t in TERM.findall(text or "")]


def brute_force(documents, queries, most):
    held = [(key, Counter(_terms(text))) for key, text in documents if _terms(text)]
    count, total = len(held), sum(sum(c.values()) for _, c in held)
    rows = []
    for item, text in queries:
        scores = []
        for key, counter in held:
            m = 50 + 50 * sum(counter.values()) * count // total
            score = 0
            for term in set(_terms(text)) & set(counter):
                df = sum(term in c for _, c in held)
                w = math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1)))
                score += w * (1000000000 * counter[term] // (1000 * counter[term] + 20 * m))
            if score > 0:
                scores.append((-score, key))
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:most], 1)]
    return sorted(rows)


@pytest.mark.parametrize("segment", [7, 1 << 17])
def test_equals_scoring_every_document(spark, monkeypatch, odd_texts, segment):
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCUMENTS", segment)
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(400)] + ["Über", "漢字", "A1"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(300)] + odd_texts
    documents = list(enumerate(texts + texts[:20]))
    rng.shuffle(documents)
    queries = [(i, " ".join(rng.choices(words, k=12)) + "!") for i in range(8)] + [(8, None), (9, "absent"), (10, "same text a")]
    found = search(spark.createDataFrame(documents, "doc_id long, text string").repartition(5),
                   spark.createDataFrame(queries, "item_id long, text string"), most=10)
    assert sorted(map(tuple, found.collect())) == brute_force(documents, queries, 10)


def test_blocks_of_queries_and_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 8)
    documents = [(1, "red apple"), (2, "green apple tree"), (3, "blue"), (4, "")]
    queries = [("a", "red"), ("a", "tree"), ("b", "apple"), ("b", "apple"), (None, "blue")]
    found = search(spark.createDataFrame(documents, "doc_id long, text string").withColumnRenamed("text", "score"),
                   spark.createDataFrame(queries, "item_id string, text string"), text="score")
    got = {(r["item_id"], r["rank"], r["doc_id"]) for r in found.collect()}
    assert got == {("a", 1, 1), ("a", 2, 2), ("b", 1, 1), ("b", 2, 2), (None, 1, 3)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    asked = some.withColumnRenamed("doc_id", "item_id")
    assert search(none, asked).count() == search(some, asked.limit(0)).count() == 0


def test_best_documents_of_long_posting_lists():
    rng = np.random.default_rng(5)
    size = 20_000
    held = [np.flatnonzero(rng.random(size) < share) for share in (0.9, 0.2, 0.01)]
    places, starts = np.concatenate(held), np.cumsum([0, *map(len, held)])
    impacts = rng.integers(1, 1000, len(places)) ** 3
    found = best_documents(Impacts(starts, places, impacts, size), np.arange(3), 50)
    scores = np.zeros(size, dtype=np.int64)
    np.add.at(scores, places, impacts)
    want = np.lexsort((np.arange(size), -scores))[:50]
    assert found == [(int(scores[i]), int(i)) for i in want]
