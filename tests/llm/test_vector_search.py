"""Nearest neighbours against the products of all vectors."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storefront.llm import jobs, vector_search


def exact(ids, vectors, asks, most):
    """Per query its nearest others: largest product first, then smallest id."""
    found = {}
    for query in asks:
        scores = vectors @ vectors[ids.index(query)]
        order = sorted((-s, i) for s, i in zip(scores, ids, strict=True) if i != query)
        found[query] = [(i, -s) for s, i in order[:most]]
    return found


def searched(df):
    rows = {}
    for r in df.orderBy("query_id", "rank").collect():
        rows.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(rows[r["query_id"]])
    return rows


def test_recall_on_a_whole_table(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").where("embedding IS NOT NULL").collect()
    ids = [r["vec_id"] for r in table]
    vectors = np.array([r["embedding"] for r in table], dtype=np.float64)
    want = exact(ids, vectors, [i for i in ids if i % 20 == 0], 20)
    got = searched(jobs.nearest_vectors(spark, f"{data_root}/sf0.1"))
    assert set(got) == set(want)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))


def test_recall_with_unequal_lengths_and_an_outlier(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(40_000, 64))
    vectors *= rng.uniform(0.8, 1.2, (len(vectors), 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 10
    ids = list(range(len(vectors)))
    df = spark.createDataFrame(pa.table({"vec_id": ids, "embedding": list(vectors)})).repartition(8)
    want = exact(ids, vectors, ids[::1000], 20)
    got = searched(vector_search.nearest(df, F.col("vec_id") % 1000 == 0))
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))


@pytest.mark.parametrize("lengths", [False, True])
def test_small_tables_are_searched_exactly(spark, lengths):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, (60, 3)).astype(float) if lengths else np.sign(rng.normal(size=(60, 8)))
    vectors[~vectors.any(axis=1)] = 1
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = searched(vector_search.nearest(df, F.col("vec_id") % 7 == 0, most=70))
    assert found == exact(list(range(60)), vectors, range(0, 60, 7), 70)


def test_equal_vectors_and_crowded_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", 5)
    vectors = np.repeat(np.eye(4)[[0, 1, 2]], 50, axis=0)
    vectors = np.concatenate([vectors, np.random.default_rng(2).normal(size=(50, 4))])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = searched(vector_search.nearest(df, F.col("vec_id") % 10 == 0, most=20))
    for query in range(0, 150, 10):
        own = range(query - query % 50, query - query % 50 + 50)
        near = exact(list(range(200)), vectors, [query], 20)[query]
        if near[-1][1] == 1.0:
            assert [i for i, _ in found[query]] == [i for i, _ in near]
        assert len(found[query]) == 20 and own


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    df = spark.createDataFrame(
        [(0, [1.0, 0.0]), (1, None), (2, []), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]),
         (7, [1.0, 0.0]), (7, [1.0, 0.0]), (8, [2.0, 1.0]), (9, [1.0, 2.0, 3.0]), (None, [1.0, 1.0])],
        "vec_id long, embedding array<double>").withColumn("id", F.lit("extra"))
    found = searched(vector_search.nearest(df, F.lit(True), most=3))
    assert found[0] == [(8, 2.0), (7, 1.0)]
    assert set(found) == {0, 7, 8}
    assert vector_search.nearest(df.limit(0), F.lit(True)).count() == 0
