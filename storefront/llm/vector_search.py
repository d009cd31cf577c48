"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns all vectors by the same pseudo-random rotation (random signs and a fast
Hadamard transform, three times) and files a vector under the signed axis that is nearest
to it.  A query looks under its several nearest axes in every table, and what it finds is
ranked by exact inner products in double precision.

Vectors of unequal length are divided into ranges of similar length.  Those of a range are
lifted onto a sphere by one more coordinate, so that the largest inner product stays the
nearest, and a query looks into every range.  A range with few vectors is searched whole.

Equal vectors are searched as one and expanded at the end.  A bucket with more than
``BUCKET_ROWS`` vectors or queries is divided into blocks, each of which a task compares.
A query that found fewer than it asked for is compared with every vector, in blocks too.

Vectors that are null, zero, or hold a null, NaN or infinite component take no part, nor do
rows without an id; vectors are compared with those of the same number of components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.llm.components import checkpointed

# With these, 64 components and neighbours at a cosine of 0.4, over 95 % are found.
TABLES, PROBES = 12, 8

BUCKET_ROWS = 20_000

# The greatest length in a range is at most so many times the least.
RANGE_RATIO = 1.1

# A range of no more vectors than this is one bucket, where every query looks.
FEW = 1000
WHOLE_RANGE = -2


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Vectors, their number of components a power of two, under a table's rotation."""
    count, size = vectors.shape
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        vectors = vectors * flip
        width = 1
        while width < size:
            pairs = vectors.reshape(count, -1, 2, width)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                               axis=2).reshape(count, size)
            width *= 2
    return vectors


def nearest_axes(vectors: np.ndarray, longest: float | None) -> np.ndarray:
    """For each vector and table, the codes of its ``PROBES`` nearest signed axes, nearest
    first.  ``longest``: the greatest length if vectors are to be lifted onto a sphere."""
    count, size = vectors.shape
    norms = np.linalg.norm(vectors, axis=1)
    padded = np.zeros((count, 1 << (size - (longest is None)).bit_length()))
    padded[:, :size] = vectors
    if longest is not None:
        padded[:, size] = np.sqrt(np.maximum(0, longest ** 2 - norms ** 2))
    codes = np.zeros((count, TABLES, PROBES), dtype=np.int64)
    for table in range(TABLES):
        turned = rotated(padded, table)
        axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :PROBES]
        positive = np.take_along_axis(turned, axes, axis=1) > 0
        codes[:, table, :axes.shape[1]] = (table << 32) + 2 * axes + positive
        codes[:, table, axes.shape[1]:] = codes[:, table, :1]
    return codes


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class Span(NamedTuple):
    """A range of lengths: its greatest one if vectors are to be lifted, and whether it has few."""

    longest: float | None
    few: bool


def _row_codes(matrix: np.ndarray, reach: int, span: Span) -> np.ndarray:
    """Where to file vectors of one range."""
    if span.few:
        return np.full((len(matrix), 1), WHOLE_RANGE)
    return nearest_axes(matrix, span.longest)[:, :, 0] + (reach << 40)


def _query_codes(matrix: np.ndarray, spans: dict[int, Span]) -> np.ndarray:
    """Where to look for the neighbours of vectors, in every range."""
    codes, axes = [np.full((len(matrix), 1), WHOLE_RANGE)], {}
    for reach, span in spans.items():
        lifted = span.longest is not None
        if not span.few:
            if lifted not in axes:
                # A query only has a direction: its lift is zero.
                turned = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                turned = np.hstack([turned, np.zeros((len(matrix), 1))]) if lifted else matrix
                axes[lifted] = nearest_axes(turned, None).reshape(len(matrix), -1)
            codes.append(axes[lifted] + (reach << 40))
    return np.hstack(codes)


def _filed(vectors: DataFrame, spans: dict[int, dict[int, Span]], query: bool) -> DataFrame:
    """Add ``codes``: where to file the vector, or where to look for its neighbours.
    ``spans``: for each number of components the ranges by their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, reaches = batch["size"].to_numpy(), batch["reach"].to_numpy()
            for size, reach in {(a, 0 if query else b) for a, b in zip(sizes.tolist(), reaches.tolist(), strict=True)}:
                rows = batch.filter(pa.array((sizes == size) & (query | (reaches == reach))))
                matrix = _matrix(rows["vector"])
                codes = _query_codes(matrix, spans[size]) if query else _row_codes(matrix, reach, spans[size][reach])
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(codes.tolist(), pa.list_(pa.int64()))],
                    names=[*rows.schema.names, "codes"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("id", "first", "size", "vector", "reach").mapInArrow(
        run, f"id long, first long, size int, vector {kind}, reach long, codes array<bigint>")


def _ranged(vectors: DataFrame) -> tuple[DataFrame, dict[int, dict[int, Span]]]:
    """The vectors with ``reach``, the number of their range, and the ranges."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    top = vectors.agg(F.max(norm)).first()[0] or 1.0
    # Counted from the greatest length down, so that vectors of equal length share a range.
    reach = F.floor((F.log(F.lit(float(top))) - F.log(norm)) / math.log(RANGE_RATIO) + 1e-4)
    ranged = vectors.withColumn("reach", F.greatest(F.coalesce(reach, F.lit(0)), F.lit(0)).cast("long"))
    spans: dict[int, dict[int, Span]] = {}
    for r in ranged.groupBy("size", "reach").agg(
            F.min(norm).alias("least"), F.max(norm).alias("most"), F.count("*").alias("n")).collect():
        uneven = r["most"] > r["least"] * (1 + 1e-6)
        spans.setdefault(r["size"], {})[r["reach"]] = Span(r["most"] if uneven else None, r["n"] <= FEW)
    return ranged, spans


def _best(cells: DataFrame, most: int) -> DataFrame:
    """Of each cell (size, code, block, turn) the nearest candidates of its queries: query,
    candidate, score."""
    def compare(cell: pa.Table) -> pa.Table:
        asks = cell["query"].combine_chunks()
        queries, rows = cell.filter(asks), cell.filter(pa.compute.invert(asks))
        found: list[tuple] = []
        if queries.num_rows and rows.num_rows:
            # In the order of ids, which decide between equal scores.
            rows = rows.sort_by([("first", "ascending"), ("id", "ascending")])
            ids, matrix = rows["id"].to_numpy(), _matrix(rows["vector"].combine_chunks()).T
            for start in range(0, queries.num_rows, 500):
                part = queries.slice(start, 500)
                scores = _matrix(part["vector"].combine_chunks()) @ matrix
                best = _top(scores, most)
                found.append((np.repeat(part["id"].to_numpy(), best.shape[1]), ids[best].ravel(),
                              np.take_along_axis(scores, best, axis=1).ravel()))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        return pa.table({"query": pa.array(columns[0], pa.int64()),
                         "candidate": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    return cells.groupBy("size", "code", "block", "turn").applyInArrow(
        compare, "query long, candidate long, score double")


def _top(scores: np.ndarray, most: int) -> np.ndarray:
    """Columns of each row's ``most`` highest scores; among equal ones the first."""
    if scores.shape[1] <= most:
        return np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    limit = -np.partition(-scores, most - 1, axis=1)[:, most - 1:most]
    # Those above the limit come first, then those at it from left to right.
    rank = np.where(scores > limit, 0, np.where(scores == limit, 1, 2)).astype(np.int8)
    return np.argsort(rank, axis=1, kind="stable")[:, :most]


def _blocks(column: str, rows: int) -> F.Column:
    return F.greatest(F.ceil(F.col(column) / rows), F.lit(1)).cast("long")


def _cells(rows: DataFrame, queries: DataFrame) -> DataFrame:
    """Rows and queries (id, size, vector, code) in cells of bounded size: those of a bucket
    that holds many are divided into blocks and turns, and each block meets each turn."""
    bucket = ["size", "code"]
    # A table has two buckets for each axis, whatever the number of vectors.
    counts = F.broadcast(
        rows.groupBy(bucket).agg(F.count("*").alias("rows")).join(
            queries.groupBy(bucket).agg(F.count("*").alias("asked")), bucket)
        .select(*bucket, _blocks("rows", BUCKET_ROWS).alias("blocks"), _blocks("asked", BUCKET_ROWS).alias("turns")))

    def dealt(df: DataFrame, own: str, other: str, query: bool) -> DataFrame:
        each = {"block": "blocks", "turn": "turns"}
        return (df.join(counts, bucket)
                .withColumn(own, F.pmod(F.xxhash64("id"), F.col(each[own])))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(each[other]) - 1)))
                .select(*bucket, "block", "turn", "id", "first", "vector", F.lit(query).alias("query")))

    return dealt(rows, "block", "turn", False).unionByName(dealt(queries, "turn", "block", True))


def nearest(df: DataFrame, queries: F.Column, most: int = 20, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """For each row where ``queries`` holds, its ``most`` nearest other rows: ``query_id``,
    ``rank`` (from 1), the key, and ``score``, the inner product.  Equal scores are ranked
    by id.  If an id has several vectors, its best score counts."""
    sound = (F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
             & F.exists(vector, lambda x: x != 0))
    rows = df.where(F.col(key).isNotNull() & sound).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), queries.alias("asks"))
    # Of equal vectors, no query needs more than the smallest ids, one of which may be its own.
    by_id = Window.partitionBy("vector").orderBy("id")
    few = rows.select("id", "vector").distinct().withColumn("place", F.row_number().over(by_id)).where(
        F.col("place") <= most + 1)
    classes = few.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    classes = checkpointed(classes.select(
        F.monotonically_increasing_id().alias("id"), F.col("ids")[0].alias("first"), F.size("vector").alias("size"),
        "vector", "ids"))
    asking = checkpointed(rows.where("asks").select(F.col("id").alias("query_id"), "vector").distinct()
                          .join(classes.select("vector", "id"), "vector"))
    unique, spans = _ranged(classes.select("id", "first", "size", "vector"))
    searched = unique.join(asking.select("id").distinct(), "id", "left_semi")

    filed, looking = (
        _filed(x, spans, query).select("id", "first", "size", "vector", F.explode(F.array_distinct("codes")).alias("code"))
        for x, query in ((unique, False), (searched, True)))
    found = checkpointed(_best(_cells(filed, looking), most + 1)
                         .groupBy("query", "candidate").agg(F.max("score").alias("score")))

    # Queries that found too few are compared with every vector of their size.
    sizes = unique.groupBy("size").agg(F.least(F.count("*"), F.lit(most + 1)).alias("wanted"))
    short = checkpointed(
        searched.join(found.groupBy(F.col("query").alias("id")).agg(F.count("*").alias("found")), "id", "left")
        .join(sizes, "size").where(F.coalesce("found", F.lit(0)) < F.col("wanted"))
        .select("id", "first", "size", "vector", F.lit(-1).cast("long").alias("code")))
    if not short.isEmpty():
        whole = _best(_cells(unique.withColumn("code", F.lit(-1).cast("long")), short), most + 1)
        found = found.join(short.select(F.col("id").alias("query")), "query", "left_anti").unionByName(whole)

    expanded = (found.join(classes.select(F.col("id").alias("candidate"), "ids"), "candidate")
                .join(asking.select(F.col("id").alias("query"), "query_id"), "query")
                .select("query_id", F.explode("ids").alias(key), "score").where(F.col("query_id") != F.col(key))
                .groupBy("query_id", key).agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (expanded.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("query_id", "rank", key, "score"))
