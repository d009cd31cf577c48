"""Ranked lexical search by best-first intervals under range-maximum tables.

Documents are cut into segments, each an inverted index of the terms that the queries ask
for.  Every posting carries its impact, what it adds to a document's score, and every
posting list a sparse table that tells the greatest impact within any interval of
documents.  The sum of these maxima over a query's terms bounds the score of every document
in the interval.  The search takes up the intervals with the highest bounds first and splits
each at its document of the greatest single impact, until no bound reaches the worst of the
best documents found.  An interval of one document has its exact score for a bound.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A to Z
are folded.  A null text has no term, as an empty one.  A document without a term counts
nowhere.  Repeated document rows are found one by one.  Query rows with the same id are one
query with the terms of all; a term counts once.  Only the ids and the texts are used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.llm.batches import ROWS
from storefront.llm.components import checkpointed

# Query text that is searched for at once; more is searched for in turns.
BLOCK_BYTES = 8_000_000

# A segment ends at this many documents or postings, whichever comes first.
SEGMENT_DOCUMENTS = 1 << 17
SEGMENT_POSTINGS = 1 << 21

# Intervals that are split at once.
AT_ONCE = 256

# Bytes that belong to terms, folded; all others become spaces.
FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

SEGMENT = ("documents binary, sizes binary, terms array<int>, frequencies array<int>, places binary, "
           "counts binary, total long")


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLDED).split()


def weight(documents: int, frequency: int) -> int:
    """The weight of a term that ``frequency`` of the documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency + 1)))


def _segments(df: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Inverted indexes of the terms in ``vocabulary`` over documents (id, text)."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        ids, sizes, found, counts, postings = [], [], [], [], 0
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                keys, texts = (c.to_pylist() for c in whole.slice(start, ROWS).columns)
                for key, text in zip(keys, texts, strict=True):
                    words = terms_of(text)
                    if not words:
                        continue
                    asked = np.fromiter(map(number, words, repeat(-1)), dtype=np.int32, count=len(words))
                    terms, often = np.unique(asked[asked >= 0], return_counts=True)
                    ids.append(key)
                    sizes.append(len(words))
                    found.append(terms)
                    counts.append(often.astype(np.int32))
                    postings += len(terms)
                    if len(ids) >= SEGMENT_DOCUMENTS or postings >= SEGMENT_POSTINGS:
                        yield _segment(ids, sizes, found, counts)
                        ids, sizes, found, counts, postings = [], [], [], [], 0
        if ids:
            yield _segment(ids, sizes, found, counts)

    return df.mapInArrow(run, SEGMENT)


def _segment(ids: list[int], sizes: list[int], found: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
    """One index: its documents, and postings by term."""
    terms = np.concatenate(found)
    places = np.repeat(np.arange(len(ids), dtype=np.int32), [len(f) for f in found])
    by_term = np.argsort(terms, kind="stable")
    names, often = np.unique(terms, return_counts=True)
    row = (np.array(ids, dtype=np.int64).tobytes(), np.array(sizes, dtype=np.int64).tobytes(), names, often,
           places[by_term].tobytes(), np.concatenate(counts)[by_term].tobytes(), sum(sizes))
    kinds = (pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds, strict=True)],
                                      ["documents", "sizes", "terms", "frequencies", "places", "counts", "total"])


def _merged(rows: list[dict]) -> tuple[np.ndarray, ...]:
    """Segments as one: ids of documents, ascending, their sizes, the terms with the length of
    each posting list, and the documents and counts of the postings."""
    ids, sizes = (np.concatenate([np.frombuffer(r[c], dtype=np.int64) for r in rows]) for c in ("documents", "sizes"))
    offsets = np.cumsum([0, *(len(r["documents"]) // 8 for r in rows)])
    order = np.argsort(ids, kind="stable")
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    places = place[np.concatenate([np.frombuffer(r["places"], dtype=np.int32) + o for r, o in zip(rows, offsets, strict=False)])]
    counts = np.concatenate([np.frombuffer(r["counts"], dtype=np.int32) for r in rows]).astype(np.int64)
    terms = np.concatenate([np.repeat(np.array(r["terms"], dtype=np.int32), r["frequencies"]) for r in rows])
    by_term = np.lexsort((places, terms))
    names, often = np.unique(terms, return_counts=True)
    return ids[order], sizes[order], names, often, places[by_term], counts[by_term]


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Segments that are searched as one, since a search costs little more in a large one."""
    held, postings = [], 0
    for batch in batches:
        for start in range(batch.num_rows):
            row = batch.slice(start, 1).to_pylist()[0]
            size = len(row["places"]) // 4
            if held and postings + size > SEGMENT_POSTINGS:
                yield held
                held, postings = [], 0
            held.append(row)
            postings += size
    if held:
        yield held


class Impacts:
    """Posting lists of a segment, one after the other, with the greatest impact in any stretch.

    ``starts`` tells where each list begins, and last where all end; a list's documents ascend.
    """

    def __init__(self, starts: np.ndarray, places: np.ndarray, impacts: np.ndarray, documents: int) -> None:
        self.starts, self.impacts, self.documents = starts, impacts, documents
        sizes = np.diff(starts)
        self.keys = np.repeat(np.arange(len(sizes)) * documents, sizes) + places
        # Row k holds, for each posting, which of the 2^k from it on has the greatest impact.
        levels = [np.arange(len(places), dtype=np.int32)]
        while 2 << (len(levels) - 1) <= sizes.max(initial=0):
            last, half = levels[-1], 1 << (len(levels) - 1)
            later = np.concatenate([last[half:], last[-half:]])
            levels.append(np.where(impacts[later] > impacts[last], later, last))
        self.table = np.stack(levels)

    def find(self, terms: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """For each document and term, the first posting of the term from the document on."""
        return np.searchsorted(self.keys, documents[:, None] + terms * self.documents)

    def greatest(self, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals, given as the postings of each term in them: the sum of the greatest
        impacts, and the document that has the greatest of these."""
        some = end > first
        level = np.frexp(np.maximum(end - first, 1).astype(np.float64))[1] - 1
        low = np.where(some, first, 0)
        a = self.table[level, low]
        b = self.table[level, np.where(some, end - (1 << level), 0)]
        impact_a, impact_b = self.impacts[a], self.impacts[b]
        impact = np.maximum(impact_a, impact_b) * some
        most = impact.argmax(axis=1)
        row = np.arange(len(most))
        best = np.where(impact_b > impact_a, b, a)[row, most]
        return impact.sum(axis=1), self.keys[best] % self.documents


def best_documents(lists: Impacts, terms: np.ndarray, most: int, least: int = 1) -> list[tuple[int, int]]:
    """(score, place) of the ``most`` documents with the highest scores from ``least`` on, ties
    to the lower place.  ``terms`` are numbers of posting lists."""
    if not len(terms):
        return []
    ends = np.array([0, lists.documents])
    # An interval: its first document and the one after it, and the same for each posting list.
    place, posts = ends[None, :], np.stack([lists.starts[terms], lists.starts[terms + 1]])[None]
    bound, at = lists.greatest(posts[:, 0], posts[:, 1])
    scores, places = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    while True:
        # Once there are enough, documents of the worst score must lie before it to count.
        worst = (int(scores[-1]), int(places[-1])) if len(scores) == most else (least, lists.documents)
        open_ = (bound > worst[0]) | ((bound == worst[0]) & (place[:, 0] < worst[1]))
        place, posts, bound, at = place[open_], posts[open_], bound[open_], at[open_]
        if not len(bound):
            return list(zip(scores.tolist(), places.tolist(), strict=True))
        chosen = np.zeros(len(bound), dtype=bool)
        chosen[np.argpartition(-bound, AT_ONCE - 1)[:AT_ONCE] if len(bound) > AT_ONCE else slice(None)] = True
        split, own, document = place[chosen], posts[chosen], at[chosen]

        # The document itself is an interval whose bound is exact.
        here = lists.find(terms, document)
        after = here + (lists.keys[np.minimum(here, len(lists.keys) - 1)] == document[:, None] + terms * lists.documents)
        score, _ = lists.greatest(here, after)
        enough = score >= least
        scores, places = np.concatenate([scores, score[enough]]), np.concatenate([places, document[enough]])
        order = np.lexsort((places, -scores))[:most]
        scores, places = scores[order], places[order]

        new_place = np.concatenate([np.stack([split[:, 0], document], 1), np.stack([document + 1, split[:, 1]], 1)])
        new_posts = np.concatenate([np.stack([own[:, 0], here], 1), np.stack([after, own[:, 1]], 1)])
        some = new_place[:, 1] > new_place[:, 0]
        new_bound, new_at = lists.greatest(new_posts[some, 0], new_posts[some, 1])
        place, posts, bound, at = (np.concatenate([old[~chosen], new]) for old, new in (
            (place, new_place[some]), (posts, new_posts[some]), (bound, new_bound), (at, new_at)))


def _search_segments(segments: DataFrame, queries: list[list[int]], weights: dict[int, int], documents: int,
                     total: int, most: int) -> DataFrame:
    """(query, doc, score): of each query, by its number, the best documents of every task."""
    shared = segments.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weigh = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in wanted]
        for rows in _gathered(batches):
            ids, sizes, names, often, places, counts = _merged(rows)
            damping = 20 * (50 + 50 * sizes * documents // total)
            weighed = np.repeat(np.array([weigh[t] for t in names.tolist()], dtype=np.int64), often)
            lists = Impacts(np.cumsum([0, *often]), places,
                            weighed * (1_000_000_000 * counts // (1000 * counts + damping[places])), len(ids))
            for number, terms in enumerate(wanted):
                known = best[number]
                least = -known[-1][0] if len(known) == most else 1
                asked = np.flatnonzero(np.isin(names, terms))
                found = [(-score, int(ids[place])) for score, place in best_documents(lists, asked, most, least)]
                best[number] = sorted(known + found)[:most]
        flat = [(number, doc, -score) for number, found in enumerate(best) for score, doc in found]
        columns = zip(*flat, strict=True) if flat else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.int64(), pa.int64()), strict=True)],
                                         ["query", "doc", "score"])

    # Many small segments go to as many tasks as run at once; of very many, each task gets a few.
    postings = segments.agg(F.sum(F.octet_length("places") / 4)).first()[0] or 0
    tasks = max(segments.sparkSession.sparkContext.defaultParallelism, int(postings // (8 * SEGMENT_POSTINGS)))
    return segments.drop("total").coalesce(tasks).mapInArrow(
        run, "query int, doc long, score long")


def search(documents: DataFrame, queries: DataFrame, most: int = 50, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """``query_key``, ``rank`` from 1, ``key`` and ``score`` of the ``most`` documents with the
    highest scores above 0 for each query, ties to the smaller key."""
    spark = documents.sparkSession
    docs = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_key).alias("id"), F.col(query_text).alias("text"))
    kind = asked.schema["id"].dataType.simpleString()
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = spark.createDataFrame([], f"{query_key} {kind}, rank int, {key} long, score long")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        vocabulary: dict[bytes, int] = {}
        wanted: dict[object, set[int]] = {}
        for row in rows:
            wanted.setdefault(row["id"], set()).update(
                vocabulary.setdefault(term, len(vocabulary)) for term in terms_of(row["text"]))
        if not vocabulary:
            continue
        segments = checkpointed(_segments(docs, vocabulary))
        count, total = segments.agg(F.sum(F.octet_length("documents") / 8).cast("long"), F.sum("total")).first()
        if not count:
            continue
        frequencies = (segments.select(F.explode(F.arrays_zip("terms", "frequencies")).alias("x"))
                       .groupBy("x.terms").agg(F.sum("x.frequencies").alias("n")).collect())
        weights = {r["terms"]: weight(count, r["n"]) for r in frequencies}
        hits = _search_segments(segments, [sorted(t) for t in wanted.values()], weights, count, total, most)
        names = spark.createDataFrame(list(enumerate(wanted)), f"query int, {query_key} {kind}")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
        ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
        found = found.union(ranked.join(F.broadcast(names), "query").select(
            query_key, "rank", F.col("doc").alias(key), "score"))
    return found
