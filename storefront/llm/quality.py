"""A quality classifier over random-indexing word vectors.

Every word has a sparse random index vector, and a word's own vector sums up the index vectors
of the words near it, wherever it occurs in the corpus: words that are used alike get vectors
that point alike.  A document is pooled from its words' vectors: their mean, and the mean of
the products of neighbours, which tells how much a text repeats itself.  A network of two layers
turns that into a score.  Words are runs of letters and digits, and runs of other signs; words
that share one of ``BUCKETS`` hashes share a vector, so the table has a fixed size.

Word vectors come from all texts.  The network is fitted on about ``SAMPLE_ROWS`` different labelled
texts, all if there are fewer; a fifth of them is kept apart to find the temperature that turns its
output into calibrated probabilities.  A score depends on nothing but the text, so equal texts
have equal scores.  Null and empty texts are scored as documents without words.  If the labels
are all alike or missing, every score is the share of label 1, drawn towards one half.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.batches import ROWS, map_column

# Different labelled texts that the network is fitted on, about.
SAMPLE_ROWS = 20_000

BUCKETS = 1 << 13
DIMENSIONS = 32

# Entries other than zero in an index vector, and how far a word's context reaches.
ENTRIES = 4
REACH = 2

HIDDEN = 32

# Words whose neighbours are counted at once, and words that a task remembers.
AT_ONCE = 1 << 20
REMEMBERED = 200_000

# Words of a document whose vectors are held at once.
POOLED_WORDS = 1 << 16

words_of = re.compile(r"\w+|[^\w\s]+").findall


class Buckets(dict):
    """Word to the number of its bucket."""

    def __missing__(self, word: str) -> int:
        bucket = crc32(word.encode()) % BUCKETS
        if len(word) < 50:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = bucket
        return bucket

    def of(self, text: str) -> np.ndarray:
        words = words_of(text)
        return np.fromiter(map(self.__getitem__, words), dtype=np.int32, count=len(words))


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Where the index vector of each bucket isn't zero, and 1 or -1 there.  A last bucket,
    which stands between documents, has zeros alone."""
    rng = np.random.default_rng(7)
    places = rng.integers(0, DIMENSIONS, (BUCKETS + 1, ENTRIES))
    signs = rng.choice([-1.0, 1.0], (BUCKETS + 1, ENTRIES))
    signs[BUCKETS] = 0
    return places, signs


def contexts(words: np.ndarray, index: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each bucket, the sum of the index vectors near its words."""
    places, signs = index
    found = np.zeros((BUCKETS + 1) * DIMENSIONS)
    for reach in range(1, REACH + 1):
        for own, near in ((words[reach:], words[:-reach]), (words[:-reach], words[reach:])):
            at = own[:, None].astype(np.int64) * DIMENSIONS + places[near]
            found += np.bincount(at.ravel(), signs[near].ravel(), minlength=len(found))
    return found.reshape(-1, DIMENSIONS)[:BUCKETS].astype(np.int64)


def word_vectors(df: DataFrame, text: str = "text") -> np.ndarray:
    """A vector of length 1 for each bucket, 0 for one without words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, index = Buckets(), index_vectors()
        total = np.zeros((BUCKETS, DIMENSIONS), dtype=np.int64)
        between = np.full(REACH, BUCKETS, dtype=np.int32)
        held, size = [between], 0
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                for value in whole.column(0).slice(start, ROWS).to_pylist():
                    words = buckets.of(value or "")
                    held += [words, between]
                    size += len(words)
                    if size >= AT_ONCE:
                        total += contexts(np.concatenate(held), index)
                        held, size = [between], 0
        total += contexts(np.concatenate(held), index)
        yield _rows(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, DIMENSIONS), dtype=np.int64)
        for batch in batches:
            vectors = np.frombuffer(b"".join(batch.column("vector").to_pylist()), dtype=np.int64)
            np.add.at(total, batch.column("bucket").to_numpy(), vectors.reshape(-1, DIMENSIONS))
        yield _rows(total)

    schema = "bucket int, vector binary"
    summed = df.select(text).mapInArrow(count, schema).repartition("bucket").mapInArrow(add, schema)
    vectors = np.zeros((BUCKETS, DIMENSIONS))
    # No more rows than there are buckets.
    for row in summed.collect():
        vectors[row["bucket"]] = np.frombuffer(row["vector"], dtype=np.int64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _rows(total: np.ndarray) -> pa.RecordBatch:
    some = np.flatnonzero(total.any(axis=1))
    return pa.RecordBatch.from_arrays(
        [pa.array(some, pa.int32()), pa.array([v.tobytes() for v in total[some]], pa.binary())], ["bucket", "vector"])


@dataclass
class Network:
    """Two layers; ``temperature`` divides the output before it becomes a probability."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def output(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.tanh((x - self.mean) / self.scale @ a + b) @ c + d[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.output(x) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _loss(output: np.ndarray, labels: np.ndarray) -> float:
    return float(np.logaddexp(0, np.where(labels > 0, -output, output)).mean())


def fit_network(x: np.ndarray, labels: np.ndarray, epochs: int = 60, batch: int = 64) -> Network:
    """Minimise the log loss by Adam, and find the temperature on every fifth row."""
    rng = np.random.default_rng(11)
    apart = np.arange(len(x)) % 5 == 4
    own, truth = x[~apart], labels[~apart]
    network = Network(own.mean(axis=0), own.std(axis=0) + 1e-6, [
        rng.normal(0, own.shape[1] ** -0.5, (own.shape[1], HIDDEN)), np.zeros(HIDDEN),
        rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)])
    first, second = ([np.zeros_like(w) for w in network.layers] for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(own))
        for rows in np.split(order, range(batch, len(order), batch)):
            step += 1
            given = (own[rows] - network.mean) / network.scale
            hidden = np.tanh(given @ network.layers[0] + network.layers[1])
            error = (_sigmoid(hidden @ network.layers[2] + network.layers[3][0]) - truth[rows]) / len(rows)
            back = np.outer(error, network.layers[2]) * (1 - hidden ** 2)
            slopes = given.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)
            for i, slope in enumerate(slopes):
                slope = slope + 1e-4 * network.layers[i]
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                network.layers[i] -= 0.003 * first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    if apart.any():
        output = network.output(x[apart])
        network.temperature = min(np.geomspace(0.25, 8, 60), key=lambda t: _loss(output / t, labels[apart]))
    return network


@dataclass
class QualityModel:
    """What is broadcast for scoring: 2 MB of word vectors, and a network or else one score."""

    vectors: np.ndarray
    network: Network | None
    share: float

    def pool(self, words: np.ndarray) -> np.ndarray:
        """Means over the words of a document, given as buckets."""
        near = np.zeros(DIMENSIONS)
        for start in range(0, len(words) - 1, POOLED_WORDS):
            part = self.vectors[words[start:start + POOLED_WORDS + 1]]
            near += np.einsum("ij,ij->j", part[1:], part[:-1])
        mean = np.bincount(words, minlength=BUCKETS) @ self.vectors / max(len(words), 1)
        return np.concatenate([mean, near / max(len(words) - 1, 1)])


def fit(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "quality") -> QualityModel:
    """Learn word vectors from all ``texts``, and scores from those that ``labels`` (key and label)
    marks with 0 or 1."""
    model = QualityModel(word_vectors(texts, text), None, 0.5)
    marks = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    rows = texts.select(F.col(key).alias("key"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("hash")).join(marks, "key")
    # Copies count once: a hash draws all of them or none.
    ones, count, different = rows.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*"),
                                      F.count_distinct("hash", "label")).first()
    model.share = (ones + 1) / (count + 2)
    if ones in (0, count):
        return model
    # Texts are never shuffled: the keys of the sample, few as they are, go to them.
    drawn = (rows.where(F.pmod(F.xxhash64("hash", "label"), F.lit(1_000_003)) < 1_000_003 * min(1.0, SAMPLE_ROWS / different))
             .groupBy("hash", "label").agg(F.min("key").alias("key")).select("key", "label"))
    chosen = texts.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(drawn), "key").drop("key")
    pooled = _map_pooled(chosen, model, "pooled binary", lambda x: x.tobytes())
    sample = sorted((r["pooled"], r["label"]) for r in pooled.collect())
    if len({label for _, label in sample}) == 2:
        order = np.random.default_rng(3).permutation(len(sample))
        x = np.frombuffer(b"".join(p for p, _ in sample)).reshape(len(sample), -1)
        model.network = fit_network(x[order], np.array([y for _, y in sample])[order])
    return model


def _map_pooled(df: DataFrame, model: QualityModel, target: str, function: Callable[[np.ndarray], object],
                text: str = "text") -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(model)

    def worker() -> Callable[[str], object]:
        buckets = Buckets()
        return lambda value: function(shared.value.pool(buckets.of(value)))

    return map_column(df, text, target, worker)


def predict(df: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Put ``score`` (0 to 1, higher: label 1 is likelier) in the place of the text."""
    network, share = model.network, model.share
    return _map_pooled(df, model, "score double",
                       lambda x: float(network.score(x)) if network else share, text)
