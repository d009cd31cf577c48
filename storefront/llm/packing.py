"""Packing tokenised documents into training sequences by best-fit decreasing.

A document's ids, closed by an end id, are first cut into full windows.  What is left of
each document is shorter than a window; these rests are placed longest first, each into
the open window with the least room that still takes it.  A segment tree over the room
left finds that window.  Every task packs its own rows, so nothing is shuffled, and packs
what it has gathered whenever that reaches ``GATHERED_IDS``, so memory stays bounded.

Null and empty texts consist of the end id alone.  Repeated rows are packed repeatedly.
Only the key and the text column are used.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.batches import ROWS, Memory, once, read_bytes
from storefront.llm.words import WordSplitter, chunks_of

# Ids that a task gathers before it packs them (64 MB); a document counts as so many more.
GATHERED_IDS = 16_000_000
DOCUMENT_IDS = 64

# Bytes of chunks, and as many of words, that a Python worker remembers.
MEMORY_BYTES = 64 << 20

PIECES = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                    ("offset", pa.int64())])


class ChunkEncoder(Memory):
    """Chunk of text without spaces or line breaks to its ids, packed as little-endian
    unsigned 32-bit integers."""

    def __init__(self, vocabulary: bytes) -> None:
        super().__init__(MEMORY_BYTES)
        self.splitter = WordSplitter(vocabulary)
        self.tokenizer = self.splitter.tokenizer
        self.model = self.tokenizer.model
        self.words = Memory(MEMORY_BYTES)

    def __missing__(self, chunk: str) -> bytes:
        if self.splitter.special.search(chunk):
            packed = self.pack(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        else:
            packed = b"".join(map(self.word, self.splitter.spelt(chunk)))
        return self.keep(chunk, packed)

    def word(self, word: str) -> bytes:
        packed = self.words.get(word)
        return packed or self.words.keep(word, self.pack([t.id for t in self.model.tokenize(word)]))

    @staticmethod
    def pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, chunks_of(text)))


class OpenWindows:
    """Windows by the room left in them, under a segment tree that tells where there are any."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.some = [False] * (2 * self.leaves)
        self.windows: dict[int, list[int]] = defaultdict(list)

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        node = room + self.leaves
        while node and not self.some[node]:
            self.some[node] = True
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """The window with the least room that is at least ``length``, and that room."""
        node = length + self.leaves
        while not self.some[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.some[node]
        room = node - self.leaves
        window = self.windows[room].pop()
        if not self.windows[room]:
            self.some[node] = False
            while node > 1 and not self.some[node ^ 1]:
                node >>= 1
                self.some[node] = False
        return window, room


def best_fit(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """For each length, all below ``window``, the number of its window and its offset there."""
    placed = [(0, 0)] * len(lengths)
    opened, count = OpenWindows(window), 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = opened.take(lengths[i])
        if found is None:
            found, count = (count, window), count + 1
        number, room = found
        placed[i] = number, window - room
        if room > lengths[i]:
            opened.add(room - lengths[i], number)
    return placed


def _pack_rows(rows: Iterator[tuple[int, bytes]], window: int, first: int) -> Iterator[tuple]:
    """Pieces of documents, given as keys and packed ids; sequences are numbered from ``first``."""
    rests: list[tuple] = []
    gathered = 0
    for key, ids in rows:
        total = len(ids) // 4
        full = total - total % window
        for start in range(0, full, window):
            yield key, start, window, ids[4 * start:4 * (start + window)], total, first, 0
            first += 1
        if full < total:
            rests.append((key, full, total - full, ids[4 * full:], total))
            gathered += total - full + DOCUMENT_IDS
        if gathered >= GATHERED_IDS:
            yield from _place(rests, window, first)
            first += len(rests)
            rests, gathered = [], 0
    yield from _place(rests, window, first)


def _place(rests: list[tuple], window: int, first: int) -> Iterator[tuple]:
    for rest, (number, offset) in zip(rests, best_fit([r[2] for r in rests], window), strict=True):
        yield *rest, first + number, offset


def pack(df: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text",
         window: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: the key, ``start`` (ids of the document before it),
    ``length``, ``ids`` (packed as little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence."""
    shared = df.sparkSession.sparkContext.broadcast(read_bytes(vocabulary_path))
    end = ChunkEncoder.pack([end_id])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode: Callable[[str], bytes] = once(
            ("pack", vocabulary_path), lambda: ChunkEncoder(shared.value)).encode

        def rows() -> Iterator[tuple[int, bytes]]:
            for whole in batches:
                for start in range(0, whole.num_rows, ROWS):
                    keys, texts = (c.to_pylist() for c in whole.slice(start, ROWS).columns)
                    for name, value in zip(keys, texts, strict=True):
                        yield name, encode(value or "") + end

        pieces: list[tuple] = []
        for piece in _pack_rows(rows(), window, TaskContext.get().partitionId() << 36):
            pieces.append(piece)
            if len(pieces) == ROWS:
                yield _batch(pieces)
                pieces = []
        yield _batch(pieces)

    packed = df.select(F.col(key).cast("long"), F.col(text)).mapInArrow(
        run, "key long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
             "offset long")
    return packed.withColumnRenamed("key", key)


def _batch(pieces: list[tuple]) -> pa.RecordBatch:
    columns = zip(*pieces, strict=True) if pieces else [[]] * len(PIECES)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)], schema=PIECES)
