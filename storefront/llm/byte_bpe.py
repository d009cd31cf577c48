"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

A text is split into pre-tokens, and each pre-token's bytes are merged pair by pair,
lowest rank first and leftmost first among equal ranks.  Pending merges wait in one
bucket per rank, each holding positions of a linked list of tokens; a two-level bitmap
over the ranks yields the next non-empty bucket by find-first-set.  A merge leaves
entries of its neighbours behind, which are recognised as stale and skipped when they
come up.  The cost is close to linear in the length of a pre-token, so a megabyte
without a space is no problem.

Null and empty texts encode to no ids and decode to an empty text.  Other columns of the
input, whatever their names, are kept unless they have the name of an output column.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from heapq import heappop, heappush
from struct import pack

import numpy as np
import regex
from pyspark.sql import DataFrame

from storefront.llm.batches import map_column, read_bytes

# The split pattern that belongs to the published 50k byte-level vocabularies.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# The same for texts of ASCII characters alone, which the faster standard module can split.
ASCII_SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+"
                       r"|\s+(?!\S)|\s+")

# Letters and numbers that came after Unicode 16.  Vocabularies were published with older tables, by
# which these are neither.
NEWER = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd-\ua7f1"
    "\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f"
    "\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6e2\U0001e6e4-\U0001e6e5"
    "\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    "\U0002cea2-\U0002cead\U000323b0-\U0003fc3f")

OLDER_SPLIT_PATTERN = (
    rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?[\p{{L}}--[{NEWER}]]+| ?[\p{{N}}--[{NEWER}]]+"
    rf"| ?[[^\s\p{{L}}\p{{N}}]||[{NEWER}]]+|\s+(?!\S)|\s+")

# Encoded pre-tokens that a Python worker remembers, and the longest one it keeps.
MEMORY_ENTRIES = 1_000_000
MEMORY_BYTES = 48


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from a rank file (base64 token, space, rank per line)."""
    pairs = (line.split() for line in data.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """The function that cuts a text into pre-tokens."""
    split = regex.compile(pattern).findall
    if pattern != SPLIT_PATTERN:
        return split
    plain = re.compile(ASCII_SPLIT_PATTERN, re.ASCII).findall
    newer, older = re.compile(f"[{NEWER}]").search, regex.compile(OLDER_SPLIT_PATTERN).findall
    return lambda text: plain(text) if text.isascii() else older(text) if newer(text) else split(text)


class PieceEncoder(dict):
    """Pre-token to its ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        ids = self.merge(data)
        packed = pack(f"<{len(ids)}I", *ids)
        if len(data) <= MEMORY_BYTES:
            if len(self) >= MEMORY_ENTRIES:
                self.clear()
            self[piece] = packed
        return packed

    def merge(self, data: bytes) -> list[int]:
        """Ids of one pre-token.

        ``after`` and ``before`` link the tokens by start position; ``pending[i]`` is the
        rank of merging the token at ``i`` with the next one.  ``summary`` has a bit for
        each block of 256 ranks that has a bit in ``blocks``, which has one for each
        rank with a heap of positions in ``buckets``.
        """
        rank_of = self.ranks.get
        if (whole := rank_of(data)) is not None:
            return [whole]
        size = len(data)
        after = list(range(1, size + 2))
        before = list(range(-1, size))
        pending = [rank_of(data[i:i + 2], -1) for i in range(size)]
        pending[-1] = -1
        buckets: dict[int, list[int]] = {}
        blocks: dict[int, int] = {}
        summary = 0
        fresh = [(rank, i) for i, rank in enumerate(pending) if rank >= 0]
        while True:
            for rank, i in fresh:
                if rank in buckets:
                    heappush(buckets[rank], i)
                else:
                    buckets[rank] = [i]
                    block = rank >> 8
                    blocks[block] = blocks.get(block, 0) | 1 << (rank & 255)
                    summary |= 1 << block
            if not summary:
                break
            block = (summary & -summary).bit_length() - 1
            bits = blocks[block]
            rank = block << 8 | (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket)
            if not bucket:
                del buckets[rank]
                blocks[block] = bits = bits & (bits - 1)
                if not bits:
                    summary &= summary - 1
            fresh = []
            if pending[i] != rank:
                continue
            gone = after[i]
            after[i] = end = after[gone]
            pending[gone] = -1
            if end < size:
                before[end] = i
                pending[i] = new = rank_of(data[i:after[end]], -1)
                if new >= 0:
                    fresh.append((new, i))
            else:
                pending[i] = -1
            if i:
                left = before[i]
                pending[left] = new = rank_of(data[left:end], -1)
                if new >= 0:
                    fresh.append((new, left))
        ids, i = [], 0
        while i < size:
            ids.append(rank_of(data[i:after[i]]))
            i = after[i]
        return ids


def encode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids``: the token ids of ``text``, packed as little-endian unsigned 32-bit
    integers in a binary column.  The text column is dropped; strings of special tokens
    are ordinary text."""
    shared = df.sparkSession.sparkContext.broadcast(read_bytes(ranks_path))

    def worker():
        encoder = PieceEncoder(parse_ranks(shared.value))
        split = splitter(pattern)
        return lambda value: b"".join(map(encoder.__getitem__, split(value)))

    return map_column(df, text, f"`{ids}` binary", worker, key=("encode", ranks_path, pattern))


def decode(df: DataFrame, ranks_path: str, ids: str = "ids", data: str = "decoded") -> DataFrame:
    """Add ``data``: the bytes that the packed ``ids`` stand for.  An id outside the
    vocabulary raises an error."""
    shared = df.sparkSession.sparkContext.broadcast(read_bytes(ranks_path))

    def worker():
        ranks = parse_ranks(shared.value)
        tokens = {rank: token for token, rank in ranks.items()}
        return lambda value: b"".join(
            map(tokens.__getitem__, np.frombuffer(value, dtype="<u4").tolist()))

    return map_column(df, ids, f"`{data}` binary", worker, key=("decode", ranks_path), keep=True)
