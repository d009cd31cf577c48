"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A document's fingerprint has a bit set where over half of its word shingles' hashes have
it set.  Fingerprints that differ in at most ``max_bits`` bits are linked, and documents
that links connect, directly or through others, form a group.

Comparing all fingerprints would grow with the square of their number.  Equal ones are
therefore reduced to one first.  Then the 64 bits are cut into blocks, two more than may
differ, so that linked fingerprints agree on two blocks at least; each fingerprint is
dealt out under every pair of blocks.  Among those that meet, a table of distances to
reference fingerprints (the pivots) discards pairs: by the triangle inequality, linked
ones differ by at most ``max_bits`` in every column.  The survivors are verified bit by
bit.  A task hands on a spanning forest of the links it found, never all pairs.

Null and empty texts, and texts of white space, have fingerprint zero and are linked like
any other.  Repeated rows get the same result each.  A row whose id is null joins its
group but is never the one the group is named for; a group of such rows alone has a null
name.  Only the id and the text column are used.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storefront.llm.batches import map_column
from storefront.llm.components import checkpointed, connect

HASH_SEED = 42

# Reference fingerprints, well apart from each other as hashes are.
PIVOTS = np.array([xxh64_intdigest(f"pivot {i}", HASH_SEED) for i in range(16)], dtype="<u8")

# Fingerprints that are compared within one group of rows; a key that more share is
# dealt out as pairs of parts.
PART_ROWS = 4096

# Rows that a task gathers before it looks for links among them.
TASK_ROWS = 200_000


def fingerprint(text: str, width: int = 4) -> int:
    """SimHash of a text's shingles of ``width`` words, as a signed 64-bit integer."""
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(df: DataFrame, text: str = "text", width: int = 4) -> DataFrame:
    """Replace ``text`` by ``fingerprint``, a 64-bit integer."""
    return map_column(df, text, "fingerprint long",
                      lambda: lambda value: fingerprint(value, width), key=("simhash", width))


def _block_keys(column: F.Column, max_bits: int) -> F.Column:
    """An array of keys: the bits of each pair of blocks, with the pair's number on top."""
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]

    def bits(block: tuple[int, int]) -> F.Column:
        return F.shiftrightunsigned(column, block[0]).bitwiseAND((1 << block[1]) - 1)

    return F.array(*(
        F.shiftleft(F.lit(n).cast("long"), 56).bitwiseOR(F.shiftleft(bits(a), b[1]).bitwiseOR(bits(b)))
        for n, (a, b) in enumerate(combinations(blocks, 2))))


def _meet(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Rows of (key, part, other, fingerprint, head): those equal in the first three are to
    be compared."""
    keyed = distinct.select(F.explode(_block_keys(F.col("fingerprint"), max_bits)).alias("key"),
                            "fingerprint", "head")
    crowded = (keyed.groupBy("key").count().where(F.col("count") > PART_ROWS)
               .select("key", F.ceil(F.col("count") / PART_ROWS).alias("parts")))
    # Each fingerprint of a crowded key goes to the cells of its own part with every part.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1),
                        lambda x: F.struct(F.least(x, F.coalesce(own, F.lit(0))).alias("part"),
                                           F.greatest(x, F.coalesce(own, F.lit(0))).alias("other")))
    return (keyed.join(crowded, "key", "left")
            .select("key", F.explode(cells).alias("cell"), "fingerprint", "head")
            .select("key", "cell.part", "cell.other", "fingerprint", "head"))


def linked_pairs(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Positions of linked fingerprints with equal keys, as arrays of pairs.

    ``keys`` are sorted.  Each row is compared with the first after it, the second, and so
    on until the key ends, for all rows at once.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    first = np.arange(len(keys))
    lag = 0
    while len(first):
        lag += 1
        first = first[first + lag < len(keys)]
        first = first[keys[first] == keys[first + lag]]
        near = first[np.abs(table[first] - table[first + lag]).max(axis=1, initial=0) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + lag]) <= max_bits]
        yield np.stack([near, near + lag])


def spanning_forest(heads: np.ndarray, pairs: Iterator[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Those pairs of ``heads`` that connect what no earlier pair has connected."""
    names, places = np.unique(heads, return_inverse=True)
    root = np.arange(len(names))
    for a, b in pairs:
        a, b = places[a], places[b]
        apart = root[a] != root[b]
        for x, y in zip(a[apart].tolist(), b[apart].tolist(), strict=True):
            i, j = x, y
            while root[i] != i:
                i = root[i]
            while root[j] != j:
                j = root[j]
            if i != j:
                root[max(i, j)] = min(i, j)
                yield int(names[x]), int(names[y])
        while (root[root] != root).any():
            root = root[root]


def links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) between the heads of distinct fingerprints that connect the same heads
    as all pairs within ``max_bits`` bits would; some may come repeatedly."""
    cell = ["key", "part", "other"]
    dealt = _meet(distinct, max_bits).repartition(*cell).sortWithinPartitions(*cell)

    def linked(rows: pa.Table) -> pa.RecordBatch:
        group = np.concatenate([[0], _changes(rows, cell).cumsum()])
        prints = rows["fingerprint"].to_numpy().view("<u8")
        forest = list(spanning_forest(rows["head"].to_numpy(), linked_pairs(group, prints, max_bits)))
        a, b = zip(*forest, strict=True) if forest else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # All cells but the last are whole; the last one waits for the next batch.
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held else rows
            ends = np.flatnonzero(_changes(held, cell))
            if len(ends) and held.num_rows >= TASK_ROWS:
                yield linked(held.slice(0, ends[-1] + 1))
                held = held.slice(ends[-1] + 1)
        if held:
            yield linked(held)

    return dealt.mapInArrow(run, "a long, b long")


def _changes(rows: pa.Table, columns: list[str]) -> np.ndarray:
    """For each row but the last, whether the next differs in any of the columns."""
    values = np.stack([rows[c].to_numpy() for c in columns])
    return (values[:, 1:] != values[:, :-1]).any(axis=0)


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``, the smallest id
    that links reach from it."""
    printed = checkpointed(fingerprints(
        df.select(F.col(key).cast("long").alias("_id"), F.col(text).alias("_text")), "_text", width))
    distinct = printed.groupBy("fingerprint").agg(F.min("_id").alias("head"))
    named = connect(links(distinct.where("head IS NOT NULL"), max_bits))
    groups = (distinct.join(named.withColumnRenamed("id", "head"), "head", "left")
              .select("fingerprint", F.coalesce("component", "head").alias("component_id")))
    return printed.join(groups, "fingerprint").select(
        F.col("_id").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """Keep of each group the document with the smallest id, with all its columns.  Rows
    whose id is null stay."""
    extra = (near_duplicates(df, key, text, width, max_bits)
             .where(F.col("component_id") != F.col(key)).select(F.col(key).alias("_extra")).distinct())
    return df.join(extra, df[key] == extra["_extra"], "left_anti")
