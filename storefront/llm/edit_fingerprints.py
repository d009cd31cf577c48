"""Document fingerprints by a randomised edit embedding.

A walk reads a text character by character and writes the current one at every step; how
many steps it stays on a character is random, but depends only on the step and the
character.  Two walks over similar texts therefore fall into step again after an edit, and
the number of steps at which they write different characters (a Hamming distance) follows
the number of edits.

The fingerprint samples the steps: all of the first 64, then 64 spread over the next 64,
the next 128, the next 256 and so on, each as one bit of a hash of the character written.
So a fingerprint is as long as the logarithm of the text, and weighting each bit by the
steps it stands for estimates the share of equal steps (``likeness``).  For a search, bits
sampled from the longest stretches form bands; fingerprints that agree on a band are
verified by their likeness.

Null and empty texts have the fingerprint of no steps, which is like itself (1) and like
no other (0).  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.llm.batches import map_column

# The random decisions repeat after so many steps; characters share so many rows of them.
PERIOD, ROWS = 4096, 64

# Bits of a band, and the stretches of a fingerprint (the longest) that give bands.
BAND_BITS, BAND_STRETCHES = 16, 4


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values * np.uint64(0xD6E8FEB86659FD93)


# Texts that are walked side by side, as long as there are so many.
SIDE_BY_SIDE = 12


def walker() -> Callable[[list[str]], list[list[int]]]:
    """The function from texts to fingerprints: the number of steps, then 64 bits a stretch."""
    moves = np.random.default_rng(1).integers(0, 2, (ROWS, PERIOD), dtype=bool)
    moves[:, -1] = True
    # For each row and step, the step after the next move.
    steps = np.arange(PERIOD)
    leave = np.minimum.accumulate(np.where(moves, steps, PERIOD)[:, ::-1], axis=1)[:, ::-1]
    after = ((leave + 1) % PERIOD).ravel()
    numbers = list(range(PERIOD))
    after_list = [numbers[x] for x in after.tolist()]

    samples = [np.arange(64)]
    while len(samples) < 40:
        start = 32 << len(samples)
        samples.append(start + ((np.arange(64) * 2 + 1) * start) // 128)

    def walk(rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each character, the step (within the period) at which its text's walk leaves
        it.  Texts begin at ``starts`` and are sorted by size, the longest first."""
        left = np.empty_like(rows)
        step = np.zeros(len(starts), dtype=np.int64)
        # How many texts have a character at each place, up to the last with enough of them.
        places = sizes[SIDE_BY_SIDE - 1] if len(sizes) >= SIDE_BY_SIDE else 0
        counts = len(sizes) - np.searchsorted(sizes[::-1], np.arange(places), side="right")
        for place, count in enumerate(counts.tolist()):
            at = starts[:count] + place
            left[at] = step[:count] = after[rows[at] + step[:count]]
        for i in np.flatnonzero(sizes > places).tolist():
            now = int(step[i])
            rest = slice(starts[i] + places, starts[i] + sizes[i])
            left[rest] = [now := after_list[row + now] for row in rows[rest].tolist()]
        return left

    def fingerprint(codes: np.ndarray, left: np.ndarray) -> list[int]:
        if not len(codes):
            return [0]
        stays = np.diff(left, prepend=0) % PERIOD
        ends = np.cumsum(np.where(stays, stays, PERIOD))
        total = int(ends[-1])
        words = [total]
        for at in samples:
            if at[0] >= total:
                break
            places = np.searchsorted(ends, at, side="right")
            written = codes[np.minimum(places, len(codes) - 1)]
            bits = _mixed(written + (at.astype(np.uint64) << np.uint64(21))) >> np.uint64(63)
            bits[at >= total] = 0
            words.append(int(np.packbits(bits.astype(np.uint8)).view(">i8")[0]))
        return words

    def all_fingerprints(texts: list[str]) -> list[list[int]]:
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
        rows = (_mixed(codes) >> np.uint64(58)).astype(np.int64) * PERIOD
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        ends = np.cumsum(sizes)
        order = np.argsort(-sizes, kind="stable")
        left = walk(rows, (ends - sizes)[order], sizes[order])
        return [fingerprint(codes[end - size:end], left[end - size:end])
                for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]

    return all_fingerprints


def fingerprints(df: DataFrame, text: str = "text", target: str = "fingerprint") -> DataFrame:
    """Replace ``text`` by ``target``, an array of 64-bit integers."""
    return map_column(df, text, f"`{target}` array<bigint>", walker, key="edit fingerprints", together=True)


def likeness(a: Column, b: Column) -> Column:
    """The estimated share (0 to 1) of steps at which two texts' walks write the same."""
    most = F.greatest(a[0], b[0])
    apart = F.zip_with(a, b, lambda x, y: F.bit_count(
        F.coalesce(x, F.lit(0)).bitwiseXOR(F.coalesce(y, F.lit(0)))))
    # The first element is the number of steps; a bit of a stretch stands for 1, 1, 2, 4 ... steps.
    steps = F.aggregate(
        F.transform(apart, lambda n, i: F.when(i == 0, 0.0).otherwise(
            n * F.pow(F.lit(2.0), F.greatest(i - 2, F.lit(0))))), F.lit(0.0), lambda s, x: s + x)
    return F.when(most == 0, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - 2 * steps / most))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as lowercase hexadecimal digits, 16 for each integer."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def bands(fingerprint: Column) -> Column:
    """Keys of which similar fingerprints share one: parts of their longest stretches."""
    count = F.size(fingerprint)
    stretches = F.sequence(F.greatest(F.lit(1), count - BAND_STRETCHES), count - 1)
    cuts = range(0, 64, BAND_BITS)
    parts = F.transform(stretches, lambda i: F.array(*(
        F.concat_ws(":", i, F.lit(cut), F.shiftrightunsigned(F.element_at(fingerprint, i + 1), cut)
                    .bitwiseAND((1 << BAND_BITS) - 1)) for cut in cuts)))
    return F.when(count > 1, F.flatten(parts)).otherwise(F.array(F.lit("none")))


def similar(queries: DataFrame, rows: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs (fingerprint, other, likeness) of distinct fingerprints of a stated set of
    queries and of ``rows`` that share a band and have at least the given likeness."""
    left = queries.select("fingerprint").distinct().select(
        "fingerprint", F.explode(bands(F.col("fingerprint"))).alias("band"))
    right = rows.select(F.col("fingerprint").alias("other")).distinct().select(
        "other", F.explode(bands(F.col("other"))).alias("band"))
    return (left.join(right, "band").withColumn("likeness", likeness(F.col("fingerprint"), F.col("other")))
            .where(F.col("likeness") >= least).select("fingerprint", "other", "likeness").distinct())
