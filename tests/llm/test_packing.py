"""Packing: every id in exactly one piece, sequences without gaps, and little padding."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from storefront.llm import packing


def check(pieces, texts, library, window):
    """The texts' ids are there once, in gapless sequences; returns the ids in each sequence."""
    ids, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        assert 0 < p["length"] <= window and len(p["ids"]) == 4 * p["length"]
        ids[p["doc_id"]][p["start"]] = np.frombuffer(p["ids"], "<u4").tolist(), p["doc_tokens"]
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for key, text in texts.items():
        want = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        parts = [ids[key][start] for start in sorted(ids[key])]
        assert [x for part, _ in parts for x in part] == want
        assert {total for _, total in parts} == {len(want)}
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= window
    return [sum(length for _, length in placed) for placed in sequences.values()]


def test_odd_texts(documents, odd_texts, vocabulary):
    path = vocabulary("word_bpe_49k.json")
    pieces = packing.pack(documents(*odd_texts), path, window=64).collect()
    check(pieces, dict(enumerate(odd_texts)), Tokenizer.from_file(path), 64)


def test_whole_table_with_little_padding(spark, sf001, vocabulary):
    path = vocabulary("word_bpe_49k.json")
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in table.collect()}
    filled = check(packing.pack(table, path).collect(), texts, Tokenizer.from_file(path), 2048)
    assert sum(filled) / (2048 * len(filled)) > 0.99


def test_best_fit_takes_the_tightest_window():
    # 7, 6 and 5 open windows with rooms 3, 4 and 5; 4 fits exactly, 3 too, 2 goes to the last.
    assert packing.best_fit([5, 7, 6, 2, 4, 3], 10) == [(2, 0), (0, 0), (1, 0), (2, 5), (1, 6), (0, 7)]


def test_full_gatherings_are_packed_one_by_one(monkeypatch):
    monkeypatch.setattr(packing, "GATHERED_IDS", 20)
    rows = [(i, b"abcd" * (1 + i % 7)) for i in range(50)]
    pieces = list(packing._pack_rows(iter(rows), 8, 0))
    assert sum(p[2] for p in pieces) == sum(len(ids) // 4 for _, ids in rows)
    placed = defaultdict(int)
    for p in pieces:
        placed[p[5]] += p[2]
    assert max(placed.values()) <= 8


def test_empty_table_nulls_and_repeats(spark, vocabulary):
    path = vocabulary("word_bpe_49k.json")
    df = spark.createDataFrame([(1, "one two", 5), (1, "one two", 5), (None, None, 6)],
                               "doc_id long, text string, start int")
    assert packing.pack(df.limit(0), path).count() == 0
    rows = packing.pack(df, path).collect()
    assert sorted((r["doc_id"] or 0, r["length"]) for r in rows) == [(0, 1), (1, 3), (1, 3)]


def test_memory_stays_within_its_bytes(monkeypatch, vocabulary):
    monkeypatch.setattr(packing, "MEMORY_BYTES", 3000)
    with open(vocabulary("word_bpe_49k.json"), "rb") as file:
        encoder = packing.ChunkEncoder(file.read())
    text = " ".join(f"chunk{i}" for i in range(500))
    first = encoder.encode(text)
    assert encoder.encode(text) == first
    assert len(encoder) < 15 and len(encoder.words) < 15
