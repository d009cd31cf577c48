"""Byte-level BPE against the tiktoken library, and back to the text."""

import random

import numpy as np
import tiktoken

from storefront.llm import byte_bpe


def reference(path):
    with open(path, "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_equals_the_library_and_decodes_to_the_text(spark, documents, odd_texts, vocabulary):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    library = reference(path)
    rng = random.Random(3)
    texts = odd_texts + ["".join(rng.choices(" ab'stré12漢\n\t!", k=rng.randrange(60))) for _ in range(2000)]
    rows = byte_bpe.decode(byte_bpe.encode(documents(*texts), path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_every_document_of_a_table(spark, sf0001, vocabulary):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    library = reference(path)
    table = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in table.collect()}
    rows = byte_bpe.encode(table, path).collect()
    assert len(rows) == len(texts)
    assert all(np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(texts[r["doc_id"]] or "")
               for r in rows)


def test_equal_ranks_merge_from_the_left(vocabulary):
    with open(vocabulary("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        encoder = byte_bpe.PieceEncoder(byte_bpe.parse_ranks(file.read()))
    library = reference(vocabulary("byte_bpe_multi_50k.tiktoken"))
    for text in ("a" * 1001, "ab" * 777, "aab" * 500, "abcab" * 300):
        assert encoder.merge(text.encode()) == library.encode_ordinary(text)


def test_empty_table_and_clashing_columns(spark, vocabulary):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    df = spark.createDataFrame([(1, "a", "old", "kept")], "doc_id long, text string, ids string, data string")
    assert byte_bpe.encode(df.limit(0), path).count() == 0
    row = byte_bpe.encode(df, path).first()
    assert (row["data"], len(row["ids"])) == ("kept", 4)


def test_letters_and_numbers_are_those_of_the_published_tokenizer():
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    split = byte_bpe.splitter(byte_bpe.SPLIT_PATTERN)
    for pattern, start in ((r"\p{L}", "a"), (r"\p{N}", "1")):
        single = tiktoken.Encoding("single", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)},
                                   special_tokens={})
        known = set(single.decode(single.encode_ordinary(every)))
        assert {c for c in every if len(split(start + c)) == 1} == known
