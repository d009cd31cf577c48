"""Token counts and packing input against the tokenizers library."""

import random

from tokenizers import Tokenizer

from storefront.llm import token_counts


def test_counts_equal_the_library(documents, odd_texts, vocabulary):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(4)
    texts = odd_texts + ["".join(rng.choices(" ab'sStréÉ12漢\n\t!́", k=rng.randrange(60))) for _ in range(2000)]
    rows = token_counts.count_tokens(documents(*texts), path, limit=10).collect()
    assert len(rows) == len(texts)
    for row in rows:
        count = len(library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids)
        assert (row["n_tokens"], row["over_limit"]) == (count, count > 10)


def test_every_document_of_a_table(spark, sf0001, vocabulary):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    table = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in table.collect()}
    for row in token_counts.count_tokens(table, path, limit=2048).collect():
        text = texts[row["doc_id"]]
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        fitting = text[:row["fitting_chars"]]
        assert len(library.encode(fitting, add_special_tokens=False).ids) == min(2048, row["n_tokens"])


def test_every_prefix_of_a_word(vocabulary):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, "rb") as file:
        counter = token_counts.PrefixCounter(file.read())
    for word in ("internationalisation", "aaaaaaaaaaaaaaaaaaaaaaaaa", "schifffahrtsgesellschaft", "漢字仮名交じり文"):
        counts = [len(library.encode(word[:n], add_special_tokens=False).ids) for n in range(len(word) + 1)]
        for budget in range(1, counts[-1]):
            assert counter.fit(word, budget) == max(n for n, count in enumerate(counts) if count <= budget)


def test_budgets_around_special_tokens(vocabulary):
    with open(vocabulary("word_bpe_49k.json"), "rb") as file:
        counter = token_counts.PrefixCounter(file.read())
    text = "a<|endoftext|>b c"
    assert [counter.measure(text, budget) for budget in range(5)] == [(4, 0), (4, 1), (4, 14), (4, 16), (4, 17)]


def test_empty_table_and_clashing_columns(spark, vocabulary):
    path = vocabulary("word_bpe_49k.json")
    df = spark.createDataFrame([(1, "one two", "old", "kept")],
                               "doc_id long, text string, n_tokens string, _counted string")
    assert token_counts.count_tokens(df.limit(0), path, 5).count() == 0
    row = token_counts.count_tokens(df, path, 5).first()
    assert (row["_counted"], row["n_tokens"]) == ("kept", 2)
