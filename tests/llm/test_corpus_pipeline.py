"""The stages from documents to training sequences.  The secret is made up."""

import corpus_pipeline


def test_stages_on_odd_documents(spark, documents, odd_texts):
    plain = " ".join(f"word{i}" for i in range(50))
    docs = documents(*odd_texts, plain, plain + " more", "the token=abcdef123 here",
                     lang="en").withColumn("score", corpus_pipeline.F.lit(1))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert not {0, 1, 2, 3} & set(texts) and 16 not in texts
    assert texts[19] == "the [SECRET] here" and plain in texts.values()
    pieces = corpus_pipeline.STAGES[-1][1](spark, kept, "")
    assert {r["doc_id"] for r in pieces.collect()} == set(texts)


def test_documents_without_any_label_stay(spark, documents):
    docs = documents("Some plain text", None, "12 + 3", "漢字", "")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["lang"]) for r in kept.collect()} == {(0, None), (3, None)}


def test_stages_on_an_empty_table(spark, documents):
    kept = documents("a").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, "")
    assert kept.count() == 0


def test_run_over_a_folder(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001)
    assert 0 < pieces.select("doc_id").distinct().count() <= spark.read.parquet(f"{sf0001}/documents.parquet").count()
