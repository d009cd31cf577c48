"""Language identification by its accuracy on rows it hasn't learnt from."""

from pyspark.sql import functions as F

from storefront.llm import jobs, language_id


def test_accuracy_on_held_out_rows(spark, sf001):
    found = jobs.languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    rows = found.where("held_out AND lang IS NOT NULL").select("lang", "lang_pred", "score").collect()
    assert len(rows) > 200
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_texts_and_clashing_columns(spark, documents, odd_texts):
    labelled = documents("the cat and the dog", "a house on the hill", lang="en").union(
        documents("der Hund und die Katze", "ein Haus auf dem Berg", lang="de"))
    model = language_id.fit(labelled)
    rows = language_id.predict(documents(*odd_texts).withColumn("_found", F.lit("kept")), model).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        has_letter = any(c.isalpha() for c in odd_texts[row["doc_id"]] or "")
        assert row["lang_pred"] in (("en", "de") if has_letter else ("und",)) and row["_found"] == "kept"


def test_nothing_to_learn_from(documents):
    model = language_id.fit(documents("a", None))
    assert model is None
    assert language_id.predict(documents("a"), model).first()["lang_pred"] == "und"
    only = language_id.fit(documents("a b", lang="en"))
    assert language_id.predict(documents("x"), only).first()["lang_pred"] == "en"


def test_languages_whose_texts_are_copies_are_learnt(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_PER_LANGUAGE", 5)
    texts = {"en": "the weather was nice and we went there", "fr": "il faisait beau et nous y sommes allés",
             "de": "das Wetter war schön und wir gingen hin"}
    df = spark.createDataFrame([(t, lang) for lang, t in texts.items()] * 2000, "text string, lang string")
    found = language_id.predict(df.distinct(), language_id.fit(df), keep_text=True).collect()
    assert {r["lang_pred"]: r["text"] for r in found} == texts
