"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder
of the source tables, and returns documents with the same columns; the last returns pieces
of sequences.  ``run`` writes each result as Parquet into the shared folder and reads it
again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm import language_id, packing, secret_scan, simhash
from storefront.session import run_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language (null texts, and texts without a letter), and label
    those that have none; labels that are there stay.  If no document has a label, there is nothing
    to learn from, and the language stays null."""
    model = language_id.fit(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("row")
    found = language_id.predict(docs.select(others, "text"), model, keep_text=True)
    own = {"text": F.col("text"), "lang": F.coalesce("row.lang", "lang_pred")}
    return found.where("lang_pred != 'und'").select(*(
        own.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id."""
    return simhash.drop_near_duplicates(docs, width=4, max_bits=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in each document; one that has none stays as it is."""
    columns = docs.columns
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
