"""Jobs that apply the operators to whole tables of one folder.

Each takes the session and the folder with the tables.  Results carry digests of what the
operators produce, so that they stay small and can be compared; use the operators
themselves for texts, ids, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm import (
    byte_bpe, language_id, lexical_search, packing, quality, secret_scan, simhash, token_counts,
    vector_search, warc,
)
from storefront.session import run_dir

MODEL_WINDOW = 2048


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", *columns)


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold secrets: counts and places of the general kinds, and all places."""
    found = secret_scan.find_secrets(_documents(spark, folder))
    general = F.filter("secrets", lambda x: x["kind"].isin("assign", "access", "hex"))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(secret_scan.listed(general), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("secrets")).alias("spans"))


def byte_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Documents as byte-level BPE ids and back: digests of the ids and of the decoded bytes."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken", tokenizers)
    decoded = byte_bpe.decode(byte_bpe.encode(_documents(spark, folder), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return vector_search.nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def document_lengths(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of documents, and which exceed the window of the model."""
    documents = _documents(spark, folder).withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return token_counts.count_tokens(documents, _vocabulary("word_bpe_49k.json", tokenizers), MODEL_WINDOW).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the documents; the others
    are held out to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = _documents(spark, folder, "lang").withColumn("held_out", held_out)
    model = language_id.fit(documents.where(~F.col("held_out")))
    return language_id.predict(documents.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages to WARC archives and read them back, with the size and digest of
    the payloads as read."""
    warc.register(spark)
    archive = run_dir(spark, "archive")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    warc.records(pages).write.format("warc").mode("append").save(archive)
    read = spark.read.format("warc").load(archive)

    def page(urn: str) -> F.Column:
        return F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).cast("long")

    return read.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.coalesce(warc.base32_sha1(F.col("payload")), "payload_digest").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of documents, and the groups of near duplicates they form."""
    return simhash.near_duplicates(_documents(spark, folder)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    pieces = packing.pack(_documents(spark, folder), _vocabulary("word_bpe_49k.json", tokenizers),
                          window=MODEL_WINDOW)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labels; the others are held
    out to measure accuracy.  Documents below 0.3 count as poor."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    model = quality.fit(documents, labels.where(~held_out))
    return quality.predict(documents.withColumn("held_out", held_out), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
