"""The text operators applied to the stored tables, one function per result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (contamination, filter_audit, language, licenses, near_duplicates, shards, similar_vectors,
                          token_alignment, tokens, top_products, toxicity, warc)
from shoplake.session import run_dir
from shoplake.sources.tables import read_table


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard (0 to 39) and place in it for every document, with nearly equal bytes per shard."""
    docs = read_table(spark, base_dir, "documents").withColumn("text_crc32", shards.unsigned_crc32(F.col("text")))
    return shards.shard_by_bytes(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that repeat benchmark passages, and the items they come from."""
    found = contamination.find_contamination(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and digests."""
    encoded = tokens.encode(read_table(spark, base_dir, "documents").select("doc_id", "text")).drop("text")
    return tokens.decode(encoded).select(
        "doc_id", F.floor(F.octet_length("tokens") / 4).alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component of each document under links of 85 % shared four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"), words=4, percent=85)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page written to web archives, as read back from them."""
    path = run_dir(spark, "archives")
    warc.write_archives(read_table(spark, base_dir, "pages"), path)
    page = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return warc.read_archives(spark, path, payloads=False).where("problem IS NULL").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def _remainder(divisor: int) -> Column:
    """Fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of training."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = _remainder(4) == 2
    network = language.train_identifier(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), network).select(
        "doc_id", "held_out", "lang_pred", "score")


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them is held out of training."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = _remainder(5) == 0
    labels = read_table(spark, base_dir, "labels").where(~held_out).select("doc_id", "toxic")
    classifier = toxicity.train_classifier(docs, labels)
    return toxicity.score_toxicity(docs.withColumn("held_out", held_out), classifier).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def closest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding with all others."""
    return top_products.top_products(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def license_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence that each document is, and those that its lines name."""
    return licenses.find_licenses(read_table(spark, base_dir, "documents"), licenses.known_licenses(spark))


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and classes of embeddings with equal labels and a cosine of 0.93 or more."""
    return similar_vectors.link_vectors(read_table(spark, base_dir, "embeddings"), at_least=0.93)


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove from each source, at every step of every order."""
    checked = filter_audit.text_checks(read_table(spark, base_dir, "documents").select("doc_id", "source", "text"))
    # One row per document, so that a repeated label counts its document once.
    labels = read_table(spark, base_dir, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    filters = dict(zip("ABCDE", map(F.col, ("short", "repetitive", "capitals", "symbols", "repeated"))))
    return filter_audit.audit_filters(checked.join(labels, "doc_id", "left"), filters, F.col("source"), {
        "good_lost": F.col("good") == 1, "toxic_lost": F.col("toxic") == 1})


def tokenizer_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how usual their links are."""
    return token_alignment.align_tokenizers(read_table(spark, base_dir, "documents"))
