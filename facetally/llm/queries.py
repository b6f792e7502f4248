"""The operators over the tables of a folder, with results as ids, counts and digests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetally.llm import benchmark_leaks, byte_pairs, embedding_links, language, licenses, line_runs, manifest
from facetally.llm import packing, quality_rules, secret_tags, simhash, site_quality, token_links
from facetally.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn(docs.where(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by at most three bits."""
    return simhash.simhash_groups(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def document_site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by its text, its source and its source's language section."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return site_quality.site_quality(docs, labels, host="source", path="lang")


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the lines that an earlier one has."""
    kept = line_runs.dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    return byte_pairs.token_digests(
        read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken")
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9."""
    return embedding_links.embedding_links(read_table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by voting rules."""
    return quality_rules.judge_quality(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets."""
    found = secret_tags.scan_secrets(read_table(spark, folder, "documents"))
    digest = F.sha2("base_spans", 256).alias("base_sha256")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", digest, "spans")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and which items."""
    index = benchmark_leaks.store_index(benchmark_leaks.index_documents(read_table(spark, folder, "documents")))
    found = benchmark_leaks.find_passages(index, read_table(spark, folder, "benchmark"))
    return found.select(
        F.col("doc").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof of membership, checked against a copy with some false sizes."""
    docs = read_table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = [F.col("n_chars") + 1 if column == "n_chars" else column for column in columns]
    falsified = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    presented = F.when(falsified, manifest.row_digest(changed))
    proven = manifest.manifest(docs, columns, "lang", "doc_id", presented)
    return manifest.check_proofs(proven).withColumnRenamed("id", "doc_id")


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every document."""
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return token_links.token_partners(read_table(spark, folder, "documents"), *paths).withColumnRenamed("doc", "doc_id")
