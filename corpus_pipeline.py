"""Turn raw documents into packed training sequences.

Each stage takes all documents that the stage before it kept and returns them with the same
columns, changed or fewer; the last returns each document's places in training sequences.
Stages are written to the shared folder and read again, so none repeats another's work; what a stage
leaves is removed once the result is stored.

Null and empty texts fail the quality rules. An empty table gives no sequences. Other columns of the
documents, whatever their names, pass through all stages but the last.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetally.llm.line_runs import dedup_lines
from facetally.llm.packing import pack_documents
from facetally.llm.quality_rules import judge_quality
from facetally.llm.queries import tokenizer_file
from facetally.llm.secret_tags import redact_secrets
from facetally.llm.simhash import simhash_groups
from facetally.session import store_result
from facetally.sources.tables import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without those whose id is in ``rejected``."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def same_columns(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the number of characters that the changed text has."""
    if "n_chars" in docs.columns:
        size = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(F.col("text").isNotNull(), size))
    return changed.select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return without(docs, judge_quality(docs).where(~F.col("kept")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document has."""
    # Columns of the documents' own keep clear of the numbers that the operator adds.
    own = {name: f"_own_{name}" for name in ("n_lines", "n_dropped") if name in docs.columns}
    kept = dedup_lines(docs.withColumnsRenamed(own)).drop("n_lines", "n_dropped")
    return same_columns(kept.withColumnsRenamed({hidden: name for name, hidden in own.items()}), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = simhash_groups(docs, shingle_words=3, max_distance=3)
    return without(docs, groups.where("doc_id != component_id"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts."""
    return same_columns(redact_secrets(docs), docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``; only the result stays stored."""

    def build() -> DataFrame:
        docs = read_table(spark, folder, "documents")
        for name, stage in STAGES:
            docs = store_result(spark, name.replace(" ", "-"), partial(stage, spark, docs, folder))
        return docs

    return store_result(spark, "corpus", build)
