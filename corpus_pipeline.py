"""Prepares a folder's documents for training: good, distinct, uncontaminated texts as token ids.

Every stage takes the documents that the stage before it kept. Its result is
written to the shared checkpoint folder and read again, so that a lost executor
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import bpe, ngram_join, phrase_index, quality_rules, secret_scan
from eventlens.sources.tables import read_table
from eventlens.workdir import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the base rule or stand out from their language and source."""
    return quality_rules.kept_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id in each group of near copies: four fifths of their five-word shingles shared."""
    groups = ngram_join.near_duplicates(docs, n=5, percent=80)
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    found = phrase_index.overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(~phrase_index.contaminated()).select("row.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of credentials."""
    return secret_scan.without_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace texts by their token ids."""
    other = [c for c in docs.columns if c not in ("text", "n_chars", "token_ids", "n_tokens")]
    return docs.select(*other, bpe.token_ids(spark, F.col("text")).alias("token_ids")).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_distinct),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", remove_secrets),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-pipeline")
    return docs
