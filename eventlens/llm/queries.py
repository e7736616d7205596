"""The operators applied to whole tables of a corpus folder.

Each function takes a SparkSession and the folder that holds ``documents``,
``pages``, ``benchmark`` and ``labels``, and returns one row per document or
page, computed from its whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import bpe, html_text, language_id, language_model, ngram_join, phrase_index, pii, quality_classifier, quality_rules, secret_scan, shared_lines
from eventlens.sources.tables import read_table


def _fold(parts: int) -> Column:
    """A fixed split of documents into ``parts`` by their id's checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every text, with digests of its token ids and of the text decoded from them."""
    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", bpe.round_trip_digest(spark, F.col("text")).alias("r")).select("doc_id", "r.*")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without menus, adverts, forms and reader comments."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", html_text.page_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every text."""
    documents = read_table(spark, data_dir, "documents")
    found = documents.select("doc_id", pii.personal_data(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    base = F.filter("found", lambda s: s.kind.isin(*pii.BASE_KINDS))
    return found.select("doc_id", *map(count, pii.BASE_KINDS), F.sha2(places(base), 256).alias("base_sha256"), places(F.col("found")).alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is good, learned from four fifths of the labelled documents."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = _fold(5) == 0
    model = quality_classifier.train(documents.where(~held_out), labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_classifier.scorer(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text, learned from two thirds of the documents with a known one."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _fold(3) == 1
    model = language_id.train(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.predictor(model)("text").alias("r"))
    return found.select("doc_id", "held_out", F.col("r.lang").alias("lang_pred"), "r.score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it is in keeping with its language and source."""
    judged = quality_rules.verdicts(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "counts.*", "base_failed", "kept", "distance")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items, and of which."""
    found = phrase_index.overlaps(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    ids = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), phrase_index.contaminated().alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to: nine tenths of their three-word shingles shared."""
    found = ngram_join.near_duplicates(read_table(spark, data_dir, "documents"), n=3, percent=90)
    return found.select("doc_id", F.col("n_grams").cast("long").alias("n_shingles"), "component_id")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every text under a model of nine tenths of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _fold(10) == 0
    found = language_model.scores(documents, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where texts hold credentials, one row for each."""
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents"))


def texts_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of every document stay only in a newer one, with a digest of the text that is left."""
    found = shared_lines.without_shared_lines(read_table(spark, data_dir, "documents"))
    return found.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
