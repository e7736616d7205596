"""Benchmark passages in training texts, found with a positional inverted index.

A phrase window is a run of consecutive words of a benchmark item (the whole
item, if it is shorter). Postings, (document, position) of a term, are stored
for the terms that tell windows apart: the two rarest of each window, by their
number of occurrences in the training texts. Subtracting each term's offset in
the item turns a posting into the position where the item would begin; where
the lists of both terms agree, the item's other words are compared in place.

``overlaps`` reports exact phrase matches, ``near_matches`` the windows whose
words all occur close together in any order. Null texts have no words, and
items without words match nothing. Repeated items count once by their id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.text_columns import ascii_lower, split_words
from eventlens.workdir import stored

WINDOW = 13
#: A document counts as contaminated where one in so many of its words is hit.
HIT_PART = 20
#: Term tables of more rows than this are joined by shuffling instead of a broadcast.
BROADCAST_ROWS = 500_000
_BETWEEN = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def words(text: Column) -> Column:
    """Lower-case runs of digits, letters and characters beyond ASCII."""
    return split_words(ascii_lower(text), _BETWEEN)


def _small(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast if its row count allows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _item_terms(items: DataFrame) -> DataFrame:
    """(item, offset, term, n) of every word of every item (item_id, text) that has one."""
    listed = items.select(F.struct("item_id", "text").alias("item"), words(F.col("text")).alias("words")).distinct()
    return listed.select("item", F.size("words").alias("n"), F.posexplode("words").alias("offset", "term"))


def _occurrences(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.posexplode(words(F.col("text"))).alias("position", "term"))


def _probes(terms: DataFrame, documents: DataFrame, window: int) -> DataFrame:
    """(item, first, second) offsets of the two rarest terms of each window that can occur at all."""
    vocabulary = _small(terms.select("term").distinct())
    frequency = _occurrences(documents).select("term").join(vocabulary, "term").groupBy("term").agg(F.count("*").alias("frequency"))
    ranked = terms.join(frequency, "term", "left").withColumn("rank", F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "offset"))
    ahead = Window.partitionBy("item").orderBy("offset").rowsBetween(0, window - 1)
    windows = ranked.select("item", "offset", "n", F.sort_array(F.collect_list("rank").over(ahead)).alias("ranks"))
    whole = (F.size("ranks") == F.least("n", F.lit(window))) & (F.col("ranks")[0]["frequency"] > 0)
    return windows.where(whole).select("item", F.col("ranks")[0]["offset"].alias("first"), F.coalesce(F.get("ranks", F.lit(1)), F.col("ranks")[0])["offset"].alias("second")).distinct()


def _alignments(terms: DataFrame, documents: DataFrame, window: int) -> DataFrame:
    """(doc_id, item, start) where the two rarest terms of a window lie as they do in the item."""
    probes = stored(_probes(terms, documents, window), "phrase-index")
    used = probes.select("item", F.explode(F.array_distinct(F.array("first", "second"))).alias("offset")).distinct()
    used = terms.join(used, ["item", "offset"]).select("term", F.xxhash64("item").alias("key"), "offset")
    offsets = _small(used.groupBy("term").agg(F.collect_list(F.struct("key", "offset")).alias("places")))
    postings = _occurrences(documents).join(offsets, "term").select("doc_id", "position", F.explode("places").alias("place"))
    aligned = postings.groupBy("doc_id", F.col("place.key").alias("key"), (F.col("position") - F.col("place.offset")).alias("start")).agg(
        F.collect_set("place.offset").alias("found")
    )
    pairs = probes.groupBy("item").agg(F.collect_set(F.struct("first", "second")).alias("pairs")).withColumn("key", F.xxhash64("item"))
    both = F.exists("pairs", lambda p: F.array_contains("found", p["first"]) & F.array_contains("found", p["second"]))
    return aligned.join(_small(pairs), "key").where(both).select("doc_id", "item", "start")


def overlaps(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(row, n_words, n_hit, item_ids) of every document: its row as a struct, and what ``items`` (item_id, text) hit."""
    terms = stored(_item_terms(items), "phrase-index")
    lists = terms.groupBy("item").agg(F.transform(F.sort_array(F.collect_list(F.struct("offset", "term"))), lambda t: t["term"]).alias("terms"))
    found = _alignments(terms, documents, window).join(_small(lists), "item")
    found = found.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct(F.col("item.item_id").alias("item_id"), "start", "terms")).alias("found"))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), words(F.col("text")).alias("words"))
    rows = rows.join(found, F.col("id").eqNullSafe(F.col("of")), "left")

    def hits(place: Column) -> Column:
        """Positions of the document's words inside windows that occur at this place."""
        n = F.least(F.size(place["terms"]), F.lit(window))
        same = F.array_join(F.transform(place["terms"], lambda t, i: F.when(F.get("words", place["start"] + i) == t, "1").otherwise("0")), "")
        starts = F.transform(F.array(same), lambda s: F.filter(F.sequence(F.lit(0), F.size(place["terms"]) - n), lambda i: F.substring(s, i + 1, n) == F.repeat(F.lit("1"), n)))[0]
        return F.array_distinct(F.flatten(F.transform(starts, lambda i: F.sequence(place["start"] + i, place["start"] + i + n - 1))))

    places = F.transform(F.coalesce("found", F.array()), lambda p: F.struct(p["item_id"].alias("item_id"), hits(p).alias("hits")))
    rows = rows.select("row", F.size("words").cast("long").alias("n_words"), F.filter(places, lambda p: F.size(p["hits"]) > 0).alias("places"))
    return rows.select(
        "row", "n_words",
        F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: p["hits"])))).cast("long").alias("n_hit"),
        F.array_distinct(F.transform("places", lambda p: p["item_id"])).alias("item_ids"),
    )


def contaminated() -> Column:
    """Whether hit words make up enough of a document that ``overlaps`` describes."""
    return (F.col("n_hit") > 0) & (HIT_PART * F.col("n_hit") >= F.col("n_words"))


def near_matches(documents: DataFrame, items: DataFrame, span: int) -> DataFrame:
    """(doc_id, item_id) where all words of an item occur, in any order, within ``span`` words of a document.

    Postings are read from each item's rarest term on: the other lists are only
    read in documents that have it.
    """
    terms = stored(_item_terms(items).select("item", "term").distinct(), "phrase-index")
    postings = _occurrences(documents).join(_small(terms.select("term").distinct()), "term")
    frequency = postings.groupBy("term").agg(F.count("*").alias("frequency"))
    ranked = terms.join(frequency, "term", "left").groupBy("item").agg(
        F.count("*").alias("n"), F.min(F.struct(F.coalesce("frequency", F.lit(0)), "term"))["term"].alias("rarest")
    )
    holders = postings.join(ranked, F.col("term") == F.col("rarest")).select("doc_id", "item", "n").distinct()
    near = Window.partitionBy("doc_id", "item").orderBy("position").rangeBetween(0, span - 1)
    seen = postings.join(terms, "term").join(holders, ["doc_id", "item"]).withColumn("seen", F.size(F.collect_set("term").over(near)))
    return seen.where("seen = n").select("doc_id", "item.item_id").distinct()
