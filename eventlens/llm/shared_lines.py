"""Drops lines that many documents share from all but the newest of them.

The lines seen so far are kept as an index: runs of line digests, each sorted
and dealt into the same buckets, on levels. A new batch of documents is merged
with the runs and leaves out what they already settle; the rest becomes a run
of its own on the lowest level. When a level is full, its runs are merged into
one run of the next level, so that a digest is rewritten once a level and the
number of runs grows with the logarithm of the number of batches.

Two lines are equal if they agree without ASCII white space at both ends and
with A-Z in lower case.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.text_columns import SPACE
from eventlens.workdir import new_run_dir, stored

#: Lines held by more than one in so many of all (line, document) pairs are matched without a shuffle; there are at most as many.
_HOT = 10_000


class LineIndex:
    """Which lines at least ``least`` documents hold, and the newest document of each.

    ``fan_in`` runs of a level make one of the next. Runs are bucketed tables,
    so that merging a batch with them shuffles the batch alone.
    """

    def __init__(self, spark: SparkSession, least: int = 3, fan_in: int = 4, buckets: int | None = None):
        self.spark, self.least, self.fan_in = spark, least, fan_in
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.root = new_run_dir(spark, "line-runs")
        self.levels: dict[int, list[str]] = defaultdict(list)

    def _write(self, entries: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        dealt = entries.select("line", "holders", "newest").repartition(self.buckets, "line")
        dealt.write.bucketBy(self.buckets, "line").sortBy("line").option("path", f"{self.root}/{name}").saveAsTable(name)
        self.levels[level].append(name)

    def _merged(self, names: list[str]) -> DataFrame:
        entries = self.spark.read.schema(self.spark.table(names[0]).schema).parquet(*[f"{self.root}/{name}" for name in names])
        return entries.groupBy("line").agg(F.sum("holders").alias("holders"), F.max("newest").alias("newest"))

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one row (``line``, ``doc_id``) for each line of each document, none of them in an earlier batch.

        An entry is left out if a run already knows enough holders of its line and one as new.
        """
        own = lines.groupBy("line").agg(F.count("*").alias("holders"), F.max("doc_id").alias("newest"))
        for name in (n for names in self.levels.values() for n in names):
            run = self.spark.table(name).where(F.col("holders") >= self.least).select("line", F.col("newest").alias("known"))
            own = own.join(run, (own.line == run.line) & (own.newest <= run.known), "left_anti")
        self._write(own, 0)
        level = 0
        while len(self.levels[level]) >= self.fan_in:
            full = self.levels.pop(level)
            self._write(self._merged(full), level + 1)
            self._forget(full)
            level += 1

    def shared(self) -> DataFrame:
        """The lines (``line``, ``newest``) that enough documents hold."""
        names = [n for names in self.levels.values() for n in names]
        return self._merged(names).where(F.col("holders") >= self.least).select("line", "newest")

    def close(self) -> None:
        """Take the runs out of the session's catalogue; their files stay."""
        self._forget([n for names in self.levels.values() for n in names])
        self.levels.clear()


def _digest(line: str, length: int = 0) -> bytes | None:
    """What equal lines have in common; none for lines of fewer than ``length`` characters."""
    line = line.strip(SPACE)
    return hashlib.md5(line.encode().lower()).digest() if len(line) >= length else None


def _line_digests(text: Column, length: int) -> Column:
    """Digests of the distinct lines of ``text`` that have at least ``length`` characters."""

    @F.pandas_udf(T.ArrayType(T.BinaryType()))
    def digests(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: list({_digest(line, length) for line in (text or "").split("\n")} - {None}))

    return digests(text)


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("dropped", T.LongType())]))
def _without(texts: pd.Series, digests: pd.Series) -> pd.DataFrame:
    """Texts without the lines of the given digests, in time linear in both."""

    def cut(text, digests):
        if text is None or digests is None:
            return None, 0
        lines, gone = text.split("\n"), {bytes(d) for d in digests}
        kept = [line for line in lines if _digest(line) not in gone]
        return "\n".join(kept), len(lines) - len(kept)

    return pd.DataFrame([cut(*row) for row in zip(texts, digests)], columns=["text", "dropped"])


def without_shared_lines(documents: DataFrame, least: int = 3, length: int = 20, batches: int = 4) -> DataFrame:
    """Every document with the text that is left, as ``row`` (the input's columns), ``text``, ``n_lines`` and ``n_dropped``.

    Lines of at least ``length`` characters that at least ``least`` documents
    hold stay only in the document of the largest ``doc_id``. Documents enter
    the index in ``batches``, newest first, so that most repeats are settled
    before they come.

    A null text is one empty line. Documents without an id count as holders
    and lose nothing; rows that share an id each count, and are treated alike.
    """
    spark = documents.sparkSession
    cuts = [i / batches for i in range(1, batches)]
    bounds = documents.agg(F.percentile_approx("doc_id", cuts)).first()[0] or []
    batch = sum((F.coalesce(F.col("doc_id") > bound, F.lit(False)).cast("int") for bound in bounds), F.lit(0))
    lines = stored(documents.select("doc_id", batch.alias("batch"), F.explode(_line_digests(F.col("text"), length)).alias("line")), "shared-lines")

    index = LineIndex(spark, least)
    for i in reversed(range(len(bounds) + 1)):
        index.add(lines.where(F.col("batch") == i).select("line", "doc_id"))
    shared = stored(index.shared(), "shared-lines")
    index.close()

    # A line of very many documents would send them all to one task. Such lines are few, whatever the size of the corpus.
    pairs = lines.count()
    hot = lines.groupBy("line").count().where(F.col("count") * _HOT > pairs).select("line")
    hot = stored(shared.join(hot, "line"), "shared-lines")
    rest = lines.join(F.broadcast(hot), "line", "left_anti").join(shared, "line")
    gone = lines.join(F.broadcast(hot), "line").unionByName(rest).where("doc_id < newest")
    gone = gone.groupBy("doc_id").agg(F.collect_list("line").alias("gone")).withColumnRenamed("doc_id", "id")

    rows = documents.select(F.struct("*").alias("row"))
    found = rows.join(gone, F.col("row.doc_id") == F.col("id"), "left")
    text = F.coalesce("row.text", F.lit(""))
    found = found.select("row", "gone", _without(F.when(F.col("gone").isNotNull(), text), F.col("gone")).alias("cut"))
    return found.select(
        "row", F.coalesce("cut.text", text).alias("text"),
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"), F.col("cut.dropped").alias("n_dropped"),
    )
