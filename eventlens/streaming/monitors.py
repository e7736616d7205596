"""Monitors on the export feed: running daily volume, per-file quality and first-seen events.

Each is a ``foreachBatch`` handler over :func:`eventlens.streaming.feed.read_feed`
with per-batch tables (see :mod:`eventlens.streaming.batch_tables`), so replayed
batches are idempotent and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.schema import N_FIELDS
from eventlens.streaming.batch_tables import BatchTables
from eventlens.streaming.feed import complete, valid_data
from eventlens.streaming.windowed import parse_batch, release_batch

DAYS_SCHEMA = T.StructType(
    [T.StructField("dateAdded", T.DateType()), T.StructField("rows", T.LongType()), T.StructField("complete", T.LongType())]
)
UPDATES_SCHEMA = T.StructType([T.StructField("file_id", T.LongType()), *DAYS_SCHEMA.fields])
QUALITY_COUNTS = ["lines", "blank", "header", "shortRows", "invalid", "incompleteMeasures", "crlf"]
QUALITY_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType())] + [T.StructField(c, T.LongType()) for c in QUALITY_COUNTS]
)
SEEN_SCHEMA = T.StructType(
    [
        T.StructField("globalEventID", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("dateAdded", T.DateType()),
    ]
)


class DailyVolumeFeed:
    """Running count of data lines and measure-complete lines per ``dateAdded``; nothing is late.

    The table ``updates`` says after every file how the days of its lines then stand, whatever the number of files
    in a micro-batch; ``days`` holds all days after each micro-batch.
    """

    def __init__(self, state_root: str):
        self.tables = BatchTables(state_root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_batch(batch)
        fresh = parsed.where(valid_data() & F.col("dateAdded").isNotNull()).groupBy("arrival", "file_id", "dateAdded").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(complete()).alias("complete")
        )
        previous = self.tables.read_at(spark, "days", DAYS_SCHEMA, batch_id - 1)
        # Without an arrival time, the days so far come before every file.
        so_far = Window.partitionBy("dateAdded").orderBy("arrival", "file_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running = previous.unionByName(fresh, allowMissingColumns=True).select(
            "file_id", "dateAdded", *[F.sum(c).over(so_far).alias(c) for c in ("rows", "complete")]
        )
        self.tables.write(running.where("file_id IS NOT NULL"), "updates", batch_id)
        updated = self.tables.read_at(spark, "updates", UPDATES_SCHEMA, batch_id).drop("file_id")
        days = previous.unionByName(updated).groupBy("dateAdded").agg(F.max("rows").alias("rows"), F.max("complete").alias("complete"))
        self.tables.write(days, "days", batch_id)
        release_batch(batch)

    def updates(self, spark: SparkSession) -> DataFrame:
        """For every file, the days of its lines as they stood after it."""
        return self.tables.read(spark, "updates", UPDATES_SCHEMA).drop("batch")

    def result(self, spark: SparkSession) -> DataFrame:
        last = self.tables.last_batch(spark, "days", DAYS_SCHEMA)
        if last is None:
            return spark.createDataFrame([], DAYS_SCHEMA)
        return self.tables.read_at(spark, "days", DAYS_SCHEMA, last)


def file_quality(parsed: DataFrame) -> DataFrame:
    """Per file of parsed lines: line, blank, header, short, invalid, incomplete and CRLF counts."""
    data = F.col("kind") == "data"
    incomplete = F.col("goldstein").isNull() | F.col("avgTone").isNull() | F.col("quadClass").isNull()
    return parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "blank").alias("blank"),
        F.count_if(F.col("kind") == "header").alias("header"),
        F.count_if(data & (F.col("nTokens") < N_FIELDS)).alias("shortRows"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid"),
        F.count_if(data & incomplete).alias("incompleteMeasures"),
        F.count_if(F.col("crlf")).alias("crlf"),
    )


class QualityFeed:
    """One final quality row per delivered file, appended as soon as the file is processed."""

    def __init__(self, state_root: str):
        self.tables = BatchTables(state_root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_batch(batch)
        self.tables.write(file_quality(parsed), "quality", batch_id)
        release_batch(batch)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.tables.read(spark, "quality", QUALITY_SCHEMA).drop("batch")


def first_lines(tables: BatchTables, parsed: DataFrame, batch_id: int, columns: Sequence[str] = ()) -> DataFrame:
    """The first line in feed order of each event id that no earlier batch had, with ``columns``; cached for the batch.

    The ids already passed are the state. Each batch keeps its first line per id
    (arrival, then file id, then line number; a map-side ``min_by`` aggregate,
    so a much-repeated id is reduced before the shuffle) and anti-joins the ids
    of earlier batches. Seen ids are stored sorted and only the batch's id
    range is read back, so when ids rise over time Parquet statistics skip
    most of the seen set.
    """
    candidates, kept = parsed.where(valid_data() & F.col("globalEventID").isNotNull()), ("file_id", "line_no", "dateAdded", *columns)
    first = candidates.groupBy("globalEventID").agg(F.min_by(F.struct(*kept), F.struct("arrival", "file_id", "line_no")).alias("row"))
    first = first.select("globalEventID", "row.*").cache()
    low, high = first.agg(F.min("globalEventID"), F.max("globalEventID")).first()
    seen = tables.read_before(parsed.sparkSession, "seen", SEEN_SCHEMA, batch_id).where(F.col("globalEventID").between(low, high))
    new = first.join(seen.select("globalEventID"), "globalEventID", "left_anti").cache()
    tables.write(new.select(SEEN_SCHEMA.names).sortWithinPartitions("globalEventID"), "seen", batch_id)
    first.unpersist()
    return new


class FirstSeenFeed:
    """Pass each event id once: its first line in feed order; later copies are dropped."""

    def __init__(self, state_root: str):
        self.tables = BatchTables(state_root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_batch(batch)
        first_lines(self.tables, parsed, batch_id).unpersist()
        release_batch(batch)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.tables.read(spark, "seen", SEEN_SCHEMA).drop("batch")
