"""The export feed: delivered files in arrival order, read as a stream or from tables.

A landing folder holds one sub-folder ``file_id=<id>`` per delivered file; the
file's modification time is its arrival time. Spark's file stream source takes
new files oldest first, so micro-batches follow arrival order, and a file is
never split across micro-batches.

Plain files, which only have a path, arrive in order of their names. Each run
takes those that are new as one micro-batch, since Spark would deal them out by
their times.

Watermark rule: the rows of a file see W, the latest ``dateAdded`` (epoch day)
among measure-complete valid rows of all files that arrived before it (ties in
arrival broken by file id); the first file sees none. A row is late for a
``d``-day window size when its window start plus ``d`` days is at or before W.
Within a micro-batch, W is computed per file, so the rule holds whatever the
number of files per trigger; :func:`feed_watermarks` computes the same over a
whole feed stored as tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.sources.lines import file_id_of, file_name_of, number_lines, split_table

SECONDS_PER_DAY = 86_400

# Where a line stands in its file: the file, the start of the split and the row.
SPLIT_COLUMNS = ("path", "block", "rid")

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List folders in a few tasks per core, each of many folders.

    Spark lists every delivered file's folder several times per run, by default in a task of its own, which
    takes far longer to start than to run.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_feed(
    spark: SparkSession, landing_dir: str, files_per_trigger: int | None = 1, bytes_per_trigger: int | None = None
) -> DataFrame:
    """Streaming lines of every delivered file with path, split start and arrival time.

    A micro-batch takes so many files, or files of about so many bytes; with neither, all files at once.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("maxFileAge", "36500d")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    return (
        reader.load(landing_dir)
        .select(
            "value",
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("_metadata.file_modification_time").alias("arrival"),
        )
    )


def lines_of_batch(batch: DataFrame, plain: bool = False) -> DataFrame:
    """Lines of one micro-batch with ``file_id``, raw ``line``, ``arrival`` and what :func:`number_batch` needs.

    ``plain`` files go by their name, and have no arrival time. Others must lie in a ``file_id=<id>`` folder.
    """
    path = F.col("path")
    if plain:
        file_id, arrival = file_name_of(path), F.lit(None).cast("timestamp")
    else:
        unknown = F.raise_error(F.concat(F.lit("delivered file outside a file_id=<id> folder: "), path))
        file_id, arrival = F.coalesce(file_id_of(path), unknown), F.col("arrival")
    return batch.withColumn("rid", F.monotonically_increasing_id()).select(
        *SPLIT_COLUMNS, file_id.alias("file_id"), F.make_valid_utf8(F.col("value")).alias("line"), arrival.alias("arrival")
    )


def number_batch(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to the cached lines of a micro-batch.

    The table of its file splits is computed here, once for all steps of the
    batch, which also fills the cache.
    """
    splits = split_table(lines)
    known = lines.sparkSession.createDataFrame(splits.collect(), splits.schema)
    return number_lines(lines, known).drop(*SPLIT_COLUMNS)


def valid_data() -> Column:
    return (F.col("kind") == "data") & F.col("reason").isNull()


def complete() -> Column:
    return F.col("goldstein").isNotNull() & F.col("avgTone").isNotNull() & F.col("quadClass").isNotNull()


def file_max_days(parsed: DataFrame) -> DataFrame:
    """Per file: arrival and the latest ``dateAdded`` epoch day of its measure-complete valid rows."""
    day = F.when(valid_data() & complete(), F.unix_date("dateAdded"))
    return parsed.groupBy("file_id", "arrival").agg(F.max(day).alias("maxDay"))


def feed_watermarks(files: DataFrame) -> DataFrame:
    """Add ``watermark`` to every file of a whole feed (``file_id``, ``arrival``, ``maxDay``).

    Two levels keep every step distributed: the latest day of all files that
    arrived on earlier days (a running max over one row per arrival day) and
    the latest day of earlier files of the same arrival day (a window per day).
    """
    with_day = files.withColumn("arrivalDay", F.floor(F.unix_seconds("arrival") / SECONDS_PER_DAY))
    per_day = with_day.groupBy("arrivalDay").agg(F.max("maxDay").alias("dayMax"))
    before_days = per_day.select(
        "arrivalDay",
        F.max("dayMax")
        .over(Window.orderBy("arrivalDay").rowsBetween(Window.unboundedPreceding, -1))
        .alias("earlierDays"),
    )
    same_day = Window.partitionBy("arrivalDay").orderBy("arrival", "file_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_day.withColumn("earlierToday", F.max("maxDay").over(same_day))
        .join(before_days, "arrivalDay")
        .select(
            "file_id", "arrival", "maxDay",
            F.greatest(F.col("earlierDays"), F.col("earlierToday")).alias("watermark"),
        )
    )


def late_for(window_day: Column, window_days: int, watermark: Column) -> Column:
    """True when a ``window_days``-day window starting at ``window_day`` closed at ``watermark``."""
    return watermark.isNotNull() & (window_day + F.lit(window_days) <= watermark)
