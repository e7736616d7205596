"""Live profiles with Spark's own event-time machinery.

For a feed that never ends, windows should be emitted as soon as they close
and never revisited. This query does that with built-in Structured Streaming:
``withWatermark`` with zero lag on ``dateAdded`` (as a UTC-midnight
timestamp), tumbling ``window`` aggregation of the partial sums, ``append``
output to a Parquet sink, and Spark's state store and checkpoint for recovery.

The watermark is taken on measure-complete rows before the actor filter, so
events without a known actor still move time forward. Two differences from
:mod:`eventlens.streaming.windowed`, both Spark's behaviour: a row is dropped
as late one micro-batch after the watermark passes its window (not as soon
as), and windows still open when a bounded input ends are not emitted. Use the
windowed handler when those exact rules matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.keys import MS_PER_DAY
from eventlens.operators.actors import explode_roles, measures_complete
from eventlens.operators.profile import KEY
from eventlens.sources.parse import parse_lines
from eventlens.streaming.feed import read_feed, valid_data


# Open windows hold one small row per key, and each micro-batch runs a task for every part of this state.
STATE_PARTITIONS = 12


def live_actor_rows(lines: DataFrame) -> DataFrame:
    """Streaming actor rows with a watermarked ``eventTime``."""
    parsed = parse_lines(lines.select(F.col("value").alias("line")), "line", keep=())
    timed = parsed.where(valid_data() & measures_complete()).withColumn(
        "eventTime", F.timestamp_seconds(F.unix_date("dateAdded").cast("bigint") * 86_400)
    )
    watermarked = timed.withWatermark("eventTime", "0 seconds")
    rows = explode_roles(watermarked, extra=("eventTime",))
    return rows.where(F.col("country").isNotNull() & F.col("religionCode").isNotNull()).select(
        "actorNumber", "country", F.substring("religionCode", 1, 3).alias("religionPrefix"),
        "eventTime", "quadClass", "goldstein", "avgTone",
    )


def live_profiles(lines: DataFrame, window_days: int) -> DataFrame:
    """Windowed partial sums per actor key, finished into profile columns."""
    rows = live_actor_rows(lines)
    agg = rows.groupBy(F.window("eventTime", f"{window_days} days").alias("w"), *KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("goldstein").alias("sumGoldstein"),
        F.sum("avgTone").alias("sumTone"),
        *[F.count_if(F.col("quadClass") == k).alias(f"q{k}") for k in (1, 2, 3, 4)],
    )
    n = F.col("n").cast("double")
    start = F.unix_millis(F.col("w.start"))
    origin = 17_200 * MS_PER_DAY
    return agg.select(
        *KEY,
        F.col("n").alias("count"),
        (F.col("sumGoldstein") / n).alias("avgGoldstein"),
        (F.col("sumTone") / n).alias("avgAvgTone"),
        *[(F.col(f"q{k}") / n).alias(f"quadClass{k}Percentage") for k in (1, 2, 3, 4)],
        ((start - F.lit(origin)) / F.lit(window_days * MS_PER_DAY)).cast("bigint").alias("windowIndex"),
        start.alias("windowStart"),
    )


def start_live_profiles(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    window_days: int = 10,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the live profile query; closed windows are appended to Parquet under ``out_dir``.

    Its state has at most ``STATE_PARTITIONS`` parts, however many the session's shuffles have.
    """
    writer = (
        live_profiles(read_feed(spark, landing_dir, files_per_trigger), window_days)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), STATE_PARTITIONS))
    try:
        return writer.start()  # the query keeps the settings that it starts with
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
