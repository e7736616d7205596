"""Keep the typed archive and the profile table current as files arrive.

Both tables are append-only logs of per-batch writes, resolved when read:

* the archive: each ingest batch writes the rows of its new files, then
  appends the files to the ingest log. The log entry is the commit: rows of a
  batch become visible only once their files are logged, so a batch is applied
  atomically, and a failed batch is simply written again under the same id.
  For each file name, only the latest-arriving logged file counts, so a
  redelivered file replaces its earlier copy in the same commit that adds it.
* the profile table: each batch also writes the 10-day partial sums of its
  files. Only the (key, window) pairs touched by the new files or by the copies
  they replace are added up anew from the sums of all current files, and
  written as upserts; pairs left with no rows get a tombstone. The table is the
  latest entry per (key, window) that is not a tombstone.

Nothing is rewritten in place and nothing is deleted; compaction into a new
base is a separate, optional step for the table's owner.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.keys import window_start_day, window_start_ms
from eventlens.operators.actors import known_actor_rows
from eventlens.operators.profile import KEY, finish_profile, profile_partials, rollup_partials
from eventlens.plans.jobs import quarantine_lines
from eventlens.schema import EVENT_COLUMNS, PROFILE_COLUMNS, PROFILE_SCHEMA, row_schema
from eventlens.sources.parse import parse_lines

SIZES = (10, 200)
LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("batch", T.LongType()),
    ]
)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def ingest_log(spark: SparkSession, root: str) -> DataFrame:
    """Files ingested so far, with the batch that committed them."""
    return _read_or_empty(spark, f"{root}/log", LOG_SCHEMA)


def current_files(log: DataFrame) -> DataFrame:
    """For each file name, the latest-arriving ingested file."""
    latest = Window.partitionBy("file_name").orderBy(F.col("arrived_at").desc(), F.col("file_id").desc())
    return log.withColumn("_n", F.row_number().over(latest)).where("_n = 1").drop("_n")


def current_archive(spark: SparkSession, root: str, log: DataFrame | None = None) -> DataFrame:
    """Archive rows of the latest copy of each file name (of ``log``, by default the committed log)."""
    log = log if log is not None else ingest_log(spark, root)
    files = current_files(log).select("file_id")
    try:
        rows = spark.read.parquet(f"{root}/rows")
    except AnalysisException:
        return spark.createDataFrame([], "file_name string, line_no int, file_id bigint")
    return rows.join(files, "file_id", "left_semi").drop("batch")


def new_files(spark: SparkSession, root: str, files: DataFrame) -> tuple[DataFrame, int]:
    """Manifest rows not ingested yet, and the id of the batch that will ingest them."""
    log = ingest_log(spark, root)
    new = files.select("file_id", "file_name", "arrived_at").join(log.select("file_id"), "file_id", "left_anti")
    last = log.agg(F.max("batch")).first()[0]
    return new.checkpoint(), (last + 1 if last is not None else 0)


def write_batch_rows(root: str, lines: DataFrame, new: DataFrame, batch: int) -> None:
    """Parse the new files' lines; write valid rows, their partial sums and quarantined lines under the batch id."""
    parsed = parse_lines(lines.join(new.select("file_id"), "file_id", "left_semi"))
    valid = parsed.where((F.col("kind") == "data") & F.col("reason").isNull())
    rows = valid.join(new.select("file_id", "file_name"), "file_id").select(
        "file_name", "line_no", "file_id", *EVENT_COLUMNS
    )
    rows.write.mode("overwrite").parquet(f"{root}/rows/batch={batch}")
    quarantine_lines(parsed).write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch}")
    written = lines.sparkSession.read.parquet(f"{root}/rows/batch={batch}")
    sums = profile_partials(known_actor_rows(written, on_invalid="drop", extra=("file_id",)), key=["file_id", *KEY])
    sums.write.mode("overwrite").parquet(f"{root}/sums/batch={batch}")


def commit(root: str, new: DataFrame, batch: int) -> None:
    """Append the batch's files to the ingest log: from now on the batch is visible."""
    new.coalesce(1).drop("batch").write.mode("overwrite").parquet(f"{root}/log/batch={batch}")


def ingest_files(spark: SparkSession, root: str, lines: DataFrame, files: DataFrame) -> int | None:
    """Ingest the files of ``files`` not ingested before; return the batch id, or None if none were new.

    ``lines`` are raw lines (file_id, line_no, line) and ``files`` manifest rows
    (file_id, file_name, arrived_at) of everything that has arrived so far.
    """
    new, batch = new_files(spark, root, files)
    if new.isEmpty():
        return None
    write_batch_rows(root, lines, new, batch)
    commit(root, new, batch)
    return batch


# --- profile table ------------------------------------------------------------

UPSERT_KEY = ["window_days", *KEY, "windowStart"]
_BATCH = T.StructField("batch", T.LongType())
SUMS_SCHEMA = row_schema(
    "file_id long, country string, religionPrefix string, actorNumber int, windowDay int, n long, sumGoldstein double, sumTone double, "
    "q1 long, q2 long, q3 long, q4 long"
)
UPDATES_SCHEMA = T.StructType([*PROFILE_SCHEMA.fields]).add("window_days", T.IntegerType()).add("deleted", T.BooleanType()).add(_BATCH)


def write_profile_upserts(
    spark: SparkSession, root: str, new: DataFrame, batch: int, sizes: Sequence[int] = SIZES
) -> None:
    """Add up the (key, window) pairs touched by ``new`` files or the copies they replace."""
    log = ingest_log(spark, root)
    pending = log.unionByName(new.withColumn("batch", F.lit(batch).cast("bigint")))
    replaced = log.join(new.select("file_name"), "file_name", "left_semi").select("file_id")
    sums = spark.read.schema(SUMS_SCHEMA).parquet(f"{root}/sums")
    touched = sums.join(replaced.unionByName(new.select("file_id")), "file_id", "left_semi").select(*KEY, "windowDay").distinct()
    current = sums.join(current_files(pending).select("file_id"), "file_id", "left_semi")
    updates = []
    for days in sizes:
        window = window_start_day(F.col("windowDay"), days).alias("window")
        pairs = touched.select(*KEY, window).distinct()
        inside = current.select("*", window).join(pairs, [*KEY, "window"], "left_semi").drop("window")
        profiles = finish_profile(rollup_partials(inside, days), days).withColumn("deleted", F.lit(False))
        all_pairs = pairs.select(*KEY, window_start_ms(F.col("window")).alias("windowStart"))
        found = all_pairs.join(profiles, [*KEY, "windowStart"], "left").withColumn("deleted", F.col("deleted").isNull())
        updates.append(found.withColumn("window_days", F.lit(days)))
    reduce(DataFrame.unionByName, updates).write.mode("overwrite").parquet(f"{root}/profile_updates/batch={batch}")


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """The current profile table: latest upsert per (key, window), tombstones removed."""
    updates = _read_or_empty(spark, f"{root}/profile_updates", UPDATES_SCHEMA)
    committed = ingest_log(spark, root).select("batch").distinct()
    latest = Window.partitionBy(*UPSERT_KEY).orderBy(F.col("batch").desc())
    return (
        updates.join(committed, "batch", "left_semi")
        .withColumn("_n", F.row_number().over(latest))
        .where((F.col("_n") == 1) & ~F.col("deleted"))
        .select(*KEY, "window_days", *PROFILE_COLUMNS[3:])
    )


def apply_arrivals(
    spark: SparkSession, root: str, lines: DataFrame, files: DataFrame, sizes: Sequence[int] = SIZES
) -> int | None:
    """Ingest newly arrived files and upsert the profile table in one commit; return the batch id.

    Rows, quarantine and profile upserts are written first under the batch id;
    the ingest-log entry written last commits all of them at once. A run that
    fails before the commit is redone whole by the next run.
    """
    new, batch = new_files(spark, root, files)
    if new.isEmpty():
        return None
    write_batch_rows(root, lines, new, batch)
    write_profile_upserts(spark, root, new, batch, sizes)
    commit(root, new, batch)
    return batch
