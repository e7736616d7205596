"""One history of all events: the typed archive and the delivered export files, merged by event id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.plans.ingest import LOAD_EVENT_ARCHIVE_SQL
from eventlens.plans.jobs import ARCHIVE_PROFILE_JOB_SQL, quarantine_lines, run_profiles
from eventlens.publish import begin, publish
from eventlens.schema import EVENT_COLUMNS, require_event_schema
from eventlens.sources.parse import parse_lines
from eventlens.sources.tables import read_event_lines, read_export_files, read_news_events
from eventlens.workdir import new_run_dir


def latest_deliveries(files: DataFrame) -> DataFrame:
    """For each file name, the ``file_id`` delivered last, with its ``arrived_at``."""
    last = F.max(F.struct("arrived_at", "file_id")).alias("last")
    return files.groupBy("file_name").agg(last).select("last.file_id", "last.arrived_at")


def merge_events(archive: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row of the 58 event columns per ``globalEventID``.

    Delivered lines (with ``arrived_at``, ``file_id``, ``line_no``) replace
    archive rows, and later lines earlier ones. Archive rows of one id are
    copies. Events are shuffled once, after each task has left out the rows
    that it knows to be replaced.
    """
    order = ["arrived_at", "file_id", "line_no"]
    both = delivered.select(*EVENT_COLUMNS, *order).unionByName(archive.select(*EVENT_COLUMNS), allowMissingColumns=True)
    newest = Window.partitionBy("globalEventID").orderBy(*[F.desc_nulls_last(c) for c in order])
    return both.withColumn("place", F.row_number().over(newest)).where("place = 1").select(*EVENT_COLUMNS)


def full_history_profile_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the archive with the last delivery of each file, and profile and export the result.

    The folder ``history`` of ``out_dir`` gets the merged events, and
    ``quarantine`` the lines that are invalid or have no event id.
    """
    run_dir = out_dir or new_run_dir(spark, "full_history_profile_job")
    files = latest_deliveries(read_export_files(spark, data_dir))
    parsed = parse_lines(read_event_lines(spark, data_dir).join(files, "file_id"), keep=("file_id", "line_no", "arrived_at"))
    no_id = F.when((F.col("kind") == "data") & F.col("globalEventID").isNull(), "no_event_id")
    parsed = parsed.withColumn("reason", F.coalesce("reason", no_id))
    history, quarantine = begin(spark, f"{run_dir}/history"), begin(spark, f"{run_dir}/quarantine")
    quarantine_lines(parsed).write.parquet(quarantine)
    valid = parsed.where((F.col("kind") == "data") & F.col("reason").isNull())
    merge_events(require_event_schema(read_news_events(spark, data_dir)), valid).write.parquet(history)
    profiles = run_profiles(spark.read.parquet(history), run_dir, f"{run_dir}/export")
    publish(spark, history, f"{run_dir}/history")
    publish(spark, quarantine, f"{run_dir}/quarantine")
    return profiles


_EVENTS = ", ".join(EVENT_COLUMNS)

# The merged history: the last delivered line of each event id, else one of its equal archive rows.
FULL_HISTORY_SQL = f"""
WITH delivered AS (
  SELECT a.*, f.arrived_at FROM ({LOAD_EVENT_ARCHIVE_SQL}) a JOIN (
    SELECT * FROM export_files QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, file_id DESC) = 1
  ) f ON f.file_id = a.file_id
  WHERE globalEventID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY globalEventID ORDER BY f.arrived_at DESC, a.file_id DESC, line_no DESC) = 1
)
SELECT {_EVENTS} FROM delivered
UNION ALL
SELECT {_EVENTS} FROM (SELECT * FROM news_events QUALIFY row_number() OVER (PARTITION BY globalEventID) = 1)
WHERE globalEventID NOT IN (SELECT globalEventID FROM delivered)
"""

# Both window sizes of the profile over the merged history.
FULL_HISTORY_PROFILE_JOB_SQL = ARCHIVE_PROFILE_JOB_SQL.replace("SELECT * FROM news_events", f"SELECT * FROM ({FULL_HISTORY_SQL})")
