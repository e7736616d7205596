"""Readers for the feed's Parquet tables.

A data folder holds one Parquet dataset per table: ``news_events`` (the typed
archive), ``event_lines`` (raw export lines) and ``export_files`` (the
delivered-file manifest). Readers are lazy; Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NEWS_EVENTS = "news_events"
EVENT_LINES = "event_lines"
EXPORT_FILES = "export_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_news_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, NEWS_EVENTS)


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EVENT_LINES)


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORT_FILES)


def with_table_order(table: DataFrame) -> DataFrame:
    """Add ``tableOrder``: (file path, row index in file), the order rows are stored in.

    ``table`` must come straight from a Parquet scan.
    """
    return table.withColumn(
        "tableOrder", F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("row"))
    )
