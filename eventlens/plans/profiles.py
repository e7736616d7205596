"""Actor-profile reports over the typed event archive.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
portable SQL over tables registered under their own names; the test suite runs
them on DuckDB as an independent check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.keys import ORIGIN_DATE
from eventlens.operators import actors, profile
from eventlens.sources.tables import read_news_events
from eventlens.workdir import new_run_dir

# Actor rows of measure-complete events in portable SQL: one row per event and
# known role, with the epoch day of dateAdded.
ACTOR_ROWS_CTE = """
complete AS (
  SELECT * FROM news_events
  WHERE goldstein IS NOT NULL AND avgTone IS NOT NULL AND quadClass IS NOT NULL
),
roles AS (
  SELECT globalEventID, 1 AS actorNumber, actor1Geo_countryCode AS country,
         actor1Code_religion1Code AS religionCode, dateAdded, quadClass, goldstein, avgTone
  FROM complete WHERE actor1Geo_countryCode IS NOT NULL AND actor1Code_religion1Code IS NOT NULL
  UNION ALL
  SELECT globalEventID, 2, actor2Geo_countryCode, actor2Code_religion1Code,
         dateAdded, quadClass, goldstein, avgTone
  FROM complete WHERE actor2Geo_countryCode IS NOT NULL AND actor2Code_religion1Code IS NOT NULL
),
actor_rows AS (
  SELECT *, substr(religionCode, 1, 3) AS religionPrefix,
         CAST(date_diff('day', DATE '1970-01-01', dateAdded) AS BIGINT) AS day
  FROM roles
)"""


def _profile_sql(window_days: int) -> str:
    size_ms = window_days * 86_400_000
    return f"""
WITH {ACTOR_ROWS_CTE},
windowed AS (
  SELECT *, (day - ((day % {window_days}) + {window_days}) % {window_days}) * 86400000 AS windowStart
  FROM actor_rows
)
SELECT country, religionPrefix, actorNumber,
       CAST(count(*) AS BIGINT) AS count,
       avg(goldstein) AS avgGoldstein,
       avg(avgTone) AS avgAvgTone,
       CAST(count(*) FILTER (WHERE quadClass = 1) AS DOUBLE) / count(*) AS quadClass1Percentage,
       CAST(count(*) FILTER (WHERE quadClass = 2) AS DOUBLE) / count(*) AS quadClass2Percentage,
       CAST(count(*) FILTER (WHERE quadClass = 3) AS DOUBLE) / count(*) AS quadClass3Percentage,
       CAST(count(*) FILTER (WHERE quadClass = 4) AS DOUBLE) / count(*) AS quadClass4Percentage,
       CAST(trunc((windowStart - 1486080000000) / {size_ms}) AS BIGINT) AS windowIndex,
       CAST(windowStart AS BIGINT) AS windowStart
FROM windowed
GROUP BY country, religionPrefix, actorNumber, windowStart
"""


# 10-day actor profiles.
WINDOW_PROFILE_SQL = _profile_sql(10)

# 200-day actor profiles.
GLOBAL_PROFILE_SQL = _profile_sql(200)

# Measure-complete archive rows.
COMPLETE_MEASURES_SQL = """
SELECT globalEventID, dateAdded, quadClass, goldstein, avgTone
FROM news_events
WHERE goldstein IS NOT NULL AND avgTone IS NOT NULL AND quadClass IS NOT NULL
"""

# One row per measure-complete event and known actor.
ACTOR_ROWS_SQL = f"""
WITH {ACTOR_ROWS_CTE}
SELECT globalEventID, CAST(actorNumber AS INTEGER) AS actorNumber, country, religionPrefix,
       CAST(dateAdded AS TIMESTAMP) AS eventTime, quadClass, goldstein, avgTone
FROM actor_rows
"""


def complete_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive events whose impact score, tone and event class are all present."""
    return actors.complete_measures(read_news_events(spark, data_dir))


def actor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure-complete event seen from the side of each known actor."""
    return actors.actor_rows(read_news_events(spark, data_dir))


def window_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-day actor profiles per country, religion prefix and role."""
    return profile.window_profile(read_news_events(spark, data_dir), 10)


def global_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """200-day actor profiles per country, religion prefix and role."""
    return profile.global_profile(read_news_events(spark, data_dir))


def custom_window_profile(
    spark: SparkSession,
    data_dir: str,
    window_days: int = 10,
    origin: dt.date = ORIGIN_DATE,
    prefix_len: int = 3,
    roles: tuple[int, ...] = (1, 2),
) -> DataFrame:
    """Actor profiles with caller-chosen window length, origin, prefix length and roles."""
    return profile.custom_window_profile(
        read_news_events(spark, data_dir), window_days, origin, prefix_len, roles
    )


def write_ten_day_partials(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Store the archive's 10-day partial sums as a Parquet table and return its path."""
    path = out_dir or new_run_dir(spark, "partials10")
    profile.ten_day_partials(read_news_events(spark, data_dir)).write.parquet(path)
    return path


def profile_rollup(spark: SparkSession, data_dir: str, window_days: int = 200) -> DataFrame:
    """Profiles of any multiple of 10 days derived from stored 10-day partial sums."""
    if window_days <= 0 or window_days % 10:
        raise ValueError("window_days must be a positive multiple of 10")
    path = write_ten_day_partials(spark, data_dir)
    return profile.profile_from_partials(spark.read.parquet(path), window_days)
