"""Ingest reports over raw export lines: parsing, validation, loading and quality.

``event_lines`` holds one row per physical line of a delivered file
(``file_id``, ``line_no``, ``line``); ``export_files`` is the manifest of
delivered files. The parsed-line frame of :func:`parse_lines` carries every
line fact the reports need, so each report is one scan plus one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.jobs import quarantine_lines
from eventlens.publish import begin, publish
from eventlens.schema import EVENT_COLUMNS, EVENT_LAYOUT, N_FIELDS, schema_report
from eventlens.sources.parse import parse_lines
from eventlens.sources.tables import read_event_lines, read_export_files, read_news_events
from eventlens.workdir import new_run_dir


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line bound by position to the 58 typed event columns."""
    parsed = parse_lines(read_event_lines(spark, data_dir))
    return parsed.select("file_id", "line_no", *EVENT_COLUMNS)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line the profile job must reject, with the first reason that applies."""
    parsed = parse_lines(read_event_lines(spark, data_dir))
    return parsed.where(F.col("reason").isNotNull()).select("file_id", "line_no", "reason")


def write_event_archive(archive: DataFrame, path: str) -> None:
    """Write typed events partitioned by ``dateAdded``, replacing only the dates written.

    Small days share a task, and a large day is split over as many as its size takes.
    """
    (
        archive.hint("rebalance", "dateAdded")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dateAdded")
        .parquet(path)
    )


def archive_rows(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Valid data lines with their origin and file name, in archive column order."""
    valid = parsed.where((F.col("kind") == "data") & F.col("reason").isNull())
    named = valid.join(files.select("file_id", "file_name"), "file_id", "left")
    return named.select("file_id", "line_no", "file_name", *EVENT_COLUMNS)


def read_event_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive written by :func:`write_event_archive` back in column order."""
    schema = "file_id bigint, line_no int, file_name string, " + ", ".join(
        f"{name} {kind}" for name, kind in EVENT_LAYOUT
    )
    return spark.read.schema(schema).parquet(path).select("file_id", "line_no", "file_name", *EVENT_COLUMNS)


def load_event_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw lines into the typed archive; quarantine invalid lines; read the archive back.

    In ``out_dir``, the dates that this run writes and its quarantine replace
    those of an earlier run. Lines are parsed once for each, with only the
    columns that it needs.
    """
    run_dir = out_dir or new_run_dir(spark, "load_event_archive")
    parsed = parse_lines(read_event_lines(spark, data_dir))
    quarantine = begin(spark, f"{run_dir}/quarantine")
    quarantine_lines(parsed).write.parquet(quarantine)
    write_event_archive(archive_rows(parsed, read_export_files(spark, data_dir)), f"{run_dir}/archive")
    publish(spark, quarantine, f"{run_dir}/quarantine")
    return read_event_archive(spark, f"{run_dir}/archive")


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, blank, header, short, invalid, incomplete and CRLF counts."""
    parsed = parse_lines(read_event_lines(spark, data_dir))
    data = F.col("kind") == "data"
    incomplete = F.col("goldstein").isNull() | F.col("avgTone").isNull() | F.col("quadClass").isNull()
    per_file = parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "blank").alias("blank"),
        F.count_if(F.col("kind") == "header").alias("header"),
        F.count_if(data & (F.col("nTokens") < N_FIELDS)).alias("shortRows"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid"),
        F.count_if(data & incomplete).alias("incompleteMeasures"),
        F.count_if(F.col("crlf")).alias("crlf"),
    )
    counts = ["lines", "blank", "header", "shortRows", "invalid", "incompleteMeasures", "crlf"]
    files = read_export_files(spark, data_dir).select("file_id", "file_name")
    return files.join(per_file, "file_id", "left").select(
        "file_id", "file_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def check_event_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional check of the archive's columns against the 58-column layout."""
    return schema_report(read_news_events(spark, data_dir))


# Portable SQL for the parts of line parsing that validation depends on.
PARSED_LINES_CTE = r"""
stripped AS (
  SELECT file_id, line_no,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text,
         suffix(line, chr(13)) AS crlf
  FROM event_lines
),
tokens AS (
  SELECT *, string_split(text, chr(9)) AS t FROM stripped
),
parsed AS (
  SELECT file_id, line_no, crlf, len(t) AS nTokens,
    CASE WHEN text = '' THEN 'blank' WHEN t[1] = 'globalEventID' THEN 'header' ELSE 'data' END AS kind,
    len(list_filter(t[59:], lambda x: x <> '')) > 0 AS extraField,
    CASE WHEN regexp_full_match(t[30], '[+-]?[0-9]+') THEN TRY_CAST(t[30] AS INTEGER) END AS quadClass,
    coalesce(regexp_full_match(t[31], '[\x00-\x20]*([+-]?(NaN|Infinity)|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)[\x00-\x20]*'), false) AS goldsteinOk,
    coalesce(regexp_full_match(t[35], '[\x00-\x20]*([+-]?(NaN|Infinity)|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)[\x00-\x20]*'), false) AS toneOk,
    coalesce(regexp_full_match(t[57], '[0-9]{8}') AND t[57][1:4] <> '0000', false) AS dateOk,
    CASE WHEN coalesce(regexp_full_match(t[57], '[0-9]{8}') AND t[57][1:4] <> '0000', false) THEN
      CAST(make_date(CAST(t[57][1:4] AS INTEGER), 1, 1) + to_months(CAST(t[57][5:6] AS INTEGER) - 1)
           + to_days(CAST(t[57][7:8] AS INTEGER) - 1) AS DATE) END AS dateAdded,
    CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS globalEventID,
    CASE WHEN regexp_full_match(t[31], '[\x00-\x20]*[+-]?NaN[\x00-\x20]*') THEN CAST('NaN' AS DOUBLE)
         ELSE TRY_CAST(regexp_replace(trim(t[31], chr(32)), '[dDfF]$', '') AS DOUBLE) END AS goldsteinValue,
    CASE WHEN regexp_full_match(t[35], '[\x00-\x20]*[+-]?NaN[\x00-\x20]*') THEN CAST('NaN' AS DOUBLE)
         ELSE TRY_CAST(regexp_replace(trim(t[35], chr(32)), '[dDfF]$', '') AS DOUBLE) END AS toneValue,
    NULLIF(t[38], '') AS c1, NULLIF(t[11], '') AS r1,
    NULLIF(t[45], '') AS c2, NULLIF(t[21], '') AS r2
  FROM tokens
),
checked AS (
  SELECT *,
    CASE
      WHEN kind <> 'data' THEN NULL
      WHEN extraField THEN 'extra_field'
      WHEN goldsteinOk AND toneOk AND quadClass IS NOT NULL AND NOT dateOk THEN 'no_date_added'
      WHEN goldsteinOk AND toneOk AND quadClass IS NOT NULL
           AND ((c1 IS NOT NULL AND r1 IS NOT NULL AND length(r1) < 3)
             OR (c2 IS NOT NULL AND r2 IS NOT NULL AND length(r2) < 3)) THEN 'short_religion_code'
      WHEN goldsteinOk AND toneOk AND quadClass IS NOT NULL AND quadClass NOT BETWEEN 1 AND 4
           AND ((c1 IS NOT NULL AND r1 IS NOT NULL) OR (c2 IS NOT NULL AND r2 IS NOT NULL)) THEN 'bad_quad_class'
    END AS reason
  FROM parsed
)"""

# Invalid raw lines with the first rule they break.
VALIDATE_EVENTS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_id, line_no, reason FROM checked WHERE reason IS NOT NULL
"""

# Per delivered file, how its lines fared.
INGEST_QUALITY_REPORT_SQL = f"""
WITH {PARSED_LINES_CTE},
per_file AS (
  SELECT file_id,
    count(*) AS lines,
    count(*) FILTER (WHERE kind = 'blank') AS blank,
    count(*) FILTER (WHERE kind = 'header') AS header,
    count(*) FILTER (WHERE kind = 'data' AND nTokens < 58) AS shortRows,
    count(*) FILTER (WHERE reason IS NOT NULL) AS invalid,
    count(*) FILTER (WHERE kind = 'data' AND NOT (goldsteinOk AND toneOk AND quadClass IS NOT NULL)) AS incompleteMeasures,
    count(*) FILTER (WHERE crlf) AS crlf
  FROM checked GROUP BY file_id
)
SELECT f.file_id, f.file_name,
  CAST(coalesce(lines, 0) AS BIGINT) AS lines, CAST(coalesce(blank, 0) AS BIGINT) AS blank,
  CAST(coalesce(header, 0) AS BIGINT) AS header, CAST(coalesce(shortRows, 0) AS BIGINT) AS shortRows,
  CAST(coalesce(invalid, 0) AS BIGINT) AS invalid,
  CAST(coalesce(incompleteMeasures, 0) AS BIGINT) AS incompleteMeasures,
  CAST(coalesce(crlf, 0) AS BIGINT) AS crlf
FROM export_files f LEFT JOIN per_file p ON f.file_id = p.file_id
"""

_EXPECTED_VALUES = ", ".join(f"({pos}, '{name}', '{kind}')" for pos, (name, kind) in enumerate(EVENT_LAYOUT))

# Positional check of the archive's columns, from the database catalogue.
CHECK_EVENT_SCHEMA_SQL = f"""
WITH expected(position, expectedName, expectedType) AS (VALUES {_EXPECTED_VALUES}),
actual AS (
  SELECT CAST(ordinal_position - 1 AS INTEGER) AS position, column_name AS actualName,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
              WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'BOOLEAN' THEN 'boolean'
              ELSE lower(data_type) END AS actualType
  FROM information_schema.columns WHERE table_name = 'news_events'
)
SELECT CAST(e.position AS INTEGER) AS position, e.expectedName, e.expectedType, a.actualName, a.actualType,
       coalesce(a.actualName = e.expectedName AND a.actualType = e.expectedType, false) AS ok
FROM expected e LEFT JOIN actual a ON a.position = e.position
"""

# Blank characters (U+0001 to U+0020) that may pad a number, as a SQL expression.
_BLANKS_SQL = " || ".join(f"chr({c})" for c in range(1, 33))


def _sql_token(i: int, kind: str) -> str:
    """Portable SQL for token ``i`` (1-based list index) coerced to ``kind`` as the parser does."""
    t = f"t[{i}]"
    double_ok = (
        f"regexp_full_match({t}, '[\\x00-\\x20]*([+-]?(NaN|Infinity)|[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)"
        f"([eE][+-]?[0-9]+)?[dDfF]?)[\\x00-\\x20]*')"
    )
    if kind == "string":
        return f"NULLIF({t}, '')"
    if kind in ("int", "bigint"):
        target = "INTEGER" if kind == "int" else "BIGINT"
        return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {target}) END"
    if kind == "double":
        core = f"regexp_replace(trim({t}, {_BLANKS_SQL}), '[dDfF]$', '')"
        return (
            f"CASE WHEN NOT coalesce({double_ok}, false) THEN NULL "
            f"WHEN regexp_full_match({t}, '[\\x00-\\x20]*[+-]?NaN[\\x00-\\x20]*') THEN CAST('NaN' AS DOUBLE) "
            f"ELSE TRY_CAST({core} AS DOUBLE) END"
        )
    if kind == "date":
        return (
            f"CASE WHEN coalesce(regexp_full_match({t}, '[0-9]{{8}}') AND {t}[1:4] <> '0000', false) THEN "
            f"CAST(make_date(CAST({t}[1:4] AS INTEGER), 1, 1) + to_months(CAST({t}[5:6] AS INTEGER) - 1) "
            f"+ to_days(CAST({t}[7:8] AS INTEGER) - 1) AS DATE) END"
        )
    if kind == "boolean":
        return f"NULLIF({t}, '') = '1'"
    raise ValueError(kind)


# Every raw line bound by position to the 58 typed event columns.
PARSE_EVENTS_SQL = f"""
WITH stripped AS (
  SELECT file_id, line_no, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
  FROM event_lines
),
tokens AS (SELECT file_id, line_no, string_split(text, chr(9)) AS t FROM stripped)
SELECT file_id, line_no, {", ".join(f"{_sql_token(i + 1, kind)} AS {name}" for i, (name, kind) in enumerate(EVENT_LAYOUT))}
FROM tokens
"""

_ARCHIVE_SELECT = ", ".join(f"p.{name}" for name, _ in EVENT_LAYOUT)

# The typed archive: valid data lines with their origin and file name.
LOAD_EVENT_ARCHIVE_SQL = f"""
WITH p AS ({PARSE_EVENTS_SQL}),
{PARSED_LINES_CTE}
SELECT p.file_id, p.line_no, f.file_name, {_ARCHIVE_SELECT}
FROM p JOIN checked c ON c.file_id = p.file_id AND c.line_no = p.line_no
JOIN export_files f ON f.file_id = p.file_id
WHERE c.kind = 'data' AND c.reason IS NULL
"""

# The archive kept current: valid data lines of the latest copy of each file name.
INCREMENTAL_ARCHIVE_SQL = f"""
WITH a AS ({LOAD_EVENT_ARCHIVE_SQL}),
latest AS (
  SELECT file_id FROM export_files
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, file_id DESC) = 1
)
SELECT a.file_name, a.line_no, a.file_id, globalEventID, dateAdded, quadClass, goldstein, avgTone
FROM a WHERE a.file_id IN (SELECT file_id FROM latest)
"""
