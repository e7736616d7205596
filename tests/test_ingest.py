import os

import pytest
from pyspark.sql import functions as F

from eventlens.functions import coerce_date, coerce_double, coerce_flag, coerce_int, empty_to_null
from eventlens.plans import ingest
from eventlens.schema import EVENT_COLUMNS, N_FIELDS, require_event_schema
from eventlens.sources.parse import parse_lines
from tests.oracle import assert_same_rows


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_token_coercion(spark):
    assert one_column(spark, ["", " "], empty_to_null) == [None, " "]
    assert one_column(spark, ["+5", "007", " 5", "5.0", "2147483648", "US", "٥"], coerce_int) == [
        5, 7, None, None, None, None, None]
    dbl = one_column(spark, ["1e3", "1.5d", "NaN", "1,5", " 2.5 ", "Infinity", "n/a", "inf", ".5f"], coerce_double)
    assert dbl[0] == 1000.0 and dbl[1] == 1.5 and dbl[2] != dbl[2] and dbl[3] is None
    assert dbl[4:] == [2.5, float("inf"), None, None, 0.5]
    dates = one_column(spark, ["20170231", "20171301", "20170200", "abc", "2017021", "20170203"], coerce_date)
    assert [str(x) if x else None for x in dates] == [
        "2017-03-03", "2018-01-01", "2017-01-31", None, None, "2017-02-03"]
    assert one_column(spark, ["1", "0", "true", ""], coerce_flag) == [True, False, False, None]


def line(values: dict) -> str:
    """A tab-separated export line with the given columns set and the rest empty."""
    tokens = [""] * N_FIELDS
    for name, value in values.items():
        tokens[EVENT_COLUMNS.index(name)] = value
    return "\t".join(tokens)


GOOD = dict(globalEventID="1", goldstein="2.0", avgTone="-1.0", quadClass="1", dateAdded="20170203",
            actor1Geo_countryCode="US", actor1Code_religion1Code="CHR")


def parsed_rows(spark, lines):
    df = spark.createDataFrame([(7, i + 1, s) for i, s in enumerate(lines)], "file_id bigint, line_no int, line string")
    return parse_lines(df).orderBy("line_no").collect()


def test_parse_kinds_reasons_and_fields(spark):
    header = "\t".join(EVENT_COLUMNS)
    lines = [
        line(GOOD) + "\r",                                   # CRLF data line
        "",                                                  # blank line
        header,                                              # header line
        line(GOOD) + "\tx",                                  # non-empty 59th field
        line(GOOD) + "\t",                                   # empty 59th field: fine
        line({**GOOD, "dateAdded": ""}),                     # complete measures, no date
        line({**GOOD, "actor1Code_religion1Code": "CH"}),    # short code with a country
        line({**GOOD, "quadClass": "5"}),                    # bad class on a known actor
        line({**GOOD, "quadClass": "5", "actor1Geo_countryCode": ""}),  # bad class, no known actor
        "\t".join(line(GOOD).split("\t")[:57]),              # 57 fields: no URL
        line({**GOOD, "actor1Code_name": '"quoted'}),         # quote kept, columns unshifted
    ]
    rows = parsed_rows(spark, lines)
    assert [r.kind for r in rows] == ["data", "blank", "header"] + ["data"] * 8
    assert [r.reason for r in rows] == [None, None, None, "extra_field", None, "no_date_added",
                                        "short_religion_code", "bad_quad_class", None, None, None]
    assert rows[0].crlf and rows[0].dateAdded.isoformat() == "2017-02-03" and rows[0].goldstein == 2.0
    assert rows[9].sourceUrl is None and rows[9].nTokens == 57
    assert rows[10].actor1Code_name == '"quoted' and rows[10].actor1Code_religion1Code == "CHR"


def test_validate_events_matches_sql(spark, small_dir):
    assert assert_same_rows(ingest.validate_events(spark, small_dir), small_dir, ingest.VALIDATE_EVENTS_SQL) > 0


def test_ingest_quality_report_matches_sql(spark, small_dir):
    assert assert_same_rows(ingest.ingest_quality_report(spark, small_dir), small_dir,
                            ingest.INGEST_QUALITY_REPORT_SQL) > 0


def test_parse_events_has_layout(spark, tiny_dir):
    df = ingest.parse_events(spark, tiny_dir)
    assert df.columns == ["file_id", "line_no", *EVENT_COLUMNS]
    assert dict(df.dtypes)["globalEventID"] == "bigint"
    assert df.count() == spark.read.parquet(os.path.join(tiny_dir, "event_lines.parquet")).count()


def test_load_event_archive_accounts_for_every_line(spark, small_dir, scratch_dir):
    out = ingest.load_event_archive(spark, small_dir, scratch_dir)
    quarantined = spark.read.parquet(os.path.join(scratch_dir, "quarantine")).count()
    parsed = parse_lines(spark.read.parquet(os.path.join(small_dir, "event_lines.parquet")))
    skipped = parsed.where(F.col("kind") != "data").count()
    lines = parsed.count()
    assert out.count() + quarantined + skipped == lines
    assert out.where(F.col("file_name").isNull()).count() == 0


def test_check_event_schema_reports_positions(spark, small_dir):
    rows = ingest.check_event_schema(spark, small_dir).orderBy("position").collect()
    assert len(rows) == 58 and rows[0].ok and rows[57].expectedName == "sourceUrl"
    with pytest.raises(ValueError):
        require_event_schema(spark.createDataFrame([(1,)], "globalEventID bigint"))


def test_validation_and_quality_on_odd_rows_match_sql(spark, odd_dir):
    assert_same_rows(ingest.validate_events(spark, odd_dir), odd_dir, ingest.VALIDATE_EVENTS_SQL)
    assert_same_rows(ingest.ingest_quality_report(spark, odd_dir), odd_dir, ingest.INGEST_QUALITY_REPORT_SQL)


def test_check_event_schema_matches_sql(spark, small_dir):
    got = ingest.check_event_schema(spark, small_dir)
    assert assert_same_rows(got, small_dir, ingest.CHECK_EVENT_SCHEMA_SQL) == 58
    assert got.where("NOT ok").count() > 0


def test_parse_and_archive_match_sql(spark, small_dir, odd_dir, scratch_dir):
    for data_dir in (small_dir, odd_dir):
        assert assert_same_rows(ingest.parse_events(spark, data_dir), data_dir, ingest.PARSE_EVENTS_SQL) > 0
    for _ in range(2):  # a second run into the same folder replaces the first one
        archive = ingest.load_event_archive(spark, small_dir, scratch_dir)
        assert assert_same_rows(archive, small_dir, ingest.LOAD_EVENT_ARCHIVE_SQL) > 0
        set_aside = spark.read.parquet(os.path.join(scratch_dir, "quarantine")).count()
        assert set_aside == ingest.validate_events(spark, small_dir).count()
