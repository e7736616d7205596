import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.operators.profile import KEY
from eventlens.plans import incremental
from eventlens.schema import EVENT_COLUMNS
from eventlens.sources.parse import parse_lines
from eventlens.sources.tables import read_event_lines, read_export_files


def latest_copies(spark, data_dir):
    files = read_export_files(spark, data_dir)
    latest = Window.partitionBy("file_name").orderBy(F.col("arrived_at").desc(), F.col("file_id").desc())
    keep = files.withColumn("n", F.row_number().over(latest)).where("n = 1").select("file_id", "file_name")
    parsed = parse_lines(read_event_lines(spark, data_dir))
    valid = parsed.where("kind = 'data' AND reason IS NULL").join(keep, "file_id")
    return valid.select("file_name", "line_no", "file_id", *EVENT_COLUMNS)


def test_replacing_a_file_deletes_its_emptied_windows(spark, scratch_dir):
    good = "\t".join(["1", "", "", "", ""] + [""] * 5 + ["CHR"] + [""] * 18 + ["1", "1.0", "", "", "", "1.0"]
                     + ["", "", "US"] + [""] * 18 + ["20170203", ""])
    moved = good.replace("20170203", "20170303")
    lines = spark.createDataFrame([(1, 1, good), (2, 1, moved)], "file_id bigint, line_no int, line string")
    files = spark.createDataFrame(
        [(1, "a.CSV", "2017-02-04 00:00:00"), (2, "a.CSV", "2017-03-04 00:00:00")],
        "file_id bigint, file_name string, arrived_at string",
    ).withColumn("arrived_at", F.to_timestamp("arrived_at"))
    incremental.apply_arrivals(spark, scratch_dir, lines, files.where("file_id = 1"))
    first = {(r.window_days, r.windowStart) for r in incremental.profile_table(spark, scratch_dir).collect()}
    incremental.apply_arrivals(spark, scratch_dir, lines, files)
    second = {(r.window_days, r.windowStart) for r in incremental.profile_table(spark, scratch_dir).collect()}
    assert (10, 1486080000000) in first and (10, 1486080000000) not in second
    assert (10, 1487808000000) in second
    assert set(KEY) <= set(incremental.profile_table(spark, scratch_dir).columns)


def test_files_without_actor_rows_give_an_empty_table(spark, scratch_dir):
    lines = spark.createDataFrame([(1, 1, "1\t20170203")], "file_id bigint, line_no int, line string")
    files = lines.select("file_id", F.lit("a.CSV").alias("file_name"), F.timestamp_seconds(F.lit(1)).alias("arrived_at"))
    assert incremental.profile_table(spark, scratch_dir).count() == 0
    assert incremental.apply_arrivals(spark, scratch_dir, lines, files) == 0
    assert incremental.profile_table(spark, scratch_dir).count() == 0
    assert incremental.current_archive(spark, scratch_dir).count() == 1
