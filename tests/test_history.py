"""The merged history of archive and deliveries, and the choice of a watermark lag."""

from pyspark.sql import functions as F

from eventlens.plans import history
from eventlens.schema import EVENT_COLUMNS
from eventlens.sources.tables import read_news_events
from eventlens.streaming.feed import SECONDS_PER_DAY
from tests.oracle import assert_same_rows


def test_history_and_its_profiles(spark, tiny_dir, scratch_dir):
    for _ in range(2):  # a second run into the same folder replaces the first one
        profiles = history.full_history_profile_job(spark, tiny_dir, scratch_dir)
        assert assert_same_rows(profiles, tiny_dir, history.FULL_HISTORY_PROFILE_JOB_SQL) > 0
        merged = spark.read.parquet(f"{scratch_dir}/history")
        assert merged.columns == EVENT_COLUMNS
        assert assert_same_rows(merged, tiny_dir, history.FULL_HISTORY_SQL) == merged.select("globalEventID").distinct().count()
        assert spark.read.option("header", True).csv(f"{scratch_dir}/export").count() == profiles.count()


def test_merging_prefers_what_was_delivered_last(spark, tiny_dir):
    (one,) = read_news_events(spark, tiny_dir).limit(1).collect()
    archive = spark.createDataFrame([one, one], read_news_events(spark, tiny_dir).schema)

    def delivered(tone, arrived, file_id, line_no):
        return archive.limit(1).withColumns({
            "avgTone": F.lit(tone), "arrived_at": F.timestamp_seconds(F.lit(arrived * SECONDS_PER_DAY)), "file_id": F.lit(file_id), "line_no": F.lit(line_no),
        })

    none = delivered(0.0, 1, 1, 1).limit(0)
    assert history.merge_events(archive, none).collect() == archive.select(*EVENT_COLUMNS).limit(1).collect()
    lines = delivered(1.0, 1, 9, 9).union(delivered(2.0, 2, 1, 5)).union(delivered(3.0, 2, 2, 1)).union(delivered(4.0, 2, 2, 3))
    merged = history.merge_events(archive, lines)
    assert [r.avgTone for r in merged.collect()] == [4.0]
    assert history.merge_events(merged, lines).collect() == merged.collect()
