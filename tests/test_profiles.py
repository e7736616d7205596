import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from eventlens.operators import profile
from eventlens.plans import profiles
from eventlens.schema import EVENT_SCHEMA
from tests.oracle import assert_frames_close, assert_rows_close, assert_same_rows


def events_frame(spark, rows):
    """Archive rows from dicts; columns not given are null."""
    full = []
    for r in rows:
        full.append(tuple(r.get(f.name) for f in EVENT_SCHEMA.fields))
    return spark.createDataFrame(full, EVENT_SCHEMA)


def d(s):
    return dt.datetime.strptime(s, "%Y%m%d").date()


# Small golden input: roles, prefix merging, window edges, a second 200-day window.
GOLDEN = [
    dict(globalEventID=1, dateAdded=d("20170203"), quadClass=1, goldstein=2.0, avgTone=-1.0,
         actor1Geo_countryCode="US", actor1Code_religion1Code="CHR",
         actor2Geo_countryCode="IS", actor2Code_religion1Code="JEW"),
    dict(globalEventID=2, dateAdded=d("20170205"), quadClass=4, goldstein=-10.0, avgTone=-5.0,
         actor1Geo_countryCode="US", actor1Code_religion1Code="CHRCTH",
         actor2Code_religion1Code="MOS"),
    dict(globalEventID=3, dateAdded=d("20170212"), quadClass=1, goldstein=5.0, avgTone=3.0,
         actor1Geo_countryCode="US", actor1Code_religion1Code="CHR",
         actor2Geo_countryCode="US", actor2Code_religion1Code="CHR"),
    dict(globalEventID=4, dateAdded=d("20170212"), quadClass=2, goldstein=None, avgTone=1.0,
         actor1Geo_countryCode="US", actor1Code_religion1Code="CHR",
         actor2Geo_countryCode="IS", actor2Code_religion1Code="JEW"),
    dict(globalEventID=5, dateAdded=d("20170213"), quadClass=3, goldstein=-4.0, avgTone=-2.0,
         actor1Geo_countryCode="US", actor1Code_religion1Code="CHR",
         actor2Geo_countryCode="IS", actor2Code_religion1Code="JEW"),
    dict(globalEventID=6, dateAdded=d("20170213"), quadClass=9, goldstein=7.0, avgTone=4.0,
         actor1Geo_countryCode="FR"),
    dict(globalEventID=7, dateAdded=d("20170801"), quadClass=2, goldstein=6.0, avgTone=0.5,
         actor1Code_religion1Code="CHR",
         actor2Geo_countryCode="IN", actor2Code_religion1Code="HIN"),
    dict(globalEventID=8, dateAdded=d("20170822"), quadClass=1, goldstein=1.0, avgTone=1.5,
         actor1Geo_countryCode="US", actor1Code_religion1Code="CHR"),
]

GOLDEN_10 = {
    ("US", "CHR", 1, 3, -1.0, -1.0, 2 / 3, 0.0, 0.0, 1 / 3, 0, 1486080000000),
    ("IS", "JEW", 2, 1, 2.0, -1.0, 1.0, 0.0, 0.0, 0.0, 0, 1486080000000),
    ("US", "CHR", 2, 1, 5.0, 3.0, 1.0, 0.0, 0.0, 0.0, 0, 1486080000000),
    ("US", "CHR", 1, 1, -4.0, -2.0, 0.0, 0.0, 1.0, 0.0, 1, 1486944000000),
    ("IS", "JEW", 2, 1, -4.0, -2.0, 0.0, 0.0, 1.0, 0.0, 1, 1486944000000),
    ("IN", "HIN", 2, 1, 6.0, 0.5, 0.0, 1.0, 0.0, 0.0, 17, 1500768000000),
    ("US", "CHR", 1, 1, 1.0, 1.5, 1.0, 0.0, 0.0, 0.0, 20, 1503360000000),
}

GOLDEN_200 = {
    ("US", "CHR", 1, 4, -1.75, -1.25, 0.5, 0.0, 0.25, 0.25, 0, 1486080000000),
    ("IS", "JEW", 2, 2, -1.0, -1.5, 0.5, 0.0, 0.5, 0.0, 0, 1486080000000),
    ("US", "CHR", 2, 1, 5.0, 3.0, 1.0, 0.0, 0.0, 0.0, 0, 1486080000000),
    ("IN", "HIN", 2, 1, 6.0, 0.5, 0.0, 1.0, 0.0, 0.0, 0, 1486080000000),
    ("US", "CHR", 1, 1, 1.0, 1.5, 1.0, 0.0, 0.0, 0.0, 1, 1503360000000),
}


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def test_golden_ten_day(spark):
    assert rows_of(profile.window_profile(events_frame(spark, GOLDEN), 10)) == GOLDEN_10


def test_golden_two_hundred_day_direct_and_rolled_up(spark):
    events = events_frame(spark, GOLDEN)
    assert rows_of(profile.window_profile(events, 200)) == GOLDEN_200
    rolled = profile.profile_from_partials(profile.ten_day_partials(events), 200)
    assert rows_of(rolled) == GOLDEN_200


def test_window_before_origin_has_negative_index(spark):
    events = events_frame(spark, [dict(globalEventID=1, dateAdded=d("20170202"), quadClass=1,
                                       goldstein=1.0, avgTone=1.0, actor1Geo_countryCode="US",
                                       actor1Code_religion1Code="CHR")])
    row = profile.window_profile(events, 10).collect()[0]
    assert (row.windowIndex, row.windowStart) == (-1, 1485216000000)


@pytest.mark.parametrize(
    "bad",
    [
        dict(quadClass=5, actor1Geo_countryCode="US", actor1Code_religion1Code="CHR"),
        dict(quadClass=1, actor1Geo_countryCode="US", actor1Code_religion1Code="CH"),
        dict(quadClass=1, dateAdded=None),
    ],
)
def test_invalid_rows_fail_the_profile(spark, bad):
    row = dict(globalEventID=1, dateAdded=d("20170203"), goldstein=1.0, avgTone=1.0)
    row.update(bad)
    with pytest.raises(PySparkException):
        profile.window_profile(events_frame(spark, [row]), 10).collect()


def test_short_code_without_country_is_not_an_error(spark):
    row = dict(globalEventID=1, dateAdded=d("20170203"), goldstein=1.0, avgTone=1.0, quadClass=1,
               actor1Code_religion1Code="CH")
    assert profile.window_profile(events_frame(spark, [row]), 10).count() == 0


def test_nan_measure_is_kept_and_makes_mean_nan(spark):
    rows = [dict(globalEventID=i, dateAdded=d("20170203"), goldstein=g, avgTone=1.0, quadClass=1,
                 actor1Geo_countryCode="US", actor1Code_religion1Code="CHR")
            for i, g in [(1, float("nan")), (2, 1.0)]]
    out = profile.window_profile(events_frame(spark, rows), 10).collect()
    assert out[0]["count"] == 2 and out[0].avgGoldstein != out[0].avgGoldstein


def test_window_profile_matches_sql(spark, small_dir):
    assert assert_same_rows(profiles.window_profile(spark, small_dir), small_dir,
                            profiles.WINDOW_PROFILE_SQL) > 0


def test_global_profile_matches_sql(spark, small_dir):
    assert assert_same_rows(profiles.global_profile(spark, small_dir), small_dir,
                            profiles.GLOBAL_PROFILE_SQL) > 0


def test_actor_rows_and_complete_measures_match_sql(spark, tiny_dir):
    assert_same_rows(profiles.actor_rows(spark, tiny_dir), tiny_dir, profiles.ACTOR_ROWS_SQL)
    assert_same_rows(profiles.complete_measures(spark, tiny_dir), tiny_dir,
                     profiles.COMPLETE_MEASURES_SQL)


def test_rollup_equals_direct_for_several_sizes(spark, small_dir):
    from eventlens.sources.tables import read_news_events

    events = read_news_events(spark, small_dir)
    partials = profile.ten_day_partials(events).cache()
    for size in (20, 30, 200):
        direct = profile.window_profile(events, size)
        rolled = profile.profile_from_partials(partials, size)
        assert assert_frames_close(direct, rolled) > 0
    partials.unpersist()


def test_profile_rollup_report_matches_global(spark, small_dir):
    rolled = profiles.profile_rollup(spark, small_dir, 200)
    assert_same_rows(rolled, small_dir, profiles.GLOBAL_PROFILE_SQL)


def test_custom_defaults_equal_window_profile(spark, small_dir):
    a = profiles.custom_window_profile(spark, small_dir)
    b = profiles.window_profile(spark, small_dir)
    assert assert_frames_close(a, b) > 0


def test_custom_origin_starts_a_window(spark):
    rows = [dict(globalEventID=i, dateAdded=day, goldstein=1.0, avgTone=1.0, quadClass=1,
                 actor1Geo_countryCode="US", actor1Code_religion1Code="CHRX")
            for i, day in enumerate([d("20170105"), d("20170111"), d("20170112")])]
    out = profile.custom_window_profile(events_frame(spark, rows), 7, d("20170105"), 4, (1,))
    got = sorted((r.religionPrefix, r["count"], r.windowIndex, r.windowStart) for r in out.collect())
    start = (d("20170105") - dt.date(1970, 1, 1)).days * 86400000
    assert got == sorted([("CHRX", 2, 0, start), ("CHRX", 1, 1, start + 7 * 86400000)])


def test_odd_rows_with_missing_date_fail(spark, odd_dir):
    with pytest.raises(PySparkException):
        profiles.window_profile(spark, odd_dir).collect()


def test_windows_ignore_session_time_zone(spark, small_dir):
    base = profiles.window_profile(spark, small_dir).collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        shifted = profiles.window_profile(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert assert_rows_close(base, shifted) > 0


def test_ten_day_counts_sum_to_two_hundred_day_counts(spark, small_dir):
    ten = profiles.window_profile(spark, small_dir).withColumn(
        "big", F.col("windowStart") - F.pmod(F.col("windowStart"), F.lit(200 * 86400000)))
    sums = ten.groupBy("country", "religionPrefix", "actorNumber", "big").agg(F.sum("count").alias("c"))
    glob = profiles.global_profile(spark, small_dir).select(
        "country", "religionPrefix", "actorNumber", F.col("windowStart").alias("big"), F.col("count").alias("c"))
    assert sums.exceptAll(glob).count() == 0 and glob.exceptAll(sums).count() == 0
