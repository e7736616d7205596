"""Reciprocity between groups, tone against what event codes lead one to expect, and lasting changes of tone."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.operators import interactions
from eventlens.operators.coverage import steady_periods, tone_bias, tone_change_points
from eventlens.operators.profile import window_profile
from eventlens.plans import reports
from eventlens.sources.tables import read_news_events
from tests.oracle import assert_frames_close, assert_rows_close, assert_same_rows

DAY = 86_400_000


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_reports_match_their_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert assert_same_rows(reports.religion_pair_trend(spark, data_dir), data_dir, reports.RELIGION_PAIR_TREND_SQL) > 0
    assert_same_rows(reports.religion_reciprocity(spark, data_dir), data_dir, reports.RELIGION_RECIPROCITY_SQL)
    assert assert_same_rows(reports.religion_tone_bias(spark, data_dir), data_dir, reports.RELIGION_TONE_BIAS_SQL) > 0


def test_reciprocity_by_hand(spark):
    """A acts with 1, 2, 4; B answers ten days later with 2, 4, 8, and once does not."""
    rows = [("A", "B", 0, 1.0), ("A", "B", 10, 2.0), ("A", "B", 20, 4.0), ("A", "B", 50, 9.0), ("A", "A", 0, 1.0), ("A", "A", 10, 1.0)]
    rows += [("B", "A", 10, 2.0), ("B", "A", 20, 4.0), ("B", "A", 30, 8.0), ("B", "A", 60, math.nan)]
    matrix = spark.createDataFrame([(a, b, day * DAY, g) for a, b, day, g in rows], "prefix1 string, prefix2 string, windowStart long, avgGoldstein double")
    found = interactions.reciprocity(matrix).collect()
    assert_rows_close(found, [("A", "B", 3, 7 / 3, 14 / 3, 1.0), ("B", "A", 1, 2.0, 4.0, None)])


def test_reciprocity_of_even_conduct_is_null(spark):
    """A always acts with 1, while B's answers vary."""
    rows = [("A", "B", 10 * i, 1.0) for i in range(5)] + [("B", "A", 10 * i, float(i)) for i in range(5)]
    matrix = spark.createDataFrame([(a, b, day * DAY, g) for a, b, day, g in rows], "prefix1 string, prefix2 string, windowStart long, avgGoldstein double")
    found = interactions.reciprocity(matrix).collect()
    assert_rows_close(found, [("A", "B", 4, 1.0, 2.5, None), ("B", "A", 4, 1.5, 1.0, None)])


def test_tone_bias_ignores_a_common_shift(spark, tiny_dir):
    events = read_news_events(spark, tiny_dir)
    shifted = tone_bias(events.withColumn("avgTone", F.col("avgTone") + 7))
    assert_frames_close(tone_bias(events).select("country", "religionPrefix", "toneBias"), shifted.select("country", "religionPrefix", "toneBias"), 1e-6)


def test_periods_are_the_cheapest_of_all():
    draw = np.random.default_rng(2)
    for _ in range(60):
        n = int(draw.integers(1, 9))
        counts, tones, penalty = draw.integers(1, 5, n).astype(float), draw.integers(-2, 3, n).astype(float), float(draw.choice([0.0, 0.5, 3.0]))

        def cost(starts):
            parts = zip(starts, [*starts[1:], n])
            return sum(penalty + (counts[a:b] * (tones[a:b] - np.average(tones[a:b], weights=counts[a:b])) ** 2).sum() for a, b in parts)

        cuts = [[0, *inner] for k in range(n) for inner in itertools.combinations(range(1, n), k)]
        best = min(map(cost, cuts))
        fewest = min(len(c) for c in cuts if cost(c) <= best + 1e-9)
        found = steady_periods(counts, tones, penalty)
        assert cost(found) <= best + 1e-9 and len(found) == fewest


def test_change_points_cover_every_window(spark, tiny_dir):
    events = read_news_events(spark, tiny_dir)
    periods = tone_change_points(events, penalty=0.5).cache()
    profile = window_profile(events).where(~F.isnan("avgAvgTone"))
    key = ["country", "religionPrefix", "actorNumber"]
    totals = periods.groupBy(*key).agg(F.sum("windows").alias("windows"), F.sum("count").alias("count"), F.count_if(F.col("toneChange").isNull()).alias("firsts"))
    assert_frames_close(totals, profile.groupBy(*key).agg(F.count("*").alias("windows"), F.sum("count").alias("count"), F.lit(1).alias("firsts")))
    assert periods.where("toneChange IS NOT NULL").count() > 0
    moved = tone_change_points(events.withColumn("avgTone", F.col("avgTone") + 5), penalty=0.5)
    assert_frames_close(moved.select(*key, "periodStart", "periodEnd"), periods.select(*key, "periodStart", "periodEnd"))
