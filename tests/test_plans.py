import os
import re

from pyspark.sql import functions as F

from eventlens.plans import profiles
from eventlens.operators import profile
from eventlens.sources.tables import read_news_events
from tests.oracle import assert_frames_close


def executed_plan(df) -> str:
    """The physical plan; after execution, only the final adaptive plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def test_window_profile_is_one_pruned_scan_and_one_exchange(spark, small_dir, capsys):
    df = profiles.window_profile(spark, small_dir)
    df.collect()
    plan = executed_plan(df)
    capsys.readouterr()
    df.explain("formatted")
    formatted = capsys.readouterr().out
    assert len(re.findall(r"FileScan parquet", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|MapInPandas", plan)
    assert "IsNotNull(goldstein)" in plan and "IsNotNull(avgTone)" in plan and "IsNotNull(quadClass)" in plan
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", formatted).group(1)
    assert "sourceUrl" not in read_schema and "actor1Code_name" not in read_schema
    assert "HashAggregate" in plan and "partial_count" in plan


def test_shares_sum_to_one_and_counts_add_up(spark, small_dir):
    df = profiles.window_profile(spark, small_dir)
    total = sum(F.col(f"quadClass{k}Percentage") for k in (1, 2, 3, 4))
    assert df.where(F.abs(total - 1) > 1e-12).count() == 0
    rows = profiles.actor_rows(spark, small_dir).where(F.col("quadClass").between(1, 4)).count()
    assert df.agg(F.sum("count")).first()[0] == rows


def test_profile_ignores_partitioning_and_row_order(spark, small_dir):
    events = read_news_events(spark, small_dir)
    base = profile.window_profile(events, 10)
    shuffled = profile.window_profile(events.repartition(7).orderBy(F.rand(3)), 10)
    assert assert_frames_close(base, shuffled) > 0
