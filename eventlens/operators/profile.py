"""Windowed actor profiles.

A profile row describes one (country, religion prefix, role, tumbling window):
the number of actor rows, the mean impact score, the mean tone and the share of
each of the four event classes.

Everything is built from *partial sums*: per key and window, the row count, the
two measure sums and four class counts. A partial-sum table is additive, so
10-day partials roll up exactly to any multiple of 10 days (the grids nest when
both are aligned to the epoch) and stream micro-batches merge by addition. The
final step divides; means are never averaged.

The aggregate is a hash aggregate with a map-side partial stage, so a hot key
(one country can hold a large share of all rows) is combined before the
shuffle and no task ever sees all of its rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.keys import (
    ORIGIN_DATE,
    days_since_epoch,
    window_index,
    window_start_day,
    window_start_ms,
)
from eventlens.operators.actors import PREFIX_LEN, ROLES, known_actor_rows
from eventlens.schema import PROFILE_COLUMNS

KEY = ["country", "religionPrefix", "actorNumber"]
SUM_COLUMNS = ["n", "sumGoldstein", "sumTone", "q1", "q2", "q3", "q4"]


def _partial_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum("goldstein").alias("sumGoldstein"),
        F.sum("avgTone").alias("sumTone"),
        *[F.count_if(F.col("quadClass") == k).alias(f"q{k}") for k in (1, 2, 3, 4)],
    ]


def _merge_aggs() -> list[Column]:
    return [F.sum(c).alias(c) for c in SUM_COLUMNS]


def profile_partials(
    rows: DataFrame,
    window_days: int = 10,
    offset_days: int = 0,
    key: Sequence[str] = KEY,
) -> DataFrame:
    """Partial sums per key and ``window_days``-day window of actor rows.

    ``rows`` needs the key columns, ``day`` (epoch day), ``quadClass``,
    ``goldstein`` and ``avgTone``. ``windowDay`` is the window's first epoch day.
    """
    return (
        rows.withColumn("windowDay", window_start_day(F.col("day"), window_days, offset_days))
        .groupBy(*key, "windowDay")
        .agg(*_partial_aggs())
    )


def rollup_partials(partials: DataFrame, window_days: int, key: Sequence[str] = KEY) -> DataFrame:
    """Merge partial sums into ``window_days``-day windows aligned to the epoch.

    Exact when ``window_days`` is a multiple of the partials' window size and
    both grids are aligned to 1970-01-01.
    """
    return (
        partials.withColumn("windowDay", window_start_day(F.col("windowDay"), window_days))
        .groupBy(*key, "windowDay")
        .agg(*_merge_aggs())
    )


def merge_partials(partials: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Add up partial sums that share key and window (e.g. from several batches)."""
    return partials.groupBy(*key, "windowDay").agg(*_merge_aggs())


def finish_profile(
    partials: DataFrame,
    window_days: int,
    origin: dt.date = ORIGIN_DATE,
    key: Sequence[str] = KEY,
) -> DataFrame:
    """Profile rows in export column order from partial sums."""
    start = window_start_ms(F.col("windowDay"))
    n = F.col("n").cast("double")
    return partials.select(
        *key,
        F.col("n").cast("bigint").alias("count"),
        (F.col("sumGoldstein") / n).alias("avgGoldstein"),
        (F.col("sumTone") / n).alias("avgAvgTone"),
        *[(F.col(f"q{k}") / n).alias(f"quadClass{k}Percentage") for k in (1, 2, 3, 4)],
        window_index(start, window_days, origin).alias("windowIndex"),
        start.alias("windowStart"),
    )


def window_profile(
    events: DataFrame,
    window_days: int = 10,
    *,
    origin: dt.date = ORIGIN_DATE,
    aligned_to_origin: bool = False,
    roles: Sequence[int] = ROLES,
    prefix_len: int = PREFIX_LEN,
    on_invalid: str = "fail",
) -> DataFrame:
    """Actor profiles in ``window_days``-day tumbling windows of ``dateAdded``.

    Windows are aligned to 1970-01-01 unless ``aligned_to_origin``, in which
    case ``origin`` starts a window. ``windowIndex`` counts windows from
    ``origin``. Invalid rows fail the query (see :func:`known_actor_rows`).
    """
    rows = known_actor_rows(events, roles=roles, prefix_len=prefix_len, on_invalid=on_invalid)
    offset = days_since_epoch(origin) % window_days if aligned_to_origin else 0
    partials = profile_partials(rows, window_days, offset)
    return finish_profile(partials, window_days, origin).select(*PROFILE_COLUMNS)


def global_profile(events: DataFrame, on_invalid: str = "fail") -> DataFrame:
    """Actor profiles in 200-day tumbling windows."""
    return window_profile(events, 200, on_invalid=on_invalid)


def custom_window_profile(
    events: DataFrame,
    window_days: int = 10,
    origin: dt.date = ORIGIN_DATE,
    prefix_len: int = PREFIX_LEN,
    roles: Sequence[int] = ROLES,
) -> DataFrame:
    """Actor profile with caller-chosen window length, origin, prefix length and roles."""
    if window_days < 1 or prefix_len < 1:
        raise ValueError("window_days and prefix_len must be positive")
    if not set(roles) <= set(ROLES) or not roles:
        raise ValueError("roles must be a non-empty subset of {1, 2}")
    return window_profile(
        events,
        window_days,
        origin=origin,
        aligned_to_origin=True,
        roles=tuple(sorted(set(roles))),
        prefix_len=prefix_len,
    )


def profile_from_partials(partials10: DataFrame, window_days: int) -> DataFrame:
    """Profiles for a multiple of 10 days derived from stored 10-day partial sums."""
    if window_days <= 0 or window_days % 10:
        raise ValueError("window_days must be a positive multiple of 10")
    merged = partials10 if window_days == 10 else rollup_partials(partials10, window_days)
    return finish_profile(merged, window_days).select(*PROFILE_COLUMNS)


def ten_day_partials(events: DataFrame, on_invalid: str = "fail") -> DataFrame:
    """10-day partial sums of validated actor rows: the reusable base of all sizes."""
    return profile_partials(known_actor_rows(events, on_invalid=on_invalid), 10)


def both_sizes(partials10: DataFrame, sizes: Sequence[int] = (10, 200)) -> DataFrame:
    """Profiles for several window sizes, tagged with ``window_days``."""
    out = None
    for size in sizes:
        part = profile_from_partials(partials10, size).withColumn("window_days", F.lit(size))
        out = part if out is None else out.unionByName(part)
    return out.select(*KEY, "window_days", *PROFILE_COLUMNS[3:])
