"""How coverage treats groups: tone against what the kind of event leads one to expect, and lasting changes of tone."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.keys import window_start_day, window_start_ms
from eventlens.operators.actors import known_actor_rows, measures_complete
from eventlens.operators.profile import KEY


def finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def tone_bias(events: DataFrame) -> DataFrame:
    """Per country and religion prefix, mean tone minus the mean tone of all events of the same codes.

    Rows are added up by event code before codes are looked up, so that the
    join handles a few sums, whatever the number of events.
    """
    usable = events.where(measures_complete() & finite(F.col("avgTone")))
    expected = usable.groupBy("eventCode").agg(F.avg("avgTone").alias("expected"))
    rows = known_actor_rows(usable, validate=False, extra=("eventCode",)).where(F.length("religionCode") >= 3)
    sums = rows.groupBy("country", "religionPrefix", "eventCode").agg(F.count("*").alias("n"), F.sum("avgTone").alias("tone"))
    return (
        sums.join(expected, "eventCode")
        .groupBy("country", "religionPrefix")
        .agg(
            F.sum("n").alias("actorRows"),
            (F.sum("tone") / F.sum("n")).alias("avgAvgTone"),
            (F.sum(F.col("n") * F.col("expected")) / F.sum("n")).alias("expectedTone"),
        )
        .withColumn("toneBias", F.col("avgAvgTone") - F.col("expectedTone"))
    )


def steady_periods(counts: np.ndarray, tones: np.ndarray, penalty: float) -> list[int]:
    """Where the periods of the cheapest cut of a series start.

    A period costs the squared distances of its tones from their mean, weighted
    by ``counts``, and ``penalty``. Of cuts that cost the same, the one with
    fewest periods is taken.
    """
    off = tones - np.average(tones, weights=counts)
    n, s, q = (np.concatenate([[0.0], np.cumsum(counts * off**power)]) for power in (0, 1, 2))
    cost, periods, before = np.zeros(len(n)), np.zeros(len(n), dtype=int), np.zeros(len(n), dtype=int)
    for end in range(1, len(n)):
        ways = cost[:end] + (q[end] - q[:end]) - (s[end] - s[:end]) ** 2 / (n[end] - n[:end]) + penalty
        cheapest = np.flatnonzero(ways <= ways.min() + 1e-9)
        start = cheapest[periods[cheapest].argmin()]
        cost[end], periods[end], before[end] = ways[start], periods[start] + 1, start
    starts, end = [], len(n) - 1
    while end:
        end = int(before[end])
        starts.append(end)
    return starts[::-1]


_PERIODS = (
    "country string, religionPrefix string, actorNumber int, periodStart long, periodEnd long, windows long, count long, "
    "avgAvgTone double, toneChange double"
)


def tone_change_points(events: DataFrame, penalty: float = 10.0, window_days: int = 10) -> DataFrame:
    """Each key's series of window tones, cut into the periods of steady tone that fit it best.

    A period costs ``penalty`` times the variance of the key's tones. Spark adds
    events up to one row per key and window; a task then cuts whole series,
    whose length is the number of windows.
    """
    rows = known_actor_rows(events).withColumn("windowDay", window_start_day(F.col("day"), window_days))
    windows = rows.groupBy(*KEY, "windowDay").agg(
        F.count("*").alias("n"), (F.sum("avgTone") / F.count("*")).alias("tone"), F.var_pop("avgTone").alias("spread")
    )
    series = windows.where(finite(F.col("tone"))).select(*KEY, window_start_ms(F.col("windowDay")).alias("start"), "n", "tone", "spread")

    def cut(windows: pd.DataFrame) -> pd.DataFrame:
        windows = windows.sort_values("start", ignore_index=True)
        n, tone = windows["n"].to_numpy(float), windows["tone"].to_numpy()
        variance = np.average(windows["spread"] + (tone - np.average(tone, weights=n)) ** 2, weights=n)
        starts = steady_periods(n, tone, penalty * variance)
        found, level = [], None
        for first, last in zip(starts, [*starts[1:], len(windows)]):
            part = slice(first, last)
            new = np.average(tone[part], weights=n[part])
            found.append((*windows.loc[first, KEY], windows["start"][first], windows["start"][last - 1], last - first, int(n[part].sum()), new, None if level is None else new - level))
            level = new
        return pd.DataFrame(found, columns=[c.split()[0] for c in _PERIODS.split(", ")])

    return series.groupBy(*KEY).applyInPandas(cut, _PERIODS)
