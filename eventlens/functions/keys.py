"""Grouping keys and tumbling event-time windows.

Windows are computed on whole UTC days with integer arithmetic on the epoch day
of ``dateAdded``. That keeps them independent of the session time zone and
inside generated code, and it gives the same intervals as ``F.window`` aligned
to the Unix epoch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Day from which window indexes are counted: 2017-02-03 UTC (epoch day 17200).
ORIGIN_DATE = dt.date(2017, 2, 3)


def days_since_epoch(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days


def epoch_day(date_col: Column) -> Column:
    """Days since 1970-01-01 of a DATE column."""
    return F.unix_date(date_col)


def window_start_day(day: Column, window_days: int, offset_days: int = 0) -> Column:
    """First epoch day of the ``window_days``-day tumbling window holding ``day``.

    Windows start on days congruent to ``offset_days`` modulo ``window_days``.
    """
    return day - F.pmod(day - F.lit(offset_days), F.lit(window_days))


def window_start_ms(start_day: Column) -> Column:
    """Window start in epoch milliseconds."""
    return start_day.cast("bigint") * F.lit(MS_PER_DAY)


def window_index(start_ms: Column, window_days: int, origin: dt.date = ORIGIN_DATE) -> Column:
    """Whole windows between ``origin`` and the window start, truncated toward zero."""
    origin_ms = days_since_epoch(origin) * MS_PER_DAY
    return div_toward_zero(start_ms - F.lit(origin_ms), window_days * MS_PER_DAY)


def div_toward_zero(numerator: Column, denominator: int) -> Column:
    """Exact 64-bit integer division truncated toward zero, as in SQL ``div``."""
    rest = F.pmod(numerator, F.lit(denominator))
    floor_q = ((numerator - rest) / F.lit(denominator)).cast("bigint")
    return floor_q + F.when((numerator < 0) & (rest != 0), F.lit(1)).otherwise(F.lit(0))


def religion_prefix(code: Column, length: int = 3) -> Column:
    """First ``length`` characters of a religion code, case and spaces kept."""
    return F.substring(code, 1, length)


def url_host(url: Column) -> Column:
    """Lower-cased authority of a URL: after the scheme, up to '/', '?', '#' or ':'."""
    without_scheme = F.regexp_replace(url, r"\A[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_extract(without_scheme, r"\A([^/?#:]*)", 1)
    return F.lower(host)
