"""Token-to-value coercion for export fields.

Every function maps a string column to a typed column. A token that does not
convert gives NULL and the row is kept. All of them are built-in expressions,
so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signed ASCII integer, no padding.
_INT_PATTERN = r"\A[+-]?[0-9]+\z"

# Decimal or exponent notation with an optional d/f suffix, or NaN / Infinity,
# optionally surrounded by blanks (any character up to U+0020).
_DOUBLE_PATTERN = (
    r"\A[\x00-\x20]*"
    r"([+-]?(?:NaN|Infinity)|[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[dDfF]?)"
    r"[\x00-\x20]*\z"
)

# Exactly eight ASCII digits: yyyyMMdd.
_DATE_PATTERN = r"\A[0-9]{8}\z"


def empty_to_null(token: Column) -> Column:
    """An empty token is NULL; any other string is kept as is, untrimmed."""
    return F.nullif(token, F.lit(""))


def _integral(token: Column, spark_type: str) -> Column:
    t = empty_to_null(token)
    return F.when(t.rlike(_INT_PATTERN), t.try_cast(spark_type))


def coerce_int(token: Column) -> Column:
    """Signed 32-bit integer; padding, decimals, non-ASCII digits and overflow give NULL."""
    return _integral(token, "int")


def coerce_long(token: Column) -> Column:
    """Signed 64-bit integer with the same rules as :func:`coerce_int`."""
    return _integral(token, "bigint")


def coerce_double(token: Column) -> Column:
    """Double in decimal or exponent notation, NaN or Infinity; other text gives NULL.

    The pattern decides what is accepted (it rejects forms such as ``inf`` or
    hexadecimal that Spark's cast would take); the cast then reads the value,
    suffix and padding included.
    """
    t = empty_to_null(token)
    return F.when(t.rlike(_DOUBLE_PATTERN), t.try_cast("double"))


def coerce_date(token: Column) -> Column:
    """``yyyyMMdd`` date; out-of-range months and days roll over into the next ones."""
    t = empty_to_null(token)
    year = F.substring(t, 1, 4).cast("int")
    month = F.substring(t, 5, 2).cast("int")
    day = F.substring(t, 7, 2).cast("int")
    rolled = F.date_add(F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1), day - 1)
    return F.when(t.rlike(_DATE_PATTERN) & (year >= 1), rolled)


def coerce_flag(token: Column) -> Column:
    """``1`` is true, any other non-empty token is false, empty is NULL."""
    return empty_to_null(token) == F.lit("1")
