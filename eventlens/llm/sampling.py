"""Bounded training samples drawn by a checksum of the row's key, the same in every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def drawn(key: Column, rows: Column | int, wanted: int) -> Column:
    """Whether a key belongs to a sample of about ``wanted`` of ``rows`` keys (all, if there are fewer)."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_STEPS)) * F.lit(1.0) * rows < F.lit(float(wanted)) * _STEPS


def sample(rows: DataFrame, key: str, wanted: int) -> DataFrame:
    """About ``wanted`` of ``rows``, spread evenly."""
    return rows.where(drawn(F.col(key), rows.count(), wanted))
