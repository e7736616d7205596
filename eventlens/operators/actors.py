"""Measure filter and actor rows.

An event is profiled from the side of each of its two actors. Role ``r`` gives
an *actor row* when ``actor{r}Geo_countryCode`` and
``actor{r}Code_religion1Code`` are both known; the key is that country and the
first three characters of the religion code. Both roles come out of a single
``inline(array(...))`` generator, so the table is scanned once for both.

Validation is written as one ordered ``CASE`` inside a ``where``: an unknown
actor gives false, an invalid value raises (or, with ``on_invalid='drop'``,
gives false), anything else gives true. Being a filter, Catalyst cannot prune
the check away when a caller selects only some output columns. Each ``CASE``
repeats its own guard, because a filter may evaluate its conjuncts in any
order (Spark evaluates ``IsNotNull`` conjuncts last); the plain ``isNotNull``
conjuncts stay only so that they reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.keys import MS_PER_DAY, epoch_day, religion_prefix

MEASURES = ("goldstein", "avgTone", "quadClass")
ROLES = (1, 2)
PREFIX_LEN = 3

ACTOR_ROW_COLUMNS = [
    "globalEventID",
    "actorNumber",
    "country",
    "religionPrefix",
    "eventTime",
    "quadClass",
    "goldstein",
    "avgTone",
]


def measures_complete() -> Column:
    """Impact score, tone and event class all present; NaN counts as present."""
    present = [F.col(m).isNotNull() for m in MEASURES]
    return present[0] & present[1] & present[2]


def complete_measures(events: DataFrame) -> DataFrame:
    """Archive events whose impact score, tone and event class are all present."""
    return events.where(measures_complete()).select(
        "globalEventID", "dateAdded", "quadClass", "goldstein", "avgTone"
    )


def _check(on_invalid: str, message: str) -> Column:
    if on_invalid == "fail":
        return F.raise_error(F.lit(message))
    if on_invalid == "drop":
        return F.lit(False)
    raise ValueError("on_invalid must be 'fail' or 'drop'")


def require_date_added(events: DataFrame, on_invalid: str = "fail") -> DataFrame:
    """Keep measure-complete events; fail (or drop) those that have no ``dateAdded``."""
    return events.where(
        F.when(~measures_complete(), F.lit(False))
        .when(F.col("dateAdded").isNull(), _check(on_invalid, "measure-complete event without dateAdded"))
        .otherwise(F.lit(True))
    )


def explode_roles(
    events: DataFrame,
    roles: Sequence[int] = ROLES,
    extra: Sequence[str] = (),
    per_role: Sequence[str] = (),
) -> DataFrame:
    """One row per event and role with that role's raw country and religion code.

    ``extra`` names further event columns carried into each row; ``per_role``
    names role columns by suffix (``"Geo_lat"`` takes ``actor{r}Geo_lat``).
    """
    carried = ["globalEventID", "dateAdded", "quadClass", "goldstein", "avgTone", *extra]
    structs = [
        F.struct(
            F.lit(r).alias("actorNumber"),
            F.col(f"actor{r}Geo_countryCode").alias("country"),
            F.col(f"actor{r}Code_religion1Code").alias("religionCode"),
            *[F.col(c).alias(c) for c in carried],
            *[F.col(f"actor{r}{suffix}").alias(suffix) for suffix in per_role],
        )
        for r in roles
    ]
    return events.select(F.inline(F.array(*structs)))


def known_actor_rows(
    events: DataFrame,
    *,
    roles: Sequence[int] = ROLES,
    prefix_len: int = PREFIX_LEN,
    validate: bool = True,
    on_invalid: str = "fail",
    require_date: bool = True,
    extra: Sequence[str] = (),
    per_role: Sequence[str] = (),
) -> DataFrame:
    """Actor rows of measure-complete events, with ``religionPrefix`` and ``day``.

    With ``validate``, a measure-complete event without ``dateAdded``, and an
    actor row whose class is outside 1-4 or whose religion code is shorter than
    the prefix, fail the query (or are dropped with ``on_invalid='drop'``).
    Without it, short codes keep their whole text as prefix. ``require_date``
    can switch off the ``dateAdded`` check for reports that ignore time.
    """
    complete = events.where(measures_complete())
    if validate and require_date:
        complete = require_date_added(complete, on_invalid)
    rows = explode_roles(complete, roles, extra, per_role)
    known = F.col("country").isNotNull() & F.col("religionCode").isNotNull()
    if validate:
        keep = (
            F.when(~known, F.lit(False))
            .when(F.length("religionCode") < prefix_len, _check(on_invalid, "religion code shorter than its prefix"))
            .when(~F.col("quadClass").between(1, 4), _check(on_invalid, "quadClass outside 1-4 on an actor row"))
            .otherwise(F.lit(True))
        )
    else:
        keep = known
    return rows.where(keep).select(
        "globalEventID",
        "actorNumber",
        "country",
        religion_prefix(F.col("religionCode"), prefix_len).alias("religionPrefix"),
        "religionCode",
        epoch_day(F.col("dateAdded")).alias("day"),
        "dateAdded",
        "quadClass",
        "goldstein",
        "avgTone",
        *extra,
        *per_role,
    )


def actor_rows(events: DataFrame) -> DataFrame:
    """Each measure-complete event seen from each known actor (no validation).

    ``eventTime`` is ``dateAdded`` at 00:00 UTC in any session time zone.
    """
    rows = known_actor_rows(events, validate=False).withColumn(
        "eventTime", F.timestamp_millis(F.col("day").cast("bigint") * F.lit(MS_PER_DAY))
    )
    return rows.select(*ACTOR_ROW_COLUMNS)


def clean_actor_rows(
    events: DataFrame,
    *,
    require_date: bool = False,
    extra: Sequence[str] = (),
    per_role: Sequence[str] = (),
) -> DataFrame:
    """Actor rows with a bad class or short religion code left out instead of failing.

    With ``require_date``, rows of events without ``dateAdded`` are left out
    too. Used by reports that describe the archive rather than reproduce the
    profile job's failure rules.
    """
    return known_actor_rows(
        events, on_invalid="drop", require_date=require_date, extra=extra, per_role=per_role
    )
