"""Parsing raw export lines into typed events, and the rules that reject a line.

A line is split on every tab with no quoting; token ``i`` feeds column ``i`` of
the event layout. Missing and empty tokens are NULL. The split runs once per
line: it is produced by a one-element ``explode`` so that Catalyst cannot copy
the ``split`` into every parsed column or pushed-down filter.

Each line gets a ``kind``: ``blank`` (empty after removing one trailing CR),
``header`` (first token is the first column name) or ``data``. A data line that
the profile job must reject gets a ``reason``, the first of these that holds:

``extra_field``
    a non-empty token follows the 58th;
``no_date_added``
    impact, tone and class are present but ``dateAdded`` is not;
``short_religion_code``
    the same, and a role with a known country has a religion code under three
    characters;
``bad_quad_class``
    the same, the class is outside 1-4 and some role is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.coerce import (
    coerce_date,
    coerce_double,
    coerce_flag,
    coerce_int,
    coerce_long,
    empty_to_null,
)
from eventlens.schema import EVENT_LAYOUT, HEADER_FIRST_TOKEN, N_FIELDS

_COERCE = {
    "string": empty_to_null,
    "int": coerce_int,
    "bigint": coerce_long,
    "double": coerce_double,
    "date": coerce_date,
    "boolean": coerce_flag,
}

# Rejection reasons, in the order they are checked.
REASONS = ("extra_field", "no_date_added", "short_religion_code", "bad_quad_class")


def event_columns_from_tokens(tokens: Column) -> list[Column]:
    """The 58 typed event columns, in layout order, from an array of tokens."""
    return [_COERCE[kind](F.get(tokens, i)).alias(name) for i, (name, kind) in enumerate(EVENT_LAYOUT)]


def _known(role: int) -> Column:
    return F.col(f"actor{role}Geo_countryCode").isNotNull() & F.col(f"actor{role}Code_religion1Code").isNotNull()


def _short_code(role: int) -> Column:
    return _known(role) & (F.length(F.col(f"actor{role}Code_religion1Code")) < 3)


def invalid_reason() -> Column:
    """First rule a parsed data line breaks, or NULL; needs ``kind`` and ``extraField``."""
    complete = F.col("goldstein").isNotNull() & F.col("avgTone").isNotNull() & F.col("quadClass").isNotNull()
    extra_field, no_date_added, short_religion_code, bad_quad_class = REASONS
    return (
        F.when(F.col("kind") != "data", F.lit(None).cast("string"))
        .when(F.col("extraField"), F.lit(extra_field))
        .when(complete & F.col("dateAdded").isNull(), F.lit(no_date_added))
        .when(complete & (_short_code(1) | _short_code(2)), F.lit(short_religion_code))
        .when(
            complete & ~F.col("quadClass").between(1, 4) & (_known(1) | _known(2)),
            F.lit(bad_quad_class),
        )
    )


def parse_lines(lines: DataFrame, text_col: str = "line", keep: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """Parse raw lines: ``keep`` columns, line facts, the 58 event columns and ``reason``.

    Line facts: ``text`` (one trailing CR removed), ``crlf`` (a CR was
    removed), ``nTokens``, ``kind`` and ``extraField``.
    """
    raw = F.col(text_col)
    stripped = lines.select(
        *keep,
        F.when(raw.endswith("\r"), F.substring(raw, F.lit(1), F.length(raw) - 1)).otherwise(raw).alias("text"),
        raw.endswith("\r").alias("crlf"),
    )
    tokenised = stripped.select("*", F.explode(F.array(F.split(F.col("text"), "\t", -1))).alias("tokens"))
    extra = F.exists(
        F.slice(F.col("tokens"), N_FIELDS + 1, F.greatest(F.size("tokens") - N_FIELDS, F.lit(1))),
        lambda t: t != "",
    )
    kind = (
        F.when(F.col("text") == "", F.lit("blank"))
        .when(F.get(F.col("tokens"), 0) == HEADER_FIRST_TOKEN, F.lit("header"))
        .otherwise(F.lit("data"))
    )
    parsed = tokenised.select(
        *keep,
        "text",
        "crlf",
        F.size("tokens").alias("nTokens"),
        kind.alias("kind"),
        extra.alias("extraField"),
        *event_columns_from_tokens(F.col("tokens")),
    )
    return parsed.withColumn("reason", invalid_reason())


def delivered_line() -> Column:
    """The line as delivered: ``text`` with its trailing CR put back."""
    return F.when(F.col("crlf"), F.concat(F.col("text"), F.lit("\r"))).otherwise(F.col("text"))


def fail_on_invalid(parsed: DataFrame) -> DataFrame:
    """Keep data lines; raise on the first invalid line met."""
    message = F.concat(
        F.lit("invalid export line: file "),
        F.col("file_id").cast("string"),
        F.lit(" line "),
        F.col("line_no").cast("string"),
        F.lit(": "),
        F.col("reason"),
    )
    return parsed.where(
        F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(F.col("kind") == "data")
    )
