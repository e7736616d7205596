"""Data-quality reports over the archive: duplicates, deduplication, sources and code checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.keys import url_host
from eventlens.schema import EVENT_COLUMNS


def duplicate_events(events: DataFrame) -> DataFrame:
    """Event ids stored in two or more rows, with the number of copies and whether all agree.

    Two aggregations: distinct full rows with their counts, then per id the
    number of rows and of distinct variants. Both combine map-side, so an id
    repeated in a large share of the table never gathers its copies in one
    task. Grouping treats nulls as equal and NaN as equal to NaN.
    """
    variants = events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = variants.groupBy("globalEventID").agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
    return per_id.where(F.col("copies") >= 2).select(
        "globalEventID", F.col("copies").cast("bigint"), (F.col("variants") == 1).alias("identical")
    )


def last_copy_per_event(ordered: DataFrame) -> DataFrame:
    """One row per ``globalEventID``: the last one in table order (needs ``tableOrder``).

    An aggregate (``max_by`` over the row) rather than a window, so copies of an
    id are reduced map-side however many there are.
    """
    columns = [c for c in ordered.columns if c not in ("globalEventID", "tableOrder")]
    last = ordered.groupBy("globalEventID").agg(
        F.max_by(F.struct(*columns), F.col("tableOrder")).alias("row")
    )
    return last.select("globalEventID", *[F.col(f"row.{c}").alias(c) for c in columns]).select(*ordered.columns[:-1])


# Repeated ids are marked in so many bits, 64 to a row: the table of marks never has more than a million rows.
MARK_BITS = 1 << 26


def split_repeated(events: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``events`` whose ``globalEventID`` comes once in ``ids``, and those whose id may come again.

    Only ids are shuffled, to count them. A step that brings the rows of an id
    together can take the second part and leave the first where it is.

    Repeated ids are marked by their hash, so that the table of marks stays
    small enough to broadcast however many there are. An id that shares its
    mark with a repeated one is in the second part as well.
    """
    place = F.pmod(F.xxhash64("globalEventID"), F.lit(MARK_BITS))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(63).cast("int")
    repeated = ids.groupBy("globalEventID").count().where("count > 1")
    mark = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    marks = repeated.groupBy(word.alias("word")).agg(F.bit_or(mark).alias("marks"))
    marked = events.join(F.broadcast(marks), word == F.col("word"), "left")
    again = F.coalesce(F.getbit("marks", bit), F.lit(0)) == 1
    return marked.where(~again).select(*events.columns), marked.where(again).select(*events.columns)


def source_host_profile(distinct_events: DataFrame) -> DataFrame:
    """Per source host: events, mean tone and share of events with a religion-coded actor."""
    ev = distinct_events.where(F.col("sourceUrl").isNotNull())
    religious = F.col("actor1Code_religion1Code").isNotNull() | F.col("actor2Code_religion1Code").isNotNull()
    return ev.groupBy(url_host(F.col("sourceUrl")).alias("host")).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("avgTone").alias("avgAvgTone"),
        (F.count_if(religious) / F.count(F.lit(1))).alias("religionShare"),
    )


# Expected event class of each two-digit root code: 01-05 verbal cooperation,
# 06-08 material cooperation, 09-13 verbal conflict, 14-20 material conflict.
ROOT_CODE_CLASS_RANGES = [(1, 5, 1), (6, 8, 2), (9, 13, 3), (14, 20, 4)]


def expected_class(root_code):
    code = F.when(root_code.rlike(r"\A[0-9]{2}\z"), root_code.cast("int"))
    expected = F.lit(None).cast("int")
    for low, high, cls in reversed(ROOT_CODE_CLASS_RANGES):
        expected = F.when(code.between(low, high), F.lit(cls)).otherwise(expected)
    return expected


def quad_class_code_consistency(events: DataFrame) -> DataFrame:
    """Per root code and class: events, and whether the class matches the root code's group."""
    rows = events.where(F.col("quadClass").isNotNull())
    counts = rows.groupBy("eventRootCode", "quadClass").agg(F.count(F.lit(1)).alias("events"))
    consistent = F.coalesce(F.col("quadClass") == expected_class(F.col("eventRootCode")), F.lit(False))
    return counts.select("eventRootCode", "quadClass", "events", consistent.alias("consistent"))


def geo_code_country_mismatch(events: DataFrame, codes: DataFrame) -> DataFrame:
    """Per geo country and role: actors whose coded nationality is not the country they were in.

    ``codes`` maps FIPS geo codes to ISO alpha-3 codes (fixed size, broadcast);
    a pair the mapping does not cover counts as a mismatch.
    """
    structs = [
        F.struct(
            F.lit(r).alias("actorNumber"),
            F.col(f"actor{r}Geo_countryCode").alias("geoCountry"),
            F.col(f"actor{r}Code_countryCode").alias("codeCountry"),
        )
        for r in (1, 2)
    ]
    pairs = events.select(F.inline(F.array(*structs))).where(
        F.col("geoCountry").isNotNull() & F.col("codeCountry").isNotNull()
    )
    matched = pairs.join(F.broadcast(codes), pairs.geoCountry == codes.fips, "left")
    mismatch = ~F.coalesce(F.col("iso3") == F.col("codeCountry"), F.lit(False))
    return matched.groupBy("geoCountry", "actorNumber").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(mismatch).alias("mismatches"),
        (F.count_if(mismatch) / F.count(F.lit(1))).alias("mismatchShare"),
    )
