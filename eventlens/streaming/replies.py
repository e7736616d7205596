"""Events between two groups, paired on the feed with those by which the other side answers.

A reply has both sides swapped and comes 1 to 10 days later. The stream holds
every event that may still get or be one: an event is late, and dropped, once
its date is more than 10 days before the watermark, so nothing that is 20 days
behind it can be answered any more. Events leave the state then, and those
without a reply are given out alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.keys import religion_prefix
from eventlens.schema import row_schema
from eventlens.streaming.batch_tables import BatchTables
from eventlens.streaming.feed import complete
from eventlens.streaming.monitors import first_lines
from eventlens.streaming.windowed import advance_watermark, parse_batch, release_batch

REPLY_DAYS = 10

_EVENT = "globalEventID long, country1 string, prefix1 string, country2 string, prefix2 string, dateAdded date, quadClass int, goldstein double"
_REPLY = "replyID long, replyDate date, replyQuadClass int, replyGoldstein double"
EVENTS = row_schema(f"{_EVENT}, answered boolean")
PAIRS = row_schema(f"{_EVENT}, {_REPLY}")


def events_between(lines: DataFrame) -> DataFrame:
    """Measure-complete events of parsed lines whose actors are both known, and of different groups."""
    sides = [
        [F.col(f"actor{r}Geo_countryCode").alias(f"country{r}"), religion_prefix(F.col(f"actor{r}Code_religion1Code")).alias(f"prefix{r}")]
        for r in (1, 2)
    ]
    found = lines.where(complete()).select("globalEventID", *sides[0], *sides[1], "dateAdded", "quadClass", "goldstein", "file_id")
    known = found.dropna(subset=["country1", "prefix1", "country2", "prefix2"])
    return known.where("country1 != country2 OR prefix1 != prefix2")


def _span(date: Column) -> Column:
    return F.floor(F.unix_date(date) / REPLY_DAYS)


def pair_replies(events: DataFrame, replies: DataFrame) -> DataFrame:
    """Each of ``events`` with each of its ``replies``.

    Both sides are joined by spans of 10 days as well, so that a pair of groups with very many events is split by time.
    """
    asked = events.select("*", F.explode(F.array(_span("dateAdded"), _span("dateAdded") + 1)).alias("span"))
    given = replies.select(
        F.col("country2").alias("country1"), F.col("prefix2").alias("prefix1"), F.col("country1").alias("country2"), F.col("prefix1").alias("prefix2"),
        _span("dateAdded").alias("span"), F.col("globalEventID").alias("replyID"), F.col("dateAdded").alias("replyDate"),
        F.col("quadClass").alias("replyQuadClass"), F.col("goldstein").alias("replyGoldstein"),
    )
    both = asked.join(given, ["country1", "prefix1", "country2", "prefix2", "span"])
    return both.where(F.datediff("replyDate", "dateAdded").between(1, REPLY_DAYS)).select(PAIRS.names)


class ReplyFeed:
    """``foreachBatch`` handler that pairs events with their replies.

    Each event id counts once, by its first valid line. The tables ``pairs``,
    ``alone`` (events that can get no reply any more) and ``open`` (the state)
    have a part for each batch.
    """

    def __init__(self, state_root: str):
        self.tables = BatchTables(state_root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        t, spark, parsed = self.tables, batch.sparkSession, parse_batch(batch)
        files, w_after = advance_watermark(t, parsed, batch_id)
        sides = [f"actor{r}{field}" for r in (1, 2) for field in ("Geo_countryCode", "Code_religion1Code")]
        lines = first_lines(t, parsed, batch_id, ("quadClass", "goldstein", "avgTone", *sides))
        events = events_between(lines).join(F.broadcast(files.select("file_id", "watermark")), "file_id")
        on_time = F.col("watermark").isNull() | (F.unix_date("dateAdded") >= F.col("watermark") - REPLY_DAYS)
        new = events.where(on_time).select(EVENTS.names[:-1]).cache()
        earlier = t.read_at(spark, "open", EVENTS, batch_id - 1)
        held = earlier.drop("answered")
        t.write(pair_replies(held.unionByName(new), new).unionByName(pair_replies(new, held)), "pairs", batch_id)

        answered = t.read_at(spark, "pairs", PAIRS, batch_id).select("globalEventID").distinct().withColumn("now", F.lit(True))
        state = earlier.unionByName(new.withColumn("answered", F.lit(False))).join(answered, "globalEventID", "left")
        state = state.withColumn("answered", F.col("answered") | F.col("now").isNotNull()).drop("now")
        over = F.lit(False) if w_after is None else F.unix_date("dateAdded") < w_after - 2 * REPLY_DAYS
        t.write(state.where(over & ~F.col("answered")), "alone", batch_id)
        t.write(state.where(~over), "open", batch_id)
        for rows in (new, lines):
            rows.unpersist()
        release_batch(batch)

    def result(self, spark: SparkSession) -> DataFrame:
        """All pairs, and the events without a reply, those still open included."""
        last = self.tables.last_batch(spark, "open", EVENTS)
        waiting = self.tables.read_at(spark, "open", EVENTS, -1 if last is None else last).where("NOT answered")
        alone = self.tables.read(spark, "alone", EVENTS).drop("batch").unionByName(waiting).drop("answered")
        pairs = self.tables.read(spark, "pairs", PAIRS).drop("batch")
        return pairs.unionByName(alone, allowMissingColumns=True)
