"""Who acts on whom: reports over both actors of an event at once.

These look at an event as a directed pair (actor 1 acts on actor 2) instead of
as two separate actor rows. All of them are single hash aggregates with a
map-side partial stage, so skewed pairs are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.keys import MS_PER_DAY, epoch_day, religion_prefix, window_start_day, window_start_ms
from eventlens.operators.actors import measures_complete
from eventlens.operators.coverage import finite

CONFLICT_CLASSES = (3, 4)


def _valid_class() -> Column:
    return F.col("quadClass").between(1, 4)


def _long_code(col: str) -> Column:
    return F.length(F.col(col)) >= 3


def interaction_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("events"),
        F.avg("goldstein").alias("avgGoldstein"),
        F.avg("avgTone").alias("avgAvgTone"),
        (F.count_if(F.col("quadClass").isin(*CONFLICT_CLASSES)) / F.count(F.lit(1))).alias("conflictShare"),
    ]


def religion_pair_events(events: DataFrame) -> DataFrame:
    """Events whose two actors both carry a religion code, with both prefixes."""
    return events.where(
        measures_complete()
        & _valid_class()
        & F.col("dateAdded").isNotNull()
        & _long_code("actor1Code_religion1Code")
        & _long_code("actor2Code_religion1Code")
    ).select(
        religion_prefix(F.col("actor1Code_religion1Code")).alias("prefix1"),
        religion_prefix(F.col("actor2Code_religion1Code")).alias("prefix2"),
        epoch_day(F.col("dateAdded")).alias("day"),
        "quadClass",
        "goldstein",
        "avgTone",
    )


def religion_pair_matrix(events: DataFrame, window_days: int = 10) -> DataFrame:
    """Per ordered pair of religion prefixes and tumbling window: count, means, conflict share."""
    pairs = religion_pair_events(events).withColumn("windowDay", window_start_day(F.col("day"), window_days))
    return (
        pairs.groupBy("prefix1", "prefix2", "windowDay")
        .agg(*interaction_aggs())
        .select("prefix1", "prefix2", window_start_ms(F.col("windowDay")).alias("windowStart"),
                "events", "avgGoldstein", "avgAvgTone", "conflictShare")
    )


def most_hostile_religion_pairs(events: DataFrame, min_events: int = 30, top: int = 20) -> DataFrame:
    """The ``top`` religion-prefix pairs with the lowest mean impact among pairs with enough events."""
    pairs = religion_pair_events(events).where(~F.isnan("goldstein"))
    ranked = (
        pairs.groupBy("prefix1", "prefix2")
        .agg(F.count(F.lit(1)).alias("events"), F.avg("goldstein").alias("avgGoldstein"))
        .where(F.col("events") >= min_events)
        .orderBy("avgGoldstein", "prefix1", "prefix2")
        .limit(top)
    )
    order = Window.orderBy("avgGoldstein", "prefix1", "prefix2")
    return ranked.select(F.row_number().over(order).alias("rank"), "prefix1", "prefix2", "events", "avgGoldstein")


def country_pair_flows(events: DataFrame) -> DataFrame:
    """Per ordered pair of actor geo countries over the archive: count, means, conflict share."""
    flows = events.where(
        measures_complete()
        & _valid_class()
        & F.col("actor1Geo_countryCode").isNotNull()
        & F.col("actor2Geo_countryCode").isNotNull()
    )
    return flows.groupBy(
        F.col("actor1Geo_countryCode").alias("country1"), F.col("actor2Geo_countryCode").alias("country2")
    ).agg(*interaction_aggs())


def religion_country_interactions(events: DataFrame) -> DataFrame:
    """Per (country, prefix) of actor 1 and of actor 2: event count and mean impact and tone."""
    both = events.where(
        measures_complete()
        & _valid_class()
        & F.col("actor1Geo_countryCode").isNotNull()
        & F.col("actor2Geo_countryCode").isNotNull()
        & _long_code("actor1Code_religion1Code")
        & _long_code("actor2Code_religion1Code")
    )
    return both.groupBy(
        F.col("actor1Geo_countryCode").alias("country1"),
        religion_prefix(F.col("actor1Code_religion1Code")).alias("prefix1"),
        F.col("actor2Geo_countryCode").alias("country2"),
        religion_prefix(F.col("actor2Code_religion1Code")).alias("prefix2"),
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("goldstein").alias("avgGoldstein"),
        F.avg("avgTone").alias("avgAvgTone"),
    )


def pair_trend(matrix: DataFrame, window_days: int = 10) -> DataFrame:
    """Rows of :func:`religion_pair_matrix` with the same pair's previous window and the change since; null without one."""
    measures = ("avgGoldstein", "conflictShare")
    earlier = matrix.select(
        "prefix1", "prefix2", (F.col("windowStart") + window_days * MS_PER_DAY).alias("windowStart"),
        *[F.col(m).alias(f"prev{m[0].upper()}{m[1:]}") for m in measures],
    )
    return matrix.join(earlier, ["prefix1", "prefix2", "windowStart"], "left").select(
        "prefix1", "prefix2", "windowStart", "events", *measures, "prevAvgGoldstein", "prevConflictShare",
        (F.col("avgGoldstein") - F.col("prevAvgGoldstein")).alias("deltaGoldstein"),
        (F.col("conflictShare") - F.col("prevConflictShare")).alias("deltaConflictShare"),
    )


def reciprocity(matrix: DataFrame, window_days: int = 10) -> DataFrame:
    """Per ordered pair of different prefixes, how one side's conduct goes with the other's in the next window.

    ``correlation`` is null for fewer than three steps, or where one side's conduct does not vary.
    """
    usable = matrix.where(finite(F.col("avgGoldstein")))
    answers = usable.select(
        F.col("prefix2").alias("prefix1"), F.col("prefix1").alias("prefix2"),
        (F.col("windowStart") - window_days * MS_PER_DAY).alias("windowStart"), F.col("avgGoldstein").alias("response"),
    )
    steps = usable.where("prefix1 != prefix2").withColumnRenamed("avgGoldstein", "action").join(answers, ["prefix1", "prefix2", "windowStart"])
    varies = [F.max(c) - F.min(c) > 1e-9 for c in ("action", "response")]
    # Unlike F.corr, this divides only where both sides vary, so that an even conduct gives null and not an error.
    pearson = F.covar_pop("action", "response") / (F.stddev_pop("action") * F.stddev_pop("response"))
    correlation = F.least(F.greatest(pearson, F.lit(-1.0)), F.lit(1.0))
    return steps.groupBy("prefix1", "prefix2").agg(
        F.count("*").alias("windowPairs"), F.avg("action").alias("avgAction"), F.avg("response").alias("avgResponse"),
        F.when((F.count("*") >= 3) & varies[0] & varies[1], correlation).alias("correlation"),
    )
