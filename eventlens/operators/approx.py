"""Approximate reports with bounded memory: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use
Spark's mergeable quantile summaries (``percentile_approx``); both aggregate
map-side, so a hot key never gathers its rows in one task.

Heavy hitters use Misra-Gries summaries. Each partition folds its values, one
Arrow batch at a time, into at most ``k`` counters; the partition summaries are
then added up per value and reduced once more by the (k+1)-th largest counter.
Every estimate is at most the true count and at least the true count minus
n/(k+1), so with k = 1000 the error stays under 0.1% of all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.keys import url_host, window_start_day, window_start_ms
from eventlens.operators.actors import clean_actor_rows
from eventlens.operators.profile import KEY
from eventlens.workdir import ensure_checkpoint_dir

# Relative standard deviation for HyperLogLog++: well inside a 5% error budget.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def tone_quantiles_approx(events: DataFrame) -> DataFrame:
    """Approximate quartiles of tone per country, religion prefix and role."""
    rows = clean_actor_rows(events).where(~F.isnan("avgTone"))
    q = F.percentile_approx("avgTone", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    agg = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("actorRows"), q.alias("q"))
    return agg.select(*KEY, "actorRows", *[F.col("q")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))])


def distinct_actors_approx(events: DataFrame, window_days: int = 10) -> DataFrame:
    """Per actor geo country and window: appearances and approximate distinct actor codes."""
    structs = [
        F.struct(
            F.col(f"actor{r}Geo_countryCode").alias("country"),
            F.col(f"actor{r}Code_code").alias("code"),
        )
        for r in (1, 2)
    ]
    rows = events.where(F.col("dateAdded").isNotNull()).select(
        F.inline(F.array(*structs)), window_start_day(F.unix_date("dateAdded"), window_days).alias("windowDay")
    ).where(F.col("country").isNotNull() & F.col("code").isNotNull())
    return rows.groupBy("country", "windowDay").agg(
        F.count(F.lit(1)).alias("appearances"), F.approx_count_distinct("code", DISTINCT_RSD).alias("actors")
    ).select("country", window_start_ms(F.col("windowDay")).alias("windowStart"), "appearances", "actors")


def source_diversity_approx(events: DataFrame, window_days: int = 200) -> DataFrame:
    """Per actor key and window: actor rows and approximate distinct source hosts."""
    rows = clean_actor_rows(events, require_date=True, extra=("sourceUrl",)).where(F.col("sourceUrl").isNotNull())
    rows = rows.withColumn("windowDay", window_start_day(F.col("day"), window_days))
    return rows.groupBy(*KEY, "windowDay").agg(
        F.count(F.lit(1)).alias("actorRows"),
        F.greatest(F.approx_count_distinct(url_host(F.col("sourceUrl")), DISTINCT_RSD), F.lit(1)).alias("hosts"),
    ).select(*KEY, window_start_ms(F.col("windowDay")).alias("windowStart"), "actorRows", "hosts")


def _reduce_counters(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest and drop what is not positive."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def misra_gries_partitions(values: DataFrame, column: str, k: int) -> DataFrame:
    """Per partition, a Misra-Gries summary of ``column``: (value, counter) rows plus the row total.

    The total travels as a row with a null value, so the whole sketch is one pass.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            col = batch[column]
            total += len(col)
            counters = counters.add(col.value_counts(), fill_value=0).astype("int64")
            counters = _reduce_counters(counters, k)
        out = pd.DataFrame({"value": counters.index.astype(object), "counter": counters.to_numpy(dtype="int64")})
        yield pd.concat([out, pd.DataFrame({"value": [None], "counter": [total]})], ignore_index=True)

    return values.select(column).mapInPandas(summarise, "value string, counter bigint")


def heavy_hitters(values: DataFrame, column: str, share: float, k: int = 1000) -> DataFrame:
    """Values of ``column`` estimated to occur in more than ``share`` of the rows, with estimates.

    A value above ``share + 1/(k+1)`` is always reported; none at or below
    ``share`` is. Estimates never exceed the true count.
    """
    ensure_checkpoint_dir(values.sparkSession)
    partials = misra_gries_partitions(values, column, k)
    summed = partials.groupBy("value").agg(F.sum("counter").alias("counter")).checkpoint()
    total = summed.where(F.col("value").isNull()).agg(F.sum("counter")).first()[0] or 0
    counters = summed.where(F.col("value").isNotNull())
    ranked = counters.orderBy(F.col("counter").desc()).limit(k + 1).collect()
    cut = ranked[k].counter if len(ranked) > k else 0
    estimates = counters.select(F.col("value"), (F.col("counter") - F.lit(cut)).alias("estimate"))
    return estimates.where(F.col("estimate") > F.lit(share * total))


def top_sources_approx(events: DataFrame, share: float = 0.01, k: int = 1000) -> DataFrame:
    """Hosts with more than ``share`` of all rows with a source URL, found with bounded memory."""
    hosts = events.where(F.col("sourceUrl").isNotNull()).select(url_host(F.col("sourceUrl")).alias("host"))
    slack = 1.0 / (k + 1)
    found = heavy_hitters(hosts, "host", max(share - slack, 0.0), k)
    return found.select(F.col("value").alias("host"), F.col("estimate").cast("bigint").alias("events"))
