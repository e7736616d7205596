"""How actor rows are distributed over countries, religions, roles, bins and cells.

Most reports here aggregate clean actor rows (invalid ones left out rather than
failing the run) into a small table and then, where a share or rank is asked
for, apply a window over that small aggregate, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.keys import window_start_day, window_start_ms
from eventlens.operators.actors import clean_actor_rows, measures_complete, require_date_added
from eventlens.operators.interactions import CONFLICT_CLASSES
from eventlens.operators.profile import KEY


def _conflict_share() -> Column:
    return F.count_if(F.col("quadClass").isin(*CONFLICT_CLASSES)) / F.count(F.lit(1))


def religion_counts(events: DataFrame) -> DataFrame:
    """Actor rows per (country, religionPrefix), both roles together."""
    return clean_actor_rows(events).groupBy("country", "religionPrefix").agg(
        F.count(F.lit(1)).alias("actorRows")
    )


def religion_share_by_country(events: DataFrame) -> DataFrame:
    """Each religion prefix's share of its country's actor rows."""
    per_country = Window.partitionBy("country")
    return religion_counts(events).withColumn(
        "share", F.col("actorRows") / F.sum("actorRows").over(per_country)
    )


def top_k_within(counts: DataFrame, group: str, item: str, k: int) -> DataFrame:
    """Rank ``item`` within ``group`` by ``actorRows`` descending, ties by ``item``; keep ranks 1..k."""
    order = Window.partitionBy(group).orderBy(F.col("actorRows").desc(), F.col(item).asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(group, F.col("rank").cast("int").alias("rank"), item, "actorRows")


def top_religions_per_country(events: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` religion prefixes most often attached to actors located in each country."""
    return top_k_within(religion_counts(events), "country", "religionPrefix", k)


def top_countries_per_religion(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` countries whose located actors most often carry each religion prefix."""
    return top_k_within(religion_counts(events), "religionPrefix", "country", k)


def religion_coverage_bias(events: DataFrame) -> DataFrame:
    """Per geo country: actor appearances and how many carry any religion code."""
    appearances = events.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.col(f"actor{r}Geo_countryCode").alias("country"),
                        F.col(f"actor{r}Code_religion1Code").isNotNull().alias("religious"),
                    )
                    for r in (1, 2)
                ]
            )
        )
    ).where(F.col("country").isNotNull())
    return appearances.groupBy("country").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.count_if("religious").alias("withReligion"),
        (F.count_if("religious") / F.count(F.lit(1))).alias("religionShare"),
    )


def cross_role_balance(events: DataFrame, window_days: int = 200) -> DataFrame:
    """Per country, prefix and window: rows as actor 1, as actor 2, and the actor-1 share."""
    rows = clean_actor_rows(events, require_date=True).withColumn(
        "windowDay", window_start_day(F.col("day"), window_days)
    )
    a1 = F.count_if(F.col("actorNumber") == 1)
    a2 = F.count_if(F.col("actorNumber") == 2)
    return rows.groupBy("country", "religionPrefix", "windowDay").agg(
        a1.alias("asActor1"), a2.alias("asActor2"), (a1 / (a1 + a2)).alias("actor1Share")
    ).select(
        "country", "religionPrefix", window_start_ms(F.col("windowDay")).alias("windowStart"),
        "asActor1", "asActor2", "actor1Share",
    )


def goldstein_histogram(events: DataFrame) -> DataFrame:
    """Impact scores per actor key in unit bins from -10 to 9, with each bin's share of the key."""
    rows = clean_actor_rows(events).where(~F.isnan("goldstein"))
    binned = rows.withColumn("bin", F.least(F.greatest(F.floor("goldstein"), F.lit(-10)), F.lit(9)).cast("int"))
    counts = binned.groupBy(*KEY, "bin").agg(F.count(F.lit(1)).alias("actorRows"))
    per_key = Window.partitionBy(*KEY)
    return counts.withColumn("share", F.col("actorRows") / F.sum("actorRows").over(per_key))


def geo_grid_density(events: DataFrame) -> DataFrame:
    """Actor rows and mean tone per one-degree cell and religion prefix."""
    rows = clean_actor_rows(events, per_role=("Geo_lat", "Geo_long"))
    lat, lon = F.col("Geo_lat"), F.col("Geo_long")
    located = rows.where(
        lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
        & lat.between(-90, 90) & lon.between(-180, 180)
    )
    return located.groupBy(
        F.floor(lat).cast("int").alias("cellLat"), F.floor(lon).cast("int").alias("cellLong"), "religionPrefix"
    ).agg(F.count(F.lit(1)).alias("actorRows"), F.avg("avgTone").alias("avgAvgTone"))


def profile_cube(events: DataFrame) -> DataFrame:
    """Totals at every level of (country, religionPrefix, actorNumber), with a level code."""
    rows = clean_actor_rows(events)
    cube = rows.cube(*KEY).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("goldstein").alias("avgGoldstein"),
        F.avg("avgTone").alias("avgAvgTone"),
        _conflict_share().alias("conflictShare"),
        *[F.grouping(c).alias(f"g_{c}") for c in KEY],
    )
    level = F.concat(*[(1 - F.col(f"g_{c}")).cast("string") for c in KEY])
    return cube.select(level.alias("level"), *KEY, "count", "avgGoldstein", "avgAvgTone", "conflictShare")


def mentions_weighted_profile(events: DataFrame, window_days: int = 200) -> DataFrame:
    """Actor profile per window with each event weighted by its number of mentions."""
    rows = clean_actor_rows(events, require_date=True, extra=("numMentions",)).where(F.col("numMentions") >= 1)
    w = F.col("numMentions").cast("double")
    rows = rows.withColumn("windowDay", window_start_day(F.col("day"), window_days))
    return rows.groupBy(*KEY, "windowDay").agg(
        F.sum(F.col("numMentions").cast("bigint")).alias("mentions"),
        (F.sum(w * F.col("goldstein")) / F.sum(w)).alias("weightedGoldstein"),
        (F.sum(w * F.col("avgTone")) / F.sum(w)).alias("weightedTone"),
        (F.sum(F.when(F.col("quadClass").isin(*CONFLICT_CLASSES), w).otherwise(0.0)) / F.sum(w)).alias(
            "weightedConflictShare"
        ),
    ).select(*KEY, window_start_ms(F.col("windowDay")).alias("windowStart"), "mentions",
             "weightedGoldstein", "weightedTone", "weightedConflictShare")


def _share_columns(n: Column) -> list[Column]:
    return [(F.col(f"q{k}") / n).alias(f"quadClass{k}Percentage") for k in (1, 2, 3, 4)]


def religion_subcode_profile(events: DataFrame, window_days: int = 10) -> DataFrame:
    """Profile by full religion code instead of its prefix; short codes and bad classes left out."""
    checked = require_date_added(events.where(measures_complete()))
    rows = clean_actor_rows(checked)
    rows = rows.withColumn("windowDay", window_start_day(F.col("day"), window_days))
    agg = rows.groupBy("country", "religionCode", "actorNumber", "windowDay").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("goldstein").alias("avgGoldstein"),
        F.avg("avgTone").alias("avgAvgTone"),
        *[F.count_if(F.col("quadClass") == k).alias(f"q{k}") for k in (1, 2, 3, 4)],
    )
    n = F.col("n").cast("double")
    return agg.select(
        "country", "religionCode", "actorNumber", F.col("n").alias("count"), "avgGoldstein", "avgAvgTone",
        *_share_columns(n), window_start_ms(F.col("windowDay")).alias("windowStart"),
    )


def religion2_profile(events: DataFrame, window_days: int = 200) -> DataFrame:
    """Profile each actor under both of its religion codes (slot 1 and slot 2)."""
    base = events.where(measures_complete() & F.col("quadClass").between(1, 4) & F.col("dateAdded").isNotNull())
    structs = [
        F.struct(
            F.lit(r).alias("actorNumber"),
            F.lit(slot).alias("religionSlot"),
            F.col(f"actor{r}Geo_countryCode").alias("country"),
            F.col(f"actor{r}Code_religion{slot}Code").alias("code"),
        )
        for r in (1, 2)
        for slot in (1, 2)
    ]
    rows = base.select(F.inline(F.array(*structs)), "dateAdded", "goldstein", "avgTone").where(
        F.col("country").isNotNull() & (F.length("code") >= 3)
    )
    rows = rows.withColumn("windowDay", window_start_day(F.unix_date("dateAdded"), window_days))
    return rows.groupBy(
        "country", F.substring("code", 1, 3).alias("religionPrefix"), "actorNumber", "religionSlot", "windowDay"
    ).agg(
        F.count(F.lit(1)).alias("count"), F.avg("goldstein").alias("avgGoldstein"), F.avg("avgTone").alias("avgAvgTone")
    ).select(
        "country", "religionPrefix", "actorNumber", "religionSlot",
        window_start_ms(F.col("windowDay")).alias("windowStart"), "count", "avgGoldstein", "avgAvgTone",
    )


def event_location_profile(events: DataFrame, window_days: int = 200) -> DataFrame:
    """Profile by where the event happened and each actor's religion prefix."""
    base = events.where(
        measures_complete() & F.col("quadClass").between(1, 4) & F.col("dateAdded").isNotNull()
        & F.col("eventGeo_countryCode").isNotNull()
    )
    structs = [
        F.struct(F.lit(r).alias("actorNumber"), F.col(f"actor{r}Code_religion1Code").alias("code")) for r in (1, 2)
    ]
    rows = base.select(
        F.inline(F.array(*structs)), F.col("eventGeo_countryCode").alias("eventCountry"),
        "dateAdded", "quadClass", "goldstein", "avgTone",
    ).where(F.length("code") >= 3)
    rows = rows.withColumn("windowDay", window_start_day(F.unix_date("dateAdded"), window_days))
    agg = rows.groupBy("eventCountry", F.substring("code", 1, 3).alias("religionPrefix"), "actorNumber", "windowDay").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("goldstein").alias("avgGoldstein"),
        F.avg("avgTone").alias("avgAvgTone"),
        *[F.count_if(F.col("quadClass") == k).alias(f"q{k}") for k in (1, 2, 3, 4)],
    )
    n = F.col("n").cast("double")
    return agg.select(
        "eventCountry", "religionPrefix", "actorNumber", window_start_ms(F.col("windowDay")).alias("windowStart"),
        F.col("n").alias("count"), "avgGoldstein", "avgAvgTone", *_share_columns(n),
    )
