"""Reports along time: trends, silent periods, activity spans, outliers and forecasts.

Per-key time series come from the 10-day profile, which has one row per key and
window. Windows over a key (``lag``, mean and deviation) therefore hold at most
one row per 10 days of history, whatever the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.keys import MS_PER_DAY, ORIGIN_DATE, days_since_epoch, window_start_day, window_start_ms
from eventlens.operators.actors import clean_actor_rows, explode_roles, measures_complete
from eventlens.operators.profile import KEY

TEN_DAYS_MS = 10 * MS_PER_DAY
ORIGIN_MS = days_since_epoch(ORIGIN_DATE) * MS_PER_DAY


def profile_trend(profile10: DataFrame) -> DataFrame:
    """Each 10-day profile row with the previous window's means for the same key and the change."""
    by_key = Window.partitionBy(*KEY).orderBy("windowStart")
    prev_start = F.lag("windowStart").over(by_key)
    adjacent = prev_start == F.col("windowStart") - F.lit(TEN_DAYS_MS)
    with_prev = profile10.select(
        *KEY, "windowStart", "count", "avgGoldstein", "avgAvgTone",
        F.when(adjacent, F.lag("avgGoldstein").over(by_key)).alias("prevAvgGoldstein"),
        F.when(adjacent, F.lag("avgAvgTone").over(by_key)).alias("prevAvgAvgTone"),
    )
    return with_prev.select(
        *KEY, "windowStart", "count", "prevAvgGoldstein", "prevAvgAvgTone",
        (F.col("avgGoldstein") - F.col("prevAvgGoldstein")).alias("deltaGoldstein"),
        (F.col("avgAvgTone") - F.col("prevAvgAvgTone")).alias("deltaTone"),
    )


def window_gaps(profile10: DataFrame) -> DataFrame:
    """10-day windows strictly between a key's first and last active window that have no rows.

    Each gap lies between two consecutive active windows of the key, so it is
    generated from the row and its predecessor: one pass, no anti-join.
    """
    by_key = Window.partitionBy(*KEY).orderBy("windowStart")
    step = F.lit(TEN_DAYS_MS)
    with_prev = profile10.select(*KEY, "windowStart", F.lag("windowStart").over(by_key).alias("prev"))
    gaps = with_prev.where(F.col("windowStart") - F.col("prev") > step).select(
        *KEY, F.explode(F.sequence(F.col("prev") + step, F.col("windowStart") - step, step)).alias("windowStart")
    )
    return gaps.select(
        *KEY, "windowStart", ((F.col("windowStart") - F.lit(ORIGIN_MS)) / step).cast("bigint").alias("windowIndex")
    )


def key_activity_span(events: DataFrame, window_days: int = 10) -> DataFrame:
    """First and last ``dateAdded``, active windows and actor rows of each key."""
    rows = clean_actor_rows(events, require_date=True)
    return rows.groupBy(*KEY).agg(
        F.min("dateAdded").alias("firstDateAdded"),
        F.max("dateAdded").alias("lastDateAdded"),
        F.count_distinct(window_start_day(F.col("day"), window_days)).alias("activeWindows"),
        F.count(F.lit(1)).alias("actorRows"),
    )


def profile_outliers(profile10: DataFrame, min_windows: int = 5, threshold: float = 2.0) -> DataFrame:
    """Windows whose mean tone departs from the key's own mean by more than ``threshold`` deviations."""
    valid = profile10.where(~F.isnan("avgAvgTone"))
    by_key = Window.partitionBy(*KEY)
    stats = valid.select(
        *KEY, "windowStart", "count", "avgAvgTone",
        F.count(F.lit(1)).over(by_key).alias("windows"),
        F.avg("avgAvgTone").over(by_key).alias("mu"),
        F.stddev_pop("avgAvgTone").over(by_key).alias("sigma"),
    )
    flagged = stats.where(
        (F.col("windows") >= min_windows)
        & (F.col("sigma") > 0)
        & (F.abs(F.col("avgAvgTone") - F.col("mu")) > F.lit(threshold) * F.col("sigma"))
    )
    return flagged.select(
        *KEY, "windowStart", "count", "avgAvgTone", ((F.col("avgAvgTone") - F.col("mu")) / F.col("sigma")).alias("z")
    )


def tone_forecast(profile10: DataFrame) -> DataFrame:
    """Least-squares linear trend of each key's 10-day mean tone, projected one window ahead.

    ``x`` is the window index. Keys with one window forecast their only value.
    ``heading`` is 'more_hostile' when the forecast is below the latest window's
    tone, 'less_hostile' when above, 'steady' otherwise.
    """
    valid = profile10.where(~F.isnan("avgAvgTone"))
    x = F.col("windowIndex").cast("double")
    y = F.col("avgAvgTone")
    fit = valid.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * y).alias("sxy"),
        F.max("windowIndex").alias("lastIndex"),
        F.max_by(y, F.col("windowIndex")).alias("lastTone"),
    )
    n = F.col("windows").cast("double")
    denom = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (n * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / n
    nxt = F.col("lastIndex") + 1
    out = fit.select(
        *KEY, "windows", "lastIndex", "lastTone", slope.alias("slope"), intercept.alias("intercept"), nxt.alias("nextIndex")
    ).withColumn("forecastTone", F.col("intercept") + F.col("slope") * F.col("nextIndex").cast("double"))
    heading = (
        F.when(F.col("forecastTone") < F.col("lastTone"), F.lit("more_hostile"))
        .when(F.col("forecastTone") > F.col("lastTone"), F.lit("less_hostile"))
        .otherwise(F.lit("steady"))
    )
    return out.select(
        *KEY, "windows", "lastIndex", "lastTone", "slope", F.col("nextIndex").alias("forecastIndex"),
        (F.lit(ORIGIN_MS) + F.col("nextIndex") * F.lit(TEN_DAYS_MS)).alias("forecastWindowStart"),
        "forecastTone", heading.alias("heading"),
    )


def event_root_profile(events: DataFrame, window_days: int = 10) -> DataFrame:
    """Per event root code and window: events and mean impact and tone."""
    ev = events.where(measures_complete() & F.col("dateAdded").isNotNull())
    ev = ev.withColumn("windowDay", window_start_day(F.unix_date("dateAdded"), window_days))
    return ev.groupBy("eventRootCode", "windowDay").agg(
        F.count(F.lit(1)).alias("events"), F.avg("goldstein").alias("avgGoldstein"), F.avg("avgTone").alias("avgAvgTone")
    ).select("eventRootCode", window_start_ms(F.col("windowDay")).alias("windowStart"), "events",
             "avgGoldstein", "avgAvgTone")


def unknown_actor_share(events: DataFrame) -> DataFrame:
    """Per day and role: measure-complete events and how many lack the actor's country or religion."""
    ev = events.where(measures_complete() & F.col("dateAdded").isNotNull())
    rows = explode_roles(ev)
    no_country = F.col("country").isNull()
    no_religion = F.col("religionCode").isNull()
    known = ~no_country & ~no_religion
    return rows.groupBy("dateAdded", "actorNumber").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(no_country).alias("noCountry"),
        F.count_if(no_religion).alias("noReligion"),
        F.count_if(known).alias("known"),
        (F.count_if(known) / F.count(F.lit(1))).alias("knownShare"),
    )


def daily_event_volume(events: DataFrame) -> DataFrame:
    """Per ``dateAdded`` (null included): rows, measure-complete rows, rows with a known actor, distinct ids."""
    complete = measures_complete()
    known = F.lit(False)
    for r in (1, 2):
        known = known | (F.col(f"actor{r}Geo_countryCode").isNotNull() & F.col(f"actor{r}Code_religion1Code").isNotNull())
    return events.groupBy("dateAdded").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(complete).alias("complete"),
        F.count_if(complete & known).alias("withKnownActor"),
        F.count_distinct("globalEventID").alias("distinctEvents"),
    )


# Lag buckets in days between an event and its entry into the feed, in report order.
LAG_BUCKETS = ["0", "1", "2-7", "8-30", "31-365", ">365", "negative"]


def reporting_lag_distribution(distinct_events: DataFrame) -> DataFrame:
    """Per actor-1 country, the share of events in each reporting-lag bucket."""
    ev = distinct_events.where(F.col("dateAdded").isNotNull() & F.col("actor1Geo_countryCode").isNotNull())
    lag = F.datediff("dateAdded", "day")
    bucket = (
        F.when(lag < 0, "negative").when(lag == 0, "0").when(lag == 1, "1").when(lag <= 7, "2-7")
        .when(lag <= 30, "8-30").when(lag <= 365, "31-365").otherwise(">365")
    )
    counts = ev.groupBy(F.col("actor1Geo_countryCode").alias("country"), bucket.alias("lagBucket")).agg(
        F.count(F.lit(1)).alias("events")
    )
    return counts.withColumn("share", F.col("events") / F.sum("events").over(Window.partitionBy("country")))
