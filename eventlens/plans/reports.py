"""Archive reports: interactions, distributions, time series, quality and graphs.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame over the whole ``news_events`` archive. ``*_SQL``
constants state exact results in portable SQL over tables registered under
their own names; the test suite runs them on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.country_codes import code_pairs, country_code_table
from eventlens.operators import approx, clusters, coverage, distributions, graph, interactions, profile, quality, similarity, timeline
from eventlens.plans.profiles import ACTOR_ROWS_CTE, WINDOW_PROFILE_SQL
from eventlens.sources.tables import read_news_events, with_table_order
from eventlens.workdir import new_run_dir


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_news_events(spark, data_dir)


def _distinct_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One row per event id: the last copy in table order, with ``columns`` only if any are given."""
    ordered = with_table_order(_events(spark, data_dir))
    if columns:
        return quality.last_copy_per_event(ordered.select("globalEventID", *columns, "tableOrder"))
    # Whole rows are wide, and most have no copies to be compared with.
    alone, others = quality.split_repeated(ordered, ordered.select("globalEventID"))
    return alone.drop("tableOrder").unionByName(quality.last_copy_per_event(others))


def _profile10(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.window_profile(_events(spark, data_dir), 10)


# --- interactions -----------------------------------------------------------


def religion_pair_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordered pair of religion prefixes and 10-day window: events, means, conflict share."""
    return interactions.religion_pair_matrix(_events(spark, data_dir))


def country_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordered pair of actor geo countries: events, means, conflict share."""
    return interactions.country_pair_flows(_events(spark, data_dir))


def religion_country_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (country, prefix) of actor 1 and of actor 2: events and means."""
    return interactions.religion_country_interactions(_events(spark, data_dir))


def most_hostile_religion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty religion-prefix pairs with the lowest mean impact, among pairs with 30+ events."""
    return interactions.most_hostile_religion_pairs(_events(spark, data_dir))


def religion_pair_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each religion pair's impact and conflict share change from one 10-day window to the next."""
    return interactions.pair_trend(religion_pair_matrix(spark, data_dir))


def religion_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one religion's conduct toward another returns from the other side in the next 10 days."""
    return interactions.reciprocity(religion_pair_matrix(spark, data_dir))


# --- coverage ---------------------------------------------------------------


def religion_tone_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether coverage of a country's religious actors is harsher than that of the same kinds of events."""
    return coverage.tone_bias(_events(spark, data_dir))


def tone_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the tone of coverage changed lastingly for each country, religion prefix and role."""
    return coverage.tone_change_points(_events(spark, data_dir))


# --- distributions ----------------------------------------------------------


def religion_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each religion prefix's share of its country's actor rows."""
    return distributions.religion_share_by_country(_events(spark, data_dir))


def religion_coverage_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per geo country, how often a located actor carries a religion code."""
    return distributions.religion_coverage_bias(_events(spark, data_dir))


def top_religions_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent religion prefixes of each country's actors."""
    return distributions.top_religions_per_country(_events(spark, data_dir))


def top_countries_per_religion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five countries whose actors most often carry each religion prefix."""
    return distributions.top_countries_per_religion(_events(spark, data_dir))


def cross_role_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, prefix and 200-day window: acting versus acted upon."""
    return distributions.cross_role_balance(_events(spark, data_dir))


def goldstein_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-bin distribution of impact scores per actor key."""
    return distributions.goldstein_histogram(_events(spark, data_dir))


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actor rows and mean tone per one-degree cell and religion prefix."""
    return distributions.geo_grid_density(_events(spark, data_dir))


def profile_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile totals at every level of (country, prefix, role)."""
    return distributions.profile_cube(_events(spark, data_dir))


def mentions_weighted_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """200-day actor profile weighted by each event's number of mentions."""
    return distributions.mentions_weighted_profile(_events(spark, data_dir))


def religion_subcode_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-day profile by full religion code instead of its prefix."""
    return distributions.religion_subcode_profile(_events(spark, data_dir))


def religion2_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """200-day profile under both religion codes of each actor."""
    return distributions.religion2_profile(_events(spark, data_dir))


def event_location_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """200-day profile by event country and actor religion prefix."""
    return distributions.event_location_profile(_events(spark, data_dir))


# --- time -------------------------------------------------------------------


def profile_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 10-day profile row with the previous window's means and the change."""
    return timeline.profile_trend(_profile10(spark, data_dir))


def window_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silent 10-day windows between each key's first and last active window."""
    return timeline.window_gaps(_profile10(spark, data_dir))


def profile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-day windows whose mean tone is more than two deviations from the key's own mean."""
    return timeline.profile_outliers(_profile10(spark, data_dir))


def tone_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear-trend forecast of each key's mean tone for its next 10-day window."""
    return timeline.tone_forecast(_profile10(spark, data_dir))


def key_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last appearance and active windows of each actor key."""
    return timeline.key_activity_span(_events(spark, data_dir))


def event_root_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event root code and 10-day window: events and means."""
    return timeline.event_root_profile(_events(spark, data_dir))


def unknown_actor_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and role, measure-complete events lost to an unknown country or religion."""
    return timeline.unknown_actor_share(_events(spark, data_dir))


def daily_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day the feed added events: rows, complete rows, rows with a known actor, distinct ids."""
    return timeline.daily_event_volume(_events(spark, data_dir))


def reporting_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor-1 country, the distribution of days between an event and its report."""
    return timeline.reporting_lag_distribution(_distinct_events(spark, data_dir, "day", "dateAdded", "actor1Geo_countryCode"))


# --- quality and sources ----------------------------------------------------


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids stored more than once, with copies and whether they agree."""
    return quality.duplicate_events(_events(spark, data_dir))


def dedup_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a deduplicated archive (last copy of each id) and profile it in 10-day windows."""
    path = out_dir or new_run_dir(spark, "dedup_events")
    _distinct_events(spark, data_dir).write.parquet(path)
    return profile.window_profile(spark.read.parquet(path), 10)


def quad_class_code_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per root code and class: events and whether the class fits the code."""
    return quality.quad_class_code_consistency(_events(spark, data_dir))


def source_host_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source host: events, mean tone and share with a religion-coded actor."""
    return quality.source_host_profile(
        _distinct_events(spark, data_dir, "sourceUrl", "avgTone", "actor1Code_religion1Code", "actor2Code_religion1Code")
    )


def geo_code_country_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per geo country and role: how often an actor's coded nationality differs from where it was."""
    return quality.geo_code_country_mismatch(_events(spark, data_dir), country_code_table(spark))


def key_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar (country, prefix) keys of each key by class-share and tone profile."""
    return similarity.key_similarity(_events(spark, data_dir))


def profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means clusters of (country, prefix) keys by the shape of their 10-day profiles."""
    return clusters.profile_clusters(_events(spark, data_dir))


# --- approximate ------------------------------------------------------------


def tone_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate tone quartiles per actor key."""
    return approx.tone_quantiles_approx(_events(spark, data_dir))


def distinct_actors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct actor codes per country and 10-day window."""
    return approx.distinct_actors_approx(_events(spark, data_dir))


def source_diversity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct source hosts per actor key and 200-day window."""
    return approx.source_diversity_approx(_events(spark, data_dir))


def top_sources_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts with more than 1% of all rows, found in one pass with bounded memory."""
    return approx.top_sources_approx(_events(spark, data_dir))


# --- graphs -----------------------------------------------------------------


def country_interaction_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of countries in the graph of who acts on whom, weighted by event count."""
    flows = interactions.country_pair_flows(_events(spark, data_dir))
    edges = flows.where(F.col("country1") != F.col("country2")).select(
        F.col("country1").alias("src"), F.col("country2").alias("dst"), F.col("events").cast("double").alias("weight")
    )
    return graph.pagerank(edges).select(F.col("node").alias("country"), "rank")


def key_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of (country, religion prefix) keys in the graph of who acts on whom, weighted by event count."""
    pairs = interactions.religion_country_interactions(_events(spark, data_dir))
    edges = pairs.select(
        F.struct(F.col("country1").alias("country"), F.col("prefix1").alias("religionPrefix")).alias("src"),
        F.struct(F.col("country2").alias("country"), F.col("prefix2").alias("religionPrefix")).alias("dst"),
        F.col("events").cast("double").alias("weight"),
    )
    return graph.pagerank(edges.where("src != dst")).select("node.country", "node.religionPrefix", "rank")


def religion_graph_components(spark: SparkSession, data_dir: str, min_events: int = 3) -> DataFrame:
    """Connected communities of (country, prefix) keys linked by events between them."""
    pairs = interactions.religion_country_interactions(_events(spark, data_dir))
    name1 = F.concat_ws("|", "country1", "prefix1")
    name2 = F.concat_ws("|", "country2", "prefix2")
    keyed = pairs.select(
        name1.alias("a"), name2.alias("b"), "events", "country1", "prefix1", "country2", "prefix2"
    ).cache()
    nodes = keyed.select(
        F.col("a").alias("node"), F.col("country1").alias("country"), F.col("prefix1").alias("religionPrefix")
    ).union(
        keyed.select(F.col("b").alias("node"), F.col("country2").alias("country"), F.col("prefix2").alias("religionPrefix"))
    ).distinct()
    edges = keyed.where(F.col("events") >= min_events).select("a", "b")
    labels = graph.connected_components(nodes.select("node"), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("componentSize"))
    return (
        nodes.join(labels, "node")
        .join(sizes, "label")
        .select("country", "religionPrefix", F.col("label").alias("component"), "componentSize")
    )


# --- portable SQL ------------------------------------------------------------

# DuckDB can skip NaN rows through Parquet statistics when testing isnan() on
# a scanned column, so the SQL below tests NaN through the value's text.
_CLEAN_ROWS = f"""
WITH {ACTOR_ROWS_CTE},
clean AS (
  SELECT * FROM actor_rows WHERE length(religionCode) >= 3 AND quadClass BETWEEN 1 AND 4
)"""

_PAIR_EVENTS = """
WITH pairs AS (
  SELECT substr(actor1Code_religion1Code, 1, 3) AS prefix1, substr(actor2Code_religion1Code, 1, 3) AS prefix2,
         CAST(date_diff('day', DATE '1970-01-01', dateAdded) AS BIGINT) AS day, quadClass, goldstein, avgTone
  FROM news_events
  WHERE goldstein IS NOT NULL AND avgTone IS NOT NULL AND quadClass BETWEEN 1 AND 4 AND dateAdded IS NOT NULL
    AND length(actor1Code_religion1Code) >= 3 AND length(actor2Code_religion1Code) >= 3
)"""

# Per ordered pair of religion prefixes and 10-day window.
RELIGION_PAIR_MATRIX_SQL = f"""{_PAIR_EVENTS}
SELECT prefix1, prefix2, CAST((day - ((day % 10) + 10) % 10) * 86400000 AS BIGINT) AS windowStart,
       CAST(count(*) AS BIGINT) AS events, avg(goldstein) AS avgGoldstein, avg(avgTone) AS avgAvgTone,
       CAST(count(*) FILTER (WHERE quadClass IN (3, 4)) AS DOUBLE) / count(*) AS conflictShare
FROM pairs GROUP BY 1, 2, 3
"""

# Each row of the matrix beside the same pair's row ten days earlier.
RELIGION_PAIR_TREND_SQL = f"""
WITH m AS ({RELIGION_PAIR_MATRIX_SQL})
SELECT a.prefix1, a.prefix2, a.windowStart, a.events, a.avgGoldstein, a.conflictShare,
       b.avgGoldstein AS prevAvgGoldstein, b.conflictShare AS prevConflictShare,
       a.avgGoldstein - b.avgGoldstein AS deltaGoldstein, a.conflictShare - b.conflictShare AS deltaConflictShare
FROM m a LEFT JOIN m b ON b.prefix1 = a.prefix1 AND b.prefix2 = a.prefix2 AND b.windowStart = a.windowStart - 864000000
"""

# Conduct of one prefix toward another, and the answer ten days later.
RELIGION_RECIPROCITY_SQL = f"""
WITH m AS (SELECT * FROM ({RELIGION_PAIR_MATRIX_SQL}) WHERE CAST(avgGoldstein AS VARCHAR) NOT IN ('nan', 'inf', '-inf')),
steps AS (
  SELECT a.prefix1, a.prefix2, a.avgGoldstein AS x, b.avgGoldstein AS y
  FROM m a JOIN m b ON b.prefix1 = a.prefix2 AND b.prefix2 = a.prefix1 AND b.windowStart = a.windowStart + 864000000
  WHERE a.prefix1 <> a.prefix2
)
SELECT prefix1, prefix2, CAST(count(*) AS BIGINT) AS windowPairs, avg(x) AS avgAction, avg(y) AS avgResponse,
       CASE WHEN count(*) >= 3 AND max(x) - min(x) > 1e-9 AND max(y) - min(y) > 1e-9 THEN corr(x, y) END AS correlation
FROM steps GROUP BY 1, 2
"""

# Mean tone per country and prefix, against the mean tone of each event's code.
RELIGION_TONE_BIAS_SQL = """
WITH usable AS (
  SELECT * FROM news_events WHERE goldstein IS NOT NULL AND quadClass IS NOT NULL
    AND coalesce(CAST(avgTone AS VARCHAR), 'nan') NOT IN ('nan', 'inf', '-inf')
),
priced AS (SELECT *, avg(avgTone) OVER (PARTITION BY eventCode) AS expected FROM usable),
r AS (
  SELECT actor1Geo_countryCode AS country, actor1Code_religion1Code AS code, avgTone, expected FROM priced
  UNION ALL SELECT actor2Geo_countryCode, actor2Code_religion1Code, avgTone, expected FROM priced
)
SELECT country, substr(code, 1, 3) AS religionPrefix, CAST(count(*) AS BIGINT) AS actorRows, avg(avgTone) AS avgAvgTone,
       avg(expected) AS expectedTone, avg(avgTone) - avg(expected) AS toneBias
FROM r WHERE country IS NOT NULL AND length(code) >= 3 GROUP BY 1, 2
"""

# Twenty most hostile religion-prefix pairs with at least 30 events.
MOST_HOSTILE_RELIGION_PAIRS_SQL = f"""{_PAIR_EVENTS},
agg AS (
  SELECT prefix1, prefix2, CAST(count(*) AS BIGINT) AS events, avg(goldstein) AS avgGoldstein
  FROM pairs WHERE NOT (lower(CAST(goldstein AS VARCHAR)) = 'nan') GROUP BY 1, 2 HAVING count(*) >= 30
)
SELECT CAST(row_number() OVER (ORDER BY avgGoldstein, prefix1, prefix2) AS INTEGER) AS rank,
       prefix1, prefix2, events, avgGoldstein
FROM agg QUALIFY rank <= 20
"""

# Per ordered pair of actor geo countries.
COUNTRY_PAIR_FLOWS_SQL = """
SELECT actor1Geo_countryCode AS country1, actor2Geo_countryCode AS country2,
       CAST(count(*) AS BIGINT) AS events, avg(goldstein) AS avgGoldstein, avg(avgTone) AS avgAvgTone,
       CAST(count(*) FILTER (WHERE quadClass IN (3, 4)) AS DOUBLE) / count(*) AS conflictShare
FROM news_events
WHERE goldstein IS NOT NULL AND avgTone IS NOT NULL AND quadClass BETWEEN 1 AND 4
  AND actor1Geo_countryCode IS NOT NULL AND actor2Geo_countryCode IS NOT NULL
GROUP BY 1, 2
"""

# Per (country, prefix) of actor 1 and of actor 2.
RELIGION_COUNTRY_INTERACTIONS_SQL = """
SELECT actor1Geo_countryCode AS country1, substr(actor1Code_religion1Code, 1, 3) AS prefix1,
       actor2Geo_countryCode AS country2, substr(actor2Code_religion1Code, 1, 3) AS prefix2,
       CAST(count(*) AS BIGINT) AS events, avg(goldstein) AS avgGoldstein, avg(avgTone) AS avgAvgTone
FROM news_events
WHERE goldstein IS NOT NULL AND avgTone IS NOT NULL AND quadClass BETWEEN 1 AND 4
  AND actor1Geo_countryCode IS NOT NULL AND actor2Geo_countryCode IS NOT NULL
  AND length(actor1Code_religion1Code) >= 3 AND length(actor2Code_religion1Code) >= 3
GROUP BY 1, 2, 3, 4
"""

# Each religion prefix's share of its country's actor rows.
RELIGION_SHARE_BY_COUNTRY_SQL = f"""{_CLEAN_ROWS},
c AS (SELECT country, religionPrefix, CAST(count(*) AS BIGINT) AS actorRows FROM clean GROUP BY 1, 2)
SELECT country, religionPrefix, actorRows, actorRows / sum(actorRows) OVER (PARTITION BY country) AS share FROM c
"""

# Top three prefixes per country.
TOP_RELIGIONS_PER_COUNTRY_SQL = f"""{_CLEAN_ROWS},
c AS (SELECT country, religionPrefix, CAST(count(*) AS BIGINT) AS actorRows FROM clean GROUP BY 1, 2)
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY actorRows DESC, religionPrefix) AS INTEGER) AS rank,
       religionPrefix, actorRows
FROM c QUALIFY rank <= 3
"""

# Top five countries per prefix.
TOP_COUNTRIES_PER_RELIGION_SQL = f"""{_CLEAN_ROWS},
c AS (SELECT country, religionPrefix, CAST(count(*) AS BIGINT) AS actorRows FROM clean GROUP BY 1, 2)
SELECT religionPrefix,
       CAST(row_number() OVER (PARTITION BY religionPrefix ORDER BY actorRows DESC, country) AS INTEGER) AS rank,
       country, actorRows
FROM c QUALIFY rank <= 5
"""

# Appearances of located actors and how many carry a religion code.
RELIGION_COVERAGE_BIAS_SQL = """
WITH a AS (
  SELECT actor1Geo_countryCode AS country, actor1Code_religion1Code IS NOT NULL AS religious
  FROM news_events WHERE actor1Geo_countryCode IS NOT NULL
  UNION ALL
  SELECT actor2Geo_countryCode, actor2Code_religion1Code IS NOT NULL
  FROM news_events WHERE actor2Geo_countryCode IS NOT NULL
)
SELECT country, CAST(count(*) AS BIGINT) AS appearances,
       CAST(count(*) FILTER (WHERE religious) AS BIGINT) AS withReligion,
       CAST(count(*) FILTER (WHERE religious) AS DOUBLE) / count(*) AS religionShare
FROM a GROUP BY 1
"""

# Acting versus acted upon per 200-day window.
CROSS_ROLE_BALANCE_SQL = f"""{_CLEAN_ROWS}
SELECT country, religionPrefix, CAST((day - ((day % 200) + 200) % 200) * 86400000 AS BIGINT) AS windowStart,
       CAST(count(*) FILTER (WHERE actorNumber = 1) AS BIGINT) AS asActor1,
       CAST(count(*) FILTER (WHERE actorNumber = 2) AS BIGINT) AS asActor2,
       CAST(count(*) FILTER (WHERE actorNumber = 1) AS DOUBLE) / count(*) AS actor1Share
FROM clean WHERE dateAdded IS NOT NULL GROUP BY 1, 2, 3
"""

# Impact-score histogram per actor key.
GOLDSTEIN_HISTOGRAM_SQL = f"""{_CLEAN_ROWS},
c AS (
  SELECT country, religionPrefix, CAST(actorNumber AS INTEGER) AS actorNumber,
         CAST(least(greatest(floor(goldstein), -10), 9) AS INTEGER) AS bin, CAST(count(*) AS BIGINT) AS actorRows
  FROM clean WHERE NOT (lower(CAST(goldstein AS VARCHAR)) = 'nan') GROUP BY 1, 2, 3, 4
)
SELECT *, actorRows / sum(actorRows) OVER (PARTITION BY country, religionPrefix, actorNumber) AS share FROM c
"""

# Located actor rows per one-degree cell.
GEO_GRID_DENSITY_SQL = f"""
WITH complete AS (
  SELECT * FROM news_events WHERE goldstein IS NOT NULL AND avgTone IS NOT NULL AND quadClass BETWEEN 1 AND 4
),
r AS (
  SELECT actor1Geo_countryCode AS country, actor1Code_religion1Code AS code, actor1Geo_lat AS lat, actor1Geo_long AS lon, avgTone
  FROM complete
  UNION ALL
  SELECT actor2Geo_countryCode, actor2Code_religion1Code, actor2Geo_lat, actor2Geo_long, avgTone FROM complete
)
SELECT CAST(floor(lat) AS INTEGER) AS cellLat, CAST(floor(lon) AS INTEGER) AS cellLong,
       substr(code, 1, 3) AS religionPrefix, CAST(count(*) AS BIGINT) AS actorRows, avg(avgTone) AS avgAvgTone
FROM r
WHERE country IS NOT NULL AND length(code) >= 3 AND lat IS NOT NULL AND lon IS NOT NULL
  AND NOT (lower(CAST(lat AS VARCHAR)) = 'nan') AND NOT (lower(CAST(lon AS VARCHAR)) = 'nan') AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
GROUP BY 1, 2, 3
"""

# Totals at all eight grouping levels.
PROFILE_CUBE_SQL = f"""{_CLEAN_ROWS}
SELECT CAST(1 - grouping(country) AS VARCHAR) || CAST(1 - grouping(religionPrefix) AS VARCHAR)
         || CAST(1 - grouping(actorNumber) AS VARCHAR) AS level,
       country, religionPrefix, CAST(actorNumber AS INTEGER) AS actorNumber, CAST(count(*) AS BIGINT) AS count,
       avg(goldstein) AS avgGoldstein, avg(avgTone) AS avgAvgTone,
       CAST(count(*) FILTER (WHERE quadClass IN (3, 4)) AS DOUBLE) / count(*) AS conflictShare
FROM clean GROUP BY CUBE (country, religionPrefix, actorNumber)
"""

# Mentions-weighted 200-day profile.
MENTIONS_WEIGHTED_PROFILE_SQL = f"""
WITH complete AS (
  SELECT * FROM news_events
  WHERE goldstein IS NOT NULL AND avgTone IS NOT NULL AND quadClass BETWEEN 1 AND 4 AND dateAdded IS NOT NULL
    AND numMentions >= 1
),
r AS (
  SELECT actor1Geo_countryCode AS country, actor1Code_religion1Code AS code, 1 AS actorNumber, * FROM complete
  UNION ALL
  SELECT actor2Geo_countryCode, actor2Code_religion1Code, 2, * FROM complete
),
k AS (
  SELECT country, substr(code, 1, 3) AS religionPrefix, actorNumber, CAST(numMentions AS DOUBLE) AS w,
         CAST(date_diff('day', DATE '1970-01-01', dateAdded) AS BIGINT) AS day, quadClass, goldstein, avgTone, numMentions
  FROM r WHERE country IS NOT NULL AND length(code) >= 3
)
SELECT country, religionPrefix, CAST(actorNumber AS INTEGER) AS actorNumber,
       CAST((day - ((day % 200) + 200) % 200) * 86400000 AS BIGINT) AS windowStart,
       CAST(sum(numMentions) AS BIGINT) AS mentions, sum(w * goldstein) / sum(w) AS weightedGoldstein,
       sum(w * avgTone) / sum(w) AS weightedTone,
       sum(CASE WHEN quadClass IN (3, 4) THEN w ELSE 0 END) / sum(w) AS weightedConflictShare
FROM k GROUP BY 1, 2, 3, 4
"""

# 10-day profile keyed by the full religion code.
RELIGION_SUBCODE_PROFILE_SQL = f"""{_CLEAN_ROWS}
SELECT country, religionCode, CAST(actorNumber AS INTEGER) AS actorNumber, CAST(count(*) AS BIGINT) AS count,
       avg(goldstein) AS avgGoldstein, avg(avgTone) AS avgAvgTone,
       CAST(count(*) FILTER (WHERE quadClass = 1) AS DOUBLE) / count(*) AS quadClass1Percentage,
       CAST(count(*) FILTER (WHERE quadClass = 2) AS DOUBLE) / count(*) AS quadClass2Percentage,
       CAST(count(*) FILTER (WHERE quadClass = 3) AS DOUBLE) / count(*) AS quadClass3Percentage,
       CAST(count(*) FILTER (WHERE quadClass = 4) AS DOUBLE) / count(*) AS quadClass4Percentage,
       CAST((day - ((day % 10) + 10) % 10) * 86400000 AS BIGINT) AS windowStart
FROM clean GROUP BY country, religionCode, actorNumber, windowStart
"""

# 200-day profile under both religion codes.
RELIGION2_PROFILE_SQL = """
WITH complete AS (
  SELECT * FROM news_events
  WHERE goldstein IS NOT NULL AND avgTone IS NOT NULL AND quadClass BETWEEN 1 AND 4 AND dateAdded IS NOT NULL
),
r AS (
  SELECT actor1Geo_countryCode AS country, actor1Code_religion1Code AS code, 1 AS actorNumber, 1 AS slot, * FROM complete
  UNION ALL SELECT actor1Geo_countryCode, actor1Code_religion2Code, 1, 2, * FROM complete
  UNION ALL SELECT actor2Geo_countryCode, actor2Code_religion1Code, 2, 1, * FROM complete
  UNION ALL SELECT actor2Geo_countryCode, actor2Code_religion2Code, 2, 2, * FROM complete
),
k AS (
  SELECT *, CAST(date_diff('day', DATE '1970-01-01', dateAdded) AS BIGINT) AS d FROM r
  WHERE country IS NOT NULL AND length(code) >= 3
)
SELECT country, substr(code, 1, 3) AS religionPrefix, CAST(actorNumber AS INTEGER) AS actorNumber,
       CAST(slot AS INTEGER) AS religionSlot, CAST((d - ((d % 200) + 200) % 200) * 86400000 AS BIGINT) AS windowStart,
       CAST(count(*) AS BIGINT) AS count, avg(goldstein) AS avgGoldstein, avg(avgTone) AS avgAvgTone
FROM k GROUP BY 1, 2, 3, 4, 5
"""

# 200-day profile by event country.
EVENT_LOCATION_PROFILE_SQL = """
WITH complete AS (
  SELECT * FROM news_events
  WHERE goldstein IS NOT NULL AND avgTone IS NOT NULL AND quadClass BETWEEN 1 AND 4 AND dateAdded IS NOT NULL
    AND eventGeo_countryCode IS NOT NULL
),
r AS (
  SELECT actor1Code_religion1Code AS code, 1 AS actorNumber, * FROM complete
  UNION ALL SELECT actor2Code_religion1Code, 2, * FROM complete
),
k AS (SELECT *, CAST(date_diff('day', DATE '1970-01-01', dateAdded) AS BIGINT) AS d FROM r WHERE length(code) >= 3)
SELECT eventGeo_countryCode AS eventCountry, substr(code, 1, 3) AS religionPrefix, CAST(actorNumber AS INTEGER) AS actorNumber,
       CAST((d - ((d % 200) + 200) % 200) * 86400000 AS BIGINT) AS windowStart,
       CAST(count(*) AS BIGINT) AS count, avg(goldstein) AS avgGoldstein, avg(avgTone) AS avgAvgTone,
       CAST(count(*) FILTER (WHERE quadClass = 1) AS DOUBLE) / count(*) AS quadClass1Percentage,
       CAST(count(*) FILTER (WHERE quadClass = 2) AS DOUBLE) / count(*) AS quadClass2Percentage,
       CAST(count(*) FILTER (WHERE quadClass = 3) AS DOUBLE) / count(*) AS quadClass3Percentage,
       CAST(count(*) FILTER (WHERE quadClass = 4) AS DOUBLE) / count(*) AS quadClass4Percentage
FROM k GROUP BY 1, 2, 3, 4
"""

_PROFILE10 = f"WITH p AS ({WINDOW_PROFILE_SQL})"

# Previous window's means per 10-day profile row.
PROFILE_TREND_SQL = f"""{_PROFILE10}
SELECT a.country, a.religionPrefix, CAST(a.actorNumber AS INTEGER) AS actorNumber, a.windowStart, a.count,
       b.avgGoldstein AS prevAvgGoldstein, b.avgAvgTone AS prevAvgAvgTone,
       a.avgGoldstein - b.avgGoldstein AS deltaGoldstein, a.avgAvgTone - b.avgAvgTone AS deltaTone
FROM p a LEFT JOIN p b
  ON a.country = b.country AND a.religionPrefix = b.religionPrefix AND a.actorNumber = b.actorNumber
 AND b.windowStart = a.windowStart - 864000000
"""

# Silent windows inside each key's active span.
WINDOW_GAPS_SQL = f"""{_PROFILE10},
span AS (
  SELECT country, religionPrefix, actorNumber, min(windowStart) AS f, max(windowStart) AS l FROM p GROUP BY 1, 2, 3
),
cand AS (
  SELECT country, religionPrefix, actorNumber, unnest(generate_series(f + 864000000, l - 864000000, 864000000)) AS windowStart
  FROM span WHERE l - f > 864000000
)
SELECT c.country, c.religionPrefix, CAST(c.actorNumber AS INTEGER) AS actorNumber, CAST(c.windowStart AS BIGINT) AS windowStart,
       CAST((c.windowStart - 1486080000000) // 864000000 AS BIGINT) AS windowIndex
FROM cand c ANTI JOIN p USING (country, religionPrefix, actorNumber, windowStart)
"""

# Tone outliers per key.
PROFILE_OUTLIERS_SQL = f"""{_PROFILE10},
v AS (
  SELECT *, count(*) OVER k AS n, avg(avgAvgTone) OVER k AS mu, stddev_pop(avgAvgTone) OVER k AS sigma
  FROM p WHERE NOT (lower(CAST(avgAvgTone AS VARCHAR)) = 'nan')
  WINDOW k AS (PARTITION BY country, religionPrefix, actorNumber)
)
SELECT country, religionPrefix, CAST(actorNumber AS INTEGER) AS actorNumber, windowStart, count, avgAvgTone,
       (avgAvgTone - mu) / sigma AS z
FROM v WHERE n >= 5 AND sigma > 0 AND abs(avgAvgTone - mu) > 2 * sigma
"""

# First and last appearance of each key.
KEY_ACTIVITY_SPAN_SQL = f"""{_CLEAN_ROWS}
SELECT country, religionPrefix, CAST(actorNumber AS INTEGER) AS actorNumber, min(dateAdded) AS firstDateAdded,
       max(dateAdded) AS lastDateAdded,
       CAST(count(DISTINCT day - ((day % 10) + 10) % 10) AS BIGINT) AS activeWindows, CAST(count(*) AS BIGINT) AS actorRows
FROM clean WHERE dateAdded IS NOT NULL GROUP BY 1, 2, 3
"""

# Per event root code and 10-day window.
EVENT_ROOT_PROFILE_SQL = """
WITH e AS (
  SELECT *, CAST(date_diff('day', DATE '1970-01-01', dateAdded) AS BIGINT) AS d FROM news_events
  WHERE goldstein IS NOT NULL AND avgTone IS NOT NULL AND quadClass IS NOT NULL AND dateAdded IS NOT NULL
)
SELECT eventRootCode, CAST((d - ((d % 10) + 10) % 10) * 86400000 AS BIGINT) AS windowStart,
       CAST(count(*) AS BIGINT) AS events, avg(goldstein) AS avgGoldstein, avg(avgTone) AS avgAvgTone
FROM e GROUP BY 1, 2
"""

# Events lost to unknown actors per day and role.
UNKNOWN_ACTOR_SHARE_SQL = """
WITH e AS (
  SELECT * FROM news_events
  WHERE goldstein IS NOT NULL AND avgTone IS NOT NULL AND quadClass IS NOT NULL AND dateAdded IS NOT NULL
),
r AS (
  SELECT dateAdded, 1 AS actorNumber, actor1Geo_countryCode AS c, actor1Code_religion1Code AS g FROM e
  UNION ALL SELECT dateAdded, 2, actor2Geo_countryCode, actor2Code_religion1Code FROM e
)
SELECT dateAdded, CAST(actorNumber AS INTEGER) AS actorNumber, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE c IS NULL) AS BIGINT) AS noCountry,
       CAST(count(*) FILTER (WHERE g IS NULL) AS BIGINT) AS noReligion,
       CAST(count(*) FILTER (WHERE c IS NOT NULL AND g IS NOT NULL) AS BIGINT) AS known,
       CAST(count(*) FILTER (WHERE c IS NOT NULL AND g IS NOT NULL) AS DOUBLE) / count(*) AS knownShare
FROM r GROUP BY 1, 2
"""

# Feed volume per day.
DAILY_EVENT_VOLUME_SQL = """
SELECT dateAdded, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE goldstein IS NOT NULL AND avgTone IS NOT NULL AND quadClass IS NOT NULL) AS BIGINT) AS complete,
  CAST(count(*) FILTER (WHERE goldstein IS NOT NULL AND avgTone IS NOT NULL AND quadClass IS NOT NULL
    AND ((actor1Geo_countryCode IS NOT NULL AND actor1Code_religion1Code IS NOT NULL)
      OR (actor2Geo_countryCode IS NOT NULL AND actor2Code_religion1Code IS NOT NULL))) AS BIGINT) AS withKnownActor,
  CAST(count(DISTINCT globalEventID) AS BIGINT) AS distinctEvents
FROM news_events GROUP BY 1
"""

# Root code and class agreement.
QUAD_CLASS_CODE_CONSISTENCY_SQL = """
SELECT eventRootCode, quadClass, CAST(count(*) AS BIGINT) AS events,
  coalesce(quadClass = CASE
    WHEN eventRootCode IN ('01','02','03','04','05') THEN 1
    WHEN eventRootCode IN ('06','07','08') THEN 2
    WHEN eventRootCode IN ('09','10','11','12','13') THEN 3
    WHEN eventRootCode IN ('14','15','16','17','18','19','20') THEN 4 END, false) AS consistent
FROM news_events WHERE quadClass IS NOT NULL GROUP BY 1, 2
"""

_DISTINCT = """
WITH d AS (SELECT * FROM news_events QUALIFY row_number() OVER (PARTITION BY globalEventID) = 1)"""

# Reporting lag buckets per actor-1 country.
REPORTING_LAG_DISTRIBUTION_SQL = f"""{_DISTINCT},
l AS (
  SELECT actor1Geo_countryCode AS country, date_diff('day', day, dateAdded) AS lag FROM d
  WHERE dateAdded IS NOT NULL AND actor1Geo_countryCode IS NOT NULL
),
b AS (
  SELECT country, CASE WHEN lag < 0 THEN 'negative' WHEN lag = 0 THEN '0' WHEN lag = 1 THEN '1'
    WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30' WHEN lag <= 365 THEN '31-365' ELSE '>365' END AS lagBucket,
    CAST(count(*) AS BIGINT) AS events
  FROM l GROUP BY 1, 2
)
SELECT country, lagBucket, events, events / sum(events) OVER (PARTITION BY country) AS share FROM b
"""

# Per source host.
SOURCE_HOST_PROFILE_SQL = f"""{_DISTINCT}
SELECT lower(regexp_extract(regexp_replace(sourceUrl, '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '^([^/?#:]*)', 1)) AS host,
       CAST(count(*) AS BIGINT) AS events, avg(avgTone) AS avgAvgTone,
       CAST(count(*) FILTER (WHERE actor1Code_religion1Code IS NOT NULL OR actor2Code_religion1Code IS NOT NULL) AS DOUBLE)
         / count(*) AS religionShare
FROM d WHERE sourceUrl IS NOT NULL GROUP BY 1
"""

# Ids stored more than once.
DUPLICATE_EVENTS_SQL = """
WITH c AS (SELECT globalEventID, count(*) AS copies FROM news_events GROUP BY 1 HAVING count(*) >= 2),
v AS (SELECT globalEventID, count(*) AS variants FROM (SELECT DISTINCT * FROM news_events) GROUP BY 1)
SELECT c.globalEventID, CAST(copies AS BIGINT) AS copies, variants = 1 AS identical
FROM c JOIN v ON c.globalEventID = v.globalEventID
"""

_CODES_VALUES = ", ".join(f"('{fips}', '{iso3}')" for fips, iso3 in code_pairs())

# Coded nationality versus located country, per geo country and role.
GEO_CODE_COUNTRY_MISMATCH_SQL = f"""
WITH country_codes AS (SELECT * FROM (VALUES {_CODES_VALUES}) t(fips, iso3)),
r AS (
  SELECT actor1Geo_countryCode AS geoCountry, 1 AS actorNumber, actor1Code_countryCode AS c FROM news_events
  UNION ALL SELECT actor2Geo_countryCode, 2, actor2Code_countryCode FROM news_events
)
SELECT geoCountry, CAST(actorNumber AS INTEGER) AS actorNumber, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(*) FILTER (WHERE k.iso3 IS NULL OR k.iso3 <> r.c) AS BIGINT) AS mismatches,
       CAST(count(*) FILTER (WHERE k.iso3 IS NULL OR k.iso3 <> r.c) AS DOUBLE) / count(*) AS mismatchShare
FROM r LEFT JOIN country_codes k ON k.fips = r.geoCountry
WHERE geoCountry IS NOT NULL AND c IS NOT NULL
GROUP BY 1, 2
"""

# 10-day profile over one copy of each event id (copies of an id are identical).
DEDUP_EVENTS_SQL = WINDOW_PROFILE_SQL.replace(
    "SELECT * FROM news_events",
    "SELECT * FROM (SELECT * FROM news_events QUALIFY row_number() OVER (PARTITION BY globalEventID) = 1)",
)

# Connected communities of (country, prefix) keys: nodes are both sides of the
# interaction pairs; pairs with at least 3 events link their two keys.
RELIGION_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE pairs AS ({RELIGION_COUNTRY_INTERACTIONS_SQL}),
nodes AS (
  SELECT DISTINCT country1 AS country, prefix1 AS religionPrefix, country1 || '|' || prefix1 AS node FROM pairs
  UNION
  SELECT DISTINCT country2, prefix2, country2 || '|' || prefix2 FROM pairs
),
links AS (
  SELECT country1 || '|' || prefix1 AS a, country2 || '|' || prefix2 AS b FROM pairs WHERE events >= 3
  UNION SELECT country2 || '|' || prefix2, country1 || '|' || prefix1 FROM pairs WHERE events >= 3
),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, l.b FROM reach r JOIN links l ON l.a = r.other
),
labelled AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT n.country, n.religionPrefix, l.component,
       CAST(count(*) OVER (PARTITION BY l.component) AS BIGINT) AS componentSize
FROM nodes n JOIN labelled l ON l.node = n.node
"""
