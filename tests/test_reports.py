import math
import os

import pytest
from pyspark.sql import functions as F
from eventlens.plans import profiles, reports
from eventlens.sources.tables import read_news_events
from tests.oracle import assert_same_rows, run_sql

EXACT = [
    (reports.religion_pair_matrix, reports.RELIGION_PAIR_MATRIX_SQL),
    (reports.country_pair_flows, reports.COUNTRY_PAIR_FLOWS_SQL),
    (reports.religion_country_interactions, reports.RELIGION_COUNTRY_INTERACTIONS_SQL),
    (reports.most_hostile_religion_pairs, reports.MOST_HOSTILE_RELIGION_PAIRS_SQL),
    (reports.religion_share_by_country, reports.RELIGION_SHARE_BY_COUNTRY_SQL),
    (reports.religion_coverage_bias, reports.RELIGION_COVERAGE_BIAS_SQL),
    (reports.top_religions_per_country, reports.TOP_RELIGIONS_PER_COUNTRY_SQL),
    (reports.top_countries_per_religion, reports.TOP_COUNTRIES_PER_RELIGION_SQL),
    (reports.cross_role_balance, reports.CROSS_ROLE_BALANCE_SQL),
    (reports.goldstein_histogram, reports.GOLDSTEIN_HISTOGRAM_SQL),
    (reports.geo_grid_density, reports.GEO_GRID_DENSITY_SQL),
    (reports.profile_cube, reports.PROFILE_CUBE_SQL),
    (reports.mentions_weighted_profile, reports.MENTIONS_WEIGHTED_PROFILE_SQL),
    (reports.religion_subcode_profile, reports.RELIGION_SUBCODE_PROFILE_SQL),
    (reports.religion2_profile, reports.RELIGION2_PROFILE_SQL),
    (reports.event_location_profile, reports.EVENT_LOCATION_PROFILE_SQL),
    (reports.profile_trend, reports.PROFILE_TREND_SQL),
    (reports.window_gaps, reports.WINDOW_GAPS_SQL),
    (reports.profile_outliers, reports.PROFILE_OUTLIERS_SQL),
    (reports.key_activity_span, reports.KEY_ACTIVITY_SPAN_SQL),
    (reports.event_root_profile, reports.EVENT_ROOT_PROFILE_SQL),
    (reports.unknown_actor_share, reports.UNKNOWN_ACTOR_SHARE_SQL),
    (reports.daily_event_volume, reports.DAILY_EVENT_VOLUME_SQL),
    (reports.reporting_lag_distribution, reports.REPORTING_LAG_DISTRIBUTION_SQL),
    (reports.duplicate_events, reports.DUPLICATE_EVENTS_SQL),
    (reports.quad_class_code_consistency, reports.QUAD_CLASS_CODE_CONSISTENCY_SQL),
    (reports.source_host_profile, reports.SOURCE_HOST_PROFILE_SQL),
    (reports.dedup_events, reports.DEDUP_EVENTS_SQL),
    (reports.religion_graph_components, reports.RELIGION_GRAPH_COMPONENTS_SQL),
]


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
def test_report_matches_sql(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), small_dir, sql)


def test_reports_on_odd_rows_match_sql(spark, odd_dir):
    dated = {reports.religion_subcode_profile, reports.profile_trend, reports.window_gaps,
             reports.profile_outliers, reports.dedup_events}
    for query, sql in EXACT:
        if query not in dated:
            assert_same_rows(query(spark, odd_dir), odd_dir, sql)


def test_profiles_fail_on_odd_rows_without_date(spark, odd_dir):
    from pyspark.errors import PySparkException

    with pytest.raises(PySparkException):
        reports.religion_subcode_profile(spark, odd_dir).collect()


def _exact(data_dir, sql):
    cols, rows = run_sql(data_dir, sql)
    return {tuple(r[:-1]): r[-1] for r in rows}


def test_distinct_actors_within_error(spark, small_dir):
    got = {(r.country, r.windowStart): (r.appearances, r.actors)
           for r in reports.distinct_actors_approx(spark, small_dir).collect()}
    exact = _exact(small_dir, """
      WITH r AS (
        SELECT actor1Geo_countryCode AS country, actor1Code_code AS code, dateAdded FROM news_events
        UNION ALL SELECT actor2Geo_countryCode, actor2Code_code, dateAdded FROM news_events
      ), k AS (SELECT *, CAST(date_diff('day', DATE '1970-01-01', dateAdded) AS BIGINT) AS d FROM r
               WHERE country IS NOT NULL AND code IS NOT NULL AND dateAdded IS NOT NULL)
      SELECT country, (d - d % 10) * 86400000, count(DISTINCT code) FROM k GROUP BY 1, 2""")
    assert set(got) == set(exact)
    close = sum(abs(got[k][1] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)


def test_source_diversity_within_error(spark, small_dir):
    got = {(r.country, r.religionPrefix, r.actorNumber, r.windowStart): r.hosts
           for r in reports.source_diversity_approx(spark, small_dir).collect()}
    assert got and min(got.values()) >= 1
    exact = _exact(small_dir, profiles.ACTOR_ROWS_SQL.replace(
        "SELECT globalEventID, CAST(actorNumber AS INTEGER) AS actorNumber, country, religionPrefix,\n"
        "       CAST(dateAdded AS TIMESTAMP) AS eventTime, quadClass, goldstein, avgTone\nFROM actor_rows",
        "SELECT country, religionPrefix, actorNumber, (day - day % 200) * 86400000 AS ws, "
        "count(DISTINCT lower(regexp_extract(regexp_replace(u, '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '^([^/?#:]*)', 1))) "
        "FROM (SELECT a.*, e.sourceUrl AS u FROM actor_rows a JOIN (SELECT DISTINCT globalEventID, sourceUrl FROM news_events) e "
        "USING (globalEventID)) WHERE u IS NOT NULL AND length(religionCode) >= 3 AND quadClass BETWEEN 1 AND 4 "
        "GROUP BY 1, 2, 3, 4"))
    assert len(exact) == len(got)
    close = sum(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)


def test_tone_quantiles_within_rank_error(spark, small_dir):
    got = reports.tone_quantiles_approx(spark, small_dir).collect()
    cols, rows = run_sql(small_dir, profiles.ACTOR_ROWS_SQL)
    by_key = {}
    for r in rows:
        rec = dict(zip(cols, r))
        if rec["quadClass"] in (1, 2, 3, 4) and not math.isnan(rec["avgTone"]):
            by_key.setdefault((rec["country"], rec["religionPrefix"], rec["actorNumber"]), []).append(rec["avgTone"])
    assert len(got) == len(by_key)
    for r in got:
        values = sorted(by_key[(r.country, r.religionPrefix, r.actorNumber)])
        n = len(values)
        assert r.actorRows == n and r.q25 <= r.q50 <= r.q75
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_sources_bounds(spark, small_dir):
    got = {r.host: r.events for r in reports.top_sources_approx(spark, small_dir).collect()}
    cols, rows = run_sql(small_dir, """
      SELECT lower(regexp_extract(regexp_replace(sourceUrl, '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '^([^/?#:]*)', 1)) AS h,
             count(*) FROM news_events WHERE sourceUrl IS NOT NULL GROUP BY 1""")
    exact = dict(rows)
    n = sum(exact.values())
    for host, c in exact.items():
        if c > 0.01 * n:
            assert host in got
        if c < 0.009 * n:
            assert host not in got
    for host, est in got.items():
        assert exact[host] - 0.001 * n <= est <= exact[host]


def test_heavy_hitters_with_tiny_summary(spark):
    from eventlens.operators.approx import heavy_hitters

    values = ["a"] * 500 + ["b"] * 300 + [f"x{i}" for i in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(4)
    got = {r.value: r.estimate for r in heavy_hitters(df, "v", 0.2, k=5).collect()}
    assert set(got) == {"a", "b"}
    assert 500 - 1000 / 6 <= got["a"] <= 500 and 300 - 1000 / 6 <= got["b"] <= 300


def test_pagerank_is_the_fixed_point(spark, small_dir):
    got = {r.country: r.rank for r in reports.country_interaction_rank(spark, small_dir).collect()}
    cols, rows = run_sql(small_dir, reports.COUNTRY_PAIR_FLOWS_SQL)
    edges = [(r[0], r[1], r[2]) for r in rows if r[0] != r[1]]
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    out = {}
    for a, _, w in edges:
        out[a] = out.get(a, 0) + w
    rank = {v: 1 / len(nodes) for v in nodes}
    for _ in range(1000):
        sink = sum(rank[v] for v in nodes if v not in out)
        new = {v: 0.15 / len(nodes) + 0.85 * sink / len(nodes) for v in nodes}
        for a, b, w in edges:
            new[b] += 0.85 * rank[a] * w / out[a]
        rank = new
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in nodes:
        assert abs(got[v] - rank[v]) <= 1e-6 * rank[v]


def test_components_match_union_find(spark, small_dir):
    got = {(r.country, r.religionPrefix): (r.component, r.componentSize)
           for r in reports.religion_graph_components(spark, small_dir).collect()}
    cols, rows = run_sql(small_dir, reports.RELIGION_COUNTRY_INTERACTIONS_SQL)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for c1, p1, c2, p2, events, *_ in rows:
        a, b = f"{c1}|{p1}", f"{c2}|{p2}"
        find(a), find(b)
        if events >= 3:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode())
        for m in members:
            want[tuple(m.split("|", 1))] = (smallest, len(members))
    assert got == want


def test_tone_forecast_fits_a_line(spark):
    from eventlens.operators.timeline import tone_forecast

    rows = [("US", "CHR", 1, i, 2.0 * i + 1.0) for i in range(4)] + [("FR", "JEW", 2, 5, 3.0)]
    df = spark.createDataFrame(rows, "country string, religionPrefix string, actorNumber int, windowIndex bigint, avgAvgTone double")
    out = {r.country: r for r in tone_forecast(df).collect()}
    assert math.isclose(out["US"].forecastTone, 9.0) and out["US"].heading == "less_hostile"
    assert out["FR"].forecastTone == 3.0 and out["FR"].heading == "steady"


def test_profile_cube_grand_total_counts_all_rows(spark, small_dir):
    cube = reports.profile_cube(spark, small_dir)
    total = cube.where(F.col("level") == "000").first()["count"]
    parts = cube.where(F.col("level") == "111").agg(F.sum("count")).first()[0]
    assert total == parts and cube.select("level").distinct().count() == 8


def test_geo_code_country_mismatch_matches_sql(spark, small_dir):
    got = reports.geo_code_country_mismatch(spark, small_dir)
    assert assert_same_rows(got, small_dir, reports.GEO_CODE_COUNTRY_MISMATCH_SQL) > 0
    us = got.where("geoCountry = 'US' AND actorNumber = 1").first()
    assert us.mismatches < us.pairs * 0.5


def test_key_similarity_equals_brute_force(spark, small_dir):
    from eventlens.operators.similarity import key_vectors
    from eventlens.sources.tables import read_news_events

    got = reports.key_similarity(spark, small_dir).collect()
    vecs = {(r.country, r.religionPrefix): r.u for r in key_vectors(read_news_events(spark, small_dir)).collect()}
    assert len(vecs) > 6
    want = {}
    for key, u in vecs.items():
        scored = sorted(
            ((-sum(a * b for a, b in zip(u, v)), other[0].encode(), other[1].encode(), other) for other, v in vecs.items() if other != key)
        )[:5]
        want[key] = [(s[3], -s[0]) for s in scored]
    by_key = {}
    for r in got:
        by_key.setdefault((r.country, r.religionPrefix), []).append((r.rank, (r.neighbourCountry, r.neighbourPrefix), r.similarity))
    assert set(by_key) == set(want)
    for key, rows in by_key.items():
        rows.sort()
        assert [n for _, n, _ in rows] == [n for n, _ in want[key]]
        assert all(abs(s - w) < 1e-12 for (_, _, s), (_, w) in zip(rows, want[key]))


def test_last_copy_in_table_order_with_a_hot_id(spark, scratch_dir):
    from eventlens.operators.quality import duplicate_events, last_copy_per_event
    from eventlens.schema import EVENT_SCHEMA
    from eventlens.sources.tables import with_table_order

    names = [f.name for f in EVENT_SCHEMA.fields]

    def row(i, tone):
        values = dict.fromkeys(names)
        values.update(globalEventID=i, avgTone=tone)
        return tuple(values[n] for n in names)

    # made-up archive: id 7 repeated 500 times with a changing tone, ids 1-3 once, id 2 twice alike
    rows = [row(7, float(k)) for k in range(500)] + [row(1, 1.0), row(2, 2.0), row(2, 2.0), row(3, 3.0)]
    path = os.path.join(scratch_dir, "archive")
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(path)
    table = spark.read.parquet(path)
    last = {r.globalEventID: r.avgTone for r in last_copy_per_event(with_table_order(table)).collect()}
    assert last == {7: 499.0, 1: 1.0, 2: 2.0, 3: 3.0}
    dups = {r.globalEventID: (r.copies, r.identical) for r in duplicate_events(table).collect()}
    assert dups == {7: (500, False), 2: (2, True)}


def test_deduplication_shuffles_only_events_with_copies(spark, scratch_dir):
    from eventlens.schema import EVENT_SCHEMA

    # made-up archive: falling ids, of which 50 and the missing id come again at the end
    ids = [None, *range(200, 0, -1), 50, None, 50]
    rows = [tuple({"globalEventID": i, "avgTone": float(n)}.get(f.name) for f in EVENT_SCHEMA.fields) for n, i in enumerate(ids)]
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(os.path.join(scratch_dir, "news_events.parquet"))
    reports.dedup_events(spark, scratch_dir, os.path.join(scratch_dir, "distinct"))
    kept = [(r.globalEventID, r.avgTone) for r in spark.read.parquet(os.path.join(scratch_dir, "distinct")).collect()]
    assert len(kept) == 201 and {(50, 203.0), (None, 202.0)} < set(kept)
    # A shuffle by id would have changed the order of the table.
    assert [i for i, _ in kept if i not in (50, None)] == [i for i in range(200, 0, -1) if i != 50]


def test_ids_that_come_again_are_told_apart(spark):
    from eventlens.operators.quality import split_repeated

    events = spark.createDataFrame([(i, n) for n, i in enumerate([1, 2, 2, 3, None, None, -4, -4, 5])], "globalEventID long, n int")
    alone, others = split_repeated(events, events.select("globalEventID").union(spark.range(5, 6)))
    assert alone.columns == others.columns == events.columns
    assert sorted(r.n for r in alone.collect()) == [0, 3]
    assert sorted(r.n for r in others.collect()) == [1, 2, 4, 5, 6, 7, 8]
    one_without_id = events.where("n in (0, 4)")
    assert split_repeated(one_without_id, one_without_id.select("globalEventID"))[0].count() == 2
