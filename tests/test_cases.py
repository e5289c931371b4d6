"""Hand-worked cases for thresholds, ties and NULL rules, on rows built by each test.

All addresses, agents, titles and users in these rows are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from pagelens.functions.columns import header_map
from pagelens.operators import actors, devices, dumps, geoeditors, history, media, publish, quality, traffic


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_sequence_stats_and_gaps(spark):
    raw = spark.createDataFrame(
        [("h1", s, "2026-03-01T00:00:0%dZ" % i, "text", 2026, 3, 1, 0) for i, s in enumerate([1, 2, 2, 5])],
        "hostname string, sequence bigint, dt string, webrequest_source string, year int, month int, day int, hour int")
    stats = quality.sequence_stats(raw).first()
    assert (stats.count_actual, stats.count_expected, stats.count_duplicate, stats.count_different) == (4, 5, 1, 1)
    hourly = quality.sequence_stats_hourly(quality.sequence_stats(raw)).first()
    assert hourly.count_lost == 2 and hourly.percent_lost == 40.0
    gaps = quality.missing_runs(raw).collect()
    assert [(g.sequence_before, g.sequence_after, g.missing_count) for g in gaps] == [(2, 5, 2)]


def test_gaps_across_sequence_buckets(spark):
    # Numbers far apart fall in different buckets; the gap between buckets must still be found.
    seqs = [1, 2, 3, (1 << 20) + 5, (1 << 20) + 6]
    raw = spark.createDataFrame([("h", s, "x", "text", 2026, 3, 1, 0) for s in seqs],
                                "hostname string, sequence bigint, dt string, webrequest_source string, "
                                "year int, month int, day int, hour int")
    gaps = quality.missing_runs(raw).collect()
    assert [(g.sequence_before, g.sequence_after) for g in gaps] == [(3, (1 << 20) + 5)]


def test_restarted_host_left_out(spark):
    raw = spark.createDataFrame([("h", s, "x", "text", 2026, 3, 1, 0) for s in [0, 1, 2]],
                                "hostname string, sequence bigint, dt string, webrequest_source string, "
                                "year int, month int, day int, hour int")
    assert quality.sequence_stats_hourly(quality.sequence_stats(raw)).count() == 0


def test_entropy_of_counts(spark):
    df = spark.createDataFrame([("g", "a", 1), ("g", "b", 1), ("g", "c", 2)], "g string, v string, w bigint")
    assert abs(traffic.grouped_entropy(df, ["g"], "v", weight="w").first().entropy - 1.5) < 1e-12


def test_header_map_last_key_wins_and_dash(spark):
    df = spark.createDataFrame([("a=1;a=2;b",), ("-",), (None,)], "h string")
    got = [r.m for r in df.select(header_map(F.col("h")).alias("m")).collect()]
    assert got[0] == {"a": "2", "b": None} and got[1] is None and got[2] is None


METRICS_SCHEMA = ("ip string, user_agent string, accept_language string, domain string, year int, month int, "
                  "day int, hour int, first_interaction_dt timestamp, last_interaction_dt timestamp, "
                  "pageview_count bigint, pageview_rate_per_min int, nocookies bigint, user_agent_length int, "
                  "avg_distinct_pages_visited_count double, hours_with_pageviews bigint, "
                  "distinct_pages_visited_count bigint")


def _metrics_df(spark, rows):
    names = [f.split()[0] for f in METRICS_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], METRICS_SCHEMA)


def _metrics_row(spark, **kw):
    cols = {"ip": "1.1.1.1", "user_agent": "x" * 100, "accept_language": "en", "domain": "en.pedia.example",
            "year": 2026, "month": 3, "day": 1, "hour": 0, "first_interaction_dt": None, "last_interaction_dt": None,
            "pageview_count": 0, "pageview_rate_per_min": None, "nocookies": 0, "user_agent_length": 100,
            "avg_distinct_pages_visited_count": 1.0, "hours_with_pageviews": 1}
    cols.update(kw)
    return cols


def test_actor_label_rules(spark):
    cases = [(9, 99), (801, 1), (800, 29), (10, 30), (10, 0)]
    rows = [_metrics_row(spark, ip=str(i), pageview_count=v, pageview_rate_per_min=r) for i, (v, r) in enumerate(cases)]
    df = _metrics_df(spark, rows)
    got = dict((r.ip, r.label) for r in actors.label_actors(df).collect())
    assert [got[str(i)] for i in range(5)] == ["user", "automated", "unclassified", "automated", "user"]


def test_actor_metrics_single_view_has_no_rate(spark):
    wr = spark.createDataFrame(
        [("text", True, "user", "ua", "1.1.1.1", "en", "en.pedia.example", dt.datetime(2026, 3, 1, 0, 5),
          {"nocookies": "1"}, {"project": "en.pedia", "page_title": "A"}, 2026, 3, 1, 0)],
        "webrequest_source string, is_pageview boolean, agent_type string, user_agent string, ip string, "
        "accept_language string, uri_host string, ts timestamp, x_analytics_map map<string,string>, "
        "pageview_info map<string,string>, year int, month int, day int, hour int")
    row = actors.actor_metrics(wr).first()
    assert row.pageview_count == 1 and row.pageview_rate_per_min is None and row.nocookies == 1


def test_rollup_keeps_idle_actor(spark):
    m = _metrics_df(spark, [
        _metrics_row(spark, ip="a", hour=0, pageview_count=3, distinct_pages_visited_count=2),
        _metrics_row(spark, ip="b", hour=5, pageview_count=1, distinct_pages_visited_count=1),
    ]).drop("avg_distinct_pages_visited_count", "hours_with_pageviews")
    out = actors.actor_rollup(m)
    assert _rows(out, "ip", "hour", "pageview_count") == [("a", 0, 3), ("a", 5, 3), ("b", 5, 1)]


def test_unique_devices_estimate(spark):
    day = "28-Feb-2026"
    rows = [("a", {"Last-Access": day}), ("b", {"Last-Access": "01-Mar-2026"}), ("c", {"x": "1"}),
            ("d", {"nocookies": "1"}), ("e", {"nocookies": "1"}), ("e", {"nocookies": "1"})]
    wr = spark.createDataFrame(
        [(True, "user", ip, "ua", "en", "en.pedia.example", {"country_code": "XX"}, xa, 2026, 3, 1) for ip, xa in rows],
        "is_pageview boolean, agent_type string, ip string, user_agent string, accept_language string, "
        "uri_host string, geocoded_data map<string,string>, x_analytics_map map<string,string>, "
        "year int, month int, day int")
    countries = spark.createDataFrame([("XX", "Exland")], "country_code string, country_name string")
    r = devices.unique_devices_by_domain(wr, countries).first()
    assert (r.uniques_underestimate, r.uniques_offset, r.uniques_estimate) == (2, 1, 3)


def test_minimum_boundary_archive_and_serving(spark):
    u = spark.createDataFrame([(2026, 3, 1, "en.pedia.example", "X", "XX", 900, 100, 1000)],
                              "year int, month int, day int, domain string, country string, country_code string, "
                              "uniques_underestimate bigint, uniques_offset bigint, uniques_estimate bigint")
    fam = u.withColumnRenamed("domain", "project_family")
    assert devices.release_totals(u).count() == 1
    assert devices.serving_rows(u, fam).count() == 0


def test_top_n_drops_crossing_tie_group(spark):
    pv = spark.createDataFrame([("p", t, v) for t, v in [("a", 9), ("b", 7), ("c", 5), ("d", 5)]],
                               "project string, page_title string, view_count bigint")
    pv = pv.select("*", F.lit("user").alias("agent_type"), F.lit("desktop").alias("access_method"),
                   F.lit(2026).alias("year"), F.lit(3).alias("month"), F.lit(1).alias("day"))
    three = publish.top_articles(pv, 3).filter(F.col("access") == "desktop")
    four = publish.top_articles(pv, 4).filter(F.col("access") == "desktop")
    assert _rows(three, "article", "rank") == [("a", 1), ("b", 2)]
    assert _rows(four, "article", "rank") == [("a", 1), ("b", 2), ("c", 3), ("d", 3)]


def test_top_n_with_null_keys_and_a_huge_tie_group(spark):
    from pagelens.functions.ranking import top_n_tie_safe

    rows = [(None, "a", 9), (None, "b", 9), (None, "c", 3), ("x", "d", 5), ("x", "e", None)]
    df = spark.createDataFrame(rows + [("x", f"t{i}", 1) for i in range(500)], "project string, title string, views long")
    got = {(r.project, r.title, r["rank"]) for r in top_n_tie_safe(df, ["project"], "views", 3).collect()}
    assert got == {(None, "a", 1), (None, "b", 1), (None, "c", 3), ("x", "d", 1)}


def test_percentiles_of_mostly_equal_values(spark):
    from pagelens.functions.percentiles import nearest_rank

    df = spark.createDataFrame([("g", 0.0)] * 90 + [("g", float(i)) for i in range(1, 11)], "g string, v double")
    row = nearest_rank(df, ["g"], "v", {"p50": 0.5, "p90": 0.9, "p91": 0.91, "p99": 0.99}, buckets=4).first()
    assert (row.p50, row.p90, row.p91, row.p99) == (0.0, 0.0, 1.0, 9.0)


def test_top_countries_rank_then_drop_protected(spark):
    pv = spark.createDataFrame([(c, v) for c, v in [("PP", 5000), ("AA", 1001), ("BB", 100), ("CC", 99)]],
                               "country_code string, view_count bigint")
    pv = pv.select("*", F.lit("user").alias("agent_type"), F.lit("desktop").alias("access_method"),
                   F.lit("en.pedia").alias("project"), F.lit(2026).alias("year"), F.lit(3).alias("month"))
    countries = spark.createDataFrame([("PP", True), ("AA", False), ("BB", False), ("CC", False)],
                                      "country_code string, is_protected boolean")
    out = publish.top_countries(pv, countries).filter((F.col("project") == "en.pedia") & (F.col("access") == "desktop"))
    assert _rows(out, "country_code", "views_ceil", "rank") == [("AA", 2000, 2), ("BB", 1000, 3)]


def test_search_referrals_merge_and_suppress(spark):
    cells = [("XX", "en.pedia", "B1", 6), ("XX", "fr.pedia", "B2", 3), ("XX", "de.pedia", "B3", 2),
             ("YY", "en.pedia", "B1", 4)]
    pv = spark.createDataFrame(
        [(c, p, {"browser_family": b, "os_family": "o"}, v) for c, p, b, v in cells],
        "country_code string, project string, user_agent_map map<string,string>, view_count bigint")
    pv = pv.select("*", F.lit("user").alias("agent_type"), F.lit("external (search engine)").alias("referer_class"),
                   F.lit("Engine").alias("referer_name"), F.lit(2026).alias("year"), F.lit(3).alias("month"),
                   F.lit(1).alias("day"))
    countries = spark.createDataFrame([("XX", False)], "country_code string, is_protected boolean")
    out = publish.search_referrals(pv, countries, k=5)
    assert _rows(out, "country_code", "language", "views") == [("XX", "en", 6), ("XX", "other", 5)]


def test_compact_dump_series(spark):
    pv = spark.createDataFrame([(0, 3), (2, 10)], "hour int, view_count bigint").select(
        "*", F.lit("user").alias("agent_type"), F.lit("en.pedia").alias("project"), F.lit("A").alias("page_title"),
        F.lit(None).cast("bigint").alias("page_id"), F.lit("desktop").alias("access_method"),
        F.lit(2026).alias("year"), F.lit(3).alias("month"), F.lit(1).alias("day"))
    r = dumps.compact_dump(pv).first()
    assert (r.total, r.series, r.page_id) == (13, "A3C10", "null")


def test_compact_dump_round_trip(spark):
    pv = spark.createDataFrame([(h, v) for h, v in [(0, 3), (2, 10), (23, 1)]], "hour int, view_count bigint").select(
        "*", F.lit("user").alias("agent_type"), F.lit("en.pedia").alias("project"), F.lit("A").alias("page_title"),
        F.lit(7).cast("bigint").alias("page_id"), F.lit("desktop").alias("access_method"),
        F.lit(2026).alias("year"), F.lit(3).alias("month"), F.lit(1).alias("day"))
    back = dumps.expand_compact_dump(dumps.compact_dump(pv))
    assert _rows(back, "hour", "view_count") == [(0, 3), (2, 10), (23, 1)]


def test_media_status_filter(spark):
    rows = [("200", None), ("206", "bytes=0-99"), ("206", "bytes=0-0"), ("304", None)]
    wr = spark.createDataFrame(
        [("upload.media.example", "/media/commons/a/ab/F.jpg", s, r, 10, "internal", 2026, 3, 1, 0) for s, r in rows],
        "uri_host string, uri_path string, http_status string, range string, response_size bigint, "
        "referer_class string, year int, month int, day int, hour int")
    assert media.media_counts(wr).first().total == 2


def test_identity_revert_example(spark):
    revs = spark.createDataFrame(
        [(i + 1, 10, "2026010100000%d" % i, h, "w", "2026-02") for i, h in enumerate("ABCA")],
        "rev_id bigint, rev_page bigint, rev_timestamp string, rev_sha1 string, wiki_db string, snapshot string")
    got = {r.rev_id: r for r in history.identity_reverts(revs).collect()}
    assert got[4].is_identity_revert and not got[1].is_identity_revert
    assert got[2].reverting_rev_id == 4 and got[3].reverting_rev_id == 4 and got[1].reverting_rev_id is None


def test_skew_safe_positions_equal_row_number(spark):
    from pyspark.sql import Window
    from pagelens.functions.positions import running_position
    rows = [(k, "2026010%d" % (i % 5 + 1), i, i * 7 % 11) for k in range(3) for i in range(40)]
    df = spark.createDataFrame(rows, "k int, day string, t int, v int")
    got = running_position(df, ["k"], "day", ["day", "t"], "pos", ["v"])
    w = Window.partitionBy("k").orderBy("day", "t")
    want = df.withColumn("pos", F.row_number().over(w)).withColumn("v_prev", F.lag("v").over(w))
    assert _rows(got, "k", "t", "pos", "v_prev") == _rows(want, "k", "t", "pos", "v_prev")


def test_editor_levels_per_wiki_and_across_wikis(spark):
    days = spark.createDataFrame(
        [(w, "XX", "ed", False, 3, 3, [], 0, "2026-02") for w in ("w1", "w2")],
        "wiki_db string, country_code string, user_fingerprint_or_name string, user_is_anonymous boolean, "
        "edit_count bigint, namespace_zero_edit_count bigint, user_is_bot_by array<string>, action_type int, "
        "month string")
    per_wiki = geoeditors.monthly_editors(days)
    assert _rows(per_wiki, "wiki_db", "activity_level", "distinct_editors") == [("w1", "1 to 4", 1), ("w2", "1 to 4", 1)]
    across = geoeditors.monthly_editors_by_country(days)
    assert _rows(across, "activity_level", "distinct_editors") == [("5 to 99", 1)]


def test_public_band(spark):
    pub = spark.createDataFrame([(20,)], "editors_ceil bigint")
    r = geoeditors.public_editor_bands(pub).first()
    assert (r.editors_lower, r.editors_upper) == (11, 20)


def test_rollup_of_one_hour_equals_all_hours(spark):
    m = _metrics_df(spark, [
        _metrics_row(spark, ip="a", day=1, hour=20, pageview_count=3, distinct_pages_visited_count=2),
        _metrics_row(spark, ip="a", day=2, hour=5, pageview_count=4, distinct_pages_visited_count=1),
        _metrics_row(spark, ip="b", day=2, hour=5, pageview_count=1, distinct_pages_visited_count=1),
        _metrics_row(spark, ip="c", day=1, hour=4, pageview_count=7, distinct_pages_visited_count=1),
    ]).drop("avg_distinct_pages_visited_count", "hours_with_pageviews")
    one = actors.actor_rollup(m, target=dt.datetime(2026, 3, 2, 5))
    every = actors.actor_rollup(m).filter((F.col("day") == 2) & (F.col("hour") == 5))
    cols = ["ip", "pageview_count", "hours_with_pageviews"]
    assert _rows(one, *cols) == _rows(every, *cols) == [("a", 7, 2), ("b", 1, 1)]


def test_nearest_rank_percentiles_match_sorting(spark):
    import math
    import random
    from pagelens.functions.percentiles import nearest_rank
    rng = random.Random(7)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 37), ("d", 1500)):
        for _ in range(n):
            rows.append((g, float(rng.choice([rng.randint(0, 20), rng.random() * 1000]))))
    rows.append(("d", None))
    df = spark.createDataFrame(rows, "g string, v double")
    ps = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p100": 1.0}
    got = {r.g: r for r in nearest_rank(df, ["g"], "v", ps, buckets=16).collect()}
    for g in "abcd":
        vals = sorted(v for k, v in rows if k == g and v is not None)
        for name, p in ps.items():
            assert getattr(got[g], name) == vals[max(math.ceil(len(vals) * p), 1) - 1]


def test_edit_on_a_state_boundary_takes_the_later_state(spark):
    from pagelens.functions.intervals import asof_states
    events = spark.createDataFrame([(1, "w", 5, dt.datetime(2026, 2, 10, 12)), (2, "w", 5, dt.datetime(2026, 2, 11)),
                                    (3, "w", 9, dt.datetime(2026, 2, 11))],
                                   "id bigint, wiki_db string, user bigint, ts timestamp")
    states = spark.createDataFrame([("w", 5, None, dt.datetime(2026, 2, 10, 12), ["name"]),
                                    ("w", 5, dt.datetime(2026, 2, 10, 12), None, [])],
                                   "wiki_db string, user_id bigint, s timestamp, e timestamp, bots array<string>")
    got = {r.id: r.bots for r in asof_states(events, "id", ["wiki_db", "user"], "ts", states, ["wiki_db", "user_id"],
                                             "s", "e", ["bots"]).collect()}
    assert got == {1: [], 2: [], 3: None}


def test_new_and_surviving_editor_thresholds(spark):
    from pagelens.operators import editors
    created = "2026-01-01 00:00:00.0"
    rows = [("w", "revision", "create", "2026-01-02 00:00:00.0", 1, True, created, "2026-02"),
            ("w", "revision", "create", "2026-01-31 00:00:00.0", 1, True, created, "2026-02"),
            ("w", "revision", "create", "2026-01-02 00:00:01.0", 2, True, created, "2026-02")]
    h = spark.createDataFrame(rows, "wiki_db string, event_entity string, event_type string, event_timestamp string, "
                                    "event_user_id bigint, event_user_is_created_by_self boolean, "
                                    "event_user_creation_timestamp string, snapshot string")
    new = editors.new_editors(h).first()
    surviving = editors.surviving_editors(h).first()
    assert (new.dt, new.value) == ("2026-01-01", 1) and surviving.value == 1


def test_query_map_first_value_and_plus(spark):
    from pagelens.functions.columns import decoded, query_map
    df = spark.createDataFrame([("?a=1&a=2&b=C%2B%2B&c&d=x+y",), (None,), ("",)], "q string")
    rows = df.select(query_map("q").alias("m")).collect()
    m = rows[0].m
    assert m["a"] == "1" and "c" not in m
    got = df.select(decoded(query_map("q")["b"]).alias("b"), decoded(query_map("q")["d"]).alias("d")).first()
    assert (got.b, got.d) == ("C++", "x+y")
    assert rows[1].m is None and rows[2].m == {}


def test_asof_lookup_matches_brute_force_over_long_ranges(spark):
    import random
    from pagelens.functions.intervals import asof_states
    rng = random.Random(3)
    base = dt.datetime(2019, 1, 1)
    states, events = [], []
    for key in range(4):
        t = base
        for _ in range(5):
            end = t + dt.timedelta(days=rng.randint(30, 900))
            states.append((key, t, end if rng.random() < 0.8 else None, f"{key}@{t:%Y%m%d}"))
            t = end
        for i in range(40):
            events.append((key * 100 + i, key, base + dt.timedelta(days=rng.randint(-30, 2600), hours=rng.randint(0, 23))))
    ev = spark.createDataFrame(events, "id bigint, k bigint, ts timestamp")
    st = spark.createDataFrame(states, "k bigint, s timestamp, e timestamp, v string")
    got = {r.id: r.v for r in asof_states(ev, "id", ["k"], "ts", st, ["k"], "s", "e", ["v"]).collect()}
    for eid, k, ts in events:
        cover = [(s, v) for kk, s, e, v in states if kk == k and s <= ts and (e is None or ts < e)]
        want = max(cover)[1] if cover else None
        assert got[eid] == want, eid


def test_media_path_parsing(spark):
    paths = ["/media/commons/a/ab/F%C3%A9e.jpg", "/media/commons/thumb/a/ab/Doc.pdf/page1-320px-Doc.pdf.jpg",
             "/media/commons/thumb/a/ab/P.png/1200px-P.png", "/media/commons/transcoded/a/ab/V.webm/V.webm.480p.webm",
             "/media/commons/transcoded/a/ab/S.ogg/S.ogg.mp3"]
    df = spark.createDataFrame([(p,) for p in paths], "uri_path string")
    got = {r.uri_path: (r.base_name, r._kind, r._width, r._height, r.media_classification)
           for r in media.parse_media_path(df).collect()}
    assert got[paths[0]] == ("Fée.jpg", "original", None, None, "image")
    assert got[paths[1]] == ("Doc.pdf", "thumb", 320, None, "document")
    assert got[paths[2]][2] == 1200
    assert got[paths[3]][1:4] == ("transcoded", None, 480)
    assert got[paths[4]][1:4] == ("transcoded", None, None)


def test_rollup_leaves_out_unknown_values(spark):
    m = _metrics_df(spark, [
        _metrics_row(spark, ip="a", hour=0, pageview_count=3, nocookies=None, user_agent_length=None, distinct_pages_visited_count=2),
        _metrics_row(spark, ip="a", hour=1, pageview_count=1, nocookies=4, distinct_pages_visited_count=None),
        _metrics_row(spark, ip=None, hour=0, pageview_count=5, nocookies=None, distinct_pages_visited_count=None),
    ]).drop("avg_distinct_pages_visited_count", "hours_with_pageviews")
    cols = ["pageview_count", "nocookies", "user_agent_length", "avg_distinct_pages_visited_count", "hours_with_pageviews"]
    expected = {("a", 4, 4, 100, 2.0, 1), (None, 5, None, 100, None, 0)}
    last = actors.actor_rollup(m).filter("hour = 1")
    assert {tuple(r) for r in last.select("ip", *cols).collect()} == expected
    one = actors.actor_rollup(m, target=dt.datetime(2026, 3, 1, 1))
    assert {tuple(r) for r in one.select("ip", *cols).collect()} == expected
