"""Rule-based refinement, graph walks, privacy steps, anomaly flags and retention, on rows built here.

All hosts, agents, addresses and referrers in these rows are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pagelens.operators import anomalies, categories, privacy, refine, upkeep

NS_SCHEMA = "dbname string, hostname string, project_family string, namespace int"


def _namespaces(spark):
    return spark.createDataFrame([("enpedia", "en.pedia.example", "pedia", 0), ("debooks", "de.books.example", "books", 0)],
                                 NS_SCHEMA)


def test_agent_rules(spark):
    # Agent strings made up for the test.
    df = spark.createDataFrame([("Mozilla/5.0 (Android 12; Generic Smartphone) Engine/2026 Fennec/64.0", "en.m.pedia.example"),
                                ("PediaApp/7.2.1 (iPhone; iOS 14) Pedia/1", "en.pedia.example"),
                                ("ExampleBot/1.0 (+https://bot.example/about)", "en.pedia.example"),
                                (None, "en.pedia.example")], "user_agent string, uri_host string")
    out = refine.enrich_agents(refine.enrich_hosts(df)).collect()
    assert out[0].user_agent_map["browser_family"] == "Fennec" and out[0].user_agent_map["os_major"] == "12"
    assert out[0].access_method == "mobile web" and out[0].agent_type == "user"
    assert out[1].access_method == "mobile app" and out[1].user_agent_map["app_version"] == "7.2.1"
    assert out[2].agent_type == "spider" and out[2].user_agent_map["device_family"] == "Spider"
    assert out[3].user_agent_map["browser_family"] == "Other" and out[3].agent_type == "user"


def test_pageview_flags(spark):
    rows = [("en.m.pedia.example", "/wiki/C%2B%2B_(language)", "200", "text/html; charset=UTF-8"),
            ("en.pedia.example", "/wiki/Special:Search", "200", "text/html"),
            ("en.pedia.example", "/wiki/Old_name", "301", "text/html"),
            ("unknown.example.org", "/wiki/X", "200", "text/html"),
            ("en.pedia.example", "/api/rest_v1/page/mobile-html/A_B", "200", "text/html")]
    df = spark.createDataFrame(rows, "uri_host string, uri_path string, http_status string, content_type string")
    out = refine.flag_pageviews(refine.enrich_hosts(df), _namespaces(spark)).orderBy("uri_path").collect()
    got = {r.uri_path: (r.is_pageview, r.is_redirect_to_pageview, r.pageview_info) for r in out}
    assert got["/wiki/C%2B%2B_(language)"][0] and got["/wiki/C%2B%2B_(language)"][2]["page_title"] == "C++_(language)"
    assert got["/wiki/C%2B%2B_(language)"][2]["project"] == "en.pedia"
    assert got["/wiki/Special:Search"][:2] == (False, False)
    assert got["/wiki/Old_name"][:2] == (False, True)
    assert got["/wiki/X"][:2] == (False, False)
    assert got["/api/rest_v1/page/mobile-html/A_B"][0]


def test_referrer_classes(spark):
    rows = [("-",), ("not a url",), ("https://en.m.pedia.example/wiki/A",), ("https://www.seekr.example/search?q=a",),
            ("https://de.books.example/wiki/B",), ("https://site.social.example/post/1",)]
    df = spark.createDataFrame([(r[0], "en.pedia.example") for r in rows], "referer string, uri_host string")
    out = refine.enrich_referrers(refine.enrich_hosts(df), _namespaces(spark)).collect()
    got = {r.referer: (r.referer_class, r.referer_name) for r in out}
    assert got["-"][0] == "none" and got["not a url"][0] == "unknown"
    assert got["https://en.m.pedia.example/wiki/A"][0] == "internal"
    assert got["https://www.seekr.example/search?q=a"] == ("external (search engine)", "Seekr")
    assert got["https://de.books.example/wiki/B"][0] == "external"
    assert got["https://site.social.example/post/1"][0] == "external (media sites)"


def _brute_paths(edges, nodes, roots, max_depth):
    parents = {}
    for c, p in edges:
        parents.setdefault(c, []).append(p)
    out = set()

    def walk(path):
        last = path[-1]
        if last in roots:
            out.add((path[0], last, len(path) - 1, tuple(path)))
            return
        if len(path) - 1 >= max_depth:
            return
        for p in parents.get(last, []):
            if p not in path:
                walk(path + [p])

    for n in nodes:
        walk([n])
    return out


def test_category_paths_match_brute_force_with_cycle(spark):
    edges = [(10, 5), (10, 6), (5, 1), (6, 1), (6, 7), (7, 6), (7, 2), (11, 10), (12, 12), (13, 14), (14, 13)]
    nodes = [1, 2, 5, 6, 7, 10, 11, 12, 13, 14]
    e = spark.createDataFrame(edges, "child bigint, parent bigint")
    n = spark.createDataFrame([(x,) for x in nodes], "node bigint")
    for depth in (2, 20):
        got = {(r.node, r.root, r.depth, tuple(r.path))
               for r in categories.category_paths(e, n, [1, 2], max_depth=depth).collect()}
        assert got == _brute_paths(edges, nodes, {1, 2}, depth)


def test_storage_usage_matches_brute_force(spark):
    inodes = [(0, None, "", True, 0, 0), (1, 0, "a", True, 0, 0), (2, 1, "b", True, 0, 0), (3, 2, "f1", False, 2, 100),
              (4, 1, "f2", False, 1, 50), (5, 0, "f3", False, 3, 300), (6, 0, "empty", True, 0, 0)]
    df = spark.createDataFrame(inodes, "id bigint, parent_id bigint, name string, is_dir boolean, blocks bigint, bytes bigint")
    got = {r.dir_id: (r.path, r.depth, r.files, r.bytes) for r in upkeep.storage_usage(df).collect()}
    assert got[0] == ("", 0, 3, 450)
    assert got[1] == ("/a", 1, 2, 150)
    assert got[2] == ("/a/b", 2, 1, 100)
    assert got[6] == ("/empty", 1, 0, 0)


def test_sanitize_keeps_hashes_and_nulls(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType()),
                           T.StructField("c", T.StructType([T.StructField("x", T.LongType()),
                                                            T.StructField("y", T.LongType())]))])
    df = spark.createDataFrame([(("keep-me", "secret", (1, 2)),)], T.StructType([T.StructField("e", schema)]))
    out = privacy.sanitize(df, "e", schema, {"a": "keep", "b": "hash", "c": {"x": "keep"}}, "s").first().e
    assert out.a == "keep-me" and out.b != "secret" and len(out.b) == 64 and out.c.x == 1 and out.c.y is None


def test_pseudonyms_link_only_within_a_period(spark):
    start = dt.datetime(2026, 1, 1)
    salts = privacy.period_salts(start, 2, 3, "k", spark)
    ev = spark.createDataFrame([(dt.datetime(2026, 1, 5), "1.2.3.4"), (dt.datetime(2026, 2, 20), "1.2.3.4"),
                                (dt.datetime(2026, 3, 2), "1.2.3.4"), (dt.datetime(2027, 1, 1), "1.2.3.4")],
                               "t timestamp, ip string")
    out = [r.ip for r in privacy.pseudonymize(ev, "t", ["ip"], salts, start, 2).orderBy("t").collect()]
    assert out[0] == out[1] and out[1] != out[2] and out[3] is None


def test_anomaly_flags_a_spike(spark):
    rows = [(dt.datetime(2026, 3, d, h), "m", 100.0 + (h % 3)) for d in range(1, 8) for h in range(24)]
    rows = [(t, m, 5000.0 if (t.day == 4 and t.hour == 12) else v) for t, m, v in rows]
    series = spark.createDataFrame(rows, "dt timestamp, metric string, value double")
    flagged = anomalies.flag_anomalies(series, 10.0).filter("is_anomaly").collect()
    assert [(r.dt.day, r.dt.hour) for r in flagged] == [(4, 12)]


def test_retention_boundary_and_refusal(spark):
    df = spark.createDataFrame([(2017, 9, 28, 23), (2017, 9, 29, 0)], "year int, month int, day int, hour int")
    at_midnight = {(r.day, r.hour): r.expired for r in upkeep.retention_report(df, dt.datetime(2017, 9, 29)).collect()}
    assert at_midnight == {(28, 23): True, (29, 0): False}
    before = {(r.day, r.hour): r.expired for r in upkeep.retention_report(df, dt.datetime(2017, 9, 28, 23)).collect()}
    assert before[(28, 23)] is False
    with pytest.raises(upkeep.UnsafeRetention):
        upkeep.retention_report(df, dt.datetime(2018, 9, 29), allowed_days=90)
