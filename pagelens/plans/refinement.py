"""Refinement jobs: each enrichment step on its own, the whole hourly job, subsets and the sampled cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.operators import refine
from pagelens.sources.tables import read_table

KEY = ["hostname", "sequence"]


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "webrequest_raw")


def flag_pageviews(spark: SparkSession, base: str) -> DataFrame:
    """Page-view and redirect flags, project, language variant and title of each raw request."""
    d = refine.flag_pageviews(refine.enrich_hosts(_raw(spark, base)), read_table(spark, base, "wiki_namespaces"))
    pi = F.col("pageview_info")
    return d.select(*KEY, "uri_host", "uri_path", "is_pageview", "is_redirect_to_pageview",
                    pi["project"].alias("project"), pi["language_variant"].alias("language_variant"),
                    pi["page_title"].alias("page_title"))


def parse_user_agents(spark: SparkSession, base: str) -> DataFrame:
    """Browser, OS, device and app fields, access method and agent type of each raw request."""
    d = refine.enrich_agents(refine.enrich_hosts(_raw(spark, base)))
    ua = F.col("user_agent_map")
    return d.select(*KEY, "user_agent", *[ua[f].alias(f) for f in
                                         ("browser_family", "browser_major", "device_family", "os_family",
                                          "os_major", "os_minor", "app_version")],
                    "access_method", "agent_type")


def classify_referrers(spark: SparkSession, base: str) -> DataFrame:
    """Referrer class, engine or site name, and referring wiki of each raw request."""
    d = refine.enrich_referrers(refine.enrich_hosts(_raw(spark, base)), read_table(spark, base, "wiki_namespaces"))
    return d.select(*KEY, "referer", "referer_class", "referer_name", "referer_wiki")


def refine_webrequest_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Raw log to refined requests: de-duplicated and enriched."""
    return refine.refine_requests(_raw(spark, base), read_table(spark, base, "geo_ranges"),
                                  read_table(spark, base, "country_info"), read_table(spark, base, "wiki_namespaces"))


def webrequest_subsets(spark: SparkSession, base: str) -> DataFrame:
    """Refined requests tagged by rules and copied into the subsets whose tags they carry."""
    tagged = refine.tag_requests(read_table(spark, base, "webrequest"))
    routed = refine.route_subsets(tagged)
    return routed.select("subset", *KEY, "year", "month", "day", "hour", "uri_host", "uri_path", "tags")


def sampled_webrequests(spark: SparkSession, base: str, one_in: int = 128) -> DataFrame:
    """A repeatable 1-in-``one_in`` sample of refined requests, flattened and counted per hour.

    The sample keeps a request when a hash of its (hostname, sequence) key
    falls in one of ``one_in`` buckets, so reruns pick the same requests.
    """
    wr = read_table(spark, base, "webrequest").filter(F.col("ts").isNotNull())
    sample = wr.filter(F.pmod(F.xxhash64("hostname", "sequence"), F.lit(one_in)) == 0)
    geo, ua = F.col("geocoded_data"), F.col("user_agent_map")
    return sample.groupBy(
        F.date_trunc("hour", "ts").alias("hour"), "webrequest_source", "uri_host", "http_method", "http_status",
        "cache_status", "content_type", "access_method", "agent_type", "is_pageview", "referer_class",
        geo["continent"].alias("continent"), geo["country_code"].alias("country_code"),
        ua["browser_family"].alias("browser_family"), ua["os_family"].alias("os_family"),
        ua["device_family"].alias("device_family"),
        F.col("x_analytics_map")["public_cloud"].alias("public_cloud"),
    ).agg(F.count(F.lit(1)).alias("hits"), F.sum("response_size").alias("response_size"))


WEBREQUEST_SUBSETS_SQL = """
WITH t AS (SELECT *, list_filter([
             CASE WHEN coalesce(is_pageview, false) THEN 'pageview' END,
             CASE WHEN coalesce(uri_path = '/w/api.php' OR uri_path LIKE '/api/rest_v1/%', false) THEN 'api' END,
             CASE WHEN coalesce(uri_host = 'data.kb.example', false) THEN 'kb' END,
             CASE WHEN coalesce(webrequest_source = 'upload', false) THEN 'media' END,
             CASE WHEN coalesce(uri_path LIKE '/beacon/%', false) THEN 'beacon' END], lambda x: x IS NOT NULL) AS tags
           FROM webrequest),
s AS (SELECT 'kb_pageviews' AS subset, * FROM t WHERE list_contains(tags, 'kb') AND list_contains(tags, 'pageview')
      UNION ALL SELECT 'api_requests', * FROM t WHERE list_contains(tags, 'api')
      UNION ALL SELECT 'beacons', * FROM t WHERE list_contains(tags, 'beacon'))
SELECT subset, hostname, sequence, year, month, day, hour, uri_host, uri_path, tags FROM s
"""

ORACLE = {"webrequest_subsets": WEBREQUEST_SUBSETS_SQL}


def _agent_sql() -> str:
    from pagelens.operators.rules import AGENT_FIELDS, AGENT_RULES, SPIDER_PATTERN
    ua = "coalesce(user_agent, '')"

    def value(pattern: str, v: str) -> str:
        if v.startswith("$"):
            return f"regexp_extract({ua}, '{pattern}', {int(v[1:])})"
        return f"'{v}'"

    rule = "CASE " + " ".join(f"WHEN regexp_matches({ua}, '{p}') THEN {i}" for i, (p, _) in enumerate(AGENT_RULES)) \
        + " ELSE -1 END"
    cols = []
    for f in AGENT_FIELDS:
        default = "'Other'" if f.endswith("family") else "'-'"
        cases = " ".join(f"WHEN r = {i} THEN {value(p, vals[f])}" for i, (p, vals) in enumerate(AGENT_RULES))
        cols.append(f"CASE {cases} ELSE {default} END AS {f}")
    return f"""
WITH a AS (SELECT *, {rule} AS r, list_contains(CASE WHEN len(string_split(lower(trim(uri_host)), '.')) >= 3
             THEN string_split(lower(trim(uri_host)), '.')[2:len(string_split(lower(trim(uri_host)), '.')) - 2]
             ELSE []::VARCHAR[] END, 'm') AS mob FROM webrequest_raw),
b AS (SELECT hostname, sequence, user_agent, {", ".join(cols)},
             CASE WHEN starts_with({ua}, 'PediaApp') THEN 'mobile app' WHEN mob THEN 'mobile web' ELSE 'desktop' END
               AS access_method, {ua} AS _ua FROM a)
SELECT hostname, sequence, user_agent, {", ".join(AGENT_FIELDS)}, access_method,
       CASE WHEN device_family = 'Spider' OR regexp_matches(_ua, '{SPIDER_PATTERN}') THEN 'spider' ELSE 'user' END
         AS agent_type
FROM b
"""


PARSE_USER_AGENTS_SQL = _agent_sql()

CLASSIFY_REFERRERS_SQL = """
WITH r AS (SELECT hostname, sequence, referer,
                  CASE WHEN len(string_split(lower(trim(uri_host)), '.')) >= 3
                       THEN string_split(lower(trim(uri_host)), '.')[-2] END AS fam,
                  nullif(lower(regexp_extract(referer, '^[a-zA-Z][a-zA-Z0-9+.-]*://([^/:?#]+)', 1)), '') AS h
           FROM webrequest_raw),
w AS (SELECT DISTINCT lower(hostname) AS wh, project_family AS wf FROM wiki_namespaces),
j AS (SELECT r.*, w.wh, w.wf FROM r LEFT JOIN w ON w.wh = replace(r.h, '.m.', '.')),
c AS (SELECT *, CASE WHEN regexp_matches(h, '(^|\\.)seekr\\.example$') THEN 'Seekr'
                     WHEN regexp_matches(h, '(^|\\.)duckling\\.example$') THEN 'Duckling'
                     WHEN regexp_matches(h, '(^|\\.)findit\\.example$') THEN 'Findit'
                     WHEN regexp_matches(h, '(^|\\.)lookup\\.example$') THEN 'Lookup' END AS engine,
                CASE WHEN regexp_matches(h, '(^|\\.)social\\.example$') THEN 'Social' END AS site FROM j),
k AS (SELECT *, CASE WHEN referer IS NULL OR referer = '-' OR referer = '' THEN 'none' WHEN h IS NULL THEN 'unknown'
                     WHEN wf IS NOT NULL AND wf = fam THEN 'internal' WHEN engine IS NOT NULL THEN 'external (search engine)'
                     WHEN site IS NOT NULL THEN 'external (media sites)' ELSE 'external' END AS referer_class FROM c)
SELECT hostname, sequence, referer, referer_class,
       CASE WHEN referer_class = 'external (search engine)' THEN engine
            WHEN referer_class = 'external (media sites)' THEN site ELSE 'none' END AS referer_name,
       CASE WHEN wh IS NOT NULL THEN regexp_replace(wh, '\\.[^.]*$', '') END AS referer_wiki
FROM k
"""

ORACLE["parse_user_agents"] = PARSE_USER_AGENTS_SQL
ORACLE["classify_referrers"] = CLASSIFY_REFERRERS_SQL

FLAG_PAGEVIEWS_SQL = """
WITH r AS (SELECT hostname, sequence, uri_host, uri_path, http_status, coalesce(content_type, '') AS ct,
                  coalesce(uri_path, '') AS p,
                  CASE WHEN lower(trim(uri_host)) IS NOT NULL AND lower(trim(uri_host)) <> '-'
                        AND len(string_split(lower(trim(uri_host)), '.')) >= 3
                       THEN string_split(lower(trim(uri_host)), '.') END AS parts
           FROM webrequest_raw),
w AS (SELECT DISTINCT lower(hostname) AS wh FROM wiki_namespaces),
j AS (SELECT r.*, w.wh IS NOT NULL AS known FROM r LEFT JOIN w ON w.wh = replace(lower(r.uri_host), '.m.', '.')),
f AS (SELECT *, starts_with(p, '/wiki/') AND NOT starts_with(p, '/wiki/Special:') AS article,
                starts_with(p, '/api/rest_v1/page/mobile-html/') AS app FROM j),
g AS (SELECT *, coalesce(known AND ((article AND starts_with(ct, 'text/html') AND http_status IN ('200', '304'))
                                  OR (app AND http_status = '200')), false) AS is_pageview,
                coalesce(known AND article AND http_status IN ('301', '302'), false) AS is_redirect_to_pageview,
                CASE WHEN article THEN substr(p, 7) WHEN app THEN substr(p, 31) END AS raw FROM f)
SELECT hostname, sequence, uri_host, uri_path, is_pageview, is_redirect_to_pageview,
       CASE WHEN is_pageview OR is_redirect_to_pageview THEN parts[1] || '.' || parts[-2] END AS project,
       CASE WHEN is_pageview OR is_redirect_to_pageview THEN 'default' END AS language_variant,
       CASE WHEN (is_pageview OR is_redirect_to_pageview)
                 AND NOT regexp_matches(raw, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
            THEN replace(url_decode(replace(raw, '+', '%2B')), ' ', '_') END AS page_title
FROM g
"""

ORACLE["flag_pageviews"] = FLAG_PAGEVIEWS_SQL
