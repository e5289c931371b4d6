"""Jobs over refined requests: actors, page-view counts, devices, media and service metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.operators import actors, devices, media, publish, service, traffic
from pagelens.sources.tables import read_table

API_PREFIXES = {"rest": "/api/rest_v1/", "action": "/w/api.php"}


def _wr(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "webrequest")


def pageview_hourly_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Hourly page views by project, title, page, access, agent, referrer, geography and agent map."""
    return traffic.pageviews_hourly(_wr(spark, base))


def actor_metrics_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Per actor and hour, user page-view activity measures."""
    return actors.actor_metrics(_wr(spark, base))


def actor_metrics_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Each actor's activity over the 24 hours ending at each hour."""
    return actors.actor_rollup(actors.actor_metrics(_wr(spark, base)))


def actor_labels_hourly(spark: SparkSession, base: str) -> DataFrame:
    """User, automated or unclassified label of each actor and hour."""
    return actors.label_actors(actors.actor_rollup(actors.actor_metrics(_wr(spark, base))))


def pageview_actor_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Page views with automated actors relabelled; the base of all page-view counts."""
    wr = _wr(spark, base)
    labels = actors.label_actors(actors.actor_rollup(actors.actor_metrics(wr)))
    return actors.actor_pageviews(wr, labels).select("hostname", "sequence", "year", "month", "day", "hour",
                                                     "agent_type")


def actor_signatures(spark: SparkSession, base: str) -> DataFrame:
    """Requests with per-domain and per-family actor hashes."""
    out = actors.signatures(_wr(spark, base))
    return out.select("hostname", "sequence", "year", "month", "day", "hour", "actor_signature",
                      "actor_signature_per_project_family")


def unique_devices_per_domain_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily unique devices per domain and country."""
    return devices.unique_devices_by_domain(_wr(spark, base), read_table(spark, base, "country_info"))


def unique_devices_per_family_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily unique devices per project family and country."""
    return devices.unique_devices_by_family(_wr(spark, base), read_table(spark, base, "country_info"))


def unique_devices_archive(spark: SparkSession, base: str, minimum: int = 1000) -> DataFrame:
    """Daily unique devices per domain over all countries, at or above the minimum."""
    return devices.release_totals(unique_devices_per_domain_daily(spark, base), "domain", minimum)


def unique_devices_cube(spark: SparkSession, base: str, minimum: int = 1000) -> DataFrame:
    """Per-country unique-device rows of domains whose daily total reaches the minimum."""
    return devices.cube_rows(unique_devices_per_domain_daily(spark, base), "domain", minimum)


def unique_devices_serving(spark: SparkSession, base: str, minimum: int = 1000) -> DataFrame:
    """Unique devices per project and site with all-sites totals and family rows."""
    return devices.serving_rows(unique_devices_per_domain_daily(spark, base),
                                unique_devices_per_family_daily(spark, base), minimum)


def unique_devices_date_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Daily unique-device rows rewritten to one date column."""
    return devices.date_layout(unique_devices_per_domain_daily(spark, base))


def mobile_app_uniques(spark: SparkSession, base: str) -> DataFrame:
    """Daily distinct app installs per platform."""
    return devices.app_uniques(_wr(spark, base))


def useragent_entropy(spark: SparkSession, base: str) -> DataFrame:
    """Hourly entropy of OS, browser and device family of user page views."""
    return traffic.useragent_entropy(_wr(spark, base))


def banner_activity_minutely(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute banner impressions by campaign parameters, normalized by sample rate."""
    return traffic.banner_activity(_wr(spark, base))


def interlanguage_navigation_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily views reached from another language edition of the same family."""
    return traffic.language_switches(_wr(spark, base))


def app_session_metrics_weekly(spark: SparkSession, base: str, start: str = "2026-03-01",
                               end: str = "2026-03-08") -> DataFrame:
    """App reading-session distributions per OS over a 7-day window."""
    return traffic.app_session_metrics(_wr(spark, base), start, end)


def top_articles_by_country_daily(spark: SparkSession, base: str, n: int = 1000, min_actors: int = 1000,
                                  denied: list[tuple[str, str]] | None = None) -> DataFrame:
    """Daily top articles per country and access with a minimum of distinct actors."""
    d = spark.createDataFrame(denied, "project string, article string") if denied else None
    return publish.top_articles_by_country(_wr(spark, base), read_table(spark, base, "country_info"), n,
                                           min_actors, d)


def mediacounts_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Per media file and hour, request and byte counts by kind, size band and referrer."""
    return media.media_counts(_wr(spark, base))


def mediacounts_daily_archive(spark: SparkSession, base: str) -> DataFrame:
    """Daily sums of the hourly media counts in the archive layout."""
    return media.media_counts_daily(media.media_counts(_wr(spark, base)))


def mediarequest_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly media requests by file, class, type, transcoding, agent and referrer."""
    return media.media_requests(_wr(spark, base))


def mediarequest_per_file_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily spider and user media requests per file and referrer."""
    return media.media_per_file(media.media_requests(_wr(spark, base)))


def mediarequest_per_referer(spark: SparkSession, base: str) -> DataFrame:
    """Daily media requests for every subset of referrer, class and agent."""
    return media.media_per_referer(media.media_requests(_wr(spark, base)))


def mediarequest_top_files(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    """Daily top media files by user requests per referrer and class subset."""
    return media.media_top_files(media.media_requests(_wr(spark, base)), n)


def mediarequest_backfill(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    """Top files rebuilt from the wide hourly media counts (no agent split)."""
    rows = media.media_backfill(media.media_counts(_wr(spark, base)))
    return media.media_top_files(rows, n, agent_type=None)


def api_request_counts(spark: SparkSession, base: str) -> DataFrame:
    """Hourly request counts of the REST and action API prefixes."""
    return service.api_request_counts(_wr(spark, base), API_PREFIXES)


def endpoint_usage_hourly(spark: SparkSession, base: str, prefix: str = "/api/rest_v1/metrics/") -> DataFrame:
    """Hourly requests under the metrics API prefix."""
    return service.endpoint_usage(_wr(spark, base), prefix)


def kb_reliability_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Daily reliability figures of the knowledge-base site."""
    return service.reliability_metrics(_wr(spark, base))


def entity_export_format_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Daily entity-export responses by agent type and format."""
    return service.export_format_metrics(_wr(spark, base))


def placeholder_page_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Daily hits of the topic placeholder page."""
    return service.placeholder_metrics(_wr(spark, base))


def schema_namespace_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Daily entity-schema page views and schema-text hits."""
    return service.schema_page_metrics(_wr(spark, base))


def office_site_daily_extract(spark: SparkSession, base: str, host: str = "office.staff.example") -> DataFrame:
    """Daily minimal request log of the private office site."""
    return service.site_extract(_wr(spark, base), host)


# DuckDB statements stating what the jobs above return.

def _param_sql(key: str, q: str = "uri_query") -> str:
    """First value of a query parameter, URL-decoded (a '+' stays a '+')."""
    return (f"CASE WHEN regexp_matches(regexp_replace({q}, '^\\?', ''), '(^|&){key}=') THEN "
            f"url_decode(replace(regexp_extract(regexp_replace({q}, '^\\?', ''), '(?:^|&){key}=([^&]*)', 1), '+', '%2B')) END")


_HOST_SQL = "nullif(lower(regexp_extract({c}, '^[a-zA-Z][a-zA-Z0-9+.-]*://([^/:?#]+)', 1)), '')"
_PATH_SQL = "regexp_extract({c}, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*(/[^?#]*)', 1)"

PAGEVIEW_HOURLY_AGGREGATE_SQL = """
SELECT year, month, day, hour, pageview_info['project'] AS project, pageview_info['language_variant'] AS language_variant,
       pageview_info['page_title'] AS page_title, page_id, namespace_id, access_method, agent_type, referer_class,
       geocoded_data['continent'] AS continent, geocoded_data['country_code'] AS country_code,
       geocoded_data['country'] AS country, geocoded_data['subdivision'] AS subdivision, geocoded_data['city'] AS city,
       user_agent_map, count(*) AS view_count
FROM webrequest WHERE is_pageview AND pageview_info['project'] IS NOT NULL AND pageview_info['project'] <> ''
GROUP BY ALL
"""

_POPULATION_SQL = """webrequest_source = 'text' AND is_pageview AND agent_type = 'user'
  AND (user_agent IS NULL OR NOT contains(user_agent, 'weblight'))
  AND pageview_info['project'] IS NOT NULL AND pageview_info['project'] <> ''"""

ACTOR_METRICS_HOURLY_SQL = f"""
WITH a AS (
  SELECT ip, user_agent, accept_language, lower(uri_host) AS domain, year, month, day, hour,
         min(ts) AS first_interaction_dt, max(ts) AS last_interaction_dt, count(*) AS pageview_count,
         sum(coalesce(try_cast(x_analytics_map['nocookies'] AS BIGINT), 0)) AS nocookies,
         max(length(user_agent)) AS user_agent_length,
         count(DISTINCT pageview_info['page_title']) AS distinct_pages_visited_count
  FROM webrequest WHERE {_POPULATION_SQL} GROUP BY ALL)
SELECT ip, user_agent, accept_language, domain, year, month, day, hour, first_interaction_dt, last_interaction_dt,
       pageview_count,
       CASE WHEN floor(epoch(last_interaction_dt)) - floor(epoch(first_interaction_dt)) <> 0 THEN
         CAST(trunc(pageview_count / (floor(epoch(last_interaction_dt)) - floor(epoch(first_interaction_dt))) * 60) AS INTEGER)
       END AS pageview_rate_per_min,
       nocookies, user_agent_length, distinct_pages_visited_count
FROM a
"""

ACTOR_METRICS_ROLLUP_SQL = f"""
WITH m AS (SELECT *, make_timestamp(year, month, day, hour, 0, 0) AS h0 FROM ({ACTOR_METRICS_HOURLY_SQL})),
hrs AS (SELECT DISTINCT h0 AS t FROM m),
a AS (
  SELECT ip, user_agent, accept_language, domain, t, min(first_interaction_dt) AS first_interaction_dt,
         max(last_interaction_dt) AS last_interaction_dt, sum(pageview_count) AS pageview_count,
         sum(nocookies) AS nocookies, max(user_agent_length) AS user_agent_length,
         avg(distinct_pages_visited_count) AS avg_distinct_pages_visited_count,
         count(*) FILTER (WHERE distinct_pages_visited_count >= 1) AS hours_with_pageviews
  FROM m JOIN hrs ON m.h0 > hrs.t - INTERVAL 24 HOUR AND m.h0 <= hrs.t GROUP BY ALL)
SELECT ip, user_agent, accept_language, domain, year(t) AS year, month(t) AS month, day(t) AS day, hour(t) AS hour,
       first_interaction_dt, last_interaction_dt, pageview_count,
       CASE WHEN floor(epoch(last_interaction_dt)) - floor(epoch(first_interaction_dt)) <> 0 THEN
         CAST(trunc(pageview_count / (floor(epoch(last_interaction_dt)) - floor(epoch(first_interaction_dt))) * 60) AS INTEGER)
       END AS pageview_rate_per_min,
       nocookies, user_agent_length, avg_distinct_pages_visited_count, hours_with_pageviews
FROM a
"""

ACTOR_LABELS_SQL = f"""
WITH r AS ({ACTOR_METRICS_ROLLUP_SQL}),
l AS (SELECT *, CASE
    WHEN coalesce(pageview_count < 10, false) THEN 'user|1-low_pageview_count'
    WHEN coalesce(pageview_count > 800, false) THEN 'automated|2-high_pageview_count'
    WHEN coalesce(pageview_rate_per_min >= 30, false) THEN 'automated|3-high_rate'
    WHEN coalesce(nocookies > 10 AND pageview_count > 100
                  AND avg_distinct_pages_visited_count * hours_with_pageviews / pageview_count < 0.2, false)
      THEN 'automated|4-low_distinct_pages'
    WHEN coalesce(user_agent_length > 400 OR user_agent_length < 25, false) THEN 'automated|5-odd_agent_length'
    WHEN coalesce(pageview_rate_per_min = 0, false) THEN 'user|6-zero_rate'
    ELSE 'unclassified|7-default' END AS lr FROM r)
SELECT ip, user_agent, accept_language, domain, year, month, day, hour, split_part(lr, '|', 1) AS label,
       split_part(lr, '|', 2) AS label_reason FROM l
"""

PAGEVIEW_ACTOR_SQL = f"""
WITH l AS (SELECT DISTINCT ip, user_agent, accept_language, domain, year, month, day, hour
           FROM ({ACTOR_LABELS_SQL}) WHERE label = 'automated'),
w AS (SELECT *, {_POPULATION_SQL} AS in_pop, lower(uri_host) AS domain FROM webrequest WHERE is_pageview)
SELECT w.hostname, w.sequence, w.year, w.month, w.day, w.hour,
       CASE WHEN w.in_pop AND l.year IS NOT NULL THEN 'automated' ELSE w.agent_type END AS agent_type
FROM w LEFT JOIN l ON w.ip IS NOT DISTINCT FROM l.ip AND w.user_agent IS NOT DISTINCT FROM l.user_agent
  AND w.accept_language IS NOT DISTINCT FROM l.accept_language AND w.domain IS NOT DISTINCT FROM l.domain
  AND w.year = l.year AND w.month = l.month AND w.day = l.day AND w.hour = l.hour
"""


def _uniques_sql(group: str, group_expr: str, cookie: str) -> str:
    return f"""
WITH r AS (
  SELECT year, month, day, {group_expr} AS {group}, geocoded_data['country_code'] AS country_code, ip, user_agent,
         accept_language, CASE WHEN length(x_analytics_map['{cookie}']) = 11
                               THEN CAST(try_strptime(x_analytics_map['{cookie}'], '%d-%b-%Y') AS DATE) END AS la,
         x_analytics_map['nocookies'] AS nc
  FROM webrequest WHERE is_pageview AND agent_type = 'user' AND x_analytics_map IS NOT NULL),
a AS (SELECT year, month, day, {group}, country_code, ip, user_agent, accept_language,
             count(*) FILTER (WHERE (la IS NULL AND nc IS NULL) OR la < make_date(year, month, day)) AS u,
             count(*) FILTER (WHERE nc IS NOT NULL) AS n FROM r GROUP BY ALL),
k AS (SELECT year, month, day, {group}, country_code, sum(u) AS uniques_underestimate,
             count(*) FILTER (WHERE n = 1) AS uniques_offset FROM a GROUP BY ALL)
SELECT year, month, day, {group}, coalesce(c.country_name, '(missing country name)') AS country, k.country_code,
       uniques_underestimate, uniques_offset, uniques_underestimate + uniques_offset AS uniques_estimate
FROM k LEFT JOIN country_info c ON c.country_code = k.country_code
"""


UNIQUES_DOMAIN_SQL = _uniques_sql("domain", "lower(uri_host)", "Last-Access")
UNIQUES_FAMILY_SQL = _uniques_sql("project_family", "normalized_host.project_family", "Last-Access-Global")

UNIQUES_ARCHIVE_SQL = f"""
SELECT year, month, day, domain, sum(uniques_underestimate) AS uniques_underestimate,
       sum(uniques_offset) AS uniques_offset, sum(uniques_estimate) AS uniques_estimate
FROM ({UNIQUES_DOMAIN_SQL}) GROUP BY ALL HAVING sum(uniques_estimate) >= 1000
"""

UNIQUES_CUBE_SQL = f"""
SELECT year, month, day, domain, country, country_code, uniques_underestimate, uniques_offset, uniques_estimate
FROM (SELECT *, sum(uniques_estimate) OVER (PARTITION BY year, month, day, domain) AS t FROM ({UNIQUES_DOMAIN_SQL}))
WHERE t >= 1000
"""

UNIQUES_SERVING_SQL = f"""
WITH d AS (SELECT year, month, day, domain, sum(uniques_estimate) AS e, sum(uniques_offset) AS o,
                  sum(uniques_underestimate) AS u FROM ({UNIQUES_DOMAIN_SQL}) GROUP BY ALL),
s AS (SELECT year, month, day,
             CASE WHEN regexp_full_match(domain, '[^.]+\\.m\\.[^.]+\\.[^.]+')
                  THEN regexp_replace(domain, '^([^.]+)\\.m\\.([^.]+)\\.[^.]+$', '\\1.\\2')
                  ELSE regexp_replace(domain, '\\.[^.]*$', '') END AS project,
             CASE WHEN regexp_full_match(domain, '[^.]+\\.m\\.[^.]+\\.[^.]+') THEN 'mobile-site' ELSE 'desktop-site' END
               AS access_site, sum(e) AS e, sum(o) AS o, sum(u) AS u FROM d GROUP BY ALL HAVING sum(e) > 1000),
f AS (SELECT year, month, day, 'all-' || project_family || '-projects' AS project, 'all-sites' AS access_site,
             sum(uniques_estimate) AS e, sum(uniques_offset) AS o, sum(uniques_underestimate) AS u
      FROM ({UNIQUES_FAMILY_SQL}) GROUP BY year, month, day, project_family HAVING sum(uniques_estimate) > 1000)
SELECT year, month, day, project, access_site, e AS devices, o AS offset, u AS underestimate FROM s
UNION ALL
SELECT year, month, day, project, 'all-sites', sum(e), sum(o), sum(u) FROM s GROUP BY year, month, day, project
UNION ALL
SELECT year, month, day, project, access_site, e, o, u FROM f
"""

UNIQUES_BACKFILL_SQL = f"""
SELECT make_date(year, month, day) AS day, domain, country, country_code, uniques_underestimate, uniques_offset,
       uniques_estimate FROM ({UNIQUES_DOMAIN_SQL})
"""

MOBILE_APP_UNIQUES_SQL = f"""
SELECT CAST(ts AS DATE) AS date,
       CASE WHEN contains(user_agent, 'iOS') OR contains(user_agent, 'iPhone') THEN 'iOS' ELSE 'Android' END AS platform,
       count(DISTINCT coalesce(x_analytics_map['app_uuid'], {_param_sql('appInstallID')})) AS unique_count
FROM webrequest WHERE access_method = 'mobile app' AND starts_with(uri_path, '/api/rest_v1/page/') AND ts IS NOT NULL
  AND coalesce(x_analytics_map['app_uuid'], {_param_sql('appInstallID')}) IS NOT NULL
GROUP BY ALL
"""

USERAGENT_ENTROPY_SQL = """
WITH r AS (SELECT year, month, day, hour, user_agent_map['os_family'] AS o, user_agent_map['browser_family'] AS b,
                  user_agent_map['device_family'] AS d FROM webrequest WHERE is_pageview AND agent_type = 'user'),
s AS (SELECT year, month, day, hour, 'os_family' AS dimension, [o] AS v FROM r
      UNION ALL SELECT year, month, day, hour, 'browser_family', [b] FROM r
      UNION ALL SELECT year, month, day, hour, 'device_family', [d] FROM r
      UNION ALL SELECT year, month, day, hour, 'combined', [o, b, d] FROM r),
c AS (SELECT year, month, day, hour, dimension, v, count(*) AS c FROM s GROUP BY ALL)
SELECT year, month, day, hour, dimension, log2(sum(c)) - sum(c * log2(c)) / sum(c) AS entropy FROM c GROUP BY ALL
"""

BANNER_ACTIVITY_SQL = f"""
WITH r AS (SELECT *, try_cast({_param_sql('recordImpressionSampleRate')} AS DOUBLE) AS rate FROM webrequest
           WHERE uri_path = '/beacon/impression' AND agent_type = 'user')
SELECT date_trunc('minute', ts) AS minute, {_param_sql('campaign')} AS campaign, {_param_sql('banner')} AS banner,
       {_param_sql('project')} AS project, {_param_sql('uselang')} AS uselang, {_param_sql('bucket')} AS bucket,
       {_param_sql('anonymous')} AS anonymous, {_param_sql('statusCode')} AS status_code,
       {_param_sql('result')} AS result, {_param_sql('device')} AS device, {_param_sql('reason')} AS reason,
       {_param_sql('region')} AS region,
       {_param_sql('country')} = geocoded_data['country_code'] AS country_matches_geocode,
       count(*) AS request_count, CAST(trunc(sum(1.0 / rate)) AS BIGINT) AS normalized_request_count
FROM r WHERE {_param_sql('debug')} = 'false' AND rate > 0 AND NOT isnan(rate) AND NOT isinf(rate)
GROUP BY ALL
"""

INTERLANGUAGE_SQL = f"""
WITH r AS (SELECT CAST(ts AS DATE) AS date, lower(normalized_host.project_family) AS project_family,
                  lower(normalized_host.project) AS current_project, {_HOST_SQL.format(c='referer')} AS h,
                  {_PATH_SQL.format(c='referer')} AS p
           FROM webrequest WHERE is_pageview AND agent_type = 'user' AND ts IS NOT NULL),
k AS (SELECT *, string_split(h, '.') AS parts FROM r WHERE h IS NOT NULL AND len(string_split(h, '.')) = 3
        AND starts_with(p, '/wiki/'))
SELECT date, project_family, current_project, parts[1] AS previous_project, count(*) AS navigation_count
FROM k WHERE parts[2] = project_family AND parts[1] <> current_project GROUP BY ALL
"""

APP_SESSION_SQL = """
WITH r AS (SELECT x_analytics_map['app_uuid'] AS u, ts,
                  CASE WHEN contains(user_agent, 'iOS') OR contains(user_agent, 'iPhone') THEN 'iOS' ELSE 'Android' END AS o
           FROM webrequest WHERE access_method = 'mobile app' AND is_pageview AND ts IS NOT NULL
             AND x_analytics_map['app_uuid'] IS NOT NULL
             AND ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-08 00:00:00+00'),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY u ORDER BY ts) IS NULL
                       OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY u ORDER BY ts)) > 1800000000 THEN 1 ELSE 0 END AS n
      FROM r),
s1 AS (SELECT *, sum(n) OVER (PARTITION BY u ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid,
              first_value(o) OVER (PARTITION BY u ORDER BY ts, o) AS os FROM g),
s AS (SELECT u, os, sid, count(*) AS views, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0 AS len FROM s1 GROUP BY ALL),
v AS (SELECT os, 'sessions_per_user' AS metric, CAST(count(*) AS DOUBLE) AS v FROM s GROUP BY u, os
      UNION ALL SELECT os, 'pageviews_per_session', CAST(views AS DOUBLE) FROM s
      UNION ALL SELECT os, 'session_length_seconds', len FROM s)
SELECT os, metric, count(*) AS n, min(v) AS min, max(v) AS max,
       list_sort(list(v))[CAST(ceil(count(*) * 0.5) AS INTEGER)] AS p50,
       list_sort(list(v))[CAST(ceil(count(*) * 0.9) AS INTEGER)] AS p90,
       list_sort(list(v))[CAST(ceil(count(*) * 0.99) AS INTEGER)] AS p99
FROM v GROUP BY ALL
"""

TOP_ARTICLES_BY_COUNTRY_SQL = """
WITH r AS (SELECT year, month, day, geocoded_data['country_code'] AS country_code, access_method,
                  pageview_info['project'] AS project, pageview_info['page_title'] AS article,
                  (ip, user_agent, accept_language, lower(uri_host)) AS actor
           FROM webrequest WHERE is_pageview AND agent_type = 'user' AND pageview_info['project'] IS NOT NULL
             AND pageview_info['page_title'] IS NOT NULL AND pageview_info['page_title'] <> '-'),
f AS (SELECT * FROM r WHERE country_code IS NOT NULL AND country_code <> '--'
        AND country_code NOT IN (SELECT country_code FROM country_info WHERE is_protected)),
s AS (SELECT year, month, day, country_code, access_method AS access, project, article, count(*) AS views,
             count(DISTINCT actor) AS actors FROM f GROUP BY ALL
      UNION ALL
      SELECT year, month, day, country_code, 'all-access', project, article, count(*), count(DISTINCT actor) FROM f GROUP BY ALL),
k AS (SELECT *, rank() OVER (PARTITION BY year, month, day, country_code, access ORDER BY views DESC) AS rank,
             count(*) OVER (PARTITION BY year, month, day, country_code, access, views) AS ties
      FROM s WHERE actors > 1000)
SELECT year, month, day, country_code, access, project, article, CAST(ceil(views / 100) * 100 AS BIGINT) AS views_ceil, rank
FROM k WHERE rank + ties - 1 <= 1000
"""

_MEDIA_ROWS_SQL = """
WITH r0 AS (SELECT *, regexp_extract(uri_path, '^/media/[^/]+/(?:(thumb|transcoded)/)?(?:[^/]+/[^/]+/)?([^/]+)(?:/([^/]*))?$', 1) AS k,
                   regexp_extract(uri_path, '^/media/[^/]+/(?:(thumb|transcoded)/)?(?:[^/]+/[^/]+/)?([^/]+)(?:/([^/]*))?$', 2) AS b,
                   regexp_extract(uri_path, '^/media/[^/]+/(?:(thumb|transcoded)/)?(?:[^/]+/[^/]+/)?([^/]+)(?:/([^/]*))?$', 3) AS dv
            FROM webrequest
            WHERE uri_host = 'upload.media.example' AND starts_with(uri_path, '/media/')
              AND (http_status = '200' OR coalesce(http_status = '206' AND starts_with(range, 'bytes=0-') AND range <> 'bytes=0-0', false))),
mr AS (SELECT *, url_decode(replace(b, '+', '%2B')) AS base_name, CASE WHEN k = '' THEN 'original' ELSE k END AS kind,
              CASE WHEN k = 'thumb' THEN try_cast(regexp_extract(dv, '([0-9]+)px-', 1) AS INTEGER) END AS w,
              CASE WHEN k = 'transcoded' THEN try_cast(regexp_extract(dv, '\\.([0-9]+)p\\.[^.]+$', 1) AS INTEGER) END AS h,
              lower(regexp_extract(url_decode(replace(b, '+', '%2B')), '\\.([^.]+)$', 1)) AS file_type
       FROM r0),
m AS (SELECT *, CASE WHEN file_type IN ('jpg', 'jpeg', 'png', 'gif', 'svg', 'tif', 'tiff', 'webp') THEN 'image'
                     WHEN file_type IN ('ogg', 'oga', 'mp3', 'wav', 'flac') THEN 'audio'
                     WHEN file_type IN ('webm', 'ogv', 'mp4') THEN 'video'
                     WHEN file_type IN ('pdf', 'djvu') THEN 'document' ELSE 'other' END AS media_classification
      FROM mr)
"""

MEDIACOUNTS_HOURLY_SQL = _MEDIA_ROWS_SQL + """
SELECT year, month, day, hour, base_name, sum(response_size) AS total_bytes, count(*) AS total,
  count(*) FILTER (WHERE kind = 'original') AS original,
  count(*) FILTER (WHERE kind = 'transcoded' AND h IS NULL) AS transcoded_audio,
  count(*) FILTER (WHERE kind = 'thumb' AND w < 200) AS image_0_199,
  count(*) FILTER (WHERE kind = 'thumb' AND w BETWEEN 200 AND 399) AS image_200_399,
  count(*) FILTER (WHERE kind = 'thumb' AND w BETWEEN 400 AND 599) AS image_400_599,
  count(*) FILTER (WHERE kind = 'thumb' AND w BETWEEN 600 AND 799) AS image_600_799,
  count(*) FILTER (WHERE kind = 'thumb' AND w BETWEEN 800 AND 999) AS image_800_999,
  count(*) FILTER (WHERE kind = 'thumb' AND w >= 1000) AS image_1000,
  count(*) FILTER (WHERE kind = 'transcoded' AND h < 240) AS video_0_239,
  count(*) FILTER (WHERE kind = 'transcoded' AND h BETWEEN 240 AND 479) AS video_240_479,
  count(*) FILTER (WHERE kind = 'transcoded' AND h >= 480) AS video_480,
  count(*) FILTER (WHERE referer_class = 'internal') AS referer_internal,
  count(*) FILTER (WHERE starts_with(referer_class, 'external')) AS referer_external,
  count(*) FILTER (WHERE referer_class IS NULL OR (referer_class <> 'internal' AND NOT starts_with(referer_class, 'external')))
    AS referer_unknown
FROM m GROUP BY ALL
"""

MEDIACOUNTS_DAILY_SQL = f"""
SELECT year, month, day, base_name, sum(total_bytes) AS total_bytes, sum(total) AS total, sum(original) AS original,
       sum(image_0_199) AS image_0_199, sum(image_1000) AS image_1000, sum(video_0_239) AS video_0_239,
       sum(video_480) AS video_480, sum(referer_internal) AS referer_internal, sum(referer_external) AS referer_external,
       sum(referer_unknown) AS referer_unknown, '-' AS reserved_1, '-' AS reserved_2, '-' AS reserved_3,
       '-' AS reserved_4, '-' AS reserved_5, '-' AS reserved_6
FROM ({MEDIACOUNTS_HOURLY_SQL}) GROUP BY year, month, day, base_name
"""

MEDIAREQUEST_HOURLY_SQL = _MEDIA_ROWS_SQL + f"""
SELECT year, month, day, hour, base_name, media_classification, file_type,
       CASE WHEN kind = 'thumb' THEN 'image_' || CAST(w AS VARCHAR)
            WHEN kind = 'transcoded' THEN CASE WHEN h IS NOT NULL THEN 'video_' || CAST(h AS VARCHAR) ELSE 'audio' END
            ELSE 'original' END AS transcoding,
       agent_type,
       CASE WHEN referer_class = 'internal' THEN {_HOST_SQL.format(c='referer')} ELSE referer_class END AS referer,
       count(*) AS request_count, sum(response_size) AS total_bytes
FROM m GROUP BY ALL
"""

MEDIAREQUEST_PER_FILE_SQL = f"""
WITH h AS ({MEDIAREQUEST_HOURLY_SQL})
SELECT year, month, day, base_name, referer, coalesce(sum(request_count) FILTER (WHERE agent_type = 'spider'), 0) AS spider,
       coalesce(sum(request_count) FILTER (WHERE agent_type = 'user'), 0) AS user, 'daily' AS granularity FROM h GROUP BY ALL
UNION ALL
SELECT year, month, day, base_name, 'all-referers', coalesce(sum(request_count) FILTER (WHERE agent_type = 'spider'), 0),
       coalesce(sum(request_count) FILTER (WHERE agent_type = 'user'), 0), 'daily' FROM h GROUP BY year, month, day, base_name
"""

MEDIAREQUEST_PER_REFERER_SQL = f"""
SELECT year, month, day,
       CASE WHEN grouping(referer) = 1 THEN 'all-referers' ELSE referer END AS referer,
       CASE WHEN grouping(media_classification) = 1 THEN 'all-media-types' ELSE media_classification END AS media_classification,
       CASE WHEN grouping(agent_type) = 1 THEN 'all-agents' ELSE agent_type END AS agent_type,
       sum(request_count) AS requests
FROM ({MEDIAREQUEST_HOURLY_SQL})
GROUP BY GROUPING SETS ((year, month, day, referer, media_classification, agent_type), (year, month, day, referer, media_classification),
  (year, month, day, referer, agent_type), (year, month, day, media_classification, agent_type), (year, month, day, referer),
  (year, month, day, media_classification), (year, month, day, agent_type), (year, month, day))
"""

MEDIAREQUEST_TOP_FILES_SQL = f"""
WITH s AS (
  SELECT year, month, day, base_name,
         CASE WHEN grouping(referer) = 1 THEN 'all-referers' ELSE referer END AS referer,
         CASE WHEN grouping(media_classification) = 1 THEN 'all-media-types' ELSE media_classification END AS media_classification,
         sum(request_count) AS requests
  FROM ({MEDIAREQUEST_HOURLY_SQL}) WHERE agent_type = 'user'
  GROUP BY GROUPING SETS ((year, month, day, base_name, referer, media_classification), (year, month, day, base_name, referer),
    (year, month, day, base_name, media_classification), (year, month, day, base_name))),
k AS (SELECT *, rank() OVER (PARTITION BY year, month, day, referer, media_classification ORDER BY requests DESC) AS rank,
             count(*) OVER (PARTITION BY year, month, day, referer, media_classification, requests) AS ties FROM s)
SELECT year, month, day, referer, media_classification, base_name, requests, rank FROM k WHERE rank + ties - 1 <= 1000
"""

API_REQUEST_COUNTS_SQL = """
WITH w AS (SELECT year, month, day, hour, count(*) FILTER (WHERE starts_with(uri_path, '/api/rest_v1/')) AS rest,
                  count(*) FILTER (WHERE starts_with(uri_path, '/w/api.php')) AS action FROM webrequest GROUP BY ALL)
UNPIVOT w ON rest, action INTO NAME metric VALUE value
"""

ENDPOINT_USAGE_SQL = """
SELECT year, month, day, hour, cache_status, http_status, http_method, response_size, uri_host, uri_path,
       count(*) AS request_count
FROM webrequest WHERE starts_with(uri_path, '/api/rest_v1/metrics/') GROUP BY ALL
"""

KB_RELIABILITY_SQL = """
WITH r AS (SELECT CAST(ts AS DATE) AS day, *,
                  CASE WHEN is_pageview THEN 'pageview' WHEN starts_with(uri_path, '/wiki/Special:EntityData/') THEN 'entity_data'
                       WHEN uri_path = '/w/api.php' THEN 'api' ELSE 'other' END AS cat,
                  CASE WHEN coalesce(starts_with(cache_status, 'hit'), false) THEN 'hit' ELSE 'miss' END AS outcome
           FROM webrequest WHERE uri_host = 'data.kb.example' AND ts IS NOT NULL),
p AS (SELECT day, CAST(response_size AS DOUBLE) AS v FROM r
      WHERE is_pageview AND http_status = '200' AND namespace_id IN (0, 120, 146) AND response_size IS NOT NULL),
f AS (SELECT day, time_firstbyte * 1000 AS v FROM r
      WHERE is_pageview AND namespace_id IN (0, 120) AND cache_status IN ('miss', 'pass') AND time_firstbyte IS NOT NULL),
med AS (SELECT day, 'median_payload' AS metric, list_sort(list(v))[CAST(ceil(count(*) / 2) AS INTEGER)] AS value
        FROM p GROUP BY day
        UNION ALL
        SELECT day, 'median_firstbyte_ms', list_sort(list(v))[CAST(ceil(count(*) / 2) AS INTEGER)] FROM f GROUP BY day),
cats AS (SELECT unnest(['pageview', 'entity_data', 'api', 'other']) AS cat),
outs AS (SELECT unnest(['hit', 'miss']) AS outcome),
days AS (SELECT DISTINCT day FROM r),
cnt AS (SELECT d.day, 'count_' || c.cat || '_' || o.outcome AS metric,
               CAST((SELECT count(*) FROM r WHERE r.day = d.day AND r.cat = c.cat AND r.outcome = o.outcome) AS DOUBLE) AS value
        FROM days d, cats c, outs o)
SELECT * FROM med UNION ALL SELECT * FROM cnt
"""

ENTITY_EXPORT_SQL = """
WITH r AS (SELECT CAST(ts AS DATE) AS day, agent_type,
                  CASE trim(split_part(content_type, ';', 1)) WHEN 'application/json' THEN 'json' WHEN 'text/turtle' THEN 'ttl'
                    WHEN 'application/rdf+xml' THEN 'rdf' WHEN 'application/n-triples' THEN 'nt'
                    WHEN 'application/vnd.php.serialized' THEN 'php' WHEN 'application/ld+json' THEN 'jsonld'
                    WHEN 'text/html' THEN 'html' ELSE 'unknown' END AS fmt
           FROM webrequest WHERE uri_host = 'data.kb.example' AND starts_with(uri_path, '/wiki/Special:EntityData/')
             AND http_status = '200' AND ts IS NOT NULL)
SELECT day, 'agent_type.' || agent_type AS metric, count(*) AS value FROM r GROUP BY ALL
UNION ALL
SELECT day, 'format.' || fmt, count(*) FROM r GROUP BY ALL
"""

PLACEHOLDER_SQL = """
SELECT CAST(ts AS DATE) AS day, replace(regexp_replace(lower(uri_host), '\\.[^.]*$', ''), '.m.', '.') AS project, agent_type,
       count(*) AS hits,
       count(*) FILTER (WHERE coalesce(regexp_matches(regexp_replace(uri_query, '^\\?', ''), '(^|&)search(=|&|$)'), false))
         AS search_hits
FROM webrequest WHERE starts_with(uri_path, '/wiki/Special:AboutTopic') AND http_status = '200' AND ts IS NOT NULL
GROUP BY ALL
"""

SCHEMA_NAMESPACE_SQL = """
WITH r AS (SELECT CAST(ts AS DATE) AS day, agent_type, is_pageview, namespace_id, uri_path FROM webrequest
           WHERE uri_host = 'data.kb.example' AND ts IS NOT NULL)
SELECT day, 'schema_pageviews' AS metric, agent_type, count(*) AS value FROM r WHERE is_pageview AND namespace_id = 640 GROUP BY ALL
UNION ALL
SELECT day, 'schema_talk_pageviews', agent_type, count(*) FROM r WHERE is_pageview AND namespace_id = 641 GROUP BY ALL
UNION ALL
SELECT day, 'schema_text_hits', agent_type, count(*) FROM r WHERE starts_with(uri_path, '/wiki/Special:EntitySchemaText/')
GROUP BY ALL
"""

OFFICE_EXTRACT_SQL = """
SELECT CAST(ts AS DATE) AS date, uri_path, uri_query, http_status, ip, user_agent, accept_language
FROM webrequest WHERE lower(uri_host) = 'office.staff.example' AND ts IS NOT NULL
"""

ORACLE = {
    "pageview_hourly_aggregate": PAGEVIEW_HOURLY_AGGREGATE_SQL,
    "actor_metrics_hourly": ACTOR_METRICS_HOURLY_SQL,
    "actor_metrics_rollup": ACTOR_METRICS_ROLLUP_SQL,
    "actor_labels_hourly": ACTOR_LABELS_SQL,
    "pageview_actor_hourly": PAGEVIEW_ACTOR_SQL,
    "unique_devices_per_domain_daily": UNIQUES_DOMAIN_SQL,
    "unique_devices_per_family_daily": UNIQUES_FAMILY_SQL,
    "unique_devices_archive": UNIQUES_ARCHIVE_SQL,
    "unique_devices_cube": UNIQUES_CUBE_SQL,
    "unique_devices_serving": UNIQUES_SERVING_SQL,
    "unique_devices_date_backfill": UNIQUES_BACKFILL_SQL,
    "mobile_app_uniques": MOBILE_APP_UNIQUES_SQL,
    "useragent_entropy": USERAGENT_ENTROPY_SQL,
    "banner_activity_minutely": BANNER_ACTIVITY_SQL,
    "interlanguage_navigation_daily": INTERLANGUAGE_SQL,
    "app_session_metrics_weekly": APP_SESSION_SQL,
    "top_articles_by_country_daily": TOP_ARTICLES_BY_COUNTRY_SQL,
    "mediacounts_hourly": MEDIACOUNTS_HOURLY_SQL,
    "mediacounts_daily_archive": MEDIACOUNTS_DAILY_SQL,
    "mediarequest_hourly": MEDIAREQUEST_HOURLY_SQL,
    "mediarequest_per_file_daily": MEDIAREQUEST_PER_FILE_SQL,
    "mediarequest_per_referer": MEDIAREQUEST_PER_REFERER_SQL,
    "mediarequest_top_files": MEDIAREQUEST_TOP_FILES_SQL,
    "api_request_counts": API_REQUEST_COUNTS_SQL,
    "endpoint_usage_hourly": ENDPOINT_USAGE_SQL,
    "kb_reliability_metrics": KB_RELIABILITY_SQL,
    "entity_export_format_metrics": ENTITY_EXPORT_SQL,
    "placeholder_page_metrics": PLACEHOLDER_SQL,
    "schema_namespace_metrics": SCHEMA_NAMESPACE_SQL,
    "office_site_daily_extract": OFFICE_EXTRACT_SQL,
}


def clickstream_monthly(spark: SparkSession, base: str, min_count: int = 10) -> DataFrame:
    """Monthly navigation pairs of the encyclopedia wikis."""
    ns = read_table(spark, base, "wiki_namespaces").filter(F.col("database_group") == "pedia")
    projects = ns.select(F.regexp_replace("hostname", r"\.[^.]*$", "").alias("project")).distinct()
    return traffic.clickstream(_wr(spark, base), projects, min_count)


def unique_devices_per_domain_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly unique devices per domain and country."""
    return devices.unique_devices_by_domain(_wr(spark, base), read_table(spark, base, "country_info"), "monthly")


def unique_devices_per_family_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly unique devices per project family and country."""
    return devices.unique_devices_by_family(_wr(spark, base), read_table(spark, base, "country_info"), "monthly")


def mediarequest_top_files_monthly(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    """Monthly top media files by user requests per referrer and class subset."""
    return media.media_top_files(media.media_requests(_wr(spark, base)), n, period=["year", "month"])


def mediarequest_per_referer_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly media requests for every subset of referrer, class and agent."""
    return media.media_per_referer(media.media_requests(_wr(spark, base)), period=["year", "month"])


def _uniques_monthly_sql(group: str, group_expr: str, cookie: str) -> str:
    return f"""
WITH r AS (
  SELECT year, month, {group_expr} AS {group}, geocoded_data['country_code'] AS country_code, ip, user_agent,
         accept_language, CASE WHEN length(x_analytics_map['{cookie}']) = 11
                               THEN CAST(try_strptime(x_analytics_map['{cookie}'], '%d-%b-%Y') AS DATE) END AS la,
         x_analytics_map['nocookies'] AS nc
  FROM webrequest WHERE is_pageview AND agent_type = 'user' AND x_analytics_map IS NOT NULL),
a AS (SELECT year, month, {group}, country_code, ip, user_agent, accept_language,
             count(*) FILTER (WHERE (la IS NULL AND nc IS NULL) OR la < make_date(year, month, 1)) AS u,
             count(*) FILTER (WHERE nc IS NOT NULL) AS n FROM r GROUP BY ALL),
k AS (SELECT year, month, {group}, country_code, sum(u) AS uniques_underestimate,
             count(*) FILTER (WHERE n = 1) AS uniques_offset FROM a GROUP BY ALL)
SELECT year, month, {group}, coalesce(c.country_name, '(missing country name)') AS country, k.country_code,
       uniques_underestimate, uniques_offset, uniques_underestimate + uniques_offset AS uniques_estimate
FROM k LEFT JOIN country_info c ON c.country_code = k.country_code
"""


UNIQUES_DOMAIN_MONTHLY_SQL = _uniques_monthly_sql("domain", "lower(uri_host)", "Last-Access")
UNIQUES_FAMILY_MONTHLY_SQL = _uniques_monthly_sql("project_family", "normalized_host.project_family",
                                                  "Last-Access-Global")

MEDIAREQUEST_TOP_FILES_MONTHLY_SQL = f"""
WITH s AS (
  SELECT year, month, base_name,
         CASE WHEN grouping(referer) = 1 THEN 'all-referers' ELSE referer END AS referer,
         CASE WHEN grouping(media_classification) = 1 THEN 'all-media-types' ELSE media_classification END AS media_classification,
         sum(request_count) AS requests
  FROM ({MEDIAREQUEST_HOURLY_SQL}) WHERE agent_type = 'user'
  GROUP BY GROUPING SETS ((year, month, base_name, referer, media_classification), (year, month, base_name, referer),
    (year, month, base_name, media_classification), (year, month, base_name))),
k AS (SELECT *, rank() OVER (PARTITION BY year, month, referer, media_classification ORDER BY requests DESC) AS rank,
             count(*) OVER (PARTITION BY year, month, referer, media_classification, requests) AS ties FROM s)
SELECT year, month, referer, media_classification, base_name, requests, rank FROM k WHERE rank + ties - 1 <= 1000
"""

MEDIAREQUEST_PER_REFERER_MONTHLY_SQL = f"""
SELECT year, month,
       CASE WHEN grouping(referer) = 1 THEN 'all-referers' ELSE referer END AS referer,
       CASE WHEN grouping(media_classification) = 1 THEN 'all-media-types' ELSE media_classification END AS media_classification,
       CASE WHEN grouping(agent_type) = 1 THEN 'all-agents' ELSE agent_type END AS agent_type,
       sum(request_count) AS requests
FROM ({MEDIAREQUEST_HOURLY_SQL})
GROUP BY GROUPING SETS ((year, month, referer, media_classification, agent_type), (year, month, referer, media_classification),
  (year, month, referer, agent_type), (year, month, media_classification, agent_type), (year, month, referer),
  (year, month, media_classification), (year, month, agent_type), (year, month))
"""

ORACLE["unique_devices_per_domain_monthly"] = UNIQUES_DOMAIN_MONTHLY_SQL
ORACLE["unique_devices_per_family_monthly"] = UNIQUES_FAMILY_MONTHLY_SQL
ORACLE["mediarequest_top_files_monthly"] = MEDIAREQUEST_TOP_FILES_MONTHLY_SQL
ORACLE["mediarequest_per_referer_monthly"] = MEDIAREQUEST_PER_REFERER_MONTHLY_SQL


MEDIAREQUEST_BACKFILL_SQL = f"""
WITH h AS ({MEDIACOUNTS_HOURLY_SQL}),
l AS (SELECT year, month, day, base_name, 'internal' AS referer, referer_internal AS request_count FROM h
      UNION ALL SELECT year, month, day, base_name, 'external', referer_external FROM h
      UNION ALL SELECT year, month, day, base_name, 'unknown', referer_unknown FROM h),
c AS (SELECT *, lower(regexp_extract(base_name, '\\.([^.]+)$', 1)) AS ext FROM l WHERE request_count > 0),
m AS (SELECT *, CASE WHEN ext IN ('jpg', 'jpeg', 'png', 'gif', 'svg', 'tif', 'tiff', 'webp') THEN 'image'
                     WHEN ext IN ('ogg', 'oga', 'mp3', 'wav', 'flac') THEN 'audio'
                     WHEN ext IN ('webm', 'ogv', 'mp4') THEN 'video'
                     WHEN ext IN ('pdf', 'djvu') THEN 'document' ELSE 'other' END AS media_classification FROM c),
s AS (
  SELECT year, month, day, base_name,
         CASE WHEN grouping(referer) = 1 THEN 'all-referers' ELSE referer END AS referer,
         CASE WHEN grouping(media_classification) = 1 THEN 'all-media-types' ELSE media_classification END AS media_classification,
         sum(request_count) AS requests
  FROM m
  GROUP BY GROUPING SETS ((year, month, day, base_name, referer, media_classification), (year, month, day, base_name, referer),
    (year, month, day, base_name, media_classification), (year, month, day, base_name))),
k AS (SELECT *, rank() OVER (PARTITION BY year, month, day, referer, media_classification ORDER BY requests DESC) AS rank,
             count(*) OVER (PARTITION BY year, month, day, referer, media_classification, requests) AS ties FROM s)
SELECT year, month, day, referer, media_classification, base_name, requests, rank FROM k WHERE rank + ties - 1 <= 1000
"""

ACTOR_SIGNATURES_SQL = """
WITH p AS (SELECT hostname, sequence, year, month, day, hour,
                  coalesce(ip, '') AS a, coalesce(user_agent, '') AS b, coalesce(accept_language, '') AS c,
                  coalesce(lower(uri_host), '') AS d, coalesce(normalized_host.project_family, '') AS f,
                  coalesce(regexp_extract(coalesce(uri_query, ''), 'appInstallID=([^&]*)', 1), '') AS g,
                  coalesce(x_analytics_map['app_uuid'], '') AS u FROM webrequest)
SELECT hostname, sequence, year, month, day, hour, sha256(concat_ws(chr(1), a, b, c, d, g, u)) AS actor_signature,
       sha256(concat_ws(chr(1), a, b, c, f, g, u)) AS actor_signature_per_project_family
FROM p
"""

ORACLE["mediarequest_backfill"] = MEDIAREQUEST_BACKFILL_SQL
ORACLE["actor_signatures"] = ACTOR_SIGNATURES_SQL


def mobile_app_uniques_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly distinct app installs per platform (date is the month's first day)."""
    return devices.app_uniques(_wr(spark, base), "monthly")


MOBILE_APP_UNIQUES_MONTHLY_SQL = MOBILE_APP_UNIQUES_SQL.replace(
    "SELECT CAST(ts AS DATE) AS date,", "SELECT CAST(date_trunc('month', CAST(ts AS DATE)) AS DATE) AS date,")
ORACLE["mobile_app_uniques_monthly"] = MOBILE_APP_UNIQUES_MONTHLY_SQL


CLICKSTREAM_MONTHLY_SQL = """
WITH p AS (SELECT DISTINCT regexp_replace(hostname, '\\.[^.]*$', '') AS project FROM wiki_namespaces
           WHERE database_group = 'pedia'),
r AS (SELECT w.*, pageview_info['project'] AS project,
             nullif(lower(regexp_extract(referer, '^[a-zA-Z][a-zA-Z0-9+.-]*://([^/:?#]+)', 1)), '') AS h,
             regexp_extract(referer, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*(/[^?#]*)', 1) AS rp
      FROM webrequest w WHERE is_pageview AND agent_type = 'user' AND pageview_info['page_title'] IS NOT NULL
        AND pageview_info['project'] IN (SELECT project FROM p)),
k AS (SELECT *, coalesce(referer_class = 'internal' AND regexp_replace(replace(h, '.m.', '.'), '\\.[^.]*$', '') = project
                         AND starts_with(rp, '/wiki/'), false) AS article FROM r),
t AS (SELECT printf('%04d-%02d', year, month) AS month, project,
             CASE WHEN article THEN CASE WHEN NOT regexp_matches(substr(rp, 7), '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
                                         THEN replace(url_decode(replace(substr(rp, 7), '+', '%2B')), ' ', '_') END
                  WHEN referer_class = 'internal' THEN 'other-internal'
                  WHEN referer_class = 'external (search engine)' THEN 'other-search'
                  WHEN starts_with(referer_class, 'external') THEN 'other-external'
                  WHEN referer_class = 'none' THEN 'other-empty' ELSE 'other-other' END AS prev,
             pageview_info['page_title'] AS curr,
             CASE WHEN article THEN 'link' WHEN starts_with(referer_class, 'external') THEN 'external' ELSE 'other' END AS type
      FROM k)
SELECT month, project, prev, curr, type, count(*) AS n FROM t GROUP BY ALL HAVING count(*) >= 10
"""

ORACLE["clickstream_monthly"] = CLICKSTREAM_MONTHLY_SQL


def mediarequest_backfill_per_file(spark: SparkSession, base: str) -> DataFrame:
    """Daily per-file serving rows rebuilt from the wide hourly media counts."""
    return media.backfill_per_file(media.media_counts(_wr(spark, base)))


def mediarequest_backfill_per_referer(spark: SparkSession, base: str) -> DataFrame:
    """Daily per-referrer serving rows by media class rebuilt from the wide hourly media counts."""
    return media.backfill_per_referer(media.media_counts(_wr(spark, base)))


_REFERERS = [("all-referers", "total"), ("internal", "referer_internal"), ("external", "referer_external"), ("unknown", "referer_unknown")]

BACKFILL_PER_FILE_SQL = f"WITH h AS ({MEDIACOUNTS_HOURLY_SQL})" + " UNION ALL ".join(f"""
SELECT year, month, day, base_name, '{name}' AS referer, CAST(0 AS BIGINT) AS spider, sum({column}) AS user FROM h GROUP BY year, month, day, base_name
""" for name, column in _REFERERS)

BACKFILL_PER_REFERER_SQL = f"""
WITH h AS ({MEDIACOUNTS_HOURLY_SQL}),
x AS (SELECT *, lower(regexp_extract(base_name, '\\.([^.]+)$', 1)) AS ext FROM h),
c AS (SELECT *, CASE WHEN ext IN ('jpg', 'jpeg', 'png', 'gif', 'svg', 'tif', 'tiff', 'webp') THEN 'image'
                     WHEN ext IN ('ogg', 'oga', 'mp3', 'wav', 'flac') THEN 'audio' WHEN ext IN ('webm', 'ogv', 'mp4') THEN 'video'
                     WHEN ext IN ('pdf', 'djvu') THEN 'document' ELSE 'other' END AS k FROM x)
""" + " UNION ALL ".join(f"""
SELECT year, month, day, '{name}' AS referer, CASE WHEN grouping(k) = 1 THEN 'all-media-types' ELSE k END AS media_classification,
       'all-agents' AS agent_type, sum({column}) AS requests FROM c GROUP BY GROUPING SETS ((year, month, day, k), (year, month, day))
""" for name, column in _REFERERS)

ORACLE["mediarequest_backfill_per_file"] = BACKFILL_PER_FILE_SQL
ORACLE["mediarequest_backfill_per_referer"] = BACKFILL_PER_REFERER_SQL


def unique_devices_serving_monthly(spark: SparkSession, base: str, minimum: int = 1000) -> DataFrame:
    """Monthly unique devices per project and site with all-sites totals and family rows."""
    domains = devices.unique_devices_by_domain(_wr(spark, base), None, "monthly")
    families = devices.unique_devices_by_family(_wr(spark, base), None, "monthly")
    return devices.serving_rows(domains.filter(F.col("domain").rlike(r"^[^.]+\.(m\.)?[^.]+\.[^.]+$")),
                                families.filter(F.col("project_family").isNotNull()), minimum)


def _serving_monthly_sql() -> str:
    one_name = "(SELECT country_code, any_value(country_name) AS country_name FROM country_info GROUP BY country_code) c"
    domains, families = (sql.replace("country_info c", one_name) for sql in (UNIQUES_DOMAIN_MONTHLY_SQL, UNIQUES_FAMILY_MONTHLY_SQL))
    return f"""
WITH d AS (SELECT year, month, string_split(domain, '.') AS p, uniques_estimate AS e, uniques_offset AS o, uniques_underestimate AS u
           FROM ({domains})),
s AS (SELECT year, month, p[1] || '.' || p[-2] AS project, CASE len(p) WHEN 4 THEN 'mobile-site' ELSE 'desktop-site' END AS access_site,
             sum(e) AS e, sum(o) AS o, sum(u) AS u
      FROM d WHERE len(p) = 3 OR (len(p) = 4 AND p[2] = 'm') GROUP BY ALL HAVING sum(e) > 1000)
SELECT year, month, project, access_site, e AS devices, o AS offset, u AS underestimate FROM s
UNION ALL SELECT year, month, project, 'all-sites', sum(e), sum(o), sum(u) FROM s GROUP BY year, month, project
UNION ALL SELECT year, month, 'all-' || project_family || '-projects', 'all-sites', sum(uniques_estimate), sum(uniques_offset),
                 sum(uniques_underestimate)
          FROM ({families}) WHERE project_family IS NOT NULL GROUP BY year, month, project_family HAVING sum(uniques_estimate) > 1000
"""


UNIQUES_SERVING_MONTHLY_SQL = _serving_monthly_sql()
ORACLE["unique_devices_serving_monthly"] = UNIQUES_SERVING_MONTHLY_SQL
