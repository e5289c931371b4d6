"""Jobs over the hourly page-view table: aggregates, serving tables, dumps and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.operators import dumps, publish, traffic
from pagelens.sources.tables import read_table


def _pv(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "pageview_hourly")


def _denied(spark: SparkSession, denied: list[tuple[str, str]] | None) -> DataFrame | None:
    if not denied:
        return None
    return spark.createDataFrame(denied, "project string, article string")


def projectview_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly views by project, access, agent type, referrer class, continent and country."""
    return traffic.projectviews_hourly(_pv(spark, base))


def projectview_geo(spark: SparkSession, base: str) -> DataFrame:
    """Hourly geographic project views with country names."""
    return traffic.projectviews_geo(_pv(spark, base), read_table(spark, base, "country_info"))


def top_articles_daily(spark: SparkSession, base: str, n: int = 1000,
                       denied: list[tuple[str, str]] | None = None) -> DataFrame:
    """Daily top articles by user views per project and access."""
    return publish.top_articles(_pv(spark, base), n, _denied(spark, denied))


def pageview_per_project_totals(spark: SparkSession, base: str) -> DataFrame:
    """Daily views for every subset of project, access and agent."""
    return publish.project_totals(_pv(spark, base), "daily")


def pageview_per_article_daily(spark: SparkSession, base: str,
                               denied: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per article and day, sixteen access-by-agent counts."""
    return publish.article_totals(_pv(spark, base), _denied(spark, denied))


def top_countries_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly country ranking by user views per project and access combination."""
    return publish.top_countries(_pv(spark, base), read_table(spark, base, "country_info"))


def browser_share_daily(spark: SparkSession, base: str, threshold: float = 0.1) -> DataFrame:
    """Daily user web views by OS and browser with rare cells folded."""
    return publish.browser_share(_pv(spark, base), threshold)


def search_referrals_daily(spark: SparkSession, base: str, family: str = "pedia", k: int = 500) -> DataFrame:
    """Daily search-engine referrals to one project family with small cells merged and suppressed."""
    return publish.search_referrals(_pv(spark, base), read_table(spark, base, "country_info"), family, k)


def os_family_entropy(spark: SparkSession, base: str) -> DataFrame:
    """Daily entropy of user views across OS families per mobile access method."""
    return traffic.os_family_entropy(_pv(spark, base))


def city_entropy(spark: SparkSession, base: str, watched: list[str] | None = None) -> DataFrame:
    """Daily entropy across cities of user rows per watched country."""
    return traffic.city_entropy(_pv(spark, base), watched)


def readership_yearly(spark: SparkSession, base: str) -> DataFrame:
    """Per country and year, non-spider page views."""
    return traffic.readership_yearly(_pv(spark, base))


def pageview_hourly_dump(spark: SparkSession, base: str, agent_type: str = "user") -> DataFrame:
    """Daily compact dump with sparse per-hour series."""
    return dumps.compact_dump(_pv(spark, base), "daily", agent_type)


def pageview_monthly_dump(spark: SparkSession, base: str, agent_type: str = "user") -> DataFrame:
    """Monthly compact dump with sparse per-day series."""
    return dumps.compact_dump(_pv(spark, base), "monthly", agent_type)


def legacy_pagecounts_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly user views per short project code and title in the old format."""
    return dumps.legacy_page_dump(_pv(spark, base))


def legacy_projectcounts_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly user views per short project code in the old format."""
    return dumps.legacy_project_dump(_pv(spark, base))


def pageview_cube_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily title-less page views with family and namespace facts."""
    return traffic.pageview_cube(_pv(spark, base), read_table(spark, base, "wiki_namespaces"), "day")


def pageview_allowlist_check(spark: SparkSession, base: str) -> DataFrame:
    """Values of project, access method and agent type that are not on the allowlist."""
    ns = read_table(spark, base, "wiki_namespaces")
    projects = ns.select(F.lit("project").alias("field_name"),
                         F.regexp_replace("hostname", r"\.example$", "").alias("authorized_value")).distinct()
    fixed = spark.createDataFrame(
        [("access_method", v) for v in ("desktop", "mobile web", "mobile app")]
        + [("agent_type", v) for v in ("user", "spider", "automated")], "field_name string, authorized_value string")
    return traffic.allowlist_check(_pv(spark, base), projects.unionByName(fixed))


PROJECTVIEW_HOURLY_SQL = """
SELECT year, month, day, hour, project, access_method, agent_type, referer_class, continent, country_code,
       sum(view_count) AS view_count
FROM pageview_hourly GROUP BY ALL
"""

PROJECTVIEW_GEO_SQL = """
SELECT year, month, day, hour, p.continent, p.country_code, coalesce(c.country_name, 'Unknown') AS country_name,
       project, access_method, agent_type, sum(view_count) AS view_count
FROM pageview_hourly p LEFT JOIN country_info c ON c.country_code = p.country_code GROUP BY ALL
"""

TOP_ARTICLES_DAILY_SQL = """
WITH r AS (SELECT * FROM pageview_hourly WHERE agent_type = 'user' AND page_title <> '-'),
s AS (SELECT year, month, day, project, access_method AS access, page_title AS article, sum(view_count) AS views
      FROM r GROUP BY ALL
      UNION ALL
      SELECT year, month, day, project, 'all-access', page_title, sum(view_count) FROM r GROUP BY ALL),
k AS (SELECT *, rank() OVER (PARTITION BY year, month, day, project, access ORDER BY views DESC) AS rank,
             count(*) OVER (PARTITION BY year, month, day, project, access, views) AS ties FROM s)
SELECT year, month, day, project, access, article, views, rank FROM k WHERE rank + ties - 1 <= 1000
"""

PER_PROJECT_TOTALS_SQL = """
WITH s AS (
  SELECT year, month, day,
         CASE WHEN grouping(project) = 1 THEN 'all-projects' ELSE project END AS project,
         CASE WHEN grouping(access_method) = 1 THEN 'all-access' ELSE replace(access_method, ' ', '-') END AS access,
         CASE WHEN grouping(agent_type) = 1 THEN 'all-agents' ELSE agent_type END AS agent,
         sum(view_count) AS views
  FROM pageview_hourly
  GROUP BY GROUPING SETS ((year, month, day, project, access_method, agent_type), (year, month, day, project, access_method),
    (year, month, day, project, agent_type), (year, month, day, access_method, agent_type), (year, month, day, project),
    (year, month, day, access_method), (year, month, day, agent_type), (year, month, day)))
SELECT project, access, agent, 'daily' AS granularity,
       printf('%04d%02d%02d00', year, month, day) AS timestamp, views FROM s
"""

PER_ARTICLE_DAILY_SQL = """
SELECT project, replace(page_title, chr(9), '') AS article, year, month, day,
  sum(view_count) AS all_all,
  sum(CASE WHEN agent_type = 'automated' THEN view_count ELSE 0 END) AS all_automated,
  sum(CASE WHEN agent_type = 'spider' THEN view_count ELSE 0 END) AS all_spider,
  sum(CASE WHEN agent_type = 'user' THEN view_count ELSE 0 END) AS all_user,
  sum(CASE WHEN access_method = 'desktop' THEN view_count ELSE 0 END) AS desktop_all,
  sum(CASE WHEN access_method = 'desktop' AND agent_type = 'automated' THEN view_count ELSE 0 END) AS desktop_automated,
  sum(CASE WHEN access_method = 'desktop' AND agent_type = 'spider' THEN view_count ELSE 0 END) AS desktop_spider,
  sum(CASE WHEN access_method = 'desktop' AND agent_type = 'user' THEN view_count ELSE 0 END) AS desktop_user,
  sum(CASE WHEN access_method = 'mobile app' THEN view_count ELSE 0 END) AS app_all,
  sum(CASE WHEN access_method = 'mobile app' AND agent_type = 'automated' THEN view_count ELSE 0 END) AS app_automated,
  sum(CASE WHEN access_method = 'mobile app' AND agent_type = 'spider' THEN view_count ELSE 0 END) AS app_spider,
  sum(CASE WHEN access_method = 'mobile app' AND agent_type = 'user' THEN view_count ELSE 0 END) AS app_user,
  sum(CASE WHEN access_method = 'mobile web' THEN view_count ELSE 0 END) AS mobileweb_all,
  sum(CASE WHEN access_method = 'mobile web' AND agent_type = 'automated' THEN view_count ELSE 0 END) AS mobileweb_automated,
  sum(CASE WHEN access_method = 'mobile web' AND agent_type = 'spider' THEN view_count ELSE 0 END) AS mobileweb_spider,
  sum(CASE WHEN access_method = 'mobile web' AND agent_type = 'user' THEN view_count ELSE 0 END) AS mobileweb_user
FROM pageview_hourly GROUP BY ALL
"""

TOP_COUNTRIES_MONTHLY_SQL = """
WITH s AS (
  SELECT year, month, country_code,
         CASE WHEN grouping(project) = 1 THEN 'all-projects' ELSE project END AS project,
         CASE WHEN grouping(access_method) = 1 THEN 'all-access' ELSE access_method END AS access,
         sum(view_count) AS views
  FROM pageview_hourly WHERE agent_type = 'user'
  GROUP BY GROUPING SETS ((year, month, country_code, project, access_method), (year, month, country_code, project),
                          (year, month, country_code, access_method), (year, month, country_code))),
r AS (SELECT *, rank() OVER (PARTITION BY year, month, project, access ORDER BY views DESC) AS rank
      FROM s WHERE views > 99)
SELECT year, month, project, access, country_code, CAST(ceil(views / 1000) * 1000 AS BIGINT) AS views_ceil, rank
FROM r WHERE country_code IS NULL OR country_code NOT IN (SELECT country_code FROM country_info WHERE is_protected)
"""

BROWSER_SHARE_DAILY_SQL = """
WITH c AS (
  SELECT year, month, day, access_method, user_agent_map['os_family'] AS os_family,
         user_agent_map['os_major'] AS os_major, user_agent_map['browser_family'] AS browser_family,
         user_agent_map['browser_major'] AS browser_major, sum(view_count) AS view_count
  FROM pageview_hourly WHERE agent_type = 'user' AND access_method IN ('desktop', 'mobile web') GROUP BY ALL),
t AS (SELECT *, sum(view_count) OVER (PARTITION BY year, month, day) AS total FROM c),
f AS (SELECT year, month, day, access_method,
             CASE WHEN view_count / total * 100 <= 0.1 THEN 'Other' ELSE os_family END AS os_family,
             CASE WHEN view_count / total * 100 <= 0.1 THEN 'Other' ELSE os_major END AS os_major,
             CASE WHEN view_count / total * 100 <= 0.1 THEN 'Other' ELSE browser_family END AS browser_family,
             CASE WHEN view_count / total * 100 <= 0.1 THEN 'Other' ELSE browser_major END AS browser_major,
             view_count FROM t)
SELECT year, month, day, access_method, os_family, os_major, browser_family, browser_major,
       sum(view_count) AS view_count FROM f GROUP BY ALL
"""

SEARCH_REFERRALS_DAILY_SQL = """
WITH c AS (
  SELECT year, month, day, p.country_code, split_part(project, '.', 1) AS language,
         user_agent_map['browser_family'] AS browser_family, user_agent_map['os_family'] AS os_family,
         referer_name AS search_engine, sum(view_count) AS views
  FROM pageview_hourly p LEFT JOIN country_info ci ON ci.country_code = p.country_code
  WHERE agent_type = 'user' AND referer_class = 'external (search engine)' AND project LIKE '%.pedia'
    AND coalesce(ci.is_protected, false) = false
  GROUP BY ALL)
SELECT * FROM c WHERE views >= 500
UNION ALL
SELECT year, month, day, country_code, 'other', 'other', 'other', 'other', sum(views) FROM c WHERE views < 500
GROUP BY ALL HAVING sum(views) >= 500
"""

OS_FAMILY_ENTROPY_SQL = """
WITH c AS (SELECT year, month, day, access_method, user_agent_map['os_family'] AS f, sum(view_count) AS c
           FROM pageview_hourly WHERE agent_type = 'user' AND access_method IN ('mobile web', 'mobile app')
           GROUP BY ALL HAVING sum(view_count) > 0)
SELECT year, month, day, access_method, log2(sum(c)) - sum(c * log2(c)) / sum(c) AS entropy FROM c GROUP BY ALL
"""

CITY_ENTROPY_SQL = """
WITH c AS (SELECT year, month, day, country_code, city, count(*) AS c
           FROM pageview_hourly WHERE agent_type = 'user' AND country_code IS NOT NULL GROUP BY ALL)
SELECT year, month, day, country_code, log2(sum(c)) - sum(c * log2(c)) / sum(c) AS entropy FROM c GROUP BY ALL
"""

READERSHIP_YEARLY_SQL = """
SELECT country_code, year, sum(view_count) AS views FROM pageview_hourly WHERE agent_type <> 'spider' GROUP BY ALL
"""

HOURLY_DUMP_SQL = """
WITH s AS (SELECT year, month, day, project, page_title, coalesce(CAST(page_id AS VARCHAR), 'null') AS page_id,
                  access_method, hour, sum(view_count) AS v
           FROM pageview_hourly WHERE agent_type = 'user' GROUP BY ALL)
SELECT year, month, day, project, page_title, page_id, access_method, sum(v) AS total,
       coalesce(string_agg(CASE WHEN v > 0 THEN chr(65 + hour) || CAST(v AS VARCHAR) END, '' ORDER BY hour), '') AS series
FROM s GROUP BY ALL
"""

MONTHLY_DUMP_SQL = """
WITH s AS (SELECT year, month, project, page_title, coalesce(CAST(page_id AS VARCHAR), 'null') AS page_id,
                  access_method, day, sum(view_count) AS v
           FROM pageview_hourly WHERE agent_type = 'user' GROUP BY ALL)
SELECT year, month, project, page_title, page_id, access_method, sum(v) AS total,
       coalesce(string_agg(CASE WHEN v > 0 THEN chr(64 + day) || CAST(v AS VARCHAR) END, '' ORDER BY day), '') AS series
FROM s GROUP BY ALL
"""

_LEGACY_CODE_SQL = """
  CASE WHEN strpos(project, '.') > 0 AND substr(project, strpos(project, '.') + 1) IN ('pedia', 'quotes', 'books', 'media', 'kb')
       THEN split_part(project, '.', 1)
            || CASE WHEN access_method IN ('mobile web', 'mobile app') THEN '.m' ELSE '' END
            || CASE substr(project, strpos(project, '.') + 1) WHEN 'pedia' THEN '' WHEN 'quotes' THEN '.q'
                 WHEN 'books' THEN '.b' WHEN 'media' THEN '.c' WHEN 'kb' THEN '.d' END END"""

LEGACY_PAGECOUNTS_SQL = f"""
WITH c AS (SELECT *, {_LEGACY_CODE_SQL} AS code FROM pageview_hourly WHERE agent_type = 'user')
SELECT year, month, day, hour, code, page_title, sum(view_count) AS views, CAST(0 AS BIGINT) AS bytes
FROM c WHERE code IS NOT NULL GROUP BY ALL
"""

LEGACY_PROJECTCOUNTS_SQL = f"""
WITH c AS (SELECT *, {_LEGACY_CODE_SQL} AS code FROM pageview_hourly WHERE agent_type = 'user')
SELECT year, month, day, hour, code, '-' AS page_title, sum(view_count) AS views, CAST(0 AS BIGINT) AS bytes
FROM c WHERE code IS NOT NULL GROUP BY ALL
"""

PAGEVIEW_CUBE_DAILY_SQL = """
WITH ns AS (SELECT DISTINCT ON (hostname, namespace) hostname, namespace, project_family, namespace_canonical_name,
                   namespace_is_content FROM wiki_namespaces)
SELECT make_date(year, month, day) AS date, project, project_family, namespace_id,
       namespace_id % 2 <> 0 AS namespace_is_talk,
       CASE WHEN namespace_canonical_name = '' THEN 'Main' ELSE namespace_canonical_name END AS namespace_name,
       namespace_is_content, access_method, agent_type, referer_class, continent, country_code,
       user_agent_map['os_family'] AS os_family, user_agent_map['browser_family'] AS browser_family,
       sum(view_count) AS view_count
FROM pageview_hourly p LEFT JOIN ns ON ns.hostname = p.project || '.example' AND ns.namespace = p.namespace_id
GROUP BY ALL
"""

ALLOWLIST_CHECK_SQL = """
WITH s AS (SELECT 'project' AS field_name, project AS value, view_count FROM pageview_hourly
           UNION ALL SELECT 'access_method', access_method, view_count FROM pageview_hourly
           UNION ALL SELECT 'agent_type', agent_type, view_count FROM pageview_hourly),
a AS (SELECT DISTINCT 'project' AS field_name, regexp_replace(hostname, '\\.example$', '') AS value FROM wiki_namespaces
      UNION ALL SELECT 'access_method', unnest(['desktop', 'mobile web', 'mobile app'])
      UNION ALL SELECT 'agent_type', unnest(['user', 'spider', 'automated']))
SELECT field_name, value, sum(view_count) AS views FROM s
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.field_name = s.field_name AND a.value = s.value)
GROUP BY ALL
"""

ORACLE = {
    "projectview_hourly": PROJECTVIEW_HOURLY_SQL,
    "projectview_geo": PROJECTVIEW_GEO_SQL,
    "top_articles_daily": TOP_ARTICLES_DAILY_SQL,
    "pageview_per_project_totals": PER_PROJECT_TOTALS_SQL,
    "pageview_per_article_daily": PER_ARTICLE_DAILY_SQL,
    "top_countries_monthly": TOP_COUNTRIES_MONTHLY_SQL,
    "browser_share_daily": BROWSER_SHARE_DAILY_SQL,
    "search_referrals_daily": SEARCH_REFERRALS_DAILY_SQL,
    "os_family_entropy": OS_FAMILY_ENTROPY_SQL,
    "city_entropy": CITY_ENTROPY_SQL,
    "readership_yearly": READERSHIP_YEARLY_SQL,
    "pageview_hourly_dump": HOURLY_DUMP_SQL,
    "pageview_monthly_dump": MONTHLY_DUMP_SQL,
    "legacy_pagecounts_hourly": LEGACY_PAGECOUNTS_SQL,
    "legacy_projectcounts_hourly": LEGACY_PROJECTCOUNTS_SQL,
    "pageview_cube_daily": PAGEVIEW_CUBE_DAILY_SQL,
    "pageview_allowlist_check": ALLOWLIST_CHECK_SQL,
}


def metric_anomalies(spark: SparkSession, base: str, threshold: float = 10.0) -> DataFrame:
    """Hourly data-quality series with their deviations from a robust low-rank fit, and anomaly flags."""
    from pagelens.operators import anomalies
    series = anomalies.hourly_quality_series(_pv(spark, base), read_table(spark, base, "webrequest"))
    return anomalies.flag_anomalies(series, threshold)


def top_articles_monthly(spark: SparkSession, base: str, n: int = 1000,
                         denied: list[tuple[str, str]] | None = None) -> DataFrame:
    """Monthly top articles by user views per project and access."""
    return publish.top_articles(_pv(spark, base), n, _denied(spark, denied), period=["year", "month"])


def pageview_per_project_totals_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly views for every subset of project, access and agent."""
    return publish.project_totals(_pv(spark, base), "monthly")


TOP_ARTICLES_MONTHLY_SQL = """
WITH r AS (SELECT * FROM pageview_hourly WHERE agent_type = 'user' AND page_title <> '-'),
s AS (SELECT year, month, project, access_method AS access, page_title AS article, sum(view_count) AS views
      FROM r GROUP BY ALL
      UNION ALL
      SELECT year, month, project, 'all-access', page_title, sum(view_count) FROM r GROUP BY ALL),
k AS (SELECT *, rank() OVER (PARTITION BY year, month, project, access ORDER BY views DESC) AS rank,
             count(*) OVER (PARTITION BY year, month, project, access, views) AS ties FROM s)
SELECT year, month, project, access, article, views, rank FROM k WHERE rank + ties - 1 <= 1000
"""

PER_PROJECT_TOTALS_MONTHLY_SQL = """
WITH s AS (
  SELECT year, month,
         CASE WHEN grouping(project) = 1 THEN 'all-projects' ELSE project END AS project,
         CASE WHEN grouping(access_method) = 1 THEN 'all-access' ELSE replace(access_method, ' ', '-') END AS access,
         CASE WHEN grouping(agent_type) = 1 THEN 'all-agents' ELSE agent_type END AS agent,
         sum(view_count) AS views
  FROM pageview_hourly
  GROUP BY GROUPING SETS ((year, month, project, access_method, agent_type), (year, month, project, access_method),
    (year, month, project, agent_type), (year, month, access_method, agent_type), (year, month, project),
    (year, month, access_method), (year, month, agent_type), (year, month)))
SELECT project, access, agent, 'monthly' AS granularity, printf('%04d%02d0100', year, month) AS timestamp, views FROM s
"""

ORACLE["top_articles_monthly"] = TOP_ARTICLES_MONTHLY_SQL
ORACLE["pageview_per_project_totals_monthly"] = PER_PROJECT_TOTALS_MONTHLY_SQL


def pageview_cube_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly title-less page views with family and namespace facts."""
    return traffic.pageview_cube(_pv(spark, base), read_table(spark, base, "wiki_namespaces"), "hour")


PAGEVIEW_CUBE_HOURLY_SQL = PAGEVIEW_CUBE_DAILY_SQL.replace(
    "SELECT make_date(year, month, day) AS date,", "SELECT make_timestamp(year, month, day, hour, 0, 0) AS hour,")
ORACLE["pageview_cube_hourly"] = PAGEVIEW_CUBE_HOURLY_SQL
