"""End-to-end workloads that chain the jobs the way they run in production."""

from __future__ import annotations

from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.operators import actors, editors, history, publish, quality, traffic
from pagelens.functions.ranking import json_list
from pagelens.sources.sinks import replace_partition
from pagelens.sources.tables import read_period, read_table

GATE_KEYS = ["webrequest_source", "year", "month", "day", "hour"]


def request_log_to_top_lists(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    """Daily traffic workload: loss gate, actor labelling, page-view counts, top lists and totals.

    Hours of the raw log with a loss alarm are held back: their refined
    requests are left out (anti-join on the hour keys). Actors are measured
    and labelled on the remaining requests, automated actors' views are
    relabelled, page views are counted per hour, and the day's top-article
    lists (one JSON list per project and access) and per-project totals are
    published as rows of ``product, day, project, access, agent, payload``.
    """
    raw = read_table(spark, base, "webrequest_raw")
    alarms = quality.loss_alarms(quality.sequence_stats_hourly(quality.sequence_stats(raw)))
    requests = read_table(spark, base, "webrequest").join(
        F.broadcast(alarms.select(*GATE_KEYS)), GATE_KEYS, "left_anti")
    labels = actors.label_actors(actors.actor_rollup(actors.actor_metrics(requests)))
    views = actors.actor_pageviews(requests, labels)
    pageviews = traffic.pageviews_hourly(views)
    top = publish.top_articles(pageviews, n)
    lists = json_list(top, ["year", "month", "day", "project", "access"], ["article", "views", "rank"],
                      ["rank", "article"], "payload")
    totals = publish.project_totals(pageviews, "daily")
    day = F.make_date("year", "month", "day")
    out_lists = lists.select(F.lit("top_articles").alias("product"), day.alias("day"), "project", "access",
                             F.lit("user").alias("agent"), "payload")
    out_totals = totals.select(F.lit("project_totals").alias("product"),
                               F.to_date(F.substring("timestamp", 1, 8), "yyyyMMdd").alias("day"),
                               "project", "access", "agent", F.col("views").cast("string").alias("payload"))
    return out_lists.unionByName(out_totals)


def snapshot_to_edit_metrics(spark: SparkSession, base: str, prev: str = "2026-01", new: str = "2026-02") -> DataFrame:
    """Monthly editing workload: growth check of the new snapshot, then cube and editor metrics.

    The run stops (raises) when too many per-wiki counts shrink or more than
    double between snapshots. Otherwise it returns metric rows ``(dt, metric,
    wiki_db, value)``: the daily editor metrics, the daily history series and
    the daily edit totals of the hourly cube.
    """
    revisions = read_table(spark, base, "revisions")
    history.check_growth(history.compare_snapshots(revisions, prev, new))
    eh = read_table(spark, base, "edit_history").filter(F.col("snapshot") == new)
    parts = [
        editors.daily_edits(eh, new),
        editors.daily_editors(eh, new),
        history.history_timeseries(eh).select(F.col("day").alias("dt"), "metric", "wiki_db", "value"),
        history.edits_hourly(eh, read_table(spark, base, "wiki_namespaces"))
        .groupBy(F.date_format("hour", "yyyy-MM-dd").alias("dt"), "wiki_db")
        .agg(F.sum("edit_count").alias("value"))
        .select("dt", F.lit("cube_edits").alias("metric"), "wiki_db", F.col("value").cast("bigint")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _edit_metrics_sql() -> str:
    from pagelens.plans.editing import DAILY_EDITORS_SQL, DAILY_EDITS_SQL
    from pagelens.plans.history import EDIT_HOURLY_CUBE_SQL, HISTORY_TIMESERIES_SQL
    return f"""
SELECT dt, metric, wiki_db, value FROM ({DAILY_EDITS_SQL})
UNION ALL SELECT dt, metric, wiki_db, value FROM ({DAILY_EDITORS_SQL})
UNION ALL SELECT day AS dt, metric, wiki_db, value FROM ({HISTORY_TIMESERIES_SQL.replace("FROM edit_history WHERE",
                                                                                       "FROM edit_history WHERE snapshot = '2026-02' AND")})
UNION ALL SELECT strftime(hour, '%Y-%m-%d') AS dt, 'cube_edits' AS metric, wiki_db, CAST(sum(edit_count) AS BIGINT) AS value
FROM ({EDIT_HOURLY_CUBE_SQL.replace("WHERE event_entity = 'revision'", "WHERE snapshot = '2026-02' AND event_entity = 'revision'")})
GROUP BY 1, 3
"""


SNAPSHOT_TO_EDIT_METRICS_SQL = _edit_metrics_sql()

ORACLE = {"snapshot_to_edit_metrics": SNAPSHOT_TO_EDIT_METRICS_SQL}


def _top_lists_sql() -> str:
    from pagelens.plans.raw_log import DATA_LOSS_ALARMS_SQL
    from pagelens.plans.requests import ACTOR_LABELS_SQL, _POPULATION_SQL
    labels = ACTOR_LABELS_SQL.replace("FROM webrequest WHERE", "FROM gated WHERE")
    return f"""
WITH alarms AS ({DATA_LOSS_ALARMS_SQL}),
gated AS (SELECT * FROM webrequest w WHERE NOT EXISTS (
            SELECT 1 FROM alarms a WHERE a.webrequest_source = w.webrequest_source AND a.year = w.year
              AND a.month = w.month AND a.day = w.day AND a.hour = w.hour)),
auto AS (SELECT DISTINCT ip, user_agent, accept_language, domain, year, month, day, hour FROM ({labels})
         WHERE label = 'automated'),
gp AS (SELECT *, {_POPULATION_SQL.replace(chr(10), ' ')} AS in_pop FROM gated),
v AS (SELECT g.*, CASE WHEN g.in_pop AND a.year IS NOT NULL THEN 'automated' ELSE g.agent_type END AS agent
      FROM gp g LEFT JOIN auto a ON g.ip IS NOT DISTINCT FROM a.ip AND g.user_agent IS NOT DISTINCT FROM a.user_agent
        AND g.accept_language IS NOT DISTINCT FROM a.accept_language AND lower(g.uri_host) IS NOT DISTINCT FROM a.domain
        AND g.year = a.year AND g.month = a.month AND g.day = a.day AND g.hour = a.hour
      WHERE g.is_pageview AND g.pageview_info['project'] IS NOT NULL AND g.pageview_info['project'] <> ''),
pv AS (SELECT year, month, day, pageview_info['project'] AS project, pageview_info['page_title'] AS page_title,
              access_method, agent, count(*) AS view_count FROM v GROUP BY ALL),
r AS (SELECT * FROM pv WHERE agent = 'user' AND page_title <> '-'),
s AS (SELECT year, month, day, project, access_method AS access, page_title AS article, sum(view_count) AS views
      FROM r GROUP BY ALL
      UNION ALL
      SELECT year, month, day, project, 'all-access', page_title, sum(view_count) FROM r GROUP BY ALL),
k AS (SELECT *, rank() OVER (PARTITION BY year, month, day, project, access ORDER BY views DESC) AS rank,
             count(*) OVER (PARTITION BY year, month, day, project, access, views) AS ties FROM s),
top AS (SELECT * FROM k WHERE rank + ties - 1 <= 1000),
lists AS (SELECT 'top_articles' AS product, make_date(year, month, day) AS day, project, access, 'user' AS agent,
                 to_json(list(struct_pack(article := article, views := views, rank := CAST(rank AS INTEGER))
                              ORDER BY rank, article)) AS payload
          FROM top GROUP BY year, month, day, project, access),
tot AS (SELECT year, month, day,
               CASE WHEN grouping(project) = 1 THEN 'all-projects' ELSE project END AS project,
               CASE WHEN grouping(access_method) = 1 THEN 'all-access' ELSE replace(access_method, ' ', '-') END AS access,
               CASE WHEN grouping(agent) = 1 THEN 'all-agents' ELSE agent END AS agent, sum(view_count) AS views
        FROM pv GROUP BY GROUPING SETS ((year, month, day, project, access_method, agent), (year, month, day, project, access_method),
          (year, month, day, project, agent), (year, month, day, access_method, agent), (year, month, day, project),
          (year, month, day, access_method), (year, month, day, agent), (year, month, day)))
SELECT product, day, project, access, agent, CAST(payload AS VARCHAR) AS payload FROM lists
UNION ALL
SELECT 'project_totals', make_date(year, month, day), project, access, agent, CAST(views AS VARCHAR) FROM tot
"""


REQUEST_LOG_TO_TOP_LISTS_SQL = _top_lists_sql()
ORACLE["request_log_to_top_lists"] = REQUEST_LOG_TO_TOP_LISTS_SQL


def traffic_hour_refresh(spark: SparkSession, base: str, hour: datetime = datetime(2026, 3, 3),
                         tables: str | None = None) -> DataFrame:
    """The page-view chain for one hour: measure and label actors, relabel their views and count them.

    Only the 24 hours that end with ``hour`` are read. Each step replaces this hour in its own catalog
    table and goes on from there; other hours stay as they are. ``tables`` is the prefix of the tables'
    names, to be kept from run to run; without it the run makes new ones. Returns the hour's view counts.
    """
    prefix = tables or f"traffic_{uuid4().hex}"
    at = {"year": hour.year, "month": hour.month, "day": hour.day, "hour": hour.hour}
    replace = lambda df, name: replace_partition(df, f"{prefix}_{name}", at)
    after = hour + timedelta(hours=1)
    this_hour = lambda df: read_period(df, f"{hour:%Y-%m-%d %H}", f"{after:%Y-%m-%d %H}")
    requests = read_period(read_table(spark, base, "webrequest"), f"{after - timedelta(hours=24):%Y-%m-%d %H}", f"{after:%Y-%m-%d %H}")
    metrics = actors.actor_metrics(requests)
    replace(this_hour(metrics), "actor_metrics")
    rollup = replace(actors.actor_rollup(metrics, target=hour), "actor_rollup")
    labels = replace(actors.label_actors(rollup), "actor_labels")
    views = replace(actors.actor_pageviews(this_hour(requests), labels), "actor_views")
    project = F.col("pageview_info")["project"]
    counts = views.filter(project.isNotNull() & (project != "")).groupBy(
        *GATE_KEYS[1:], project.alias("project"), F.col("pageview_info")["page_title"].alias("page_title"), "access_method",
        "agent_type", F.col("geocoded_data")["country_code"].alias("country_code")).agg(F.count("*").alias("view_count"))
    return replace(counts, "view_counts").select(*counts.columns)


def _hour_refresh_sql() -> str:
    from pagelens.plans.requests import ACTOR_LABELS_SQL, _POPULATION_SQL
    return f"""
WITH auto AS (SELECT DISTINCT ip, user_agent, accept_language, domain, year, month, day, hour FROM ({ACTOR_LABELS_SQL})
              WHERE label = 'automated'),
g AS (SELECT *, {_POPULATION_SQL.replace(chr(10), ' ')} AS in_pop FROM webrequest),
v AS (SELECT g.*, CASE WHEN g.in_pop AND a.year IS NOT NULL THEN 'automated' ELSE g.agent_type END AS agent
      FROM g LEFT JOIN auto a ON g.ip IS NOT DISTINCT FROM a.ip AND g.user_agent IS NOT DISTINCT FROM a.user_agent
        AND g.accept_language IS NOT DISTINCT FROM a.accept_language AND lower(g.uri_host) IS NOT DISTINCT FROM a.domain
        AND g.year = a.year AND g.month = a.month AND g.day = a.day AND g.hour = a.hour
      WHERE g.is_pageview AND g.pageview_info['project'] <> '' AND g.year = 2026 AND g.month = 3 AND g.day = 3 AND g.hour = 0)
SELECT year, month, day, hour, pageview_info['project'] AS project, pageview_info['page_title'] AS page_title, access_method,
       agent AS agent_type, geocoded_data['country_code'] AS country_code, count(*) AS view_count FROM v GROUP BY ALL
"""


TRAFFIC_HOUR_REFRESH_SQL = _hour_refresh_sql()
ORACLE["traffic_hour_refresh"] = TRAFFIC_HOUR_REFRESH_SQL
