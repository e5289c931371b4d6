"""Jobs over the edit history and editor tables: editor metrics and editor geography."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagelens.operators import editors, geoeditors
from pagelens.sources.tables import read_table

SNAPSHOT = "2026-02"
INDICATOR_YEAR = "2025"


def _eh(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "edit_history")


def daily_edits_metrics(spark: SparkSession, base: str, snapshot: str = SNAPSHOT, wiki: str = "all",
                        start: str | None = None, end: str | None = None) -> DataFrame:
    """Daily created revisions overall and by anonymous, bot and registered editors."""
    return editors.daily_edits(_eh(spark, base), snapshot, wiki, start, end)


def daily_editors_metrics(spark: SparkSession, base: str, snapshot: str = SNAPSHOT, wiki: str = "all",
                          start: str | None = None, end: str | None = None) -> DataFrame:
    """Daily distinct editors overall and by kind."""
    return editors.daily_editors(_eh(spark, base), snapshot, wiki, start, end)


def daily_page_creators(spark: SparkSession, base: str, snapshot: str = SNAPSHOT, wiki: str = "all",
                        start: str | None = None, end: str | None = None) -> DataFrame:
    """Daily distinct creators of pages."""
    return editors.daily_page_creators(_eh(spark, base), snapshot, wiki, start, end)


def monthly_new_registrations(spark: SparkSession, base: str, snapshot: str = SNAPSHOT, wiki: str = "all",
                              start: str | None = None, end: str | None = None) -> DataFrame:
    """Self-created accounts per month of creation."""
    return editors.new_registrations(_eh(spark, base), snapshot, wiki, start, end)


def monthly_new_editors(spark: SparkSession, base: str, snapshot: str = SNAPSHOT, wiki: str = "all",
                        start: str | None = None, end: str | None = None) -> DataFrame:
    """Self-created users editing within a day of creation, per creation month."""
    return editors.new_editors(_eh(spark, base), snapshot, wiki, start, end)


def monthly_surviving_editors(spark: SparkSession, base: str, snapshot: str = SNAPSHOT, wiki: str = "all",
                              start: str | None = None, end: str | None = None) -> DataFrame:
    """New editors still editing 30 to 60 days after creation, per creation month."""
    return editors.surviving_editors(_eh(spark, base), snapshot, wiki, start, end)


def kb_coeditors_monthly(spark: SparkSession, base: str, hub: str = "kbhub") -> DataFrame:
    """Per encyclopedia and month, users who also edited the knowledge-base hub."""
    return editors.coeditors(_eh(spark, base), read_table(spark, base, "wiki_namespaces"), hub)


def editors_daily_from_changes(spark: SparkSession, base: str) -> DataFrame:
    """Edits per wiki, country, day, editor, origin, bot status and action from recent changes."""
    return geoeditors.editor_days(read_table(spark, base, "cu_changes"), read_table(spark, base, "user_history"),
                                  read_table(spark, base, "geo_ranges"))


def _days(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "editors_daily")


def geoeditors_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly non-bot editors per wiki and country by anonymity and activity level."""
    return geoeditors.monthly_editors(_days(spark, base))


def unique_editors_by_country_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly non-bot editors per country, edits summed across wikis first."""
    return geoeditors.monthly_editors_by_country(_days(spark, base))


def geoeditors_edits_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly non-bot edit sums per wiki, country and anonymity."""
    return geoeditors.monthly_edits(_days(spark, base))


def geoeditors_edits_yearly(spark: SparkSession, base: str, family: str = "pedia", minimum: int = 100000) -> DataFrame:
    """Yearly edit sums per country for one family above a minimum."""
    return geoeditors.yearly_edits(geoeditors.monthly_edits(_days(spark, base)),
                                   read_table(spark, base, "wiki_namespaces"), read_table(spark, base, "country_info"),
                                   family, minimum)


def geoeditors_public_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Privacy-safe monthly editors per encyclopedia and country."""
    days = _days(spark, base)
    return geoeditors.public_editors(geoeditors.monthly_editors(days), days,
                                     read_table(spark, base, "wiki_namespaces"),
                                     read_table(spark, base, "country_info"))


def editors_by_country_serving(spark: SparkSession, base: str) -> DataFrame:
    """Ordered country lists of public editor counts per project, level and month."""
    return geoeditors.editors_serving(geoeditors_public_monthly(spark, base),
                                      read_table(spark, base, "wiki_namespaces"))


def editors_by_project_group(spark: SparkSession, base: str) -> DataFrame:
    """Monthly editors per country and project group."""
    return geoeditors.editors_by_group(geoeditors.monthly_editors(_days(spark, base)),
                                       read_table(spark, base, "wiki_namespaces"))


def editor_group_pivot(spark: SparkSession, base: str, year: str = INDICATOR_YEAR) -> DataFrame:
    """Mean monthly editors per country, one column per project group."""
    return geoeditors.group_pivot(editors_by_project_group(spark, base), year)


def editors_year_over_year(spark: SparkSession, base: str) -> DataFrame:
    """Per country and year, non-bot edits over the previous year's."""
    return geoeditors.year_over_year(_days(spark, base))


def active_editor_share(spark: SparkSession, base: str, year: str = INDICATOR_YEAR) -> DataFrame:
    """Per country, share of mean monthly editors that have five or more edits."""
    return geoeditors.active_share(geoeditors.monthly_editors(_days(spark, base)),
                                   read_table(spark, base, "country_info"), year)


def project_mix_yearly(spark: SparkSession, base: str, year: str = INDICATOR_YEAR) -> DataFrame:
    """Per country and wiki, the rounded mean monthly editors and its percent of the country's total."""
    return geoeditors.project_mix(geoeditors.monthly_editors(_days(spark, base)), year)


_REV_CREATES = "FROM edit_history WHERE snapshot = '2026-02' AND event_entity = 'revision' AND event_type = 'create' AND event_timestamp IS NOT NULL"

DAILY_EDITS_SQL = f"""
WITH w AS (SELECT substr(event_timestamp, 1, 10) AS dt, count(*) AS daily_edits,
  count(*) FILTER (WHERE coalesce(event_user_is_anonymous, false)) AS daily_edits_by_anonymous_users,
  count(*) FILTER (WHERE coalesce(list_contains(event_user_groups, 'bot'), false)) AS daily_edits_by_bot_users,
  count(*) FILTER (WHERE NOT coalesce(event_user_is_anonymous, false)
                   AND NOT coalesce(list_contains(event_user_groups, 'bot'), false)) AS daily_edits_by_registered_users
  {_REV_CREATES} GROUP BY 1)
SELECT dt, metric, 'all' AS wiki_db, value FROM (UNPIVOT w ON daily_edits, daily_edits_by_anonymous_users,
  daily_edits_by_bot_users, daily_edits_by_registered_users INTO NAME metric VALUE value) WHERE value > 0
"""

DAILY_EDITORS_SQL = f"""
WITH w AS (SELECT substr(event_timestamp, 1, 10) AS dt,
  count(DISTINCT event_user_text) AS daily_unique_editors,
  count(DISTINCT event_user_text) FILTER (WHERE coalesce(event_user_is_anonymous, false)) AS daily_unique_anonymous_editors,
  count(DISTINCT event_user_id) FILTER (WHERE coalesce(list_contains(event_user_groups, 'bot'), false)) AS daily_unique_bot_editors,
  count(DISTINCT event_user_id) FILTER (WHERE NOT coalesce(event_user_is_anonymous, false)
            AND NOT coalesce(list_contains(event_user_groups, 'bot'), false)) AS daily_unique_registered_editors
  {_REV_CREATES} GROUP BY 1)
SELECT dt, metric, 'all' AS wiki_db, value FROM (UNPIVOT w ON daily_unique_editors, daily_unique_anonymous_editors,
  daily_unique_bot_editors, daily_unique_registered_editors INTO NAME metric VALUE value) WHERE value > 0
"""

DAILY_PAGE_CREATORS_SQL = """
SELECT substr(event_timestamp, 1, 10) AS dt, 'daily_unique_page_creators' AS metric, 'all' AS wiki_db,
       count(DISTINCT coalesce(CAST(event_user_id AS VARCHAR), event_user_text)) AS value
FROM edit_history WHERE snapshot = '2026-02' AND event_entity = 'page' AND event_type = 'create'
  AND event_timestamp IS NOT NULL
GROUP BY 1 HAVING value > 0
"""

NEW_REGISTRATIONS_SQL = """
SELECT substr(event_timestamp, 1, 7) || '-01' AS dt, 'monthly_new_registered_users' AS metric, 'all' AS wiki_db,
       count(DISTINCT event_user_id) AS value
FROM edit_history WHERE snapshot = '2026-02' AND event_entity = 'user' AND event_type = 'create'
  AND coalesce(event_user_is_created_by_self, false) AND event_timestamp IS NOT NULL
GROUP BY 1 HAVING value > 0
"""

_NEW_EDITOR_FLAGS = """
WITH r AS (SELECT wiki_db, event_user_id, substr(event_user_creation_timestamp, 1, 7) || '-01' AS dt,
                  epoch(try_cast(event_timestamp AS TIMESTAMP)) - epoch(try_cast(event_user_creation_timestamp AS TIMESTAMP)) AS age
           FROM edit_history WHERE snapshot = '2026-02' AND event_entity = 'revision' AND event_type = 'create'
             AND event_user_id IS NOT NULL AND coalesce(event_user_is_created_by_self, false)
             AND event_user_creation_timestamp IS NOT NULL),
f AS (SELECT wiki_db, event_user_id, dt, bool_or(coalesce(age BETWEEN 0 AND 86400, false)) AS n,
             bool_or(coalesce(age BETWEEN 2592000 AND 5184000, false)) AS s FROM r GROUP BY ALL)
"""

NEW_EDITORS_SQL = _NEW_EDITOR_FLAGS + """
SELECT dt, 'monthly_new_editors' AS metric, 'all' AS wiki_db, count(*) FILTER (WHERE n) AS value
FROM f GROUP BY dt HAVING value > 0
"""

SURVIVING_EDITORS_SQL = _NEW_EDITOR_FLAGS + """
SELECT dt, 'monthly_surviving_new_editors' AS metric, 'all' AS wiki_db, count(*) FILTER (WHERE n AND s) AS value
FROM f GROUP BY dt HAVING value > 0
"""

KB_COEDITORS_SQL = """
WITH r AS (SELECT wiki_db, substr(event_timestamp, 1, 7) AS month, event_user_text FROM edit_history
           WHERE event_entity = 'revision' AND event_type = 'create'
             AND NOT coalesce(revision_is_deleted_by_page_deletion, false) AND event_user_id IS NOT NULL
             AND NOT coalesce(event_user_is_anonymous, false)
             AND (event_user_is_bot_by IS NULL OR len(event_user_is_bot_by) = 0) AND event_timestamp IS NOT NULL),
hub AS (SELECT DISTINCT month, event_user_text FROM r WHERE wiki_db = 'kbhub'),
w AS (SELECT DISTINCT dbname FROM wiki_namespaces WHERE database_group = 'pedia')
SELECT month, wiki_db, count(DISTINCT event_user_text) AS coeditors FROM r
WHERE wiki_db IN (SELECT dbname FROM w) AND (month, event_user_text) IN (SELECT (month, event_user_text) FROM hub)
GROUP BY ALL
"""

_LEVEL = "CASE WHEN {c} >= 100 THEN '100 or more' WHEN {c} >= 5 THEN '5 to 99' WHEN {c} >= 1 THEN '1 to 4' END"


def _levels_sql(keys: str) -> str:
    return f"""
WITH e AS (SELECT {keys}, user_is_anonymous, user_fingerprint_or_name, sum(edit_count) AS e,
                  sum(namespace_zero_edit_count) AS z FROM editors_daily
           WHERE (user_is_bot_by IS NULL OR len(user_is_bot_by) = 0) AND action_type IN (0, 1) GROUP BY ALL),
s AS (SELECT {keys}, user_is_anonymous AS users_are_anonymous, {_LEVEL.format(c='e')} AS activity_level, 1 AS a, 0 AS b FROM e
      UNION ALL
      SELECT {keys}, user_is_anonymous, {_LEVEL.format(c='z')}, 0, 1 FROM e)
SELECT {keys}, users_are_anonymous, activity_level, sum(a) AS distinct_editors, sum(b) AS namespace_zero_distinct_editors
FROM s WHERE activity_level IS NOT NULL GROUP BY ALL
"""


GEOEDITORS_MONTHLY_SQL = _levels_sql("month, wiki_db, country_code")
EDITORS_BY_COUNTRY_MONTHLY_SQL = _levels_sql("month, country_code")

GEOEDITORS_EDITS_MONTHLY_SQL = """
SELECT month, wiki_db, country_code, user_is_anonymous, sum(edit_count) AS edit_count,
       sum(namespace_zero_edit_count) AS namespace_zero_edit_count
FROM editors_daily WHERE user_is_bot_by IS NULL OR len(user_is_bot_by) = 0 GROUP BY ALL
"""

GEOEDITORS_EDITS_YEARLY_SQL = f"""
WITH m AS ({GEOEDITORS_EDITS_MONTHLY_SQL}),
y AS (SELECT substr(month, 1, 4) AS year, country_code, sum(edit_count) AS edit_count,
             sum(namespace_zero_edit_count) AS namespace_zero_edit_count FROM m
      WHERE wiki_db IN (SELECT dbname FROM wiki_namespaces WHERE project_family = 'pedia') GROUP BY ALL)
SELECT year, y.country_code, c.country_name, edit_count, namespace_zero_edit_count
FROM y LEFT JOIN country_info c ON c.country_code = y.country_code WHERE namespace_zero_edit_count >= 100000
"""

GEOEDITORS_PUBLIC_MONTHLY_SQL = f"""
WITH m AS ({GEOEDITORS_MONTHLY_SQL}),
act AS (SELECT month, wiki_db FROM (
          SELECT month, wiki_db, user_fingerprint_or_name, user_is_anonymous, sum(edit_count) AS e FROM editors_daily
          WHERE (user_is_bot_by IS NULL OR len(user_is_bot_by) = 0) AND action_type IN (0, 1) GROUP BY ALL)
        WHERE e >= 5 GROUP BY ALL HAVING count(*) >= 3),
s AS (SELECT month, wiki_db, country_code, activity_level, sum(distinct_editors) AS d FROM m
      WHERE activity_level IN ('5 to 99', '100 or more')
        AND wiki_db IN (SELECT dbname FROM wiki_namespaces WHERE database_group = 'pedia')
        AND (month, wiki_db) IN (SELECT (month, wiki_db) FROM act)
        AND country_code IS NOT NULL AND country_code <> '--'
        AND country_code NOT IN (SELECT country_code FROM country_info WHERE is_protected)
      GROUP BY ALL)
SELECT month, wiki_db, country_code, activity_level, CAST(ceil(d / 10) * 10 AS BIGINT) AS editors_ceil FROM s
WHERE ceil(d / 10) * 10 > 0
"""

EDITORS_BY_COUNTRY_SERVING_SQL = f"""
WITH p AS ({GEOEDITORS_PUBLIC_MONTHLY_SQL}),
h AS (SELECT DISTINCT dbname, regexp_replace(hostname, '\\.[^.]*$', '') AS project FROM wiki_namespaces)
SELECT project, activity_level, month, country_code, editors_ceil,
       row_number() OVER (PARTITION BY project, activity_level, month ORDER BY editors_ceil DESC, country_code) AS position
FROM p JOIN h ON h.dbname = p.wiki_db
"""

EDITORS_BY_PROJECT_GROUP_SQL = f"""
WITH m AS ({GEOEDITORS_MONTHLY_SQL}), g AS (SELECT DISTINCT dbname, database_group FROM wiki_namespaces)
SELECT month, country_code, database_group AS project_group, sum(distinct_editors) AS editors
FROM m JOIN g ON g.dbname = m.wiki_db WHERE database_group IS NOT NULL GROUP BY ALL
"""

EDITOR_GROUP_PIVOT_SQL = f"""
WITH g AS ({EDITORS_BY_PROJECT_GROUP_SQL}), a AS (SELECT country_code, project_group, avg(editors) AS v FROM g
      WHERE substr(month, 1, 4) = '2025' GROUP BY ALL)
SELECT country_code,
  round(max(v) FILTER (WHERE project_group = 'pedia'), 2) AS pedia,
  round(max(v) FILTER (WHERE project_group = 'quotes'), 2) AS quotes,
  round(max(v) FILTER (WHERE project_group = 'books'), 2) AS books,
  round(max(v) FILTER (WHERE project_group = 'media'), 2) AS media,
  round(max(v) FILTER (WHERE project_group = 'kb'), 2) AS kb
FROM a GROUP BY country_code
"""

EDITORS_YEAR_OVER_YEAR_SQL = """
WITH y AS (SELECT country_code, substr(month, 1, 4) AS year, sum(edit_count) AS edits FROM editors_daily
           WHERE user_is_bot_by IS NULL OR len(user_is_bot_by) = 0 GROUP BY ALL)
SELECT a.country_code, a.year, a.edits, CASE WHEN b.edits <> 0 THEN a.edits / b.edits END AS ratio
FROM y a LEFT JOIN y b ON a.country_code IS NOT DISTINCT FROM b.country_code
  AND CAST(b.year AS INTEGER) + 1 = CAST(a.year AS INTEGER)
"""

ACTIVE_EDITOR_SHARE_SQL = f"""
WITH m AS ({GEOEDITORS_MONTHLY_SQL}),
pm AS (SELECT month, country_code,
              sum(CASE WHEN activity_level IN ('5 to 99', '100 or more') THEN distinct_editors ELSE 0 END) AS a,
              sum(distinct_editors) AS t FROM m WHERE substr(month, 1, 4) = '2025' GROUP BY ALL),
mm AS (SELECT country_code, avg(a) AS active_mean, avg(t) AS all_mean FROM pm GROUP BY ALL)
SELECT c.country_code, active_mean, all_mean, CASE WHEN all_mean <> 0 THEN active_mean / all_mean END AS share
FROM (SELECT DISTINCT country_code FROM country_info) c LEFT JOIN mm USING (country_code)
"""

PROJECT_MIX_YEARLY_SQL = f"""
WITH m AS ({GEOEDITORS_MONTHLY_SQL}),
pm AS (SELECT month, wiki_db, country_code, sum(distinct_editors) AS d FROM m WHERE substr(month, 1, 4) = '2025' GROUP BY ALL),
me AS (SELECT country_code, wiki_db, CAST(round(avg(d)) AS BIGINT) AS mean_editors FROM pm GROUP BY ALL)
SELECT country_code, wiki_db, mean_editors,
       CASE WHEN sum(mean_editors) OVER (PARTITION BY country_code) <> 0
            THEN mean_editors / sum(mean_editors) OVER (PARTITION BY country_code) * 100 END AS percent
FROM me
"""

EDITORS_DAILY_FROM_CHANGES_SQL = """
WITH c AS (
  SELECT *, strptime(cuc_timestamp, '%Y%m%d%H%M%S') AS ts,
         CASE WHEN regexp_full_match(cuc_ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')
              THEN CAST(split_part(cuc_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(cuc_ip, '.', 2) AS BIGINT) * 65536
                 + CAST(split_part(cuc_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(cuc_ip, '.', 4) AS BIGINT) END AS n
  FROM cu_changes),
g AS (SELECT c.cuc_id, g.country_code, g.network_origin,
             row_number() OVER (PARTITION BY c.cuc_id ORDER BY g.range_end - g.range_start, g.range_start DESC) AS k
      FROM c JOIN geo_ranges g ON c.n BETWEEN g.range_start AND g.range_end),
u AS (SELECT c.cuc_id, h.is_bot_by_historical,
             row_number() OVER (PARTITION BY c.cuc_id ORDER BY try_cast(h.start_timestamp AS TIMESTAMP) DESC NULLS LAST,
                                try_cast(h.end_timestamp AS TIMESTAMP) DESC NULLS FIRST,
                                coalesce(CAST(h.is_bot_by_historical AS VARCHAR), '') DESC) AS k
      FROM c JOIN user_history h ON h.wiki_db = c.wiki_db AND h.user_id = c.cuc_user
        AND (h.start_timestamp IS NULL OR try_cast(h.start_timestamp AS TIMESTAMP) <= c.ts)
        AND (h.end_timestamp IS NULL OR c.ts < try_cast(h.end_timestamp AS TIMESTAMP))),
r AS (SELECT c.wiki_db, coalesce(g.country_code, '--') AS country_code,
             CASE WHEN c.cuc_user <> 0 THEN c.cuc_user_text ELSE md5(coalesce(c.cuc_ip, '') || coalesce(c.cuc_agent, '')) END
               AS user_fingerprint_or_name,
             c.cuc_user = 0 AS user_is_anonymous, CAST(c.ts AS DATE) AS date,
             coalesce(g.network_origin, 'internet') AS network_origin,
             coalesce(u.is_bot_by_historical, []::VARCHAR[]) AS user_is_bot_by, c.cuc_type AS action_type, c.cuc_namespace
      FROM c LEFT JOIN (SELECT * FROM g WHERE k = 1) g ON g.cuc_id = c.cuc_id
      LEFT JOIN (SELECT * FROM u WHERE k = 1) u ON u.cuc_id = c.cuc_id)
SELECT wiki_db, country_code, user_fingerprint_or_name, user_is_anonymous, date, network_origin, user_is_bot_by,
       action_type, count(*) AS edit_count, count(*) FILTER (WHERE cuc_namespace = 0) AS namespace_zero_edit_count
FROM r GROUP BY ALL
"""

ORACLE = {
    "daily_edits_metrics": DAILY_EDITS_SQL,
    "daily_editors_metrics": DAILY_EDITORS_SQL,
    "daily_page_creators": DAILY_PAGE_CREATORS_SQL,
    "monthly_new_registrations": NEW_REGISTRATIONS_SQL,
    "monthly_new_editors": NEW_EDITORS_SQL,
    "monthly_surviving_editors": SURVIVING_EDITORS_SQL,
    "kb_coeditors_monthly": KB_COEDITORS_SQL,
    "editors_daily_from_changes": EDITORS_DAILY_FROM_CHANGES_SQL,
    "geoeditors_monthly": GEOEDITORS_MONTHLY_SQL,
    "unique_editors_by_country_monthly": EDITORS_BY_COUNTRY_MONTHLY_SQL,
    "geoeditors_edits_monthly": GEOEDITORS_EDITS_MONTHLY_SQL,
    "geoeditors_edits_yearly": GEOEDITORS_EDITS_YEARLY_SQL,
    "geoeditors_public_monthly": GEOEDITORS_PUBLIC_MONTHLY_SQL,
    "editors_by_country_serving": EDITORS_BY_COUNTRY_SERVING_SQL,
    "editors_by_project_group": EDITORS_BY_PROJECT_GROUP_SQL,
    "editor_group_pivot": EDITOR_GROUP_PIVOT_SQL,
    "editors_year_over_year": EDITORS_YEAR_OVER_YEAR_SQL,
    "active_editor_share": ACTIVE_EDITOR_SHARE_SQL,
    "project_mix_yearly": PROJECT_MIX_YEARLY_SQL,
}


def editor_retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Share of each month's new editors who still edit in later months."""
    return editors.retention_cohorts(read_table(spark, base, "edit_history"))


RETENTION_COHORTS_SQL = """
WITH e AS (SELECT DISTINCT wiki_db, event_user_id AS u, substr(event_timestamp, 1, 7) AS m FROM edit_history
           WHERE event_entity = 'revision' AND event_type = 'create' AND event_user_id IS NOT NULL AND event_timestamp IS NOT NULL),
c AS (SELECT wiki_db, u, min(m) AS cohort FROM e GROUP BY ALL),
s AS (SELECT wiki_db, cohort, count(*) AS cohort_size FROM c GROUP BY ALL),
g AS (SELECT s.*, unnest(range(0, 1 + datediff('month', CAST(cohort || '-01' AS DATE),
                                             CAST((SELECT max(m) FROM e) || '-01' AS DATE)))) AS months_since FROM s),
a AS (SELECT wiki_db, cohort, datediff('month', CAST(cohort || '-01' AS DATE), CAST(m || '-01' AS DATE)) AS months_since, count(*) AS n
      FROM e JOIN c USING (wiki_db, u) GROUP BY ALL)
SELECT wiki_db, cohort, CAST(months_since AS INTEGER) AS months_since, cohort_size, coalesce(n, 0) AS active_editors,
       coalesce(n, 0) / cohort_size AS retention
FROM g LEFT JOIN a USING (wiki_db, cohort, months_since)
"""

ORACLE["editor_retention_cohorts"] = RETENTION_COHORTS_SQL
