"""Jobs over database snapshots and the denormalized edit history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagelens.functions.spread import written
from pagelens.operators import history
from pagelens.sources.tables import read_table

SNAPSHOT = "2026-02"


def revision_features(spark: SparkSession, base: str, snapshot: str = SNAPSHOT) -> DataFrame:
    """Per revision: byte change, hidden parts, running counts and gaps per actor and page."""
    return history.revision_features(read_table(spark, base, "revisions"), snapshot)


def identity_reverts(spark: SparkSession, base: str, snapshot: str = SNAPSHOT) -> DataFrame:
    """Identity reverts and the revisions they undo."""
    return history.identity_reverts(read_table(spark, base, "revisions"), snapshot)


def snapshot_growth_check(spark: SparkSession, base: str, prev: str = "2026-01", new: str = SNAPSHOT,
                          top: int = 50) -> DataFrame:
    """Growth of counts between two snapshots for the most active wikis; fails when too many are out of range."""
    comparison = written(history.compare_snapshots(read_table(spark, base, "revisions"), prev, new, top))
    history.check_growth(comparison)
    return comparison


def retain_snapshots(spark: SparkSession, base: str, keep: int = 6) -> DataFrame:
    """Revision rows of the newest snapshots (and of non-standard ones)."""
    return history.retain_snapshots(read_table(spark, base, "revisions"), keep)


def edit_hourly_cube(spark: SparkSession, base: str) -> DataFrame:
    """Hourly edits and byte changes by user, tenure, count band, namespace kind and platform."""
    return history.edits_hourly(read_table(spark, base, "edit_history"), read_table(spark, base, "wiki_namespaces"))


def history_metric_timeseries(spark: SparkSession, base: str) -> DataFrame:
    """Daily editing series per wiki."""
    return history.history_timeseries(read_table(spark, base, "edit_history"))


def history_top_pages_by_edits(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """Per wiki and month, pages with most edits."""
    return history.top_pages_by_edits(read_table(spark, base, "edit_history"), n)


def history_top_editors_by_bytes(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """Per wiki and month, registered editors adding most net bytes."""
    return history.top_editors_by_bytes(read_table(spark, base, "edit_history"), n)


def history_top_pages_by_contributors_approx(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """Per wiki and month, pages with most distinct contributors."""
    return history.top_pages_by_contributors(read_table(spark, base, "edit_history"), n)


REVISION_FEATURES_SQL = """
WITH r AS (SELECT *, epoch(strptime(rev_timestamp, '%Y%m%d%H%M%S')) AS s FROM revisions WHERE snapshot = '2026-02')
SELECT a.wiki_db, a.rev_id,
       CASE WHEN a.rev_parent_id = 0 THEN a.rev_len ELSE a.rev_len - p.rev_len END AS bytes_diff,
       (a.rev_deleted & 1) <> 0 AS text_hidden, (a.rev_deleted & 2) <> 0 AS comment_hidden,
       (a.rev_deleted & 4) <> 0 AS actor_hidden,
       row_number() OVER wa AS actor_revision_count, a.s - lag(a.s) OVER wa AS actor_seconds_since_previous,
       row_number() OVER wp AS page_revision_count, a.s - lag(a.s) OVER wp AS page_seconds_since_previous
FROM r a LEFT JOIN r p ON p.wiki_db = a.wiki_db AND p.rev_id = a.rev_parent_id
WINDOW wa AS (PARTITION BY a.wiki_db, a.rev_actor ORDER BY a.rev_timestamp, a.rev_id),
       wp AS (PARTITION BY a.wiki_db, a.rev_page ORDER BY a.rev_timestamp, a.rev_id)
"""

IDENTITY_REVERTS_SQL = """
WITH r AS (SELECT *, epoch(strptime(rev_timestamp, '%Y%m%d%H%M%S')) AS s,
                  row_number() OVER (PARTITION BY wiki_db, rev_page ORDER BY rev_timestamp, rev_id) AS pos
           FROM revisions WHERE snapshot = '2026-02'),
p AS (SELECT *, CASE WHEN rev_sha1 IS NOT NULL THEN lag(pos) OVER (PARTITION BY wiki_db, rev_page, rev_sha1 ORDER BY pos) END AS prev
      FROM r),
v AS (SELECT * FROM p WHERE pos - prev > 1),
c AS (SELECT x.wiki_db, x.rev_id, arg_min(v.rev_id, v.pos) AS rid, arg_min(v.s, v.pos) AS rs
      FROM p x JOIN v ON v.wiki_db = x.wiki_db AND v.rev_page = x.rev_page AND x.pos > v.prev AND x.pos < v.pos
      GROUP BY ALL)
SELECT p.wiki_db, p.rev_id, coalesce(p.pos - p.prev > 1, false) AS is_identity_revert, c.rid IS NOT NULL AS is_identity_reverted,
       c.rid AS reverting_rev_id, c.rs - p.s AS seconds_to_revert
FROM p LEFT JOIN c USING (wiki_db, rev_id)
"""

SNAPSHOT_GROWTH_SQL = """
WITH c AS (SELECT wiki_db, snapshot, count(*) AS revisions, count(DISTINCT rev_page) AS pages,
                  count(DISTINCT rev_actor) AS actors FROM revisions WHERE snapshot IN ('2026-01', '2026-02') GROUP BY ALL),
t AS (SELECT wiki_db FROM c WHERE snapshot = '2026-02' ORDER BY revisions DESC, wiki_db LIMIT 50),
l AS (UNPIVOT (SELECT * FROM c WHERE wiki_db IN (SELECT wiki_db FROM t)) ON revisions, pages, actors
      INTO NAME metric VALUE value),
w AS (SELECT wiki_db, metric, coalesce(sum(value) FILTER (WHERE snapshot = '2026-01'), 0) AS prev_value,
             coalesce(sum(value) FILTER (WHERE snapshot = '2026-02'), 0) AS new_value FROM l GROUP BY ALL)
SELECT wiki_db, metric, prev_value, new_value,
       CASE WHEN prev_value <> 0 THEN new_value / prev_value - 1 END AS growth,
       coalesce(CASE WHEN prev_value <> 0 THEN new_value / prev_value - 1 END BETWEEN -0.01 AND 1.0, false) AS in_range
FROM w
"""

RETAIN_SNAPSHOTS_SQL = """
WITH s AS (SELECT DISTINCT snapshot FROM revisions),
k AS (SELECT snapshot, NOT regexp_full_match(snapshot, '[0-9]{4}-[0-9]{2}(-[0-9]{2})?')
             OR row_number() OVER (PARTITION BY regexp_full_match(snapshot, '[0-9]{4}-[0-9]{2}(-[0-9]{2})?')
                                   ORDER BY snapshot DESC) <= 6 AS kept FROM s)
SELECT * FROM revisions WHERE snapshot IN (SELECT snapshot FROM k WHERE kept)
"""

EDIT_HOURLY_CUBE_SQL = """
WITH r AS (
  SELECT e.*, try_cast(event_timestamp AS TIMESTAMP) AS ts,
         least(try_cast(event_user_registration_timestamp AS TIMESTAMP), try_cast(event_user_creation_timestamp AS TIMESTAMP),
               try_cast(event_user_first_edit_timestamp AS TIMESTAMP)) AS f
  FROM edit_history e WHERE event_entity = 'revision' AND event_type = 'create' AND event_timestamp IS NOT NULL),
b AS (
  SELECT date_trunc('hour', ts) AS hour, r.wiki_db, n.project_family, event_user_is_anonymous AS user_is_anonymous,
    coalesce(len(event_user_is_bot_by_historical) > 0, false) AS user_is_bot,
    CASE WHEN f IS NULL THEN 'Undefined'
         WHEN epoch(ts) - epoch(f) < 86400 THEN '0-1 days' WHEN epoch(ts) - epoch(f) < 7 * 86400 THEN '1-7 days'
         WHEN epoch(ts) - epoch(f) < 30 * 86400 THEN '7-30 days' WHEN epoch(ts) - epoch(f) < 90 * 86400 THEN '30-90 days'
         WHEN epoch(ts) - epoch(f) < 365 * 86400 THEN '90-365 days'
         WHEN epoch(ts) - epoch(f) < 1095 * 86400 THEN '365-1095 days'
         WHEN epoch(ts) - epoch(f) < 3650 * 86400 THEN '1095-3650 days' ELSE '3650+ days' END AS user_tenure_bucket,
    CASE WHEN event_user_revision_count IS NULL THEN 'Undefined' WHEN event_user_revision_count < 5 THEN '1-4'
         WHEN event_user_revision_count < 100 THEN '5-99' WHEN event_user_revision_count < 1000 THEN '100-999'
         WHEN event_user_revision_count < 10000 THEN '1000-9999' ELSE '10000+' END AS edit_count_bucket,
    page_namespace_is_content AS namespace_is_content,
    CASE WHEN list_contains(coalesce(revision_tags, []), 'mobile app edit') THEN 'App'
         WHEN list_contains(coalesce(revision_tags, []), 'mobile web edit') THEN 'Mobile web' ELSE 'Other' END AS platform,
    revision_text_bytes_diff AS d
  FROM r LEFT JOIN (SELECT DISTINCT dbname, project_family FROM wiki_namespaces) n ON n.dbname = r.wiki_db)
SELECT hour, wiki_db, project_family, user_is_anonymous, user_is_bot, user_tenure_bucket, edit_count_bucket,
       namespace_is_content, platform, count(*) AS edit_count, sum(d) AS text_bytes_diff, sum(abs(d)) AS text_bytes_diff_abs
FROM b GROUP BY ALL
"""

HISTORY_TIMESERIES_SQL = """
WITH r AS (SELECT *, substr(event_timestamp, 1, 10) AS day,
                  event_entity = 'revision' AND event_type = 'create' AS rev FROM edit_history WHERE event_timestamp IS NOT NULL),
w AS (SELECT day, wiki_db,
  count(*) FILTER (WHERE event_entity = 'page' AND event_type IN ('create', 'restore'))
    - count(*) FILTER (WHERE event_entity = 'page' AND event_type = 'delete') AS new_pages,
  count(DISTINCT page_id) FILTER (WHERE rev) AS edited_pages,
  count(*) FILTER (WHERE event_entity = 'user' AND event_type = 'create') AS new_users,
  count(DISTINCT CASE WHEN coalesce(event_user_is_anonymous, false) THEN 't:' || event_user_text
                      ELSE 'i:' || CAST(event_user_id AS VARCHAR) END) FILTER (WHERE rev) AS editors,
  count(*) FILTER (WHERE rev) AS edits,
  coalesce(sum(revision_text_bytes_diff) FILTER (WHERE rev), 0) AS net_bytes,
  coalesce(sum(abs(revision_text_bytes_diff)) FILTER (WHERE rev), 0) AS abs_bytes
  FROM r GROUP BY ALL)
SELECT day, wiki_db, metric, CAST(value AS BIGINT) AS value
FROM (UNPIVOT w ON new_pages, edited_pages, new_users, editors, edits, net_bytes, abs_bytes INTO NAME metric VALUE value)
"""

TOP_PAGES_BY_EDITS_SQL = """
WITH a AS (SELECT substr(event_timestamp, 1, 7) AS month, wiki_db, page_id, count(*) AS edits, max(page_title) AS page_title
           FROM edit_history WHERE event_entity = 'revision' AND event_type = 'create' AND page_id IS NOT NULL
             AND event_timestamp IS NOT NULL AND NOT coalesce(revision_is_deleted_by_page_deletion, false) GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY month, wiki_db ORDER BY edits DESC, page_id) AS rank FROM a)
SELECT month, wiki_db, page_id, page_title, edits, rank FROM k WHERE rank <= 100
"""

TOP_EDITORS_BY_BYTES_SQL = """
WITH a AS (SELECT substr(event_timestamp, 1, 7) AS month, wiki_db, event_user_id,
                  coalesce(sum(revision_text_bytes_diff), 0) AS net_bytes, count(*) AS edits
           FROM edit_history WHERE event_entity = 'revision' AND event_type = 'create' AND event_user_id IS NOT NULL
             AND event_timestamp IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY month, wiki_db ORDER BY net_bytes DESC, event_user_id) AS rank FROM a)
SELECT month, wiki_db, event_user_id, net_bytes, edits, rank FROM k WHERE rank <= 100
"""

TOP_PAGES_BY_CONTRIBUTORS_SQL = """
WITH a AS (SELECT substr(event_timestamp, 1, 7) AS month, wiki_db, page_id,
                  count(DISTINCT CASE WHEN coalesce(event_user_is_anonymous, false) THEN 't:' || event_user_text
                                      ELSE 'i:' || CAST(event_user_id AS VARCHAR) END) AS contributors
           FROM edit_history WHERE event_entity = 'revision' AND event_type = 'create' AND page_id IS NOT NULL
             AND event_timestamp IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY month, wiki_db ORDER BY contributors DESC, page_id) AS rank FROM a)
SELECT month, wiki_db, page_id, contributors FROM k WHERE rank <= 100
"""

ORACLE = {
    "revision_features": REVISION_FEATURES_SQL,
    "identity_reverts": IDENTITY_REVERTS_SQL,
    "snapshot_growth_check": SNAPSHOT_GROWTH_SQL,
    "retain_snapshots": RETAIN_SNAPSHOTS_SQL,
    "edit_hourly_cube": EDIT_HOURLY_CUBE_SQL,
    "history_metric_timeseries": HISTORY_TIMESERIES_SQL,
    "history_top_pages_by_edits": TOP_PAGES_BY_EDITS_SQL,
    "history_top_editors_by_bytes": TOP_EDITORS_BY_BYTES_SQL,
    "history_top_pages_by_contributors_approx": TOP_PAGES_BY_CONTRIBUTORS_SQL,
}


def page_history_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """Validity intervals of page titles and namespaces from the page events."""
    from pagelens.operators import rebuild
    return rebuild.page_states(read_table(spark, base, "edit_history"))


def user_history_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """Validity intervals of user names, groups and bot status from the user events and the user table."""
    from pagelens.operators import rebuild
    return rebuild.user_states(read_table(spark, base, "edit_history"), read_table(spark, base, "user_history"))


def denormalize_edit_history(spark: SparkSession, base: str, snapshot: str = SNAPSHOT) -> DataFrame:
    """Revision, page and user events with attributes as they were then and as they are now."""
    from pagelens.operators import rebuild
    return rebuild.denormalize(read_table(spark, base, "revisions"), read_table(spark, base, "user_history"),
                               read_table(spark, base, "edit_history"), snapshot)


def history_reduced(spark: SparkSession, base: str) -> DataFrame:
    """Slim events with nameless daily and monthly digests per user and per page."""
    from pagelens.operators import rebuild
    return rebuild.reduce_history(read_table(spark, base, "edit_history"), read_table(spark, base, "wiki_namespaces"))


def export_history_dumps(spark: SparkSession, base: str) -> DataFrame:
    """Tab-separated dump lines of the edit history keyed by wiki and time bucket."""
    from pagelens.operators import rebuild
    return rebuild.export_lines(read_table(spark, base, "edit_history"))


def history_top_users_by_edits(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """Per wiki and month, registered users with most edits."""
    return history.history_top(read_table(spark, base, "edit_history"), "user", "edits", n)


def history_top_pages_by_net_bytes(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """Per wiki and month, pages with the largest net byte change."""
    return history.history_top(read_table(spark, base, "edit_history"), "page", "net_bytes", n)


def history_top_pages_by_abs_bytes(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """Per wiki and month, pages with the largest absolute byte change."""
    return history.history_top(read_table(spark, base, "edit_history"), "page", "abs_bytes", n)


def history_top_users_by_abs_bytes(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """Per wiki and month, registered users with the largest absolute byte change."""
    return history.history_top(read_table(spark, base, "edit_history"), "user", "abs_bytes", n)


def history_content_edits_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly editing series per wiki restricted to content pages."""
    return history.history_timeseries(read_table(spark, base, "edit_history"), page_type="content", grain="monthly")


def _history_top_sql(key: str, value: str, extra: str) -> str:
    return f"""
WITH a AS (SELECT substr(event_timestamp, 1, 7) AS month, wiki_db, {key}, {value} AS v
           FROM edit_history WHERE event_entity = 'revision' AND event_type = 'create' AND {key} IS NOT NULL
             AND event_timestamp IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY month, wiki_db ORDER BY v DESC, {key}) AS rank FROM a)
SELECT month, wiki_db, {key}, CAST(v AS BIGINT) AS {extra}, rank FROM k WHERE rank <= 100
"""


TOP_USERS_BY_EDITS_SQL = _history_top_sql("event_user_id", "count(*)", "edits")
TOP_PAGES_BY_NET_BYTES_SQL = _history_top_sql("page_id", "coalesce(sum(revision_text_bytes_diff), 0)", "net_bytes")
TOP_PAGES_BY_ABS_BYTES_SQL = _history_top_sql("page_id", "coalesce(sum(abs(revision_text_bytes_diff)), 0)", "abs_bytes")
TOP_USERS_BY_ABS_BYTES_SQL = _history_top_sql("event_user_id", "coalesce(sum(abs(revision_text_bytes_diff)), 0)",
                                              "abs_bytes")

CONTENT_EDITS_MONTHLY_SQL = """
WITH r AS (SELECT *, substr(event_timestamp, 1, 7) AS day,
                  event_entity = 'revision' AND event_type = 'create' AS rev FROM edit_history
           WHERE event_timestamp IS NOT NULL AND coalesce(page_namespace_is_content, false)),
w AS (SELECT day, wiki_db,
  count(*) FILTER (WHERE event_entity = 'page' AND event_type IN ('create', 'restore'))
    - count(*) FILTER (WHERE event_entity = 'page' AND event_type = 'delete') AS new_pages,
  count(DISTINCT page_id) FILTER (WHERE rev) AS edited_pages,
  count(*) FILTER (WHERE event_entity = 'user' AND event_type = 'create') AS new_users,
  count(DISTINCT CASE WHEN coalesce(event_user_is_anonymous, false) THEN 't:' || event_user_text
                      ELSE 'i:' || CAST(event_user_id AS VARCHAR) END) FILTER (WHERE rev) AS editors,
  count(*) FILTER (WHERE rev) AS edits,
  coalesce(sum(revision_text_bytes_diff) FILTER (WHERE rev), 0) AS net_bytes,
  coalesce(sum(abs(revision_text_bytes_diff)) FILTER (WHERE rev), 0) AS abs_bytes
  FROM r GROUP BY ALL)
SELECT day, wiki_db, metric, CAST(value AS BIGINT) AS value
FROM (UNPIVOT w ON new_pages, edited_pages, new_users, editors, edits, net_bytes, abs_bytes INTO NAME metric VALUE value)
"""

ORACLE["history_top_users_by_edits"] = TOP_USERS_BY_EDITS_SQL
ORACLE["history_top_pages_by_net_bytes"] = TOP_PAGES_BY_NET_BYTES_SQL
ORACLE["history_top_pages_by_abs_bytes"] = TOP_PAGES_BY_ABS_BYTES_SQL
ORACLE["history_top_users_by_abs_bytes"] = TOP_USERS_BY_ABS_BYTES_SQL
ORACLE["history_content_edits_monthly"] = CONTENT_EDITS_MONTHLY_SQL


PAGE_HISTORY_REBUILD_SQL = """
WITH e AS (SELECT wiki_db, page_id, try_cast(event_timestamp AS TIMESTAMP) AS ts, event_type, page_title_historical,
                  page_namespace_historical FROM edit_history WHERE event_entity = 'page' AND page_id IS NOT NULL),
s AS (SELECT *, lead(ts) OVER w AS te,
             last(page_title_historical) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS page_title,
             last(page_namespace_historical) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS page_namespace
      FROM e WINDOW w AS (PARTITION BY wiki_db, page_id ORDER BY ts ASC NULLS FIRST, event_type, page_title_historical,
                                          page_namespace_historical))
SELECT wiki_db, page_id, page_title, page_title_historical, page_namespace, page_namespace_historical,
       event_type = 'delete' AS page_is_deleted, strftime(ts, '%Y-%m-%d %H:%M:%S') || '.0' AS start_timestamp,
       strftime(te, '%Y-%m-%d %H:%M:%S') || '.0' AS end_timestamp, event_type AS caused_by_event_type
FROM s
"""

USER_HISTORY_REBUILD_SQL = """
WITH e AS (SELECT wiki_db, event_user_id AS user_id, try_cast(event_timestamp AS TIMESTAMP) AS ts, event_type,
                  event_user_text_historical AS user_text_historical,
                  coalesce(event_user_groups_historical, []::VARCHAR[]) AS user_groups_historical,
                  coalesce(event_user_is_bot_by_historical, []::VARCHAR[]) AS is_bot_by_historical
           FROM edit_history WHERE event_entity = 'user' AND event_user_id IS NOT NULL),
s AS (SELECT *, lead(ts) OVER (PARTITION BY wiki_db, user_id ORDER BY ts ASC NULLS FIRST, event_type,
                                             user_text_historical, array_to_string(user_groups_historical, ','),
                                             array_to_string(is_bot_by_historical, ',')) AS te FROM e),
c AS (SELECT wiki_db, user_id,
             arg_max(user_text, (coalesce(start_timestamp, ''), user_text, created_by_self)) AS user_text,
             arg_max(created_by_self, (coalesce(start_timestamp, ''), user_text, created_by_self)) AS created_by_self
      FROM user_history WHERE end_timestamp IS NULL GROUP BY ALL)
SELECT s.wiki_db, s.user_id, coalesce(c.user_text, s.user_text_historical) AS user_text, s.user_text_historical,
       s.user_groups_historical, s.is_bot_by_historical, coalesce(c.created_by_self, false) AS created_by_self,
       strftime(ts, '%Y-%m-%d %H:%M:%S') || '.0' AS start_timestamp, strftime(te, '%Y-%m-%d %H:%M:%S') || '.0' AS end_timestamp,
       event_type AS caused_by_event_type
FROM s LEFT JOIN c ON c.wiki_db = s.wiki_db AND c.user_id = s.user_id
"""

ORACLE["page_history_rebuild"] = PAGE_HISTORY_REBUILD_SQL
ORACLE["user_history_rebuild"] = USER_HISTORY_REBUILD_SQL


HISTORY_REDUCED_SQL = r"""
WITH projects AS (SELECT dbname, regexp_replace(min(hostname), '^www\.|\.[^.]+$', '', 'g') AS project FROM wiki_namespaces GROUP BY dbname),
prefixes AS (SELECT dbname, namespace, min(namespace_canonical_name) || ':' AS prefix FROM wiki_namespaces
             WHERE namespace_canonical_name <> '' GROUP BY dbname, namespace),
events AS (
  SELECT coalesce(p.project, h.wiki_db) AS project, event_entity, event_type, event_timestamp,
         coalesce(event_user_text, event_user_text_historical) AS user_text,
         CASE WHEN event_user_is_anonymous THEN 'anonymous'
              WHEN list_contains(coalesce(event_user_is_bot_by, event_user_is_bot_by_historical), 'group') THEN 'group_bot'
              WHEN list_contains(coalesce(event_user_is_bot_by, event_user_is_bot_by_historical), 'name') THEN 'name_bot'
              ELSE 'user' END AS user_type,
         coalesce(x.prefix, '') || coalesce(page_title, page_title_historical) AS page_title, page_namespace,
         CASE WHEN page_namespace_is_content THEN 'content' ELSE 'non_content' END AS page_type,
         list_filter([CASE WHEN page_is_redirect THEN 'redirect' END, CASE WHEN event_user_is_created_by_self THEN 'self_created' END],
                     lambda t: t IS NOT NULL) AS other_tags,
         revision_text_bytes_diff AS text_bytes_diff, abs(revision_text_bytes_diff) AS text_bytes_diff_abs,
         CAST(event_entity = 'revision' AS BIGINT) AS revisions, event_user_id, page_id
  FROM edit_history h LEFT JOIN projects p ON p.dbname = h.wiki_db
       LEFT JOIN prefixes x ON x.dbname = h.wiki_db AND x.namespace = coalesce(page_namespace, page_namespace_historical)
  WHERE event_timestamp IS NOT NULL AND NOT (event_entity = 'page' AND coalesce(page_is_deleted, false))
        AND NOT (event_entity = 'revision' AND coalesce(revision_is_deleted_by_page_deletion, false))),
edits AS (SELECT * FROM events WHERE event_entity = 'revision' AND event_type = 'create'),
keyed AS (SELECT *, 'user' AS entity, coalesce('id:' || event_user_id, 'name:' || user_text, '') AS k FROM edits
          UNION ALL SELECT *, 'page', coalesce(CAST(page_id AS VARCHAR), '') FROM edits WHERE NOT list_contains(other_tags, 'redirect')),
timed AS (SELECT *, 'daily_digest' AS digest, substr(event_timestamp, 1, 10) || ' 00:00:00.0' AS start FROM keyed
          UNION ALL SELECT *, 'monthly_digest', substr(event_timestamp, 1, 7) || '-01 00:00:00.0' FROM keyed)
SELECT * EXCLUDE (event_user_id, page_id) FROM events
UNION ALL
SELECT project, entity, digest, start, NULL, coalesce(user_type, 'all'), NULL, NULL, coalesce(page_type, 'all'), []::VARCHAR[],
       sum(text_bytes_diff), sum(text_bytes_diff_abs), sum(revisions)
FROM timed GROUP BY GROUPING SETS ((project, entity, digest, start, k, user_type, page_type), (project, entity, digest, start, k, user_type),
                                   (project, entity, digest, start, k, page_type), (project, entity, digest, start, k))
"""
ORACLE["history_reduced"] = HISTORY_REDUCED_SQL


def snapshot_change_log(spark: SparkSession, base: str) -> DataFrame:
    """What changed between successive snapshots, so that copies can be updated without a full reload."""
    return history.snapshot_changes(read_table(spark, base, "revisions"))


def article_views_and_edits(spark: SparkSession, base: str) -> DataFrame:
    """Readership of each page beside its upkeep."""
    return history.article_upkeep(*(read_table(spark, base, t) for t in ("pageview_hourly", "edit_history", "wiki_namespaces")))


_COMPARED = ["rev_actor", "rev_deleted", "rev_len", "rev_minor_edit", "rev_page", "rev_parent_id", "rev_sha1", "rev_timestamp"]

SNAPSHOT_CHANGE_LOG_SQL = f"""
WITH n AS (SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS before FROM (SELECT DISTINCT snapshot FROM revisions)),
r AS (SELECT DISTINCT * FROM revisions),
a AS (SELECT n.snapshot AS s, r.* FROM r JOIN n ON r.snapshot = n.snapshot WHERE n.before IS NOT NULL),
b AS (SELECT n.snapshot AS s, r.* FROM r JOIN n ON r.snapshot = n.before),
j AS (SELECT coalesce(a.s, b.s) AS snapshot, coalesce(a.wiki_db, b.wiki_db) AS wiki_db, coalesce(a.rev_id, b.rev_id) AS rev_id,
             CASE WHEN b.s IS NULL THEN 'added' WHEN a.s IS NULL THEN 'removed' ELSE 'changed' END AS change,
             CASE WHEN a.s IS NULL OR b.s IS NULL THEN []::VARCHAR[] ELSE list_filter([{", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _COMPARED)}], lambda x: x IS NOT NULL) END AS changed_columns,
             {", ".join(f"CASE WHEN a.s IS NULL THEN b.{c} ELSE a.{c} END AS {c}" for c in _COMPARED)}
      FROM a FULL JOIN b ON a.s = b.s AND a.wiki_db = b.wiki_db AND a.rev_id = b.rev_id)
SELECT snapshot, wiki_db, rev_id, change, changed_columns, rev_page, rev_parent_id, rev_actor, rev_timestamp, rev_len, rev_sha1,
       rev_deleted, rev_minor_edit FROM j WHERE change <> 'changed' OR len(changed_columns) > 0
"""

ORACLE["snapshot_change_log"] = SNAPSHOT_CHANGE_LOG_SQL


def user_block_periods(spark: SparkSession, base: str) -> DataFrame:
    """When each user or address was blocked, with blocks that were changed, lifted or ran out."""
    from pagelens.operators import blocks
    return blocks.block_periods(read_table(spark, base, "block_log"))


USER_BLOCK_PERIODS_SQL = """
WITH r AS (SELECT wiki_db, target_user_id AS user_id, CASE WHEN target_user_id IS NULL THEN target_text END AS address, log_id, log_action,
                  try_strptime(log_timestamp, '%Y%m%d%H%M%S') AS t,
                  CASE WHEN log_expiry <> 'infinity' THEN try_strptime(log_expiry, '%Y%m%d%H%M%S') END AS e
           FROM block_log WHERE log_action IN ('block', 'reblock', 'unblock') AND try_strptime(log_timestamp, '%Y%m%d%H%M%S') IS NOT NULL),
s AS (SELECT *, lead(t) OVER w AS next_t, lead(log_action) OVER w AS next_action FROM r WINDOW w AS (PARTITION BY wiki_db, user_id, address ORDER BY t, log_id)),
b AS (SELECT *, least(e, next_t) AS until, CASE WHEN next_action = 'unblock' AND (e IS NULL OR next_t < e) THEN 'unblock' WHEN least(e, next_t) IS NOT NULL THEN 'expiry' END AS how
      FROM s WHERE log_action <> 'unblock' AND (e IS NULL OR e > t)),
g AS (SELECT *, CASE WHEN lag(until) OVER w = t THEN 0 ELSE 1 END AS opens FROM b WINDOW w AS (PARTITION BY wiki_db, user_id, address ORDER BY t, log_id)),
n AS (SELECT *, sum(opens) OVER (PARTITION BY wiki_db, user_id, address ORDER BY t, log_id) AS period FROM g)
SELECT wiki_db, user_id, address, min(t) AS blocked_from, arg_max(until, (t, log_id)) AS blocked_until, arg_max(how, (t, log_id)) AS ended_by
FROM (SELECT * REPLACE (coalesce(until, TIMESTAMP '9999-01-01') AS until, coalesce(how, '') AS how) FROM n)
GROUP BY wiki_db, user_id, address, period HAVING arg_max(until, (t, log_id)) > min(t)
"""
USER_BLOCK_PERIODS_SQL = f"""
SELECT * REPLACE (nullif(blocked_until, TIMESTAMP '9999-01-01') AS blocked_until, nullif(ended_by, '') AS ended_by) FROM ({USER_BLOCK_PERIODS_SQL})
"""
ORACLE["user_block_periods"] = USER_BLOCK_PERIODS_SQL
