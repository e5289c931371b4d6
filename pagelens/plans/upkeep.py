"""Jobs of table upkeep and of graph-shaped inputs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pagelens.operators import categories, upkeep
from pagelens.sources.tables import read_table

RETENTION_CUTOFF = datetime(2026, 3, 2, 0)


def retention_report(spark: SparkSession, base: str, cutoff: datetime = RETENTION_CUTOFF,
                     allowed_days: int = 90) -> DataFrame:
    """Rows per hourly request partition and whether it expires at the cutoff."""
    return upkeep.retention_report(read_table(spark, base, "webrequest"), cutoff, allowed_days)


def category_paths(spark: SparkSession, base: str, max_depth: int = 20) -> DataFrame:
    """Every path from a node of the stand-in category graph up to a root (nodes 1 to 6)."""
    nodes, edges = categories.part_category_graph(read_table(spark, base, "part"))
    return categories.category_paths(edges, nodes, roots=[1, 2, 3, 4, 5, 6], max_depth=max_depth)


RETENTION_REPORT_SQL = """
SELECT year, month, day, hour, count(*) AS rows,
       make_timestamp(year, month, day, hour, 0, 0) + INTERVAL 1 HOUR <= TIMESTAMP '2026-03-02 00:00:00' AS expired
FROM webrequest GROUP BY ALL
"""

CATEGORY_PATHS_SQL = """
WITH RECURSIVE e AS (
  SELECT p_partkey AS child, p_partkey // 7 AS parent FROM part WHERE p_partkey >= 7
  UNION ALL SELECT p_partkey, p_partkey // 5 FROM part WHERE p_partkey >= 7 AND p_partkey % 11 = 0),
p(node, path, last) AS (
  SELECT p_partkey, [p_partkey], p_partkey FROM part
  UNION ALL
  SELECT p.node, list_append(p.path, e.parent), e.parent FROM p JOIN e ON e.child = p.last
  WHERE p.last NOT IN (1, 2, 3, 4, 5, 6) AND NOT list_contains(p.path, e.parent) AND len(p.path) <= 20)
SELECT node, last AS root, len(path) - 1 AS depth, path FROM p WHERE last IN (1, 2, 3, 4, 5, 6)
"""

ORACLE = {
    "retention_report": RETENTION_REPORT_SQL,
    "category_paths": CATEGORY_PATHS_SQL,
}


# Columns copied from the revision table with their types, and retired columns given typed NULLs.
REVISION_IMPORT_COLUMNS = {"rev_id": "bigint", "rev_page": "bigint", "rev_parent_id": "bigint", "rev_actor": "bigint",
                           "rev_timestamp": "string", "rev_len": "bigint", "rev_sha1": "string",
                           "rev_deleted": "int", "rev_minor_edit": "boolean", "wiki_db": "string"}
REVISION_RETIRED = {"rev_content_model": "string", "rev_content_format": "string"}


def import_wiki_snapshot(spark: SparkSession, base: str, source_snapshot: str = "2026-02",
                         snapshot: str = "2026-03", since: str | None = None,
                         until: str | None = None) -> DataFrame:
    """The revision table copied into a new snapshot with projection, types, NULL stand-ins and a time range."""
    from pyspark.sql import functions as F
    src = read_table(spark, base, "revisions").filter(F.col("snapshot") == source_snapshot)
    return upkeep.import_snapshot(src, REVISION_IMPORT_COLUMNS, snapshot, "rev_timestamp", since, until,
                                  REVISION_RETIRED)

IMPORT_WIKI_SNAPSHOT_SQL = """
SELECT rev_id, rev_page, rev_parent_id, rev_actor, rev_timestamp, rev_len, rev_sha1, rev_deleted, rev_minor_edit, wiki_db,
       CAST(NULL AS VARCHAR) AS rev_content_model, CAST(NULL AS VARCHAR) AS rev_content_format, '2026-03' AS snapshot
FROM revisions WHERE snapshot = '2026-02'
"""

ORACLE["import_wiki_snapshot"] = IMPORT_WIKI_SNAPSHOT_SQL
