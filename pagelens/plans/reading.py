"""Jobs about what readers read together and how many they are."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pagelens.operators import reading
from pagelens.sources.sinks import overwrite_partitions
from pagelens.sources.tables import read_period, read_table


def related_articles_by_readers(spark: SparkSession, base: str, minimum: int = 10, n: int = 10) -> DataFrame:
    """For every article the articles of its project most read by the same readers."""
    return reading.related_articles(reading.article_readers(read_table(spark, base, "webrequest")), minimum, n)


def reader_reach(spark: SparkSession, base: str, table: str | None = None, start: str | None = None, end: str | None = None) -> DataFrame:
    """Estimated readers per hour, day and month of each project, from stored hourly summaries.

    Summaries of the hours from ``start`` to ``end`` (default: all) replace those of the same hours in the
    catalog table ``table``, to be kept from run to run; without it the run makes a new one.
    """
    table = table or f"hourly_readers_{uuid4().hex}"
    requests = read_period(read_table(spark, base, "webrequest"), start, end)
    overwrite_partitions(reading.hourly_readers(requests), table, reading.HOUR)
    return reading.reach(spark.table(table))


RELATED_ARTICLES_SQL = """
WITH v AS (SELECT DISTINCT pageview_info['project'] AS project, pageview_info['page_title'] AS page_title,
                  {'a': ip, 'b': user_agent, 'c': accept_language, 'd': year, 'e': month, 'f': day} AS reader
           FROM webrequest WHERE is_pageview AND agent_type = 'user' AND pageview_info['project'] <> '' AND pageview_info['page_title'] <> ''),
c AS (SELECT project, page_title, count(*) AS readers FROM v GROUP BY ALL),
p AS (SELECT a.project, a.page_title, b.page_title AS related_title, count(*) AS shared_readers
      FROM v a JOIN v b ON a.project = b.project AND a.reader IS NOT DISTINCT FROM b.reader AND a.page_title <> b.page_title
      GROUP BY ALL HAVING count(*) >= 10)
SELECT p.project, p.page_title, related_title, shared_readers,
       CAST(shared_readers AS DOUBLE) * shared_readers / (CAST(c.readers AS DOUBLE) * d.readers) AS similarity,
       row_number() OVER (PARTITION BY p.project, p.page_title
                          ORDER BY CAST(shared_readers AS DOUBLE) * shared_readers / (CAST(c.readers AS DOUBLE) * d.readers) DESC, related_title) AS rank
FROM p JOIN c ON c.project = p.project AND c.page_title = p.page_title JOIN c d ON d.project = p.project AND d.page_title = related_title
QUALIFY rank <= 10
"""

ORACLE = {
    "related_articles_by_readers": RELATED_ARTICLES_SQL,
}
