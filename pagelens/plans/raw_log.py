"""Jobs over the raw request log: loss measurement, gating and the first refinement steps."""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.functions.hosts import normalize_host
from pagelens.functions.spread import written
from pagelens.operators import quality, refine
from pagelens.plans.publishing import gate_hours
from pagelens.session import checkpoint_dir
from pagelens.sources.tables import read_table

RECHECK_HOUR = datetime(2026, 3, 2, 0)
STATUS_START = datetime(2026, 2, 28, 22)
STATUS_END = datetime(2026, 3, 4, 2)


def webrequest_sequence_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per host and arrival hour: sequence range, actual, expected, duplicate and incomplete rows."""
    return quality.sequence_stats(read_table(spark, base, "webrequest_raw"))


def webrequest_sequence_stats_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Loss and duplication per source and arrival hour, hosts that restarted left out."""
    return quality.sequence_stats_hourly(quality.sequence_stats(read_table(spark, base, "webrequest_raw")))


def webrequest_data_loss_alarms(spark: SparkSession, base: str, loss_limit: float = 2.0,
                                incomplete_limit: float = 2.0, path: str | None = None) -> DataFrame:
    """Alarm rows for hours whose loss or incomplete share is above its limit.

    The alarm lines, and a mark for each source and hour without one, are written to the new folder ``path``
    (by default one in the shared checkpoint folder).
    """
    hourly = written(webrequest_sequence_stats_hourly(spark, base))
    alarms = quality.loss_alarms(hourly, loss_limit, incomplete_limit)
    gate_hours(hourly, alarms, path or f"{checkpoint_dir(spark)}/loss-{uuid4().hex}")
    return alarms


def webrequest_missing_runs(spark: SparkSession, base: str) -> DataFrame:
    """Every gap in a host's sequence numbers within an arrival hour."""
    return quality.missing_runs(read_table(spark, base, "webrequest_raw"))


def webrequest_dataloss_recheck(spark: SparkSession, base: str, hour: datetime = RECHECK_HOUR) -> DataFrame:
    """Apparent loss of one hour rechecked against the neighbouring hours."""
    return quality.recheck_loss(read_table(spark, base, "webrequest_raw"), hour)


def webrequest_partition_status(spark: SparkSession, base: str, start: datetime = STATUS_START,
                                end: datetime = STATUS_END, loss_limit: float = 2.0) -> DataFrame:
    """Present, missing or faulty status of each source and hour in a range."""
    return quality.partition_status(read_table(spark, base, "webrequest_raw"), start, end, loss_limit)


def webrequest_raw_dedupe(spark: SparkSession, base: str, excluded: list[tuple[str, int]] | None = None) -> DataFrame:
    """The raw log without listed bad pairs and without exact duplicate deliveries."""
    raw = read_table(spark, base, "webrequest_raw")
    ex = None
    if excluded:
        ex = spark.createDataFrame(excluded, "hostname string, sequence bigint")
    return refine.dedupe_requests(raw, ex)


def webrequest_header_maps(spark: SparkSession, base: str) -> DataFrame:
    """Analytics and TLS header maps, request time, page id and namespace of each raw row."""
    raw = read_table(spark, base, "webrequest_raw").select("hostname", "sequence", "dt", "x_analytics", "tls")
    return refine.expand_headers(raw).select("hostname", "sequence", "ts", "x_analytics_map", "tls_map",
                                             "page_id", "namespace_id")


def webrequest_ip_geolocation(spark: SparkSession, base: str) -> DataFrame:
    """Geography, ISP and network origin of each raw row from the IP range table."""
    raw = read_table(spark, base, "webrequest_raw").select("hostname", "sequence", "ip")
    out = refine.geolocate(raw, "ip", read_table(spark, base, "geo_ranges"), read_table(spark, base, "country_info"))
    return out.select("hostname", "sequence", "ip", "country_code", "country_name", "continent", "subdivision",
                      "city", "network_origin", "isp", "as_number")


def normalize_request_hosts(spark: SparkSession, base: str) -> DataFrame:
    """Project class, project, qualifiers, top-level domain and family of each request host."""
    raw = read_table(spark, base, "webrequest_raw").select("hostname", "sequence", "uri_host")
    return raw.select("hostname", "sequence", "uri_host", normalize_host(F.col("uri_host")).alias("h")).select(
        "hostname", "sequence", "uri_host", "h.project_class", "h.project", "h.qualifiers", "h.tld",
        "h.project_family")


# DuckDB statements stating what the jobs above return, over the tables
# registered as views under their names. Tests compare each job with its statement.

SEQUENCE_STATS_SQL = """
WITH g AS (
  SELECT webrequest_source, year, month, day, hour, hostname,
         min(sequence) FILTER (WHERE dt IS NOT NULL AND dt <> '-') AS sequence_min,
         max(sequence) FILTER (WHERE dt IS NOT NULL AND dt <> '-') AS sequence_max,
         count(*) FILTER (WHERE dt IS NOT NULL AND dt <> '-') AS a,
         count(DISTINCT sequence) FILTER (WHERE dt IS NOT NULL AND dt <> '-') AS d,
         count(*) FILTER (WHERE dt IS NOT NULL AND dt <> '-' AND sequence IS NULL) AS ns,
         count(*) FILTER (WHERE dt = '-') AS count_incomplete
  FROM webrequest_raw GROUP BY ALL)
SELECT webrequest_source, year, month, day, hour, hostname, sequence_min, sequence_max,
       CASE WHEN a > 0 THEN a END AS count_actual,
       CASE WHEN a > 0 THEN sequence_max - sequence_min + 1 END AS count_expected,
       CASE WHEN a > 0 THEN sequence_max - sequence_min + 1 - a END AS count_different,
       CASE WHEN a > 0 THEN a - d END AS count_duplicate,
       CASE WHEN a > 0 THEN ns END AS count_null_sequence,
       CASE WHEN a > 0 THEN (a / (sequence_max - sequence_min + 1) - 1) * 100 END AS percent_different,
       count_incomplete
FROM g
"""

SEQUENCE_STATS_HOURLY_SQL = f"""
WITH s AS ({SEQUENCE_STATS_SQL}), k AS (SELECT * FROM s WHERE sequence_min IS NOT NULL AND sequence_min <> 0)
SELECT webrequest_source, year, month, day, hour,
       sum(count_actual) AS count_actual, sum(count_expected) AS count_expected,
       sum(count_null_sequence) AS count_null_sequence, sum(count_duplicate) AS count_duplicate,
       sum(count_different) + sum(count_duplicate) AS count_lost,
       round(sum(count_duplicate) / sum(count_expected) * 100, 8) AS percent_duplicate,
       round((sum(count_different) + sum(count_duplicate)) / sum(count_expected) * 100, 8) AS percent_lost,
       sum(count_incomplete) AS count_incomplete
FROM k GROUP BY ALL
"""

DATA_LOSS_ALARMS_SQL = f"""
WITH h AS ({SEQUENCE_STATS_HOURLY_SQL}),
i AS (SELECT *, count_incomplete / (count_actual + count_incomplete) * 100 AS incomplete_percent FROM h)
SELECT webrequest_source, year, month, day, hour, count_lost, percent_lost, count_incomplete,
       incomplete_percent, 'error' AS level
FROM i WHERE percent_lost > 2 OR incomplete_percent > 2
"""

MISSING_RUNS_SQL = """
WITH s AS (SELECT webrequest_source, year, month, day, hour, hostname, sequence, min(dt) AS dt
           FROM webrequest_raw WHERE dt IS NOT NULL AND dt <> '-' AND sequence IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lead(sequence) OVER w AS sequence_after, lead(dt) OVER w AS dt_after FROM s
      WINDOW w AS (PARTITION BY webrequest_source, year, month, day, hour, hostname ORDER BY sequence))
SELECT webrequest_source, year, month, day, hour, hostname, sequence AS sequence_before, sequence_after,
       sequence_after - sequence - 1 AS missing_count, dt AS dt_before, dt_after
FROM l WHERE sequence_after - sequence > 1
"""

DATALOSS_RECHECK_SQL = """
WITH r AS (SELECT *, make_timestamp(year, month, day, hour, 0, 0) AS hts FROM webrequest_raw),
near AS (SELECT * FROM r WHERE hts BETWEEN TIMESTAMP '2026-03-01 23:00:00' AND TIMESTAMP '2026-03-02 01:00:00'),
rng AS (SELECT webrequest_source, hostname, min(sequence) AS lo, max(sequence) AS hi FROM near
        WHERE hts = TIMESTAMP '2026-03-02 00:00:00' AND dt IS NOT NULL AND dt <> '-' GROUP BY ALL
        HAVING min(sequence) IS NOT NULL AND min(sequence) <> 0),
f AS (SELECT rng.webrequest_source, rng.hostname, count(DISTINCT n.sequence) AS found,
             count(*) FILTER (WHERE n.hts = TIMESTAMP '2026-03-01 23:00:00') AS b,
             count(*) FILTER (WHERE n.hts = TIMESTAMP '2026-03-02 00:00:00') AS c,
             count(*) FILTER (WHERE n.hts = TIMESTAMP '2026-03-02 01:00:00') AS a
      FROM rng JOIN near n ON n.webrequest_source = rng.webrequest_source AND n.hostname = rng.hostname
       AND n.sequence BETWEEN rng.lo AND rng.hi GROUP BY ALL)
SELECT rng.webrequest_source, rng.hostname, hi - lo + 1 AS expected, coalesce(found, 0) AS found,
       hi - lo + 1 - coalesce(found, 0) AS remaining_loss, hi - lo + 1 - coalesce(found, 0) = 0 AS is_false_alarm,
       coalesce(b, 0) AS rows_in_hour_before, coalesce(c, 0) AS rows_in_hour, coalesce(a, 0) AS rows_in_hour_after
FROM rng LEFT JOIN f USING (webrequest_source, hostname)
"""

PARTITION_STATUS_SQL = f"""
WITH hrs AS (SELECT unnest(generate_series(TIMESTAMP '2026-02-28 22:00:00', TIMESTAMP '2026-03-04 01:00:00',
                                           INTERVAL 1 HOUR)) AS t),
grid AS (SELECT s AS webrequest_source, year(t) AS year, month(t) AS month, day(t) AS day, hour(t) AS hour
         FROM hrs, (VALUES ('text'), ('upload')) v(s)),
p AS (SELECT DISTINCT webrequest_source, year, month, day, hour FROM webrequest_raw),
h AS ({SEQUENCE_STATS_HOURLY_SQL})
SELECT g.webrequest_source, g.year, g.month, g.day, g.hour,
       CASE WHEN p.year IS NULL THEN 'missing'
            WHEN h.percent_lost IS NULL OR h.percent_lost > 2 THEN 'faulty' ELSE 'present' END AS status,
       CASE WHEN p.year IS NOT NULL THEN h.percent_lost END AS percent_lost
FROM grid g LEFT JOIN p USING (webrequest_source, year, month, day, hour)
LEFT JOIN h USING (webrequest_source, year, month, day, hour)
"""

RAW_DEDUPE_SQL = "SELECT DISTINCT * FROM webrequest_raw"

HEADER_MAPS_SQL = """
WITH e AS (
  SELECT hostname, sequence, dt,
         CASE WHEN x_analytics IS NULL OR x_analytics = '-' THEN NULL ELSE string_split(x_analytics, ';') END AS xa,
         CASE WHEN tls IS NULL OR tls = '-' THEN NULL ELSE string_split(tls, ';') END AS tl
  FROM webrequest_raw),
m AS (
  SELECT *,
    map_from_entries(list_transform(list_filter(
      list_transform(xa, lambda x, i: struct_pack(k := split_part(x, '=', 1),
          v := CASE WHEN strpos(x, '=') > 0 THEN substr(x, strpos(x, '=') + 1) END, i := i)),
      lambda s: NOT list_contains(list_transform(xa[s.i + 1:], lambda y: split_part(y, '=', 1)), s.k)),
      lambda s: struct_pack(key := s.k, value := s.v))) AS x_analytics_map,
    map_from_entries(list_transform(list_filter(
      list_transform(tl, lambda x, i: struct_pack(k := split_part(x, '=', 1),
          v := CASE WHEN strpos(x, '=') > 0 THEN substr(x, strpos(x, '=') + 1) END, i := i)),
      lambda s: NOT list_contains(list_transform(tl[s.i + 1:], lambda y: split_part(y, '=', 1)), s.k)),
      lambda s: struct_pack(key := s.k, value := s.v))) AS tls_map
  FROM e)
SELECT hostname, sequence,
       CASE WHEN dt = '-' THEN NULL ELSE try_cast(dt AS TIMESTAMPTZ) END AS ts,
       x_analytics_map, tls_map,
       try_cast(x_analytics_map['page_id'] AS BIGINT) AS page_id,
       try_cast(x_analytics_map['ns'] AS INTEGER) AS namespace_id
FROM m
"""

IP_GEOLOCATION_SQL = """
WITH r AS (
  SELECT hostname, sequence, ip,
         CASE WHEN regexp_full_match(ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')
              THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
                 + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS n,
         row_number() OVER () AS rid
  FROM webrequest_raw),
c AS (SELECT r.rid, g.*, row_number() OVER (PARTITION BY r.rid ORDER BY g.range_end - g.range_start, g.range_start DESC) AS k
      FROM r JOIN geo_ranges g ON r.n BETWEEN g.range_start AND g.range_end)
SELECT r.hostname, r.sequence, r.ip, coalesce(c.country_code, '--') AS country_code,
       CASE WHEN c.country_code IS NULL THEN 'Unknown' ELSE ci.country_name END AS country_name,
       CASE WHEN c.country_code IS NULL THEN 'Unknown' ELSE ci.continent END AS continent,
       c.subdivision, c.city, coalesce(c.network_origin, 'internet') AS network_origin, c.isp, c.as_number
FROM r LEFT JOIN (SELECT * FROM c WHERE k = 1) c ON c.rid = r.rid
LEFT JOIN country_info ci ON ci.country_code = c.country_code
"""

NORMALIZE_HOSTS_SQL = """
WITH h AS (SELECT hostname, sequence, uri_host, lower(trim(uri_host)) AS h FROM webrequest_raw),
p AS (SELECT *, string_split(h, '.') AS parts,
             h IS NOT NULL AND h <> '-' AND len(string_split(h, '.')) >= 3 AS ok FROM h)
SELECT hostname, sequence, uri_host,
       CASE WHEN ok THEN parts[-2] END AS project_class, CASE WHEN ok THEN parts[1] END AS project,
       CASE WHEN ok THEN parts[2:len(parts) - 2] ELSE []::VARCHAR[] END AS qualifiers,
       CASE WHEN ok THEN parts[-1] END AS tld, CASE WHEN ok THEN parts[-2] END AS project_family
FROM p
"""

ORACLE = {
    "webrequest_sequence_stats": SEQUENCE_STATS_SQL,
    "webrequest_sequence_stats_hourly": SEQUENCE_STATS_HOURLY_SQL,
    "webrequest_data_loss_alarms": DATA_LOSS_ALARMS_SQL,
    "webrequest_missing_runs": MISSING_RUNS_SQL,
    "webrequest_dataloss_recheck": DATALOSS_RECHECK_SQL,
    "webrequest_partition_status": PARTITION_STATUS_SQL,
    "webrequest_raw_dedupe": RAW_DEDUPE_SQL,
    "webrequest_header_maps": HEADER_MAPS_SQL,
    "webrequest_ip_geolocation": IP_GEOLOCATION_SQL,
    "normalize_request_hosts": NORMALIZE_HOSTS_SQL,
}
