"""Jobs that make events fit for long-term storage: sanitizing and pseudonymizing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.operators import privacy
from pagelens.sources.tables import read_table
from pagelens.streaming.messages import BANNER_IMPRESSION, NETFLOW, dedupe_redeliveries, parse_time, parse_value

# Fields kept or hashed per event table (topic); every other field becomes a typed NULL.
ALLOWLIST = {
    "banner_impression": {"dt": "keep", "wiki": "keep",
                          "event": {"campaign": "keep", "banner": "keep", "country": "keep", "result": "keep",
                                    "recordImpressionSampleRate": "keep"},
                          "userAgent": {"browser_family": "keep", "os_family": "keep", "is_bot": "keep"}},
    "netflow": {"stamp_inserted": "keep", "ip_proto": "keep", "port_dst": "keep", "as_src": "keep",
                "as_dst": "keep", "bytes": "keep", "packets": "keep", "ip_src": "hash", "ip_dst": "hash"},
}
SCHEMAS = {"banner_impression": BANNER_IMPRESSION, "netflow": NETFLOW}
SALT_START = datetime(2026, 1, 1)


def sanitize_events(spark: SparkSession, base: str, salt: str = "sanitize-salt") -> DataFrame:
    """Allowlisted event fields per topic, with listed identifiers hashed and all else NULL, as JSON."""
    msgs = dedupe_redeliveries(read_table(spark, base, "stream_messages"))
    parts = []
    for topic, schema in SCHEMAS.items():
        ev = parse_value(msgs.filter(F.col("topic") == topic), schema, "event").filter(F.col("event").isNotNull())
        clean = privacy.sanitize(ev, "event", schema, ALLOWLIST[topic], salt)
        parts.append(clean.select("topic", "kafka_partition", "kafka_offset", F.to_json("event").alias("event")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pseudonymize_events(spark: SparkSession, base: str, secret: str = "salt-secret", months_per_period: int = 2) -> DataFrame:
    """Flow events with addresses replaced by hashes salted per two-month period, for all periods with events."""
    msgs = dedupe_redeliveries(read_table(spark, base, "stream_messages").filter(F.col("topic") == "netflow"))
    ev = parse_value(msgs, NETFLOW).filter(F.col("m").isNotNull())
    ev = ev.select("kafka_partition", "kafka_offset",
                   parse_time(F.col("m")["stamp_inserted"]).alias("event_time"),
                   F.col("m")["ip_src"].alias("ip_src"), F.col("m")["ip_dst"].alias("ip_dst"),
                   F.col("m")["bytes"].alias("bytes")).filter(F.col("event_time").isNotNull())
    months = F.floor(F.months_between("event_time", F.lit(SALT_START).cast("timestamp")) / months_per_period)
    first, last = ev.agg(F.min(months), F.max(months)).first()
    first, last = first or 0, last or 0
    salts = privacy.period_salts(SALT_START, months_per_period, last - first + 1, secret, spark, first)
    return privacy.pseudonymize(ev, "event_time", ["ip_src", "ip_dst"], salts, SALT_START, months_per_period) \
        .withColumnRenamed("_period", "salt_period")


PSEUDONYMIZE_EVENTS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM stream_messages WHERE topic = 'netflow'),
e AS (SELECT kafka_partition, kafka_offset,
             try_cast(json_extract_string(value, '$.stamp_inserted') AS TIMESTAMP) AS event_time,
             json_extract_string(value, '$.ip_src') AS ip_src, json_extract_string(value, '$.ip_dst') AS ip_dst,
             CAST(json_extract(value, '$.bytes') AS BIGINT) AS bytes
      FROM m WHERE json_valid(value)),
p AS (SELECT *, CAST(floor(((year(event_time) - 2026) * 12 + month(event_time) - 1) / 2.0) AS INTEGER) AS salt_period
      FROM e WHERE event_time IS NOT NULL),
s AS (SELECT CAST(i AS INTEGER) AS salt_period,
             sha256('salt-secret' || strftime(TIMESTAMP '2026-01-01 00:00:00' + to_months(CAST(i * 2 AS INTEGER)),
                                              '%Y-%m-%d %H:%M:%S')) AS salt
      FROM range(12) t(i))
SELECT p.salt_period, kafka_partition, kafka_offset, event_time,
       CASE WHEN s.salt IS NOT NULL THEN sha256(s.salt || ip_src) END AS ip_src,
       CASE WHEN s.salt IS NOT NULL THEN sha256(s.salt || ip_dst) END AS ip_dst, bytes
FROM p LEFT JOIN s ON s.salt_period = p.salt_period
"""

ORACLE = {"pseudonymize_events": PSEUDONYMIZE_EVENTS_SQL}
