"""Service metrics of APIs and of the knowledge-base site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.functions.columns import has_url_param
from pagelens.functions.hosts import project_of_host

HOUR_COLS = ["year", "month", "day", "hour"]

# Data format of each entity-export content type.
EXPORT_FORMATS = {
    "application/json": "json",
    "text/turtle": "ttl",
    "application/rdf+xml": "rdf",
    "application/n-triples": "nt",
    "application/vnd.php.serialized": "php",
    "application/ld+json": "jsonld",
    "text/html": "html",
}


def api_request_counts(requests: DataFrame, prefixes: dict[str, str]) -> DataFrame:
    """Hourly count per named path prefix, as metric rows; hours without matches give 0."""
    aggs = [F.count(F.when(F.col("uri_path").startswith(p), 1)).alias(name) for name, p in prefixes.items()]
    wide = requests.groupBy(*HOUR_COLS).agg(*aggs)
    return wide.unpivot(HOUR_COLS, list(prefixes), "metric", "value")


def endpoint_usage(requests: DataFrame, prefix: str = "/api/rest_v1/metrics/") -> DataFrame:
    """Hourly requests under a prefix by cache status, status, method, size, host and path."""
    return (requests.filter(F.col("uri_path").startswith(prefix))
            .groupBy(*HOUR_COLS, "cache_status", "http_status", "http_method", "response_size", "uri_host", "uri_path")
            .agg(F.count(F.lit(1)).alias("request_count")))


def reliability_metrics(requests: DataFrame, host: str = "data.kb.example") -> DataFrame:
    """Daily median payload, median first-byte time on misses, and counts by category and cache outcome.

    The medians are exact lower medians (nearest rank at n/2), computed by
    distributed counting; the counts come from one conditional aggregation.
    """
    from pagelens.functions.percentiles import nearest_rank
    rows = requests.filter((F.col("uri_host") == host) & F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))
    ok_views = F.col("is_pageview") & (F.col("http_status") == "200") & F.col("namespace_id").isin(0, 120, 146)
    miss_views = (F.col("is_pageview") & F.col("namespace_id").isin(0, 120)
                  & F.col("cache_status").isin("miss", "pass"))
    category = (F.when(F.col("is_pageview"), "pageview")
                .when(F.col("uri_path").startswith("/wiki/Special:EntityData/"), "entity_data")
                .when(F.col("uri_path") == "/w/api.php", "api")
                .otherwise("other"))
    outcome = F.when(F.coalesce(F.col("cache_status").startswith("hit"), F.lit(False)), "hit").otherwise("miss")
    cats = ["pageview", "entity_data", "api", "other"]
    aggs = [F.count(F.when((category == c) & (outcome == o), 1)).cast("double").alias(f"count_{c}_{o}")
            for c in cats for o in ("hit", "miss")]
    counts = rows.groupBy("day").agg(*aggs)
    payload = nearest_rank(rows.filter(ok_views).select("day", F.col("response_size").cast("double").alias("v")),
                           ["day"], "v", {"median_payload": 0.5})
    firstbyte = nearest_rank(rows.filter(miss_views).select("day", (F.col("time_firstbyte") * 1000).alias("v")),
                             ["day"], "v", {"median_firstbyte_ms": 0.5})
    wide = counts.join(payload, "day", "left").join(firstbyte, "day", "left")
    metrics = ["median_payload", "median_firstbyte_ms"] + [f"count_{c}_{o}" for c in cats for o in ("hit", "miss")]
    return wide.unpivot(["day"], metrics, "metric", "value").filter(F.col("value").isNotNull())


def export_format_metrics(requests: DataFrame, host: str = "data.kb.example") -> DataFrame:
    """Daily successful entity-export responses by agent type and by data format."""
    rows = requests.filter((F.col("uri_host") == host) & F.col("uri_path").startswith("/wiki/Special:EntityData/")
                           & (F.col("http_status") == "200") & F.col("ts").isNotNull())
    ctype = F.trim(F.substring_index(F.col("content_type"), ";", 1))
    fmt = F.lit("unknown")
    for t, name in EXPORT_FORMATS.items():
        fmt = F.when(ctype == t, F.lit(name)).otherwise(fmt)
    metrics = F.array(F.concat(F.lit("agent_type."), F.col("agent_type")), F.concat(F.lit("format."), fmt))
    return (rows.select(F.to_date("ts").alias("day"), F.explode(metrics).alias("metric"))
            .groupBy("day", "metric").agg(F.count(F.lit(1)).alias("value")))


def placeholder_metrics(requests: DataFrame, path_prefix: str = "/wiki/Special:AboutTopic") -> DataFrame:
    """Daily hits of the topic placeholder page by project and agent, and those from on-site search."""
    rows = requests.filter(F.col("uri_path").startswith(path_prefix) & (F.col("http_status") == "200")
                           & F.col("ts").isNotNull())
    return (rows.groupBy(F.to_date("ts").alias("day"), project_of_host("uri_host").alias("project"), "agent_type")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count(F.when(has_url_param("uri_query", "search"), 1)).alias("search_hits")))


def schema_page_metrics(requests: DataFrame, host: str = "data.kb.example") -> DataFrame:
    """Daily views of the entity-schema namespaces by agent, and hits on the schema-text path."""
    rows = requests.filter((F.col("uri_host") == host) & F.col("ts").isNotNull())
    metric = (F.when(F.col("is_pageview") & (F.col("namespace_id") == 640), F.lit("schema_pageviews"))
              .when(F.col("is_pageview") & (F.col("namespace_id") == 641), F.lit("schema_talk_pageviews")))
    text = F.when(F.col("uri_path").startswith("/wiki/Special:EntitySchemaText/"), F.lit("schema_text_hits"))
    return (rows.select(F.to_date("ts").alias("day"), "agent_type",
                        F.explode(F.array_compact(F.array(metric, text))).alias("metric"))
            .groupBy("day", "metric", "agent_type").agg(F.count(F.lit(1)).alias("value")))


def site_extract(requests: DataFrame, host: str = "office.staff.example") -> DataFrame:
    """Daily minimal request log of one site: path, query, status and the actor's columns."""
    return (requests.filter((F.lower("uri_host") == host) & F.col("ts").isNotNull())
            .select(F.to_date("ts").alias("date"), "uri_path", "uri_query", "http_status", "ip", "user_agent",
                    "accept_language"))
