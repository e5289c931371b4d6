"""Batch jobs over broker messages: session lengths and link-preview counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelens.streaming.messages import (SESSION_TICK, VIRTUAL_PAGEVIEW, dedupe_redeliveries, parse_time,
                                         parse_value)


def session_lengths(messages: DataFrame, weight: int = 10) -> DataFrame:
    """Daily histogram of reading-session lengths from anonymous session ticks, scaled for sampling.

    Ticks carry no session id. With c(k) the number of ticks equal to k in a
    (day, wiki), sessions of length at least L number max over j >= L of c(j),
    so sessions of length exactly L are the difference of two suffix maxima.
    Ticks are counted first; the suffix window runs over those small counts.
    """
    ticks = dedupe_redeliveries(messages.filter(F.col("topic") == "session_tick"))
    ticks = parse_value(ticks, SESSION_TICK)
    m = F.col("m")
    ts = parse_time(m["meta"]["dt"])
    rows = ticks.filter(m.isNotNull() & F.coalesce(m["is_own_domain"], F.lit(False)) & m["test"].isNull()
                        & ts.isNotNull() & m["tick"].isNotNull())
    counts = rows.groupBy(F.to_date(ts).alias("day"),
                          F.concat(m["normalized_host"]["project"], F.lit("."),
                                   m["normalized_host"]["project_family"]).alias("wiki"),
                          m["tick"].alias("session_length")).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("day", "wiki").orderBy(F.col("session_length").desc())
    at_least = F.max("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))
    longer = F.max("_c").over(w.rowsBetween(Window.unboundedPreceding, -1))
    out = counts.withColumn("_n", at_least - F.coalesce(longer, F.lit(0)))
    return (out.filter(F.col("_n") > 0)
            .select("day", "wiki", F.col("session_length").cast("int"),
                    (F.col("_n") * weight).cast("bigint").alias("session_count")))


def link_previews(messages: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Hourly link-preview views by target and source page, geography and agent, for known wikis."""
    rows = parse_value(dedupe_redeliveries(messages.filter(F.col("topic") == "virtual_pageview")), VIRTUAL_PAGEVIEW)
    m = F.col("m")
    ts = parse_time(m["meta"]["dt"])
    host = F.lower(F.try_parse_url(m["event"]["source_url"], F.lit("HOST")))
    rows = rows.filter(m.isNotNull() & ts.isNotNull()).withColumn("_host", host).withColumn("_ts", ts)
    hosts = namespaces.select(F.lower("hostname").alias("_host")).distinct()
    rows = rows.join(F.broadcast(hosts), "_host", "left_semi")
    ev, geo, ua = m["event"], m["geocoded_data"], m["useragent"]
    keys = [
        F.date_trunc("hour", "_ts").alias("hour"),
        F.regexp_replace("_host", r"\.[^.]*$", "").alias("project"),
        ev["page_title"].alias("page_title"), ev["page_id"].alias("page_id"),
        ev["page_namespace"].alias("page_namespace"), ev["source_title"].alias("source_title"),
        ev["source_page_id"].alias("source_page_id"),
        F.coalesce(ev["access_method"], F.lit("desktop")).alias("access_method"),
        F.when(F.coalesce(ua["is_bot"], F.lit(False)), "spider").otherwise("user").alias("agent_type"),
        F.lit("internal").alias("referer_class"),
        geo["continent"].alias("continent"), geo["country_code"].alias("country_code"),
        geo["country"].alias("country"), ua["browser_family"].alias("browser_family"),
        ua["os_family"].alias("os_family"),
    ]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("view_count"))


def link_preview_cube(previews: DataFrame) -> DataFrame:
    """Hourly link-preview sums without titles, page ids or namespaces."""
    return previews.groupBy("hour", "project", "access_method", "agent_type", "continent", "country_code",
                            "browser_family", "os_family").agg(F.sum("view_count").alias("view_count"))
