"""Automated-traffic detection: per-actor activity, its 24-hour rollup, labels, and relabelled views.

An actor is the tuple (ip, user_agent, accept_language, lower(uri_host)); NULL
parts compare equal. Everything is grouping and joining on that key, so the
work spreads over the cluster by actor.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_COLS = ["year", "month", "day", "hour"]
ACTOR_COLS = ["ip", "user_agent", "accept_language", "domain"]
MEASURES = ["first_interaction_dt", "last_interaction_dt", "pageview_count", "nocookies", "user_agent_length",
            "distinct_pages_visited_count"]


def _rate(count: Column, first: Column, last: Column) -> Column:
    secs = F.unix_seconds(last) - F.unix_seconds(first)
    return F.when(secs != 0, (count / secs * 60).cast("int"))


def actor_population(requests: DataFrame) -> Column:
    """Predicate of the rows whose actors are measured and labelled."""
    ua = F.col("user_agent")
    project = F.col("pageview_info")["project"]
    return ((F.col("webrequest_source") == "text") & F.col("is_pageview") & (F.col("agent_type") == "user")
            & (ua.isNull() | ~ua.contains("weblight")) & project.isNotNull() & (project != ""))


def actor_metrics(requests: DataFrame) -> DataFrame:
    """Per actor and hour: first and last time, views, rate, cookieless requests, agent length, titles."""
    rows = requests.filter(actor_population(requests)).withColumn("domain", F.lower("uri_host"))
    agg = rows.groupBy(*ACTOR_COLS, *HOUR_COLS).agg(
        F.min("ts").alias("first_interaction_dt"),
        F.max("ts").alias("last_interaction_dt"),
        F.count(F.lit(1)).alias("pageview_count"),
        F.sum(F.coalesce(F.col("x_analytics_map")["nocookies"].try_cast("bigint"), F.lit(0))).alias("nocookies"),
        F.max(F.length("user_agent")).alias("user_agent_length"),
        F.count_distinct(F.col("pageview_info")["page_title"]).alias("distinct_pages_visited_count"),
    )
    return agg.select(*ACTOR_COLS, *HOUR_COLS, "first_interaction_dt", "last_interaction_dt", "pageview_count",
                      _rate(F.col("pageview_count"), F.col("first_interaction_dt"), F.col("last_interaction_dt"))
                      .alias("pageview_rate_per_min"),
                      F.col("nocookies").cast("bigint").alias("nocookies"), "user_agent_length",
                      "distinct_pages_visited_count")


def _windows(metrics: DataFrame, hours: int) -> DataFrame:
    """For each actor and hour with data (``_t``), the actor's hourly rows of the last ``hours`` hours (``_rows``).

    Each hourly row is shuffled and sorted once, by actor and time, and takes up the actor's rows of the last ``hours``
    hours: a short list. From it are cut the windows of this hour and of the idle hours before the actor's next row.
    So a task holds neither copies of its rows nor the windows of all its actors. The hours with data are broadcast,
    one row per block of ``hours`` hours; a row's windows end in its own block or the next.
    """
    start = F.make_timestamp("year", "month", "day", "hour", F.lit(0), F.lit(0))
    hourly = metrics.withColumn("_at", F.floor(F.unix_seconds(start) / 3600)).filter(F.col("_at").isNotNull())
    at, block = F.col("_at"), F.floor(F.col("_at") / hours)
    present = (hourly.select("_at").distinct().select("_at", F.explode(F.array(block - 1, block)).alias("_block"))
               .groupBy("_block").agg(F.collect_set("_at").alias("_hours")))
    by_time = Window.partitionBy(*ACTOR_COLS).orderBy("_at")
    gathered = hourly.select(
        *ACTOR_COLS, "_at", block.alias("_block"), F.lead("_at").over(by_time).alias("_next"),
        F.collect_list(F.struct("_at", *MEASURES)).over(by_time.rangeBetween(1 - hours, 0)).alias("_rows"))

    def window(hour: Column) -> Column:
        rows = F.filter("_rows", lambda r: r["_at"] > hour - hours)
        return F.struct(F.timestamp_seconds(hour * 3600).alias("_t"), rows.alias("_rows"))

    ends = F.filter("_hours", lambda hour: (hour >= at) & (hour < F.least("_next", at + hours)))
    return gathered.join(F.broadcast(present), "_block").select(*ACTOR_COLS, F.inline(F.transform(ends, window)))


def _total(values: Column) -> Column:
    """Sum of the values that are not NULL; NULL if there are none."""
    return F.aggregate(values, F.lit(None).cast("bigint"), lambda total, v: F.coalesce(total + v, total, v))


def actor_rollup(metrics: DataFrame, hours: int = 24, target: datetime | None = None) -> DataFrame:
    """Roll each actor's hourly metrics over the ``hours`` hours ending at each hour.

    Every hour that has data at all gets a row for each actor seen in its window, idle in that hour or not.
    With ``target`` only that hour is produced, and its window is read with a filter on the partition columns.
    """
    if target is None:
        rows = _windows(metrics, hours)
    else:
        lo = target - timedelta(hours=hours - 1)
        keys = F.col("year") * 1000000 + F.col("month") * 10000 + F.col("day") * 100 + F.col("hour")

        def key(t: datetime) -> int:
            return t.year * 1000000 + t.month * 10000 + t.day * 100 + t.hour

        rows = (metrics.filter(keys.between(key(lo), key(target))).groupBy(*ACTOR_COLS)
                .agg(F.collect_list(F.struct(*MEASURES)).alias("_rows"))
                .withColumn("_t", F.lit(target).cast("timestamp")))
    of = F.col("_rows").getField
    pages = of("distinct_pages_visited_count")
    agg = rows.select(
        *ACTOR_COLS, "_t",
        F.array_min(of("first_interaction_dt")).alias("first_interaction_dt"),
        F.array_max(of("last_interaction_dt")).alias("last_interaction_dt"),
        _total(of("pageview_count")).alias("pageview_count"),
        _total(of("nocookies")).alias("nocookies"),
        F.array_max(of("user_agent_length")).alias("user_agent_length"),
        (_total(pages) / F.nullif(F.size(F.array_compact(pages)), F.lit(0))).alias("avg_distinct_pages_visited_count"),
        F.size(F.filter(pages, lambda n: n >= 1)).cast("bigint").alias("hours_with_pageviews"),
    )
    return agg.select(
        *ACTOR_COLS, F.year("_t").alias("year"), F.month("_t").alias("month"), F.dayofmonth("_t").alias("day"),
        F.hour("_t").alias("hour"), "first_interaction_dt", "last_interaction_dt", "pageview_count",
        _rate(F.col("pageview_count"), F.col("first_interaction_dt"), F.col("last_interaction_dt"))
        .alias("pageview_rate_per_min"),
        "nocookies", "user_agent_length", "avg_distinct_pages_visited_count", "hours_with_pageviews")


def label_actors(rollup: DataFrame) -> DataFrame:
    """Label each actor and hour as user, automated or unclassified; the first matching rule wins."""
    c = F.col
    rules = [
        (c("pageview_count") < 10, "user", "1-low_pageview_count"),
        (c("pageview_count") > 800, "automated", "2-high_pageview_count"),
        (c("pageview_rate_per_min") >= 30, "automated", "3-high_rate"),
        ((c("nocookies") > 10) & (c("pageview_count") > 100)
         & (c("avg_distinct_pages_visited_count") * c("hours_with_pageviews") / c("pageview_count") < 0.2),
         "automated", "4-low_distinct_pages"),
        ((c("user_agent_length") > 400) | (c("user_agent_length") < 25), "automated", "5-odd_agent_length"),
        (c("pageview_rate_per_min") == 0, "user", "6-zero_rate"),
    ]
    label, reason = F.lit("unclassified"), F.lit("7-default")
    for cond, lab, why in reversed(rules):
        hit = F.coalesce(cond, F.lit(False))
        label = F.when(hit, F.lit(lab)).otherwise(label)
        reason = F.when(hit, F.lit(why)).otherwise(reason)
    return rollup.select(*ACTOR_COLS, *HOUR_COLS, label.alias("label"), reason.alias("label_reason"))


def actor_pageviews(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Page views with user traffic of actors labelled automated in that hour relabelled 'automated'.

    Only the automated labels are joined (one row per actor and hour, so no
    row is multiplied). The join is null-safe on the actor parts; adaptive
    execution turns it into a broadcast when the automated set is small and
    splits skewed partitions otherwise.
    """
    pv = requests.filter(F.col("is_pageview"))
    in_pop = actor_population(pv)
    pv = pv.withColumn("_in_pop", in_pop).withColumn("domain", F.lower("uri_host"))
    auto = (labels.filter(F.col("label") == "automated").select(*ACTOR_COLS, *HOUR_COLS)
            .dropDuplicates().withColumn("_auto", F.lit(True)))
    a = auto.alias("a")
    cond = [pv[c].eqNullSafe(a[c]) for c in ACTOR_COLS] + [pv[c] == a[c] for c in HOUR_COLS]
    j = pv.join(a, cond, "left")
    relabel = F.col("_in_pop") & F.coalesce(F.col("a._auto"), F.lit(False))
    return j.select(pv["*"], F.when(relabel, F.lit("automated")).otherwise(pv["agent_type"]).alias("_agent")) \
        .drop("agent_type", "_in_pop").withColumnRenamed("_agent", "agent_type")


def signatures(requests: DataFrame) -> DataFrame:
    """Add a per-domain and a per-family actor hash.

    The hash reads the address, agent, language, host (or family), the
    app-install parameter of the query and the analytics header's install id;
    NULL parts are written as empty text with a separator, so NULLs hash alike.
    """
    parts = [F.coalesce(F.col(c), F.lit("")) for c in ("ip", "user_agent", "accept_language")]
    app = F.coalesce(F.regexp_extract(F.coalesce(F.col("uri_query"), F.lit("")), r"appInstallID=([^&]*)", 1), F.lit(""))
    uuid = F.coalesce(F.col("x_analytics_map")["app_uuid"], F.lit(""))
    domain = F.coalesce(F.lower("uri_host"), F.lit(""))
    family = F.coalesce(F.col("normalized_host")["project_family"], F.lit(""))
    return (requests
            .withColumn("actor_signature", F.sha2(F.concat_ws("\u0001", *parts, domain, app, uuid), 256))
            .withColumn("actor_signature_per_project_family",
                        F.sha2(F.concat_ws("\u0001", *parts, family, app, uuid), 256)))
