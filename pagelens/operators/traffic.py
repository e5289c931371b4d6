"""Traffic aggregates over refined requests and hourly page views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.functions.columns import entropy_bits

HOUR_COLS = ["year", "month", "day", "hour"]
DAY_COLS = ["year", "month", "day"]


def projectviews_hourly(pageviews: DataFrame) -> DataFrame:
    """Sum hourly page views by project, access, agent type, referrer class, continent and country."""
    keys = [*HOUR_COLS, "project", "access_method", "agent_type", "referer_class", "continent", "country_code"]
    return pageviews.groupBy(*keys).agg(F.sum("view_count").alias("view_count"))


def projectviews_geo(pageviews: DataFrame, countries: DataFrame) -> DataFrame:
    """Hourly views by continent, country, project, access and agent type, with the country's name.

    The country list is a fixed-size lookup and is broadcast after the
    aggregation, so names are attached to the reduced rows only.
    """
    keys = [*HOUR_COLS, "continent", "country_code", "project", "access_method", "agent_type"]
    agg = pageviews.groupBy(*keys).agg(F.sum("view_count").alias("view_count"))
    names = countries.select(F.col("country_code").alias("_cc"), "country_name")
    j = agg.join(F.broadcast(names), agg["country_code"] == names["_cc"], "left")
    return j.select(*HOUR_COLS, "continent", "country_code",
                    F.coalesce("country_name", F.lit("Unknown")).alias("country_name"),
                    "project", "access_method", "agent_type", "view_count")


def pageview_cube(pageviews: DataFrame, namespaces: DataFrame, grain: str = "day") -> DataFrame:
    """Page views without titles, with project family and namespace facts, for an OLAP cube.

    The namespace table holds repeated copies of its rows; it is made unique on
    (hostname, namespace) before the broadcast join so no view is counted twice.
    """
    facts = (namespaces.select("hostname", "namespace", "project_family", "namespace_canonical_name",
                               "namespace_is_content")
             .dropDuplicates(["hostname", "namespace"]))
    pv = pageviews.withColumn("_host", F.concat(F.col("project"), F.lit(".example")))
    j = pv.join(F.broadcast(facts), (pv["_host"] == facts["hostname"]) & (pv["namespace_id"] == facts["namespace"]),
                "left")
    period = (F.make_date("year", "month", "day").alias("date") if grain == "day"
              else F.make_timestamp("year", "month", "day", "hour", F.lit(0), F.lit(0)).alias("hour"))
    dims = [
        period, F.col("project"), F.col("project_family"), F.col("namespace_id"),
        (F.col("namespace_id") % 2 != 0).alias("namespace_is_talk"),
        F.when(F.col("namespace_canonical_name") == "", F.lit("Main"))
         .otherwise(F.col("namespace_canonical_name")).alias("namespace_name"),
        F.col("namespace_is_content"), F.col("access_method"), F.col("agent_type"), F.col("referer_class"),
        F.col("continent"), F.col("country_code"),
        F.col("user_agent_map")["os_family"].alias("os_family"),
        F.col("user_agent_map")["browser_family"].alias("browser_family"),
    ]
    return j.groupBy(*dims).agg(F.sum("view_count").alias("view_count"))


def readership_yearly(pageviews: DataFrame) -> DataFrame:
    """Per country and year, views that are not from spiders."""
    return (pageviews.filter(F.col("agent_type") != "spider")
            .groupBy("country_code", "year").agg(F.sum("view_count").alias("views")))


def grouped_entropy(df: DataFrame, group_cols: list[str], value_col: str, weight: str | None = None,
                    out: str = "entropy") -> DataFrame:
    """Entropy in bits of the distribution of ``value_col`` within each group.

    Two aggregations: counts (or summed weights) per (group, value), then
    ``-sum(p log2 p)`` per group. NULL is a value of its own; empty cells add
    nothing.
    """
    w = F.col(weight) if weight else F.lit(1)
    cells = df.groupBy(*group_cols, value_col).agg(F.sum(w).alias("_c")).filter(F.col("_c") > 0)
    totals = cells.groupBy(*group_cols).agg(
        F.sum("_c").alias("_n"), F.sum(F.col("_c") * F.log2(F.col("_c"))).alias("_clogc"))
    return totals.select(*group_cols, (F.log2(F.col("_n")) - F.col("_clogc") / F.col("_n")).alias(out))


def os_family_entropy(pageviews: DataFrame) -> DataFrame:
    """Daily entropy of user views across OS families per mobile access method."""
    rows = (pageviews.filter((F.col("agent_type") == "user")
                             & F.col("access_method").isin("mobile web", "mobile app"))
            .withColumn("_os", F.col("user_agent_map")["os_family"]))
    return grouped_entropy(rows, [*DAY_COLS, "access_method"], "_os", weight="view_count")


def city_entropy(pageviews: DataFrame, watched: list[str] | None = None) -> DataFrame:
    """Daily entropy across cities of user traffic rows per watched country."""
    rows = pageviews.filter(F.col("agent_type") == "user")
    if watched is not None:
        rows = rows.filter(F.col("country_code").isin(watched))
    else:
        rows = rows.filter(F.col("country_code").isNotNull())
    return grouped_entropy(rows, [*DAY_COLS, "country_code"], "city")


def useragent_entropy(requests: DataFrame) -> DataFrame:
    """Hourly entropy of OS, browser and device family of user page views, and of their triple.

    The four dimensions are stacked with one ``explode`` so a single
    aggregation pass covers all of them.
    """
    ua = F.col("user_agent_map")
    rows = (requests.filter(F.col("is_pageview") & (F.col("agent_type") == "user"))
            .select(*HOUR_COLS, F.explode(F.array(
                F.struct(F.lit("os_family").alias("dimension"), F.to_json(F.array(ua["os_family"])).alias("v")),
                F.struct(F.lit("browser_family").alias("dimension"), F.to_json(F.array(ua["browser_family"])).alias("v")),
                F.struct(F.lit("device_family").alias("dimension"), F.to_json(F.array(ua["device_family"])).alias("v")),
                F.struct(F.lit("combined").alias("dimension"),
                         F.to_json(F.array(ua["os_family"], ua["browser_family"], ua["device_family"])).alias("v")),
            )).alias("d"))
            .select(*HOUR_COLS, "d.dimension", "d.v"))
    return grouped_entropy(rows, [*HOUR_COLS, "dimension"], "v")


def allowlist_check(pageviews: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Project, access method and agent type values not on the allowlist, with their views.

    ``allowlist`` has ``field_name, authorized_value``. Views are summed per
    (field, value) before the anti-join, so the join sees few rows.
    """
    stacked = pageviews.select(F.col("view_count"), F.explode(F.array(
        F.struct(F.lit("project").alias("field_name"), F.col("project").alias("value")),
        F.struct(F.lit("access_method").alias("field_name"), F.col("access_method").alias("value")),
        F.struct(F.lit("agent_type").alias("field_name"), F.col("agent_type").alias("value")),
    )).alias("f")).select("f.field_name", "f.value", "view_count")
    sums = stacked.groupBy("field_name", "value").agg(F.sum("view_count").alias("views"))
    allowed = allowlist.select("field_name", F.col("authorized_value").alias("value")).distinct()
    return sums.join(F.broadcast(allowed), ["field_name", "value"], "left_anti")


def pageviews_hourly(requests: DataFrame) -> DataFrame:
    """Count refined page views per hour and every reported dimension.

    The agent map is a grouping key, grouped as a value (Spark groups maps
    by their entries).
    """
    pi, geo = F.col("pageview_info"), F.col("geocoded_data")
    rows = requests.filter(F.col("is_pageview") & pi["project"].isNotNull() & (pi["project"] != ""))
    keys = [*HOUR_COLS, pi["project"].alias("project"), pi["language_variant"].alias("language_variant"),
            pi["page_title"].alias("page_title"), "page_id", "namespace_id", "access_method", "agent_type",
            "referer_class", geo["continent"].alias("continent"), geo["country_code"].alias("country_code"),
            geo["country"].alias("country"), geo["subdivision"].alias("subdivision"), geo["city"].alias("city"),
            "user_agent_map"]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("view_count"))


BANNER_PARAMS = ["campaign", "banner", "project", "uselang", "bucket", "anonymous", "statusCode", "result",
                 "device", "reason", "region"]


def banner_activity(requests: DataFrame) -> DataFrame:
    """Per minute, user banner impressions by campaign parameters and region, normalized by sample rate.

    The query string is parsed once per beacon into a parameter map.
    """
    from pagelens.functions.columns import decoded, query_map
    rows = requests.filter((F.col("uri_path") == "/beacon/impression") & (F.col("agent_type") == "user"))
    rows = rows.withColumn("_q", query_map("uri_query"))
    q = F.col("_q")
    rate = decoded(q["recordImpressionSampleRate"]).try_cast("double")
    rows = (rows.withColumn("_rate", rate)
            .filter((decoded(q["debug"]) == "false") & (F.col("_rate") > 0)
                    & ~F.isnan("_rate") & (F.col("_rate") != float("inf"))))
    params = [decoded(q[p]).alias("status_code" if p == "statusCode" else p) for p in BANNER_PARAMS]
    matches = (decoded(q["country"]) == F.col("geocoded_data")["country_code"]).alias("country_matches_geocode")
    keyed = rows.select(F.date_trunc("minute", "ts").alias("minute"), *params, matches, "_rate")
    out = keyed.groupBy("minute", *["status_code" if p == "statusCode" else p for p in BANNER_PARAMS],
                        "country_matches_geocode").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.sum(1.0 / F.col("_rate")).cast("bigint").alias("normalized_request_count"))
    return out


def language_switches(requests: DataFrame) -> DataFrame:
    """Daily user views reached from an article of another language edition of the same family."""
    rows = requests.filter(F.col("is_pageview") & (F.col("agent_type") == "user") & F.col("ts").isNotNull())
    ref_host = F.lower(F.try_parse_url(F.col("referer"), F.lit("HOST")))
    ref_path = F.try_parse_url(F.col("referer"), F.lit("PATH"))
    parts = F.split(ref_host, r"\.")
    ok = (F.size(parts) == 3) & ref_path.startswith("/wiki/")
    nh = F.col("normalized_host")
    rows = rows.select(F.to_date("ts").alias("date"), F.lower(nh["project_family"]).alias("project_family"),
                       F.lower(nh["project"]).alias("current_project"),
                       F.when(ok, F.try_element_at(parts, F.lit(1))).alias("previous_project"),
                       F.when(ok, F.try_element_at(parts, F.lit(2))).alias("_ref_family"))
    rows = rows.filter((F.col("_ref_family") == F.col("project_family"))
                       & (F.col("previous_project") != F.col("current_project")))
    return (rows.groupBy("date", "project_family", "current_project", "previous_project")
            .agg(F.count(F.lit(1)).alias("navigation_count")))


def app_session_metrics(requests: DataFrame, start: str, end: str, gap_seconds: int = 1800) -> DataFrame:
    """Weekly app reading sessions per OS: sessions per user, views per session and session lengths.

    A session is a maximal run of a user's views with gaps of at most
    ``gap_seconds``. Views are first sessionized within (user, hour) with
    Spark's ``session_window`` grouping; the resulting partial sessions (a
    few per user and hour) are then merged across hour edges with ``lag``
    and a running sum per user. A very busy user thus never puts all of
    their views into one task. The user's OS is the one of their first view.
    The distributions use exact nearest-rank percentiles per (os, metric),
    computed by distributed counting rather than by holding each group's values.
    """
    from pyspark.sql import Window
    rows = requests.filter((F.col("access_method") == "mobile app") & F.col("is_pageview") & F.col("ts").isNotNull()
                           & F.col("x_analytics_map")["app_uuid"].isNotNull()
                           & (F.col("ts") >= F.lit(start).cast("timestamp"))
                           & (F.col("ts") < F.lit(end).cast("timestamp")))
    ua = F.col("user_agent")
    rows = rows.select(F.col("x_analytics_map")["app_uuid"].alias("user"), "ts",
                       F.when(ua.contains("iOS") | ua.contains("iPhone"), "iOS").otherwise("Android").alias("_os"))
    # A gap of exactly gap_seconds keeps the session open, hence one extra microsecond.
    gap = f"{gap_seconds * 1000000 + 1} microseconds"
    micros = F.unix_micros("ts")
    partial = rows.groupBy("user", F.date_trunc("hour", "ts").alias("_h"), F.session_window("ts", gap).alias("_s")).agg(
        F.count(F.lit(1)).alias("_views"), F.min(micros).alias("_first"), F.max(micros).alias("_last"),
        F.min_by("_os", F.struct("ts", "_os")).alias("_os"))
    w = Window.partitionBy("user").orderBy("_first")
    gap_us = gap_seconds * 1000000
    merged = (partial.withColumn("_new", F.when(F.col("_first") - F.lag("_last").over(w) <= gap_us, 0).otherwise(1))
              .withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    sessions = merged.groupBy("user", "_sid").agg(
        F.sum("_views").alias("views"), ((F.max("_last") - F.min("_first")) / 1000000.0).alias("length"),
        F.min("_first").alias("_first_ts"), F.min_by("_os", "_first").alias("_first_os"))
    per_user = sessions.groupBy("user").agg(F.count(F.lit(1)).alias("n_sessions"),
                                            F.min_by("_first_os", "_first_ts").alias("os"))
    sessions = sessions.join(per_user.select("user", "os"), "user")
    values = (per_user.select("os", F.lit("sessions_per_user").alias("metric"), F.col("n_sessions").cast("double").alias("v"))
              .unionByName(sessions.select("os", F.lit("pageviews_per_session").alias("metric"),
                                           F.col("views").cast("double").alias("v")))
              .unionByName(sessions.select("os", F.lit("session_length_seconds").alias("metric"),
                                           F.col("length").cast("double").alias("v"))))
    from pagelens.functions.percentiles import nearest_rank
    stats = values.groupBy("os", "metric").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("min"),
                                               F.max("v").alias("max"))
    pct = nearest_rank(values, ["os", "metric"], "v", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return stats.join(pct, ["os", "metric"])


def clickstream(requests: DataFrame, projects: DataFrame, min_count: int = 10,
                redirects: DataFrame | None = None) -> DataFrame:
    """Monthly (previous page, current page, link type, count) pairs of user page views for chosen wikis.

    The previous page is the referring article when the referrer is an
    article of the same wiki (type 'link'); otherwise a placeholder naming the
    source: 'other-search' and 'other-external' (type 'external'),
    'other-internal', 'other-empty' and 'other-other' (type 'other'). Titles
    are resolved through ``redirects`` (from, to) when given. Pairs seen fewer
    than ``min_count`` times in the month are left out.
    """
    pi = F.col("pageview_info")
    rows = requests.filter(F.col("is_pageview") & (F.col("agent_type") == "user") & pi["page_title"].isNotNull())
    rows = rows.withColumn("project", pi["project"]).join(F.broadcast(projects.select("project").distinct()),
                                                          "project", "left_semi")
    ref_host = F.lower(F.try_parse_url(F.col("referer"), F.lit("HOST")))
    ref_path = F.try_parse_url(F.col("referer"), F.lit("PATH"))
    ref_project = F.regexp_replace(F.regexp_replace(ref_host, r"\.m\.", "."), r"\.[^.]*$", "")
    ref_title = F.regexp_replace(F.try_url_decode(F.regexp_replace(F.substr(ref_path, F.lit(7)), r"\+", "%2B")),
                                 " ", "_")
    rc = F.col("referer_class")
    article = (rc == "internal") & (ref_project == F.col("project")) & ref_path.startswith("/wiki/")
    prev = (F.when(article, ref_title).when(rc == "internal", F.lit("other-internal"))
            .when(rc == "external (search engine)", F.lit("other-search"))
            .when(rc.startswith("external"), F.lit("other-external"))
            .when(rc == "none", F.lit("other-empty")).otherwise(F.lit("other-other")))
    kind = (F.when(article, F.lit("link")).when(rc.startswith("external"), F.lit("external"))
            .otherwise(F.lit("other")))
    pairs = rows.select(F.format_string("%04d-%02d", "year", "month").alias("month"), "project",
                        prev.alias("prev"), pi["page_title"].alias("curr"), kind.alias("type"))
    if redirects is not None:
        for side in ("prev", "curr"):
            target = redirects.select("project", F.col("from").alias(side), F.col("to").alias("_to")).dropDuplicates(["project", side])
            pairs = pairs.join(target, ["project", side], "left").withColumn(side, F.coalesce("_to", side)).drop("_to")
    return (pairs.groupBy("month", "project", "prev", "curr", "type").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= min_count))
