"""Serving tables and privacy-safe releases of page-view counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelens.functions.columns import ceil_to
from pagelens.functions.ranking import all_subsets, labelled_grouping_sets, top_n_tie_safe
from pagelens.functions.spread import written

DAY_COLS = ["year", "month", "day"]


def _denied_anti_join(df: DataFrame, denied: DataFrame | None, project_col: str, title_col: str) -> DataFrame:
    """Drop rows whose (project, title) is on the deny list, ignoring case.

    The deny list is a short curated list; it is broadcast.
    """
    if denied is None:
        return df
    d = denied.select(F.lower("project").alias("_dp"), F.lower("article").alias("_da")).distinct()
    return df.join(F.broadcast(d), (F.lower(F.col(project_col)) == d["_dp"]) & (F.lower(F.col(title_col)) == d["_da"]),
                   "left_anti")


def project_totals(pageviews: DataFrame, granularity: str = "daily") -> DataFrame:
    """Views for all eight subsets of project, access and agent, with ``all-*`` labels.

    Views are first summed per period and the three dimensions, so the
    grouping-set expansion runs on the reduced rows.
    """
    if granularity == "hourly":
        period = DAY_COLS + ["hour"]
        stamp = F.format_string("%04d%02d%02d%02d", "year", "month", "day", "hour")
    elif granularity == "monthly":
        period = ["year", "month"]
        stamp = F.format_string("%04d%02d0100", "year", "month")
    else:
        period = DAY_COLS
        stamp = F.format_string("%04d%02d%02d00", "year", "month", "day")
    pre = pageviews.groupBy(*period, "project", "access_method", "agent_type").agg(F.sum("view_count").alias("v"))
    dims = {"project": "all-projects", "access_method": "all-access", "agent_type": "all-agents"}
    out = labelled_grouping_sets(pre, period, dims, all_subsets(list(dims)), [F.sum("v").alias("views")])
    return out.select(
        F.col("project"), F.regexp_replace("access_method", " ", "-").alias("access"),
        F.col("agent_type").alias("agent"), F.lit(granularity).alias("granularity"), stamp.alias("timestamp"),
        F.col("views"))


ACCESS_SPLIT = {"desktop": "desktop", "app": "mobile app", "mobileweb": "mobile web"}
AGENTS = ["automated", "spider", "user"]


def article_totals(pageviews: DataFrame, denied: DataFrame | None = None) -> DataFrame:
    """Per article and day, the sixteen access-by-agent view counts."""
    pv = pageviews.withColumn("article", F.regexp_replace("page_title", "\t", ""))
    pv = _denied_anti_join(pv, denied, "project", "article")
    aggs = [F.sum("view_count").alias("all_all")]
    aggs += [F.sum(F.when(F.col("agent_type") == a, F.col("view_count")).otherwise(0)).alias(f"all_{a}")
             for a in AGENTS]
    for name, access in ACCESS_SPLIT.items():
        is_access = F.col("access_method") == access
        aggs.append(F.sum(F.when(is_access, F.col("view_count")).otherwise(0)).alias(f"{name}_all"))
        aggs += [F.sum(F.when(is_access & (F.col("agent_type") == a), F.col("view_count")).otherwise(0))
                 .alias(f"{name}_{a}") for a in AGENTS]
    return pv.groupBy("project", "article", *DAY_COLS).agg(*aggs)


def top_articles(pageviews: DataFrame, n: int = 1000, denied: DataFrame | None = None,
                 period: list[str] | None = None) -> DataFrame:
    """Top-``n`` articles by user views per period, project and access (and all access).

    A tie group that would cross the cut is dropped whole.
    """
    period = period or DAY_COLS
    rows = pageviews.filter((F.col("agent_type") == "user") & (F.col("page_title") != "-"))
    rows = _denied_anti_join(rows, denied, "project", "page_title")
    pre = rows.groupBy(*period, "project", "page_title", "access_method").agg(F.sum("view_count").alias("v"))
    sums = labelled_grouping_sets(pre, [*period, "project", "page_title"], {"access_method": "all-access"},
                                  [["access_method"], []], [F.sum("v").alias("views")])
    ranked = top_n_tie_safe(sums, [*period, "project", "access_method"], "views", n)
    return ranked.select(*period, "project", F.col("access_method").alias("access"),
                         F.col("page_title").alias("article"), "views", "rank")


def top_countries(pageviews: DataFrame, countries: DataFrame, minimum_views: int = 99,
                  round_to: int = 1000) -> DataFrame:
    """Monthly ranking of countries by user views per project and access combination.

    Ranks are computed on exact views; protected countries are removed after
    ranking (so ranks keep their gaps), and views are rounded up.
    """
    rows = pageviews.filter(F.col("agent_type") == "user")
    pre = rows.groupBy("year", "month", "project", "access_method", "country_code").agg(F.sum("view_count").alias("v"))
    dims = {"project": "all-projects", "access_method": "all-access"}
    sums = labelled_grouping_sets(pre, ["year", "month", "country_code"], dims, all_subsets(list(dims)),
                                  [F.sum("v").alias("views")])
    sums = sums.filter(F.col("views") > minimum_views)
    w = Window.partitionBy("year", "month", "project", "access_method").orderBy(F.col("views").desc())
    ranked = sums.withColumn("rank", F.rank().over(w).cast("int"))
    protected = countries.filter(F.col("is_protected")).select("country_code")
    kept = ranked.join(F.broadcast(protected), "country_code", "left_anti")
    return kept.select("year", "month", "project", F.col("access_method").alias("access"), "country_code",
                       ceil_to("views", round_to).alias("views_ceil"), "rank")


def browser_share(pageviews: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Daily user web views by access, OS and browser, folding rare cells into 'Other'.

    The daily total is an aggregate per day joined back to the cells; its size
    is one row per day.
    """
    rows = pageviews.filter((F.col("agent_type") == "user") & F.col("access_method").isin("desktop", "mobile web"))
    ua = F.col("user_agent_map")
    cells = rows.groupBy(*DAY_COLS, "access_method",
                         ua["os_family"].alias("os_family"), ua["os_major"].alias("os_major"),
                         ua["browser_family"].alias("browser_family"), ua["browser_major"].alias("browser_major")
                         ).agg(F.sum("view_count").alias("view_count"))
    w = Window.partitionBy(*DAY_COLS)
    cells = cells.withColumn("_total", F.sum("view_count").over(w))
    rare = F.col("view_count") / F.col("_total") * 100 <= threshold
    folded = cells.select(*DAY_COLS, "access_method",
                          *[F.when(rare, F.lit("Other")).otherwise(F.col(c)).alias(c)
                            for c in ["os_family", "os_major", "browser_family", "browser_major"]],
                          "view_count")
    return folded.groupBy(*DAY_COLS, "access_method", "os_family", "os_major", "browser_family",
                          "browser_major").agg(F.sum("view_count").alias("view_count"))


def search_referrals(pageviews: DataFrame, countries: DataFrame, family: str = "pedia", k: int = 500) -> DataFrame:
    """Daily user search referrals to one project family, with small cells merged and suppressed."""
    rows = pageviews.filter((F.col("agent_type") == "user") & (F.col("referer_class") == "external (search engine)")
                            & F.col("project").endswith("." + family))
    protected = countries.filter(F.col("is_protected")).select("country_code")
    rows = rows.join(F.broadcast(protected), "country_code", "left_anti")
    ua = F.col("user_agent_map")
    cells = rows.groupBy(*DAY_COLS, "country_code",
                         F.substring_index("project", ".", 1).alias("language"),
                         ua["browser_family"].alias("browser_family"), ua["os_family"].alias("os_family"),
                         F.col("referer_name").alias("search_engine")).agg(F.sum("view_count").alias("views"))
    small = F.col("views") < k
    merged = cells.select(*DAY_COLS, "country_code",
                          *[F.when(small, F.lit("other")).otherwise(F.col(c)).alias(c)
                            for c in ["language", "browser_family", "os_family", "search_engine"]],
                          "views", small.alias("_small"))
    out = merged.groupBy(*DAY_COLS, "country_code", "language", "browser_family", "os_family", "search_engine",
                         "_small").agg(F.sum("views").alias("views"))
    return out.filter(~F.col("_small") | (F.col("views") >= k)).drop("_small")


def top_articles_by_country(requests: DataFrame, countries: DataFrame, n: int = 1000, min_actors: int = 1000,
                            denied: DataFrame | None = None, round_to: int = 100) -> DataFrame:
    """Daily top articles per country and access, for articles seen by more than ``min_actors`` actors.

    Protected and unknown countries and denied titles go first. Distinct
    actors are counted at each level (all-access is not a sum of the access
    methods). Ranks use exact views; views are published rounded up.

    The top list reads the articles above the threshold twice; they are
    written once, so requests are read and actors counted a single time.
    """
    pi = F.col("pageview_info")
    rows = requests.filter(F.col("is_pageview") & (F.col("agent_type") == "user") & pi["project"].isNotNull()
                           & pi["page_title"].isNotNull() & (pi["page_title"] != "-"))
    rows = rows.select(*DAY_COLS, F.col("geocoded_data")["country_code"].alias("country_code"), "access_method",
                       pi["project"].alias("project"), pi["page_title"].alias("article"),
                       F.unhex(F.sha2(F.concat_ws("\u0001", *[F.coalesce(F.col(c), F.lit("")) for c in
                                                              ("ip", "user_agent", "accept_language")],
                                                  F.coalesce(F.lower("uri_host"), F.lit("")),
                                                  *[F.when(F.col(c).isNull(), F.lit("n")).otherwise(F.lit("v"))
                                                    for c in ("ip", "user_agent", "accept_language", "uri_host")]),
                                      256)).alias("_actor"))
    rows = rows.filter(F.col("country_code").isNotNull() & (F.col("country_code") != "--"))
    protected = countries.filter(F.col("is_protected")).select("country_code")
    rows = rows.join(F.broadcast(protected), "country_code", "left_anti")
    rows = _denied_anti_join(rows, denied, "project", "article")
    sums = labelled_grouping_sets(rows, [*DAY_COLS, "country_code", "project", "article"],
                                  {"access_method": "all-access"}, [["access_method"], []],
                                  [F.count(F.lit(1)).alias("views"), F.count_distinct("_actor").alias("actors")])
    sums = written(sums.filter(F.col("actors") > min_actors).drop("actors"))
    ranked = top_n_tie_safe(sums, [*DAY_COLS, "country_code", "access_method"], "views", n)
    return ranked.select(*DAY_COLS, "country_code", F.col("access_method").alias("access"), "project", "article",
                         ceil_to("views", round_to).alias("views_ceil"), "rank")


def attach_titles(noisy_counts: DataFrame, pageviews: DataFrame, minimum: int = 150) -> DataFrame:
    """Give each already-noised (day, country, project, page id) count the first title with enough views.

    Titles are those with at least ``minimum`` non-spider views of the page
    that day; the alphabetically first wins. Counts whose page has no such
    title are dropped. No noise is added here.
    """
    titles = (pageviews.filter((F.col("agent_type") != "spider") & F.col("page_id").isNotNull())
              .groupBy(*DAY_COLS, "country_code", "project", "page_id", "page_title")
              .agg(F.sum("view_count").alias("_v")).filter(F.col("_v") >= minimum)
              .groupBy(*DAY_COLS, "country_code", "project", "page_id").agg(F.min("page_title").alias("page_title")))
    return noisy_counts.join(titles, [*DAY_COLS, "country_code", "project", "page_id"])
