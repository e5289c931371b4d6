"""Unique-device estimates from last-access cookie dates, without identifying anyone.

A device counts once per period when its last-access cookie predates the
period (or it has no cookie yet while accepting cookies). Cookieless devices
are added through actors that sent exactly one cookieless request. All counts
are two aggregations (per actor, then per key); no fact-to-fact join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_COLS = ["year", "month", "day"]
UNIQUES = ["uniques_underestimate", "uniques_offset", "uniques_estimate"]


def _estimate(requests: DataFrame, group_col: str, group_expr, cookie_key: str, countries: DataFrame | None,
              grain: str = "daily") -> DataFrame:
    period = DAY_COLS if grain == "daily" else ["year", "month"]
    start = (F.make_date("year", "month", "day") if grain == "daily"
             else F.make_date("year", "month", F.lit(1)))
    rows = (requests.filter(F.col("is_pageview") & (F.col("agent_type") == "user")
                            & F.col("x_analytics_map").isNotNull())
            .select(*period, group_expr.alias(group_col),
                    F.col("geocoded_data")["country_code"].alias("country_code"),
                    "ip", "user_agent", "accept_language",
                    F.col("x_analytics_map")[cookie_key].alias("_la"),
                    F.col("x_analytics_map")["nocookies"].alias("_nc")))
    last_access = F.when(F.length("_la") == 11, F.try_to_date(F.col("_la"), "dd-MMM-yyyy"))
    counted = ((last_access.isNull() & F.col("_nc").isNull())
               | (last_access < start))
    keys = [*period, group_col, "country_code"]
    per_actor = rows.groupBy(*keys, "ip", "user_agent", "accept_language").agg(
        F.count(F.when(counted, 1)).alias("_under"),
        F.count(F.when(F.col("_nc").isNotNull(), 1)).alias("_nc_rows"))
    per_key = per_actor.groupBy(*keys).agg(
        F.sum("_under").alias("uniques_underestimate"),
        F.count(F.when(F.col("_nc_rows") == 1, 1)).alias("uniques_offset"))
    if countries is None:
        return per_key.withColumn("uniques_estimate", F.col("uniques_underestimate") + F.col("uniques_offset"))
    names = countries.select(F.col("country_code").alias("_cc"), F.col("country_name").alias("_cn"))
    j = per_key.join(F.broadcast(names), per_key["country_code"] == names["_cc"], "left")
    return j.select(*period, group_col, F.coalesce("_cn", F.lit("(missing country name)")).alias("country"),
                    "country_code", F.col("uniques_underestimate").cast("bigint").alias("uniques_underestimate"),
                    F.col("uniques_offset").cast("bigint").alias("uniques_offset"),
                    (F.col("uniques_underestimate") + F.col("uniques_offset")).cast("bigint").alias("uniques_estimate"))


def unique_devices_by_domain(requests: DataFrame, countries: DataFrame, grain: str = "daily") -> DataFrame:
    """Unique devices per lower-cased host and country, per day or month (``grain``)."""
    return _estimate(requests, "domain", F.lower("uri_host"), "Last-Access", countries, grain)


def unique_devices_by_family(requests: DataFrame, countries: DataFrame, grain: str = "daily") -> DataFrame:
    """Unique devices per project family and country from the family-wide cookie, per day or month."""
    return _estimate(requests, "project_family", F.col("normalized_host")["project_family"], "Last-Access-Global",
                     countries, grain)


def release_totals(uniques: DataFrame, group_col: str = "domain", minimum: int = 1000) -> DataFrame:
    """Sum over countries per day and group, keeping totals at or above ``minimum``."""
    return (uniques.groupBy(*DAY_COLS, group_col).agg(*[F.sum(c).alias(c) for c in UNIQUES])
            .filter(F.col("uniques_estimate") >= minimum))


def cube_rows(uniques: DataFrame, group_col: str = "domain", minimum: int = 1000) -> DataFrame:
    """Per-country rows of groups whose daily total over countries reaches ``minimum``."""
    w = Window.partitionBy(*DAY_COLS, group_col)
    return (uniques.withColumn("_total", F.sum("uniques_estimate").over(w))
            .filter(F.col("_total") >= minimum).drop("_total"))


def serving_rows(by_domain: DataFrame, by_family: DataFrame, minimum: int = 1000) -> DataFrame:
    """Serving rows per project and site, all-sites totals of the kept rows, and family rows; per day or month."""
    period = [c for c in DAY_COLS if c in by_domain.columns]
    d = by_domain.groupBy(*period, "domain").agg(*[F.sum(c).alias(c) for c in UNIQUES])
    mobile = F.col("domain").rlike(r"^[^.]+\.m\.[^.]+\.[^.]+$")
    project = F.when(mobile, F.regexp_replace("domain", r"^([^.]+)\.m\.([^.]+)\.[^.]+$", "$1.$2")) \
        .otherwise(F.regexp_replace("domain", r"\.[^.]*$", ""))
    site = F.when(mobile, F.lit("mobile-site")).otherwise(F.lit("desktop-site"))
    sites = (d.groupBy(*period, project.alias("project"), site.alias("access_site"))
             .agg(*[F.sum(c).alias(c) for c in UNIQUES])
             .filter(F.col("uniques_estimate") > minimum))
    all_sites = (sites.groupBy(*period, "project").agg(*[F.sum(c).alias(c) for c in UNIQUES])
                 .withColumn("access_site", F.lit("all-sites")))
    fam = (by_family.groupBy(*period, "project_family").agg(*[F.sum(c).alias(c) for c in UNIQUES])
           .filter(F.col("uniques_estimate") > minimum)
           .select(*period, F.concat(F.lit("all-"), F.col("project_family"), F.lit("-projects")).alias("project"),
                   F.lit("all-sites").alias("access_site"), *UNIQUES))
    out = sites.unionByName(all_sites).unionByName(fam)
    return out.select(*period, "project", "access_site", F.col("uniques_estimate").cast("bigint").alias("devices"),
                      F.col("uniques_offset").cast("bigint").alias("offset"),
                      F.col("uniques_underestimate").cast("bigint").alias("underestimate"))


def date_layout(uniques: DataFrame) -> DataFrame:
    """Rows with one ``day`` date column instead of year, month and day."""
    return uniques.select(F.make_date("year", "month", "day").alias("day"),
                          *[c for c in uniques.columns if c not in DAY_COLS])


def app_uniques(requests: DataFrame, grain: str = "daily") -> DataFrame:
    """Distinct app installs per platform and day (or month) from app content requests."""
    from pagelens.functions.columns import url_param
    rows = requests.filter((F.col("access_method") == "mobile app")
                           & F.col("uri_path").startswith("/api/rest_v1/page/") & F.col("ts").isNotNull())
    install = F.coalesce(F.col("x_analytics_map")["app_uuid"], url_param("uri_query", "appInstallID"))
    ua = F.col("user_agent")
    platform = F.when(ua.contains("iOS") | ua.contains("iPhone"), "iOS").otherwise("Android")
    period = F.to_date("ts") if grain == "daily" else F.trunc(F.to_date("ts"), "month")
    return (rows.select(period.alias("date"), platform.alias("platform"), install.alias("_id"))
            .filter(F.col("_id").isNotNull())
            .groupBy("date", "platform").agg(F.count_distinct("_id").alias("unique_count")))
