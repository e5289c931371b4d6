"""Country indicators: grants, affiliates, access and population figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _trend(yearly: DataFrame, year: int, value: str) -> DataFrame:
    """1 + round(mean of the last 5 years / mean of the 5 before - 1, 2) / 5, or 1 when undefined."""
    recent = F.avg(F.when(F.col("calendar_year").between(year - 4, year), F.col(value)))
    before = F.avg(F.when(F.col("calendar_year").between(year - 9, year - 5), F.col(value)))
    t = 1 + F.round(recent / before - 1, 2) / 5
    return yearly.groupBy("country_code").agg(F.coalesce(F.when(before != 0, t), F.lit(1.0)).alias("trend"))


def _weighted(usd: str):
    """Cents times the trend (a multiple of 0.002), computed in decimals so halves of a cent round the same way."""
    cents = F.round(F.col(usd), 2).cast("decimal(20,2)")
    return F.round(cents * F.col("trend").cast("decimal(6,3)"), 2).cast("double")


def grant_indicators(grants: DataFrame, year: int, affiliate_type: str = "affiliate") -> DataFrame:
    """Per country: annual and to-date grant sums and counts, and trend-weighted amounts, for all and affiliate grants.

    ``grants``: country_code, calendar_year, org_type, usd_over_grant_life.
    The historical count counts the years with grants, as the source
    metric does; it is named for what it is. Dollar amounts are published
    rounded to cents.
    """
    out = None
    for prefix, rows in (("all", grants), ("affiliate", grants.filter(F.col("org_type") == affiliate_type))):
        yearly = rows.groupBy("country_code", "calendar_year").agg(F.sum("usd_over_grant_life").alias("usd"),
                                                                   F.count(F.lit(1)).alias("n"))
        trend = _trend(yearly, year, "usd")
        agg = yearly.groupBy("country_code").agg(
            F.sum(F.when(F.col("calendar_year") == year, F.col("usd")).otherwise(0)).alias(f"{prefix}_annual_usd"),
            F.sum(F.when(F.col("calendar_year") <= year, F.col("usd")).otherwise(0)).alias(f"{prefix}_to_date_usd"),
            F.sum(F.when(F.col("calendar_year") == year, F.col("n")).otherwise(0)).alias(f"{prefix}_annual_count"),
            F.count(F.when(F.col("calendar_year") <= year, 1)).alias(f"{prefix}_years_with_grants"))
        usd = [f"{prefix}_annual_usd", f"{prefix}_to_date_usd"]
        agg = agg.join(trend, "country_code").select(
            "country_code", *[F.round(c, 2).alias(c) for c in usd], f"{prefix}_annual_count",
            f"{prefix}_years_with_grants", F.col("trend").alias(f"{prefix}_trend"),
            _weighted(f"{prefix}_annual_usd").alias(f"{prefix}_annual_weighted_usd"),
            _weighted(f"{prefix}_to_date_usd").alias(f"{prefix}_to_date_weighted_usd"))
        out = agg if out is None else out.join(agg, "country_code", "full")
    return out


def affiliate_indicators(affiliates: DataFrame, grants: DataFrame, year: int) -> DataFrame:
    """Per country: affiliate count, largest size, summed growth, formal governance, oldest age and grant ratio.

    ``affiliates``: country_code, affiliate_id, start_date, members, growth,
    governance. Age is days from the oldest start to the year's end over 365.
    The ratio is all grant dollars over affiliate-led grant dollars.
    """
    year_end = F.make_date(F.lit(year), F.lit(12), F.lit(31))
    a = affiliates.filter(F.year("start_date") <= year).groupBy("country_code").agg(
        F.count_distinct("affiliate_id").alias("affiliates"), F.max("members").alias("max_members"),
        F.sum("growth").alias("growth"), F.count(F.when(F.col("governance") == "formal", 1)).alias("formal_governance"),
        (F.datediff(year_end, F.min("start_date")) / 365).alias("oldest_age_years"))
    g = grants.filter(F.col("calendar_year") <= year).groupBy("country_code").agg(
        F.sum("usd_over_grant_life").alias("_all"),
        F.sum(F.when(F.col("org_type") == "affiliate", F.col("usd_over_grant_life"))).alias("_aff"))
    return a.join(g, "country_code", "left").select(
        "country_code", "affiliates", "max_members", "growth", "formal_governance", "oldest_age_years",
        F.try_divide(F.col("_all"), F.col("_aff")).alias("grants_to_affiliate_grants"))


def access_indicators(countries: DataFrame, indicators: DataFrame, year: int) -> DataFrame:
    """Every country with internet, mobile and knowledge-access figures of ``year`` (missing as 0) and the
    year-on-year connectivity ratio (this year's internet share over last year's)."""
    cur = indicators.filter(F.col("year") == year).select("country_code", "internet_pct", "mobile_pct",
                                                          "knowledge_access")
    prev = indicators.filter(F.col("year") == year - 1).select("country_code", F.col("internet_pct").alias("_prev"))
    c = countries.select("country_code", "country_name").distinct()
    j = c.join(cur, "country_code", "left").join(prev, "country_code", "left")
    return j.select("country_code", "country_name",
                    *[F.coalesce(F.col(x), F.lit(0.0)).alias(x) for x in ("internet_pct", "mobile_pct",
                                                                            "knowledge_access")],
                    F.when(F.col("_prev") > 0, F.col("internet_pct") / F.col("_prev")).alias("connectivity_ratio"))


def population_indicators(countries: DataFrame, population: DataFrame, editors: DataFrame, year: int) -> DataFrame:
    """Every country with last year's population and income (3-letter code) and this year's editors (2-letter).

    When last year's population row is missing, the latest earlier year is
    used; a country without editor rows has 0 editors.
    """
    last = population.filter(F.col("year") <= year - 1)
    w = Window.partitionBy("iso3_code").orderBy(F.col("year").desc())
    latest = last.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(
        "iso3_code", F.col("year").alias("population_year"), "population", "gdp_per_capita")
    ed = editors.filter(F.substring("month", 1, 4) == str(year)).groupBy("country_code", "month").agg(
        F.sum("distinct_editors").alias("_m")).groupBy("country_code").agg(F.avg("_m").alias("mean_monthly_editors"))
    c = countries.select("country_code", "country_name", "iso3_code").distinct()
    j = c.join(latest, "iso3_code", "left").join(ed, "country_code", "left")
    return j.select("country_code", "iso3_code", "country_name", "population_year", "population", "gdp_per_capita",
                    F.coalesce("mean_monthly_editors", F.lit(0.0)).alias("mean_monthly_editors"))
