"""Editor geography: edits per editor and day with country, and monthly and yearly country metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelens.functions.columns import ceil_to, is_empty_or_null
from pagelens.functions.intervals import asof_states
from pagelens.operators.refine import lookup_ip, narrowest_range_segments

ACTIVE_LEVELS = ["5 to 99", "100 or more"]
GROUPS = ["pedia", "quotes", "books", "media", "kb"]


def editor_days(changes: DataFrame, user_states: DataFrame, ranges: DataFrame) -> DataFrame:
    """Edits per wiki, country, day, editor, network origin, bot status at the time and action type.

    Anonymous editors are an MD5 fingerprint of address and agent. Country and
    network origin come from the narrowest IP range; bot status from the user
    state valid at the edit (an as-of interval lookup bucketed by month).
    """
    ts = F.to_timestamp(F.col("cuc_timestamp"), "yyyyMMddHHmmss")
    anon = F.col("cuc_user") == 0
    c = changes.select(
        "cuc_id", "wiki_db", "cuc_user", "cuc_namespace", "cuc_type", "cuc_ip", ts.alias("_ts"),
        anon.alias("user_is_anonymous"),
        F.when(~anon, F.col("cuc_user_text"))
         .otherwise(F.md5(F.concat(F.coalesce("cuc_ip", F.lit("")), F.coalesce("cuc_agent", F.lit("")))))
         .alias("user_fingerprint_or_name"))
    c = lookup_ip(c, "cuc_ip", narrowest_range_segments(ranges), ["country_code", "network_origin"])
    states = user_states.select("wiki_db", "user_id", F.try_to_timestamp(F.col("start_timestamp")).alias("_st"),
                                F.try_to_timestamp(F.col("end_timestamp")).alias("_en"), "is_bot_by_historical")
    # Anonymous editors share one number and have no state, so they stay out of the lookup.
    nobody = c.filter(F.col("user_is_anonymous")).withColumn("is_bot_by_historical", F.lit(None).cast("array<string>"))
    c = asof_states(c.filter(~F.coalesce("user_is_anonymous", F.lit(False))), "cuc_id", ["wiki_db", "cuc_user"], "_ts", states,
                    ["wiki_db", "user_id"], "_st", "_en", ["is_bot_by_historical"]).unionByName(nobody)
    keyed = c.select(
        "wiki_db", F.coalesce("country_code", F.lit("--")).alias("country_code"), "user_fingerprint_or_name",
        "user_is_anonymous", F.to_date("_ts").alias("date"),
        F.coalesce("network_origin", F.lit("internet")).alias("network_origin"),
        F.coalesce("is_bot_by_historical", F.array().cast("array<string>")).alias("user_is_bot_by"),
        F.col("cuc_type").alias("action_type"), "cuc_namespace")
    return keyed.groupBy("wiki_db", "country_code", "user_fingerprint_or_name", "user_is_anonymous", "date",
                         "network_origin", "user_is_bot_by", "action_type").agg(
        F.count(F.lit(1)).alias("edit_count"),
        F.count(F.when(F.col("cuc_namespace") == 0, 1)).alias("namespace_zero_edit_count"))


def _level(c: Column) -> Column:
    return (F.when(c >= 100, F.lit("100 or more")).when(c >= 5, F.lit("5 to 99"))
            .when(c >= 1, F.lit("1 to 4")))


def _non_bot(days: DataFrame) -> DataFrame:
    return days.filter(is_empty_or_null("user_is_bot_by"))


def _editors_by_level(days: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct editors per level of their summed edits, for all edits and main-namespace edits.

    Each editor contributes one entry per count kind; both counts come out of
    one aggregation, so no outer join of the two sides is needed.
    """
    rows = _non_bot(days).filter(F.col("action_type").isin(0, 1))
    per_editor = rows.groupBy(*keys, "user_is_anonymous", "user_fingerprint_or_name").agg(
        F.sum("edit_count").alias("_e"), F.sum("namespace_zero_edit_count").alias("_z"))
    stacked = per_editor.select(*keys, F.col("user_is_anonymous").alias("users_are_anonymous"), F.explode(F.array(
        F.struct(_level(F.col("_e")).alias("activity_level"), F.lit(1).alias("a"), F.lit(0).alias("z")),
        F.struct(_level(F.col("_z")).alias("activity_level"), F.lit(0).alias("a"), F.lit(1).alias("z")),
    )).alias("x")).filter(F.col("x.activity_level").isNotNull())
    return stacked.groupBy(*keys, "users_are_anonymous", F.col("x.activity_level").alias("activity_level")).agg(
        F.sum("x.a").cast("bigint").alias("distinct_editors"),
        F.sum("x.z").cast("bigint").alias("namespace_zero_distinct_editors"))


def monthly_editors(days: DataFrame) -> DataFrame:
    """Monthly non-bot editors per wiki and country by anonymity and activity level."""
    return _editors_by_level(days, ["month", "wiki_db", "country_code"])


def monthly_editors_by_country(days: DataFrame) -> DataFrame:
    """As :func:`monthly_editors`, with each editor's edits summed across wikis first."""
    return _editors_by_level(days, ["month", "country_code"])


def monthly_edits(days: DataFrame) -> DataFrame:
    """Monthly non-bot edit sums per wiki, country and anonymity."""
    return _non_bot(days).groupBy("month", "wiki_db", "country_code", "user_is_anonymous").agg(
        F.sum("edit_count").alias("edit_count"), F.sum("namespace_zero_edit_count").alias("namespace_zero_edit_count"))


def _wiki_attr(namespaces: DataFrame, attr: str) -> DataFrame:
    return namespaces.select(F.col("dbname").alias("wiki_db"), F.col(attr)).distinct()


def yearly_edits(monthly: DataFrame, namespaces: DataFrame, countries: DataFrame, family: str = "pedia",
                 minimum: int = 100000) -> DataFrame:
    """Yearly edit sums per country for one project family, kept above a main-namespace minimum."""
    wikis = _wiki_attr(namespaces, "project_family").filter(F.col("project_family") == family).select("wiki_db")
    rows = monthly.join(F.broadcast(wikis), "wiki_db", "left_semi")
    agg = rows.groupBy(F.substring("month", 1, 4).alias("year"), "country_code").agg(
        F.sum("edit_count").alias("edit_count"), F.sum("namespace_zero_edit_count").alias("namespace_zero_edit_count"))
    names = countries.select(F.col("country_code").alias("_cc"), "country_name")
    j = agg.join(F.broadcast(names), agg["country_code"] == names["_cc"], "left")
    return (j.filter(F.col("namespace_zero_edit_count") >= minimum)
            .select("year", "country_code", "country_name", "edit_count", "namespace_zero_edit_count"))


def public_editors(monthly: DataFrame, days: DataFrame, namespaces: DataFrame, countries: DataFrame,
                   group: str = "pedia", min_active: int = 3, round_to: int = 10) -> DataFrame:
    """Privacy-safe monthly editors per encyclopedia and country, rounded up to tens.

    Only wikis with at least ``min_active`` editors of 5+ edits that month, the
    two top activity levels, and unprotected known countries are published.
    """
    active = (_non_bot(days).filter(F.col("action_type").isin(0, 1))
              .groupBy("month", "wiki_db", "user_fingerprint_or_name", "user_is_anonymous")
              .agg(F.sum("edit_count").alias("_e")).filter(F.col("_e") >= 5)
              .groupBy("month", "wiki_db").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_active)
              .select("month", "wiki_db"))
    wikis = _wiki_attr(namespaces, "database_group").filter(F.col("database_group") == group).select("wiki_db")
    rows = (monthly.filter(F.col("activity_level").isin(ACTIVE_LEVELS))
            .join(F.broadcast(wikis), "wiki_db", "left_semi")
            .join(active, ["month", "wiki_db"], "left_semi"))
    protected = countries.filter(F.col("is_protected")).select("country_code")
    rows = (rows.filter(F.col("country_code").isNotNull() & (F.col("country_code") != "--"))
            .join(F.broadcast(protected), "country_code", "left_anti"))
    agg = rows.groupBy("month", "wiki_db", "country_code", "activity_level").agg(
        F.sum("distinct_editors").alias("_d"))
    return (agg.select("month", "wiki_db", "country_code", "activity_level", ceil_to("_d", round_to).alias("editors_ceil"))
            .filter(F.col("editors_ceil") > 0))


def public_editor_bands(public: DataFrame) -> DataFrame:
    """Dump form of the public table: the band ``[ceil - 9, ceil]`` of each count."""
    return public.select("*", (F.col("editors_ceil") - 9).alias("editors_lower"),
                         F.col("editors_ceil").alias("editors_upper"))


def editors_serving(public: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Per project, level and month, countries ordered by public editor count (then code)."""
    from pyspark.sql import Window
    hosts = _wiki_attr(namespaces, "hostname").select(
        "wiki_db", F.regexp_replace("hostname", r"\.[^.]*$", "").alias("project"))
    j = public.join(F.broadcast(hosts), "wiki_db")
    w = Window.partitionBy("project", "activity_level", "month").orderBy(F.col("editors_ceil").desc(),
                                                                         F.col("country_code").asc())
    return j.select("project", "activity_level", "month", "country_code", "editors_ceil",
                    F.row_number().over(w).cast("int").alias("position"))


def editors_by_group(monthly: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Monthly editors per country in each project group (a wiki counts in its group)."""
    groups = _wiki_attr(namespaces, "database_group").filter(F.col("database_group").isNotNull())
    j = monthly.join(F.broadcast(groups), "wiki_db")
    return j.groupBy("month", "country_code", F.col("database_group").alias("project_group")).agg(
        F.sum("distinct_editors").alias("editors"))


def group_pivot(grouped: DataFrame, year: str, groups: list[str] = GROUPS) -> DataFrame:
    """One column per project group: mean monthly editors per country over the months present."""
    rows = grouped.filter(F.substring("month", 1, 4) == year)
    piv = rows.groupBy("country_code").pivot("project_group", groups).agg(F.avg("editors"))
    return piv.select("country_code", *[F.round(F.col(g), 2).cast("double").alias(g) for g in groups])


def year_over_year(days: DataFrame) -> DataFrame:
    """Per country and year, non-bot edits and their ratio to the previous year's."""
    yearly = _non_bot(days).groupBy("country_code", F.substring("month", 1, 4).alias("year")).agg(
        F.sum("edit_count").alias("edits"))
    prev = yearly.select(F.col("country_code").alias("_c"), (F.col("year").cast("int") + 1).cast("string").alias("_y"),
                         F.col("edits").alias("_prev"))
    j = yearly.join(prev, yearly["country_code"].eqNullSafe(prev["_c"]) & (yearly["year"] == prev["_y"]), "left")
    return j.select("country_code", "year", "edits",
                    F.when(F.col("_prev") != 0, F.col("edits") / F.col("_prev")).alias("ratio"))


def active_share(monthly: DataFrame, countries: DataFrame, year: str) -> DataFrame:
    """Per country, mean monthly editors with 5+ edits over mean monthly editors, for every country."""
    rows = monthly.filter(F.substring("month", 1, 4) == year)
    per_month = rows.groupBy("month", "country_code").agg(
        F.sum(F.when(F.col("activity_level").isin(ACTIVE_LEVELS), F.col("distinct_editors")).otherwise(0)).alias("_a"),
        F.sum("distinct_editors").alias("_all"))
    means = per_month.groupBy("country_code").agg(F.avg("_a").alias("active_mean"), F.avg("_all").alias("all_mean"))
    out = countries.select("country_code").distinct().join(means, "country_code", "left")
    return out.select("country_code", "active_mean", "all_mean",
                      F.try_divide(F.col("active_mean"), F.col("all_mean")).alias("share"))


def project_mix(monthly: DataFrame, year: str) -> DataFrame:
    """Per country and wiki, the rounded mean monthly editors of a year and its percent of the country's total."""
    from pyspark.sql import Window
    rows = monthly.filter(F.substring("month", 1, 4) == year)
    per_month = rows.groupBy("month", "wiki_db", "country_code").agg(F.sum("distinct_editors").alias("_d"))
    means = per_month.groupBy("country_code", "wiki_db").agg(F.round(F.avg("_d"), 0).cast("bigint").alias("mean_editors"))
    w = Window.partitionBy("country_code")
    total = F.sum("mean_editors").over(w)
    return means.select("country_code", "wiki_db", "mean_editors",
                        F.when(total != 0, F.col("mean_editors") / total * 100).alias("percent"))
