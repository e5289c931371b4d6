"""Public dumps of page views and loaders of historical dump formats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Short-code suffix of each project family in the legacy dump format.
LEGACY_FAMILY_SUFFIX = {"pedia": "", "quotes": ".q", "books": ".b", "media": ".c", "kb": ".d"}


def compact_dump(pageviews: DataFrame, grain: str = "daily", agent_type: str = "user") -> DataFrame:
    """Per project, title, page id and access: a total and a sparse series such as ``A3C10``.

    For a daily dump the slots are the hours 0-23 (letters A-X); for a monthly
    dump the days 1-31 (letters from A). Slots are summed first, so each
    collected series holds at most 24 or 31 entries.
    """
    rows = pageviews.filter(F.col("agent_type") == agent_type)
    if grain == "daily":
        period, slot, letter_base = ["year", "month", "day"], F.col("hour"), 65
    else:
        period, slot, letter_base = ["year", "month"], F.col("day"), 64
    page_id = F.coalesce(F.col("page_id").cast("string"), F.lit("null")).alias("page_id")
    keys = [*period, "project", "page_title", "page_id", "access_method"]
    slots = (rows.select(*period, "project", "page_title", page_id, "access_method", slot.alias("_slot"),
                         "view_count")
             .groupBy(*keys, "_slot").agg(F.sum("view_count").alias("_v")))
    piece = F.when(F.col("_v") > 0, F.struct(
        F.col("_slot").alias("slot"),
        F.concat(F.chr(F.col("_slot") + letter_base), F.col("_v").cast("string")).alias("text")))
    out = slots.groupBy(*keys).agg(F.sum("_v").alias("total"), F.array_sort(F.collect_list(piece)).alias("_s"))
    return out.select(*keys, "total", F.array_join(F.transform("_s", lambda x: x["text"]), "").alias("series"))


def legacy_code(project_col: str = "project", access_col: str = "access_method"):
    """Short project code of the legacy format, e.g. ``en.m`` or ``de.q``; NULL for other families."""
    p = F.col(project_col)
    lang = F.substring_index(p, ".", 1)
    family = F.when(F.instr(p, ".") > 0, F.expr(f"substr({project_col}, instr({project_col}, '.') + 1)"))
    mobile = F.when(F.col(access_col).isin("mobile web", "mobile app"), F.lit(".m")).otherwise(F.lit(""))
    suffix = F.create_map(*[x for kv in LEGACY_FAMILY_SUFFIX.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])[family]
    return F.when(suffix.isNotNull(), F.concat(lang, mobile, suffix))


def legacy_page_dump(pageviews: DataFrame) -> DataFrame:
    """Hourly user views per short project code and title, with a constant zero byte column."""
    rows = pageviews.filter(F.col("agent_type") == "user").withColumn("code", legacy_code())
    return (rows.filter(F.col("code").isNotNull())
            .groupBy("year", "month", "day", "hour", "code", "page_title")
            .agg(F.sum("view_count").alias("views"))
            .withColumn("bytes", F.lit(0).cast("bigint")))


def legacy_project_dump(pageviews: DataFrame) -> DataFrame:
    """Hourly user views per short project code, title fixed to '-'."""
    rows = pageviews.filter(F.col("agent_type") == "user").withColumn("code", legacy_code())
    return (rows.filter(F.col("code").isNotNull())
            .groupBy("year", "month", "day", "hour", "code")
            .agg(F.sum("view_count").alias("views"))
            .select("year", "month", "day", "hour", "code", F.lit("-").alias("page_title"), "views",
                    F.lit(0).cast("bigint").alias("bytes")))


def expand_compact_dump(dump: DataFrame, hour_skew: int = 0) -> DataFrame:
    """Turn compact daily rows (``series`` like ``A3C10``) back into hourly rows.

    ``hour_skew`` shifts every slot by that many hours (old dumps were written
    with their hours offset); the shift may move a count into the previous or
    next day, which the timestamp arithmetic handles.
    """
    pieces = F.regexp_extract_all(F.col("series"), F.lit(r"([A-Z\[\\\]^_`])([0-9]+)"), 0)
    exploded = dump.select("*", F.explode(pieces).alias("_p"))
    slot = F.ascii(F.substring("_p", 1, 1)) - 65
    ts = (F.make_timestamp("year", "month", "day", F.lit(0), F.lit(0), F.lit(0))
          + F.make_interval(hours=slot + F.lit(hour_skew)))
    return exploded.select(
        F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour"),
        *[c for c in dump.columns if c not in ("year", "month", "day", "series", "total")],
        F.expr("substr(_p, 2)").cast("bigint").alias("view_count"))


def expand_codes(dump: DataFrame, code_col: str = "code") -> DataFrame:
    """Turn legacy short codes into project and access site (inverse of :func:`legacy_code`).

    ``en`` is en.pedia on desktop, ``en.m`` en.pedia on the mobile site,
    ``de.q`` de.quotes, ``de.m.q`` de.quotes mobile. Codes whose second part is
    ``m`` or ``mw`` without a family are mobile encyclopedia codes; unknown
    suffixes give a NULL project and the row is dropped.
    """
    parts = F.split(F.col(code_col), r"\.")
    lang = F.try_element_at(parts, F.lit(1))
    mobile = F.array_contains(parts, "m") | F.array_contains(parts, "mw")
    suffix = F.try_element_at(F.filter(parts, lambda p: ~p.isin("m", "mw")), F.lit(-1))
    n_rest = F.size(F.filter(parts, lambda p: ~p.isin("m", "mw")))
    inverse = {v.lstrip("."): k for k, v in LEGACY_FAMILY_SUFFIX.items() if v}
    family = F.when(n_rest == 1, F.lit("pedia"))
    for short, fam in inverse.items():
        family = F.when((n_rest == 2) & (suffix == short), F.lit(fam)).otherwise(family)
    out = dump.withColumn("project", F.concat(lang, F.lit("."), family)) \
        .withColumn("access_site", F.when(mobile, F.lit("mobile-site")).otherwise(F.lit("desktop-site")))
    return out.filter(F.col("project").isNotNull())


def historical_project_totals(old: DataFrame, new: DataFrame, cutover: str) -> DataFrame:
    """Splice old and current hourly project counts at ``cutover`` and total them in twelve grouping sets.

    Both inputs have ``ts`` (hour start), ``project``, ``access_site`` and
    ``views``. Rows before the cutover come from ``old``, the rest from
    ``new``. Totals: (project or all) x (site or all) x (hour, day or month).
    """
    cut = F.lit(cutover).cast("timestamp")
    rows = (old.filter(F.col("ts") < cut).select("ts", "project", "access_site", "views")
            .unionByName(new.filter(F.col("ts") >= cut).select("ts", "project", "access_site", "views")))
    rows = (rows.withColumn("hour", F.col("ts")).withColumn("day", F.date_trunc("day", "ts"))
            .withColumn("month", F.date_trunc("month", "ts")))
    pre = rows.groupBy("hour", "day", "month", "project", "access_site").agg(F.sum("views").alias("_v"))
    sets = []
    for period in ("hour", "day", "month"):
        for dims in ([], ["project"], ["access_site"], ["project", "access_site"]):
            sets.append([F.col(period)] + [F.col(d) for d in dims])
    g = pre.groupingSets(sets, "hour", "day", "month", "project", "access_site").agg(
        F.sum("_v").alias("views"), F.grouping("hour").alias("_gh"), F.grouping("day").alias("_gd"),
        F.grouping("project").alias("_gp"), F.grouping("access_site").alias("_gs"))
    granularity = F.when(F.col("_gh") == 0, "hourly").when(F.col("_gd") == 0, "daily").otherwise("monthly")
    return g.select(
        granularity.alias("granularity"), F.coalesce("hour", "day", "month").alias("period_start"),
        F.when(F.col("_gp") == 1, F.lit("all-projects")).otherwise(F.col("project")).alias("project"),
        F.when(F.col("_gs") == 1, F.lit("all-sites")).otherwise(F.col("access_site")).alias("access_site"),
        F.col("views").cast("bigint").alias("views"))


def load_hourly_dump(dump: DataFrame) -> DataFrame:
    """Old hourly page counts (code, title, views) to the hourly page-view schema.

    Rows become user views without a page id; the access method follows the
    code's mobile marker (desktop otherwise). Codes that name no known family
    are dropped.
    """
    rows = expand_codes(dump)
    return rows.select("year", "month", "day", "hour", "project", "page_title",
                       F.when(F.col("access_site") == "mobile-site", F.lit("mobile web"))
                       .otherwise(F.lit("desktop")).alias("access_method"),
                       F.lit("user").alias("agent_type"), F.lit(None).cast("bigint").alias("page_id"),
                       F.col("views").alias("view_count"))
