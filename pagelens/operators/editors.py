"""Editor metrics from the denormalized edit history, as (dt, metric, wiki_db, value) rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ts(c: str) -> Column:
    """Seconds since the epoch of a 'yyyy-MM-dd HH:mm:ss.S' text timestamp."""
    return F.unix_seconds(F.try_to_timestamp(F.col(c)))


def _scope(history: DataFrame, snapshot: str | None, wiki: str, ts_col: str, start: str | None,
           end: str | None) -> DataFrame:
    df = history
    if snapshot:
        df = df.filter(F.col("snapshot") == snapshot)
    if wiki != "all":
        df = df.filter(F.col("wiki_db") == wiki)
    df = df.filter(F.col(ts_col).isNotNull())
    if start:
        df = df.filter(F.col(ts_col) >= start)
    if end:
        df = df.filter(F.col(ts_col) < end)
    return df


def _metric_rows(wide: DataFrame, period: str, metrics: list[str], wiki: str) -> DataFrame:
    long = wide.unpivot([period], metrics, "metric", "value")
    return (long.filter(F.col("value") > 0)
            .select(F.col(period).alias("dt"), "metric", F.lit(wiki).alias("wiki_db"), F.col("value").cast("bigint")))


def _is_bot_by_group() -> Column:
    return F.coalesce(F.array_contains(F.col("event_user_groups"), "bot"), F.lit(False))


def daily_edits(history: DataFrame, snapshot: str | None = "2026-02", wiki: str = "all", start: str | None = None,
                end: str | None = None) -> DataFrame:
    """Daily created revisions: all, by anonymous, bot (current group) and registered editors."""
    rows = _scope(history, snapshot, wiki, "event_timestamp", start, end).filter(
        (F.col("event_entity") == "revision") & (F.col("event_type") == "create"))
    anon = F.coalesce(F.col("event_user_is_anonymous"), F.lit(False))
    bot = _is_bot_by_group()
    wide = rows.groupBy(F.substring("event_timestamp", 1, 10).alias("day")).agg(
        F.count(F.lit(1)).alias("daily_edits"),
        F.count(F.when(anon, 1)).alias("daily_edits_by_anonymous_users"),
        F.count(F.when(bot, 1)).alias("daily_edits_by_bot_users"),
        F.count(F.when(~anon & ~bot, 1)).alias("daily_edits_by_registered_users"))
    return _metric_rows(wide, "day", ["daily_edits", "daily_edits_by_anonymous_users", "daily_edits_by_bot_users",
                                      "daily_edits_by_registered_users"], wiki)


def daily_editors(history: DataFrame, snapshot: str | None = "2026-02", wiki: str = "all", start: str | None = None,
                  end: str | None = None) -> DataFrame:
    """Daily distinct editors: all and anonymous by user text, bot and registered by user id."""
    rows = _scope(history, snapshot, wiki, "event_timestamp", start, end).filter(
        (F.col("event_entity") == "revision") & (F.col("event_type") == "create"))
    anon = F.coalesce(F.col("event_user_is_anonymous"), F.lit(False))
    bot = _is_bot_by_group()
    wide = rows.groupBy(F.substring("event_timestamp", 1, 10).alias("day")).agg(
        F.count_distinct("event_user_text").alias("daily_unique_editors"),
        F.count_distinct(F.when(anon, F.col("event_user_text"))).alias("daily_unique_anonymous_editors"),
        F.count_distinct(F.when(bot, F.col("event_user_id"))).alias("daily_unique_bot_editors"),
        F.count_distinct(F.when(~anon & ~bot, F.col("event_user_id"))).alias("daily_unique_registered_editors"))
    return _metric_rows(wide, "day", ["daily_unique_editors", "daily_unique_anonymous_editors",
                                      "daily_unique_bot_editors", "daily_unique_registered_editors"], wiki)


def daily_page_creators(history: DataFrame, snapshot: str | None = "2026-02", wiki: str = "all",
                        start: str | None = None, end: str | None = None) -> DataFrame:
    """Daily distinct creators of pages, by user id written as text or else user text."""
    rows = _scope(history, snapshot, wiki, "event_timestamp", start, end).filter(
        (F.col("event_entity") == "page") & (F.col("event_type") == "create"))
    creator = F.coalesce(F.col("event_user_id").cast("string"), F.col("event_user_text"))
    wide = rows.groupBy(F.substring("event_timestamp", 1, 10).alias("day")).agg(
        F.count_distinct(creator).alias("daily_unique_page_creators"))
    return _metric_rows(wide, "day", ["daily_unique_page_creators"], wiki)


def _month_start(c: str) -> Column:
    return F.concat(F.substring(c, 1, 7), F.lit("-01"))


def new_registrations(history: DataFrame, snapshot: str | None = "2026-02", wiki: str = "all",
                      start: str | None = None, end: str | None = None) -> DataFrame:
    """Self-created user accounts per month of creation."""
    rows = _scope(history, snapshot, wiki, "event_timestamp", start, end).filter(
        (F.col("event_entity") == "user") & (F.col("event_type") == "create")
        & F.coalesce(F.col("event_user_is_created_by_self"), F.lit(False)))
    wide = rows.groupBy(_month_start("event_timestamp").alias("month")).agg(
        F.count_distinct("event_user_id").alias("monthly_new_registered_users"))
    return _metric_rows(wide, "month", ["monthly_new_registered_users"], wiki)


def _new_editor_flags(history: DataFrame, snapshot: str | None, wiki: str, start: str | None, end: str | None,
                      within: int) -> DataFrame:
    rows = _scope(history, snapshot, wiki, "event_user_creation_timestamp", start, end).filter(
        (F.col("event_entity") == "revision") & (F.col("event_type") == "create")
        & F.col("event_user_id").isNotNull() & F.coalesce(F.col("event_user_is_created_by_self"), F.lit(False)))
    age = _ts("event_timestamp") - _ts("event_user_creation_timestamp")
    return rows.groupBy("wiki_db", "event_user_id", _month_start("event_user_creation_timestamp").alias("month")).agg(
        F.bool_or(F.coalesce(age.between(0, within), F.lit(False))).alias("_new"),
        F.bool_or(F.coalesce(age.between(30 * 86400, 60 * 86400), F.lit(False))).alias("_survived"))


def new_editors(history: DataFrame, snapshot: str | None = "2026-02", wiki: str = "all", start: str | None = None,
                end: str | None = None, within: int = 86400) -> DataFrame:
    """Self-created users who edit within ``within`` seconds of creating their account, per creation month."""
    flags = _new_editor_flags(history, snapshot, wiki, start, end, within)
    wide = flags.groupBy("month").agg(F.count(F.when(F.col("_new"), 1)).alias("monthly_new_editors"))
    return _metric_rows(wide, "month", ["monthly_new_editors"], wiki)


def surviving_editors(history: DataFrame, snapshot: str | None = "2026-02", wiki: str = "all",
                      start: str | None = None, end: str | None = None, within: int = 86400) -> DataFrame:
    """New editors who also edit between 30 and 60 days after account creation, per creation month."""
    flags = _new_editor_flags(history, snapshot, wiki, start, end, within)
    wide = flags.groupBy("month").agg(
        F.count(F.when(F.col("_new") & F.col("_survived"), 1)).alias("monthly_surviving_new_editors"))
    return _metric_rows(wide, "month", ["monthly_surviving_new_editors"], wiki)


def coeditors(history: DataFrame, namespaces: DataFrame, hub: str = "kbhub", group: str = "pedia") -> DataFrame:
    """Per encyclopedia wiki and month, registered non-bot users who also edited the hub that month.

    Users are matched by name across wikis. The hub editors of a month are a
    semi-join set; the wiki list is a fixed-size lookup and is broadcast.
    """
    rows = history.filter((F.col("event_entity") == "revision") & (F.col("event_type") == "create")
                          & ~F.coalesce(F.col("revision_is_deleted_by_page_deletion"), F.lit(False))
                          & F.col("event_user_id").isNotNull()
                          & ~F.coalesce(F.col("event_user_is_anonymous"), F.lit(False))
                          & (F.col("event_user_is_bot_by").isNull() | (F.size("event_user_is_bot_by") == 0))
                          & F.col("event_timestamp").isNotNull())
    rows = rows.select("wiki_db", F.substring("event_timestamp", 1, 7).alias("month"), "event_user_text")
    hub_editors = rows.filter(F.col("wiki_db") == hub).select("month", "event_user_text").distinct()
    wikis = namespaces.filter(F.col("database_group") == group).select(F.col("dbname").alias("wiki_db")).distinct()
    on_wikis = rows.join(F.broadcast(wikis), "wiki_db", "left_semi")
    both = on_wikis.join(hub_editors, ["month", "event_user_text"], "left_semi")
    return both.groupBy("month", "wiki_db").agg(F.count_distinct("event_user_text").alias("coeditors"))


def retention_cohorts(history: DataFrame) -> DataFrame:
    """Per wiki and month of first edit, how many of those editors edit in each month up to the latest one.

    An editor's months are gathered in one grouping (there are few). The latest month is taken over the
    counts, which have one row per wiki and cohort.
    """
    month = F.substring("event_timestamp", 1, 7)
    number = lambda c: F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")
    edits = history.filter((F.col("event_entity") == "revision") & (F.col("event_type") == "create")
                           & F.col("event_user_id").isNotNull() & F.col("event_timestamp").isNotNull())
    months = edits.groupBy("wiki_db", "event_user_id").agg(F.collect_set(month).alias("months"))
    active = (months.select("wiki_db", F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
              .groupBy("wiki_db", "cohort", "month").agg(F.count("*").alias("n")))
    cohorts = active.groupBy("wiki_db", "cohort").agg(
        F.max(F.when(F.col("month") == F.col("cohort"), F.col("n"))).alias("cohort_size"), F.max("month").alias("last"),
        F.map_from_entries(F.collect_list(F.struct(number("month") - number("cohort"), "n"))).alias("by_month"))
    latest = cohorts.withColumn("last", F.max("last").over(Window.partitionBy()))
    rows = latest.withColumn("months_since", F.explode(F.sequence(F.lit(0), number("last") - number("cohort"))))
    rows = rows.withColumn("active_editors", F.coalesce(F.try_element_at("by_month", "months_since"), F.lit(0)))
    return rows.select("wiki_db", "cohort", "months_since", "cohort_size", "active_editors",
                       (F.col("active_editors") / F.col("cohort_size")).alias("retention"))
