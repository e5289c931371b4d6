"""Rebuilding state histories and the denormalized edit history from snapshots and logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelens.functions.intervals import asof_states
from pagelens.operators.history import identity_reverts, revision_features

TS_FORMAT = "yyyy-MM-dd HH:mm:ss.S"


def _fmt(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.0")


def page_states(history: DataFrame) -> DataFrame:
    """Validity intervals of page titles and namespaces across creation, moves, deletions and restores.

    Each page event starts a state that lasts until the page's next event; a
    delete starts a deleted state. The current title is the one of the page's
    latest state. Page events are few per page, so one window per page holds.
    """
    ev = (history.filter((F.col("event_entity") == "page") & F.col("page_id").isNotNull())
          .select("wiki_db", "page_id", F.try_to_timestamp(F.col("event_timestamp")).alias("_ts"), "event_type",
                  "page_title_historical", "page_namespace_historical"))
    order = [F.col("_ts").asc_nulls_first(), "event_type", "page_title_historical", "page_namespace_historical"]
    w = Window.partitionBy("wiki_db", "page_id").orderBy(*order)
    last = Window.partitionBy("wiki_db", "page_id").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    states = (ev.withColumn("_end", F.lead("_ts").over(w))
              .withColumn("page_title", F.last("page_title_historical").over(last))
              .withColumn("page_namespace", F.last("page_namespace_historical").over(last)))
    return states.select(
        "wiki_db", "page_id", "page_title", "page_title_historical", "page_namespace", "page_namespace_historical",
        (F.col("event_type") == "delete").alias("page_is_deleted"),
        _fmt(F.col("_ts")).alias("start_timestamp"), _fmt(F.col("_end")).alias("end_timestamp"),
        F.col("event_type").alias("caused_by_event_type"))


def user_states(history: DataFrame, users: DataFrame) -> DataFrame:
    """Validity intervals of user names, groups and bot status from the user events of the action log.

    Each user event (creation, rename, group change) starts a state that lasts
    until the user's next event. The current name and the way the account was
    made come from the user table's open state (the latest one, if several).
    """
    ev = (history.filter((F.col("event_entity") == "user") & F.col("event_user_id").isNotNull())
          .select("wiki_db", F.col("event_user_id").alias("user_id"),
                  F.try_to_timestamp(F.col("event_timestamp")).alias("_ts"), "event_type",
                  F.col("event_user_text_historical").alias("user_text_historical"),
                  F.coalesce("event_user_groups_historical", F.array().cast("array<string>"))
                  .alias("user_groups_historical"),
                  F.coalesce("event_user_is_bot_by_historical", F.array().cast("array<string>"))
                  .alias("is_bot_by_historical")))
    w = Window.partitionBy("wiki_db", "user_id").orderBy(
        F.col("_ts").asc_nulls_first(), "event_type", "user_text_historical",
        F.array_join("user_groups_historical", ","), F.array_join("is_bot_by_historical", ","))
    current = (users.filter(F.col("end_timestamp").isNull())
               .groupBy("wiki_db", "user_id")
               .agg(F.max_by(F.struct("user_text", "created_by_self"),
                             F.struct(F.coalesce("start_timestamp", F.lit("")), "user_text", "created_by_self"))
                    .alias("_c"))
               .select("wiki_db", "user_id", "_c.user_text", "_c.created_by_self"))
    states = ev.withColumn("_end", F.lead("_ts").over(w)).join(current, ["wiki_db", "user_id"], "left")
    return states.select(
        "wiki_db", "user_id", F.coalesce("user_text", "user_text_historical").alias("user_text"),
        "user_text_historical", "user_groups_historical", "is_bot_by_historical",
        F.coalesce("created_by_self", F.lit(False)).alias("created_by_self"),
        _fmt(F.col("_ts")).alias("start_timestamp"), _fmt(F.col("_end")).alias("end_timestamp"),
        F.col("event_type").alias("caused_by_event_type"))


def denormalize(revisions: DataFrame, users: DataFrame, history: DataFrame, snapshot: str = "2026-02") -> DataFrame:
    """One table of revision, page and user events with attributes as they were then and as they are now.

    Revision events carry the user state valid at the edit (an as-of lookup
    bucketed by month, so busy users spread out), the page state valid at the
    edit, byte differences, and identity-revert flags; page and user events
    come from the rebuilt state histories. A page whose last event is a deletion
    is marked deleted on all its events, and its revisions as gone with it,
    whenever they were made; a restored page is not.
    """
    revs = revisions.filter(F.col("snapshot") == snapshot).withColumn(
        "_ts", F.to_timestamp(F.col("rev_timestamp"), "yyyyMMddHHmmss")).withColumn(
        "_rid", F.concat_ws(":", "wiki_db", F.col("rev_id").cast("string")))
    feats = revision_features(revisions, snapshot).select("wiki_db", "rev_id", "bytes_diff")
    reverts = identity_reverts(revisions, snapshot).select(
        "wiki_db", "rev_id", "is_identity_revert", "is_identity_reverted", "seconds_to_revert")
    ustates = users.select("wiki_db", "user_id", F.try_to_timestamp(F.col("start_timestamp")).alias("_s"),
                           F.try_to_timestamp(F.col("end_timestamp")).alias("_e"),
                           F.col("user_text_historical").alias("event_user_text_historical"),
                           F.col("user_text").alias("event_user_text"),
                           F.col("user_groups_historical").alias("event_user_groups_historical"),
                           F.col("is_bot_by_historical").alias("event_user_is_bot_by_historical"))
    r = asof_states(revs, "_rid", ["wiki_db", "rev_actor"], "_ts", ustates, ["wiki_db", "user_id"], "_s", "_e",
                    ["event_user_text_historical", "event_user_text", "event_user_groups_historical",
                     "event_user_is_bot_by_historical"])
    pages = page_states(history)
    deleted = (pages.filter(F.col("end_timestamp").isNull()).groupBy("wiki_db", "page_id")
               .agg(F.max_by("page_is_deleted", F.coalesce("start_timestamp", F.lit(""))).alias("page_is_deleted"))
               .filter("page_is_deleted"))
    pstates = pages.select(
        "wiki_db", "page_id", F.try_to_timestamp(F.col("start_timestamp")).alias("_s"),
        F.try_to_timestamp(F.col("end_timestamp")).alias("_e"), "page_title", "page_title_historical",
        "page_namespace", "page_namespace_historical")
    r = asof_states(r, "_rid", ["wiki_db", "rev_page"], "_ts", pstates, ["wiki_db", "page_id"], "_s", "_e",
                    ["page_title", "page_title_historical", "page_namespace", "page_namespace_historical"])
    r = r.join(feats, ["wiki_db", "rev_id"], "left").join(reverts, ["wiki_db", "rev_id"], "left").join(
        deleted.withColumnRenamed("page_id", "rev_page"), ["wiki_db", "rev_page"], "left")
    is_deleted = F.coalesce("page_is_deleted", F.lit(False))
    rev_events = r.select(
        "wiki_db", F.lit("revision").alias("event_entity"), F.lit("create").alias("event_type"),
        _fmt(F.col("_ts")).alias("event_timestamp"), F.col("rev_actor").alias("event_user_id"),
        "event_user_text", "event_user_text_historical", "event_user_groups_historical",
        "event_user_is_bot_by_historical",
        # An author without a known state is still a registered user.
        (F.coalesce("rev_actor", F.lit(0)) == 0).alias("event_user_is_anonymous"),
        F.col("rev_page").alias("page_id"), "page_title", "page_title_historical", "page_namespace",
        "page_namespace_historical", is_deleted.alias("page_is_deleted"), F.col("rev_id").alias("revision_id"),
        F.col("rev_parent_id").alias("revision_parent_id"), F.col("rev_minor_edit").alias("revision_minor_edit"),
        F.col("rev_len").alias("revision_text_bytes"), F.col("bytes_diff").alias("revision_text_bytes_diff"),
        F.col("rev_sha1").alias("revision_text_sha1"),
        F.col("rev_deleted").bitwiseAND(1).cast("boolean").alias("revision_text_is_hidden"),
        is_deleted.alias("revision_is_deleted_by_page_deletion"),
        F.col("is_identity_reverted").alias("revision_is_identity_reverted"),
        F.col("is_identity_revert").alias("revision_is_identity_revert"),
        F.col("seconds_to_revert").alias("revision_seconds_to_identity_revert"),
        F.lit(snapshot).alias("snapshot"))
    page_events = pages.drop("page_is_deleted").join(deleted, ["wiki_db", "page_id"], "left").select(
        "wiki_db", F.lit("page").alias("event_entity"), F.col("caused_by_event_type").alias("event_type"),
        F.col("start_timestamp").alias("event_timestamp"), "page_id", "page_title", "page_title_historical",
        "page_namespace", "page_namespace_historical", is_deleted.alias("page_is_deleted"),
        F.lit(snapshot).alias("snapshot"))
    user_events = user_states(history, users).select(
        "wiki_db", F.lit("user").alias("event_entity"), F.col("caused_by_event_type").alias("event_type"),
        F.col("start_timestamp").alias("event_timestamp"), F.col("user_id").alias("event_user_id"),
        F.col("user_text").alias("event_user_text"), F.col("user_text_historical").alias("event_user_text_historical"),
        F.col("user_groups_historical").alias("event_user_groups_historical"),
        F.col("is_bot_by_historical").alias("event_user_is_bot_by_historical"),
        F.col("created_by_self").alias("event_user_is_created_by_self"), F.lit(snapshot).alias("snapshot"))
    return rev_events.unionByName(page_events, allowMissingColumns=True).unionByName(user_events,
                                                                                     allowMissingColumns=True)


def _user_type() -> Column:
    bot = F.coalesce(F.col("event_user_is_bot_by"), F.col("event_user_is_bot_by_historical"))
    return (F.when(F.col("event_user_is_anonymous"), F.lit("anonymous"))
            .when(F.array_contains(bot, "group"), F.lit("group_bot"))
            .when(F.array_contains(bot, "name"), F.lit("name_bot"))
            .otherwise(F.lit("user")))


def reduce_history(history: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Slim events, and nameless daily and monthly digests per user and per page.

    Events keep user names, full page titles, tags and byte changes. A digest row stands for one user (or page)
    in one day or month without naming it, so a distinct count of editors (or edited pages) becomes a count of
    digest rows. Digests exist for every subset of (user type, page type), with 'all' for the totalled ones;
    redirects have no page digests.

    Deleted pages and revisions that went with their page are left out, as are events without a time. Wikis
    missing from ``namespaces`` stand under their database name. Edits whose user (or page) is unknown share one
    digest. Digests come from one daily aggregate per user and page, so the grouping sets never meet single edits.
    """
    def flag(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(False))

    projects = namespaces.groupBy(F.col("dbname").alias("wiki_db")).agg(
        F.regexp_replace(F.min("hostname"), r"^www\.|\.[^.]+$", "").alias("_project"))
    prefixes = namespaces.filter(F.col("namespace_canonical_name") != "").groupBy(
        F.col("dbname").alias("wiki_db"), F.col("namespace").alias("_namespace")).agg(
        F.concat(F.min("namespace_canonical_name"), F.lit(":")).alias("_prefix"))
    gone = ((F.col("event_entity") == "page") & flag("page_is_deleted")
            | (F.col("event_entity") == "revision") & flag("revision_is_deleted_by_page_deletion"))
    events = (history.filter(F.col("event_timestamp").isNotNull() & ~gone)
              .withColumn("_namespace", F.coalesce("page_namespace", "page_namespace_historical"))
              .join(projects, "wiki_db", "left").join(prefixes, ["wiki_db", "_namespace"], "left")
              .select(
                  F.coalesce("_project", "wiki_db").alias("project"), "event_entity", "event_type", "event_timestamp",
                  F.coalesce("event_user_text", "event_user_text_historical").alias("user_text"),
                  _user_type().alias("user_type"),
                  F.concat(F.coalesce("_prefix", F.lit("")), F.coalesce("page_title", "page_title_historical"))
                  .alias("page_title"),
                  "page_namespace",
                  F.when(flag("page_namespace_is_content"), "content").otherwise("non_content").alias("page_type"),
                  F.array_compact(F.array(F.when(flag("page_is_redirect"), F.lit("redirect")),
                                          F.when(flag("event_user_is_created_by_self"), F.lit("self_created"))))
                  .alias("other_tags"),
                  F.col("revision_text_bytes_diff").alias("text_bytes_diff"),
                  F.abs("revision_text_bytes_diff").alias("text_bytes_diff_abs"),
                  F.when(F.col("event_entity") == "revision", 1).otherwise(0).cast("bigint").alias("revisions"),
                  "event_user_id", "page_id"))

    editor = F.coalesce(F.concat(F.lit("id:"), F.col("event_user_id")), F.concat(F.lit("name:"), F.col("user_text")))
    of_user = F.struct(F.lit("user").alias("entity"), editor.alias("key"))
    of_page = F.struct(F.lit("page").alias("entity"), F.col("page_id").cast("string").alias("key"))
    redirect = F.array_contains("other_tags", "redirect")
    daily = (events.filter((F.col("event_entity") == "revision") & (F.col("event_type") == "create"))
             .withColumn("_of", F.explode(F.when(redirect, F.array(of_user)).otherwise(F.array(of_user, of_page))))
             .groupBy("project", F.col("_of.entity").alias("entity"), F.coalesce("_of.key", F.lit("")).alias("key"),
                      F.substring("event_timestamp", 1, 10).alias("day"), "user_type", "page_type")
             .agg(*[F.sum(c).alias(c) for c in ("text_bytes_diff", "text_bytes_diff_abs", "revisions")])
             .withColumn("month", F.substring("day", 1, 7)))
    fixed, types = ["project", "entity", "key"], [["user_type", "page_type"], ["user_type"], ["page_type"], []]
    sets = [[F.col(c) for c in [*fixed, period, *some]] for period in ("day", "month") for some in types]
    monthly = F.grouping("day") == 1
    digests = daily.groupingSets(sets, *fixed, "day", "month", "user_type", "page_type").agg(
        *[F.sum(c).alias(c) for c in ("text_bytes_diff", "text_bytes_diff_abs", "revisions")],
        F.when(monthly, "monthly_digest").otherwise("daily_digest").alias("event_type"),
        F.when(monthly, F.concat("month", F.lit("-01 00:00:00.0"))).otherwise(F.concat("day", F.lit(" 00:00:00.0")))
        .alias("event_timestamp")).withColumn("event_entity", F.col("entity"))
    digests = digests.select(
        "project", "event_entity", "event_type", "event_timestamp", F.lit(None).cast("string").alias("user_text"),
        F.coalesce("user_type", F.lit("all")).alias("user_type"), F.lit(None).cast("string").alias("page_title"),
        F.lit(None).cast("int").alias("page_namespace"), F.coalesce("page_type", F.lit("all")).alias("page_type"),
        F.array().cast("array<string>").alias("other_tags"), "text_bytes_diff", "text_bytes_diff_abs", "revisions")
    return events.drop("event_user_id", "page_id").unionByName(digests)


def export_lines(history: DataFrame, big_share: float = 0.1, medium_share: float = 0.01) -> DataFrame:
    """Tab-separated dump lines keyed by wiki and time bucket.

    Wikis holding at least ``big_share`` of all events are split by month,
    those with ``medium_share`` by year, the rest are one all-time file. The
    per-wiki share comes from an aggregate with one row per wiki.
    """
    sizes = history.groupBy("wiki_db").agg(F.count(F.lit(1)).alias("_n"))
    # One row per wiki: the total over all wikis needs no partition key.
    tiers = sizes.withColumn("_t", F.sum("_n").over(Window.partitionBy())).select(
        "wiki_db", F.when(F.col("_n") >= F.col("_t") * big_share, "monthly")
        .when(F.col("_n") >= F.col("_t") * medium_share, "yearly").otherwise("all-time").alias("_tier"))
    d = history.join(F.broadcast(tiers), "wiki_db")
    bucket = (F.when(F.col("_tier") == "monthly", F.substring("event_timestamp", 1, 7))
              .when(F.col("_tier") == "yearly", F.substring("event_timestamp", 1, 4))
              .otherwise(F.lit("all-time")))
    fields = []
    for f in history.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "array":
            c = F.concat(F.lit("["), F.array_join(c, ","), F.lit("]"))
        fields.append(F.coalesce(F.regexp_replace(c.cast("string"), "[\t\n]", " "), F.lit("")))
    return d.select("wiki_db", F.coalesce(bucket, F.lit("unknown")).alias("time_bucket"),
                    F.concat_ws("\t", *fields).alias("line"))


def write_dumps(lines: DataFrame, path: str, codec: str = "bzip2") -> None:
    """Write one compressed text file per wiki and time bucket."""
    (lines.repartition("wiki_db", "time_bucket").sortWithinPartitions("wiki_db", "time_bucket")
     .select("wiki_db", "time_bucket", F.col("line").alias("value"))
     .write.mode("errorifexists").option("compression", codec).partitionBy("wiki_db", "time_bucket").text(path))
