"""Edit history: revision features, identity reverts, snapshot checks, cubes, series and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelens.functions.covers import first_cover
from pagelens.functions.positions import running_position
from pagelens.functions.ranking import top_n_rows
from pagelens.functions.spread import written


def _rev_seconds(c: str = "rev_timestamp") -> Column:
    return F.unix_seconds(F.to_timestamp(F.col(c), "yyyyMMddHHmmss"))


def revision_features(revisions: DataFrame, snapshot: str = "2026-02") -> DataFrame:
    """Per revision: byte change against the parent, hidden parts, and running counts and gaps.

    The parent lookup is an equi-join on (wiki, revision id); first revisions
    have no parent and are spread by their own id. Running counts
    per actor and per page use skew-safe positions (split by hour), so a very
    busy bot or page does not end up in one task.
    """
    revs = revisions.filter(F.col("snapshot") == snapshot).select(
        "wiki_db", "rev_id", "rev_page", "rev_parent_id", "rev_actor", "rev_timestamp", "rev_len", "rev_deleted")
    revs = revs.withColumn("_secs", _rev_seconds()).withColumn("_hour_bucket", F.substring("rev_timestamp", 1, 10))
    parents = revs.select("wiki_db", F.col("rev_id").alias("_parent"), F.col("rev_len").alias("_parent_len"))
    no_parent = F.coalesce("rev_parent_id", F.lit(0)) == 0
    revs = revs.withColumn("_parent", F.when(no_parent, -F.col("rev_id")).otherwise(F.col("rev_parent_id"))).join(
        parents, ["wiki_db", "_parent"], "left")
    order = ["rev_timestamp", "rev_id"]
    revs = running_position(revs, ["wiki_db", "rev_actor"], "_hour_bucket", order, "actor_revision_count", ["_secs"]) \
        .withColumnRenamed("_secs_prev", "_actor_prev")
    revs = running_position(revs, ["wiki_db", "rev_page"], "_hour_bucket", order, "page_revision_count", ["_secs"]) \
        .withColumnRenamed("_secs_prev", "_page_prev")
    bytes_diff = (F.when(F.col("rev_parent_id") == 0, F.col("rev_len"))
                  .otherwise(F.col("rev_len") - F.col("_parent_len")))
    return revs.select(
        "wiki_db", "rev_id", bytes_diff.alias("bytes_diff"),
        (F.col("rev_deleted").bitwiseAND(1) != 0).alias("text_hidden"),
        (F.col("rev_deleted").bitwiseAND(2) != 0).alias("comment_hidden"),
        (F.col("rev_deleted").bitwiseAND(4) != 0).alias("actor_hidden"),
        "actor_revision_count", (F.col("_secs") - F.col("_actor_prev")).alias("actor_seconds_since_previous"),
        "page_revision_count", (F.col("_secs") - F.col("_page_prev")).alias("page_seconds_since_previous"))


#: Revisions of a page that one task looks at together when it searches for their reverts.
REVERT_BLOCK = 2 ** 18


def identity_reverts(revisions: DataFrame, snapshot: str = "2026-02", block: int = REVERT_BLOCK) -> DataFrame:
    """Flag revisions restoring an earlier content hash of their page, and the revisions they undo.

    Positions within each page, and the position of the latest earlier revision with the same hash, come from
    skew-safe running positions (split by hour). A revert spans the positions strictly between the two, and
    each revision takes the first revert over it from a backward pass, so overlapping reverts add no rows.

    Pages are swept in blocks of ``block`` positions, so a busy page is many tasks. A revert that starts in an
    earlier block is sent there as well; of those that span a block whole, only the first matters, and a pass over
    the numbers of the blocks finds it. A block thus gets at most as many foreign reverts as it has revisions, and one.
    """
    revs = revisions.filter(F.col("snapshot") == snapshot).select(
        "wiki_db", "rev_id", "rev_page", "rev_timestamp", "rev_sha1").withColumn("secs", _rev_seconds()) \
        .withColumn("_hour_bucket", F.substring("rev_timestamp", 1, 10))
    revs = running_position(revs, ["wiki_db", "rev_page"], "_hour_bucket", ["rev_timestamp", "rev_id"], "at")
    revs = running_position(revs, ["wiki_db", "rev_page", "rev_sha1"], "_hour_bucket", ["rev_timestamp", "rev_id"],
                            "_hash_n", ["at"])
    page, values = ["wiki_db", "rev_page"], ["rev_id", "secs"]
    reach = F.when(F.col("rev_sha1").isNotNull() & (F.col("at") - F.col("at_prev") > 1), F.col("at_prev"))
    revs = written(revs.withColumn("reach", reach).select(
        *page, *values, "at", "reach", F.expr(f"at div {block}").alias("block"),
        F.expr(f"reach div {block}").alias("from_block")))

    crossing = revs.filter("from_block < block")
    whole = (crossing.filter("from_block < block - 1").groupBy(*page, "block", "from_block")
             .agg(F.min(F.struct("at", "reach", *values)).alias("_r"))
             .select(*page, F.col("block").alias("_to"), "from_block", F.col("_r.at").alias("end"),
                     F.col("_r.reach").alias("start"), "_r.rev_id", "_r.secs"))
    spans = whole.select(*page, F.col("_to").alias("at"), F.col("from_block").alias("reach"),
                         F.lit(False).alias("point"), "end", "start", *values)
    blocks = whole.groupBy(*page).agg(F.max("_to").alias("_last")).select(
        *page, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_last"))).alias("at"),
        F.lit(None).cast("bigint").alias("reach"), F.lit(True).alias("point"),
        *[F.lit(None).cast("bigint").alias(c) for c in ("end", "start", *values)])
    over_blocks = first_cover(spans.unionByName(blocks), page, ["end", "start", *values]) \
        .filter(F.col("first_end").isNotNull()).select(
        *page, F.col("at").alias("block"), F.col("first_end").alias("at"), F.col("first_start").alias("reach"),
        F.col("first_rev_id").alias("rev_id"), F.col("first_secs").alias("secs"), F.lit(False).alias("point"))

    columns = [*page, "block", "at", "reach", *values]
    rows = (revs.select(*columns, F.lit(True).alias("point"))
            .unionByName(crossing.drop("block").withColumnRenamed("from_block", "block")
                         .select(*columns, F.lit(False).alias("point")))
            .unionByName(over_blocks))
    found = first_cover(rows, [*page, "block"], values)
    return found.select("wiki_db", "rev_id", F.col("reach").isNotNull().alias("is_identity_revert"),
                        F.col("first_rev_id").isNotNull().alias("is_identity_reverted"),
                        F.col("first_rev_id").alias("reverting_rev_id"),
                        (F.col("first_secs") - F.col("secs")).alias("seconds_to_revert"))


def compare_snapshots(revisions: DataFrame, prev: str = "2026-01", new: str = "2026-02", top: int = 50,
                      low: float = -0.01, high: float = 1.0) -> DataFrame:
    """Growth of revision, page and actor counts of the most active wikis between two snapshots."""
    both = revisions.filter(F.col("snapshot").isin(prev, new))
    counts = both.groupBy("wiki_db", "snapshot").agg(
        F.count(F.lit(1)).alias("revisions"), F.count_distinct("rev_page").alias("pages"),
        F.count_distinct("rev_actor").alias("actors"))
    # One row per wiki: ranking it needs no partition key.
    ranked = (counts.filter(F.col("snapshot") == new)
              .withColumn("_r", F.row_number().over(Window.orderBy(F.col("revisions").desc(), F.col("wiki_db"))))
              .filter(F.col("_r") <= top).select("wiki_db"))
    long = counts.join(ranked, "wiki_db", "left_semi").unpivot(
        ["wiki_db", "snapshot"], ["revisions", "pages", "actors"], "metric", "value")
    wide = long.groupBy("wiki_db", "metric").agg(
        F.coalesce(F.sum(F.when(F.col("snapshot") == prev, F.col("value"))), F.lit(0)).alias("prev_value"),
        F.coalesce(F.sum(F.when(F.col("snapshot") == new, F.col("value"))), F.lit(0)).alias("new_value"))
    growth = F.when(F.col("prev_value") != 0, F.col("new_value") / F.col("prev_value") - 1)
    return wide.select("wiki_db", "metric", F.col("prev_value").cast("bigint"), F.col("new_value").cast("bigint"),
                       growth.alias("growth"),
                       F.coalesce(growth.between(low, high), F.lit(False)).alias("in_range"))


def check_growth(comparison: DataFrame, max_out_share: float = 0.05) -> None:
    """Fail when more than ``max_out_share`` of the comparison rows are out of range."""
    row = comparison.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(~F.col("in_range"), 1)).alias("bad")).first()
    if row["n"] and row["bad"] / row["n"] > max_out_share:
        raise ValueError(f"snapshot growth check failed: {row['bad']} of {row['n']} rows out of range")


_STANDARD_SNAPSHOT = r"^[0-9]{4}-[0-9]{2}(-[0-9]{2})?$"


def snapshot_retention(df: DataFrame, keep: int = 6) -> DataFrame:
    """Per snapshot: whether it is kept (one of the ``keep`` newest standard names, or non-standard)."""
    names = df.select("snapshot").distinct()
    std = F.col("snapshot").rlike(_STANDARD_SNAPSHOT)
    # One row per snapshot name: a handful of rows, ranked without a partition key.
    w = Window.partitionBy(std).orderBy(F.col("snapshot").desc())
    return names.select("snapshot", (~std | (F.row_number().over(w) <= keep)).alias("kept"))


def retain_snapshots(df: DataFrame, keep: int = 6) -> DataFrame:
    """Rows of the ``keep`` newest standard snapshots and of every non-standard snapshot."""
    kept = snapshot_retention(df, keep).filter(F.col("kept")).select("snapshot")
    return df.join(F.broadcast(kept), "snapshot", "left_semi").select(*df.columns)


TENURE_BUCKETS = [(1, "0-1 days"), (7, "1-7 days"), (30, "7-30 days"), (90, "30-90 days"), (365, "90-365 days"),
                  (1095, "365-1095 days"), (3650, "1095-3650 days")]
EDIT_COUNT_BUCKETS = [(5, "1-4"), (100, "5-99"), (1000, "100-999"), (10000, "1000-9999")]


def edits_hourly(history: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Edits and byte changes per hour by wiki, user kind, tenure and edit-count bands, namespace kind and platform."""
    rows = history.filter((F.col("event_entity") == "revision") & (F.col("event_type") == "create")
                          & F.col("event_timestamp").isNotNull())
    ts = F.try_to_timestamp(F.col("event_timestamp"))
    first = F.least(*[F.try_to_timestamp(F.col(c)) for c in ("event_user_registration_timestamp",
                                                             "event_user_creation_timestamp",
                                                             "event_user_first_edit_timestamp")])
    tenure = F.unix_seconds(ts) - F.unix_seconds(first)
    tenure_bucket = F.lit("3650+ days")
    for days, name in reversed(TENURE_BUCKETS):
        tenure_bucket = F.when(tenure < days * 86400, F.lit(name)).otherwise(tenure_bucket)
    tenure_bucket = F.when(first.isNull(), F.lit("Undefined")).otherwise(tenure_bucket)
    cnt = F.col("event_user_revision_count")
    count_bucket = F.lit("10000+")
    for limit, name in reversed(EDIT_COUNT_BUCKETS):
        count_bucket = F.when(cnt < limit, F.lit(name)).otherwise(count_bucket)
    count_bucket = F.when(cnt.isNull(), F.lit("Undefined")).otherwise(count_bucket)
    tags = F.coalesce(F.col("revision_tags"), F.array().cast("array<string>"))
    platform = (F.when(F.array_contains(tags, "mobile app edit"), "App")
                .when(F.array_contains(tags, "mobile web edit"), "Mobile web").otherwise("Other"))
    fam = namespaces.select(F.col("dbname").alias("wiki_db"), "project_family").distinct()
    rows = rows.join(F.broadcast(fam), "wiki_db", "left")
    diff = F.col("revision_text_bytes_diff")
    return rows.groupBy(
        F.date_trunc("hour", ts).alias("hour"), "wiki_db", "project_family",
        F.col("event_user_is_anonymous").alias("user_is_anonymous"),
        F.coalesce(F.size("event_user_is_bot_by_historical") > 0, F.lit(False)).alias("user_is_bot"),
        tenure_bucket.alias("user_tenure_bucket"), count_bucket.alias("edit_count_bucket"),
        F.col("page_namespace_is_content").alias("namespace_is_content"), platform.alias("platform"),
    ).agg(F.count(F.lit(1)).alias("edit_count"), F.sum(diff).alias("text_bytes_diff"),
          F.sum(F.abs(diff)).alias("text_bytes_diff_abs"))


TIMESERIES_METRICS = ["new_pages", "edited_pages", "new_users", "editors", "edits", "net_bytes", "abs_bytes"]


def _editor_key() -> Column:
    anon = F.coalesce(F.col("event_user_is_anonymous"), F.lit(False))
    return F.when(anon, F.concat(F.lit("t:"), F.col("event_user_text"))) \
        .otherwise(F.concat(F.lit("i:"), F.col("event_user_id").cast("string")))


def history_timeseries(history: DataFrame, page_type: str | None = None, user_type: str | None = None,
                       grain: str = "daily") -> DataFrame:
    """Editing series per wiki: new pages, edited pages, new users, editors, edits and bytes.

    ``grain`` is 'daily' or 'monthly'. Optional filters keep only content or
    non-content pages (``page_type``) and one user type (anonymous,
    group_bot, name_bot or user; ``user_type``).
    """
    length = 10 if grain == "daily" else 7
    rows = history.withColumn("day", F.substring("event_timestamp", 1, length)).filter(F.col("day").isNotNull())
    if page_type is not None:
        content = F.coalesce(F.col("page_namespace_is_content"), F.lit(False))
        rows = rows.filter(content if page_type == "content" else ~content)
    if user_type is not None:
        bot = F.coalesce(F.col("event_user_is_bot_by_historical"), F.array().cast("array<string>"))
        kind = (F.when(F.coalesce(F.col("event_user_is_anonymous"), F.lit(False)), F.lit("anonymous"))
                .when(F.array_contains(bot, "group"), F.lit("group_bot"))
                .when(F.array_contains(bot, "name"), F.lit("name_bot")).otherwise(F.lit("user")))
        rows = rows.filter(kind == user_type)
    ent, typ = F.col("event_entity"), F.col("event_type")
    rev = (ent == "revision") & (typ == "create")
    page = ent == "page"
    diff = F.col("revision_text_bytes_diff")
    wide = rows.groupBy("day", "wiki_db").agg(
        (F.count(F.when(page & typ.isin("create", "restore"), 1))
         - F.count(F.when(page & (typ == "delete"), 1))).alias("new_pages"),
        F.count_distinct(F.when(rev, F.col("page_id"))).alias("edited_pages"),
        F.count(F.when((ent == "user") & (typ == "create"), 1)).alias("new_users"),
        F.count_distinct(F.when(rev, _editor_key())).alias("editors"),
        F.count(F.when(rev, 1)).alias("edits"),
        F.coalesce(F.sum(F.when(rev, diff)), F.lit(0)).alias("net_bytes"),
        F.coalesce(F.sum(F.when(rev, F.abs(diff))), F.lit(0)).alias("abs_bytes"))
    long = wide.unpivot(["day", "wiki_db"], TIMESERIES_METRICS, "metric", "value")
    return long.select("day", "wiki_db", "metric", F.col("value").cast("bigint"))


def _monthly_revisions(history: DataFrame) -> DataFrame:
    return (history.filter((F.col("event_entity") == "revision") & (F.col("event_type") == "create")
                           & F.col("event_timestamp").isNotNull())
            .withColumn("month", F.substring("event_timestamp", 1, 7)))


def top_pages_by_edits(history: DataFrame, n: int = 100) -> DataFrame:
    """Per wiki and month, the ``n`` pages with most edits (row numbers, ties by page id)."""
    rows = _monthly_revisions(history).filter(
        F.col("page_id").isNotNull() & ~F.coalesce(F.col("revision_is_deleted_by_page_deletion"), F.lit(False)))
    agg = rows.groupBy("month", "wiki_db", "page_id").agg(F.count(F.lit(1)).alias("edits"),
                                                          F.max("page_title").alias("page_title"))
    out = top_n_rows(agg, ["month", "wiki_db"], [F.col("edits").desc(), F.col("page_id").asc()], n)
    return out.select("month", "wiki_db", "page_id", "page_title", "edits", "rank")


def top_editors_by_bytes(history: DataFrame, n: int = 100) -> DataFrame:
    """Per wiki and month, the ``n`` registered editors adding the most net bytes."""
    rows = _monthly_revisions(history).filter(F.col("event_user_id").isNotNull())
    agg = rows.groupBy("month", "wiki_db", "event_user_id").agg(
        F.coalesce(F.sum("revision_text_bytes_diff"), F.lit(0)).alias("net_bytes"), F.count(F.lit(1)).alias("edits"))
    out = top_n_rows(agg, ["month", "wiki_db"], [F.col("net_bytes").desc(), F.col("event_user_id").asc()], n)
    return out.select("month", "wiki_db", "event_user_id", "net_bytes", "edits", "rank")


def top_pages_by_contributors(history: DataFrame, n: int = 100, exact: bool = True, rsd: float = 0.02) -> DataFrame:
    """Per wiki and month, the pages with most distinct contributors.

    With ``exact`` the distinct count is a two-stage aggregation (distinct
    (page, contributor) pairs, then a count), which Spark partially
    aggregates and spreads by contributor; otherwise a HyperLogLog sketch
    with relative error ``rsd`` is used, which keeps one small sketch per page.
    """
    rows = _monthly_revisions(history).filter(F.col("page_id").isNotNull()).withColumn("_c", _editor_key())
    if exact:
        agg = (rows.select("month", "wiki_db", "page_id", "_c").distinct()
               .groupBy("month", "wiki_db", "page_id").agg(F.count("_c").alias("contributors")))
    else:
        agg = rows.groupBy("month", "wiki_db", "page_id").agg(F.approx_count_distinct("_c", rsd).alias("contributors"))
    out = top_n_rows(agg, ["month", "wiki_db"], [F.col("contributors").desc(), F.col("page_id").asc()], n)
    return out.select("month", "wiki_db", "page_id", F.col("contributors").cast("bigint"))



def history_top(history: DataFrame, entity: str, metric: str, n: int = 100) -> DataFrame:
    """Per wiki and month, the ``n`` pages or registered users ranked by edits, net bytes or absolute bytes.

    ``entity`` is 'page' or 'user'; ``metric`` is 'edits', 'net_bytes' or
    'abs_bytes'. Ranks are row numbers, ties broken by the smaller id.
    """
    key = "page_id" if entity == "page" else "event_user_id"
    rows = _monthly_revisions(history).filter(F.col(key).isNotNull())
    diff = F.col("revision_text_bytes_diff")
    value = {"edits": F.count(F.lit(1)), "net_bytes": F.coalesce(F.sum(diff), F.lit(0)),
             "abs_bytes": F.coalesce(F.sum(F.abs(diff)), F.lit(0))}[metric]
    agg = rows.groupBy("month", "wiki_db", key).agg(value.alias(metric))
    out = top_n_rows(agg, ["month", "wiki_db"], [F.col(metric).desc(), F.col(key).asc()], n)
    return out.select("month", "wiki_db", key, F.col(metric).cast("bigint").alias(metric), "rank")


def snapshot_changes(revisions: DataFrame) -> DataFrame:
    """Revisions added, removed or changed between each snapshot and the one before it.

    Every revision is compared in one grouping: it counts as the later state of its own snapshot and as
    the earlier state of the next. The list of snapshots is one row per snapshot name. If a snapshot
    holds several different rows of a revision, the largest stands for it.
    """
    order = Window.orderBy("snapshot")
    names = (revisions.select("snapshot").distinct().filter(F.col("snapshot").isNotNull())
             .withColumns({"_next": F.lead("snapshot").over(order), "_first": F.lag("snapshot").over(order).isNull()}))
    keys = ["wiki_db", "rev_id"]
    values = ["rev_page", "rev_parent_id", "rev_actor", "rev_timestamp", "rev_len", "rev_sha1", "rev_deleted", "rev_minor_edit"]
    own = F.struct(F.when(~F.col("_first"), F.col("snapshot")).alias("snapshot"), F.lit(True).alias("later"))
    following = F.struct(F.col("_next").alias("snapshot"), F.lit(False).alias("later"))
    states = (revisions.join(F.broadcast(names), "snapshot")
              .select(*keys, F.struct(*values).alias("row"), F.explode(F.array(own, following)).alias("at"))
              .filter(F.col("at.snapshot").isNotNull()))
    both = states.groupBy(F.col("at.snapshot").alias("snapshot"), *keys).agg(
        F.max(F.when(F.col("at.later"), F.col("row"))).alias("new"), F.max(F.when(~F.col("at.later"), F.col("row"))).alias("old"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in sorted(values)]))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.size(differing) > 0, "changed"))
    return (both.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("snapshot", *keys, "change",
                    F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
                    *[F.coalesce("new", "old")[c].alias(c) for c in values]))


def article_upkeep(views: DataFrame, history: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Views by users, edits, reverted edits, editors and last edit of every page viewed or edited.

    Both sides are summed per page before they meet in one grouping, in which a missing page id is a
    group of its own per wiki. Projects without a wiki are left out.
    """
    keys = ["wiki_db", "page_id"]
    wikis = namespaces.select(F.col("dbname").alias("wiki_db"), F.regexp_replace("hostname", r"\.[^.]*$", "").alias("project")).distinct()
    seen = (views.filter(F.col("agent_type") == "user").join(wikis, "project").groupBy(*keys)
            .agg(F.max("page_title").alias("page_title"), F.sum("view_count").alias("views")))
    anonymous = F.coalesce("event_user_is_anonymous", F.lit(False))
    edited = (history.filter((F.col("event_entity") == "revision") & (F.col("event_type") == "create")).groupBy(*keys)
              .agg(F.max("page_title").alias("page_title"), F.count("*").alias("edits"),
                   F.count_if("revision_is_identity_reverted").alias("reverted_edits"),
                   (F.count_distinct(F.when(~anonymous, F.col("event_user_id")))
                    + F.count_distinct(F.when(anonymous, F.col("event_user_text")))).alias("editors"),
                   F.max(F.try_to_timestamp("event_timestamp")).alias("last_edit")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return seen.unionByName(edited, allowMissingColumns=True).groupBy(*keys).agg(
        F.max("page_title").alias("page_title"), total("views"), total("edits"), total("reverted_edits"), total("editors"),
        F.max("last_edit").alias("last_edit"))
