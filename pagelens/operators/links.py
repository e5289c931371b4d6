"""Knowledge-base items, link tables and content-gap metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def most_transcluded(template_links: DataFrame, targets: DataFrame, n: int = 5000) -> DataFrame:
    """Link targets ranked by how many pages include them, as one JSON list.

    ``template_links`` has ``(from_page, target_id)``; ``targets`` has
    ``(target_id, namespace, title)``. Counting is a distributed aggregation;
    only the final ``n`` rows (a fixed bound) are gathered into the list.
    Unknown titles sort last and are written as JSON nulls.
    """
    counts = template_links.groupBy("target_id").agg(F.count_distinct("from_page").alias("value"))
    top = (counts.join(targets, "target_id")
           .orderBy(F.col("value").desc(), F.col("namespace").asc_nulls_last(), F.col("title").asc_nulls_last())
           .limit(n))
    item = F.struct(F.col("value"), F.col("namespace"), F.col("title"))
    key = F.struct(-F.col("value"), F.col("namespace").isNull(), F.col("namespace"), F.col("title").isNull(),
                   F.col("title"), item.alias("i"))
    return top.agg(F.to_json(F.transform(F.array_sort(F.collect_list(key)), lambda x: x["i"]),
                             {"ignoreNullFields": "false"}).alias("results"))


def content_gap_rows(gaps: DataFrame, metrics: list[str]) -> DataFrame:
    """Turn per-category metric structs into rows, and add de-duplicated all-categories rows.

    ``gaps`` has ``wiki_db, time_bucket, content_gap, category, by_category
    struct<metrics>, totals struct<metrics>``. Totals repeat on every category
    row of a gap; ``distinct`` keeps one.
    """
    per_cat = gaps.select("wiki_db", "time_bucket", "content_gap", "category",
                          *[F.col("by_category")[m].alias(m) for m in metrics])
    totals = gaps.select("wiki_db", "time_bucket", "content_gap", F.lit("all-categories").alias("category"),
                         *[F.col("totals")[m].alias(m) for m in metrics]).distinct()
    wide = per_cat.unionByName(totals)
    return wide.unpivot(["wiki_db", "time_bucket", "content_gap", "category"], metrics, "metric", "value")


def item_page_links(entities: DataFrame, page_states: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Link each knowledge-base item to the pages named by its sitelinks, using each page's latest title.

    ``entities`` has ``id`` and ``sitelinks array<struct<site, title>>``; page
    states come from the rebuilt page history. The latest state of a page
    (start time, then event type, descending) gives its current title and
    namespace; the local namespace name is prefixed, and spaces in sitelink
    titles become underscores.
    """
    w = Window.partitionBy("wiki_db", "page_id").orderBy(F.col("start_timestamp").desc_nulls_last(),
                                                          F.col("caused_by_event_type").desc(),
                                                          F.col("page_title_historical").desc())
    latest = (page_states.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
              .filter(~F.coalesce(F.col("page_is_deleted"), F.lit(False))))
    ns = namespaces.select(F.col("dbname").alias("wiki_db"), F.col("namespace").alias("page_namespace_historical"),
                           "namespace_localized_name").dropDuplicates(["wiki_db", "page_namespace_historical"])
    pages = latest.join(F.broadcast(ns), ["wiki_db", "page_namespace_historical"], "left").select(
        "wiki_db", "page_id", "page_namespace_historical",
        F.when(F.coalesce(F.col("namespace_localized_name"), F.lit("")) == "", F.col("page_title_historical"))
        .otherwise(F.concat(F.col("namespace_localized_name"), F.lit(":"), F.col("page_title_historical")))
        .alias("_full_title"))
    links = entities.select(F.col("id").alias("item_id"), F.explode("sitelinks").alias("s")).select(
        "item_id", F.col("s.site").alias("wiki_db"), F.regexp_replace(F.col("s.title"), " ", "_").alias("_full_title"))
    return links.join(pages, ["wiki_db", "_full_title"]).select(
        "item_id", "wiki_db", "page_id", F.col("_full_title").alias("page_title"),
        F.col("page_namespace_historical").alias("page_namespace"))


def media_usage(paths: DataFrame, image_links: DataFrame, pages: DataFrame, views: DataFrame) -> DataFrame:
    """Per tracked file, which articles of which wikis use it, with their monthly views, per category subtree.

    ``paths`` (node, root, depth, path) are the category paths of files;
    ``image_links`` (wiki_db, page_id, file); ``pages`` (wiki_db, page_id,
    page_title, namespace); ``views`` (wiki_db, page_title, views). Views are
    summed per article before the joins; an unviewed use counts 0. Each
    (ancestor category, wiki, article) counts once however many files link it.
    """
    files = paths.select(F.col("node").alias("file"),
                         F.explode(F.slice("path", F.lit(2), F.size("path"))).alias("category")).distinct()
    uses = (image_links.join(pages.filter(F.col("namespace") == 0), ["wiki_db", "page_id"])
            .select("wiki_db", "page_title", "file"))
    v = views.groupBy("wiki_db", "page_title").agg(F.sum("views").alias("views"))
    used = uses.join(v, ["wiki_db", "page_title"], "left").fillna(0, ["views"])
    per_cat = (files.join(used, "file").select("category", "wiki_db", "page_title", "views").distinct())
    return per_cat.groupBy("category").agg(
        F.count_distinct("wiki_db").alias("wikis"), F.count(F.lit(1)).alias("articles"),
        F.sum("views").alias("views"))


def _file_usage(paths: DataFrame, image_links: DataFrame, pages: DataFrame, views: DataFrame) -> DataFrame:
    """(file, wiki, article, views) for main-namespace uses; an unviewed use counts 0."""
    uses = (image_links.join(pages.filter(F.col("namespace") == 0), ["wiki_db", "page_id"])
            .select("wiki_db", "page_title", "file").distinct())
    v = views.groupBy("wiki_db", "page_title").agg(F.sum("views").alias("views"))
    tracked = paths.select(F.col("node").alias("file")).distinct()
    return (uses.join(tracked, "file", "left_semi").join(v, ["wiki_db", "page_title"], "left")
            .fillna(0, ["views"]))


def _first_paths(paths: DataFrame) -> DataFrame:
    w = Window.partitionBy("node").orderBy("depth", "path")
    return paths.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def category_article_views(paths: DataFrame, image_links: DataFrame, pages: DataFrame, views: DataFrame) -> DataFrame:
    """Distinct (ancestor category, wiki, article, is_direct, views): two files in one article count once.

    A category is direct for a file when it is the file's parent on the
    file's first path (shortest, then smallest).
    """
    usage = _file_usage(paths, image_links, pages, views)
    first = _first_paths(paths).select(F.col("node").alias("file"), F.try_element_at("path", F.lit(2)).alias("_direct"))
    ancestors = paths.select(F.col("node").alias("file"),
                             F.explode(F.slice("path", F.lit(2), F.size("path"))).alias("category")).distinct()
    j = usage.join(ancestors, "file").join(first, "file", "left")
    rows = j.select("category", "wiki_db", "page_title", (F.col("category") == F.col("_direct")).alias("is_direct"),
                    "views")
    return rows.groupBy("category", "wiki_db", "page_title").agg(
        F.bool_or("is_direct").alias("is_direct"), F.max("views").alias("views"))


def file_article_views(paths: DataFrame, image_links: DataFrame, pages: DataFrame, views: DataFrame) -> DataFrame:
    """One row per file, wiki and article with the article's views and the file's category ids."""
    usage = _file_usage(paths, image_links, pages, views)
    cats = (paths.select(F.col("node").alias("file"), F.explode(F.slice("path", F.lit(2), F.size("path"))).alias("c"))
            .groupBy("file").agg(F.array_sort(F.collect_set("c")).alias("categories")))
    return usage.join(cats, "file", "left").select("file", "wiki_db", "page_title", "views", "categories")


def category_summary(paths: DataFrame, image_links: DataFrame, pages: DataFrame, views: DataFrame,
                     categories: DataFrame) -> DataFrame:
    """Per category: its roots, and distinct files, used files, wikis and articles, directly and in its subtree.

    ``categories`` (category) tells categories from files. Categories with no
    file keep a row with zero counts.
    """
    listed = categories.select("category").distinct()
    roots = (paths.join(listed, F.col("node") == F.col("category")).groupBy("category")
             .agg(F.array_sort(F.collect_set("root")).alias("roots")))
    paths = paths.join(listed, F.col("node") == F.col("category"), "left_anti")
    usage = _file_usage(paths, image_links, pages, views)
    anc = paths.select(F.col("node").alias("file"),
                       F.posexplode(F.slice("path", F.lit(2), F.size("path"))).alias("_pos", "category"))
    anc = anc.withColumn("_direct", F.col("_pos") == 0)
    used = usage.select("file", "wiki_db", "page_title")
    j = anc.join(used, "file", "left")
    art = F.when(F.col("page_title").isNotNull(), F.concat_ws("\u0001", "wiki_db", "page_title"))
    summary = j.groupBy("category").agg(
        F.count_distinct(F.when(F.col("_direct"), F.col("file"))).alias("direct_files"),
        F.count_distinct("file").alias("subtree_files"),
        F.count_distinct(F.when(F.col("_direct") & F.col("wiki_db").isNotNull(), F.col("file"))).alias("direct_used_files"),
        F.count_distinct(F.when(F.col("wiki_db").isNotNull(), F.col("file"))).alias("subtree_used_files"),
        F.count_distinct("wiki_db").alias("subtree_wikis"), F.count_distinct(art).alias("subtree_articles"))
    return roots.join(summary, "category", "left").fillna(0)


def file_summary(paths: DataFrame, image_links: DataFrame, pages: DataFrame, views: DataFrame,
                 media_types: DataFrame) -> DataFrame:
    """Per tracked file: media type ('image-renamed' if unknown), roots, parents, and wikis and articles using it."""
    usage = _file_usage(paths, image_links, pages, views)
    struct = paths.groupBy(F.col("node").alias("file")).agg(
        F.array_sort(F.collect_set("root")).alias("roots"),
        F.array_sort(F.collect_set(F.try_element_at("path", F.lit(2)))).alias("parents"))
    use = usage.groupBy("file").agg(F.count_distinct("wiki_db").alias("wikis"),
                                    F.count_distinct(F.concat_ws("\u0001", "wiki_db", "page_title")).alias("articles"))
    out = struct.join(use, "file", "left").join(media_types, "file", "left")
    return out.select("file", F.coalesce("media_type", F.lit("image-renamed")).alias("media_type"), "roots", "parents",
                      F.coalesce("wikis", F.lit(0)).alias("wikis"), F.coalesce("articles", F.lit(0)).alias("articles"))


def file_edits(paths: DataFrame, revisions: DataFrame, wiki: str) -> DataFrame:
    """Each edit of a tracked file with the file's categories; 'create' when it has no parent, else 'update'.

    Files are pages of one wiki, ``wiki``; other wikis use the same page ids for other pages.
    The editor is 'anonymous' when the actor is unknown or hidden (bit 4 of
    the deletion flags).
    """
    cats = (paths.select(F.col("node").alias("rev_page"),
                         F.explode(F.slice("path", F.lit(2), F.size("path"))).alias("c"))
            .groupBy("rev_page").agg(F.array_sort(F.collect_set("c")).alias("categories")))
    r = revisions.filter(F.col("wiki_db") == wiki).join(cats, "rev_page")
    hidden = F.col("rev_deleted").bitwiseAND(4) != 0
    return r.select("wiki_db", F.col("rev_page").alias("file"), "rev_id",
                    F.to_timestamp("rev_timestamp", "yyyyMMddHHmmss").alias("edit_time"),
                    F.when(F.col("rev_parent_id") == 0, "create").otherwise("update").alias("edit_type"),
                    F.when(hidden | F.col("rev_actor").isNull(), F.lit("anonymous"))
                    .otherwise(F.col("rev_actor").cast("string")).alias("editor"),
                    "categories")
