"""What readers read together, and how many different readers there are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelens.functions.cubes import rollup_cube
from pagelens.functions.spread import join_spread, written
from pagelens.sources.tables import hour_start

#: From this number of articles a day on, a reader counts as very active.
BUSY = 200
ARTICLE = ["project", "page_title"]


def _all_parts(names: list[str]) -> list[Column]:
    """The columns to hash, each with whether it is NULL, because hashes skip NULL values."""
    return [part for name in names for part in (F.col(name).isNull(), F.col(name))]


def article_readers(requests: DataFrame) -> DataFrame:
    """Who read which article: ``project, page_title, reader``, each once.

    A reader is an address, agent and language on one day, of which any may be NULL, named by 128 bits.
    """
    project, title = F.col("pageview_info")["project"], F.col("pageview_info")["page_title"]
    parts = _all_parts(["ip", "user_agent", "accept_language", "year", "month", "day"])
    views = requests.filter(F.col("is_pageview") & (F.col("agent_type") == "user") & (project != "") & (title != ""))
    return views.select(project.alias("project"), title.alias("page_title"), F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b")).alias("reader")).distinct()


def _pairs(articles: Column) -> Column:
    """All pairs of a sorted array."""
    after = lambda x, i: F.transform(F.slice(articles, i + 2, F.size(articles)), lambda y: F.struct(x.alias("one"), y.alias("other")))
    return F.flatten(F.transform(articles, after))


def related_articles(readers: DataFrame, minimum: int = 10, n: int = 10, busy: int = BUSY) -> DataFrame:
    """For each article the ``n`` articles of its project that share most readers with it, by cosine similarity squared.

    ``readers`` has ``project, page_title, reader``, each row once. Pairs with fewer than ``minimum`` shared
    readers are left out; equal similarities are ranked by title.

    Most readers see few articles, and all pairs of these are counted. A very active reader (more than
    ``busy`` articles) would add the square of that number. Such readers are few, so a pair that is joined
    by them alone must share ``minimum`` of them, and then it also shares one besides the ``minimum`` - 1
    most active ones of either article. Only these make further candidates, and a crawler that reads
    everything makes none. Pairs whose bound is too low are dropped before their very active readers are
    compared.
    """
    degrees = written(readers.groupBy("project", "reader").agg(F.count(F.lit(1)).alias("copies")).withColumn("degree", F.col("copies")))
    known = join_spread(readers, degrees, ["project", "reader"], "copies", ["page_title"])
    active = F.col("degree") > busy
    articles = known.groupBy(*ARTICLE).agg(F.count(F.lit(1)).alias("copies"), F.count_if(active).alias("busy_readers")).filter(F.col("copies") >= minimum)
    articles = written(articles.withColumn("readers", F.col("copies")))
    known = written(join_spread(known, articles, ARTICLE, "copies", ["reader"]).withColumn("article", F.struct("page_title", "readers", "busy_readers")))

    lists = known.filter(~active).groupBy("project", "reader").agg(F.array_sort(F.collect_list("article")).alias("articles"))
    quiet = lists.select("project", F.explode(_pairs(F.col("articles"))).alias("pair")).groupBy("project", "pair").agg(F.count(F.lit(1)).alias("quiet"))

    # An article's very active readers, the most active ones last; the last few cannot decide alone.
    loud = written(known.filter(active))
    last = Window.partitionBy(*ARTICLE).orderBy(F.desc("degree"), F.desc("reader"))
    index = loud.filter(F.col("busy_readers") >= minimum).withColumn("place", F.row_number().over(last)).filter(F.col("place") >= minimum)
    parts = F.expr(f"degree div {busy}")
    ones = index.select("project", "reader", F.col("article").alias("one"), F.pmod(F.xxhash64("page_title"), parts).alias("part"))
    others = index.select("project", "reader", F.col("article").alias("other"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    joined = ones.join(others, ["project", "reader", "part"]).filter("one < other").select("project", F.struct("one", "other").alias("pair"), F.lit(0).cast("long").alias("quiet"))

    pairs = written(quiet.unionByName(joined.distinct()).groupBy("project", "pair").agg(F.sum("quiet").alias("quiet")).filter(
        F.col("quiet") + F.least("pair.one.busy_readers", "pair.other.busy_readers") >= minimum))
    # Very active readers are looked up from the article that has fewer of them.
    few, many = (F.when((F.col("pair.one.busy_readers") <= F.col("pair.other.busy_readers")) == first, F.col("pair.one.page_title")).otherwise(F.col("pair.other.page_title")) for first in (True, False))
    unsure = pairs.filter(F.least("pair.one.busy_readers", "pair.other.busy_readers") > 0).select("project", "pair", few.alias("page_title"), many.alias("many"))
    seen = loud.select(*ARTICLE, "reader")
    shared = (unsure.join(seen, ARTICLE).drop("page_title").withColumnRenamed("many", "page_title")
              .join(seen, [*ARTICLE, "reader"], "left_semi").groupBy("project", "pair").agg(F.count(F.lit(1)).alias("loud")))

    found = pairs.join(shared, ["project", "pair"], "left").withColumn("shared_readers", F.col("quiet") + F.coalesce("loud", F.lit(0))).filter(F.col("shared_readers") >= minimum)
    similarity = F.col("shared_readers").cast("double") * F.col("shared_readers") / (F.col("pair.one.readers").cast("double") * F.col("pair.other.readers"))
    found = found.withColumn("similarity", similarity)
    sides = F.explode(F.array(F.struct(F.col("pair.one.page_title").alias("page_title"), F.col("pair.other.page_title").alias("related_title")),
                              F.struct(F.col("pair.other.page_title").alias("page_title"), F.col("pair.one.page_title").alias("related_title"))))
    both = found.select("project", sides.alias("side"), "shared_readers", "similarity").select("project", "side.*", "shared_readers", "similarity")
    best = Window.partitionBy(*ARTICLE).orderBy(F.desc("similarity"), "related_title")
    return both.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)


HOUR = ["year", "month", "day", "hour"]
ALL_PROJECTS = "all-projects"


def hourly_readers(requests: DataFrame) -> DataFrame:
    """One summary per project and hour, to be stored: ``project, views, readers`` and the hour's columns.

    ``readers`` can be merged over hours and projects; it holds no names or addresses.
    """
    project = F.col("pageview_info")["project"]
    views = requests.filter(F.col("is_pageview") & (F.col("agent_type") == "user") & (project != ""))
    views = views.select(project.alias("project"), hour_start().alias("period_start"), F.xxhash64(*_all_parts(["ip", "user_agent", "accept_language"])).alias("reader"))
    hours = rollup_cube(views, "period_start", "hour", ["project"], {"views": "count"}, {"readers": "reader"})
    return hours.select("project", "views", "readers", *[F.date_part(F.lit(part), "period_start").cast("int").alias(part) for part in HOUR])


def reach(hours: DataFrame) -> DataFrame:
    """Readers and views per hour, day and month, of each project and of all together, from hourly summaries alone."""
    level = hours.select(hour_start().alias("period_start"), "project", "views", "readers")
    found = None
    for period in ("hour", "day", "month"):
        # Each period is merged from the next shorter one.
        level = written(rollup_cube(level, "period_start", period, ["project"], {"views": "views"}, {"readers": "readers"}))
        whole = rollup_cube(level, "period_start", period, [], {"views": "views"}, {"readers": "readers"}).withColumn("project", F.lit(ALL_PROJECTS))
        rows = level.unionByName(whole).select(F.lit(period).alias("period"), "period_start", "project", F.hll_sketch_estimate("readers").alias("readers"), "views")
        found = rows if found is None else found.unionByName(rows)
    return found
