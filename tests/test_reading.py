"""Related articles against brute force; all requests are made up for the tests."""

import collections
import itertools
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from pagelens.functions.cubes import rollup_cube
from pagelens.operators.reading import article_readers, related_articles
from pagelens.plans.reading import reader_reach
from pagelens.sources.tables import hour_start, read_table


def brute_force(rows, minimum, n):
    readers = collections.defaultdict(set)
    for project, title, reader in rows:
        readers[project, title].add(reader)
    found = collections.defaultdict(list)
    for a, b in itertools.permutations(readers, 2):
        shared = len(readers[a] & readers[b])
        if a[0] == b[0] and shared >= minimum:
            found[a].append((-float(shared) * shared / (float(len(readers[a])) * len(readers[b])), b[1], shared))
    return sorted((*a, title, shared, -s, i + 1) for a, others in found.items() for i, (s, title, shared) in enumerate(sorted(others)[:n]))


@pytest.mark.parametrize("minimum,n,busy", [(3, 4, 6), (2, 100, 2), (5, 3, 1), (3, 10, 200), (1, 2, 5)])
def test_related_articles_equal_brute_force(spark, minimum, n, busy):
    draw = random.Random(8)
    titles = [f"Ä{i}" if i % 5 == 0 else f"T{i}" for i in range(40)]
    rows = {("en", draw.choice(titles[:1 + draw.randrange(40)]), reader) for reader in range(120) for _ in range(draw.choice([1, 2, 3, 9]))}
    # One reader who saw everything, and a group of readers who saw half of it.
    rows |= {(p, t, 1000) for p in ("en", "de") for t in titles} | {("en", t, 2000 + i) for i in range(4) for t in titles[::2]} | {("de", titles[i % 3], 3000 + i // 2) for i in range(40)}
    table = spark.createDataFrame([(*r[:2], (r[2], 0)) for r in rows], "project string, page_title string, reader struct<a:long,b:long>").repartition(4)
    got = related_articles(table, minimum, n, busy).select("project", "page_title", "related_title", "shared_readers", "similarity", "rank")
    assert sorted(map(tuple, got.collect())) == brute_force(rows, minimum, n)


def test_readers_with_missing_fields_are_told_apart(spark):
    view = {"project": "en.pedia", "page_title": "A"}
    rows = [("1", None, "x", view), ("1", None, "x", view), ("1", "x", None, view), (None, "1", "x", view), ("1", "y", "x", {"project": "", "page_title": "A"}), ("1", "y", "x", None)]
    requests = spark.createDataFrame(rows, "ip string, user_agent string, accept_language string, pageview_info map<string,string>").withColumns(
        {"year": F.lit(2026), "month": F.lit(3), "day": F.lit(1), "is_pageview": F.lit(True), "agent_type": F.lit("user")})
    assert article_readers(requests).count() == 3


def test_stored_summaries_tell_readers_apart(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    table = f"hourly_readers_{uuid.uuid4().hex}"
    reader_reach(spark, base, table)
    # The hours in between are run once more; the others keep their summaries.
    got = {(r.period, r.period_start, r.project): (r.readers, r.views) for r in reader_reach(spark, base, table, "2026-03-01 20", "2026-03-02 03").collect()}
    views = read_table(spark, base, "webrequest").filter("is_pageview and agent_type = 'user' and pageview_info['project'] <> ''")
    views = views.select(F.explode(F.array(F.col("pageview_info")["project"], F.lit("all-projects"))).alias("project"), F.struct("ip", "user_agent", "accept_language").alias("reader"), hour_start().alias("at"))
    for period in ("hour", "day", "month"):
        for r in views.groupBy(F.date_trunc(period, "at").alias("at"), "project").agg(F.count_distinct("reader").alias("n"), F.count("*").alias("views")).collect():
            readers, total = got.pop((period, r["at"], r.project))
            assert total == r["views"] and abs(readers - r.n) <= max(1, 0.02 * r.n)
    assert not got


def test_summaries_stay_exact_enough_after_merging_twice(spark):
    # 200,000 readers, each in several hours and projects.
    rows = spark.range(600_000).select(F.concat(F.lit("r"), F.col("id") % 200_000).alias("reader"), (F.col("id") % 7).cast("string").alias("project"),
                                       F.timestamp_seconds(F.lit(1_772_323_200) + F.col("id") % 400 * 3600).alias("at"))
    cube = rollup_cube(rows, "at", "hour", ["project"], {"views": "count"}, {"readers": "reader"})
    for grain, dims in (("day", ["project"]), ("month", [])):
        cube = rollup_cube(cube, "at", grain, dims, {"views": "views"}, {"readers": "readers"})
    exact = rows.groupBy(F.date_trunc("month", "at").alias("at")).agg(F.count_distinct("reader").alias("n"), F.count("*").alias("m"))
    for r in cube.join(exact, "at").select(F.hll_sketch_estimate("readers").alias("readers"), "n", "m", "views").collect():
        assert r["views"] == r.m and abs(r.readers - r.n) <= 0.02 * r.n
