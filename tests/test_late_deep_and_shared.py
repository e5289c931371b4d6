"""Late messages, deep trees, distant dates and shared keys; all rows are made up for the tests."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from pagelens.operators import rebuild, traffic, upkeep
from pagelens.sources import sinks


def _flow(offset, at, second):
    return ("netflow", 0, offset, at, '{"stamp_inserted":"%s","bytes":1,"packets":1,"ip_src":"1.1.1.1"}' % second)


def test_storage_of_a_deep_tree_and_of_a_cycle(spark):
    rows = [(i, i - 1 if i else None, f"d{i}", True, 0, 0) for i in range(200)] + [(900, 199, "f", False, 1, 7)]
    rows += [(i, 1000 + (i - 999) % 3, "loop", True, 0, 0) for i in (1000, 1001, 1002)]
    got = {r.dir_id: r for r in upkeep.storage_usage(spark.createDataFrame(rows, "id bigint, parent_id bigint, name string, is_dir boolean, blocks bigint, bytes bigint")).collect()}
    assert all(got[i].files == 1 and got[i].bytes == 7 and got[i].depth == i for i in range(200)) and got[1000].files == 0


def test_clickstream_follows_redirects(spark):
    rows = [(True, "user", {"page_title": title, "project": "en.pedia"}, f"https://en.pedia.example/wiki/{source}", "internal", 2026, 3)
            for title, source in (("Old", "Start"), ("New", "Begin"), ("New", "Start"))]
    requests = spark.createDataFrame(rows, "is_pageview boolean, agent_type string, pageview_info map<string,string>, referer string, referer_class string, year int, month int")
    projects = spark.createDataFrame([("en.pedia",)], "project string")
    redirects = spark.createDataFrame([("en.pedia", "Old", "New"), ("en.pedia", "Begin", "Start")], "project string, from string, to string")
    got = traffic.clickstream(requests, projects, 1, redirects).collect()
    assert [(r.prev, r.curr, r.type, r.n) for r in got] == [("Start", "New", "link", 3)]


def test_author_without_state_is_not_anonymous(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    read = lambda name: spark.read.parquet(f"{base}/{name}.parquet")
    out = rebuild.denormalize(read("revisions"), read("user_history"), read("edit_history")).filter("event_entity = 'revision'")
    wrong = out.filter(F.col("event_user_is_anonymous") != (F.coalesce("event_user_id", F.lit(0)) == 0))
    assert out.count() > 0 and wrong.count() == 0


def test_rows_by_date_stay_sorted(spark):
    table = f"by_date_{dt.datetime.now():%H%M%S%f}"
    rows = spark.range(3000).select((F.col("id") * 7919 % 3000).alias("n"), F.concat(F.lit("2026-01-0"), (F.col("id") % 3 + 1).cast("string")).alias("day"))
    sinks.rewrite_by_date(rows.repartition(5), table, "day", ["n"])
    files = spark.table(table).select("n", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at")).orderBy("at").toPandas()
    assert len(files) == 3000 and all(group.n.is_monotonic_increasing for _, group in files.groupby("file"))
