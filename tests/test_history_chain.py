"""The growth check of a snapshot, and the reduced history, on rows made up for the tests."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pagelens.operators import rebuild
from pagelens.plans import history
from pagelens.sources.tables import read_table


def _save(df, name):
    base = tempfile.mkdtemp(prefix="history-test-")
    df.write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def test_a_shrunken_snapshot_stops_the_run(spark):
    columns = "wiki_db string, snapshot string, rev_id bigint, rev_page bigint, rev_actor bigint"
    whole = [("aw", s, i, i, i) for s in ("2026-01", "2026-02") for i in range(10)]
    rows = spark.createDataFrame(whole, columns)
    assert history.snapshot_growth_check(spark, _save(rows, "revisions")).filter("in_range").count() == 3
    with pytest.raises(ValueError, match="growth"):
        history.snapshot_growth_check(spark, _save(rows.filter("snapshot = '2026-01' OR rev_id < 5"), "revisions"))


def test_digests_count_editors_and_pages(spark, data_dir):
    """Two editors on an article, a talk page, a redirect and a deleted page, in two days of a month."""
    base = os.path.join(data_dir, "sf0.001")
    names = {1: "Ada", 2: None}
    rows = [(user, page, ns, redirect, gone, f"2026-02-0{day} 10:00:00.0", diff)
            for user, page, ns, redirect, gone, day, diff in
            [(1, 10, 0, False, False, 1, 5), (1, 10, 0, False, False, 2, -3), (1, 11, 1, False, False, 1, 2),
             (2, 10, 0, False, False, 1, 7), (2, 12, 0, True, False, 1, 1), (2, 13, 0, False, True, 1, 100)]]
    made = spark.createDataFrame([(*r, names[r[0]]) for r in rows],
                                 "event_user_id bigint, page_id bigint, page_namespace int, page_is_redirect boolean, "
                                 "revision_is_deleted_by_page_deletion boolean, event_timestamp string, "
                                 "revision_text_bytes_diff bigint, event_user_text string")
    made = made.select("*", F.lit("enpedia").alias("wiki_db"), F.lit("revision").alias("event_entity"),
                       F.lit("create").alias("event_type"), F.lit("Moon").alias("page_title"),
                       (F.col("page_namespace") == 0).alias("page_namespace_is_content"))
    empty = read_table(spark, base, "edit_history").limit(0)
    out = rebuild.reduce_history(empty.unionByName(made, allowMissingColumns=True), read_table(spark, base, "wiki_namespaces"))

    events = out.filter("event_type = 'create'").collect()
    assert len(events) == 5 and {e.project for e in events} == {"en.pedia"}
    assert {(e.page_title, e.page_type) for e in events} == {("Moon", "content"), ("Talk:Moon", "non_content")}
    assert [e.other_tags for e in events if e.text_bytes_diff == 1] == [["redirect"]]

    def digest(entity, period, start, page_type="all"):
        found = out.filter((F.col("event_entity") == entity) & (F.col("event_type") == period) & (F.col("user_type") == "all")
                           & (F.col("page_type") == page_type) & (F.col("event_timestamp") == start))
        return sorted((r.revisions, r.text_bytes_diff, r.text_bytes_diff_abs) for r in found.collect())

    month, day = "2026-02-01 00:00:00.0", "2026-02-02 00:00:00.0"
    assert digest("user", "monthly_digest", month) == [(2, 8, 8), (3, 4, 10)]
    assert digest("user", "monthly_digest", month, "content") == [(2, 2, 8), (2, 8, 8)]
    assert digest("page", "monthly_digest", month) == [(1, 2, 2), (3, 9, 15)]
    assert digest("user", "daily_digest", day) == digest("page", "daily_digest", day) == [(1, -3, 3)]


def test_edits_take_the_states_of_their_time(spark, data_dir):
    """A page made, renamed and deleted, and one deleted and restored; edits before, within and between their states."""
    base = os.path.join(data_dir, "sf0.001")
    events = spark.createDataFrame(
        [(7, "create", "2026-01-10", "Old"), (7, "move", "2026-01-20", "New"), (7, "delete", "2026-02-10", "New"),
         (8, "create", "2026-01-10", "Back"), (8, "delete", "2026-01-12", "Back"), (8, "restore", "2026-01-15", "Back")],
        "page_id bigint, event_type string, day string, page_title_historical string").select(
        "page_id", "event_type", "page_title_historical", F.concat("day", F.lit(" 00:00:00.0")).alias("event_timestamp"),
        F.lit("aw").alias("wiki_db"), F.lit("page").alias("event_entity"), F.lit(0).alias("page_namespace_historical"))
    edits = spark.createDataFrame(
        [(1, 7, "20260109120000"), (2, 7, "20260110000000"), (3, 7, "20260119235959"), (4, 7, "20260120000000"),
         (5, 8, "20260113000000"), (6, 9, "20260113000000")], "rev_id bigint, rev_page bigint, rev_timestamp string").select(
        "*", F.lit("aw").alias("wiki_db"), F.lit("2026-02").alias("snapshot"), F.lit(3).cast("bigint").alias("rev_actor"))
    empty = {t: read_table(spark, base, t).limit(0) for t in ("revisions", "user_history", "edit_history")}
    out = rebuild.denormalize(empty["revisions"].unionByName(edits, allowMissingColumns=True), empty["user_history"],
                              empty["edit_history"].unionByName(events, allowMissingColumns=True))
    got = {r.revision_id: (r.page_title_historical, r.page_title, r.revision_is_deleted_by_page_deletion)
           for r in out.filter("event_entity = 'revision'").collect()}
    assert got == {1: (None, None, True), 2: ("Old", "New", True), 3: ("Old", "New", True), 4: ("New", "New", True),
                   5: ("Back", "Back", False), 6: (None, None, False)}
    pages = {(r.page_id, r.page_is_deleted) for r in out.filter("event_entity = 'page'").collect()}
    assert pages == {(7, True), (8, False)}
