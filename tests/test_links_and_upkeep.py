"""Category summaries, file edits, page upkeep and addresses that are not IPv4; all rows are made up for the tests."""

from pyspark.sql import functions as F

from pagelens.operators import history, links, refine


def test_categories_are_no_files_and_empty_ones_stay(spark):
    # Root 1 holds category 2 with file 10, and the empty category 3.
    paths = spark.createDataFrame([(1, 1, 0, [1]), (2, 1, 1, [2, 1]), (3, 1, 1, [3, 1]), (10, 1, 2, [10, 2, 1])], "node long, root long, depth int, path array<long>")
    uses = spark.createDataFrame([("aw", 5, 10)], "wiki_db string, page_id long, file long")
    pages = spark.createDataFrame([("aw", 5, "Cat", 0)], "wiki_db string, page_id long, page_title string, namespace int")
    views = spark.createDataFrame([("aw", "Cat", 7)], "wiki_db string, page_title string, views long")
    categories = spark.createDataFrame([(1,), (2,), (3,)], "category long")
    got = {r.category: (r.roots, r.direct_files, r.subtree_files, r.subtree_articles) for r in links.category_summary(paths, uses, pages, views, categories).collect()}
    assert got == {1: ([1], 0, 1, 1), 2: ([1], 1, 1, 1), 3: ([1], 0, 0, 0)}


def test_edits_of_equal_page_ids_on_other_wikis_are_not_edits_of_files(spark):
    paths = spark.createDataFrame([(10, 1, 1, [10, 1])], "node long, root long, depth int, path array<long>")
    edits = spark.createDataFrame([("media", 10, 1, "20260101000000", 0, 0, 4), ("other", 10, 2, "20260101000000", 0, 0, 4)],
                                  "wiki_db string, rev_page long, rev_id long, rev_timestamp string, rev_parent_id long, rev_deleted int, rev_actor long")
    assert [r.rev_id for r in links.file_edits(paths, edits, "media").collect()] == [1]


def test_views_and_edits_meet_per_page(spark):
    views = spark.createDataFrame([("a.pedia", 1, "One", "user", 3), ("a.pedia", None, "Lost", "user", 2), ("a.pedia", 1, "One", "spider", 9), ("b.pedia", 1, "One", "user", 5)],
                                  "project string, page_id long, page_title string, agent_type string, view_count long")
    edit = lambda page, user, text, anonymous, reverted, at: ("aw", "revision", "create", page, "One", user, text, anonymous, reverted, at)
    edits = spark.createDataFrame([edit(1, 4, "x", False, True, "2026-01-01 00:00:00.0"), edit(1, None, "1.1.1.1", True, None, "2026-01-02 00:00:00.0"), edit(2, 4, "x", False, False, None)],
                                  "wiki_db string, event_entity string, event_type string, page_id long, page_title string, event_user_id long, event_user_text string, "
                                  "event_user_is_anonymous boolean, revision_is_identity_reverted boolean, event_timestamp string")
    wikis = spark.createDataFrame([("aw", "a.pedia.example")] * 2, "dbname string, hostname string")
    got = {r.page_id: (r.views, r.edits, r.reverted_edits, r.editors, r.last_edit and r.last_edit.day) for r in history.article_upkeep(views, edits, wikis).collect()}
    assert got == {1: (3, 2, 1, 2, 2), None: (2, 0, 0, 0, None), 2: (0, 1, 0, 1, None)}


def test_requests_without_ipv4_address_stay_and_spread(spark):
    segments = spark.createDataFrame([(0x0101, 0x01010000, 0x0101FFFF, "AA")], "_b long, seg_start long, seg_end long, country_code string")
    requests = spark.range(400).select("id", F.when(F.col("id") % 2 == 0, "1.1.2.3").otherwise(F.lit("::1")).alias("ip"))
    found = refine.lookup_ip(requests, "ip", segments, ["country_code"])
    assert found.columns == ["id", "ip", "country_code"]
    assert {(r.country_code, r["count"]) for r in found.groupBy("country_code").count().collect()} == {("AA", 200), (None, 200)}
