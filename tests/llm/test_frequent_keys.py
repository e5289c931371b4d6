"""Keys and texts that a large part of the rows share; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from pagelens.functions import spread
from pagelens.functions.spread import join_spread, with_likely_partner, written
from pagelens.llm import shingles
from pagelens.llm.lines import repeated_places
from pagelens.llm.shingles import keep_first_of_groups, similar_groups
from pagelens.llm.text import as_whole


def test_rows_of_a_frequent_key_are_dealt_and_none_is_lost(spark):
    rows = spark.range(6000).select("id", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1500).alias("key"))
    answers = written(rows.filter("key != 7").groupBy("key").agg(F.count("*").alias("copies")).withColumn("answer", F.col("key") * 2))
    found = join_spread(rows, answers, ["key"], "copies", ["id"])
    assert found.columns == ["key", "id", "answer"]
    assert found.exceptAll(rows.filter("key != 7").select("key", "id", (F.col("key") * 2).alias("answer"))).isEmpty()
    assert found.count() == rows.filter("key != 7").count()


def test_one_of_many_copies_stays(spark):
    docs = spark.createDataFrame([(i, "the same seven words in every copy") for i in range(300)] + [(900, "a text of its own with other words"), (901, None), (902, "")],
                                 "doc_id long, text string")
    assert sorted(r.doc_id for r in keep_first_of_groups(docs).collect()) == [0, 900, 901, 902]


def test_places_of_a_frequent_group_of_lines_are_dealt(spark):
    docs = spark.createDataFrame([(i, f"own {i}\nshared a\nshared b\nend {i}") for i in range(400)], "doc_id long, text string")
    # Without these, such small tables are broadcast or gathered in one task anyway.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = repeated_places(as_whole(docs)).filter("content = 'shared a\\nshared b'")
        assert found.select("_id").distinct().count() == 399
        assert found.select(F.input_file_name()).distinct().count() > 4
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_rows_with_a_partner_pass_and_most_others_do_not(spark):
    rows = spark.range(20000).select("id", F.xxhash64("id").alias("key"))
    wanted = written(rows.filter("id % 20 = 3").unionByName(rows.filter("id = 3")))
    found = with_likely_partner(rows, wanted, "key")
    assert found.columns == rows.columns and rows.filter("id % 20 = 3").exceptAll(found).isEmpty()
    assert 1000 <= found.count() < 1100
    assert with_likely_partner(rows, wanted.limit(0), "key").isEmpty()


def test_crowded_marks_lose_no_partner(spark, monkeypatch):
    monkeypatch.setattr(spread, "MARKS", 2)
    rows = spark.range(3000).select("id", F.xxhash64("id").alias("key"))
    wanted = written(rows.filter("id % 20 = 3"))
    assert with_likely_partner(rows, wanted, "key").join(wanted, ["id", "key"]).count() == 150


def test_texts_without_candidates_are_dropped_before_the_shuffle(spark, monkeypatch):
    plans = {}

    def noted(df):
        plans[tuple(df.columns)] = df._jdf.queryExecution().executedPlan().toString()
        return written(df)

    monkeypatch.setattr(shingles, "written", noted)
    docs = spark.createDataFrame([(i, f"ten words that all of the near copies have in common {i // 2}") for i in range(40)] + [(90, None), (91, "a text of its own"), (91, "a text of its own")],
                                 "doc_id long, text string")
    assert {r.component_id for r in similar_groups(docs, words_each=2, percent=60).collect()} == {0, 90, 91}
    assert "LeftSemi" in plans["class", "names"]


def test_index_lists_shuffle_the_sets_once(spark, monkeypatch):
    class Planned(Exception):
        pass

    def noted(df):
        if "place" in df.columns:
            raise Planned(df._jdf.queryExecution().executedPlan().toString())
        return written(df)

    monkeypatch.setattr(shingles, "written", noted)
    docs = spark.createDataFrame([(1, "a few words"), (2, "a few others")], "doc_id long, text string")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans show reuse only while they run
        with pytest.raises(Planned, match="ReusedExchange"):
            similar_groups(docs)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
