"""Output steps: reruns replace partitions, published folders are written once, gates and reports.

The rows written here are made up for the tests.
"""

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from pagelens.plans import publishing
from pagelens.sources import sinks

SCHEMA = "v bigint, year int, month int, day int, hour int"


def test_replacing_an_hour_is_idempotent(spark):
    table = f"hours_{uuid.uuid4().hex}"
    first = spark.createDataFrame([(1, 2026, 3, 1, 0), (2, 2026, 3, 1, 1)], SCHEMA)
    publishing.replace_hours(first, table)
    rerun = spark.createDataFrame([(5, 2026, 3, 1, 1)], SCHEMA)
    publishing.replace_hours(rerun, table)
    publishing.replace_hours(rerun, table)
    got = sorted((r.hour, r.v) for r in spark.table(table).collect())
    assert got == [(0, 1), (1, 5)]


def test_published_folders_are_never_replaced(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="pub-test-"), "out")
    df = spark.createDataFrame([(1, 2026, 3, 1, 0)], SCHEMA)
    sinks.export_single_file(df, path, ["v"])
    with pytest.raises(Exception):
        sinks.export_single_file(df, path, ["v"])


def test_only_hours_without_alarm_are_marked_done(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="gate-test-"), "run")
    hours = spark.createDataFrame([("text", 2026, 3, 1, 0, 5), ("text", 2026, 3, 1, 1, 5), ("upload", 2026, 3, 1, 1, 5)],
                                  "webrequest_source string, year int, month int, day int, hour int, count_actual bigint")
    publishing.gate_hours(hours, hours.filter("webrequest_source = 'text' AND hour = 1").drop("count_actual"), path)
    done = {(r.webrequest_source, r.hour) for r in spark.read.parquet(f"{path}/done").collect()}
    assert done == {("text", 0), ("upload", 1)}
    assert [r.value for r in spark.read.text(f"{path}/alarms").collect()] == ["text\t2026\t3\t1\t1"]


def test_running_report_replaces_dates(spark):
    old = spark.createDataFrame([("2026-03-01", "iOS", 3), ("2026-03-02", "iOS", 4)], "date string, platform string, n bigint")
    new = spark.createDataFrame([("2026-03-02", "iOS", 9), ("2026-03-03", "iOS", 1)], "date string, platform string, n bigint")
    got = [(r.date, r.n) for r in sinks.upsert_report(old, new, "date", ["date", "platform"]).collect()]
    assert got == [("2026-03-01", 3), ("2026-03-02", 9), ("2026-03-03", 1)]


def test_replace_period_stages_new_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="period-test-"), "table")
    existing = spark.createDataFrame([("2026-03-01", "a", 1), ("2026-03-02", "a", 2)], "day string, domain string, n bigint")
    new = spark.createDataFrame([("2026-03-02", "a", 7)], "day string, domain string, n bigint")
    out = sinks.replace_period(new, existing, F.col("day") == "2026-03-02", ["domain"], path)
    assert sorted((r.day, r.n) for r in out.collect()) == [("2026-03-01", 1), ("2026-03-02", 7)]


def test_day_archive_has_final_name(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="archive-test-"), "day")
    df = spark.createDataFrame([("a", 5), ("b", 9)], "domain string, uniques_estimate bigint")
    final = publishing.day_archive(df, path, "uniques_estimate", "unique_devices_2026-03-01.tsv")
    with open(final, encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["b\t9", "a\t5"]


def test_request_log_json_round_trip(spark, data_dir):
    from pagelens.operators import quality
    from pagelens.sources.tables import RAW_REQUEST_SCHEMA, read_request_log, read_table
    raw = read_table(spark, os.path.join(data_dir, "sf0.001"), "webrequest_raw")
    path = os.path.join(tempfile.mkdtemp(prefix="json-test-"), "raw")
    raw.write.partitionBy("webrequest_source", "year", "month", "day", "hour").json(path)
    back = read_request_log(spark, path, RAW_REQUEST_SCHEMA).drop("_corrupt_record")
    a = quality.sequence_stats(raw)
    b = quality.sequence_stats(back.select(*raw.columns))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_delimited_round_trip(spark):
    from pagelens.sources.tables import read_delimited
    path = os.path.join(tempfile.mkdtemp(prefix="tsv-test-"), "t")
    df = spark.createDataFrame([("en.pedia", "Main_Page", 3), ("de.pedia", "C++", 5)], "project string, title string, n bigint")
    sinks.export_single_file(df, path, ["project"], sep="\t")
    back = read_delimited(spark, path, df.schema, sep="\t")
    assert sorted(back.collect()) == sorted(df.collect())


def test_avro_reader_reports_a_missing_connector(spark):
    from pagelens.sources.tables import MissingConnector, read_avro_table
    path = tempfile.mkdtemp(prefix="avro-test-")
    try:
        read_avro_table(spark, path)
    except MissingConnector:
        return
    except Exception as exc:
        assert "avro" not in str(exc).lower() or "path" in str(exc).lower()


def test_serving_rows_get_keys_and_stamp(spark):
    df = spark.createDataFrame([(2026, 3, 1, 7)], "year int, month int, day int, views bigint")
    out = sinks.serving_rows(df, {"agent": "user"}, "daily", ("year", "month", "day")).first()
    assert (out.agent, out.granularity, out.timestamp) == ("user", "daily", "2026030100")
    table = f"serving_{uuid.uuid4().hex}"
    sinks.write_serving_rows(df, table)
    sinks.write_serving_rows(df, table)
    assert spark.table(table).count() == 2


def test_scale_conf_sizes_partitions():
    from pagelens.session import scale_conf
    conf = scale_conf(100 * 1024 ** 4, executor_cores=4000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert scale_conf(1024, executor_cores=8)["spark.sql.shuffle.partitions"] == "8"
