"""Data-quality checks of the raw request log and the derived tables.

Loss and duplication of the landed log are measured from the per-host sequence
numbers that the caches attach to each delivered request.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_COLS = ["year", "month", "day", "hour"]
HOST_GROUP = ["webrequest_source", *HOUR_COLS, "hostname"]


def _valid_dt():
    return F.col("dt").isNotNull() & (F.col("dt") != "-")


def sequence_stats(raw: DataFrame) -> DataFrame:
    """Per source, arrival hour and host: how the delivered sequence numbers cover their range.

    Rows with ``dt = '-'`` are counted as incomplete; rows with a NULL ``dt`` in
    neither part. One conditional aggregation: the distinct count is planned by
    Spark as a partial aggregation on (group, sequence), so a very busy host
    is spread over many tasks.
    """
    valid = _valid_dt()
    agg = raw.groupBy(*HOST_GROUP).agg(
        F.min(F.when(valid, F.col("sequence"))).alias("sequence_min"),
        F.max(F.when(valid, F.col("sequence"))).alias("sequence_max"),
        F.count(F.when(valid, F.lit(1))).alias("_actual"),
        F.count_distinct(F.when(valid, F.col("sequence"))).alias("_distinct"),
        F.count(F.when(valid & F.col("sequence").isNull(), F.lit(1))).alias("_null_seq"),
        F.count(F.when(F.col("dt") == "-", F.lit(1))).alias("count_incomplete"),
    )
    has = F.col("_actual") > 0
    expected = F.col("sequence_max") - F.col("sequence_min") + 1
    return agg.select(
        *HOST_GROUP,
        "sequence_min", "sequence_max",
        F.when(has, F.col("_actual")).alias("count_actual"),
        F.when(has, expected).alias("count_expected"),
        F.when(has, expected - F.col("_actual")).alias("count_different"),
        F.when(has, F.col("_actual") - F.col("_distinct")).alias("count_duplicate"),
        F.when(has, F.col("_null_seq")).alias("count_null_sequence"),
        F.when(has, (F.col("_actual") / expected - 1) * 100).alias("percent_different"),
        F.col("count_incomplete").cast("bigint"),
    )


def sequence_stats_hourly(stats: DataFrame) -> DataFrame:
    """Sum host statistics per source and hour, leaving out hosts that restarted (minimum 0)."""
    kept = stats.filter(F.col("sequence_min").isNotNull() & (F.col("sequence_min") != 0))
    agg = kept.groupBy("webrequest_source", *HOUR_COLS).agg(
        F.sum("count_actual").alias("count_actual"),
        F.sum("count_expected").alias("count_expected"),
        F.sum("count_null_sequence").alias("count_null_sequence"),
        F.sum("count_duplicate").alias("count_duplicate"),
        (F.sum("count_different") + F.sum("count_duplicate")).alias("count_lost"),
        F.sum("count_incomplete").alias("count_incomplete"),
    )
    return agg.select(
        "webrequest_source", *HOUR_COLS, "count_actual", "count_expected", "count_null_sequence",
        "count_duplicate", "count_lost",
        F.round(F.col("count_duplicate") / F.col("count_expected") * 100, 8).alias("percent_duplicate"),
        F.round(F.col("count_lost") / F.col("count_expected") * 100, 8).alias("percent_lost"),
        "count_incomplete",
    )


def loss_alarms(hourly: DataFrame, loss_limit: float = 2.0, incomplete_limit: float = 2.0,
                level: str = "error") -> DataFrame:
    """One alarm row per source and hour whose loss or incomplete share is strictly above its limit."""
    incomplete_pct = F.col("count_incomplete") / (F.col("count_actual") + F.col("count_incomplete")) * 100
    return (hourly.withColumn("incomplete_percent", incomplete_pct)
            .filter((F.col("percent_lost") > loss_limit) | (F.col("incomplete_percent") > incomplete_limit))
            .select("webrequest_source", *HOUR_COLS, "count_lost", "percent_lost", "count_incomplete",
                    "incomplete_percent", F.lit(level).alias("level")))


def missing_runs(raw: DataFrame, bucket_bits: int = 20) -> DataFrame:
    """Each gap in a host's distinct sequence numbers within an arrival hour.

    Sequences are split into ranges of ``2**bucket_bits`` numbers; gaps inside a
    range come from ``lead`` within (host, hour, range), and gaps across ranges
    from the first and last number of consecutive non-empty ranges. A busy
    host is thus sorted by many tasks instead of one.
    """
    seqs = (raw.filter(_valid_dt() & F.col("sequence").isNotNull())
            .groupBy(*HOST_GROUP, "sequence").agg(F.min("dt").alias("dt"))
            .withColumn("_bucket", F.shiftright(F.col("sequence"), bucket_bits)))
    w = Window.partitionBy(*HOST_GROUP, "_bucket").orderBy("sequence")
    inner = (seqs.withColumn("sequence_after", F.lead("sequence").over(w))
             .withColumn("dt_after", F.lead("dt").over(w))
             .filter(F.col("sequence_after").isNotNull())
             .select(*HOST_GROUP, F.col("sequence").alias("sequence_before"), "sequence_after",
                     F.col("dt").alias("dt_before"), "dt_after"))
    edges = seqs.groupBy(*HOST_GROUP, "_bucket").agg(
        F.min_by("sequence", "sequence").alias("_first"), F.min_by("dt", "sequence").alias("_first_dt"),
        F.max_by("sequence", "sequence").alias("_last"), F.max_by("dt", "sequence").alias("_last_dt"))
    wb = Window.partitionBy(*HOST_GROUP).orderBy("_bucket")
    across = (edges.withColumn("sequence_after", F.lead("_first").over(wb))
              .withColumn("dt_after", F.lead("_first_dt").over(wb))
              .filter(F.col("sequence_after").isNotNull())
              .select(*HOST_GROUP, F.col("_last").alias("sequence_before"), "sequence_after",
                      F.col("_last_dt").alias("dt_before"), "dt_after"))
    pairs = inner.unionByName(across)
    return (pairs.filter(F.col("sequence_after") - F.col("sequence_before") > 1)
            .select(*HOST_GROUP, "sequence_before", "sequence_after",
                    (F.col("sequence_after") - F.col("sequence_before") - 1).alias("missing_count"),
                    "dt_before", "dt_after"))


def recheck_loss(raw: DataFrame, hour: datetime) -> DataFrame:
    """Recheck the apparent loss of ``hour`` against the hours just before and after it.

    Hosts with data in the hour (and no restart) get their ``[lo, hi]`` range;
    sequence numbers in that range are looked up in the three adjacent hours,
    wherever they fall in the calendar. The per-host range table has one row
    per host and is broadcast; its size is bounded by the number of cache hosts.
    """
    def key(ts: datetime) -> int:
        return ts.year * 1000000 + ts.month * 10000 + ts.day * 100 + ts.hour

    before, now, after = key(hour - timedelta(hours=1)), key(hour), key(hour + timedelta(hours=1))
    hkey = F.col("year") * 1000000 + F.col("month") * 10000 + F.col("day") * 100 + F.col("hour")
    near = raw.withColumn("_hkey", hkey).filter(F.col("_hkey").isin(before, now, after))
    ranges = (near.filter((F.col("_hkey") == now) & _valid_dt())
              .groupBy("webrequest_source", "hostname")
              .agg(F.min("sequence").alias("_lo"), F.max("sequence").alias("_hi"))
              .filter(F.col("_lo").isNotNull() & (F.col("_lo") != 0)))
    inside = (near.join(F.broadcast(ranges), ["webrequest_source", "hostname"])
              .filter(F.col("sequence").between(F.col("_lo"), F.col("_hi"))))
    found = inside.groupBy("webrequest_source", "hostname").agg(
        F.count_distinct("sequence").alias("found"),
        F.count(F.when(F.col("_hkey") == before, 1)).alias("rows_in_hour_before"),
        F.count(F.when(F.col("_hkey") == now, 1)).alias("rows_in_hour"),
        F.count(F.when(F.col("_hkey") == after, 1)).alias("rows_in_hour_after"),
    )
    out = ranges.join(found, ["webrequest_source", "hostname"], "left")
    expected = F.col("_hi") - F.col("_lo") + 1
    found_c = F.coalesce(F.col("found"), F.lit(0))
    return out.select(
        "webrequest_source", "hostname", expected.alias("expected"), found_c.alias("found"),
        (expected - found_c).alias("remaining_loss"), ((expected - found_c) == 0).alias("is_false_alarm"),
        F.coalesce("rows_in_hour_before", F.lit(0)).alias("rows_in_hour_before"),
        F.coalesce("rows_in_hour", F.lit(0)).alias("rows_in_hour"),
        F.coalesce("rows_in_hour_after", F.lit(0)).alias("rows_in_hour_after"),
    )


def partition_status(raw: DataFrame, start: datetime, end: datetime, loss_limit: float = 2.0,
                     sources: tuple[str, ...] = ("text", "upload")) -> DataFrame:
    """Status (present, missing or faulty) and percent lost of every source and hour in ``[start, end)``.

    The expected hours are generated by Spark from the range, so the report
    lists hours that have no data at all.
    """
    spark = raw.sparkSession
    hours = spark.range(1).select(F.explode(F.sequence(
        F.lit(start).cast("timestamp"), F.lit(end - timedelta(hours=1)).cast("timestamp"),
        F.expr("INTERVAL 1 HOUR"))).alias("_ts"))
    grid = (hours.withColumn("webrequest_source", F.explode(F.array(*[F.lit(s) for s in sources])))
            .select("webrequest_source", F.year("_ts").alias("year"), F.month("_ts").alias("month"),
                    F.dayofmonth("_ts").alias("day"), F.hour("_ts").alias("hour")))
    present = raw.select("webrequest_source", *HOUR_COLS).distinct().withColumn("_present", F.lit(True))
    hourly = sequence_stats_hourly(sequence_stats(raw)).select("webrequest_source", *HOUR_COLS, "percent_lost")
    j = (grid.join(present, ["webrequest_source", *HOUR_COLS], "left")
         .join(hourly, ["webrequest_source", *HOUR_COLS], "left"))
    status = (F.when(F.col("_present").isNull(), "missing")
              .when(F.col("percent_lost").isNull() | (F.col("percent_lost") > loss_limit), "faulty")
              .otherwise("present"))
    return j.select("webrequest_source", *HOUR_COLS, status.alias("status"),
                    F.when(F.col("_present").isNotNull(), F.col("percent_lost")).alias("percent_lost"))
