"""When users and addresses were blocked, worked out from the log of blocks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelens.functions.positions import running_position
from pagelens.functions.spread import written

TARGET = ["wiki_db", "target"]
#: Stands for the end of a block without expiry.
NEVER = datetime(9999, 12, 31)


def _time(text: Column) -> Column:
    return F.when(text.rlike("^[0-9]{14}$"), F.try_to_timestamp(text, F.lit("yyyyMMddHHmmss")))


def _blocked_at(until: Column, at: Column) -> Column:
    """Whether a block until then (NULL: for ever) still holds at a moment, or ends exactly there."""
    return until.isNull() | (until >= at)


def block_periods(log: DataFrame) -> DataFrame:
    """The longest unbroken times each target was blocked: ``wiki_db, user_id, address, blocked_from, blocked_until, ended_by``.

    Rows take effect by time, then by log id. A block or reblock replaces the target's block and holds
    until its expiry, for ever if that is no time, and not at all if that has passed; an unblock lifts
    it. Other actions and rows without a valid time do nothing. Periods that touch are one.
    ``ended_by`` tells blocks that were lifted early from those that ran out.

    Each row is compared with the one before it only: it may open a period, and it may close one. Where
    both happen at one moment they cancel out, and a target's n-th opening and n-th closing that are left
    belong together. Rows are numbered month by month, so a target that is blocked all the time is not
    one task.
    """
    target = F.coalesce(F.concat(F.lit("#"), F.col("target_user_id")), F.concat(F.lit("@"), F.col("target_text")))
    rows = log.filter(F.col("log_action").isin("block", "reblock", "unblock")).select(
        "wiki_db", target.alias("target"), _time(F.col("log_timestamp")).alias("at"), "log_id", _time(F.col("log_expiry")).alias("expiry"), (F.col("log_action") == "unblock").alias("lifts"))
    rows = rows.filter("at is not null").withColumn("blocks", ~F.col("lifts") & (F.col("expiry").isNull() | (F.col("expiry") > F.col("at"))))
    order, before = ["at", "log_id"], ["blocks", "expiry"]
    rows = running_position(rows.withColumn("month", F.trunc("at", "month")), TARGET, "month", order, "place", before)

    goes_on = F.coalesce("blocks_prev", F.lit(False)) & _blocked_at(F.col("expiry_prev"), F.col("at"))
    rows = written(rows.withColumns({"opens": F.col("blocks") & ~goes_on, "closes": F.coalesce("blocks_prev", F.lit(False)) & ~(F.col("blocks") & goes_on)}))
    early = F.col("expiry_prev").isNull() | (F.col("at") < F.col("expiry_prev"))
    opening = rows.filter("opens").select(*TARGET, F.col("at").alias("time"), F.lit(1).alias("step"), F.lit(None).cast("string").alias("ended_by"), F.struct(*order).alias("row"))
    closing = rows.filter("closes").select(*TARGET, F.when(early, F.col("at")).otherwise(F.col("expiry_prev")), F.lit(-1),
                                           F.when(early & F.col("lifts"), "unblock").otherwise("expiry"), F.struct(*order))
    # A target's last block runs out, or never ends.
    last = rows.groupBy(*TARGET).agg(F.max_by(F.struct("at", "log_id", *before), F.struct(*order)).alias("row")).filter("row.blocks")
    last = last.select(*TARGET, F.coalesce("row.expiry", F.lit(NEVER)), F.lit(-1), F.lit("expiry"), F.struct(F.lit(NEVER).alias("at"), "row.log_id"))
    edges = opening.union(closing).union(last).groupBy(*TARGET, "time").agg(
        F.sum("step").alias("step"), F.max_by("ended_by", F.when(F.col("step") < 0, F.col("row"))).alias("ended_by")).withColumn("month", F.trunc("time", "month"))
    edges = written(edges.filter("step <> 0"))
    opened, closed = (running_position(edges.filter(F.col("step") == step), TARGET, "month", ["time"], "n") for step in (1, -1))
    until = F.when(F.col("time") < F.lit(NEVER), F.col("time"))
    periods = opened.select(*TARGET, "n", F.col("time").alias("blocked_from")).join(
        closed.select(*TARGET, "n", until.alias("blocked_until"), F.when(until.isNotNull(), F.col("ended_by")).alias("ended_by")), [*TARGET, "n"])
    is_user = F.col("target").startswith("#")
    name = F.substring("target", 2, 1 << 30)
    return periods.select("wiki_db", F.when(is_user, name.cast("bigint")).alias("user_id"), F.when(~is_user, name).alias("address"), "blocked_from", "blocked_until", "ended_by")
