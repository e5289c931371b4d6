"""Table upkeep: retention of hourly partitions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.session import checkpoint_dir

HOUR_COLS = ["year", "month", "day", "hour"]


class UnsafeRetention(ValueError):
    """An expired partition is older than the safety window; nothing may be deleted."""


def retention_report(df: DataFrame, cutoff: datetime, allowed_days: int = 90,
                     grain_hours: int = 1) -> DataFrame:
    """Rows per hourly partition and whether it expires at ``cutoff``.

    A partition ends ``grain_hours`` after its start and expires iff its end is
    at or before the cutoff. Raises :class:`UnsafeRetention` when an expired
    partition ended more than ``allowed_days`` before the cutoff. Only the
    report is returned; nothing is deleted.
    """
    start = F.make_timestamp("year", "month", "day", "hour", F.lit(0), F.lit(0))
    end = start + F.make_interval(hours=F.lit(grain_hours))
    counts = df.groupBy(*HOUR_COLS).agg(F.count(F.lit(1)).alias("rows"))
    report = counts.select(*HOUR_COLS, "rows", (end <= F.lit(cutoff)).alias("expired"),
                           end.alias("_end"))
    too_old = F.lit(cutoff - timedelta(days=allowed_days))
    check = report.agg(F.count(F.when(F.col("expired") & (F.col("_end") < too_old), 1)).alias("n")).first()
    if check["n"]:
        raise UnsafeRetention(f"{check['n']} expired partitions ended more than {allowed_days} days before {cutoff}")
    return report.drop("_end")


def import_snapshot(source: DataFrame, columns: dict[str, str], snapshot: str, ts_col: str | None = None,
                    since: str | None = None, until: str | None = None,
                    retired: dict[str, str] | None = None) -> DataFrame:
    """Copy a relational table into a snapshot: projection, type overrides, NULL stand-ins and a time range.

    ``columns`` maps each kept column to its target type; ``retired`` maps
    columns that no longer exist at the source to the type of the NULL that
    stands in for them; rows are kept when ``since <= ts_col < until``
    (compared as text in the source's own format).
    """
    d = source
    if ts_col and since:
        d = d.filter(F.col(ts_col) >= since)
    if ts_col and until:
        d = d.filter(F.col(ts_col) < until)
    cols = [F.col(c).cast(t).alias(c) for c, t in columns.items()]
    cols += [F.lit(None).cast(t).alias(c) for c, t in (retired or {}).items()]
    return d.select(*cols, F.lit(snapshot).alias("snapshot"))


def storage_usage(inodes: DataFrame) -> DataFrame:
    """Per directory: path, depth, and recursive file, block and byte totals with mean file size.

    ``inodes`` has ``id, parent_id, name, is_dir, blocks, bytes`` (the root
    has a NULL parent). The ancestors of every inode are found by doubling
    (each round joins an inode's farthest known ancestor with that ancestor's
    own ancestors), so a tree of depth d needs about log2(d) rounds, however
    deep it is; a cycle ends when it shows no new ancestor. Each
    file is then charged to all of its ancestor directories with one
    ``explode`` and one aggregation.
    """
    base = inodes.select("id", "parent_id", "name")
    # anc holds (id, ancestor, dist) for every distance up to 2**k; hop the pairs at distance exactly 2**k.
    checkpoint_dir(inodes.sparkSession)
    anc = base.filter(F.col("parent_id").isNotNull() & (F.col("parent_id") != F.col("id"))).select(
        "id", F.col("parent_id").alias("ancestor"), F.lit(1).alias("dist"))
    hop = anc
    def extend(pairs: DataFrame, jump: DataFrame) -> DataFrame:
        j = jump.select(F.col("id").alias("_jid"), F.col("ancestor").alias("_janc"), F.col("dist").alias("_jd"))
        return (pairs.join(j, pairs["ancestor"] == j["_jid"]).filter(F.col("_janc") != F.col("id"))
                .select("id", F.col("_janc").alias("ancestor"), (F.col("dist") + F.col("_jd")).alias("dist")))

    while True:
        # Each round reuses the previous tables twice; checkpointing keeps the plan from doubling.
        ext = extend(anc, hop).join(anc.select("id", "ancestor"), ["id", "ancestor"], "left_anti").checkpoint()
        if ext.isEmpty():
            break
        anc = anc.unionByName(ext).checkpoint()
        hop = extend(hop, hop).checkpoint()
    anc = anc.dropDuplicates(["id", "ancestor"])
    names = base.select(F.col("id").alias("ancestor"), F.col("name").alias("_aname"))
    paths = (anc.join(names, "ancestor")
             .groupBy("id").agg(F.sort_array(F.collect_list(F.struct(F.col("dist"), F.col("_aname"))), False)
                                .alias("_chain")))
    d = inodes.join(paths, "id", "left").withColumn(
        "path", F.concat_ws("/", F.transform(F.coalesce("_chain", F.array()), lambda x: x["_aname"]), F.col("name")))
    d = d.withColumn("depth", F.coalesce(F.size("_chain"), F.lit(0)))
    files = inodes.filter(~F.col("is_dir")).select("id", "blocks", "bytes")
    charged = files.join(anc.select("id", "ancestor"), "id").select(F.col("ancestor").alias("dir_id"), "blocks", "bytes")
    totals = charged.groupBy("dir_id").agg(F.count(F.lit(1)).alias("files"), F.sum("blocks").alias("blocks"),
                                           F.sum("bytes").alias("bytes"))
    dirs = d.filter(F.col("is_dir")).select(F.col("id").alias("dir_id"), "path", "depth")
    out = dirs.join(totals, "dir_id", "left").fillna(0, ["files", "blocks", "bytes"])
    return out.withColumn("mean_file_bytes", F.when(F.col("files") > 0, F.col("bytes") / F.col("files")))
