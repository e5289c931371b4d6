"""Writers of job results.

Partition replacement goes through catalog tables (dynamic partition
overwrite), so a rerun replaces exactly the partitions it produces. Files
published under a path are written once: an existing path is an error, and
no writer deletes anything it did not write in the same run.
"""

from __future__ import annotations

import glob
import os
import shutil
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def overwrite_partitions(df: DataFrame, table: str, partition_cols: list[str], sort_within: list[str] | None = None
                         ) -> None:
    """Write ``df`` into the catalog table ``table``, replacing only the partitions present in ``df``.

    The first write creates the table partitioned by ``partition_cols``; later
    writes insert with dynamic partition overwrite, so a rerun of an hour
    replaces that hour and leaves the others. The catalog manages the files.
    Rows are clustered by the partition columns first, so each task writes
    few files per partition; a large partition is split among several tasks.
    """
    cols = [c for c in df.columns if c not in partition_cols] + partition_cols
    out = df.select(*cols)
    out = out.hint("rebalance", *partition_cols) if partition_cols else out
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    if df.sparkSession.catalog.tableExists(table):
        out.write.option("partitionOverwriteMode", "dynamic").insertInto(table, overwrite=True)
    else:
        out.write.partitionBy(*partition_cols).format("parquet").saveAsTable(table)


def export_single_file(df: DataFrame, path: str, order_by: list[Column | str], sep: str = "\t",
                       codec: str | None = None, header: bool = False, partition_cols: list[str] | None = None) -> None:
    """Publish a sorted delimited file per partition of the output.

    A global sort range-partitions the data (no single-task sort of the whole
    table); each output partition is then gathered into one file per period
    value with ``partitionBy``. Use only for outputs that are aggregates of
    bounded size per period (daily archives, dumps). A published folder is
    never replaced: writing to an existing ``path`` fails.
    """
    writer_df = df.orderBy(*order_by)
    if partition_cols:
        writer_df = writer_df.repartition(*[F.col(c) for c in partition_cols]).sortWithinPartitions(*order_by)
    else:
        writer_df = writer_df.coalesce(1)
    writer = writer_df.write.mode("errorifexists").option("sep", sep).option("header", str(header).lower())
    if codec:
        writer = writer.option("compression", codec)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.csv(path)


def replace_period(new_rows: DataFrame, existing: DataFrame | None, period_cond: Column,
                   sort_by: list[str], path: str) -> DataFrame:
    """Delete a period from a coarsely partitioned table, then insert its new rows.

    ``existing`` is the current table (or None), ``period_cond`` selects the
    period being replaced. The result is staged to a fresh folder beside
    ``path`` and returned read back from there, so the caller can swap it in
    without reading and writing the same files at once.
    """
    kept = existing.filter(~period_cond) if existing is not None else None
    merged = new_rows if kept is None else kept.unionByName(new_rows)
    staged = f"{path.rstrip('/')}.staged-{uuid.uuid4().hex}"
    merged.sortWithinPartitions(*sort_by).write.mode("errorifexists").parquet(staged)
    return merged.sparkSession.read.parquet(staged)


def serving_rows(df: DataFrame, constants: dict[str, str] | None = None, granularity: str | None = None,
                 stamp_cols: tuple[str, ...] = ()) -> DataFrame:
    """Add constant key columns, a granularity and a ``yyyyMMddHH`` stamp built from period columns.

    ``stamp_cols`` are (year, month[, day[, hour]]) columns; missing parts are
    written as 01 for days and 00 for hours.
    """
    out = df
    for name, value in (constants or {}).items():
        out = out.withColumn(name, F.lit(value))
    if granularity:
        out = out.withColumn("granularity", F.lit(granularity))
    if stamp_cols:
        parts = list(stamp_cols) + [None] * (4 - len(stamp_cols))
        year, month, day, hour = parts
        out = out.withColumn("timestamp", F.format_string(
            "%04d%02d%02d%02d", F.col(year), F.col(month),
            F.col(day) if day else F.lit(1), F.col(hour) if hour else F.lit(0)))
    return out


def write_serving_rows(df: DataFrame, table: str) -> None:
    """Append serving rows to a key-value style catalog table (created on first write)."""
    if df.sparkSession.catalog.tableExists(table):
        df.write.insertInto(table)
    else:
        df.write.format("parquet").saveAsTable(table)


def upsert_report(old: DataFrame | None, new: DataFrame, period_col: str, sort_by: list[str]) -> DataFrame:
    """Running report: old rows outside the new rows' periods, plus the new rows, sorted."""
    if old is None:
        return new.orderBy(*sort_by)
    kept = old.join(new.select(period_col).distinct(), period_col, "left_anti")
    return kept.unionByName(new).orderBy(*sort_by)


def rename_single_part(folder: str, final_name: str) -> str:
    """Give the one data file Spark wrote into ``folder`` its published name.

    Only files of this run's own output folder are touched.
    """
    parts = [p for p in glob.glob(os.path.join(folder, "part-*")) if not p.endswith(".crc")]
    if len(parts) != 1:
        raise ValueError(f"expected one data file in {folder}, found {len(parts)}")
    target = os.path.join(folder, final_name)
    shutil.move(parts[0], target)
    return target


def register_partitions(spark, table: str) -> None:
    """Make partition folders landed under a catalog table's location queryable."""
    spark.catalog.recoverPartitions(table)


def rewrite_by_date(df: DataFrame, table: str, date_col: str, sort_by: list[str]) -> None:
    """Write rows keyed by one date column into ``table``, sorted within files.

    The write replaces only the dates present (dynamic partition overwrite on
    the date column), so a day at a time can be rewritten.
    """
    overwrite_partitions(df, table, [date_col], sort_within=[date_col, *sort_by])


def replace_partition(df: DataFrame, table: str, partition: dict[str, int | str]) -> DataFrame:
    """Make ``df`` the content of one partition of the catalog table ``table`` and return it read back.

    ``partition`` names a value for each partition column. The old rows of the partition go even if ``df``
    is empty; all other partitions stay. The first call creates the table.
    """
    spark, names = df.sparkSession, list(partition)
    rows = df.select(*[c for c in df.columns if c not in names])
    if not spark.catalog.tableExists(table):
        df.select(*rows.columns, *names).limit(0).write.partitionBy(*names).format("parquet").saveAsTable(table)
    place = ", ".join(f"{name} = {value!r}" for name, value in partition.items())
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({place}) SELECT * FROM {{rows}}", rows=rows)
    spark.catalog.refreshTable(table)
    one = F.lit(True)
    for name, value in partition.items():
        one = one & (F.col(name) == value)
    return spark.table(table).filter(one)
