"""Output steps of the jobs: partition replacement, published files, JSON lists, gates and reports.

Each step takes a job's result and a destination (a catalog table or a new
folder). Tables are replaced partition by partition; folders are written
once and never replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.functions.ranking import json_list
from pagelens.operators import geoeditors, history
from pagelens.sources import sinks

HOUR = ["year", "month", "day", "hour"]


def replace_hours(df: DataFrame, table: str, extra_keys: tuple[str, ...] = ()) -> None:
    """Replace the hourly partitions (optionally per source) that ``df`` holds in ``table``."""
    sinks.overwrite_partitions(df, table, [*extra_keys, *HOUR])


def replace_months(df: DataFrame, table: str) -> None:
    """Replace the monthly partitions (``month`` column) that ``df`` holds in ``table``."""
    sinks.overwrite_partitions(df, table, ["month"])


def hourly_geo_archive(df: DataFrame, path: str) -> None:
    """One sorted tab-separated file per hour of geographic project views."""
    order = ["continent", "country_code", "project", "access_method", "agent_type"]
    sinks.export_single_file(df, path, [*HOUR, *order], sep="\t", partition_cols=HOUR)


def compact_dump_files(df: DataFrame, path: str, period: tuple[str, ...] = ("year", "month", "day")) -> None:
    """One sorted space-separated bzip2 file per period of a compact page-view dump."""
    sinks.export_single_file(df, path, [*period, "project", "page_title", "page_id", "access_method"], sep=" ",
                             codec="bzip2", partition_cols=list(period))


def media_archive_files(df: DataFrame, path: str) -> None:
    """One tab-separated bzip2 file per day, sorted by total requests (descending) then file."""
    sinks.export_single_file(df, path, ["year", "month", "day", F.col("total").desc(), "base_name"], sep="\t",
                             codec="bzip2", partition_cols=["year", "month", "day"])


def top_lists(top: DataFrame, keys: list[str], items: list[str], order: list[str]) -> DataFrame:
    """One JSON list per key of a top-n result, items ordered by ``order``."""
    return json_list(top, keys, items, order, "items")


def gate_hours(hourly: DataFrame, alarms: DataFrame, path: str) -> None:
    """Write the alarm lines, and mark each source and hour of ``hourly`` that has no alarm as done.

    ``path``/alarms is a tab-separated file. ``path``/done has one folder per source and hour, such as
    ``webrequest_source=text/year=2026/month=3/day=1/hour=0``: a later job starts once the folder of its hour
    exists. Spark writes both, so ``path`` may lie on any storage that it reaches.
    """
    keys = ["webrequest_source", *HOUR]
    sinks.export_single_file(alarms, f"{path}/alarms", keys, sep="\t")
    (hourly.join(alarms, keys, "left_anti").select(*keys, "count_actual")
     .write.mode("errorifexists").partitionBy(*keys).parquet(f"{path}/done"))


def day_archive(df: DataFrame, path: str, sort_col: str, final_name: str) -> str:
    """One sorted tab-separated file for a single day, published under ``final_name`` inside ``path``."""
    sinks.export_single_file(df, path, [F.col(sort_col).desc()], sep="\t")
    return sinks.rename_single_part(path, final_name)


def public_editor_dump(public: DataFrame, path: str) -> None:
    """The public editor table with the lower and upper bounds of each published band."""
    bands = geoeditors.public_editor_bands(public)
    sinks.export_single_file(bands, path, ["month", "wiki_db", "country_code", "activity_level"], sep="\t",
                             partition_cols=["month"])


def snapshots_to_drop(df: DataFrame, keep: int = 6) -> DataFrame:
    """Snapshot names whose rows retention would remove; nothing is deleted."""
    return history.snapshot_retention(df, keep).filter(~F.col("kept")).select("snapshot")
