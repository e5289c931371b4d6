"""Readers of input tables and logs, and writers of results."""

from pagelens.sources.tables import read_table, read_period, read_request_log, read_delimited, RAW_REQUEST_SCHEMA
from pagelens.sources.sinks import (
    overwrite_partitions, export_single_file, replace_period, serving_rows, write_serving_rows, upsert_report,
)

__all__ = [
    "read_table", "read_period", "read_request_log", "read_delimited", "RAW_REQUEST_SCHEMA",
    "overwrite_partitions", "export_single_file", "replace_period", "serving_rows", "write_serving_rows",
    "upsert_report",
]
