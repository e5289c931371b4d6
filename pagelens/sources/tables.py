"""Readers for the input tables.

Tables are Parquet datasets named ``<base>/<name>.parquet``. Readers return lazy
DataFrames, so the filters and column choices of the jobs reach the Parquet scan
(partition pruning, predicate pushdown and column pruning are left to Catalyst).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the table ``name`` stored under the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def hour_start(year: str = "year", month: str = "month", day: str = "day", hour: str = "hour") -> Column:
    """Start of an hourly partition as a timestamp (UTC session)."""
    return F.make_timestamp(F.col(year), F.col(month), F.col(day), F.col(hour), F.lit(0), F.lit(0))


def read_period(df: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Keep the hourly partitions whose start lies in ``[start, end)``.

    The predicate is written on the integer partition columns only, so on a
    partitioned table it prunes directories instead of reading them.
    """
    cond = F.lit(True)
    key = F.col("year") * 1000000 + F.col("month") * 10000 + F.col("day") * 100 + F.col("hour")

    def as_key(ts: str) -> int:
        digits = ts.replace("-", "").replace(" ", "").replace(":", "").replace("T", "")
        digits = (digits + "0000000000")[:10]
        return int(digits)

    if start:
        cond = cond & (key >= as_key(start))
    if end:
        cond = cond & (key < as_key(end))
    return df.filter(cond)


# Fixed schema of the landed JSON-lines request log; no inference at read time.
RAW_REQUEST_SCHEMA = T.StructType([
    T.StructField("hostname", T.StringType()),
    T.StructField("sequence", T.LongType()),
    T.StructField("dt", T.StringType()),
    T.StructField("time_firstbyte", T.DoubleType()),
    T.StructField("ip", T.StringType()),
    T.StructField("cache_status", T.StringType()),
    T.StructField("http_status", T.StringType()),
    T.StructField("response_size", T.LongType()),
    T.StructField("http_method", T.StringType()),
    T.StructField("uri_host", T.StringType()),
    T.StructField("uri_path", T.StringType()),
    T.StructField("uri_query", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("referer", T.StringType()),
    T.StructField("x_forwarded_for", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("accept_language", T.StringType()),
    T.StructField("x_analytics", T.StringType()),
    T.StructField("range", T.StringType()),
    T.StructField("x_cache", T.StringType()),
    T.StructField("accept", T.StringType()),
    T.StructField("tls", T.StringType()),
])


def read_request_log(spark: SparkSession, path: str, schema: T.StructType = RAW_REQUEST_SCHEMA) -> DataFrame:
    """Scan a JSON-lines request log with a fixed schema.

    Partition columns (``webrequest_source``, ``year`` ... ``hour``) come from the
    directory layout. Malformed lines keep their text in ``_corrupt_record``.
    """
    full = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])
    return (spark.read.schema(full)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .json(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t",
                   comment: str | None = None, header: bool = False) -> DataFrame:
    """Scan tab, comma or space separated lookups and dumps with a fixed schema."""
    reader = spark.read.schema(schema).option("sep", sep).option("header", str(header).lower())
    if comment:
        reader = reader.option("comment", comment)
    return reader.csv(path)


class MissingConnector(RuntimeError):
    """A data source format whose connector is not on the session's class path."""


def read_avro_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan Avro snapshot or log files (optionally with a fixed schema).

    Needs the Spark Avro connector on the class path; without it a
    :class:`MissingConnector` error says so instead of a long JVM trace.
    """
    reader = spark.read.format("avro")
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except Exception as exc:
        if "avro" in str(exc).lower() and ("not found" in str(exc).lower() or "failed to find" in str(exc).lower()):
            raise MissingConnector("the Avro data source is not available in this Spark session") from exc
        raise
