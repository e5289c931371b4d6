"""Sanitizing and pseudonymizing events before long-term storage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP, HASH = "keep", "hash"


def _sanitize_struct(col: Column, dtype: T.StructType, rules: dict, salt: Column) -> Column:
    fields = []
    for f in dtype.fields:
        rule = rules.get(f.name)
        c = col[f.name]
        if isinstance(rule, dict) and isinstance(f.dataType, T.StructType):
            fields.append(_sanitize_struct(c, f.dataType, rule, salt).alias(f.name))
        elif rule == KEEP:
            fields.append(c.alias(f.name))
        elif rule == HASH:
            fields.append(F.sha2(F.concat(salt, c.cast("string")), 256).alias(f.name))
        else:
            fields.append(F.lit(None).cast(f.dataType).alias(f.name))
    return F.struct(*fields)


def sanitize(events: DataFrame, event_col: str, schema: T.StructType, allowlist: dict, salt: str,
             defaults: dict | None = None) -> DataFrame:
    """Keep allowlisted nested fields, hash the fields marked 'hash', and NULL the rest (typed).

    ``allowlist`` maps field names to 'keep', 'hash' or a nested dict for
    struct fields; ``defaults`` holds rules shared by every table. The result
    is one schema-driven ``select``; no per-row Python.
    """
    rules = dict(defaults or {})
    rules.update(allowlist)
    return events.withColumn(event_col, _sanitize_struct(F.col(event_col), schema, rules, F.lit(salt)))


def period_salts(start: datetime, months_per_period: int, periods: int, secret: str, spark, first: int = 0) -> DataFrame:
    """Salt table ``(period, period_start, salt)``: one salt per period counted from ``start``, from number ``first`` on."""
    rows = spark.range(first, first + periods).select(
        F.col("id").cast("int").alias("period"),
        F.add_months(F.lit(start).cast("timestamp"), F.col("id").cast("int") * months_per_period)
        .cast("timestamp").alias("period_start"))
    return rows.withColumn("salt", F.sha2(F.concat(F.lit(secret), F.col("period_start").cast("string")), 256))


def pseudonymize(events: DataFrame, time_col: str, id_cols: list[str], salts: DataFrame, start: datetime,
                 months_per_period: int) -> DataFrame:
    """Replace identifiers by salted hashes whose salt belongs to the period holding the event.

    The period index is computed from the event time, so the lookup is an
    equi-join on the small salt table (broadcast). Events without a salt
    get NULL identifiers.
    """
    months = F.floor(F.months_between(F.col(time_col), F.lit(start).cast("timestamp")))
    e = events.withColumn("_period", F.floor(months / months_per_period).cast("int"))
    j = e.join(F.broadcast(salts.select(F.col("period").alias("_period"), F.col("salt").alias("_salt"))),
               "_period", "left")
    for c in id_cols:
        j = j.withColumn(c, F.when(F.col("_salt").isNotNull(),
                                   F.sha2(F.concat(F.col("_salt"), F.col(c).cast("string")), 256)))
    return j.drop("_salt")
