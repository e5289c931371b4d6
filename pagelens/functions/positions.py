"""Skew-safe running positions within ordered groups.

A window ``partitionBy(key).orderBy(time)`` sends each key to one task. When one
key (a busy bot, a front page) holds a large share of all rows, that task sorts
it alone. These helpers split each key into ordered buckets (such as days),
number the rows within (key, bucket), and add the counts of all earlier
buckets, taken from a per-(key, bucket) count table that is far smaller than
the rows. The result equals a plain ``row_number`` over the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_position(df: DataFrame, keys: list[str], bucket: str, order: list[str],
                     out: str = "position", prev_last: list[str] | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row within ``keys`` ordered by ``order``.

    ``bucket`` must be a column that is monotone in ``order`` (for example the
    day of the timestamp used first in ``order``). When ``prev_last`` names
    columns, ``<c>_prev`` gives their value on the previous row of the key,
    including across bucket edges.
    """
    prev_last = prev_last or []
    counts = df.groupBy(*keys, bucket).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max_by(F.col(c), F.struct(*[F.col(o) for o in order])).alias(f"_last_{c}") for c in prev_last],
    )
    wb = Window.partitionBy(*keys).orderBy(bucket)
    counts = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                                                     F.lit(0)))
    for c in prev_last:
        counts = counts.withColumn(f"_edge_{c}", F.lag(f"_last_{c}").over(wb))
    counts = counts.select(*keys, bucket, "_offset", *[f"_edge_{c}" for c in prev_last])
    wr = Window.partitionBy(*keys, bucket).orderBy(*order)
    numbered = df.withColumn("_rn", F.row_number().over(wr))
    for c in prev_last:
        numbered = numbered.withColumn(f"_lag_{c}", F.lag(c).over(wr))
    joined = numbered.join(counts, [*keys, bucket], "left")
    joined = joined.withColumn(out, (F.col("_rn") + F.col("_offset")).cast("bigint"))
    for c in prev_last:
        joined = joined.withColumn(f"{c}_prev", F.when(F.col("_rn") == 1, F.col(f"_edge_{c}"))
                                   .otherwise(F.col(f"_lag_{c}")))
    return joined.drop("_rn", "_offset", *[f"_edge_{c}" for c in prev_last], *[f"_lag_{c}" for c in prev_last])
