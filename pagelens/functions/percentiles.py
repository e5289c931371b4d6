"""Exact nearest-rank percentiles computed without sending a whole group to one task.

Equal values are counted first, so a value that most rows share is one row.
Each group's distinct values are split into ordered buckets whose edges come
from an approximate quantile sketch (bounded memory per group). Adding the
counts per bucket gives, through a window over the few hundred buckets of a
group, how many values lie below each bucket; the bucket that holds a wanted
rank is then the only one whose values are sorted, and it holds about one of
``buckets`` equal parts of the distinct values. The answer is exact: the sketch only decides where buckets split.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _check(p: float) -> float:
    if not 0 < p <= 1 or math.isnan(p):
        raise ValueError("percentile must be in (0, 1]")
    return p


def nearest_rank(df: DataFrame, keys: list[str], value: str, ps: dict[str, float], buckets: int = 256) -> DataFrame:
    """Per group, the value at position ceil(p * n) of the ascending values, for each name -> p in ``ps``.

    NULL values are ignored; groups with no values are absent.
    """
    for p in ps.values():
        _check(p)
    vals = df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    vals = vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_times"))
    probs = [i / buckets for i in range(1, buckets)]
    edges = vals.groupBy(*keys).agg(F.percentile_approx("_v", probs, 10000).alias("_edges"))
    # Bucket id = number of distinct edges strictly below the value; order-preserving by construction.
    tagged = (vals.join(edges, keys)
              .withColumn("_b", F.size(F.filter(F.array_distinct("_edges"), lambda e: e < F.col("_v")))))
    counts = tagged.groupBy(*keys, "_b").agg(F.sum("_times").alias("_c"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    counts = (counts.withColumn("_below", F.coalesce(F.sum("_c").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                                                     F.lit(0)))
              .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys))))
    targets = counts.select(*keys, "_b", "_below", "_c", "_n", F.explode(F.array(*[
        F.struct(F.lit(name).alias("_name"), F.greatest(F.ceil(F.col("_n") * F.lit(p)), F.lit(1)).alias("_rank"))
        for name, p in ps.items()])).alias("_t"))
    targets = targets.filter((F.col("_t._rank") > F.col("_below")) & (F.col("_t._rank") <= F.col("_below") + F.col("_c")))
    targets = targets.select(*keys, "_b", "_below", F.col("_t._name").alias("_name"), F.col("_t._rank").alias("_rank"))
    inside = tagged.join(targets.select(*keys, "_b").distinct(), [*keys, "_b"])
    wv = Window.partitionBy(*keys, "_b").orderBy("_v")
    ranked = inside.withColumn("_upto", F.sum("_times").over(wv))
    picked = ranked.join(targets, [*keys, "_b"]).filter(
        (F.col("_rank") - F.col("_below")).between(F.col("_upto") - F.col("_times") + 1, F.col("_upto")))
    return picked.groupBy(*keys).pivot("_name", list(ps)).agg(F.first("_v"))
