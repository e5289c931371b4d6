"""Tie-safe top lists, ordered JSON lists and labelled grouping sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_tie_safe(df: DataFrame, partition_cols: list[str], value_col: str, n: int,
                   rank_col: str = "rank") -> DataFrame:
    """Keep the rows of each partition that fit in a top-``n`` list without splitting a tie.

    rank = 1 + rows with a larger value. A row is kept iff
    ``rank + ties - 1 <= n``, where ``ties`` counts rows with its value, so a tie
    group that would cross the cut is dropped whole. The cut is found from the
    number of rows per value, so a huge tie group is only counted and never
    meets in one task; at most ``n`` values of each partition remain to select rows.
    """
    keys = [*partition_cols, value_col]
    counts = df.groupBy(*[F.col(c).alias(f"_cut_{c}") for c in keys]).agg(F.count(F.lit(1)).alias("_ties"))
    w = Window.partitionBy(*[f"_cut_{c}" for c in partition_cols]).orderBy(F.col(f"_cut_{value_col}").desc())
    # A value outside the n largest can't fit; Spark drops those before the windows' shuffle (WindowGroupLimit).
    largest = counts.withColumn("_place", F.row_number().over(w)).filter(F.col("_place") <= n).drop("_place")
    cut = (largest.withColumn("_upto", F.sum("_ties").over(w)).filter(F.col("_upto") <= n)
           .withColumn(rank_col, (F.col("_upto") - F.col("_ties") + 1).cast("int")).drop("_upto", "_ties"))
    same = [F.col(c).eqNullSafe(F.col(f"_cut_{c}")) for c in keys]
    return df.join(cut, same).select(*df.columns, rank_col)


def top_n_rows(df: DataFrame, partition_cols: list[str], order: list[Column], n: int,
               rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each partition by ``order`` (row numbers)."""
    w = Window.partitionBy(*partition_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def json_list(df: DataFrame, key_cols: list[str], item_cols: list[str], sort_cols: list[str],
              out_col: str = "items") -> DataFrame:
    """One JSON array per key, items ordered by ``sort_cols``.

    Lists come from already bounded top-n rows, so each collected list has a
    known size limit.
    """
    item = F.struct(*[F.col(c) for c in sort_cols], F.struct(*[F.col(c) for c in item_cols]).alias("_item"))
    return (df.groupBy(*key_cols)
            .agg(F.array_sort(F.collect_list(item)).alias("_items"))
            .select(*key_cols, F.to_json(F.transform("_items", lambda x: x["_item"])).alias(out_col)))


def labelled_grouping_sets(df: DataFrame, fixed: list[str], dims: dict[str, str], sets: list[list[str]],
                           aggs: list[Column]) -> DataFrame:
    """Aggregate over grouping sets, labelling left-out dimensions.

    ``dims`` maps a dimension to the label used when it is totalled (for
    example ``all-access``). ``grouping()`` tells a total from a real NULL, so a
    NULL in the data stays NULL. Additive measures should be pre-aggregated by
    the caller; Spark's Expand then multiplies only the reduced rows.
    """
    dim_names = list(dims)
    grouping_sets = [[F.col(c) for c in fixed] + [F.col(d) for d in s] for s in sets]
    grouped = df.groupingSets(grouping_sets, *[F.col(c) for c in fixed + dim_names])
    out = grouped.agg(*aggs, *[F.grouping(d).alias(f"_g_{d}") for d in dim_names])
    for d, label in dims.items():
        out = out.withColumn(d, F.when(F.col(f"_g_{d}") == 1, F.lit(label)).otherwise(F.col(d)))
    return out.drop(*[f"_g_{d}" for d in dim_names])


def all_subsets(items: list[str]) -> list[list[str]]:
    out: list[list[str]] = [[]]
    for it in items:
        out = out + [s + [it] for s in out]
    return out
