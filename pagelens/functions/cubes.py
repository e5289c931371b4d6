"""Time-bucketed rollups that can be compacted again: sums, counts and distinct-count summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Registers of a distinct-count summary, as a power of two: its estimates are off by 0.4 % on average.
PRECISION = 16


def rollup_cube(df: DataFrame, time_col: str, grain: str, dims: list[str], measures: dict[str, str], distinct: dict[str, str] | None = None) -> DataFrame:
    """Truncate ``time_col`` to ``grain`` (minute, hour, day, week, month, year) and aggregate per dimensions.

    ``measures`` maps an output name to 'count' or to the column to sum. ``distinct`` maps an output name
    to a column whose different values are summarised; a binary column is taken as such summaries, which
    are merged. Applying the rollup again with a coarser grain or fewer dimensions compacts a finer cube;
    a value that occurs in several of its rows still counts once. ``F.hll_sketch_estimate`` gives the number.
    """
    aggs: list[Column] = []
    for name, how in measures.items():
        aggs.append(F.count(F.lit(1)).alias(name) if how == "count" else F.sum(how).alias(name))
    for name, column in (distinct or {}).items():
        merge = df.schema[column].dataType.typeName() == "binary"
        aggs.append((F.hll_union_agg(column) if merge else F.hll_sketch_agg(column, PRECISION)).alias(name))
    return df.groupBy(F.date_trunc(grain, F.col(time_col)).alias(time_col), *dims).agg(*aggs)
