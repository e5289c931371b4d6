"""Category graphs: every path from a node up to a chosen root."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.session import checkpoint_dir


def category_paths(edges: DataFrame, nodes: DataFrame, roots: list[int], max_depth: int = 20,
                   checkpoint_every: int = 4) -> DataFrame:
    """All paths from each node up to a root through ``edges`` (child, parent).

    Paths grow one level per round by joining their last node with the edge
    table (a frontier join); a path never repeats a node, so cycles stop, and
    no path is longer than ``max_depth`` steps. Finished paths are collected
    per round. Every few rounds the frontier is checkpointed to the session's
    checkpoint folder so the plan does not grow with the depth.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    is_root = F.col("last").isin([int(r) for r in roots])
    frontier = nodes.select(F.col("node").cast("bigint").alias("node"),
                            F.array(F.col("node").cast("bigint")).alias("path"),
                            F.col("node").cast("bigint").alias("last"))
    done = []
    e = edges.select(F.col("child").cast("bigint").alias("last"), F.col("parent").cast("bigint").alias("parent"))
    for step in range(max_depth + 1):
        done.append(frontier.filter(is_root))
        if step == max_depth:
            break
        frontier = (frontier.filter(~is_root).join(e, "last")
                    .filter(~F.array_contains("path", F.col("parent")))
                    .select("node", F.concat("path", F.array("parent")).alias("path"), F.col("parent").alias("last")))
        if (step + 1) % checkpoint_every == 0:
            frontier = frontier.checkpoint()
        if frontier.isEmpty():
            break
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out.select("node", F.col("last").alias("root"), (F.size("path") - 1).cast("int").alias("depth"), "path")


def part_category_graph(part: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stand-in category graph from the part table: parents key div 7 and, for multiples of 11, key div 5."""
    k = F.col("p_partkey")
    nodes = part.select(k.alias("node"))
    edges = part.filter(k >= 7).select(k.alias("child"), F.explode(F.array_compact(F.array(
        F.floor(k / 7).cast("bigint"), F.when(k % 11 == 0, F.floor(k / 5).cast("bigint"))))).alias("parent"))
    return nodes, edges
