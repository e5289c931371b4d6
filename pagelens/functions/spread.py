"""Intermediate tables in shared storage, and joins that deal frequent keys over many tasks."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.session import checkpoint_dir

#: Spark's setting to drop a query's shuffle files once it has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The same rows, read back from a table in the shared checkpoint folder.

    Later steps then neither repeat the work nor lose it with an executor, and the shuffle files that
    led to the rows are dropped at once. Steps that need the rows of one value of ``by`` read only those.
    """
    spark = df.sparkSession
    path, before = f"{checkpoint_dir(spark)}/{uuid4().hex}", spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.partitionBy(*by or []).parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path).select(*[F.col(f"`{c}`") for c in df.columns])


#: A key that holds more than one row in this many is dealt over several tasks.
SPREAD = 1000


def join_spread(rows: DataFrame, answers: DataFrame, keys: list[str], copies: str, by: list[str]) -> DataFrame:
    """Inner join of ``rows`` with ``answers``, one row per key, in which frequent keys don't end up in one task.

    ``answers`` is a written table whose column ``copies`` counts the key's rows. A frequent key gets parts
    in proportion to its rows; the columns ``by`` choose a row's part. At most ``SPREAD`` keys can be
    frequent, so their list is broadcast.
    """
    total = max(answers.agg(F.sum(copies)).first()[0] or 0, 1)
    dealt = answers.withColumn("_parts", F.expr(f"{copies} * {SPREAD}L div {total}L + 1")).drop(copies)
    frequent = F.broadcast(dealt.filter("_parts > 1").select(*keys, "_parts"))
    spread = rows.join(frequent, keys, "left").withColumn("_part", F.coalesce(F.pmod(F.xxhash64(*by), "_parts"), F.lit(0))).drop("_parts")
    dealt = dealt.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).drop("_parts")
    return spread.join(dealt, [*keys, "_part"]).drop("_part")


#: Numbers of 64 bits in which ``with_likely_partner`` marks keys. They bound what is broadcast: some 20 MB for any number of keys.
MARKS = 1 << 19


def with_likely_partner(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows that may have a partner in ``wanted``, to be joined with it next; ``key`` is a 64-bit hash in both.

    Wide rows without a partner are so dropped before the join shuffles them. Every key of ``wanted`` sets one bit,
    and rows whose bit is set stay: all that have a partner, and a few more, the more keys there are.
    """
    place = F.expr(f"pmod({key}, {MARKS}L)")
    bit = F.expr(f"shiftleft(1L, cast(pmod({key} div {MARKS}L, 64) as int))")
    marks = wanted.groupBy(place.alias("_place")).agg(F.bit_or(bit).alias("_bits"))
    return rows.join(F.broadcast(marks), (place == F.col("_place")) & (F.col("_bits").bitwiseAND(bit) != 0), "left_semi")
