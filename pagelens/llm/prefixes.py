"""The tree of shared beginnings of conversations, built from blocks of turns.

Conversations that begin alike can share what is computed for their common turns. Every distinct
beginning is a node; the conversations that start with it are its members.

Turns are hashed in blocks of fixed length first. A block's name covers all turns up to its end, so
conversations with equal names are equal so far, and thousands of copies become one class. Only where a
class is followed by several different blocks do single turns matter: there the turns of each class are
compared one by one. Where it is followed by one block only, all members pass through all of its turns.

Sums over subtrees need no walk through the tree. Every node belongs to its smallest member, and a
conversation's nodes are always the last ones on its path. So each node's value is passed up along the
path of the conversation that owns it, as running sums, and added up where these paths meet.

Names are 128 bits long and combine the turns' hashes by exclusive or, each with its place, so parts of
a conversation can be hashed on different machines. No step gathers a conversation or a node's members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelens.functions.positions import running_position
from pagelens.functions.spread import join_spread, written

#: Turns in a block; rows of a conversation that one window handles; keys in one piece of a list.
BLOCK, PAGE, PIECE = 4, 1024, 1 << 16
NAME = ["depth", "x1", "x2"]
ABOVE = ["above_depth", "above_x1", "above_x2"]


def running(rows: DataFrame, order: str, columns: list[str], total: Callable[[str], Column], both: Callable[[Column, Column], Column]) -> DataFrame:
    """``columns`` totalled over all rows of the conversation up to each row, in the integer ``order``."""
    rows = rows.withColumn("page", F.expr(f"{order} div {PAGE}"))
    earlier = Window.partitionBy("conv").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    pages = rows.groupBy("conv", "page").agg(*[total(c).alias(c) for c in columns])
    pages = pages.select("conv", "page", *[F.coalesce(total(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in columns])
    here = Window.partitionBy("conv", "page").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumns({c: total(c).over(here) for c in columns}).join(pages, ["conv", "page"])
    return found.withColumns({c: both(F.col(c), F.col(f"before_{c}")) for c in columns}).drop("page", *[f"before_{c}" for c in columns])


def blocks_of_turns(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation and block: ``conv, block``, the name of all turns up to its end, and its turns."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    hashed = turns.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv"), F.col(turn).alias("turn"), F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), text, role).alias("h2"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    placed = running_position(hashed.withColumn("page", F.coalesce(F.floor(F.col("turn") / PAGE), F.lit(-(1 << 62)))), ["conv"], "page", ["turn", "h1", "h2"], "depth")
    placed = placed.select("conv", "depth", F.xxhash64("depth", "h1", "h2").alias("x1"), F.xxhash64("h2", "depth", "h1").alias("x2"), "words")
    blocks = placed.groupBy("conv", F.expr(f"(depth - 1) div {BLOCK}").alias("block")).agg(
        F.max("depth").alias("depth"), F.bit_xor("x1").alias("x1"), F.bit_xor("x2").alias("x2"), F.array_sort(F.collect_list(F.struct(*NAME, "words"))).alias("turns"))
    return written(running(blocks, "block", ["x1", "x2"], F.bit_xor, lambda a, b: a.bitwiseXOR(b)))


def _before_turn(number: Column | int, x: str) -> Column:
    """Part ``x`` of the name of all turns before the block's turn of this number: later ones are taken out again."""
    return F.aggregate(F.slice("turns", number, F.size("turns")), F.col(x), lambda name, turn: name.bitwiseXOR(turn[x]))


def _each_turn(blocks: DataFrame, *columns: str) -> DataFrame:
    """One row per turn of each block: the node it leads to, the node above, and the words of the turn."""
    nodes = F.transform("turns", lambda t, i: F.struct(t["depth"].alias("depth"), _before_turn(i + 2, "x1").alias("x1"), _before_turn(i + 2, "x2").alias("x2"),
                                                       (t["depth"] - 1).alias("above_depth"), _before_turn(i + 1, "x1").alias("above_x1"), _before_turn(i + 1, "x2").alias("above_x2"), t["words"].alias("words")))
    return blocks.select(*columns, F.explode(nodes).alias("node")).select(*columns, "node.*")


def prefix_nodes(blocks: DataFrame) -> DataFrame:
    """All distinct beginnings of one turn or more: name, name above, ``words``, ``members`` and ``conv`` (smallest member)."""
    classes = written(blocks.groupBy(*NAME).agg(F.count("*").alias("members"), F.min("conv").alias("conv"), F.first("turns").alias("turns"))
                      .withColumns({"above_depth": F.col("turns")[0]["depth"] - 1, "above_x1": _before_turn(1, "x1"), "above_x2": _before_turn(1, "x2")}))
    siblings = written(classes.groupBy(*ABOVE).agg(F.count("*").alias("copies"), (F.count("*") == 1).alias("alone")))
    classes = join_spread(classes, siblings, ABOVE, "copies", ["x1"]).drop(*ABOVE)
    columns = ["conv", "members"]
    alone = _each_turn(classes.filter("alone"), *columns)
    apart = _each_turn(classes.filter("not alone"), *columns).groupBy(*NAME, *ABOVE).agg(F.min("conv").alias("conv"), F.sum("members").alias("members"), F.first("words").alias("words"))
    return alone.unionByName(apart)


def prefix_tree(turns: DataFrame, everyone: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node where each conversation ends.

    Nodes are named by ``conv_id`` (the smallest member) and ``depth`` (number of turns); the root has
    depth 0 and all conversations as members. Further columns: ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in the subtree, itself included) and
    ``saved_tokens`` (words that members after the first need not compute again, over the subtree).
    The second table has ``end`` (a conversation) and its node's ``conv_id`` and ``depth``.

    Turns are ordered by number, null first; among equal numbers a hash of role and text decides. Null
    roles and texts are empty, and repeated rows are turns of their own. Turns without a conversation
    key are ignored. ``everyone`` may list all conversations, also those without turns, which end at the
    root. Without conversations there are no nodes. Other columns are ignored.
    """
    blocks = blocks_of_turns(turns, key, turn, role, text)
    convs = blocks.select("conv") if everyone is None else blocks.select("conv").unionByName(everyone.select(F.col(key).cast("long").alias("conv")).filter("conv is not null"))
    convs = written(convs.distinct())
    zero = F.lit(0).cast("long")
    root = convs.agg(F.min("conv").alias("conv"), F.count("*").alias("members")).filter("members > 0").select(
        *[zero.alias(c) for c in NAME], *[F.lit(None).cast("long").alias(c) for c in ABOVE], "conv", "members", zero.alias("words"))
    nodes = written(prefix_nodes(blocks).unionByName(root))

    children = nodes.filter("depth > 0").groupBy(*[F.col(a).alias(n) for a, n in zip(ABOVE, NAME)]).agg(F.count("*").alias("children"))
    nodes = written(nodes.join(children, NAME, "left").withColumns({"children": F.coalesce("children", zero), "saved": (F.col("members") - 1) * F.col("words")}))
    parents = nodes.filter("children > 0").select(*[F.col(n).alias(a) for a, n in zip(ABOVE, NAME)], F.col("conv").alias("parent"), F.col("children").alias("copies"))
    shown = ["conv", "parent", *NAME, "members", "children"]
    with_parent = join_spread(nodes.filter("depth > 0"), written(parents), ABOVE, "copies", ["x1"]).select(*shown)
    with_parent = with_parent.unionByName(nodes.filter("depth = 0").withColumn("parent", F.lit(None).cast("long")).select(*shown))

    owners = nodes.select("conv").distinct()
    paths = _each_turn(blocks.join(owners, "conv", "left_semi"), "conv").select("conv", *NAME).unionByName(owners.select("conv", *[zero.alias(c) for c in NAME]))
    values = nodes.select("conv", "depth", "saved", (F.col("children") == 0).cast("long").alias("leaves"))
    valued = paths.join(values, ["conv", "depth"], "left").fillna(0, ["saved", "leaves"]).withColumn("up", -F.col("depth"))
    sums = running(valued, "up", ["saved", "leaves"], F.sum, lambda a, b: a + b).groupBy(*NAME).agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    tree = with_parent.join(sums, NAME).select(F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), F.col("members").alias("n_convs"),
                                              F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))

    last = blocks.groupBy(F.col("conv").alias("end")).agg(F.max(F.struct(*NAME)).alias("last"))
    last = written(convs.withColumnRenamed("conv", "end").join(last, "end", "left").select("end", *[F.coalesce(F.col("last")[c], zero).alias(c) for c in NAME]))
    copies = last.groupBy(*NAME).agg(F.count("*").alias("copies"))
    ends = join_spread(last, written(nodes.select(*NAME, "conv").join(copies, NAME)), NAME, "copies", ["end"])
    return tree, ends.select("end", F.col("conv").alias("conv_id"), "depth")


def list_digests(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """SHA-256 of each key's distinct whole numbers ``value``, ascending and joined by commas: ``*keys, sha256``.

    Lists are joined piece by piece, each with a bounded range of numbers. The digest reads a key's
    pieces one after the other, so a list may be longer than a task's memory. ``keys`` are whole numbers.
    """
    piece = F.array_join(F.transform(F.array_sort(F.collect_set(value)), lambda v: v.cast("string")), ",").alias("piece")
    pieces = rows.groupBy(*keys, F.floor(F.col(value) / PIECE).alias("place")).agg(piece)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        result = lambda: pa.RecordBatch.from_arrays([*[pa.array([k], pa.int64()) for k in current], pa.array([state.hexdigest()])], [*keys, "sha256"])
        for batch in batches:
            done = []
            for *key, text in zip(*[batch.column(c).to_pylist() for c in (*keys, "piece")]):
                if key != current:
                    if state:
                        done.append(result())
                    current, state = key, hashlib.sha256(text.encode())
                else:
                    state.update(b"," + text.encode())
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
        if state:
            yield result()

    ordered = pieces.repartition(*keys).sortWithinPartitions(*keys, "place").select(*keys, "piece")
    return ordered.mapInArrow(digest, ", ".join(f"{k} long" for k in keys) + ", sha256 string")
