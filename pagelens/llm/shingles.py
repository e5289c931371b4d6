"""Exact similarity join of documents by the Jaccard similarity of their word n-grams, and its groups.

Two sets can only reach the threshold if they share an n-gram among the first few of each, in any
fixed order of all n-grams. These first few are the index; the order puts n-grams that many documents
share last, so index lists stay short. Index lists are cut into blocks by position and size, and a
pair of blocks is skipped when no pair of its sets can still overlap enough. Each set also has a short
parity sketch: where two sketches differ, so do the sets, which rules out most pairs that are merely
related before any whole set is read.

Relations between sets save the rest of the work. Equal sets are one class from the start. In each
index list, the set that has the fewest n-grams of its own is the leader, and the others are compared
with it first. A set that links with its leader takes over the leader's answers: everything the leader
is linked with is in the same group. Only pairs of an index list that these groups don't join are
compared then, so a large group of copies is never expanded into its pairs, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelens.functions.spread import join_spread, with_likely_partner, written
from pagelens.llm.text import LOWER, RangeHashes, Words, as_whole, mix, slices, unpacked, utf8

#: Counters that tell which n-grams are common, as a power of two, and the parts they are added up in.
#: They concern speed alone: results are the same in any order of n-grams.
COUNTER_BITS, COUNTER_PARTS = 23, 64
#: Positions in one block of an index list.
POSITIONS = 4
#: 64-bit numbers in a set's sketch.
SKETCH_LONGS = 8


def shingle_sets(column: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct n-grams of words, and the text of each; sorted by text and hash.

    A text with fewer words has one n-gram, the whole of it; a text without words has none.
    """
    data, offsets = utf8(column)
    data = LOWER[data]
    words = Words(data, offsets)
    ranges = RangeHashes(words.hashes(data))
    count = np.where(words.counts > 0, np.maximum(words.counts - words_each + 1, 1), 0)
    text = np.repeat(np.arange(len(count)), count)
    start = words.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    names = ranges.of(start, np.minimum(start + words_each, words.first[text + 1]))
    order = np.lexsort((names, text))
    names, text = names[order], text[order]
    new = np.append(True, (names[1:] != names[:-1]) | (text[1:] != text[:-1]))[:len(names)]
    return names[new], text[new]


def sketches(names: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """One row of ``SKETCH_LONGS`` numbers for each text: every n-gram flips one bit.

    The bits in which two sketches differ are at most the n-grams that only one of the sets has.
    """
    bits = 64 * SKETCH_LONGS
    flips = np.bincount(owner * bits + (mix(names) % np.uint64(bits)).astype(np.int64), minlength=texts * bits)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64).reshape(texts, SKETCH_LONGS)


def counted_shingles(rows: DataFrame, words_each: int) -> np.ndarray:
    """How common n-grams are among all texts, on a logarithmic scale of bytes, by the first bits of their names.

    N-grams that share a counter are taken for more common than they are. Counters are added up part by
    part in Spark; only the scale reaches the driver, and its size is fixed.
    """
    part_size = (1 << COUNTER_BITS) // COUNTER_PARTS

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in slices(batches, "_text"):
            names = shingle_sets(batch.column("_text"), words_each)[0]
            counter, times = np.unique((names >> np.uint64(64 - COUNTER_BITS)).astype(np.int32), return_counts=True)
            counts[counter] += times.astype(np.uint32)
        for part, some in enumerate(np.split(counts, COUNTER_PARTS)):
            if some.any():
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([some.tobytes()])], ["part", "counts"])

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, some in zip(batch["part"].to_pylist(), batch["counts"]):
                totals.setdefault(part, np.zeros(part_size, np.int64))
                totals[part] += np.frombuffer(some.as_buffer(), np.uint32)
        for part, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([np.minimum(8 * np.log2(1 + total), 255).astype(np.uint8).tobytes()])], ["part", "counts"])

    counted = rows.select("_text").mapInArrow(count, "part long, counts binary").repartition(COUNTER_PARTS, "part").mapInArrow(add_up, "part long, counts binary")
    scale = np.zeros((COUNTER_PARTS, part_size), np.uint8)
    for part, some in written(counted).toLocalIterator():
        scale[part] = np.frombuffer(some, np.uint8)
    return scale.ravel()


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each node's group, ``node, group``, for links ``a, b``."""
    both = written(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    groups = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("group")))
    while True:
        near = both.join(groups.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near"))
        low = groups.join(near, "node").select("node", F.least("group", "near").alias("next"), F.col("group").alias("old"))
        # Jump: a group's name is a node too, and that node may know a smaller one by now.
        jump = low.select(F.col("node").alias("next"), F.col("next").alias("far"))
        new = written(low.join(jump, "next", "left").select("node", F.least("next", F.coalesce("far", "next")).alias("group"), (F.col("old") != F.least("next", F.coalesce("far", "next"))).alias("moved")))
        groups = new.select("node", "group")
        if new.filter("moved").isEmpty():
            return groups


def _room(percent: int, size: Column, place: Column, other_size: Column, other_place: Column) -> Column:
    """Whether two sets whose first common n-gram stands at these places can still reach the threshold."""
    most = F.least(size - place, other_size - other_place)
    return most * (100 + percent) >= percent * (size + other_size)


def _alike(percent: int, size: Column, sketch: Column, other_size: Column, other_sketch: Column) -> Column:
    """Whether two sets can reach the threshold by what their sketches tell of their difference."""
    apart = sum(F.bit_count(sketch[i].bitwiseXOR(other_sketch[i])) for i in range(SKETCH_LONGS))
    return apart * (100 + percent) <= (100 - percent) * (size + other_size)


def similar_groups(docs: DataFrame, words_each: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents joined by links of at least ``percent`` Jaccard similarity.

    One row per row of ``docs``: ``_id, _row`` (see ``row_key``), the key, ``n_shingles`` (distinct
    n-grams of ``words_each`` words; letters A-Z count as a-z), ``component_id`` (smallest key
    reachable by links, itself included) and ``first`` (whether the row comes first in its group).
    A null or empty text, or one of separators only, has no n-gram and links with nothing. Equal
    texts always link, repeated rows and repeated keys too. Null keys count as largest. Sets are told
    apart by 64-bit names; billions of different sets are needed before two may share one.
    """
    rows = as_whole(docs, key, text).select("_id", "_row", "_text", F.col("_doc").getField(key).alias("_key"))
    scale = counted_shingles(rows, words_each)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            names, owner = shingle_sets(batch.column("_text"), words_each)
            n = np.bincount(owner, minlength=len(batch)).astype(np.int64)
            total = np.zeros(len(batch) + 1, np.uint64)
            before = np.concatenate([[0], np.cumsum(n)])
            total = np.concatenate([[np.uint64(0)], np.cumsum(mix(names))])
            name = mix(total[before[1:]] - total[before[:-1]] + n.astype(np.uint64))
            # Rare n-grams first, common ones after them by how common they are.
            order = np.lexsort((scale[(names >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)], owner))
            place = np.arange(len(names)) - before[owner]
            kept = n - -(-percent * n // 100) + 1
            kept[n == 0] = 0
            first = names[order][place < kept[owner]]
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)]), pa.int32()), pa.array(first.view(np.int64)))
            sketch = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * SKETCH_LONGS, pa.int32()), pa.array(sketches(names, owner, len(batch)).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_row"), batch.column("_key"), pa.array(n), pa.array(name.view(np.int64)), lists, sketch],
                                             ["_id", "_row", "_key", "n", "class", "prefix", "sketch"])

    kind = docs.schema[key].dataType.simpleString()
    indexed = written(rows.mapInArrow(index, f"_id long, _row long, _key {kind}, n long, class long, prefix array<long>, sketch array<long>"))
    filled = indexed.filter("n > 0")
    classes = filled.groupBy("class").agg(F.min(F.struct("_id", "_row")).alias("one"))
    copies = filled.groupBy("class").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    sketched = filled.groupBy("class").agg(F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    postings = copies.select("class", F.col("n").cast("int").alias("n"), F.posexplode("prefix").alias("place", "name"))
    # Counting n, which is never null, reads the same columns as the join below, so both share one shuffle of the copies.
    shared = postings.groupBy("name").agg(F.count("n").alias("sets")).filter("sets > 1").select("name")
    lists = written(postings.join(shared, "name"))

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            names, owner = shingle_sets(batch.column("_text"), words_each)
            cuts = np.searchsorted(owner, np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays([batch.column("class"), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(names.view(np.int64)))], ["class", "names"])

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs ``a, b`` that reach the threshold, by the exact intersection of their whole sets."""
        wanted = written(classes.select("class", "one.*").join(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), "class"))
        texts = with_likely_partner(rows.select("_id", "_row", "_text"), wanted, "_row")
        sets = written(texts.join(wanted, ["_id", "_row"]).mapInArrow(whole, "class long, names array<long>"))
        a, b = (sets.select(F.col("class").alias(side), F.col("names").alias(f"names_{side}")) for side in "ab")
        both = pairs.join(a, "a").join(b, "b")
        enough = F.size(F.array_intersect("names_a", "names_b")) * (100 + percent) >= percent * (F.size("names_a") + F.size("names_b"))
        return written(both.filter(enough).select("a", "b").distinct())

    # First every set against the leader of each of its lists.
    leaders = lists.groupBy("name").agg(F.min(F.struct("place", "class", "n")).alias("leader"))
    fits = _room(percent, F.col("n"), F.col("place"), F.col("leader.n"), F.col("leader.place"))
    pair = lambda x, y: [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]
    with_leader = lists.join(leaders, "name").filter((F.col("class") != F.col("leader.class")) & fits).select(*pair("class", "leader.class")).distinct()
    a, b = (sketched.select(F.col("class").alias(s), F.col("n").alias(f"n_{s}"), F.col("sketch").alias(f"sketch_{s}")) for s in "ab")
    with_leader = written(with_leader.join(a, "a").join(b, "b").filter(_alike(percent, *map(F.col, ("n_a", "sketch_a", "n_b", "sketch_b")))).select("a", "b"))
    links = linked(with_leader)
    groups = components(links)

    # Then the pairs that no group joins yet, by blocks of index lists.
    grouped = lists.join(groups.withColumnRenamed("node", "class"), "class", "left").withColumns({"group": F.coalesce("group", "class"), "block": F.expr(f"place div {POSITIONS}")})
    open_lists = grouped.groupBy("name").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low != high").select("name")
    grouped = written(grouped.join(open_lists, "name").join(sketched.select("class", "sketch"), "class"))
    blocks = grouped.groupBy("name", "group", "block").agg(F.struct(F.max(F.col("n") - F.col("place")).alias("room"), F.min("n").alias("least"), F.max("n").alias("most")).alias("has"))
    side = lambda df, s, *columns: df.select("name", F.struct("group", "block").alias(f"block_{s}"), F.struct(*columns).alias(s))
    near = written(side(blocks, "a", "group", "has").join(side(blocks, "b", "group", "has"), "name").filter(
        (F.col("a.group") < F.col("b.group")) & (F.col("a.has.most") * 100 >= percent * F.col("b.has.least")) & (F.col("b.has.most") * 100 >= percent * F.col("a.has.least"))
        & (F.least("a.has.room", "b.has.room") * (100 + percent) >= percent * (F.col("a.has.least") + F.col("b.has.least")))).select("name", "block_a", "block_b", F.col("b.has").alias("has")))
    members = [side(grouped, s, "class", "n", "place", "sketch") for s in "ab"]
    # A set meets the other block's sets only if it can reach the threshold with one of them.
    room = F.least(F.col("a.n") - F.col("a.place"), "near.has.room") * (100 + percent) >= percent * (F.col("a.n") + F.col("near.has.least"))
    sizes = (F.col("a.n") * 100 >= percent * F.col("near.has.least")) & (F.col("near.has.most") * 100 >= percent * F.col("a.n"))
    same = (F.col("near.name") == F.col("one.name")) & (F.col("near.block_a") == F.col("one.block_a"))
    near = near.alias("near").join(members[0].alias("one"), same & room & sizes).select("near.name", "near.block_b", "a")
    fits = (_room(percent, F.col("a.n"), F.col("a.place"), F.col("b.n"), F.col("b.place"))
            & _alike(percent, F.col("a.n"), F.col("a.sketch"), F.col("b.n"), F.col("b.sketch")))
    rest = near.join(members[1], ["name", "block_b"]).filter(fits).select(*pair("a.class", "b.class")).distinct()
    rest = written(rest.join(with_leader, ["a", "b"], "left_anti"))
    if not rest.isEmpty():
        groups = components(links.unionByName(linked(rest)))

    # A group's first member is found among its classes; only then do the documents learn of it.
    order = F.struct(F.col("_key").isNull(), "_id", "_row")
    members = filled.groupBy("class").agg(F.count("*").alias("copies"), F.min("_key").alias("low"), F.min(order).alias("one"))
    members = members.join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn("group", F.coalesce("group", "class"))
    members = written(members)
    heads = members.groupBy("group").agg(F.min("low").alias("head"), F.min("one").alias("one"))
    answers = written(members.select("class", "group", "copies").join(heads, "group").drop("group"))
    found = join_spread(filled, answers, ["class"], "copies", ["_id", "_row"])
    shown = lambda df, component, first: df.select("_id", "_row", F.col("_key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), first.alias("first"))
    # Documents without n-grams are groups of their own.
    return shown(found, F.col("head"), order == F.col("one")).unionByName(shown(indexed.filter("n = 0"), F.col("_key"), F.lit(True)))


def keep_first_of_groups(docs: DataFrame, words_each: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that come first in their group of similar documents; repeated rows once."""
    rows = as_whole(docs, key, text)
    later = similar_groups(docs, words_each, percent, key, text).filter(F.col("first") & (F.col("n_shingles") > 0)).select("_id", "_row").distinct()
    empty = F.trim(F.translate(F.coalesce("_text", F.lit("")), "\t\n\x0b\f\r", "     ")) == ""
    kept = rows.filter(~empty).join(later, ["_id", "_row"], "left_semi")
    once = Window.partitionBy("_id", "_row").orderBy("_id")
    kept = kept.withColumn("_copy", F.row_number().over(once)).filter("_copy = 1")
    return kept.select(*unpacked(docs, text)).unionByName(rows.filter(empty).select(*unpacked(docs, text)))
