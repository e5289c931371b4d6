"""Phrases whose words occur together more often than apart, counted exactly over all texts.

Nearly all word sequences of a large corpus are rare, so counting them all by name would shuffle
mostly useless strings. A first pass therefore looks for the frequent ones by short hashes. Each block
of texts counts its sequences and sends every hash partition its share of them. There the counts of all
blocks are merged into a Misra-Gries summary, which keeps a bounded number of counters and lowers all of
them when there are too many. Its capacity exceeds the partition's number of sequences divided by the
threshold, so no frequent sequence is ever lost; a few rare ones may stay.

Each block then learns which of its own sequences are left, and a second pass counts those exactly, by
their words. No list of phrases is collected or broadcast: what a block gets back is at most what it sent.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelens.functions.spread import join_spread, written
from pagelens.llm.text import LOWER, RangeHashes, Words, byte_hashes, joined, mix, slices, strings, utf8

#: Marks and line breaks that no phrase reaches across; words end there and at blanks and tabs.
MARKS = np.zeros(256, bool)
MARKS[[*b".,;:!?\n\x0b\x0c\r"]] = True
ENDS_WORD = MARKS.copy()
ENDS_WORD[[0x20, 0x09]] = True
#: Bytes of text in a block, and for each hash partition.
BLOCK_BYTES, PART_BYTES = 1 << 21, 1 << 23
#: The group of texts without one.
UNKNOWN = "und"


class Sequences:
    """All word sequences of up to ``longest`` words of a block of texts, and their names."""

    def __init__(self, groups: pa.Array, texts: pa.Array, longest: int):
        data, offsets = utf8(texts)
        self.data = np.append(LOWER[data], np.uint8(0x20))
        self.words = Words(self.data[:-1], offsets, ENDS_WORD)
        self.document = self.words.documents()
        piece = np.cumsum(MARKS[self.data])[self.words.starts] if len(self.document) else self.document
        ranges = RangeHashes(self.words.hashes(self.data[:-1]))
        letters, cuts = utf8(groups)
        group = byte_hashes(letters).of(cuts[:-1], cuts[1:])
        # Filled in place: these are by far the largest arrays of a task.
        room = longest * len(self.document)
        self.first, self.size, self.names, used = np.empty(room, np.int32), np.empty(room, np.uint8), np.empty(room, np.uint64), 0
        for n in range(1, longest + 1):
            at = np.arange(len(self.document) - n + 1)
            at = at[(self.document[n - 1:] == self.document[at]) & (piece[n - 1:] == piece[at])] if len(at) else at
            new = slice(used, used := used + len(at))
            self.first[new], self.size[new], self.names[new] = at, n, mix(ranges.of(at, at + n) + group[self.document[at]])
        self.first, self.size, self.names = self.first[:used], self.size[:used], self.names[:used]

    def phrases(self, chosen: np.ndarray) -> pa.Array:
        """The words of the chosen sequences, joined by one blank."""
        size = self.size[chosen].astype(np.int64)
        before = np.cumsum(size) - size
        word = np.repeat(self.first[chosen] - before, size) + np.arange(size.sum())
        ends = self.words.ends[word] + 1
        ends[before + size - 1] -= 1
        lengths = ends - self.words.starts[word]
        data = joined(np.where(self.data == 0x09, np.uint8(0x20), self.data), self.words.starts[word], ends)
        return strings(data, np.append(0, np.cumsum(lengths))[np.append(before, len(word))])


def placed(names: np.ndarray, parts: int) -> np.ndarray:
    """A name's hash partition in the upper half, and in the lower half a short name that is used there."""
    return ((names >> np.uint64(32)) * np.uint64(parts) & np.uint64(0xFFFFFFFF00000000)) | names & np.uint64(0xFFFFFFFF)


class Summary:
    """Misra-Gries counters: a name's true count is at least its counter, and at most ``lowered`` more."""

    def __init__(self, capacity: int):
        self.capacity, self.lowered = capacity, 0
        self.names, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def merge(self, names: np.ndarray, counts: np.ndarray) -> None:
        """Add the counters of other summaries; names may repeat."""
        self.names, where = np.unique(np.concatenate([self.names, names]), return_inverse=True)
        self.counts = np.bincount(where, np.concatenate([self.counts, counts]), len(self.names)).astype(np.int64)
        if len(self.names) > self.capacity:
            most = np.partition(self.counts, len(self.counts) - self.capacity - 1)[len(self.counts) - self.capacity - 1]
            self.lowered += int(most)
            left = self.counts > most
            self.names, self.counts = self.names[left], self.counts[left] - most

    def possible(self, least: int) -> np.ndarray:
        """All names that can have occurred ``least`` times, in order."""
        return self.names[self.counts + self.lowered >= least]


def _rows(column: pa.ChunkedArray | pa.Array, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), kind) for value in column]


def frequent_sequences(docs: DataFrame, group: str, text: str, longest: int, least: int) -> DataFrame:
    """Exact counts of all sequences of up to ``longest`` words that occur ``least`` times in their group.

    Columns ``group, phrase, size, a``. The empty phrase, of size 0, counts all words of its group.
    """
    rows = docs.select(F.coalesce(F.col(group).cast("string"), F.lit(UNKNOWN)).alias("group"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(batch), block)), *batch.columns], ["block", "group", "text"])
            block += 1

    blocks = written(rows.mapInArrow(number, "block long, group string, text string"))
    parts = max(1, math.ceil((blocks.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PART_BYTES))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch["block"].to_numpy()
            starts = np.append(np.flatnonzero(np.diff(numbers, prepend=-1)), len(numbers))
            for begin, end in zip(starts[:-1], starts[1:]):  # a block that lies in two batches sends two parts
                some = batch.slice(begin, end - begin)
                names = placed(Sequences(some["group"], some["text"], longest).names, parts)
                names.sort()
                new = np.flatnonzero(np.append(True, names[1:] != names[:-1])[:len(names)])
                counts, names = np.diff(np.append(new, len(names))).astype(np.uint32), names[new]
                part = (names >> np.uint64(32)).astype(np.int32)
                cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
                piece = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]]), pa.array(np.full(len(cuts) - 1, numbers[begin])), piece(names.astype(np.uint32)), piece(counts)],
                                                 ["part", "block", "names", "counts"])

    def sift(table: pa.Table) -> pa.Table:
        names, counts = _rows(table["names"], np.uint32), _rows(table["counts"], np.uint32)
        summary = Summary(sum(int(c.sum()) for c in counts) // least + 1)
        begin, waiting = 0, 0
        for i, some in enumerate(names):  # merge as many counters at once as the summary can hold
            waiting += len(some)
            if waiting >= summary.capacity or i == len(names) - 1:
                summary.merge(np.concatenate(names[begin:i + 1]), np.concatenate(counts[begin:i + 1]).astype(np.int64))
                begin, waiting = i + 1, 0
        left = summary.possible(least)
        kept = [some[left[np.minimum(np.searchsorted(left, some), len(left) - 1)] == some] if len(left) else some[:0] for some in names]
        back = pa.table({"block": table["block"], "part": table["part"], "names": pa.array([k.tobytes() for k in kept], pa.binary())})
        return back.filter(pa.array([len(k) > 0 for k in kept], pa.bool_()))

    def recount(texts: pa.Table, left: pa.Table) -> pa.Table:
        groups = texts["group"].combine_chunks()
        found = Sequences(groups, texts["text"].combine_chunks(), longest)
        wanted = [np.uint64(part) << np.uint64(32) | some.astype(np.uint64) for part, some in zip(left["part"].to_pylist(), _rows(left["names"], np.uint32))]
        wanted = np.sort(np.concatenate([*wanted, placed(found.names[:0], parts)]))
        names = placed(found.names, parts)
        kept = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, names), len(wanted) - 1)] == names) if len(wanted) else np.zeros(0, np.int64)
        _, one, counts = np.unique(found.names[kept], return_index=True, return_counts=True)
        one = kept[one]
        phrases = pa.table({"group": groups.take(pa.array(found.document[found.first[one]])), "phrase": found.phrases(one), "size": found.size[one].astype(np.int32), "a": counts})
        words = pa.table({"group": groups, "a": found.words.counts}).group_by("group").aggregate([("a", "sum")])
        nothing = pa.array([""] * len(words)), pa.array([0] * len(words), pa.int32())
        return pa.concat_tables([phrases, pa.table([words["group"], *nothing, words["a_sum"]], phrases.schema)])

    counted = blocks.mapInArrow(count, "part int, block long, names binary, counts binary")
    sifted = written(counted.groupBy("part").applyInArrow(sift, "block long, part int, names binary"))
    again = blocks.groupBy("block").cogroup(sifted.groupBy("block")).applyInArrow(recount, "group string, phrase string, size int, a long")
    exact = again.groupBy("group", "phrase", "size").agg(F.sum("a").alias("a"))
    return written(exact.filter((F.col("size") == 0) | (F.col("a") >= least)))


def _exact(value: Column | int) -> Column:
    """A number that products beyond 64 bits still fit."""
    return (value if isinstance(value, Column) else F.lit(value)).cast("decimal(19,0)")


def mine_phrases(docs: DataFrame, longest: int = 4, least: int = 30, best: int = 2000, covered: int = 80, group: str = "lang", text: str = "text") -> DataFrame:
    """The ``best`` phrases of each group of texts, by how firmly their words belong together.

    A phrase has 2 to ``longest`` words and occurs ``least`` times in its group at least. Its score is
    2,000,000 times its count, divided by the summed counts of its two parts, at the cut where that is
    lowest (of equal ones, the first). A phrase goes if a longer one contains it and has ``covered``
    percent of its count or more. Returns the group, ``rank, phrase, a`` (its count), ``l, r`` (counts of
    the parts), ``n`` (all words of the group) and ``score``; ties go to the higher count, then to the
    smaller phrase.

    Letters A-Z count as a-z. Words end at blanks, tabs, line breaks and ``.,;:!?``, and phrases reach
    across blanks and tabs only. Texts without a group form the group ``und``; null and empty texts have
    no words; repeated rows count again; an empty table has no phrases. Other columns are ignored.
    """
    counts = frequent_sequences(docs, group, text, longest, least)
    phrases = counts.filter("size > 1")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    # A common word is part of many phrases, so their rows are dealt over many tasks.
    asked = cuts.select("group", F.explode(F.array("left", "right")).alias("phrase")).groupBy("group", "phrase").agg(F.count("*").alias("copies"))
    known = written(counts.filter("size > 0").join(asked, ["group", "phrase"]).select("group", "phrase", "a", "copies"))
    for side, name in (("left", "l"), ("right", "r")):
        answers = known.select("group", F.col("phrase").alias(side), F.col("a").alias(name), "copies")
        cuts = join_spread(cuts, answers, ["group", side], "copies", ["phrase", "k"])
    score = (_exact(2_000_000) * _exact(F.col("a"))).alias("x")
    cuts = cuts.select("group", "phrase", "a", "k", "l", "r", score, (_exact(F.col("l")) + _exact(F.col("r"))).alias("y")).withColumn("score", F.expr("x div y"))
    scored = cuts.groupBy("group", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> array_join(slice(split(phrase, ' '), i, n), ' '))))")
    longer = phrases.filter("size > 2").select("group", "a", F.explode(inner).alias("phrase")).groupBy("group", "phrase").agg(F.max("a").alias("longer"))
    alone = scored.join(longer, ["group", "phrase"], "left").filter(F.col("longer").isNull() | (_exact(100) * _exact(F.col("longer")) < _exact(covered) * _exact(F.col("a"))))

    order = Window.partitionBy("group").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    first = alone.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    totals = counts.filter("size = 0").select("group", F.col("a").alias("n"))
    return first.join(totals, "group").select(F.col("group").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score"))
