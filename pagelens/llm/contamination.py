"""Benchmark passages inside documents, found by Wu-Manber search for many patterns at once.

The patterns are all runs of a fixed number of words of the benchmark's items, and shorter items as a
whole. The search looks at the last words of a place where a run could end. A shift table says how far
the nearest such place can be, given these words, so most words of a clean text are never looked at.
Where the shift is zero, a hash of the words at the end of the run, joined with one of those at its
start, selects the bucket of patterns to test, and comparing the words themselves confirms them.

The benchmark is searched for in blocks of bounded size, so it may be larger than a task's memory.
Every text is cut into lanes of equal length that advance together, as numpy arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelens.llm.text import LOWER, RangeHashes, Words, as_whole, joined, mix, slices, utf8

#: Every ASCII byte but digits and letters separates words; all other characters belong to words.
SEPARATES = np.arange(256) < 0x80
SEPARATES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False
#: Words that the shift table knows together, and places in a lane.
LOOK, LANE = 3, 256
#: Benchmark text that is searched for at once. A longer item stands alone.
BLOCK_BYTES = 1 << 22
_EIGHT = np.array([(1 << 8 * n) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Text:
    """Words of several texts, in lower case, hashed only where a search looks at them."""

    def __init__(self, column: pa.Array):
        data, self.offsets = utf8(column)
        self.data = np.concatenate([LOWER[data], np.zeros(8, np.uint8)])
        self.words = Words(self.data[:len(data)], self.offsets, SEPARATES)
        self.eight = np.ndarray(len(data) + 1, np.dtype("<u8"), self.data, strides=(1,))

    def run(self, first: np.ndarray, count: int) -> np.ndarray:
        """Hash of the ``count`` words from each of the words ``first``, by their length and outer bytes."""
        name = np.zeros(len(first), np.uint64)
        for at in (first + i for i in range(count)):
            start, end = self.words.starts[at], self.words.ends[at]
            size = end - start
            head, tail = self.eight[start] & _EIGHT[np.minimum(size, 8)], self.eight[np.where(size > 8, end - 8, start)]
            tail = np.where(size > 8, tail, np.uint64(0))
            name = mix((name + head) * _STEP + tail + size.astype(np.uint64))
        return name


class WindowSearch:
    """Finds the given windows of ``size`` words: words ``first`` to ``first + size`` of ``source``."""

    def __init__(self, source: Text, first: np.ndarray, size: int):
        self.source, self.size, self.look = source, size, min(LOOK, size)
        bits = max(12, int(len(first) * size).bit_length() + 3)
        self.down, most = np.uint64(64 - bits), size - self.look + 1
        self.shift = np.full(1 << bits, most, np.uint8 if most < 256 else np.int64)
        for back in range(most - 1, -1, -1):  # the smallest shift is written last
            self.shift[source.run(first + most - 1 - back, self.look) >> self.down] = back
        keys = self._keys(source, first)
        order = np.argsort(keys, kind="stable")
        self.keys, self.first, self.number = keys[order], first[order], order

    def _keys(self, text: Text, first: np.ndarray) -> np.ndarray:
        """Bucket of the window at each place: its last words' hash, joined with that of its first ones."""
        last = (self.size + 1) // 2
        return mix(text.run(first + self.size - last, last) + text.run(first, self.size - last) * _STEP)

    def find(self, text: Text) -> tuple[np.ndarray, np.ndarray]:
        """First word of each occurrence, and the number of the window that occurs there."""
        ends = np.maximum(text.words.counts - self.size + 1, 0)
        lanes = -(-ends // LANE)
        place = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = np.repeat(text.words.first[:-1], lanes) + place * LANE
        stop = np.minimum(at + LANE, np.repeat(text.words.first[:-1] + ends, lanes))
        found = [at[:0]]
        while len(at):
            shift = self.shift[text.run(at + self.size - self.look, self.look) >> self.down]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, stop = at[at < stop], stop[at < stop]
        at = np.concatenate(found)
        keys = self._keys(text, at)
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        count = high - low
        at = np.repeat(at, count)
        pattern = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        same = self._equal(text, at, self.first[pattern])
        return at[same], self.number[pattern[same]]

    def _equal(self, text: Text, at: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether the words from ``at`` in the text are the words from ``other`` in the benchmark."""
        every = np.arange(self.size)
        ours, theirs = at[:, None] + every, other[:, None] + every
        a, b = text.words, self.source.words
        sizes = a.ends[ours] - a.starts[ours]
        same = (sizes == b.ends[theirs] - b.starts[theirs]).all(1)
        if same.any():
            ours, theirs, total = ours[same].ravel(), theirs[same].ravel(), sizes[same].sum(1)
            differ = joined(text.data, a.starts[ours], a.ends[ours]) != joined(self.source.data, b.starts[theirs], b.ends[theirs])
            same[same] = ~np.logical_or.reduceat(differ, np.cumsum(total) - total)
        return same


class Benchmark:
    """All windows of some benchmark items, and the items that hold each of them."""

    def __init__(self, items: pa.Array, texts: pa.Array, size: int):
        known = pa.compute.dictionary_encode(items, null_encoding="encode")
        self.keys, item = known.dictionary, known.indices.to_numpy()
        source = Text(texts)
        counts, names = source.words.counts, RangeHashes(source.words.hashes(source.data))
        self.searches = []
        for length in np.unique(np.minimum(counts[counts > 0], size)).tolist():
            owners = np.flatnonzero(counts >= size) if length == size else np.flatnonzero(counts == length)
            windows = counts[owners] - length + 1
            owner = np.repeat(owners, windows)
            first = source.words.first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
            _, one, window = np.unique(names.of(first, first + length), return_index=True, return_inverse=True)
            held = np.unique(np.stack([window, item[owner]], 1), axis=0)
            self.searches.append((WindowSearch(source, first[one], length), np.searchsorted(held[:, 0], np.arange(len(one) + 1)), held[:, 1]))

    def search(self, column: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """For each text: number of words, spans of words inside occurrences, and items that occur."""
        text = Text(column)
        words, document = text.words, text.words.documents()
        cover, pairs = np.zeros(len(document) + 1, np.int64), [np.zeros((0, 2), np.int64)]
        for search, cuts, items in self.searches:
            at, window = search.find(text)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + search.size, -1)
            held = np.unique(np.stack([document[at], window], 1), axis=0)
            count = cuts[held[:, 1] + 1] - cuts[held[:, 1]]
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            pairs.append(np.stack([np.repeat(held[:, 0], count), items[np.repeat(cuts[held[:, 1]], count) + place]], 1))
        hit = np.cumsum(cover[:-1]) > 0
        new = np.diff(document, prepend=-1) != 0
        begin = np.flatnonzero(hit & (new | ~np.append(False, hit[:-1])[:len(hit)]))
        end = np.flatnonzero(hit & np.append((new | ~hit)[1:], True)[:len(hit)]) + 1
        pairs = np.unique(np.concatenate(pairs), axis=0)
        every = np.arange(len(column) + 1)
        start = words.first[document[begin]]
        spans = pa.StructArray.from_arrays([pa.array(begin - start), pa.array(end - start)], ["begin", "end"])
        return (words.counts, pa.ListArray.from_arrays(pa.array(np.searchsorted(document[begin], every), pa.int32()), spans),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[:, 0], every), pa.int32()), self.keys.take(pa.array(pairs[:, 1]))))


def merged_spans(spans: Column) -> Column:
    """Spans in order, with those joined that overlap or touch."""
    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(last["end"] >= span["begin"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<begin:bigint,end:bigint>>"), add)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = 10, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where documents repeat ``size`` consecutive words of a benchmark item, or the whole of a shorter one.

    Returns one row per row of ``docs``: the key, ``n_words``, ``spans`` (word positions ``begin`` to
    ``end`` inside any occurrence, in order) and ``items`` (keys of the items that occur, each once).
    Letters A-Z count as a-z; words consist of letters, digits and all characters beyond ASCII. A null
    or empty text has no words, and an item without words never occurs. Repeated rows give repeated
    results, items with equal keys count as one, and other columns are ignored. Documents are read
    once for each ``block_bytes`` of benchmark text, and only those with hits are ever shuffled.
    """
    rows = as_whole(docs.select(key, text), key, text).select("_id", "_row", "_text", F.col("_doc").getField(key).alias("_key"))
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).filter("text != ''").dropDuplicates()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    kinds = rows.schema["_key"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    schema = f"_id long, _row long, _key {kinds[0]}, n_words long, spans array<struct<begin:long,end:long>>, items array<{kinds[1]}>"

    def searched(block: int) -> DataFrame:
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        known = Benchmark(part["item"].combine_chunks(), part["text"].combine_chunks(), size)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "_text"):
                found = known.search(batch.column("_text"))
                yield pa.RecordBatch.from_arrays([*map(batch.column, ("_id", "_row", "_key")), pa.array(found[0]), *found[1:]],
                                                 ["_id", "_row", "_key", "n_words", "spans", "items"])

        return rows.mapInArrow(run, schema)

    found = searched(0)
    if blocks > 1:
        more = searched(1).filter("size(spans) > 0")
        for block in range(2, blocks):
            more = more.unionByName(searched(block).filter("size(spans) > 0"))
        more = more.groupBy("_id", "_row").agg(F.flatten(F.collect_set("spans")).alias("more"), F.flatten(F.collect_set("items")).alias("others"))
        both = found.join(more, ["_id", "_row"], "left")
        found = both.withColumns({"spans": F.when(F.col("more").isNull(), F.col("spans")).otherwise(merged_spans(F.concat("spans", "more"))),
                                  "items": F.when(F.col("others").isNull(), F.col("items")).otherwise(F.array_distinct(F.concat("items", "others")))})
    return found.select(F.col("_key").alias(key), "n_words", "spans", "items")
