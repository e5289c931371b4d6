"""Removal of passages that occur more than once, by seed and extend.

A passage counts as repeated if a run of ``length`` words occurs at two places, in one document or
in two. Seeds are winnowed anchors: of every window of ``length`` words, the ``anchor`` consecutive
words with the smallest hash. Equal windows have equal anchors at equal places, so joining documents
on anchors finds every repeat. Each anchor stands for the run of windows that chose it.

Matches are then extended. Runs that are equal as a whole, up to the windows at both ends, settle all
their windows at once, however often they occur. Where one anchor has several different runs around
it, each different run is hashed once, window by window, and windows found in two runs are repeats
too. The union of all repeated windows of a document is the union of its maximal repeats.

Every step groups by hashes with partial aggregation, and joins only against one row per hash, with
the rows of frequent hashes dealt over many tasks. A passage shared by a third of all documents needs
no list or pair of its holders.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.functions.spread import join_spread, written
from pagelens.llm.text import SEPARATOR, RangeHashes, Words, as_whole, joined, slices, strings, unpacked, utf8

ANCHOR_WORDS = 8


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values, the position of its last smallest one."""
    best = np.arange(len(values))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = best[:len(best) - step], best[step:]
        best = np.where(values[right] <= values[left], right, left)
        covered += step
    return best


def find_runs(words: Words, hashes: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: document, first window, number of windows, anchor hash, run hash."""
    if len(hashes) < length:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    ranges = RangeHashes(hashes)
    at = np.arange(len(hashes) - anchor + 1)
    anchors = ranges.of(at, at + anchor)
    chosen = smallest_in_windows(anchors, length - anchor + 1)
    document = words.documents()
    inside = np.flatnonzero(document[:len(chosen)] == document[length - 1:])
    if not len(inside):
        return find_runs(words, hashes[:0], length, anchor)
    chosen = chosen[inside]
    new = np.flatnonzero(np.diff(chosen, prepend=-1) | (np.diff(document[inside], prepend=-1) != 0))
    first, count = inside[new], np.diff(np.append(new, len(inside)))
    place = chosen[new] - first
    run = ranges.of(first, first + count + length - 1) + place.astype(np.uint64)
    return document[first], first - words.first[document[first]], count, anchors[chosen[new]], run


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def repeated_runs(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """Runs with repeated windows: ``_id, _row, first, mask``; bit i of the mask is the window at ``first + i``."""
    texts = docs.select("_id", "_row", "_text")

    def runs_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            data, offsets = utf8(batch.column("_text"))
            words = Words(data, offsets)
            doc, first, count, seed, run = find_runs(words, words.hashes(data), length, anchor)
            doc = pa.array(doc)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id").take(doc), batch.column("_row").take(doc), _signed(seed), _signed(run), pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32))],
                ["_id", "_row", "seed", "run", "first", "windows"])

    every_run = texts.mapInArrow(runs_of, "_id long, _row long, seed long, run long, first int, windows int")
    # All that follows works on the runs of anchors that occur twice at least.
    repeated = written(every_run.groupBy("seed").agg(F.count("*").alias("copies")).filter("copies > 1"))
    place = ["_id", "_row", "first"]
    runs = written(join_spread(every_run, repeated, ["seed"], "copies", place))
    different = runs.groupBy("seed", "run").agg(F.count("*").alias("copies"), F.min(F.struct("_id", "_row", "first", "windows")).alias("one"))
    whole = different.filter("copies > 1").select("seed", "run", "copies", F.lit(-1).cast("long").alias("mask"))

    # Anchors with several different runs: look at each run's windows, once per run.
    several = different.groupBy("seed").agg(F.count("*").alias("runs")).filter("runs > 1").select("seed")
    open_runs = (different.join(several, "seed")
                 .groupBy(F.col("one._id").alias("_id"), F.col("one._row").alias("_row"))
                 .agg(F.collect_list(F.struct("seed", "run", "copies", "one.first", "one.windows")).alias("runs")))

    def windows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            data, offsets = utf8(batch.column("_text"))
            words = Words(data, offsets)
            ranges = RangeHashes(words.hashes(data))
            lists = batch.column("runs")
            items = lists.flatten()
            number = lambda name: items.field(name).to_numpy(zero_copy_only=False)
            doc = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            count = number("windows").astype(np.int64)
            owner = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            start = (words.first[doc] + number("first"))[owner] + place
            yield pa.RecordBatch.from_arrays(
                [pa.array(number("seed")[owner]), pa.array(number("run")[owner]), pa.array(number("copies")[owner]), pa.array(place.astype(np.int32)), _signed(ranges.of(start, start + length))],
                ["seed", "run", "copies", "place", "window"])

    windows = texts.join(open_runs, ["_id", "_row"]).mapInArrow(windows_of, "seed long, run long, copies long, place int, window long")
    shared = windows.groupBy("seed", "window").agg(F.sum("copies").alias("copies")).filter("copies > 1").select("seed", "window")
    parts = windows.filter("copies = 1").join(shared, ["seed", "window"]).groupBy("seed", "run").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("mask"))

    masks = written(whole.unionByName(parts.withColumn("copies", F.lit(1).cast("long"))))
    return written(join_spread(runs, masks, ["seed", "run"], "copies", place).select("_id", "_row", "first", "windows", "mask"))


def remove_repeats(docs: DataFrame, length: int = 35, key: str = "doc_id", text: str = "text", anchor: int = ANCHOR_WORDS, one_blank: bool = False) -> DataFrame:
    """Remove every word that lies in a run of ``length`` words found elsewhere in the table.

    Returns the columns of ``docs`` with the shortened text, and adds ``n_words`` and ``n_removed``
    (columns of these names are replaced). Words are what lies between blanks, tabs and line breaks,
    unchanged. A removed word takes the white space after it along; with ``one_blank`` the kept words
    are joined by one blank instead. All windows are judged on the input. A null text has no words and
    becomes empty, and so does one of white space only. Repeated rows count as separate documents and so repeat each other.
    At most 64 windows can share an anchor: ``length - anchor`` must stay below 64.
    """
    if not anchor <= length < anchor + 64:
        raise ValueError("length must be at least anchor and less than anchor + 64")
    rows = as_whole(docs, key, text)
    found = repeated_runs(rows, length, anchor).groupBy("_id", "_row").agg(F.collect_set(F.struct("first", "windows", "mask")).alias("_runs"))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            data, offsets = utf8(batch.column("_text"))
            words = Words(data, offsets)
            lists = batch.column("_runs")
            items = lists.flatten()
            number = lambda name: items.field(name).to_numpy(zero_copy_only=False).astype(np.int64)
            sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            first = np.repeat(words.first[:-1], sizes) + number("first")
            count, mask = number("windows"), number("mask")
            cover = np.zeros(len(words.starts) + 1, np.int64)
            for place in range(int(count.max(initial=0))):
                hit = first[(count > place) & (mask >> place & 1 == 1)] + place
                np.add.at(cover, hit, 1)
                np.add.at(cover, hit + length, -1)
            kept = np.cumsum(cover[:-1]) == 0
            n_kept = np.add.reduceat(np.append(kept, False), words.first[:-1]) * (words.counts > 0) if len(words.counts) else words.counts
            # Each kept word brings what follows it, up to the next word.
            starts = words.starts.copy()
            opening = words.first[:-1][words.counts > 0]
            starts[opening] = offsets[:-1][words.counts > 0]
            ends = np.append(starts[1:], 0)
            ends[words.first[1:][words.counts > 0] - 1] = offsets[1:][words.counts > 0]
            if one_blank:
                last = np.flatnonzero(kept)[np.cumsum(n_kept)[n_kept > 0] - 1]
                starts, ends = words.starts, words.ends + 1
                ends[last] -= 1
                data = np.where(SEPARATOR[np.append(data, np.uint8(0x20))], np.uint8(0x20), np.append(data, np.uint8(0x20)))
            size = ends[kept] - starts[kept]
            out = joined(data, starts[kept], ends[kept])
            cuts = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(n_kept)])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_doc"), strings(out, cuts), pa.array(words.counts), pa.array(words.counts - n_kept)], ["_doc", "_text", "_words", "_removed"])

    joined_rows = rows.join(found, ["_id", "_row"], "left").select("_doc", "_text", "_runs")
    schema = f"_doc {rows.schema['_doc'].dataType.simpleString()}, _text string, _words long, _removed long"
    out = joined_rows.mapInArrow(keep, schema)
    return out.select(*unpacked(docs, text, ("n_words", "n_removed")), F.col("_words").alias("n_words"), F.col("_removed").alias("n_removed"))
