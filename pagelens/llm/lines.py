"""Removal of repeated groups of lines, by content-defined chunks and the pairs of lines in them.

A rolling hash over two neighbouring lines decides where chunks of lines end. The decision depends on
those lines alone, so a line added earlier in a document moves no later boundary, and a passage copied
into another document falls into the same chunks there. A chunk ends with the line that the next one
starts with, so every pair of neighbouring lines lies in one chunk.

A chunk that occurs again settles all its pairs at once. Each different chunk is then looked at once,
pair by pair, so that a match reaches as far as the lines agree, and a passage too short for a whole
chunk is found as well. What is found is compared byte by byte with its first place and removed if equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.functions.spread import join_spread, written
from pagelens.llm.text import as_whole, byte_hashes, joined, slices, strings, unpacked, utf8

#: One pair of lines in so many ends a chunk.
SPREAD = 3
_BREAK = 0x0A


class Lines:
    """Lines of several texts: byte ranges with and without the line break, and each text's range of lines."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        breaks = np.flatnonzero(data == _BREAK) + 1
        filled = np.flatnonzero(np.diff(offsets))
        self.start = np.union1d(breaks[breaks < len(data)], offsets[filled]).astype(np.int64)
        self.end = np.append(self.start[1:], len(data))[:len(self.start)]
        # A text's last line may lack the line break, which is not part of a line's content.
        self.content_end = self.end - (data[self.end - 1] == _BREAK) if len(self.end) else self.end
        self.first = np.searchsorted(self.start, offsets)


def _chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Chunks of several texts: text, first line in it, lines, and hash; then the hashes of all pairs of lines, and where each chunk's begin."""
    lines, ranges = Lines(data, offsets), byte_hashes(data)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(lines.first))
    pair = np.flatnonzero(text[:-1] == text[1:])
    hashes = ranges.of(lines.start[pair], lines.content_end[pair + 1]) if len(pair) else np.zeros(0, np.uint64)
    opens = np.diff(text[pair], prepend=-1) != 0
    opens[1:] |= hashes[:-1] % np.uint64(SPREAD) == 0
    begin = np.flatnonzero(opens)
    cuts = np.append(begin, len(pair))
    first, size = pair[begin], np.diff(cuts) + 1
    whole = ranges.of(lines.start[first], lines.content_end[first + size - 1]) if len(first) else hashes
    return text[first], first - lines.first[text[first]], size, whole, hashes, cuts


def repeated_places(rows: DataFrame) -> DataFrame:
    """Groups of lines that occur earlier too: ``_id, _row, first, lines`` and the first place's bytes."""
    texts = rows.select("_id", "_row", "_text")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            text, first, size, whole, hashes, cuts = _chunks(*utf8(batch.column("_text")))
            text = pa.array(text)
            pairs = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("_id").take(text), batch.column("_row").take(text), pa.array(first.astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(whole.view(np.int64)), pairs],
                                             ["_id", "_row", "first", "lines", "hash", "pairs"])

    chunks = written(texts.mapInArrow(cut, "_id long, _row long, first int, lines int, hash long, pairs array<long>"))
    # A chunk of two lines is a pair itself; of longer ones, the first place stands for all.
    different = chunks.filter("lines > 2").groupBy("hash").agg(F.min(F.struct("_id", "_row", "first", "pairs")).alias("one"))
    pairs = different.select("one.*").select("_id", "_row", "first", F.posexplode("pairs").alias("place", "hash"))
    places = chunks.drop("pairs").unionByName(pairs.select("_id", "_row", (F.col("first") + F.col("place")).alias("first"), F.lit(2).alias("lines"), "hash"))
    known = written(places.groupBy("hash").agg(F.count("*").alias("copies"), F.min(F.struct("_id", "_row", "first", "lines")).alias("kept")).filter("copies > 1"))
    owners = known.groupBy(F.col("kept._id").alias("_id"), F.col("kept._row").alias("_row")).agg(F.collect_list(F.struct("kept.first", "kept.lines", "hash")).alias("kept"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            data, offsets = utf8(batch.column("_text"))
            lines, kept = Lines(data, offsets), batch.column("kept")
            items = kept.flatten()
            at = np.repeat(lines.first[:-1], kept.value_lengths().to_numpy()) + items.field("first").to_numpy()
            begin, end = lines.start[at], lines.content_end[at + items.field("lines").to_numpy() - 1]
            content = strings(joined(data, begin, end), np.concatenate([[0], np.cumsum(end - begin)]))
            yield pa.RecordBatch.from_arrays([items.field("hash"), content], ["hash", "content"])

    contents = texts.join(owners, ["_id", "_row"]).mapInArrow(read, "hash long, content string").dropDuplicates(["hash"])
    # The places of a frequent group are dealt over many tasks.
    found = join_spread(places, written(known.join(contents, "hash")), ["hash"], "copies", ["_id", "_row", "first"])
    return written(found.filter(F.struct("_id", "_row", "first", "lines") != F.col("kept")).select("_id", "_row", "first", "lines", "content"))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every group of two or more lines that an earlier document, or the same one further up, holds already.

    Returns the columns of ``docs`` with the shortened text, ``n_lines`` before and
    ``n_removed_lines`` (columns of these names are replaced). "Earlier" means the smaller key. All
    groups are judged on the input. A line that is repeated without a neighbour stays, and so does the
    first place of every line. Blank lines are lines. A null text has no line and becomes empty. Rows that agree in key and
    text count as one document and lose the same lines.
    """
    rows = as_whole(docs, key, text)
    found = repeated_places(rows).groupBy("_id", "_row").agg(F.collect_set(F.struct("first", "lines", "content")).alias("_found"))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            data, offsets = utf8(batch.column("_text"))
            lines, lists = Lines(data, offsets), batch.column("_found")
            items = lists.flatten()
            sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            at = np.repeat(lines.first[:-1], sizes) + items.field("first").to_numpy(zero_copy_only=False)
            after = at + items.field("lines").to_numpy(zero_copy_only=False)
            other, cuts = utf8(items.field("content"))
            kept = np.ones(len(lines.start), bool)
            for place, stop, begin, end in zip(at.tolist(), after.tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
                if np.array_equal(data[lines.start[place]:lines.content_end[stop - 1]], other[begin:end]):
                    kept[place:stop] = False
            ends = np.concatenate([[0], np.cumsum(np.where(kept, lines.end - lines.start, 0))])[lines.first]
            gone = np.concatenate([[0], np.cumsum(~kept)])[lines.first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_doc"), strings(joined(data, lines.start[kept], lines.end[kept]), ends), pa.array(np.diff(lines.first)), pa.array(np.diff(gone))], ["_doc", "_text", "_lines", "_removed"])

    schema = f"_doc {rows.schema['_doc'].dataType.simpleString()}, _text string, _lines long, _removed long"
    out = rows.join(found, ["_id", "_row"], "left").select("_doc", "_text", "_found").mapInArrow(keep, schema)
    return out.select(*unpacked(docs, text, ("n_lines", "n_removed_lines")), F.col("_lines").alias("n_lines"), F.col("_removed").alias("n_removed_lines"))
