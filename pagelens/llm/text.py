"""Words, lines and hashes of whole text columns, computed with numpy on the UTF-8 bytes.

An Arrow column of texts is one byte array with offsets. Everything here works on that array at
once, so the cost per document is small and no Python loop runs over words. ``slices`` bounds the
memory: a task holds the arrays of a few megabytes of text (or of one longer document) at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, SLICE_BYTES + 1)
        _powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(n - 1, _BASE, np.uint64))])
        _inverses = np.concatenate([[np.uint64(1)], np.cumprod(np.full(n - 1, pow(_BASE, -1, 1 << 64), np.uint64))])


class RangeHashes:
    """64-bit hashes of any range of a symbol sequence, each in constant time, from prefix sums."""

    def __init__(self, symbols: np.ndarray):
        _grow(len(symbols) + 1)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _powers[:len(symbols)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of [start, end); equal symbol sequences have equal hashes wherever they lie."""
        return mix((self.sums[ends] - self.sums[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))


def byte_hashes(data: np.ndarray) -> RangeHashes:
    return RangeHashes(_BYTE_CODE[data])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets where each begins (one more than texts); null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding at most ``limit`` bytes of text (a longer text stands alone)."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        at, before = 0, 0
        while at < len(sizes):
            end = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
            yield batch.slice(at, end - at)
            at, before = end, int(sizes[end - 1])


class Words:
    """The words of several texts: byte ranges, and for each text its range of words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SEPARATOR):
        n = len(data)
        letter = ~separator[data]
        begins, ends = letter.copy(), letter.copy()
        begins[1:] &= ~letter[:-1]
        ends[:-1] &= ~letter[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < n)]
        begins[edges] = letter[edges]
        ends[edges - 1] = letter[edges - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def hashes(self, data: np.ndarray) -> np.ndarray:
        return byte_hashes(data).of(self.starts, self.ends)

    def documents(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bytes of the given ranges, one after the other."""
    lengths = ends - starts
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return data[np.arange(len(shift)) + shift]


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts as an Arrow column, from their bytes and offsets."""
    data = np.ascontiguousarray(data)
    whole = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
    return whole.cast(pa.large_string()).cast(pa.string())


def row_key(key: str = "doc_id", text: str = "text") -> list[Column]:
    """Two columns that tell rows apart even where the key repeats or is null.

    Rows that agree in key and text share the pair; they also share every result.
    """
    return [F.coalesce(F.col(key).cast("long"), F.lit(0)).alias("_id"), F.xxhash64(F.col(key), F.col(text)).alias("_row")]


def as_whole(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Row key, text, and the other columns packed in ``_doc``, so that no added name can clash with theirs."""
    return docs.select(*row_key(key, text), F.col(text).alias("_text"), F.struct(*[c for c in docs.columns if c != text]).alias("_doc"))


def unpacked(docs: DataFrame, text: str = "text", without: tuple[str, ...] = ()) -> list[Column]:
    """The columns of ``docs``, in their order, from rows packed by ``as_whole``."""
    return [F.col("_text").alias(c) if c == text else F.col("_doc").getField(c).alias(c) for c in docs.columns if c not in without]
