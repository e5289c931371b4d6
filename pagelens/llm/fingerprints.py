"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases level by level. Deterministic coin tossing gives each symbol a small
label that depends on a few symbols before it only, and phrases start at local minima of the labels.
So equal substrings are parsed alike, wherever they lie, but for a few symbols at their edges. A
phrase's name is the hash of its symbols, and names are the symbols of the next level. The
fingerprint covers the two top levels, the lower one for short texts and small changes, the upper one
for long texts. It keeps, for each of its slots, the smallest phrase name that falls there; the share
of equal slots estimates how many phrases two texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.llm.text import RangeHashes, mix, slices, utf8

SLOTS, DIGITS = 64, 8
LEVELS = 3
_ABSENT = b"." * DIGITS
_BYTE_NAMES = mix(np.arange(1001, 1257, dtype=np.uint64))
_LOWEST_BIT = np.array([(v & -v).bit_length() - 1 if v else 0 for v in range(256)], np.uint8)


def _toss(now: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which neighbours differ, plus that bit: neighbours keep different labels."""
    bit = _LOWEST_BIT[now ^ before]
    return 2 * bit + (now >> bit & 1)


def labels(names: np.ndarray) -> np.ndarray:
    """Coin tossing on 64-bit names: labels below 128 that differ where neighbours differ."""
    differ = names ^ np.roll(names, 1)
    lowest = (differ & (~differ + np.uint64(1))).astype(np.float64)  # one bit: exact, and its exponent is the place
    bit = np.maximum((lowest.view(np.int64) >> 52) - 1023, 0).astype(np.uint64)
    return (2 * bit + (names >> bit & np.uint64(1))).astype(np.uint8)


def phrase_starts(label: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where phrases start in labelled sequences laid end to end; neighbours of one text must differ."""
    opening = np.zeros(len(label), bool)
    opening[first] = True
    for _ in range(3):  # at most 256 labels become 16, then 8, then 6
        label = _toss(label, np.roll(label, 1))
        label[opening] = 0
    starts = (label < np.roll(label, 1)) & (label <= np.roll(label, -1))
    starts[1:] &= ~starts[:-1]
    return np.flatnonzero(starts | opening)


def run_starts(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where runs of equal symbols start; a run is one symbol to the parser."""
    new = np.append(True, symbols[1:] != symbols[:-1])[:len(symbols)]
    new[first] = True
    return np.flatnonzero(new)


def phrases(column: pa.Array, levels: int = LEVELS) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level: phrase names, and the text that each belongs to."""
    symbols, offsets = utf8(column)
    texts = np.flatnonzero(np.diff(offsets))
    first, found = offsets[texts], []
    for level in range(levels if len(symbols) else 0):
        at = run_starts(symbols, first)
        size = np.diff(np.append(at, len(symbols)))
        symbols, first = symbols[at], np.searchsorted(at, first)
        names = symbols if level else _BYTE_NAMES[symbols]
        long = np.flatnonzero(size > 1)
        names[long] = mix(names[long] + size[long].astype(np.uint64))
        starts = phrase_starts(labels(symbols) if level else symbols, first)
        symbols = RangeHashes(names).of(starts, np.append(starts[1:], len(names)))
        first = np.searchsorted(starts, first)
        found.append((symbols, np.repeat(texts, np.diff(np.append(first, len(symbols))))))
    return found


def fingerprints(column: pa.Array) -> list[str]:
    """The fingerprint of each text, as hexadecimal digits; a slot without a phrase has points."""
    smallest, half = np.full(len(column) * SLOTS, 1 << 32, np.int64), SLOTS // 2
    for part, (names, text) in enumerate(phrases(column)[-2:]):
        slot = text * SLOTS + part * half + (names & np.uint64(half - 1)).astype(np.int64)
        np.minimum.at(smallest, slot, (names >> np.uint64(32)).astype(np.int64))
    digits = np.where(smallest < 1 << 32, smallest, 0).astype(">u4").tobytes().hex()
    size = SLOTS * DIGITS
    empty = smallest == 1 << 32
    if empty.any():
        letters = np.frombuffer(digits.encode(), np.uint8).reshape(-1, DIGITS).copy()
        letters[empty] = ord(".")
        digits = letters.tobytes().decode()
    return [digits[i:i + size] for i in range(0, len(digits), size)]


def add_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """All columns of ``docs`` and the fingerprint of its text (a column of that name is replaced).

    Equal texts have equal fingerprints. A null or empty text has no phrase: all its slots are
    absent. Whole texts are parsed, of any length. Nothing is shuffled.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            yield pa.RecordBatch.from_arrays([batch.column("_doc"), pa.array(fingerprints(batch.column("_text")), pa.string())], ["_doc", "_print"])

    rows = docs.select(F.struct("*").alias("_doc"), F.col(text).alias("_text"))
    out = rows.mapInArrow(run, f"_doc {rows.schema['_doc'].dataType.simpleString()}, _print string")
    return out.select(*[F.col("_doc").getField(c).alias(c) for c in docs.columns if c != name], F.col("_print").alias(name))


def likeness(one: pa.Array, other: pa.Array) -> np.ndarray:
    """Estimated share of common phrases, from 0 to 1: equal slots among those that either text fills."""
    slots = lambda column: utf8(column)[0].reshape(-1, SLOTS, DIGITS).view(f"S{DIGITS}")[:, :, 0]
    a, b = slots(one), slots(other)
    filled = (a != _ABSENT) | (b != _ABSENT)
    return np.where(filled.any(1), ((a == b) & filled).sum(1) / np.maximum(filled.sum(1), 1), 1.0)


def add_likeness(rows: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """All columns of ``rows``, and for each new name the likeness of two fingerprint columns.

    Two texts without any phrase are alike (1). Fingerprints must not be null.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array(likeness(batch.column(one), batch.column(other))) for one, other in pairs.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, *pairs])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema] + [f"`{name}` double" for name in pairs])
    return rows.mapInArrow(run, schema)
