"""Harmonic packing of token sequences.

Lengths fall into classes by the reciprocal of their share of the capacity: a piece longer than
``capacity / (m + 1)`` and at most ``capacity / m`` belongs to class m, and every bin of that class
takes exactly m pieces. Which bin a piece gets depends on its place in its own class alone, so each
task fills its bins without knowing of any other. Documents may be cut, so they are cut where
classes waste nothing: into ``capacity / m`` for m = 1, 2, 4, ..., until less than ``SMALLEST``
tokens are left, and this rest is packed by its own class. A bin need not be padded when it holds a
power of two of tokens; the few bins that a task cannot fill are cut there, so no padding is left in
them either.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.llm.bpe import ByteBpe
from pagelens.llm.text import joined, slices, utf8

SMALLEST = 32
#: Sequence numbers of one task; the task's number stands above them.
TASK_BITS = 38
SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class LibraryBpe(ByteBpe):
    """The same tokenizer with a library's merge loop for pieces it has not met lately."""

    def __init__(self, path: str):
        super().__init__(path)
        self.encode_piece = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=self.ids, special_tokens={})._encode_single_piece


@lru_cache(1)
def library_tokenizer(path: str) -> LibraryBpe:
    return LibraryBpe(path)


def cut(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut each document into whole bins, halves, quarters and so on, and a small rest.

    Returns the document's number, start and length of each piece, in order.
    """
    docs = [np.repeat(np.arange(len(sizes)), sizes // capacity)]
    lengths = [np.full(len(docs[0]), capacity)]
    rest, part = sizes % capacity, capacity // 2
    while part >= SMALLEST:
        docs.append(np.flatnonzero(rest & part))
        lengths.append(np.full(len(docs[-1]), part))
        part //= 2
    rest = rest % (2 * part)
    docs.append(np.flatnonzero(rest))
    lengths.append(rest[docs[-1]])
    doc, length = np.concatenate(docs), np.concatenate(lengths)
    order = np.argsort(doc, kind="stable")
    doc, length = doc[order], length[order]
    return doc, np.cumsum(length) - length - (np.cumsum(sizes) - sizes)[doc], length


def binaries(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of ids as a binary column."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32) * 4
    data = pa.py_buffer(np.ascontiguousarray(ids, "<u4"))
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets.astype(np.int32)), data])


class TaskBins:
    """The bins of one task. Pieces wait by class until they fill a bin."""

    def __init__(self, capacity: int, first: int):
        self.capacity, self.next = capacity, first
        self.waiting: dict[int, pa.Table] = {}

    def add(self, pieces: pa.Table) -> Iterator[pa.RecordBatch]:
        kinds = self.capacity // pieces["length"].to_numpy()
        order = np.argsort(kinds, kind="stable")
        kinds, pieces = kinds[order], pieces.take(pa.array(order))
        firsts = np.flatnonzero(np.diff(kinds, prepend=0))
        for begin, end in zip(firsts.tolist(), [*firsts[1:].tolist(), len(kinds)]):
            kind = int(kinds[begin])
            group = pieces.slice(begin, end - begin)
            if kind in self.waiting:
                group = pa.concat_tables([self.waiting.pop(kind), group])
            full = len(group) // kind * kind
            if full:
                lengths = group["length"].to_numpy()[:full].reshape(-1, kind)
                yield from self._numbered(group.slice(0, full), np.arange(full) // kind, (np.cumsum(lengths, 1) - lengths).ravel())
            if full < len(group):
                left = group.slice(full)
                self.waiting[kind] = left.take(pa.array(np.arange(len(left))))  # a copy, so that the slice's texts can go

    def finish(self) -> Iterator[pa.RecordBatch]:
        """Lay the pieces of unfilled bins end to end and cut them into whole bins, then powers of two."""
        if not self.waiting:
            return
        left = pa.concat_tables(self.waiting.values()).combine_chunks()
        lengths = left["length"].to_numpy()
        ends = np.cumsum(lengths)
        total = int(ends[-1])
        bins = [self.capacity] * (total // self.capacity) + [1 << i for i in reversed(range(self.capacity.bit_length() - 1)) if total % self.capacity >> i & 1]
        borders = np.cumsum(bins)
        cuts = np.union1d(ends, borders)
        size, begin = np.diff(cuts, prepend=0), np.concatenate([[0], cuts[:-1]])
        piece, number = np.searchsorted(ends, begin, side="right"), np.searchsorted(borders, begin, side="right")
        ids = np.frombuffer(b"".join(left["ids"].to_pylist()), "<u4")
        parts = left.take(pa.array(piece))
        start = parts["start"].to_numpy() + begin - (ends - lengths)[piece]
        parts = parts.set_column(1, "start", pa.array(start)).set_column(2, "length", pa.array(size)).set_column(3, "ids", binaries(ids, size))
        yield from self._numbered(parts, number, begin - (borders - bins)[number])

    def _numbered(self, pieces: pa.Table, number: np.ndarray, offset: np.ndarray) -> Iterator[pa.RecordBatch]:
        out = pieces.append_column("sequence_id", pa.array(self.next + number)).append_column("offset", pa.array(offset))
        self.next += int(number[-1]) + 1
        yield from out.combine_chunks().to_batches()


def pack_documents(docs: DataFrame, path: str, capacity: int = 1024, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack the tokens of every document into sequences of at most ``capacity`` tokens (a power of two).

    Each text (null: empty) is encoded with the tokenizer in ``path`` and ``end_id`` follows it. One
    row per piece: key, start (its document's ids before it), length, ids (unsigned 32-bit, little
    endian), doc_tokens, sequence_id, and offset in that sequence. Every id lies in exactly one
    piece. Repeated rows are packed again, each under its key; an empty table gives no row. Nothing
    is shuffled: each task packs what it reads, and a task that runs again gives the same bins.
    """
    if capacity & (capacity - 1) or capacity < 2 * SMALLEST:
        raise ValueError("capacity must be a power of two, 64 at least")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = library_tokenizer(path)
        bins = TaskBins(capacity, TaskContext.get().partitionId() << TASK_BITS)
        for batch in slices(batches):
            ids, cuts = bpe.encode(*utf8(batch.column("text")))
            sizes = np.diff(cuts) + 1
            ids = np.insert(ids, cuts[1:], np.uint32(end_id))
            doc, start, length = cut(sizes, capacity)
            columns = [batch.column("key").take(pa.array(doc)), pa.array(start), pa.array(length), binaries(ids, length), pa.array(sizes[doc])]
            yield from bins.add(pa.table(columns, ["key", "start", "length", "ids", "doc_tokens"]))
        yield from bins.finish()

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {kind}, {SCHEMA}").withColumnRenamed("key", key)
