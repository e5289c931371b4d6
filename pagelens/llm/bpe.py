"""Byte-level BPE encoding and decoding in linear time.

Encoding follows the backtracking method: an Aho-Corasick automaton finds the longest token that
starts at each byte, and a compatibility test says whether two neighbouring tokens would survive
the merges. The encoder takes the longest compatible token, falls back to the next shorter one, and
steps back when none fits; a byte position that has failed once is never tried again, so the work is
linear in the text. The result equals applying the merges in order. Decoding copies bytes through a
table of token offsets.

Texts are split into pieces first (words with their leading space, numbers, punctuation, white
space). Pieces repeat a lot, so the token ids of recent ones stay in a table of fixed size.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.llm.text import byte_hashes, joined, slices, strings, utf8

#: Classes of code points in the split rule.
OTHER, LETTER, NUMBER, SPACE, FOLLOWS = range(5)
#: Endings that form a piece of their own after an apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
CACHE_BITS = 20


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(1)
def code_point_classes() -> np.ndarray:
    """Class of every code point, as the split rule's patterns see it."""
    classes = np.zeros(0x110000, np.uint8)
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "\0" for c in range(0x110000))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"[\p{White_Space}]+")):
        for found in regex.finditer(pattern, every):
            classes[found.start():found.end()] = kind
    return classes


def byte_classes(data: np.ndarray) -> np.ndarray:
    """Class of the character each byte belongs to; later bytes of a character get ``FOLLOWS``."""
    table = code_point_classes()
    classes = table[:256][data]
    wide = np.flatnonzero(data >= 0xC0)
    classes[data >= 0x80] = FOLLOWS
    if len(wide):
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        a, b, c, d = (padded[wide + i].astype(np.int64) & m for i, m in enumerate((0xFF, 0x3F, 0x3F, 0x3F)))
        code = np.where(a < 0xE0, (a & 0x1F) << 6 | b, np.where(a < 0xF0, (a & 0x0F) << 12 | b << 6 | c, (a & 7) << 18 | b << 12 | c << 6 | d))
        classes[wide] = table[code]
    return classes


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which pieces start, in texts laid end to end."""
    if not len(data):
        return np.zeros(0, np.int64)
    classes = byte_classes(data)
    first = np.flatnonzero(classes != FOLLOWS)
    kind, n = classes[first], len(first)
    edge = np.zeros(n + 1, bool)
    edge[np.searchsorted(first, offsets)] = True
    begins = edge[:-1].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    # The last white-space character before other text stands apart, and a blank joins what follows.
    last = space.copy()
    last[:-1] &= ~space[1:]
    last &= ~edge[1:]
    blank = last & (data[first] == 0x20)
    joins = np.zeros(n, bool)
    joins[1:] = blank[:-1]
    begins = (begins | last) & ~joins
    # An apostrophe alone at the start of a piece takes a contraction's letters with it.
    quote = np.flatnonzero(begins & (data[first] == 0x27) & ~edge[1:])
    quote = quote[quote < n - 1]
    for i in quote[kind[quote + 1] == LETTER]:
        after = bytes(data[first[i] + 1:first[i] + 3])
        size = next((len(c) for c in CONTRACTIONS if after.startswith(c)), 0)
        if size and not edge[i + 1:i + 1 + size].any():
            begins[i + 1] = False
            if i + 1 + size < n:
                begins[i + 1 + size] |= kind[i + 1 + size] == LETTER
    return first[begins]


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary file (JSON with ``vocab`` and ``merges``)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()
        as_bytes = lambda token: bytes(alphabet[c] for c in token)
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self.ids = {as_bytes(token): i for token, i in spec["model"]["vocab"].items() if token.encode() not in self.special}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = [(self.ids[as_bytes(a)], self.ids[as_bytes(b)]) for a, b in merges]
        self.rank = {pair: i for i, pair in enumerate(pairs)}
        self.made = {self.ids[as_bytes(a + b)]: (pair, i) for i, ((a, b), pair) in enumerate(zip(merges, pairs))}
        self.compatible_pairs: dict[tuple[int, int], bool] = {}

        size = max(*self.ids.values(), *self.special.values()) + 1
        self.token = [b""] * size
        for token, i in (self.ids | self.special).items():
            self.token[i] = token
        self.lengths = [len(t) for t in self.token]
        self.length = np.array(self.lengths)
        self.offset = np.concatenate([[0], np.cumsum(self.length)])
        self.bytes = np.frombuffer(b"".join(self.token), np.uint8)

        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token.decode("latin-1"), (i, len(token) - 1))
        self.automaton.make_automaton()
        self.shorter = {i: next((self.ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), None) for t, i in self.ids.items()}

        self.cached = np.zeros(1 << CACHE_BITS, np.uint64)
        self.at = np.zeros(1 << CACHE_BITS, np.int64)
        self.count = np.zeros(1 << CACHE_BITS, np.int64)
        self.pool, self.used = np.zeros(8 << CACHE_BITS, np.uint32), 0

    def _spine(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stood at one edge of ``token`` while it was merged, each with the rank that ended it."""
        spine, ended = [], float("inf")
        while True:
            spine.append((token, ended))
            if token not in self.made:
                return spine
            (pair, ended) = self.made[token]
            token = pair[side]

    def compatible(self, left: int, right: int) -> bool:
        """Whether no merge reaches across the border of two neighbouring tokens.

        A merge of two edge tokens happens if both still stand when its rank comes. Equal ranks
        apply from left to right, so the left token's own merge wins a tie and the right one's loses it.
        """
        known = self.compatible_pairs.get((left, right))
        if known is None:
            rank = self.rank.get
            known = not any((r := rank((a, b))) is not None and r < a_end and r <= b_end
                            for a, a_end in self._spine(left, 1) for b, b_end in self._spine(right, 0))
            if len(self.compatible_pairs) >= 1 << CACHE_BITS:
                self.compatible_pairs.clear()
            self.compatible_pairs[left, right] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        whole = self.ids.get(piece)
        if whole is not None:
            return [whole]
        size, lengths, shorter, known = len(piece), self.lengths, self.shorter, self.compatible_pairs
        longest = [0] * size
        for end, (token, back) in self.automaton.iter(piece.decode("latin-1")):
            longest[end - back] = token  # ends ascend, so the longest comes last
        failed, tokens = set(), []
        position, last, token = 0, None, longest[0]
        while position < size:
            end = position + lengths[token]
            if end not in failed:
                fits = last is None or known.get((last, token))
                if fits is None:
                    fits = self.compatible(last, token)
                if fits:
                    tokens.append(token)
                    position, last = end, token
                    token = longest[end] if end < size else None
                    continue
            token = shorter[token]
            while token is None:  # nothing fits here: give up this position and shorten the token before it
                failed.add(position)
                token = tokens.pop()
                position -= lengths[token]
                last = tokens[-1] if tokens else None
                token = shorter[token]
        return tokens

    def _look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in the pool the ids of each piece lie, and how many they are."""
        names = byte_hashes(data).of(starts, ends)
        slot = (names >> np.uint64(64 - CACHE_BITS)).astype(np.int64)
        at, count = self.at[slot], self.count[slot]
        missing = np.flatnonzero(self.cached[slot] != names)
        if len(missing):
            new, where, back = np.unique(names[missing], return_index=True, return_inverse=True)
            raw, begin, end = data.tobytes(), starts[missing[where]].tolist(), ends[missing[where]].tolist()
            found = [self.encode_piece(raw[a:b]) for a, b in zip(begin, end)]
            sizes = np.array([len(f) for f in found])
            flat = np.array([i for f in found for i in f], np.uint32)
            if self.used + len(flat) > len(self.pool):
                if self.used == 0:
                    self.pool = np.zeros(2 * len(flat), np.uint32)
                else:  # the table is full: forget it and look the whole slice up again
                    self.cached[:], self.used = 0, 0
                    return self._look_up(data, starts, ends)
            places = self.used + np.cumsum(sizes) - sizes
            self.pool[self.used:self.used + len(flat)] = flat
            self.used += len(flat)
            slots = (new >> np.uint64(64 - CACHE_BITS)).astype(np.int64)
            self.cached[slots], self.at[slots], self.count[slots] = new, places, sizes
            at[missing], count[missing] = places[back], sizes[back]
        return at, count

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of several texts laid end to end, and the offsets of each text's ids."""
        cuts, specials = offsets, []
        if any(token in (raw := data.tobytes()) for token in self.special):
            pattern = regex.compile(b"|".join(map(regex.escape, self.special)))
            for begin, end in zip(offsets[:-1], offsets[1:]):
                specials += [(begin + m.start(), begin + m.end(), self.special[m.group()]) for m in pattern.finditer(raw[begin:end])]
            cuts = np.union1d(offsets, [p for s in specials for p in s[:2]]).astype(np.int64)
        starts = piece_starts(data, cuts)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        if specials:
            inside = np.searchsorted(starts, [s[0] for s in specials])
            stop = np.searchsorted(starts, [s[1] for s in specials])
            drop = np.concatenate([np.arange(a + 1, b) for a, b in zip(inside, stop)]).astype(np.int64)
            ends[inside] = [s[1] for s in specials]
            starts, ends = np.delete(starts, drop), np.delete(ends, drop)
        at, count = self._look_up(data, starts, ends) if len(starts) else (starts, starts)
        if specials:
            inside = np.searchsorted(starts, [s[0] for s in specials])
            count[inside] = 1
        before = np.concatenate([[0], np.cumsum(count)])
        ids = joined(self.pool, at, at + count)
        if specials:
            ids[before[inside]] = [s[2] for s in specials]
        return ids, before[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of several id sequences, and the offsets of each one's bytes."""
        starts = self.offset[ids]
        lengths = self.length[ids]
        return joined(self.bytes, starts, starts + lengths), np.concatenate([[0], np.cumsum(lengths)])[offsets]


@lru_cache(2)
def tokenizer(path: str) -> ByteBpe:
    """The tokenizer of a file, loaded once in each Python process."""
    return ByteBpe(path)


def encode_texts(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text: ``key, ids array<int>, decoded string``.

    A null text is empty and has no ids. Each row is handled by itself: repeated rows give repeated
    results, an empty table an empty result, and other columns of ``docs`` are ignored. A special
    token's string in a text becomes that token. Nothing is shuffled.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(path)
        for batch in slices(batches):
            ids, cuts = bpe.encode(*utf8(batch.column("text")))
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("key"), lists, strings(*bpe.decode(ids, cuts))], ["key", "ids", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", key)
