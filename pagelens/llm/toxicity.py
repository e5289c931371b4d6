"""Toxicity by a bidirectional gated recurrent network with attention pooling, written in numpy.

The network reads windows of 32 words that overlap by half, so every phrase of up to 17 words is seen
whole; a longer one may be split. A word enters as its own vector, if it was frequent enough in
training, and as the mean of the vectors of its byte triples, so unseen spellings count too. Two gated
recurrent layers run over the window in both directions, attention weights their states, and a linear
layer gives the window's logit. A text is as toxic as its worst window; training follows the same
rule, so labels of whole texts suffice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelens.llm.labelled import labelled_sample
from pagelens.llm.text import LOWER, Words, byte_hashes, slices, utf8

WINDOW, STRIDE = 32, 16
HIDDEN, WORD_SIZE, TRIPLE_SIZE, TRIPLES = 8, 10, 6, 1 << 12
#: Words need this many training texts for a vector of their own; the vocabulary's size is bounded too.
LEAST_TEXTS, VOCABULARY = 15, 20_000
#: Labelled texts of each class that the network is trained on, at most.
ROWS_PER_CLASS = 1500


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Reader:
    """Distinct words of some texts, with the places of words in overlapping windows."""

    def __init__(self, column: pa.Array):
        data, offsets = utf8(column)
        data = LOWER[data]
        self.words = words = Words(data, offsets)
        ranges = byte_hashes(data)
        self.names, where, self.word = np.unique(ranges.of(words.starts, words.ends), return_index=True, return_inverse=True)
        # Byte triples of each distinct word; the blank after a word is part of its last one.
        start, end = words.starts[where], words.ends[where]
        count = np.maximum(end - start - 1, 1)
        self.triple_word = np.repeat(np.arange(len(count)), count)
        at = np.repeat(start - (np.cumsum(count) - count), count) + np.arange(len(self.triple_word))
        self.triple = (ranges.of(at, np.minimum(at + 3, end[self.triple_word])) >> np.uint64(52)).astype(np.int64) if len(at) else at
        self.triple_share = (1 / count)[self.triple_word].astype(np.float32)
        # Windows: every STRIDE words, and one that is empty for a text without words.
        n = words.counts
        per_text = np.maximum(1, -(-(n - WINDOW) // STRIDE) + 1)
        self.text = np.repeat(np.arange(len(n)), per_text)
        place = (np.arange(len(self.text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * STRIDE
        self.start, self.size = words.first[self.text] + place, np.clip(n[self.text] - place, 0, WINDOW)

    def window_words(self, windows: np.ndarray) -> np.ndarray:
        """Distinct-word numbers by step and window; the number after the last word fills the rest."""
        step = np.arange(int(self.size[windows].max(initial=1)) or 1)[:, None]
        inside = step < self.size[windows]
        return np.where(inside, np.append(self.word, 0)[np.minimum(self.start[windows] + step, len(self.word))], len(self.names))


class Network:
    """Weights and both passes of the network."""

    def __init__(self, vocabulary: np.ndarray, seed: int = 5):
        draw = np.random.default_rng(seed)
        size = WORD_SIZE + TRIPLE_SIZE
        normal = lambda *shape, scale: (draw.standard_normal(shape) * scale).astype(np.float32)
        self.vocabulary = vocabulary
        self.w = {"word": normal(len(vocabulary) + 1, WORD_SIZE, scale=0.1), "triple": normal(TRIPLES, TRIPLE_SIZE, scale=0.1),
                  "bias": np.zeros(2 * 3 * HIDDEN, np.float32), "in": normal(size, 2 * 3 * HIDDEN, scale=0.4),
                  "forth": normal(HIDDEN, 3 * HIDDEN, scale=0.3), "back": normal(HIDDEN, 3 * HIDDEN, scale=0.3),
                  "look": normal(2 * HIDDEN, scale=0.5), "out": normal(2 * HIDDEN, scale=0.5), "base": np.zeros(1, np.float32)}
        self.w["word"][-1] = 0

    def inputs(self, reader: Reader) -> tuple[np.ndarray, np.ndarray]:
        """Row of each distinct word in the vocabulary (the last one: unknown) and its input vector."""
        at = np.minimum(np.searchsorted(self.vocabulary, reader.names), len(self.vocabulary) - 1) if len(self.vocabulary) else np.zeros(len(reader.names), np.int64)
        known = self.vocabulary[at] == reader.names if len(self.vocabulary) else np.zeros(len(at), bool)
        row = np.where(known, at, len(self.vocabulary))
        triples = np.zeros((len(row), TRIPLE_SIZE), np.float32)
        for i in range(TRIPLE_SIZE):
            triples[:, i] = np.bincount(reader.triple_word, self.w["triple"][reader.triple, i] * reader.triple_share, len(row))
        return row, np.hstack([self.w["word"][row], triples])

    def _layer(self, x: np.ndarray, there: np.ndarray, weights: np.ndarray, steps: range, keep: list | None) -> np.ndarray:
        states = np.zeros((len(x), x.shape[1], HIDDEN), np.float32)
        h = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t in steps:
            u = h @ weights
            gates = _sigmoid(x[t, :, :2 * HIDDEN] + u[:, :2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            n = np.tanh(x[t, :, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((t, h, z, r, n, u[:, 2 * HIDDEN:]))
            h = states[t] = (n + z * (h - n)) * there[t]
        return states

    def forward(self, projected: np.ndarray, ids: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, ...]:
        """Logits of windows. ``projected``: input to the gates for each distinct word, and zeros."""
        x = projected[ids]
        there = (ids < len(projected) - 1).astype(np.float32)[:, :, None]
        forth, back = ([], []) if keep is not None else (None, None)
        states = np.concatenate([self._layer(x[:, :, :3 * HIDDEN], there, self.w["forth"], range(len(x)), forth),
                                 self._layer(x[:, :, 3 * HIDDEN:], there, self.w["back"], range(len(x) - 1, -1, -1), back)], 2)
        weight = np.exp(np.clip(states @ self.w["look"], -30, 30)) * there[:, :, 0]
        weight /= weight.sum(0) + 1e-9
        pooled = (states * weight[:, :, None]).sum(0)
        if keep is not None:
            keep.extend([forth, back])
        return pooled @ self.w["out"] + self.w["base"][0], states, weight, pooled, there

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return np.vstack([vectors @ self.w["in"] + self.w["bias"], np.zeros((1, 6 * HIDDEN), np.float32)])

    def logits(self, column: pa.Array) -> np.ndarray:
        """Highest window logit of each text."""
        reader = Reader(column)
        projected = self.project(self.inputs(reader)[1])
        out = np.empty(len(reader.text), np.float32)
        for begin in range(0, len(out), 4096):
            chosen = np.arange(begin, min(begin + 4096, len(out)))
            out[chosen] = self.forward(projected, reader.window_words(chosen))[0]
        best = np.full(len(column), -np.inf, np.float32)
        np.maximum.at(best, reader.text, out)
        return best

    def gradients(self, reader: Reader, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the logistic loss, through the worst window of each text."""
        row, vectors = self.inputs(reader)
        projected = self.project(vectors)
        logit = self.forward(projected, reader.window_words(np.arange(len(reader.text))))[0]
        order = np.lexsort((-logit, reader.text))
        chosen = order[np.searchsorted(reader.text[order], np.arange(len(y)))]
        ids, keep = reader.window_words(chosen), []
        logit, states, weight, pooled, there = self.forward(projected, ids, keep)
        g = {name: np.zeros_like(value) for name, value in self.w.items()}
        error = ((_sigmoid(logit) - y) / len(y)).astype(np.float32)
        g["base"][0], g["out"] = error.sum(), error @ pooled
        d_pooled = error[:, None] * self.w["out"]
        d_look = weight * ((states - pooled) * d_pooled).sum(2)
        d_states = weight[:, :, None] * d_pooled + d_look[:, :, None] * self.w["look"]
        g["look"] = (d_look[:, :, None] * states).sum((0, 1))
        d_x = np.zeros((*ids.shape, 6 * HIDDEN), np.float32)
        for side, (name, steps) in enumerate(zip(("forth", "back"), keep)):
            carry = np.zeros((ids.shape[1], HIDDEN), np.float32)
            for t, h, z, r, n, u in reversed(steps):
                d = (d_states[t, :, side * HIDDEN:(side + 1) * HIDDEN] + carry) * there[t]
                d_n = d * (1 - z) * (1 - n * n)
                gates = np.hstack([d * (h - n) * z * (1 - z), d_n * u * r * (1 - r)])
                d_u = np.hstack([gates, d_n * r])
                g[name] += h.T @ d_u
                carry = d * z + d_u @ self.w[name].T
                d_x[t, :, side * 3 * HIDDEN:(side + 1) * 3 * HIDDEN] = np.hstack([gates, d_n])
        inside = there[:, :, 0] > 0
        d_x, used = d_x[inside], ids[inside]
        g["bias"], g["in"] = d_x.sum(0), vectors[used].T @ d_x
        d_vector = np.zeros_like(vectors)
        np.add.at(d_vector, used, d_x @ self.w["in"].T)
        np.add.at(g["word"], row, d_vector[:, :WORD_SIZE])
        g["word"][-1] = 0
        np.add.at(g["triple"], reader.triple, d_vector[reader.triple_word, WORD_SIZE:] * reader.triple_share[:, None])
        return g


def train(texts: pa.Array, y: np.ndarray, rounds: int = 6, batch: int = 64, rate: float = 0.01) -> Network:
    """Train on whole texts with labels 0 and 1, by Adam."""
    reader = Reader(texts)
    pairs = np.unique(reader.words.documents() * len(reader.names) + reader.word) % max(len(reader.names), 1)
    spread = np.bincount(pairs, minlength=len(reader.names))
    frequent = np.argsort(-spread, kind="stable")[:VOCABULARY]
    network = Network(np.sort(reader.names[frequent[spread[frequent] >= LEAST_TEXTS]]))
    first, second = ({k: np.zeros_like(v) for k, v in network.w.items()} for _ in range(2))
    order, step = np.random.default_rng(11), 0
    for _ in range(rounds):
        shuffled = order.permutation(len(y))
        for begin in range(0, len(y), batch):
            chosen = shuffled[begin:begin + batch]
            step += 1
            for k, g in network.gradients(Reader(texts.take(pa.array(chosen))), y[chosen]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                network.w[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return network


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", learnable: Column | None = None,
                   rows_per_class: int = ROWS_PER_CLASS, key: str = "doc_id", text: str = "text") -> Network:
    """Train on a bounded sample of the labelled documents (``rows_per_class`` of each class at most)."""
    texts, y, shift = labelled_sample(docs, labels, label, F.lit(True) if learnable is None else learnable, rows_per_class, lambda texts: texts, "string", key, text)
    network = train(texts, y.astype(np.float32))
    network.w["base"] += np.float32(shift)
    return network


def score_toxicity(docs: DataFrame, network: Network, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` from 0 to 1 for every document.

    All windows of a text are read, however long it is. A null or empty text is one empty window.
    Equal texts have equal scores, repeated rows are scored again, other columns are ignored.
    Nothing is shuffled.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = 1 / (1 + np.exp(-network.logits(batch.column("text")).astype(np.float64)))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(score)], ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key)
