"""Text quality by naive Bayes support vectors.

The features of a text say which n-grams it has, not how often: words, pairs of neighbouring words
(a word that repeats its neighbour is one feature for all words), and the last three bytes of words.
Each feature is scaled by the log ratio of its frequency in the two classes; a linear model with
hinge loss is then fitted by dual coordinate descent. A logistic curve turns margins into scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelens.llm.labelled import labelled_sample
from pagelens.llm.text import LOWER, Words, byte_hashes, mix, slices, utf8

FEATURE_BITS = 18
#: Labelled texts of each class that the model is fitted on, at most.
ROWS_PER_CLASS = 3000


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text: numbers of the texts (ascending) and features."""
    data, offsets = utf8(column)
    data = LOWER[data]
    words, ranges = Words(data, offsets), byte_hashes(data)
    if not len(words.starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    name = ranges.of(words.starts, words.ends)
    tail = mix(ranges.of(np.maximum(words.starts, words.ends - 3), words.ends))
    pair = np.where(name == np.roll(name, 1), np.uint64(0), mix(np.roll(name, 1) * np.uint64(3) + name))
    opening = words.first[:-1][words.counts > 0]
    pair[opening] = name[opening]  # a text's first word has no neighbour before it
    found = (np.stack([name, tail, pair], 1) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64).ravel()
    # A feature's last place in its text stands for all of them.
    place, last, new = np.arange(len(found), dtype=np.int32), np.zeros(1 << FEATURE_BITS, np.int32), np.empty(len(found), bool)
    for begin, end in zip(3 * words.first[:-1], 3 * words.first[1:]):
        here = found[begin:end]
        last[here] = place[begin:end]
        new[begin:end] = last[here] == place[begin:end]
    return np.repeat(words.documents(), 3)[new], found[new]


@dataclass
class QualityModel:
    weights: np.ndarray
    ratios: np.ndarray
    slope: float
    intercept: float

    def margins(self, column: pa.Array) -> np.ndarray:
        document, feature = features(column)
        dot = np.bincount(document, self.weights[feature], len(column))
        return dot / np.sqrt(np.maximum(np.bincount(document, self.ratios[feature] ** 2, len(column)), 1e-9))

    def scores(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.margins(column) + self.intercept)))


def feature_lists(column: pa.Array) -> pa.ListArray:
    """Distinct features of each text, as lists."""
    document, feature = features(column)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(document, np.arange(len(column) + 1)), pa.int32()), pa.array(feature.astype(np.int32)))


def fit(lists: pa.ListArray, y: np.ndarray, cost: float = 1.0, rounds: int = 12) -> QualityModel:
    """Fit the model on the features of labelled texts. Without any text every score is 0.5."""
    size = 1 << FEATURE_BITS
    if not len(y):
        return QualityModel(np.zeros(size, np.float32), np.zeros(size, np.float32), 1.0, 0.0)
    feature = lists.flatten().to_numpy()
    document = np.repeat(np.arange(len(y)), lists.value_lengths().to_numpy())
    positive = y[document] == 1
    yes, no = np.bincount(feature[positive], minlength=size) + 1.0, np.bincount(feature[~positive], minlength=size) + 1.0
    ratios = np.log(yes / (y.sum() + 2)) - np.log(no / (len(y) - y.sum() + 2))
    ratios[(yes == 1) & (no == 1)] = 0
    cuts = np.searchsorted(document, np.arange(len(y) + 1))
    rows = []
    for begin, end in zip(cuts[:-1], cuts[1:]):
        value = ratios[feature[begin:end]]
        rows.append((feature[begin:end], value / max(np.sqrt((value ** 2).sum()), 1e-9)))
    # Dual coordinate descent for the hinge loss: one bounded multiplier per text.
    side, alpha, dual = np.where(y == 1, 1.0, -1.0), np.zeros(len(y)), np.zeros(size)
    order = np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(len(y)):
            at, value = rows[i]
            gradient = side[i] * (dual[at] @ value) - 1
            new = min(max(alpha[i] - gradient, 0.0), cost)
            if new != alpha[i]:
                dual[at] += (new - alpha[i]) * side[i] * value
                alpha[i] = new
    model = QualityModel(dual * ratios, ratios, 1.0, 0.0)
    margin = np.array([dual[at] @ value for at, value in rows])
    slope, intercept = 2.0, 0.0
    for _ in range(200):  # a logistic curve through the margins, slightly damped
        p = 1 / (1 + np.exp(-(slope * margin + intercept)))
        slope -= 4 * (((p - y) * margin).mean() + 1e-3 * slope)
        intercept -= 4 * (p - y).mean()
    return QualityModel((dual * ratios).astype(np.float32), ratios.astype(np.float32), slope, intercept)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", learnable: Column | None = None,
                rows_per_class: int = ROWS_PER_CLASS, key: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit on a bounded sample of the labelled documents (``rows_per_class`` of each class at most)."""
    lists, y, shift = labelled_sample(docs, labels, label, F.lit(True) if learnable is None else learnable, rows_per_class, feature_lists, "array<int>", key, text)
    model = fit(lists, y)
    model.intercept += shift
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """All columns of ``docs`` and the text's score from 0 to 1 (a column of that name is replaced).

    Whole texts are scored, from their content alone: equal texts have equal scores. A null or empty
    text has no features and gets the model's score for no evidence. Without any labelled row every
    text gets 0.5. Nothing is shuffled.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            yield pa.RecordBatch.from_arrays([batch.column("_doc"), pa.array(model.scores(batch.column("_text")))], ["_doc", "_score"])

    rows = docs.select(F.struct("*").alias("_doc"), F.col(text).alias("_text"))
    out = rows.mapInArrow(run, f"_doc {rows.schema['_doc'].dataType.simpleString()}, _score double")
    return out.select(*[F.col("_doc").getField(c).alias(c) for c in docs.columns if c != score], F.col("_score").alias(score))
