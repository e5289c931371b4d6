"""Masked pseudo-likelihood of documents.

Every token is predicted from the words on both sides of it, as if it were masked; the sum of the
conditional log-probabilities scores the document. Tokens are words hashed into a fixed number of
buckets. A window network, trained in numpy, predicts the token's group from two words to the left
and two to the right. Below a group of several tokens stands a binary tree, and the same context
predicts every turn down to the token, starting from the shares that the tokens hold in the corpus.
So the probabilities of all tokens sum to one in every context.

Token counts come from all documents. The network is trained where the documents are: each task
trains a copy on its own texts, on every position of every document, and Spark
averages the copies by the number of positions. This repeats for a few rounds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.llm.text import LOWER, Words, mix, slices, utf8

TOKEN_BITS = 18
#: Words left and right of the masked one.
BESIDE = (-2, -1, 1, 2)
#: Frequent tokens with a group each, and groups that share the rest.
ALONE, SHARED = 48, 16
GROUPS = ALONE + SHARED
#: Frequent tokens with an input vector each, and vectors that the rest share.
OWN_ROWS, SHARED_ROWS = 1024, 1024
ROWS = OWN_ROWS + SHARED_ROWS + 1
#: Frequent nodes of the trees with a vector each, and vectors that the rest share.
OWN_NODES, SHARED_NODES = 8192, 4096
HIDDEN = 16
#: Positions in a training step: few at first, more once a task has seen many.
BATCH, LARGEST_BATCH = 512, 4096
SHAPES = {"in": (len(BESIDE) * ROWS, HIDDEN), "hidden": (HIDDEN,), "out": (HIDDEN, GROUPS), "base": (GROUPS,), "node": (OWN_NODES + SHARED_NODES, HIDDEN)}


class TokenShares:
    """What the corpus counts say: each token's input row and group, and the trees in the groups.

    Tokens stand in the order of their frequency. A node is named by the place where it splits them, so
    the tokens from that place on lie to its right; 0 stands for no node.
    """

    def __init__(self, counts: np.ndarray):
        counts = counts + 0.01  # a bucket that no document fills keeps a small share
        order = np.argsort(-counts, kind="stable")
        size = len(counts)
        self.row = (OWN_ROWS + np.arange(size) % SHARED_ROWS).astype(np.int32)
        self.row[order[:OWN_ROWS]] = np.arange(OWN_ROWS)
        self.group = np.empty(size, np.int32)
        self.group[order[:ALONE]] = np.arange(ALONE)
        mass = np.cumsum(counts[order[ALONE:]])
        self.group[order[ALONE:]] = ALONE + np.minimum((mass / mass[-1] * SHARED).astype(np.int32), SHARED - 1)
        total = np.bincount(self.group, counts, GROUPS)
        self.place = np.empty(size, np.int32)
        self.place[order] = np.arange(size)
        self._grow_trees(np.concatenate([[0], np.cumsum(counts[order])]), np.concatenate([[0], np.cumsum(np.bincount(self.group, minlength=GROUPS))]))
        self.log_group = np.log(np.maximum(total, 1) / total.sum()).astype(np.float32)


    def _grow_trees(self, mass: np.ndarray, borders: np.ndarray) -> None:
        """Split each group, and each part again, where its occurrences are halved."""
        size = len(mass) - 1
        self.below = np.zeros((2, size), np.int32)
        self.root, self.log_odds, weight = np.zeros(GROUPS, np.int32), np.zeros(size, np.float32), np.zeros(size)
        low, high = borders[:-1], borders[1:]
        several = high - low > 1
        low, high = low[several], high[several]
        node = self._split(mass, low, high, weight)
        self.root[several] = node
        deeper = np.zeros(size + 1, np.int64)  # how many more nodes a place has above it than the place before
        while len(node):
            deeper[low] += 1
            deeper[high] -= 1
            parts = []
            for side, (begin, end) in enumerate(((low, node), (node, high))):
                several = end - begin > 1
                begin, end = begin[several], end[several]
                parts.append((begin, end, self._split(mass, begin, end, weight)))
                self.below[side, node[several]] = parts[-1][2]
            low, high, node = (np.concatenate(x) for x in zip(*parts))
        self.depth = np.cumsum(deeper)[self.place]
        self.node_row = (OWN_NODES + np.arange(size) % SHARED_NODES).astype(np.uint16)
        self.node_row[np.argsort(-weight, kind="stable")[:OWN_NODES]] = np.arange(min(OWN_NODES, size))

    def _split(self, mass: np.ndarray, low: np.ndarray, high: np.ndarray, weight: np.ndarray) -> np.ndarray:
        node = np.clip(np.searchsorted(mass, (mass[low] + mass[high]) / 2), low + 1, high - 1)
        self.log_odds[node] = np.log((mass[high] - mass[node]) / (mass[node] - mass[low]))
        weight[node] = mass[high] - mass[low]
        return node


class TokenText:
    """Tokens of several texts and, for each, the input rows beside it (the last row: no word there)."""

    def __init__(self, column: pa.Array):
        data, offsets = utf8(column)
        data = LOWER[data]
        self.words = Words(data, offsets)
        self.names = self.words.hashes(data)
        self.tokens = (self.names >> np.uint64(64 - TOKEN_BITS)).astype(np.int64)

    def beside(self, shares: TokenShares, at: np.ndarray, document: np.ndarray) -> np.ndarray:
        columns = []
        for i, step in enumerate(BESIDE):
            place = at + step
            inside = (place >= self.words.first[document]) & (place < self.words.first[document + 1])
            columns.append(np.where(inside, shares.row[self.tokens[np.where(inside, place, 0)]], ROWS - 1) + i * ROWS)
        return np.stack(columns, 1)


def _forward(w: dict[str, np.ndarray], beside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hidden states, logits and unscaled chances of the groups, with a column for each position."""
    total = w["hidden"] + w["in"].take(beside[:, 0], 0)
    for i in range(1, len(BESIDE)):
        total += w["in"].take(beside[:, i], 0)
    hidden = np.tanh(np.ascontiguousarray(total.T))
    logits = w["out"].T @ hidden + w["base"][:, None]
    logits -= logits.max(0)
    return hidden, logits, np.exp(logits)


def _deepest_first(shares: TokenShares, token: np.ndarray) -> np.ndarray:
    """An order of the tokens in which those that have a node on some level of the trees come first, for every level; neighbours share most nodes."""
    return np.argsort(shares.place[token] - shares.depth[token] * len(shares.place))


def _turns(w: dict[str, np.ndarray], shares: TokenShares, hidden: np.ndarray, token: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Level by level, the nodes above the first tokens, deepest first: node rows and vectors, logits of a right turn, and whether it is one."""
    node, place = shares.root[shares.group[token]].astype(np.intp), shares.place[token]
    below = shares.below.ravel()
    for n in len(token) - np.cumsum(np.bincount(shares.depth[token]))[:-1]:
        node = node[:n]
        right, row = place[:n] >= node, shares.node_row.take(node)
        vectors = np.ascontiguousarray(w["node"].take(row, 0).T)
        yield row, vectors, shares.log_odds.take(node) + (hidden[:, :n] * vectors).sum(0), right
        node = below.take(node + right * len(shares.place)).astype(np.intp)


def _log_chance(w: dict[str, np.ndarray], shares: TokenShares, beside: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Log-probability of each token between the words beside it."""
    order = _deepest_first(shares, token)
    token = token[order]
    hidden, logits, chance = _forward(w, beside[order])
    log = logits[shares.group[token], np.arange(len(token))] - np.log(chance.sum(0))
    for _, _, logit, right in _turns(w, shares, hidden, token):
        away = np.where(right, -logit, logit)
        log[:len(away)] -= np.maximum(away, 0) + np.log1p(np.exp(-np.abs(away)))
    found = np.empty_like(log)
    found[order] = log
    return found


def _sums(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` rows, the sum of its values; they stand in columns."""
    rows, total = rows.astype(np.int64), np.empty((size, len(values)), np.float32)
    for i, value in enumerate(values):
        total[:, i] = np.bincount(rows, value, size)
    return total


def _train(w: dict[str, np.ndarray], seen: dict[str, np.ndarray], shares: TokenShares, beside: np.ndarray, token: np.ndarray, rate: float) -> None:
    """One step of Adagrad on a batch; ``seen`` holds the squared gradients so far."""
    order = _deepest_first(shares, token)
    beside, token = beside[order], token[order]
    hidden, _, error = _forward(w, beside)
    size = np.float32(len(token))
    error /= error.sum(0) * size
    error[shares.group[token], np.arange(len(token))] -= 1 / size
    d = w["out"] @ error
    nodes, turns = [], []
    for row, vectors, logit, right in _turns(w, shares, hidden, token):
        wrong = (np.float32(0.5) * np.tanh(np.float32(0.5) * logit) + (np.float32(0.5) - right)) / size
        vectors *= wrong
        d[:, :len(row)] += vectors
        nodes.append(row)
        turns.append(wrong * hidden[:, :len(row)])
    d *= 1 - hidden * hidden
    gradients = {"in": np.concatenate([_sums(rows - i * ROWS, d, ROWS) for i, rows in enumerate(beside.T)]), "hidden": d.sum(1), "out": hidden @ error.T, "base": error.sum(1)}
    if nodes:
        gradients["node"] = _sums(np.concatenate(nodes), np.concatenate(turns, 1), len(w["node"]))
    for name, gradient in gradients.items():
        seen[name] += gradient * gradient
        gradient *= np.float32(rate)
        gradient /= np.sqrt(seen[name] + np.float32(1e-6))
        w[name] -= gradient


def count_tokens(docs: DataFrame) -> np.ndarray:
    """Occurrences of each token bucket in all documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << TOKEN_BITS, np.int64)
        for batch in slices(batches):
            counts += np.bincount(TokenText(batch.column("text")).tokens, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["token", "n"])

    found = docs.mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << TOKEN_BITS)
    counts[found["token"]] = found["n"]
    return counts


def _flat(w: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([w[name].ravel() for name in SHAPES])


def _shaped(flat: np.ndarray) -> dict[str, np.ndarray]:
    cuts = np.cumsum([np.prod(shape) for shape in SHAPES.values()])
    return {name: part.reshape(shape).astype(np.float32) for (name, shape), part in zip(SHAPES.items(), np.split(flat, cuts[:-1]))}


def train_round(docs: DataFrame, shares: TokenShares, start: np.ndarray, rate: float, every: int = 1) -> np.ndarray:
    """Train a copy of the network in every task and return the average weights."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, used = _shaped(start), 0
        seen = {name: np.zeros_like(value) for name, value in w.items()}
        for batch in slices(batches):
            text = TokenText(batch.column("text"))
            document = text.words.documents()
            # Each text starts at its own offset, so short ones are trained on as often as others.
            offset = (mix(np.bincount(document, text.tokens, len(batch)).astype(np.uint64)) % np.uint64(every)).astype(np.int64)
            at = np.flatnonzero((np.arange(len(document)) - text.words.first[document] - offset[document]) % every == 0)
            at = np.random.default_rng(len(at)).permutation(at)
            begin = 0
            while begin < len(at):
                chosen = at[begin:begin + min(max(BATCH, used // 16), LARGEST_BATCH)]
                _train(w, seen, shares, text.beside(shares, chosen, document[chosen]), text.tokens[chosen], rate)
                begin += len(chosen)
                used += len(chosen)
        if used:
            flat = _flat(w)
            changed = np.flatnonzero(flat != start)
            yield pa.RecordBatch.from_arrays([pa.array(changed.astype(np.int32)), pa.array(flat[changed].astype(np.float64) * used), pa.array(np.full(len(changed), float(used)))], ["place", "value", "weight"])

    # A weight that only some tasks changed is averaged over those.
    found = docs.mapInArrow(run, "place int, value double, weight double").groupBy("place").agg((F.sum("value") / F.sum("weight")).alias("value")).toPandas()
    new = start.copy()
    new[found["place"]] = found["value"]
    return new


def score_likelihood(docs: DataFrame, rounds: int = 2, every: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the documents and score them: ``key, n_tokens, log_likelihood, mean_log_likelihood``.

    The network is trained on all positions of each text, or on one in ``every``. Words are case-folded in A-Z.
    Every token of every text is scored. A null or empty text has no
    token and sums to 0. Equal texts have equal scores; repeated rows count again in training and are
    scored again; other columns are ignored. What reaches the driver is one count per token bucket
    and one value per weight, whatever the size of the corpus.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(text).alias("text"))
    shares = TokenShares(count_tokens(texts))
    draw = np.random.default_rng(3)
    w = {name: np.zeros(shape, np.float32) for name, shape in SHAPES.items()}
    w["in"] += draw.normal(0, 0.1, SHAPES["in"]).astype(np.float32)
    w["out"] += draw.normal(0, 0.1, SHAPES["out"]).astype(np.float32)
    w["base"] += shares.log_group
    flat = _flat(w)
    for i in range(rounds):
        flat = train_round(texts, shares, flat, 0.1 / (i + 1), every)
    trained = _shaped(flat)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            content = TokenText(batch.column("text"))
            document, total = content.words.documents(), np.zeros(len(batch))
            for begin in range(0, len(document), 1 << 14):
                at = np.arange(begin, min(begin + (1 << 14), len(document)))
                log = _log_chance(trained, shares, content.beside(shares, at, document[at]), content.tokens[at])
                total += np.bincount(document[at], log, len(batch))
            n = content.words.counts
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(n), pa.array(total), pa.array(total / np.maximum(n, 1))], ["key", "n", "total", "mean"])

    out = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"key {kind}, n long, total double, mean double")
    return out.toDF(key, "n_tokens", "log_likelihood", "mean_log_likelihood")
