"""The operators against brute force, round trips and held-out labels, on small rows built here.

All texts, labels and vectors are made up for the tests.
"""

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagelens.llm import fingerprints, likelihood, quality, toxicity
from pagelens.llm.bpe import ByteBpe, encode_texts
from pagelens.llm.likelihood import score_likelihood
from pagelens.llm.lines import remove_repeated_lines
from pagelens.llm.packing import pack_documents
from pagelens.llm.shingles import keep_first_of_groups, similar_groups, sketches
from pagelens.llm.substrings import remove_repeats
from pagelens.llm.text import utf8
from pagelens.llm.topk import WHOLE, ImpactIndex, top_k

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DRAW = random.Random(4)
VOCABULARY = ["".join(DRAW.choice("abcdefgéß") for _ in range(DRAW.randint(1, 7))) for _ in range(400)]


def prose(n, draw):
    return "".join(draw.choice(VOCABULARY) + draw.choice([" ", " ", " ", "\n", "\t "]) for _ in range(n))


def odd_rows():
    """Copies, near copies, shared passages, null and empty texts, repeated and null keys, a long text."""
    draw = random.Random(9)
    passage, near = prose(60, draw), prose(150, draw).split(" ")
    texts = [prose(draw.randint(1, 120), draw) for _ in range(40)] + [passage] * 3 + [prose(30, draw) + passage + prose(20, draw) for _ in range(5)]
    for i in range(12):
        changed = list(near)
        for _ in range(i // 2):
            changed[draw.randrange(len(changed))] = f"new{draw.random()}"
        texts.append(" ".join(changed))
    texts += [None, "", " \n\t", "one", "one", "A b C d", "a B c D", prose(9000, draw), "x " * 200]
    rows = [(i, text, "kept") for i, text in enumerate(texts)]
    return rows + [rows[3], rows[45], (7, "another text under a number that exists", "kept"), (None, passage, None), (None, None, None)]


SCHEMA = "doc_id long, text string, _text string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_bpe_equals_the_library(tokenizer_file):
    draw = random.Random(2)
    parts = ["a", "b", "'", "s", " ", "  ", "\n", "é", "1", "٣", ".", "ll", "re", "the", "ing", "　", "<|endoftext|>", "日", "🙂"]
    texts = ["", "don't we'll 'tis", "a" * 3000, " " * 90 + "x"] + ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(3000)]
    bpe, library = ByteBpe(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    ids, cuts = bpe.encode(*utf8(pa.array(texts)))
    data, places = bpe.decode(ids, cuts)
    for i, text in enumerate(texts):
        assert ids[cuts[i]:cuts[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids, text
        assert bytes(data[places[i]:places[i + 1]]).decode() == text


def test_encoded_texts_decode_to_themselves(docs, tokenizer_file):
    got = collections.Counter((r.doc_id, r.decoded) for r in encode_texts(docs, tokenizer_file).collect())
    assert got == collections.Counter((i, text or "") for i, text, _ in odd_rows())


def test_packed_pieces_hold_every_token_once(docs, tokenizer_file):
    unique = docs.filter("doc_id > 10 and doc_id < 40 or doc_id > 47")
    pieces = pack_documents(unique, tokenizer_file, capacity=256).toPandas().sort_values(["doc_id", "start"])
    library = Tokenizer.from_file(tokenizer_file)
    texts = {r.doc_id: r.text or "" for r in unique.collect()}
    assert set(texts) == set(pieces.doc_id)
    for key, group in pieces.groupby("doc_id"):
        ids = library.encode(texts[key], add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(group.ids), "<u4").tolist() == ids
        assert (group.start == group.length.cumsum() - group.length).all() and (group.doc_tokens == len(ids)).all()
    bins = pieces.sort_values(["sequence_id", "offset"])
    assert (bins.offset == bins.groupby("sequence_id").length.cumsum() - bins.length).all()
    filled = bins.groupby("sequence_id").length.sum()
    padding = sum(0 if n & (n - 1) == 0 else 256 - n for n in filled)
    assert filled.max() <= 256 and padding < 0.02 * filled.sum()


@pytest.mark.parametrize("length", [12, 35])
def test_repeated_passages_equal_brute_force(docs, length):
    rows = [(i, text, WORDS.findall(text or "")) for i, text, _ in odd_rows()]
    seen = collections.Counter(tuple(w[i:i + length]) for _, _, w in rows for i in range(len(w) - length + 1))
    want = collections.Counter()
    for key, _, words in rows:
        gone = {j for i in range(len(words) - length + 1) if seen[tuple(words[i:i + length])] > 1 for j in range(i, i + length)}
        want[key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    got = remove_repeats(docs, length, one_blank=True)
    assert got.columns == ["doc_id", "text", "_text", "n_words", "n_removed"]
    assert collections.Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in got.collect()) == want


def test_untouched_texts_keep_their_white_space(docs):
    texts = collections.Counter((i, text) for i, text, _ in odd_rows())
    kept = [r for r in remove_repeats(docs).collect() if r.n_removed == 0 and r.n_words]
    assert kept and all((r.doc_id, r.text) in texts for r in kept)


@pytest.mark.parametrize("words_each,percent", [(4, 85), (5, 80), (2, 50)])
def test_similar_groups_equal_brute_force(docs, words_each, percent):
    rows = [(i, WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))) for i, text, _ in odd_rows()]
    sets = [{tuple(w[i:i + words_each]) for i in range(max(1, len(w) - words_each + 1))} if w else set() for _, w in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((k for (k, _), h in zip(rows, group) if h == g and k is not None), default=None) for g in group}
    want = collections.Counter((key, len(s), least[g]) for (key, _), s, g in zip(rows, sets, group))
    found = similar_groups(docs, words_each, percent)
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == want
    kept = keep_first_of_groups(docs, words_each, percent)
    filled = len({g for g, s in zip(group, sets) if s})
    assert kept.columns == docs.columns and kept.count() == filled + sum(not s for s in sets)


def test_sketches_never_differ_more_than_their_sets():
    chance = np.random.default_rng(3)
    names = np.arange(1, 3001, dtype=np.uint64)
    for size, changed in ((1, 1), (40, 3), (900, 60), (2000, 1000), (5, 0)):
        a, b = names[:size], np.concatenate([names[changed:size], chance.choice(names[2000:], changed, replace=False)])
        sets = np.concatenate([a, b])
        found = sketches(sets, np.repeat([0, 1], [len(a), len(b)]), 3)
        apart = int(np.bitwise_count((found[0] ^ found[1]).view(np.uint64)).sum())
        assert apart <= len(set(a.tolist()) ^ set(b.tolist()))
        assert not found[2].any()  # a text without n-grams
    assert apart == 0


def test_repeated_lines_keep_their_first_place(spark):
    block = "".join(f"shared line {i}\n" for i in range(12))
    rows = [(1, "own a\n" + block + "end a", "x"), (2, "own b\nmore b\n" + block + "end b", "x"), (3, "own c\nonly c", "x"), (4, None, None), (5, "", "x")]
    got = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1].text == rows[0][1] and got[3].text == rows[2][1] and got[4].text == got[5].text == ""
    assert got[2].n_removed_lines == 12 and got[2].text.startswith("own b\n") and got[2].text.endswith("end b")
    left = got[2].text.split("\n")
    assert [line for line in rows[1][1].split("\n") if line in left] == left


def test_repeated_groups_of_lines_equal_brute_force(spark):
    draw = random.Random(12)
    shared = [[f"passage {i} line {j}" for j in range(draw.randint(1, 9))] for i in range(12)]
    texts = []
    for i in range(80):
        lines = [f"own {i} {j}" for j in range(draw.randint(0, 5))]
        for passage in draw.sample(shared, 3):
            begin = draw.randrange(len(passage))
            lines += [*passage[begin:begin + draw.randint(1, 9)], *draw.choice([[], ["", ""], ["common"], [f"between {i}"]])]
        texts.append("\n".join(lines) + draw.choice(["", "\n"]))
    texts += ["same\n" * 5, "\n\n\n", "", None, texts[3]]
    seen, want = set(), {}
    for key, text in enumerate(texts):
        lines = (text or "").splitlines(keepends=True)
        gone = set()
        for i, pair in enumerate(zip(lines, lines[1:])):
            pair = pair[0], pair[1].rstrip("\n")
            gone |= {i, i + 1} if pair in seen else set()
            seen.add(pair)
        want[key] = len(lines), len(gone), "".join(line for i, line in enumerate(lines) if i not in gone)
    got = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))
    assert {r.doc_id: (r.n_lines, r.n_removed_lines, r.text) for r in got.collect()} == want


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.integers(-99, 99, (300, 16)).tolist()
    vectors[7] = vectors[8] = vectors[9]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 16), (None, vectors[0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    scores = np.array(vectors) @ np.array(vectors).T
    want = [(q, rank + 1, int(i), int(scores[q, i])) for q in range(0, 300, 50)
            for rank, i in enumerate([i for i in np.lexsort((np.arange(300), -scores[q])) if i != q][:5])]
    assert sorted(map(tuple, top_k(table, table.filter("vec_id % 50 = 0 and vec_id < 300")).collect())) == want


def test_top_k_of_large_and_uneven_vectors_equals_brute_force(spark):
    draw = random.Random(9)
    # Components beyond 32 bits, sums beyond what floats hold exactly, many ties, and vectors of odd lengths.
    big = [[draw.choice([0, 1, -3, 1 << 29, (1 << 29) + draw.randrange(3), -(1 << 30)]) for _ in range(draw.choice([0, 3, 8, 8, 8]))] for _ in range(200)]
    big += [[1 << 33, 1]] + [big[5]] * 40
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    want = []
    for q in range(0, len(big), 20):
        best = sorted((-product(big[q], v), i) for i, v in enumerate(big) if i != q)[:5]
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    table = spark.createDataFrame(list(enumerate(big)), "vec_id long, vector array<long>").repartition(3)
    assert sorted(map(tuple, top_k(table, table.filter("vec_id % 20 = 0")).collect())) == want


def test_frequent_components_are_read_as_whole_columns():
    draw = np.random.default_rng(4)
    vectors = draw.integers(-99, 99, (320, 12))
    vectors[:, 8:] *= draw.random((320, 4)) < 0.02
    index = ImpactIndex(vectors)
    read = np.zeros_like(vectors)
    for lists, whole, columns, _ in index.segments:
        read[:, whole] += columns.astype(np.int64)
        for component, vector, value in lists:
            assert len(vector) * WHOLE < len(vectors)
            read[vector, component] += value[:, 0].astype(np.int64)
    assert (read == vectors).all() and {c for _, whole, _, _ in index.segments for c in whole} == set(range(8))
    scores, own = vectors[:40] @ vectors.T, np.arange(320) == np.arange(40)[:, None]
    query, vector, score = index.search(vectors[:40], own, 5)
    assert (score == scores[query, vector]).all() and not own[query, vector].any() and len(score) < scores.size / 2
    for q in range(40):
        assert sorted(score[query == q])[-5:] == sorted(scores[q][~own[q]])[-5:]


def test_quality_without_labels_is_even(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality long")
    for known in (labels.limit(0), labels.withColumn("doc_id", F.col("doc_id") + 7)):
        assert {r.score for r in quality.score_quality(docs, quality.fit_quality(docs, known)).collect()} == {0.5}
    untaught = toxicity.train_toxicity(docs, labels.withColumnRenamed("quality", "toxic").limit(0))
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs, untaught).collect())
    one_class = [r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()]
    assert all(0 <= score <= 1 for score in one_class)


def test_fingerprints_see_shared_parts():
    draw = random.Random(1)
    one, other = prose(800, draw), prose(800, draw)
    a, shifted, half, b, empty, null = fingerprints.fingerprints(pa.array([one, "xy " + one, one[:len(one) // 2] + other[:len(other) // 2], other, "", None]))
    alike = lambda x, y: np.mean([x[i:i + 8] == y[i:i + 8] for i in range(0, len(x), 8)])
    assert alike(a, shifted) > 0.9 and 0.15 < alike(a, half) < 0.6 and alike(a, b) < 0.1 and empty == null and set(empty) == {"."}


def marked(n, marks, draw):
    words = prose(40, draw).split()
    for _ in range(n):
        words[draw.randrange(len(words))] = draw.choice(marks)
    return " ".join(words)


def test_models_know_held_out_texts():
    draw = random.Random(6)
    y = np.arange(900) % 2
    texts = [marked(4 * label, ["zork", "blimp", "quux"], draw) for label in y]
    test, truth = pa.array([*texts[600:], "", None]), y[600:]
    good = quality.fit(quality.feature_lists(pa.array(texts[:600])), y[:600]).scores(test)
    bad = toxicity.train(pa.array(texts[:600]), y[:600].astype(np.float32)).logits(test)
    assert ((good[:-2] > 0.5) == truth).mean() > 0.95 and ((bad[:-2] > 0) == truth).mean() > 0.95
    assert good[-1] == good[-2] and bad[-1] == bad[-2] and np.isfinite(bad).all()


def test_windows_hold_phrases_of_half_their_size_whole():
    for n in (17, 33, 100, 321):
        reader = toxicity.Reader(pa.array([" ".join(f"w{i}" for i in range(n))]))
        for phrase in range(n - 16):
            assert ((reader.start <= phrase) & (reader.start + reader.size >= phrase + 17)).any()


def test_likelihood_prefers_order_it_has_seen(spark):
    order = ["the", "small", "cat", "sat", "on", "a", "red", "mat"]
    draw = random.Random(8)
    rows = [(i, " ".join(order * 40)) for i in range(60)] + [(100, " ".join(draw.sample(order * 40, 320))), (101, None), (102, "")]
    got = {r.doc_id: r for r in score_likelihood(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows) and got[101].n_tokens == got[102].n_tokens == got[102].log_likelihood == 0
    assert got[0].n_tokens == 320 and got[0].log_likelihood > got[100].log_likelihood + 50


def test_every_position_of_a_short_text_is_learnt(spark):
    docs = spark.createDataFrame([("one two three four five six seven eight nine ten",)], "text string")
    shares = likelihood.TokenShares(likelihood.count_tokens(docs))
    start = np.random.default_rng(1).normal(0, 0.1, sum(int(np.prod(shape)) for shape in likelihood.SHAPES.values())).astype(np.float32)
    new = likelihood.train_round(docs, shares, start, 0.1)
    changed = (likelihood._shaped(new)["in"] != likelihood._shaped(start)["in"]).any(1).reshape(len(likelihood.BESIDE), -1)
    # On each side all words but the outermost stand beside another one; the last row means that none does.
    assert changed.sum(1).tolist() == [9, 10, 10, 9]


def test_context_tells_tokens_of_one_group_apart():
    counts = np.ones(1 << likelihood.TOKEN_BITS)
    counts[:400] = 10_000 - np.arange(400)
    shares = likelihood.TokenShares(counts)
    one, other = next((i, i + 1) for i in range(100, 399) if shares.group[i] == shares.group[i + 1])
    w = {name: np.random.default_rng(1).normal(0, 0.1, shape).astype(np.float32) for name, shape in likelihood.SHAPES.items()}
    seen = {name: np.zeros_like(value) for name, value in w.items()}
    beside = np.repeat([[5, 6, 7, 8], [9, 10, 11, 12]], 50, 0) + np.arange(4) * likelihood.ROWS
    token = np.repeat([one, other], 50)
    for _ in range(60):
        likelihood._train(w, seen, shares, beside, token, 0.1)
    right, wrong = (likelihood._log_chance(w, shares, beside, t) for t in (token, token[::-1]))
    assert (right > wrong + 2).all()
    every = np.arange(len(counts))
    assert abs(np.exp(likelihood._log_chance(w, shares, np.tile(beside[:1], (len(every), 1)), every).astype(float)).sum() - 1) < 1e-3


def test_tokens_with_a_node_on_a_level_stand_first():
    """So a level of the trees is one range of the batch, and nothing is picked out or put back position by position."""
    shares = likelihood.TokenShares(np.random.default_rng(2).zipf(1.3, 1 << likelihood.TOKEN_BITS).clip(max=10 ** 6))
    token = np.random.default_rng(3).integers(0, 1 << likelihood.TOKEN_BITS, 3000)
    token = token[likelihood._deepest_first(shares, token)]
    node, levels = shares.root[shares.group[token]], 0
    while node.any():
        assert node[:np.count_nonzero(node)].all()
        node = np.where(node > 0, shares.below[(shares.place[token] >= node).astype(int), node], 0)
        levels += 1
    assert levels == shares.depth[token[0]] > 10


def test_training_follows_the_gradient():
    draw = np.random.default_rng(5)
    shares = likelihood.TokenShares(draw.zipf(1.3, 1 << likelihood.TOKEN_BITS).clip(max=10 ** 6))
    w = {name: draw.normal(0, 0.3, shape).astype(np.float32) for name, shape in likelihood.SHAPES.items()}
    token = draw.integers(0, 1 << likelihood.TOKEN_BITS, 20)
    beside = draw.integers(0, 5, (20, 4)) + np.arange(4) * likelihood.ROWS
    squared = {name: np.zeros_like(value) for name, value in w.items()}
    likelihood._train({name: value.copy() for name, value in w.items()}, squared, shares, beside, token, 0.1)
    for name, value in w.items():
        at = np.unravel_index(squared[name].argmax(), value.shape)
        loss = []
        for step in (0.01, -0.01):
            moved = value.copy()
            moved[at] += step
            loss.append(-likelihood._log_chance(w | {name: moved}, shares, beside, token).astype(float).mean())
        assert abs(loss[0] - loss[1]) / 0.02 == pytest.approx(np.sqrt(squared[name][at]), rel=0.02), name


def test_empty_tables(spark, tokenizer_file):
    none = spark.createDataFrame([], SCHEMA)
    for result in (encode_texts(none, tokenizer_file), pack_documents(none, tokenizer_file), remove_repeats(none), remove_repeated_lines(none),
                   similar_groups(none), keep_first_of_groups(none), score_likelihood(none), fingerprints.add_fingerprint(none)):
        assert result.count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_k(vectors, vectors).count() == 0
