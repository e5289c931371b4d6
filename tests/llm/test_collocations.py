"""Frequent phrases against brute force; all texts are made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest

from pagelens.llm import collocations
from pagelens.llm.collocations import Summary, mine_phrases


def brute_force(rows, longest, least, best, covered):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for group, text in rows:
        group = "und" if group is None else group
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[group] += len(words)
            for n in range(1, longest + 1):
                counts[group].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    want = []
    for group, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = collections.defaultdict(int)
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i:i + n]] = max(inside[p[i:i + n]], a)
        rows = []
        for p, a in frequent.items():
            if 100 * inside[p] >= covered * a:
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        want += [(group, i + 1, p.decode(), -a, left, right, totals[group], -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:best])]
    return sorted(want)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    vocabulary = ["the", "The", "of", "state", "new", "york", "city", "É", "日本", "a b", "x"] + [f"w{i}" for i in range(30)]
    fixed = ["new york city hall", "once upon a time", "state of the art", "a a a a a a"]
    prose = lambda n: "".join((draw.choice(fixed) if draw.random() < 0.2 else draw.choice(vocabulary)) + draw.choice([" "] * 8 + ["\t ", ". ", ",", "\n"]) for _ in range(n))
    found = [(draw.choice(["en", "en", "en", "de", None]), prose(draw.randint(0, 80))) for _ in range(300)]
    return found + [("en", None), ("", "one two"), ("fr", ""), (None, " .\t"), found[0], found[0], ("en", prose(6000))]


@pytest.mark.parametrize("longest,least,best,block,part", [(4, 30, 2000, 1 << 22, 1 << 23), (4, 5, 2000, 9000, 20000), (3, 2, 50, 3000, 5000)])
def test_phrases_equal_brute_force(spark, rows, monkeypatch, longest, least, best, block, part):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block)
    monkeypatch.setattr(collocations, "PART_BYTES", part)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, rank int").repartition(3)
    got = mine_phrases(docs, longest, least, best)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, longest, least, best, 80)


def test_summaries_never_lose_a_frequent_name():
    draw = np.random.default_rng(2)
    names = np.minimum(draw.zipf(1.3, 60_000), 1 << 30).astype(np.uint32)
    for least in (2, 30, 700):
        summary = Summary(len(names) // least + 1)
        for part in np.array_split(names, 23):
            summary.merge(*np.unique(part, return_counts=True))
            assert len(summary.names) <= summary.capacity
        distinct, counts = np.unique(names, return_counts=True)
        assert set(distinct[counts >= least]) <= set(summary.possible(least)) and summary.lowered < least


def test_an_empty_table_has_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
