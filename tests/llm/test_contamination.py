"""Benchmark passages in documents, against brute force. All texts and items are made up for the tests."""

import collections
import random
import re

import pytest

from pagelens.llm.contamination import find_benchmark

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, size):
    patterns = collections.defaultdict(set)
    for key, text in items:
        found = words(text)
        for i in range(len(found) - min(size, len(found)) + 1):
            patterns[tuple(found[i:i + size])].add(key)
    patterns.pop((), None)
    want = collections.Counter()
    for key, text in docs:
        found, hit, held = words(text), set(), set()
        for n in {len(p) for p in patterns}:
            for i in range(len(found) - n + 1):
                if owners := patterns.get(tuple(found[i:i + n])):
                    hit |= set(range(i, i + n))
                    held |= owners
        want[key, len(found), tuple(sorted(hit)), tuple(sorted(held, key=str))] += 1
    return want


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(5)
    vocabulary = ["the", "of", "a", "Über", "naïve", "42", "日本語の長い言葉です", "日本語の長い言葉だよ", "internationally", "internationalize"] + [f"w{i}" for i in range(60)]
    prose = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", " ", ", ", "\n", "-", "'"]) for _ in range(n))
    items = [(i, prose(draw.randint(10, 40))) for i in range(30)]
    items += [(40, "Über 42"), (41, "of the a"), (42, items[3][1]), (43, None), (44, ""), (45, "?! ..."), (None, prose(12)), (3, prose(15)), items[5], (46, prose(9))]
    docs = [(i, prose(draw.randint(0, 90))) for i in range(60)]
    docs += [(100 + i, prose(draw.randint(0, 700)) + items[i % len(items)][1].upper().replace(" ", " ** ") + prose(20)) for i in range(30)]
    docs += [(200, items[0][1] + " " + items[1][1]), (201, None), (202, ""), (203, "... "), (None, items[2][1]), docs[70], (204, prose(8000) + items[7][1])]
    return docs, items


@pytest.mark.parametrize("size,block_bytes", [(10, 1 << 22), (10, 500), (3, 900), (1, 1 << 22)])
def test_found_passages_equal_brute_force(spark, tables, size, block_bytes):
    docs, items = tables
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string").repartition(3)
    got = find_benchmark(rows, spark.createDataFrame(items, "item_id long, text string"), size, block_bytes=block_bytes)
    assert got.columns == ["doc_id", "n_words", "spans", "items"]
    found = collections.Counter()
    for r in got.collect():
        assert all(a.end < b.begin for a, b in zip(r.spans, r.spans[1:]))
        found[r.doc_id, r.n_words, tuple(i for s in r.spans for i in range(s.begin, s.end)), tuple(sorted(r["items"], key=str))] += 1
    assert found == brute_force(docs, items, size)


def test_empty_tables_have_no_hits(spark):
    docs, items = spark.createDataFrame([(1, "one two")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark(docs, items).collect() == [(1, 2, [], [])]
    assert find_benchmark(docs.limit(0), items.union(docs)).count() == 0
