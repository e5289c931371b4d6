"""The tree of shared beginnings against a plain loop; all turns are made up for the tests."""

import collections
import hashlib
import random

from pyspark.sql import functions as F

from pagelens.llm.prefixes import list_digests, prefix_tree


def brute_force(paths):
    members = collections.defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = collections.Counter(p[:-1] for p in members if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for p, convs in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(convs) - 1) * len(p[-1][1].split()) if p else 0
    nodes = sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p]) for p, m in members.items())
    return nodes, sorted((c, min(members[p]), len(p)) for c, p in paths.items())


def test_tree_equals_a_plain_loop(spark):
    draw = random.Random(11)
    turn = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["", "yes", "no no", "a b\tc"]))
    paths = {c: tuple(turn() for _ in range(draw.randint(1, 11))) for c in range(-20, 150)}
    paths |= {c: paths[3] for c in range(200, 290)} | {300 + i: paths[5] + tuple(turn() for _ in range(i)) for i in range(9)}
    # Longer than what one window handles, with a twin that parts from it near the end.
    long = tuple(turn() for _ in range(1200))
    paths |= {400: long, 401: long[:1100] + (("user", "another way"),)}
    rows = [(c, i * 3 if i else None, role or None, text or None, "x") for c, path in paths.items() for i, (role, text) in enumerate(path)]
    rows += [(None, 1, "user", "belongs to no conversation", "x")]
    draw.shuffle(rows)
    paths |= {500: (), -50: ()}
    everyone = spark.createDataFrame([(c,) for c in (500, -50, 7, 7, None)], "conv_id long")
    nodes, ends = prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string"), everyone)
    want = brute_force(paths)
    assert nodes.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    assert sorted(map(tuple, nodes.fillna(-1, ["parent_conv_id"]).collect())) == want[0]
    assert sorted(map(tuple, ends.collect())) == want[1]


def test_no_conversations_make_no_tree(spark):
    nodes, ends = prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nodes.count() == ends.count() == 0


def test_digests_of_long_lists(spark):
    lists = {(0, 1): range(-70_000, 90_000, 7), (0, 2): [5], (3, 1): [1 << 40, 2, 10, 1]}
    rows = spark.createDataFrame([(a, b, v) for (a, b), values in lists.items() for v in values], "a long, b long, v long").repartition(5)
    got = {(r.a, r.b): r.sha256 for r in list_digests(rows, ["a", "b"], "v").collect()}
    assert got == {key: hashlib.sha256(",".join(map(str, sorted(values))).encode()).hexdigest() for key, values in lists.items()}
    assert list_digests(rows.filter(F.lit(False)), ["a", "b"], "v").count() == 0
