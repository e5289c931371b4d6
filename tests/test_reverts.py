"""Identity reverts against a plain search over every pair of revisions. The revisions are made up for the test."""

import random

import pytest

from pagelens.operators import history

SCHEMA = "wiki_db string, rev_page bigint, rev_id bigint, rev_timestamp string, rev_sha1 string, snapshot string"


def _expected(page):
    """``page``: (id, second, hash) in page order; the reverts and, per revision, the first revert over it."""
    spans = []
    for i, (_, _, sha1) in enumerate(page):
        same = [j for j in range(i) if sha1 is not None and page[j][2] == sha1]
        if same and i - same[-1] > 1:
            spans.append((same[-1], i))
    out = {}
    for i, (rev, second, _) in enumerate(page):
        over = [end for start, end in spans if start < i < end]
        by = page[over[0]] if over else (None, None)
        out[rev] = (any(end == i for _, end in spans), bool(over), by[0], by[1] - second if over else None)
    return out


@pytest.mark.parametrize("block", [3, 8, history.REVERT_BLOCK])
def test_reverts_equal_a_plain_search(spark, block):
    rng = random.Random(block)
    rows, expected = [], {}
    for number, (length, hashes) in enumerate([(120, 40), (90, 4), (60, 60), (1, 1), (2, 1), (40, 1)]):
        page = [(number * 1000 + i, i // 2, rng.choice([None, *range(hashes)])) for i in range(length)]
        expected.update(_expected(page))
        rows += [("aw", number, rev, f"202601{1 + s // 24:02d}{s % 24:02d}0000", None if h is None else str(h), "s") for rev, s, h in page]
    # One revert over the whole page, with shorter ones inside.
    page = [(9000 + i, i, "first" if i in (0, 59) else str(i // 3 * 3 if i % 3 != 1 else i)) for i in range(60)]
    expected.update(_expected(page))
    rows += [("aw", 9, rev, f"202601{1 + s // 24:02d}{s % 24:02d}0000", h, "s") for rev, s, h in page]
    rng.shuffle(rows)
    got = {r.rev_id: (r.is_identity_revert, r.is_identity_reverted, r.reverting_rev_id,
                      r.seconds_to_revert and r.seconds_to_revert // 3600)
           for r in history.identity_reverts(spark.createDataFrame(rows, SCHEMA), "s", block).collect()}
    assert got == expected


def test_no_revisions_give_no_rows(spark):
    assert history.identity_reverts(spark.createDataFrame([], SCHEMA), "s").collect() == []
