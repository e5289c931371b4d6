"""Periods of blocks: hand-worked cases and a walk through time. The log rows are made up for the tests."""

import datetime as dt
import random

from pagelens.operators.blocks import block_periods

SCHEMA = "log_id long, wiki_db string, log_action string, log_timestamp string, target_user_id long, target_text string, log_expiry string"


def day(n, month=1):
    return f"2025{month:02}{n:02}000000"


def periods(spark, rows):
    log = [(i, "w", action, at, user, text, expiry) for i, (user, text, action, at, expiry) in enumerate(rows)]
    show = lambda t: t and t.strftime("%Y%m%d%H%M%S")
    return sorted((r.user_id or 0, r.address or "", show(r.blocked_from), show(r.blocked_until), r.ended_by) for r in block_periods(spark.createDataFrame(log, SCHEMA)).collect())


def test_hand_worked_cases(spark):
    got = periods(spark, [
        (1, "Ann", "block", day(1), day(9)), (1, "Ann", "reblock", day(5), day(20)),  # overlapping: one period
        (2, "Bob", "block", day(1), "infinity"), (2, "Bob", "unblock", day(4), None), (2, "Bob", "unblock", day(5), None),  # lifted, then again without need
        (3, "Cid", "block", day(1), day(3)), (3, "Cid", "unblock", day(4), None), (3, "Cid", "block", day(6), None),  # ran out before it was lifted; then for ever
        (4, "Dee", "block", day(1), day(3)), (4, "Dee", "block", day(3), day(4, 3)),  # touching
        (5, "Eve", "block", day(1), "infinity"), (5, "Eve", "reblock", day(2), day(1)),  # an expiry in the past ends it at once
        (6, "Fay", "block", day(1), day(5)), (6, "Fay", "unblock", day(1), None),  # no length
        (7, "Gus", "block", "20250230000000", day(5)), (7, "Gus", "note", day(1), day(5)),  # no such day, no such action
        (None, "192.0.2.1", "block", day(1), day(2)), (None, "192.0.2.1 ", "block", day(2), day(3)), (8, "192.0.2.1", "unblock", day(1), None)])
    assert got == [(0, "192.0.2.1", day(1), day(2), "expiry"), (0, "192.0.2.1 ", day(2), day(3), "expiry"),
                   (1, "", day(1), day(20), "expiry"), (2, "", day(1), day(4), "unblock"), (3, "", day(1), day(3), "expiry"), (3, "", day(6), None, None),
                   (4, "", day(1), day(4, 3), "expiry"), (5, "", day(1), day(2), "expiry")]


def test_periods_equal_a_walk_through_time(spark):
    draw = random.Random(7)
    start = dt.datetime(2025, 1, 1)
    at = lambda n: (start + dt.timedelta(days=7 * n)).strftime("%Y%m%d%H%M%S")
    rows = []
    for user in range(1, 60):
        for n in sorted(draw.choices(range(40), k=draw.choice([2, 5, 30]))):
            action = draw.choice(["block", "reblock", "unblock"])
            rows.append((user, "x", action, at(n), None if action == "unblock" else draw.choice([at(n + draw.randint(-1, 12)), at(n + 1), "infinity"])))
    want = []
    for user in range(1, 60):
        until, blocked = None, []  # weeks blocked, and whether the last moment was lifted
        mine = [r for r in rows if r[0] == user]
        for n in range(60):
            for _, _, action, when, expiry in mine:
                if when == at(n):
                    until = None if action == "unblock" or (expiry != "infinity" and expiry <= when) else expiry
            blocked.append(until is not None and (until == "infinity" or until > at(n)))
        for n in range(60):
            if blocked[n] and (n == 0 or not blocked[n - 1]):
                end = next((i for i in range(n, 60) if not blocked[i]), None)
                want.append((user, "", at(n), end and at(end)))
    assert [p[:4] for p in periods(spark, rows)] == sorted(want, key=lambda p: p[:3])
