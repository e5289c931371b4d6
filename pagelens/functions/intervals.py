"""As-of lookups of validity intervals (state histories) without a hot-key window.

A state ``[start, end)`` is copied to every time bucket it overlaps within the
events' time range, and events join the states of their key and bucket with
the time condition. A busy key (a bot with a third of all edits) is thus
spread over its buckets, and each event meets only the few states of its own
bucket. Buckets are months, whatever time the events span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _month_index(ts) -> F.Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def asof_states(events: DataFrame, event_id: str, keys: list[str], ts_col: str, states: DataFrame,
                state_keys: list[str], start_col: str, end_col: str, values: list[str]) -> DataFrame:
    """Add ``values`` of the state of the event's key whose ``[start, end)`` holds the event time.

    ``ts_col``, ``start_col`` and ``end_col`` are timestamps; a NULL start
    means since ever and a NULL end means still valid. When states overlap,
    the one that started last wins, so an event on a boundary takes the later
    state. Events without a state get NULL values.
    """
    bounds = events.agg(F.min(_month_index(F.col(ts_col))).alias("lo"),
                        F.max(_month_index(F.col(ts_col))).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return events.select("*", *[F.lit(None).alias(v) for v in values])
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    bucket = _month_index
    s = states.select(*[F.col(a).alias(f"_k{i}") for i, a in enumerate(state_keys)],
                      F.col(start_col).alias("_s"), F.col(end_col).alias("_e"),
                      *[F.col(v).alias(f"_v_{v}") for v in values])
    first_m = F.greatest(F.coalesce(bucket(F.col("_s")), F.lit(lo)), F.lit(lo))
    last_m = F.least(F.coalesce(bucket(F.col("_e")), F.lit(hi)), F.lit(hi))
    s = s.filter(first_m <= last_m).withColumn("_m", F.explode(F.sequence(first_m, last_m)))
    e = events.withColumn("_em", bucket(F.col(ts_col)))
    cond = [e[k] == s[f"_k{i}"] for i, k in enumerate(keys)] + [
        e["_em"] == s["_m"],
        s["_s"].isNull() | (s["_s"] <= e[ts_col]),
        s["_e"].isNull() | (e[ts_col] < s["_e"]),
    ]
    j = e.join(s, cond, "left")
    # Partitioned by the join keys as well, so the window reuses the join's
    # partitioning instead of shuffling every event again.
    # Latest start wins; among equal starts the longer state, then the state values as text.
    tiebreak = F.concat_ws("\u0001", *[F.col(f"_v_{v}").cast("string") for v in values])
    w = Window.partitionBy(*[e[k] for k in keys], e["_em"], e[event_id]).orderBy(
        F.col("_s").desc_nulls_last(), F.col("_e").desc_nulls_first(), tiebreak.desc())
    j = j.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") == 1)
    out = j.select(*[e[c] for c in events.columns], *[F.col(f"_v_{v}").alias(v) for v in values])
    return out
