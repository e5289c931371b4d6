"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import glob
import math
import os

import duckdb


def duck_connection(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[c]) if not isinstance(r[c], list) or True else r[c] for c in df.columns))
    return sorted(out, key=_key)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=_key)


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """Return a short description of the differences, or None when equal as multisets."""
    a = spark_rows(df)
    b = duck_rows(con, sql, df.columns)
    if a == b:
        return None
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows\nonly spark: {only_a}\nonly duckdb: {only_b}"
