"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ceil_to(c: str | Column, step: int) -> Column:
    """Smallest multiple of ``step`` that is >= the value (integers)."""
    v = col_or(c)
    return (F.ceil(v / F.lit(step)) * F.lit(step)).cast("bigint")


def is_empty_or_null(arr: str | Column) -> Column:
    a = col_or(arr)
    return a.isNull() | (F.size(a) == 0)


def header_map(raw: str | Column) -> Column:
    """Parse a ``k=v;k=v`` header into a map.

    Entries are split on ';' and then on the first '='. A repeated key keeps its
    last value; an entry without '=' maps its key to NULL; a header that is
    NULL or '-' gives NULL. Duplicates are dropped before the map is built, so
    no session setting on duplicate map keys is needed.
    """
    r = col_or(raw)
    entries = F.transform(
        F.split(r, ";"),
        lambda e: F.struct(
            F.substring_index(e, "=", 1).alias("key"),
            F.when(F.instr(e, "=") > 0, F.substr(e, F.instr(e, "=") + 1)).alias("value"),
        ),
    )
    return F.when(r.isNull() | (r == "-"), F.lit(None)).otherwise(_last_wins_map(entries))


def _last_wins_map(entries: Column) -> Column:
    kept = F.filter(
        entries,
        lambda x, i: ~F.exists(F.slice(entries, i + 2, F.size(entries) - i - 1), lambda y: y["key"] == x["key"]),
    )
    return F.map_from_entries(kept)


def url_param(query: str | Column, key: str) -> Column:
    """First value of ``key`` in a URL query string (with or without '?'), URL-decoded."""
    q = F.regexp_replace(col_or(query), r"^\?", "")
    raw = F.regexp_extract(q, r"(?:^|&)" + key + r"=([^&]*)", 1)
    has = q.rlike(r"(?:^|&)" + key + r"=")
    return F.when(has, F.try_url_decode(F.regexp_replace(raw, r"\+", "%2B")))


def has_url_param(query: str | Column, key: str) -> Column:
    q = F.regexp_replace(col_or(query), r"^\?", "")
    return F.coalesce(q.rlike(r"(?:^|&)" + key + r"(?:=|&|$)"), F.lit(False))


def ipv4_to_long(ip: str | Column) -> Column:
    """Dotted IPv4 address as a 32-bit number; NULL when not dotted IPv4."""
    s = col_or(ip)
    ok = s.rlike(r"^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}$")
    parts = F.split(s, r"\.")
    value = (parts.getItem(0).cast("bigint") * 16777216 + parts.getItem(1).cast("bigint") * 65536
             + parts.getItem(2).cast("bigint") * 256 + parts.getItem(3).cast("bigint"))
    return F.when(ok, value)


def entropy_bits(count_col: str | Column, total_col: str | Column) -> Column:
    """Per-value term of the entropy, to be summed: -(c/N) log2(c/N)."""
    c = col_or(count_col).cast("double")
    n = col_or(total_col).cast("double")
    return -(c / n) * F.log2(c / n)


def md5_hex(*cols: Column) -> Column:
    return F.md5(F.concat(*[F.coalesce(c, F.lit("")) for c in cols]))


def query_map(query: str | Column) -> Column:
    """Parameters of a URL query string (with or without '?') as a map; the first value of a key wins.

    Only ``key=value`` entries count; values stay URL-encoded (see
    :func:`decoded`). A NULL query gives NULL.
    """
    q = F.regexp_replace(col_or(query), r"^\?", "")
    entries = F.filter(F.split(q, "&"), lambda e: F.instr(e, "=") > 0)
    kv = F.transform(entries, lambda e: F.struct(F.substring_index(e, "=", 1).alias("key"),
                                                 F.substr(e, F.instr(e, "=") + 1).alias("value")))
    first = F.filter(kv, lambda x, i: ~F.exists(F.slice(kv, 1, i), lambda y: y["key"] == x["key"]))
    return F.map_from_entries(first)


def decoded(value: str | Column) -> Column:
    """URL-decode a parameter value, keeping a literal '+' as '+'."""
    return F.try_url_decode(F.regexp_replace(col_or(value), r"\+", "%2B"))
