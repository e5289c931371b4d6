"""Parsing of request host names into project parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagelens.functions.columns import col_or


def normalize_host(host: str | Column) -> Column:
    """Split a host such as ``en.m.pedia.example`` into its parts.

    Returns ``struct<project_class, project, qualifiers array<string>, tld,
    project_family>``. For a lower-cased, trimmed host of at least three
    dot-separated parts: project is the first part, tld the last,
    project_class and project_family the second-to-last, qualifiers the parts
    in between. Anything else gives NULL parts and no qualifiers.
    """
    h = F.lower(F.trim(col_or(host)))
    parts = F.split(h, r"\.")
    n = F.size(parts)
    valid = h.isNotNull() & (h != "-") & (n >= 3)
    family = F.try_element_at(parts, F.lit(-2))
    return F.struct(
        F.when(valid, family).alias("project_class"),
        F.when(valid, F.try_element_at(parts, F.lit(1))).alias("project"),
        F.when(valid, F.slice(parts, 2, n - 3)).otherwise(F.array().cast("array<string>")).alias("qualifiers"),
        F.when(valid, F.try_element_at(parts, F.lit(-1))).alias("tld"),
        F.when(valid, family).alias("project_family"),
    )


def project_of_host(host: str | Column) -> Column:
    """Host without its last dot-part and without a ``.m`` qualifier, e.g. ``en.pedia``."""
    h = F.lower(col_or(host))
    no_tld = F.regexp_replace(h, r"\.[^.]*$", "")
    return F.regexp_replace(no_tld, r"\.m\.", ".")
