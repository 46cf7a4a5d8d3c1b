"""Filters and predicates: comparisons on text without case or accents, patterns, missing values,
allow/deny lists, first-match buckets, constraint counts and paging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import ci_ai


def filter_text(df: DataFrame, col: str, value: str, negate: bool = False) -> DataFrame:
    """Rows whose ``col`` equals (or, with ``negate``, differs from) ``value`` ignoring case and
    accents; NULL never matches either way."""
    eq = ci_ai(col) == F.lit(value)
    return df.filter(~eq if negate else eq)


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """``LIKE`` without regard to case: ``%`` any run, ``_`` one character (``a___`` is four long)."""
    return df.filter(F.col(col).ilike(pattern))


def filter_missing(df: DataFrame, cols: Sequence[str], missing: bool = True, blank: bool = False,
                   all_of: bool = False) -> DataFrame:
    """Rows where the columns are missing (NULL, or also ``''`` with ``blank``), any of them by
    default or every one with ``all_of``; ``missing=False`` keeps the complement."""
    tests = [F.col(c).isNull() | (F.col(c) == "") if blank else F.col(c).isNull() for c in cols]
    cond = tests[0]
    for t in tests[1:]:
        cond = (cond & t) if all_of else (cond | t)
    cond = F.coalesce(cond, F.lit(True))
    return df.filter(cond if missing else ~cond)


def filter_members(df: DataFrame, col: str, allow: Sequence[str] | None = None,
                   deny: Sequence[str] | None = None, keep_null: bool = True) -> DataFrame:
    """Allow and deny lists; with only a deny list, NULL values stay when ``keep_null``."""
    c = F.col(col)
    out = df
    if allow is not None:
        out = out.filter(c.isin(list(allow)))
    if deny is not None:
        out = out.filter((c.isNull() & F.lit(keep_null)) | ~c.isin(list(deny)))
    return out


def case_bucket(rules: Sequence[tuple[Column, str]], default: str | None = None) -> Column:
    """The label of the first rule whose condition holds; ``default`` (NULL) when none does."""
    out = F.lit(default)
    for cond, label in reversed(rules):
        out = F.when(cond, F.lit(label)).otherwise(out)
    return out


def check_constraints(df: DataFrame, key: str | None = None, not_null: Sequence[str] = (),
                      max_len: dict[str, int] | None = None) -> DataFrame:
    """Violation counts of a key, required columns and text lengths (characters), one row per check,
    zero counts included; the table is scanned once."""
    aggs: dict[str, Column] = {}
    if key:
        aggs[f"{key}_null"] = F.count_if(F.col(key).isNull())
        aggs[f"{key}_repeated"] = F.count(F.lit(1)) - F.count_distinct(key) - F.count_if(F.col(key).isNull())
    for c in not_null:
        aggs[f"{c}_null"] = F.count_if(F.col(c).isNull())
    for c, n in (max_len or {}).items():
        aggs[f"{c}_too_long"] = F.count_if(F.char_length(c) > n)
    counts = df.agg(*[v.cast("long").alias(k) for k, v in aggs.items()])
    return counts.unpivot([], list(aggs), "check_name", "violations")


def page(df: DataFrame, order: Sequence[Column], offset: int, n: int) -> DataFrame:
    """``LIMIT offset, n``: skip ``offset`` rows in ``order`` and take ``n``."""
    return df.orderBy(*order).offset(offset).limit(n)


def labelled_union(segments: Sequence[tuple[DataFrame, str]], cols: Sequence[str], label: str = "label",
                   order: Sequence[str] = ()) -> DataFrame:
    """Distinct union of labelled row sets (positional, as ``UNION``), optionally sorted."""
    parts = [df.select(*cols, F.lit(name).alias(label)) for df, name in segments]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    out = out.distinct()
    return out.orderBy(*order) if order else out
