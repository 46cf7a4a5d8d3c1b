"""Numeric helpers: clamps, logistic and softmax, seeded uniforms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column | float) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(c) if isinstance(c, str) else F.lit(c)


def clip(c: str | Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clamp to ``[lo, hi]``; NULL stays NULL (``greatest``/``least`` alone would skip it)."""
    x = _col(c)
    out = x
    if lo is not None:
        out = F.greatest(out, F.lit(lo))
    if hi is not None:
        out = F.least(out, F.lit(hi))
    return F.when(x.isNull(), F.lit(None)).otherwise(out)


def clip_round(c: str | Column, lo: float, hi: float, digits: int | None = None) -> Column:
    """Clamp, then round to ``digits`` decimals, or truncate to an integer when ``digits`` is None."""
    x = clip(c, lo, hi)
    return x.cast("long") if digits is None else F.round(x, digits)


def logistic(c: str | Column) -> Column:
    """``1 / (1 + e^-x)``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(c)))


def softmax_stage(df, score_cols: list[str], out_cols: list[str]):
    """Softmax of the named score columns as new columns ``out_cols``, the maximum subtracted first.

    Computed over successive projections (maximum, exponentials, shares), so each score is
    evaluated once.
    """
    others = [c for c in df.columns if c not in score_cols]
    m = df.select(*others, *score_cols, F.greatest(*[F.col(c) for c in score_cols]).alias("_sm_max"))
    e = m.select(*others, *[F.exp(F.col(c) - F.col("_sm_max")).alias(f"_sm_e{i}") for i, c in enumerate(score_cols)])
    total = F.col("_sm_e0")
    for i in range(1, len(score_cols)):
        total = total + F.col(f"_sm_e{i}")
    t = e.select("*", total.alias("_sm_total"))
    return t.select(*others, *[(F.col(f"_sm_e{i}") / F.col("_sm_total")).alias(o) for i, o in enumerate(out_cols)])


def softmax(*scores: Column) -> list[Column]:
    """Softmax of the given score columns, the maximum subtracted first for stability."""
    m = F.greatest(*scores)
    exps = [F.exp(s - m) for s in scores]
    total = exps[0]
    for e in exps[1:]:
        total = total + e
    return [e / total for e in exps]


def seeded_uniform(seed: int | str, *keys: str | Column) -> Column:
    """Reproducible uniform in [0, 1) from a seed and row keys.

    The value is the integer of the first 8 hex digits of the MD5 of the UTF-8 text
    ``seed:key1:key2...`` divided by 2^32. It depends only on the row's own keys, so it does not
    change with partitioning or task retries.
    """
    parts = [F.lit(str(seed))] + [_col(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
