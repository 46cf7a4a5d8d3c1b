"""Cleaning operators: repeats, standardisation, imputation, schema conformance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import ci_ai, normalize_text


def _equality_keys(df: DataFrame, cols: Sequence[str], text_insensitive: bool) -> list[Column]:
    """Grouping keys for row equality: text under the case/accent-insensitive collation."""
    types = dict(df.dtypes)
    keys = []
    for c in cols:
        if text_insensitive and types[c] == "string":
            keys.append(ci_ai(c).alias(f"_k_{c}"))
        else:
            keys.append(F.col(c).alias(f"_k_{c}"))
    return keys


def duplicate_groups(df: DataFrame, cols: Sequence[str] | None = None, text_insensitive: bool = True,
                     count_name: str = "copies", min_copies: int = 2) -> DataFrame:
    """Groups of equal rows (NULL equal to NULL) with their number of copies.

    Each group is shown by its smallest row by code points. Groups with fewer than ``min_copies``
    rows are absent.
    """
    cols = list(cols or df.columns)
    grouped = df.groupBy(*_equality_keys(df, cols, text_insensitive)).agg(
        F.min(F.struct(*cols)).alias("_row"), F.count(F.lit(1)).alias(count_name)
    )
    return grouped.filter(F.col(count_name) >= min_copies).select(
        *[F.col(f"_row.{c}").alias(c) for c in cols], count_name
    )


def remove_duplicates(df: DataFrame, cols: Sequence[str] | None = None, text_insensitive: bool = True) -> DataFrame:
    """Keep one copy of each group of equal rows: the smallest by code points.

    A grouped ``min(struct)`` rather than a numbered window: it combines map-side, so a key held
    by many rows does not gather into a single task.
    """
    cols = list(cols or df.columns)
    if not text_insensitive:
        return df.dropDuplicates(cols)
    return duplicate_groups(df, cols, text_insensitive, "_n", 1).drop("_n")


def canonicalize_prefix(c: str, prefix: str, value: str) -> Column:
    """Values starting with ``prefix`` in any case become ``value``; others pass through."""
    return F.when(F.col(c).ilike(f"{prefix}%"), F.lit(value)).otherwise(F.col(c))


def strip_punctuation(c: str, starts_with: str, char: str = ".") -> Column:
    """Values starting with ``starts_with`` (any case) lose every ``char`` and are trimmed."""
    fixed = F.trim(F.replace(F.col(c), F.lit(char), F.lit("")))
    return F.when(F.col(c).ilike(f"{starts_with}%"), fixed).otherwise(F.col(c))


def impute_from_peers(df: DataFrame, keys: Sequence[str], col: str, text_insensitive: bool = True,
                      collation: str = "UNICODE_CI_AI") -> DataFrame:
    """Fill NULL ``col`` from the smallest non-NULL value among rows with the same ``keys``.

    Keys compare under ``collation`` when ``text_insensitive`` (``UTF8_LCASE`` ignores case only).
    Peers are found by a grouped ``min`` joined back on the keys, not by pairing every row with every
    peer. Rows with a NULL key have no peers.
    """
    kcols = [F.collate(F.col(k), collation) if text_insensitive else F.col(k) for k in keys]
    knames = [f"_peer_{k}" for k in keys]
    donors = (
        df.filter(F.col(col).isNotNull())
        .groupBy(*[k.alias(n) for k, n in zip(kcols, knames)])
        .agg(F.min(col).alias("_donor"))
    )
    keyed = df.select("*", *[k.alias(n) for k, n in zip(kcols, knames)])
    joined = keyed.join(donors, knames, "left")
    return joined.withColumn(col, F.coalesce(F.col(col), F.col("_donor"))).select(*df.columns)


def drop_all_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where every one of ``cols`` is NULL."""
    return df.dropna(how="all", subset=list(cols))


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is TRUE; rows where it is FALSE or NULL stay."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows where ``cond`` is TRUE; other rows (and NULL conditions) pass through."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def coerce_numeric(c: str | Column) -> Column:
    """Text to DOUBLE; text that is not a finite number becomes NULL."""
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    x = F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text).try_cast("double")
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add missing columns as typed NULLs, cast present ones, and select in the schema's order."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields
    ])


def map_synonyms(c: str | Column, synonyms: Sequence[tuple[str, str]]) -> Column:
    """Normalise a label: an exact synonym first, else the first key in list order found inside it,
    else the normalised label itself. ``synonyms`` is an ordered list of ``(key, value)``."""
    label = normalize_text(c)
    exact = F.create_map(*[F.lit(x) for kv in synonyms for x in kv])
    contained = None
    for key, value in reversed(synonyms):
        contained = F.when(label.contains(key), F.lit(value)) if contained is None else \
            F.when(label.contains(key), F.lit(value)).otherwise(contained)
    return F.coalesce(F.element_at(exact, label), contained, label)


def fill_median(df: DataFrame, col: str, default: float = 200.0, name: str | None = None,
                flag: str | None = None) -> DataFrame:
    """Replace missing, non-finite or non-positive ``col`` with the column median.

    The median is over non-NULL values (zeros included); when it is NULL or not above 0, ``default``
    is used. It is one scalar subquery, computed once.
    """
    med = df.select(F.median(col)).scalar()
    m = F.when(med.isNull() | (med <= 0), F.lit(default)).otherwise(med)
    x = F.col(col)
    usable = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))) & (x > 0)
    out = df.withColumn(name or col, F.when(usable, x).otherwise(m))
    if flag:
        out = out.withColumn(flag, ~usable)
    return out


#: Numbers of exact copies are made this many at a time.
_COPIES_AT_ONCE = 10_000


def number_duplicates(df: DataFrame, keys: Sequence[str] | None = None, order: Sequence[str] = (), name: str = "row_num",
                      text_insensitive: bool = True, first: int = 1) -> DataFrame:
    """Number the rows of each group with equal ``keys`` (default: all columns; NULL equals NULL) 1, 2, ... as ``name``.

    Rows count in ascending order of the columns ``order``, then of all columns, text by code points; those numbered
    below ``first`` are left out. Exact copies are counted first. A window over the few distinct spellings of a
    group then tells where the numbers of each begin, and only the result is written out copy by copy:
    however many copies a group has, they are never sorted or gathered.
    """
    cols = df.columns
    spellings = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    group = Window.partitionBy(*_equality_keys(df, keys or cols, text_insensitive)).orderBy(F.struct(*order, *cols))
    last = F.sum("_copies").over(group)
    numbered = spellings.select(*cols, F.greatest(last - F.col("_copies") + 1, F.lit(first)).alias("_from"), last.alias("_to"))
    starts = numbered.where("_from <= _to").select(
        *cols, "_to", F.explode(F.sequence("_from", "_to", F.lit(_COPIES_AT_ONCE).cast("long"))).alias("_at"))
    upto = F.least("_to", F.col("_at") + _COPIES_AT_ONCE - 1)
    return starts.select(*cols, F.explode(F.sequence("_at", upto).cast("array<int>")).alias(name))


def find_duplicates(df: DataFrame, keys: Sequence[str] | None = None, order: Sequence[str] = (),
                    text_insensitive: bool = True) -> DataFrame:
    """The second and later copies of each group of equal rows, with their number ``row_num``."""
    return number_duplicates(df, keys, order, "row_num", text_insensitive, first=2)


def rename_aliases(df: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Rename header variants to one name; aliases whose column is absent are ignored."""
    present = {old: new for old, new in aliases.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df
