"""Joins and subqueries.

Joins are equi-joins. Join strategy is left to Catalyst and adaptive execution: a side is broadcast
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``, otherwise the join
shuffles and AQE splits skewed partitions. Where few keys hold most rows, ``join_spread`` deals them over
more tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000
BITS_PER_ID = 32
MOST_BITS = 1 << 27


def offset_join(
    a: DataFrame,
    b: DataFrame,
    key: str,
    offset: int = 1,
    a_cols: Sequence[str] = (),
    b_cols: dict[str, str] | None = None,
) -> DataFrame:
    """Pair each row of ``a`` with the rows of ``b`` whose ``key`` is ``a.key + offset``.

    Gaps in the key drop rows, so this is not ``lead``. ``b_cols`` maps b's columns to output names.
    """
    left = a.select(*(a_cols or a.columns)).alias("a")
    b_cols = b_cols or {c: f"next_{c}" for c in b.columns}
    right = b.select(*[F.col(c).alias(n) for c, n in b_cols.items()]).alias("b")
    rkey = b_cols[key]
    return left.join(right, F.col(f"a.{key}") + F.lit(offset) == F.col(f"b.{rkey}"), "inner")


def semi_join(a: DataFrame, b: DataFrame, on: str | Sequence[str] | Column) -> DataFrame:
    """Rows of ``a`` with at least one match in ``b`` (``IN (subquery)``), each once."""
    return a.join(b, on, "left_semi")


def may_be_among(rows: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts, neither of them moved: those whose ``key`` may be among ``ids``, and those where it is not.

    Every task gets a bitmap of the hashed ids, 32 bits for each and never more than 16 MB. The first part has all rows
    with one of the ids, and about 3 % of the others (more from 4 million ids on). ``ids`` is read three times, so it
    should be a stored table.
    """
    bits = min(MOST_BITS, max(1, ids.count()) * BITS_PER_ID)
    kind = rows.schema[key].dataType
    place = F.pmod(F.xxhash64(F.col(key).cast(kind)), F.lit(bits)) + 1
    bitmaps = ids.select(F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place).alias("_bit")).repartition(
        "_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))
    bit = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) > 0, F.lit(False))
    marked = rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bitmaps), "_bucket", "left")
    return marked.where(found).select(rows.columns), marked.where(~found).select(rows.columns)


def without_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not among ``ids``: an anti join for wide rows of which most stay.

    Only rows that may have one of the ids are joined; all others are left where they lie, however many ids there are.
    """
    maybe, other = may_be_among(rows, ids, key)
    return other.union(maybe.join(ids.select(key), key, "left_anti").select(rows.columns))


def with_scalar(df: DataFrame, name: str, source: DataFrame, agg: Column) -> DataFrame:
    """Attach a global aggregate of ``source`` to every row of ``df`` as column ``name``.

    The aggregate is an uncorrelated scalar subquery: computed once, with partial aggregation.
    """
    return df.withColumn(name, source.select(agg).scalar())


def chain_joins(first: DataFrame, *steps: tuple[DataFrame, str | Sequence[str] | Column, str]) -> DataFrame:
    """Join ``first`` with each ``(other, on, how)`` in turn."""
    out = first
    for other, on, how in steps:
        out = out.join(other, on, how)
    return out


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where NULL matches NULL (``<=>``); the right side's key copies are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_ns_{c}") if c in cols else F.col(c) for c in right.columns])
    l = left.alias("_ns_left")
    cond = [F.col(f"_ns_left.{c}").eqNullSafe(F.col(f"_ns_{c}")) for c in cols]
    return l.join(renamed, cond, how).drop(*[f"_ns_{c}" for c in cols])


def spread_by(df: DataFrame, *keys: str, rows: int = 0) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into ``spark.sql.shuffle.partitions`` parts before a row
    expansion (explode, broadcast join to candidates) or an aggregate that keeps about every row.

    A small input may sit in one file split, and an expansion placed after it would run in a single
    task. The explicit partition count keeps adaptive execution from merging the parts back, and a
    later window or aggregate on the same keys reuses this partitioning without another shuffle.
    With ``rows``, how many ``df`` has at most, there are enough parts for ``ROWS_PER_TASK`` in each, so that
    the memory of a task does not grow with the table.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(n, math.ceil(rows / ROWS_PER_TASK)), *keys)


def join_spread(df: DataFrame, lookup: DataFrame, key: str, spread: str, how: str = "inner", parts: int = 32) -> DataFrame:
    """Join ``df`` with a small ``lookup`` on ``key`` when few keys hold most rows of ``df``.

    Every ``lookup`` row is repeated for each of ``parts`` parts, and the rows of a key are dealt over the parts
    by the hash of their column ``spread``. So no task gets all rows of a key, whether or not the lookup turns
    out small enough to broadcast.
    """
    copies = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = df.withColumn("_part", F.pmod(F.hash(spread), F.lit(parts)))
    return dealt.join(copies, [key, "_part"], how).select(*df.columns, *[c for c in lookup.columns if c != key])
