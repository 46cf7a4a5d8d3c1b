"""Window operators: trailing windows, running totals, ranks, moving averages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import join_null_safe


def entity_latest(df: DataFrame, entity: str, date: str, name: str = "latest_date") -> DataFrame:
    """Each entity's last ``date``, as a grouped aggregate (partial aggregation, skew-safe)."""
    return df.groupBy(entity).agg(F.max(date).alias(name))


def trailing_window(df: DataFrame, entity: str, date: str, days: int, keep_anchor: bool = False,
                    latest: DataFrame | None = None) -> DataFrame:
    """Keep rows with ``latest - days <= date <= latest``, ``latest`` being that entity's last date.

    Both ends are included, so 30 days span 31 dates. The anchor is a grouped maximum joined back on
    the entity key rather than a window over the entity.

    Adaptive execution splits a very active entity's rows in that join only where the last dates are a
    stored table. For large ``df``, pass them as ``latest`` (``entity, latest_date``).
    """
    anchors = (entity_latest(df, entity, date) if latest is None else latest).withColumnRenamed("latest_date", "_anchor")
    out = df.join(anchors, entity, "inner").filter(
        (F.col(date) >= F.date_sub(F.col("_anchor"), days)) & (F.col(date) <= F.col("_anchor"))
    )
    return out if keep_anchor else out.drop("_anchor")


def running_total(df: DataFrame, keys: Sequence[str | Column], order: str | Column, col: str, name: str) -> DataFrame:
    """Cumulative sum with the default ``RANGE`` frame: rows tied on ``order`` share a value."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(name, F.sum(col).over(w))


def rank_within(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    tiebreak: Sequence[Column] = (),
    names: tuple[str, str, str] = ("row_num", "rank", "dense_rank"),
) -> DataFrame:
    """``ROW_NUMBER``, ``RANK`` and ``DENSE_RANK`` within ``keys``; ``tiebreak`` orders the row number only."""
    w = Window.partitionBy(*keys).orderBy(*order)
    wt = Window.partitionBy(*keys).orderBy(*order, *tiebreak)
    return df.select(
        "*",
        F.row_number().over(wt).alias(names[0]),
        F.rank().over(w).alias(names[1]),
        F.dense_rank().over(w).alias(names[2]),
    )


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, name: str) -> DataFrame:
    """Rows whose dense rank within ``keys`` is at most ``n``; ties can return more than ``n`` rows."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.dense_rank().over(w)).filter(F.col(name) <= n)


def moving_average(df: DataFrame, keys: Sequence[str], order: str, col: str, n: int = 7, name: str | None = None) -> DataFrame:
    """Mean of the current and ``n - 1`` previous points (rows, not days); shorter at the start."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-(n - 1), 0)
    return df.withColumn(name or f"moving_avg_{n}", F.avg(col).over(w))


def partition_average(df: DataFrame, keys: Sequence[str | Column], col: str, name: str) -> DataFrame:
    """Group mean of ``col`` on every row."""
    return df.withColumn(name, F.avg(col).over(Window.partitionBy(*keys)))


def bucketed_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    col: str,
    name: str,
    bucket_width: int = 65536,
) -> DataFrame:
    """Cumulative sum of ``col`` within ``keys`` ordered by the integer column ``order``; rows tied on
    ``order`` share a value (``RANGE`` frame).

    A plain window would sort every row of a group in one task. Here ``order`` is cut into ranges of
    ``bucket_width``; each range is summed by a grouped aggregate, the range totals are accumulated
    over the small per-range table, and rows are then summed only within their own range.
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_width)).cast("long")
    with_bucket = df.withColumn("_rt_bucket", bucket)
    totals = with_bucket.groupBy(*keys, "_rt_bucket").agg(F.sum(col).alias("_rt_bucket_sum"))
    prior = Window.partitionBy(*keys).orderBy("_rt_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_rt_bucket", F.sum("_rt_bucket_sum").over(prior).alias("_rt_offset"))
    inner = Window.partitionBy(*keys, "_rt_bucket").orderBy(order)
    within = with_bucket.withColumn("_rt_within", F.sum(col).over(inner))
    joined = join_null_safe(within, offsets, [*keys, "_rt_bucket"], "inner")
    # NULL-safe: an all-NULL prefix stays NULL, as SUM over a window would leave it.
    total = F.when(F.col("_rt_offset").isNull(), F.col("_rt_within")).when(
        F.col("_rt_within").isNull(), F.col("_rt_offset")).otherwise(F.col("_rt_offset") + F.col("_rt_within"))
    return joined.withColumn(name, total).drop("_rt_bucket", "_rt_offset", "_rt_within")


def ranks_by_value(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    descending: bool = True,
    tiebreak: str | None = None,
    names: tuple[str, str, str] = ("row_num", "rank", "dense_rank"),
    bucket_width: int = 65536,
) -> DataFrame:
    """``ROW_NUMBER``, ``RANK`` and ``DENSE_RANK`` of ``value`` within ``keys``; NULL values rank last.

    Rank and dense rank come from counts per distinct value, accumulated over the small table of
    distinct values, so no task sorts a whole group. The row number adds the row's position among
    rows tied on the value, ordered by the integer column ``tiebreak``: a bucketed running count of
    tied rows with a smaller ``tiebreak`` plus the row's number among rows sharing its ``tiebreak``.
    A large tie group (many equal salaries) is therefore never sorted in one task either.
    """
    per_value = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rk_n"))
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked_values = per_value.select(
        *keys, value,
        (F.coalesce(F.sum("_rk_n").over(before), F.lit(0)) + 1).cast("int").alias(names[1]),
        (F.coalesce(F.count(F.lit(1)).over(before), F.lit(0)) + 1).cast("int").alias(names[2]),
    )
    tie_keys = [*keys, value]
    if tiebreak is None:
        numbered = df.withColumn("_rk_pos", F.row_number().over(Window.partitionBy(*tie_keys).orderBy(F.lit(1))))
    else:
        counted = bucketed_running_total(df.withColumn("_rk_one", F.lit(1)), tie_keys, tiebreak, "_rk_one",
                                         "_rk_upto", bucket_width)
        same = Window.partitionBy(*tie_keys, tiebreak)
        numbered = counted.withColumn(
            "_rk_pos", F.col("_rk_upto") - F.count(F.lit(1)).over(same)
            + F.row_number().over(same.orderBy(F.lit(1)))).drop("_rk_one", "_rk_upto")
    joined = join_null_safe(numbered, ranked_values, tie_keys, "left")
    return joined.withColumn(names[0], (F.col(names[1]) + F.col("_rk_pos") - 1).cast("int")).drop("_rk_pos")
