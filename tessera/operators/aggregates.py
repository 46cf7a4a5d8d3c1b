"""Aggregations: grouped statistics, two-level aggregates, shares, dispersion, trend lines, unpivot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import join_null_safe


def group_stats(df: DataFrame, keys: Sequence[str | Column], col: str, prefix: str | None = None) -> DataFrame:
    """``AVG``, ``MAX``, ``MIN`` and non-NULL ``COUNT`` of ``col`` per group."""
    p = prefix or col
    return df.groupBy(*keys).agg(
        F.avg(col).cast("double").alias(f"avg_{p}"),
        F.max(col).alias(f"max_{p}"),
        F.min(col).alias(f"min_{p}"),
        F.count(col).alias(f"{p}_count"),
    )


def count_distinct_where(col: str | Column, cond: Column | None = None) -> Column:
    """Exact distinct count of ``col``, optionally only over rows meeting ``cond``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.count_distinct(c if cond is None else F.when(cond, c))


def single_value(col: str | Column) -> Column:
    """The group's value when every row holds the same non-NULL value, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c)), F.min(c))


def fixed_aggregate(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Aggregate at the grain ``keys`` and attach the result to every row.

    Written as a grouped aggregate joined back, not as a window: the aggregate combines map-side,
    and the join survives a key that holds a large share of the rows (AQE splits skewed partitions).
    NULL keys form one group, as in ``GROUP BY``.
    """
    return join_null_safe(df, df.groupBy(*keys).agg(*aggs), list(keys), "left")


def value_shares(df: DataFrame, col: str, count_name: str = "users", share_name: str = "share") -> DataFrame:
    """Rows per distinct non-NULL value of ``col`` and their share of all such rows, largest first."""
    counted = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    total = counted.select(F.sum(count_name)).scalar()
    return counted.withColumn(share_name, F.col(count_name) / total).orderBy(F.desc(share_name), col)


def dispersion(df: DataFrame, keys: Sequence[str], col: str, prefix: str) -> DataFrame:
    """Count, minimum, mean, sum, sample standard deviation and sample variance of ``col``."""
    return df.filter(F.col(col).isNotNull()).groupBy(*keys).agg(
        F.count(col).alias("n_days"),
        F.min(col).alias(f"min_{prefix}"),
        F.avg(col).alias(f"mean_{prefix}"),
        F.sum(col).alias(f"sum_{prefix}"),
        F.stddev_samp(col).alias(f"stddev_{prefix}"),
        F.var_samp(col).alias(f"var_{prefix}"),
    )


def linear_trend(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Ordinary least-squares line of ``y`` on ``x`` per group: slope, intercept and r2.

    NULL when the group has fewer than two distinct ``x`` among rows with a ``y``.
    """
    return df.groupBy(*keys).agg(
        F.regr_slope(F.col(y), F.col(x).cast("double")).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x).cast("double")).alias("intercept"),
        F.regr_r2(F.col(y), F.col(x).cast("double")).alias("r2"),
    )


def measures_to_rows(df: DataFrame, ids: Sequence[str], measures: dict[str, str], name: str, value: str) -> DataFrame:
    """Turn the chosen measure columns into ``(name, value)`` rows; ``measures`` maps column to label."""
    renamed = df.select(*ids, *[F.col(c).cast("double").alias(label) for c, label in measures.items()])
    return renamed.unpivot(list(ids), list(measures.values()), name, value)
