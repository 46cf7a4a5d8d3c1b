"""Gap-free numbering without moving all rows to one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_ids(df: DataFrame, bucket: str, order: Sequence[str | Column], name: str) -> DataFrame:
    """Number rows 1, 2, ... by ``(bucket, *order)`` with no gaps.

    Rows are numbered inside each bucket by a window partitioned on the bucket, and each bucket is
    offset by the row count of all earlier buckets. Only the per-bucket counts (one row per bucket)
    pass through a global window, so no single task sees the whole table. Bucket bounds come from
    the data itself, so the numbering is deterministic when the plan is evaluated more than once.
    """
    # One partitioning by bucket serves both the per-bucket counts and the numbering inside buckets.
    df = df.repartition(bucket)
    counts = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    offsets = counts.select(
        bucket,
        (F.sum("_bucket_rows").over(Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_bucket_offset"),
    ).fillna(0, ["_bucket_offset"])
    within = df.withColumn("_in_bucket", F.row_number().over(Window.partitionBy(bucket).orderBy(*order)))
    return (
        within.join(offsets, bucket, "inner")
        .withColumn(name, (F.col("_bucket_offset") + F.col("_in_bucket")).cast("long"))
        .drop("_bucket_offset", "_in_bucket")
    )
