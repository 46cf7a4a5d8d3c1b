import pytest


def test_week_start_is_sunday(spark):
    from tessera.functions.dates import week_start
    df = spark.createDataFrame([("2025-01-05",), ("2025-01-04",), ("2025-01-11",)], "d string").selectExpr("cast(d as date) d")
    assert [str(r.w) for r in df.select(week_start("d").alias("w")).collect()] == ["2025-01-05", "2024-12-29", "2025-01-05"]
