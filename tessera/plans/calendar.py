"""Calendar dimension over the span of the fitness facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import date_parts
from tessera.sources.tables import scan_table

FACT_DATES = [("fact_meal_logs", "meal_date"), ("fact_body_metrics", "metric_date"),
              ("fact_workout_sessions", "session_date")]


def fact_date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the earliest and latest date over the meal, body-metric and session facts.

    Each fact table contributes its own partial min/max (only the date column is read).
    """
    parts = [scan_table(spark, data_dir, t).agg(F.min(c).alias("first_date"), F.max(c).alias("last_date"))
             for t, c in FACT_DATES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def date_dimension(span: DataFrame, first: str | Column = "first_date", last: str | Column = "last_date") -> DataFrame:
    """One row per calendar day from ``first`` to ``last`` inclusive with year, month, day,
    ISO-8601 week and English weekday name."""
    days = span.select(F.explode(F.sequence(F.col(first) if isinstance(first, str) else first,
                                            F.col(last) if isinstance(last, str) else last)).alias("date_id"))
    parts = date_parts("date_id")
    return days.select("date_id", *[v.alias(k) for k, v in parts.items()])


def build_date_dimension(spark: SparkSession, data_dir: str, start: str | dt.date | None = None,
                         days: int | None = None) -> DataFrame:
    """Calendar over the fitness data: from ``start`` (default: the earliest fact date) for ``days``
    days (default: through the latest fact date)."""
    span = fact_date_span(spark, data_dir)
    first = F.col("first_date") if start is None else F.lit(str(start)).cast("date")
    last = F.col("last_date") if days is None else F.date_add(first, days - 1)
    return date_dimension(span.select(first.alias("first_date"), last.alias("last_date")))


BUILD_DATE_DIMENSION_SQL = """
WITH span AS (
  SELECT min(d) AS first_date, max(d) AS last_date FROM (
    SELECT meal_date AS d FROM fact_meal_logs UNION ALL SELECT metric_date FROM fact_body_metrics
    UNION ALL SELECT session_date FROM fact_workout_sessions))
SELECT g::DATE AS date_id, year(g)::INT AS year, month(g)::INT AS month, day(g)::INT AS day,
       weekofyear(g)::INT AS week, dayname(g) AS day_name
FROM span, generate_series(span.first_date::TIMESTAMP, span.last_date::TIMESTAMP, INTERVAL 1 DAY) t(g)
"""
