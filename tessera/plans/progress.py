"""Body-progress dashboard metrics for all users at once.

Readings of users missing from ``dim_users`` are dropped. A user's window is anchored on the user's
own latest reading date ``L`` and keeps readings dated ``L - days`` through ``L``. Per-user anchors
are grouped aggregates joined back, so one user with very many readings does not gather into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import signed_label
from tessera.operators.aggregates import linear_trend, measures_to_rows, single_value
from tessera.operators.windows import entity_latest, trailing_window
from tessera.plans.nutrition import check_days
from tessera.plans.star import progress_extract
from tessera.sources.tables import scan_table

MEASURES = ["weight_kg", "waist_cm", "bodyfat_est_pct"]


def known_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale readings of users present in ``dim_users``."""
    users = scan_table(spark, data_dir, "dim_users").select("user_id")
    return scan_table(spark, data_dir, "fact_body_metrics").join(users, "user_id", "left_semi")


def values_on(readings: DataFrame, days_table: DataFrame, date_name: str, pick) -> DataFrame:
    """Per user: ``pick`` (max or min) of each measure over the readings dated ``date_name``."""
    on_day = readings.join(days_table, "user_id", "inner").filter(F.col("metric_date") == F.col(date_name))
    return on_day.groupBy("user_id", date_name).agg(*[pick(m).alias(m) for m in MEASURES])


def latest_values(readings: DataFrame) -> DataFrame:
    return values_on(readings, entity_latest(readings, "user_id", "metric_date", "latest_date"), "latest_date", F.max)


def window_start_values(readings: DataFrame, days: int) -> DataFrame:
    window = trailing_window(readings, "user_id", "metric_date", check_days(days))
    return values_on(readings, window.groupBy("user_id").agg(F.min("metric_date").alias("start_date")), "start_date", F.min)


def window_change(readings: DataFrame, days: int) -> DataFrame:
    """Latest minus window-start value of each measure, per user."""
    last, first = latest_values(readings), window_start_values(readings, days)
    return last.alias("l").join(first.alias("s"), "user_id", "inner").select(
        "user_id", *[(F.col(f"l.{m}") - F.col(f"s.{m}")).alias(m.split("_")[0] + "_change") for m in MEASURES])


def latest_body_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, waist and body fat on each user's latest reading day (the larger of same-day readings)."""
    return latest_values(known_readings(spark, data_dir))


def window_start_body_values(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Measures on the first reading day inside the trailing window (the smaller of same-day readings)."""
    return window_start_values(known_readings(spark, data_dir), days)


def body_change(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Latest minus window-start value per measure, with a signed one-decimal weight label."""
    return window_change(known_readings(spark, data_dir), days).withColumn("weight_label", signed_label("weight_change", 1))


def user_profile(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Profile card per user with readings in the window: phase, diet and sex when single-valued,
    plus the smallest age, height and energy expenditure."""
    w = trailing_window(progress_extract(spark, data_dir), "user_id", "metric_date", check_days(days))
    return w.groupBy("user_id").agg(
        single_value("goal_phase").alias("goal_phase"), single_value("diet_preference").alias("diet_preference"),
        single_value("sex").alias("sex"), F.min("age").alias("age"), F.min("height_cm").alias("height_cm"),
        F.min("tdee_kcal").alias("tdee_kcal"))


def _daily_means(spark: SparkSession, data_dir: str, days: int) -> DataFrame:
    r = known_readings(spark, data_dir)
    w = trailing_window(r, "user_id", "metric_date", check_days(days), keep_anchor=True)
    return w.groupBy("user_id", "metric_date", "_anchor").agg(*[F.avg(m).alias(m) for m in MEASURES])


def body_metric_trend(spark: SparkSession, data_dir: str, days: int = 30, measure: str = "weight_kg") -> DataFrame:
    """Daily mean of one measure per user over the window, with its least-squares line.

    ``x`` counts days since the window start; the line is fitted per user on the daily aggregate.
    """
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}")
    daily = _daily_means(spark, data_dir, days).select(
        "user_id", "metric_date", F.col(measure).alias("daily_mean"),
        F.datediff("metric_date", F.date_sub("_anchor", days)).alias("x"))
    fit = linear_trend(daily.filter(F.col("daily_mean").isNotNull()), ["user_id"], "x", "daily_mean")
    return daily.join(fit, "user_id", "left").withColumn(
        "fitted", F.col("intercept") + F.col("slope") * F.col("x"))


def body_series_range(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Lowest and highest daily mean of each measure per user over the window."""
    daily = _daily_means(spark, data_dir, days)
    long = measures_to_rows(daily, ["user_id", "metric_date"], {m: m for m in MEASURES}, "measure", "v")
    return long.groupBy("user_id", "measure").agg(F.min("v").alias("min_daily"), F.max("v").alias("max_daily"))


# ---------------------------------------------------------------- reference SQL

_BASE_SQL = """
WITH r AS (SELECT m.* FROM fact_body_metrics m WHERE m.user_id IN (SELECT user_id FROM dim_users)),
a AS (SELECT user_id, max(metric_date) AS latest FROM r GROUP BY user_id),
w AS (SELECT r.*, a.latest FROM r JOIN a USING (user_id) WHERE r.metric_date >= a.latest - 30),
s AS (SELECT user_id, min(metric_date) AS start_date FROM w GROUP BY user_id),
lv AS (SELECT r.user_id, a.latest AS latest_date, max(weight_kg) AS weight_kg, max(waist_cm) AS waist_cm,
              max(bodyfat_est_pct) AS bodyfat_est_pct
       FROM r JOIN a ON r.user_id = a.user_id AND r.metric_date = a.latest GROUP BY r.user_id, a.latest),
sv AS (SELECT r.user_id, s.start_date, min(weight_kg) AS weight_kg, min(waist_cm) AS waist_cm,
              min(bodyfat_est_pct) AS bodyfat_est_pct
       FROM r JOIN s ON r.user_id = s.user_id AND r.metric_date = s.start_date GROUP BY r.user_id, s.start_date),
dm AS (SELECT user_id, metric_date, latest, avg(weight_kg) AS weight_kg, avg(waist_cm) AS waist_cm,
              avg(bodyfat_est_pct) AS bodyfat_est_pct FROM w GROUP BY user_id, metric_date, latest)
"""

LATEST_BODY_VALUES_SQL = _BASE_SQL + "SELECT * FROM lv"
WINDOW_START_BODY_VALUES_SQL = _BASE_SQL + "SELECT * FROM sv"
BODY_CHANGE_SQL = _BASE_SQL + """
SELECT lv.user_id, lv.weight_kg - sv.weight_kg AS weight_change, lv.waist_cm - sv.waist_cm AS waist_change,
       lv.bodyfat_est_pct - sv.bodyfat_est_pct AS bodyfat_change,
       CASE WHEN round(lv.weight_kg - sv.weight_kg, 1) > 0 THEN '+' ELSE '' END
         || CASE WHEN round(lv.weight_kg - sv.weight_kg, 1) = 0 THEN '0.0'
                 ELSE printf('%.1f', round(lv.weight_kg - sv.weight_kg, 1)) END AS weight_label
FROM lv JOIN sv USING (user_id)"""
USER_PROFILE_SQL = _BASE_SQL + """
SELECT w.user_id,
  CASE WHEN count(u.goal_phase) = count(*) AND min(u.goal_phase) = max(u.goal_phase) THEN min(u.goal_phase) END AS goal_phase,
  CASE WHEN count(u.diet_preference) = count(*) AND min(u.diet_preference) = max(u.diet_preference) THEN min(u.diet_preference) END AS diet_preference,
  CASE WHEN count(u.sex) = count(*) AND min(u.sex) = max(u.sex) THEN min(u.sex) END AS sex,
  min(u.age) AS age, min(u.height_cm) AS height_cm, min(u.tdee_kcal) AS tdee_kcal
FROM w JOIN dim_users u USING (user_id) GROUP BY w.user_id"""
BODY_METRIC_TREND_SQL = _BASE_SQL + """
, d AS (SELECT user_id, metric_date, weight_kg AS daily_mean, (metric_date - (latest - 30))::INT AS x FROM dm),
f AS (SELECT user_id, regr_slope(daily_mean, x) AS slope, regr_intercept(daily_mean, x) AS intercept,
             regr_r2(daily_mean, x) AS r2 FROM d WHERE daily_mean IS NOT NULL GROUP BY user_id)
SELECT d.user_id, d.metric_date, d.daily_mean, d.x, f.slope, f.intercept, f.r2, f.intercept + f.slope * d.x AS fitted
FROM d LEFT JOIN f USING (user_id)"""
BODY_SERIES_RANGE_SQL = _BASE_SQL + """
SELECT user_id, 'weight_kg' AS measure, min(weight_kg) AS min_daily, max(weight_kg) AS max_daily FROM dm GROUP BY user_id
UNION ALL SELECT user_id, 'waist_cm', min(waist_cm), max(waist_cm) FROM dm GROUP BY user_id
UNION ALL SELECT user_id, 'bodyfat_est_pct', min(bodyfat_est_pct), max(bodyfat_est_pct) FROM dm GROUP BY user_id"""
