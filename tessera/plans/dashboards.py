"""Headline cards of the three dashboards, filled from extracts that are stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import week_start
from tessera.operators.windows import entity_latest, trailing_window
from tessera.plans import star
from tessera.plans.nutrition import PROTEIN_G_PER_KG, check_days
from tessera.plans.progress import window_change
from tessera.sources.storage import materialize


def nutrition_cards(meals: DataFrame, days: int, target: float) -> DataFrame:
    """Mean daily calories and protein, calorie balance and protein adherence per user of the meal extract.

    Re-sent copies of a meal row count once. Daily intake sums each item; the balance uses the day's grams times its
    mean calories per 100 g. One daily aggregate gives both.
    """
    window = trailing_window(meals, "user_id", "meal_date", days, latest=materialize(
        entity_latest(meals, "user_id", "meal_date"), "last_meal_dates"))
    eaten = window.select("meal_log_id", "user_id", "meal_date", "grams", "calories_per_100g", "protein_g_per_100g",
                          "start_weight_kg").dropDuplicates(["meal_log_id"])
    daily = eaten.groupBy("user_id", "meal_date").agg(
        F.sum(F.col("grams") * F.col("calories_per_100g") / 100).alias("calories"),
        F.sum(F.col("grams") * F.col("protein_g_per_100g") / 100).alias("protein_g"),
        (F.sum("grams") * F.avg("calories_per_100g") / 100 - F.lit(float(target))).alias("balance"),
        F.max("start_weight_kg").alias("start_weight_kg"))
    protein_target = F.max("start_weight_kg") * PROTEIN_G_PER_KG
    return daily.groupBy("user_id").agg(
        F.avg("calories").alias("avg_daily_calories"), F.avg("protein_g").alias("avg_daily_protein_g"),
        F.avg("balance").alias("avg_calorie_balance"),
        F.try_divide(F.avg("protein_g"), F.nullif(protein_target, F.lit(0.0))).alias("protein_adherence"))


def training_cards(sets: DataFrame, days: int) -> DataFrame:
    """Sessions, active weeks, sets and rows per session per user of the training extract.

    The extract has a row for every set and every rating of its exercise, so a set counts once by its id; a session
    without sets is one row.
    """
    rows = trailing_window(sets, "user_id", "session_date", days).select(
        "user_id", "session_id", "session_date", "set_id").distinct()
    sessions = rows.groupBy("user_id", "session_id", "session_date").agg(F.count("set_id").alias("sets"))
    return sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct(week_start("session_date", "sunday")).alias("weeks"),
        F.sum("sets").alias("sets"), (F.sum(F.greatest("sets", F.lit(1))) / F.count(F.lit(1))).alias("rows_per_session"))


def refresh_dashboards(spark: SparkSession, data_dir: str, days: int = 30, target: float = 2250.0,
                       path: str | None = None) -> DataFrame:
    """Store the nutrition, progress and training extracts, then fill every user's cards from them.

    Each window ends on the user's last date in that extract. A user missing from an extract has NULL cards there.
    ``path`` is a new folder for the three extracts (default: snapshots in the shared folder).
    """
    check_days(days)
    meals, readings, sets = [store(spark, data_dir, path and f"{path}/{store.__name__}") for store in (
        star.meal_star, star.progress_star, star.training_star)]
    cards = nutrition_cards(meals, days, target)
    for others in (window_change(readings, days), training_cards(sets, days)):
        cards = cards.join(others, "user_id", "full")
    return cards.select(
        "user_id", "avg_daily_calories", "avg_daily_protein_g", "avg_calorie_balance", "protein_adherence", "weight_change",
        "waist_change", "bodyfat_change", "sessions", "weeks", "sets", "rows_per_session")
