"""Nutrition dashboard metrics, computed for all users at once.

Trailing windows are anchored on each user's own last logged day and include both ends, so 30 days
span 31 dates; window reports drop older meal rows before anything else. Re-sent copies count once. Two daily formulas exist: the exact one sums each item's nutrients; the dashboard's pooled
one multiplies the day's total grams by the day's average value per 100 g. Each report uses the
formula its worksheet uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.aggregates import measures_to_rows
from tessera.operators.relational import spread_by
from tessera.operators.windows import entity_latest, moving_average, trailing_window
from tessera.plans.catalogs import food_dimension
from tessera.sources.storage import materialize
from tessera.sources.tables import scan_table

WINDOW_DAYS = (30, 60, 90, 180)

# Calorie multipliers of TDEE per goal phase.
PHASE_CALORIE_FACTORS = {"intense_cut": 0.75, "cut": 0.85, "maintain": 1.00, "bulk": 1.10, "intense_bulk": 1.20}
PROTEIN_G_PER_KG = 2.2

# Saved dashboard targets per nutrient.
SAVED_TARGETS = {"Calories": 2250.0, "Protein": 50.0, "Carbs": 100.0, "Fat": 20.0}

# Energy per gram of protein, carbohydrate and fat.
KCAL_PER_G = {"protein": 4.0, "carbs": 4.0, "fat": 9.0}

# Nutrient -> (item column, per-100 g catalog column)
NUTRIENT_COLUMNS = {
    "calories": "calories_per_100g", "protein_g": "protein_g_per_100g", "carbs_g": "carbs_g_per_100g",
    "fat_g": "fat_g_per_100g", "fiber_g": "fiber_g_per_100g",
}
METRIC_COLUMNS = {"Calories": "calories_per_100g", "Protein": "protein_g_per_100g",
                  "Carbs": "carbs_g_per_100g", "Fat": "fat_g_per_100g"}


def check_days(days: int) -> int:
    if days not in WINDOW_DAYS:
        raise ValueError(f"days must be one of {WINDOW_DAYS}, got {days}")
    return days


def meal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meal log rows with re-sent copies (same ``meal_log_id``) counted once."""
    meals = scan_table(spark, data_dir, "fact_meal_logs")
    return without_copies(meals, meals.count())


def without_copies(meals: DataFrame, rows: int) -> DataFrame:
    """Each ``meal_log_id`` once. Ids spread evenly, so a busy account or day does not gather in one task, and the
    daily sums that follow combine before their own shuffle.

    Few rows are copies, so they first part by id, as ``rows`` (how many there are at most) asks: a task that looked
    for copies in its files would hold nearly all their rows for nothing.
    """
    return spread_by(meals, "meal_log_id", rows=rows).dropDuplicates(["meal_log_id"])


def window_meals(spark: SparkSession, data_dir: str, days: int) -> DataFrame:
    """Meal rows of each user's trailing window, re-sent copies counted once.

    Copies do not change a last date, so older rows go straight after the scan, before copies are
    removed and foods joined. The last dates are stored first, which lets the join split a busy account.
    """
    meals = scan_table(spark, data_dir, "fact_meal_logs")
    latest = materialize(entity_latest(meals, "user_id", "meal_date"), "last_meal_dates")
    return without_copies(trailing_window(meals, "user_id", "meal_date", check_days(days), latest=latest), meals.count())


def foods(spark: SparkSession, data_dir: str) -> DataFrame:
    return food_dimension(spark, data_dir)


def with_food_values(meals: DataFrame, food: DataFrame, cols: list[str]) -> DataFrame:
    """Meal rows with the food's catalog columns; unknown foods get NULLs."""
    return meals.join(food.select("food_id", *cols), "food_id", "left")


# ---------------------------------------------------------------- item and day grain

def item_nutrients_frame(meals: DataFrame, food: DataFrame) -> DataFrame:
    """Each item's nutrients: grams times the food's value per 100 g, divided by 100."""
    m = with_food_values(meals, food, list(NUTRIENT_COLUMNS.values()))
    return m.select("meal_log_id", "user_id", "meal_date", "food_id", "grams",
                    *[(F.col("grams") * F.col(per) / 100).alias(n) for n, per in NUTRIENT_COLUMNS.items()])


def item_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calories and macronutrients of each logged food item."""
    return item_nutrients_frame(meal_rows(spark, data_dir), foods(spark, data_dir))


def daily_nutrients_frame(items: DataFrame) -> DataFrame:
    """Exact daily sums per user and day, with the day's item count."""
    return items.groupBy("user_id", "meal_date").agg(
        *[F.sum(n).alias(n) for n in NUTRIENT_COLUMNS], F.count(F.lit(1)).alias("items"))


def daily_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact calories and macronutrients eaten per user and day."""
    return daily_nutrients_frame(item_nutrients(spark, data_dir))


def daily_pooled_frame(meals: DataFrame, food: DataFrame, with_rows: bool = False) -> DataFrame:
    """Dashboard daily nutrients: ``SUM(grams) * AVG(value per 100 g) / 100`` per user and day."""
    pooled = {"calories": "calories_per_100g", "protein_g": "protein_g_per_100g",
              "carbs_g": "carbs_g_per_100g", "fat_g": "fat_g_per_100g"}
    m = with_food_values(meals, food, list(pooled.values()))
    aggs = [(F.sum("grams") * F.avg(per) / 100).alias(n) for n, per in pooled.items()]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    return m.groupBy("user_id", "meal_date").agg(*aggs)


def window_items(spark: SparkSession, data_dir: str, days: int) -> DataFrame:
    """Nutrients of each item in its user's trailing window."""
    return item_nutrients_frame(window_meals(spark, data_dir, days), foods(spark, data_dir))


def daily_nutrients_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard-style daily nutrients per user (differs from the exact sum)."""
    return daily_pooled_frame(meal_rows(spark, data_dir), foods(spark, data_dir))


# ---------------------------------------------------------------- targets

def nutrition_targets_frame(users: DataFrame) -> DataFrame:
    """Calorie target (TDEE times the phase factor) and protein target (2.2 g per kg) per user."""
    factors = F.create_map(*[F.lit(x) for kv in PHASE_CALORIE_FACTORS.items() for x in kv])
    return users.select(
        "user_id",
        (F.col("tdee_kcal") * F.element_at(factors, F.col("goal_phase"))).cast("double").alias("calorie_target"),
        (F.col("start_weight_kg") * PROTEIN_G_PER_KG).alias("protein_target_g"),
    )


def nutrition_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily calorie and protein targets per user."""
    return nutrition_targets_frame(scan_table(spark, data_dir, "dim_users"))


NUTRITION_TARGETS_SQL = """
SELECT user_id,
  (tdee_kcal * CASE goal_phase WHEN 'intense_cut' THEN 0.75 WHEN 'cut' THEN 0.85 WHEN 'maintain' THEN 1.00
                               WHEN 'bulk' THEN 1.10 WHEN 'intense_bulk' THEN 1.20 END)::DOUBLE AS calorie_target,
  start_weight_kg * 2.2 AS protein_target_g
FROM dim_users
"""


# ---------------------------------------------------------------- window reports

def average_daily_intake(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Mean daily calories and protein per user over the trailing window, each day counted once."""
    daily = daily_nutrients_frame(window_items(spark, data_dir, days))
    return daily.groupBy("user_id").agg(
        F.avg("calories").alias("avg_daily_calories"), F.avg("protein_g").alias("avg_daily_protein_g"),
        F.count(F.lit(1)).alias("days_logged"))


def calorie_balance_frame(daily: DataFrame, target: float) -> DataFrame:
    balance = F.col("calories") - F.lit(float(target))
    return daily.select("user_id", "meal_date", "calories", balance.alias("balance")).withColumn(
        "status", F.when(F.col("balance") >= 0, "Surplus").when(F.col("balance") < 0, "Deficit"))


def calorie_balance(spark: SparkSession, data_dir: str, days: int = 30, target: float = 2250.0) -> DataFrame:
    """Each window day's pooled calories against ``target``, labelled Surplus (at least 0) or Deficit."""
    return calorie_balance_frame(daily_pooled_frame(window_meals(spark, data_dir, days), foods(spark, data_dir)), target)


def calorie_balance_dispersion(spark: SparkSession, data_dir: str, days: int = 30, target: float = 2250.0) -> DataFrame:
    """Count, minimum, mean, sum, sample standard deviation and variance of the daily balance."""
    b = calorie_balance(spark, data_dir, days, target)
    return b.groupBy("user_id").agg(
        F.count("balance").alias("n_days"), F.min("balance").alias("min_balance"),
        F.avg("balance").alias("mean_balance"), F.sum("balance").alias("sum_balance"),
        F.stddev_samp("balance").alias("stddev_balance"), F.var_samp("balance").alias("var_balance"))


def average_calorie_balance(spark: SparkSession, data_dir: str, days: int = 30, target: float = 2250.0) -> DataFrame:
    """Each user's mean daily calorie balance over the window, with its status."""
    b = calorie_balance(spark, data_dir, days, target)
    avg = b.groupBy("user_id").agg(F.avg("balance").alias("avg_balance"))
    return avg.withColumn("status", F.when(F.col("avg_balance") >= 0, "Surplus").when(F.col("avg_balance") < 0, "Deficit"))


def protein_adherence(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Mean daily protein over the window divided by the user's protein target."""
    intake = average_daily_intake(spark, data_dir, days).select("user_id", "avg_daily_protein_g")
    targets = nutrition_targets(spark, data_dir).select("user_id", "protein_target_g")
    return intake.join(targets, "user_id", "inner").withColumn(
        "adherence", F.try_divide(F.col("avg_daily_protein_g"),
                                  F.when(F.col("protein_target_g") != 0, F.col("protein_target_g"))))


def macro_split(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Energy from protein, carbohydrate and fat (4/4/9 kcal per g) and their shares, per user."""
    e = window_items(spark, data_dir, days).groupBy("user_id").agg(
        (F.sum("protein_g") * KCAL_PER_G["protein"]).alias("protein_kcal"),
        (F.sum("carbs_g") * KCAL_PER_G["carbs"]).alias("carbs_kcal"),
        (F.sum("fat_g") * KCAL_PER_G["fat"]).alias("fat_kcal"))
    total = F.col("protein_kcal") + F.col("carbs_kcal") + F.col("fat_kcal")
    denom = F.when(total != 0, total)
    return e.select("user_id", "protein_kcal", "carbs_kcal", "fat_kcal",
                    F.try_divide(F.col("protein_kcal"), denom).alias("protein_share"),
                    F.try_divide(F.col("carbs_kcal"), denom).alias("carbs_share"),
                    F.try_divide(F.col("fat_kcal"), denom).alias("fat_share"))


def macro_trend(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Daily protein, carbohydrate and fat per user over the window, in long form."""
    daily = daily_nutrients_frame(window_items(spark, data_dir, days))
    return measures_to_rows(daily, ["user_id", "meal_date"],
                            {"protein_g": "Protein", "carbs_g": "Carbs", "fat_g": "Fat"}, "macro", "grams")


def calorie_trend(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Exact daily calories with a 7-point moving average and the mean of that line.

    Windows run over the per-user daily aggregate (one row per logged day), never over meal rows.
    """
    daily = daily_nutrients_frame(window_items(spark, data_dir, days))
    d = moving_average(daily.select("user_id", "meal_date", "calories"), ["user_id"], "meal_date", "calories", 7)
    return d.withColumn("line_mean", F.avg("moving_avg_7").over(Window.partitionBy("user_id")))


def category_metric(spark: SparkSession, data_dir: str, days: int = 30, metric: str = "Calories") -> DataFrame:
    """``metric`` per food category and user over the window by the pooled formula, largest first."""
    if metric not in METRIC_COLUMNS:
        raise ValueError(f"metric must be one of {list(METRIC_COLUMNS)}")
    per = METRIC_COLUMNS[metric]
    m = with_food_values(window_meals(spark, data_dir, days), foods(spark, data_dir), ["category", per])
    return m.groupBy("user_id", "category").agg((F.sum("grams") * F.avg(per) / 100).alias("value")).orderBy(
        "user_id", F.col("value").desc_nulls_last())


def target_scorecard(spark: SparkSession, data_dir: str, days: int = 30,
                     targets: dict[str, float] | None = None) -> DataFrame:
    """Four nutrients against saved targets per user: row-weighted window mean of the pooled daily
    value, gap, status, and the calorie status on every row."""
    targets = targets or SAVED_TARGETS
    window = daily_pooled_frame(window_meals(spark, data_dir, days), foods(spark, data_dir), with_rows=True)
    cols = {"Calories": "calories", "Protein": "protein_g", "Carbs": "carbs_g", "Fat": "fat_g"}
    actual = window.groupBy("user_id").agg(*[
        F.try_divide(F.sum(F.col(c) * F.col("rows")), F.sum(F.when(F.col(c).isNotNull(), F.col("rows")))).alias(n)
        for n, c in cols.items()])
    long = measures_to_rows(actual, ["user_id"], {n: n for n in cols}, "nutrient", "actual")
    tmap = F.create_map(*[F.lit(x) for kv in targets.items() for x in kv])
    card = long.withColumn("target", F.element_at(tmap, F.col("nutrient")).cast("double")).withColumn(
        "gap", F.col("actual") - F.col("target")).withColumn(
        "status", F.when(F.col("gap") >= 0, "Above Target").when(F.col("gap") < 0, "Below Target"))
    cal = F.max(F.when(F.col("nutrient") == "Calories", F.col("status"))).over(Window.partitionBy("user_id"))
    return card.withColumn("calorie_status", cal)


def meal_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw meal labels with their trimmed, case-folded form and row counts (re-sent copies once),
    to spot padded, mis-cased or unexpected labels before reports group by meal."""
    m = meal_rows(spark, data_dir)
    return m.groupBy("meal_name").agg(F.count(F.lit(1)).alias("rows")).select(
        "meal_name", F.initcap(F.lower(F.trim("meal_name"))).alias("meal_label"), "rows")


MEAL_NAME_AUDIT_SQL = """
SELECT meal_name, upper(substr(lower(trim(meal_name)), 1, 1)) || substr(lower(trim(meal_name)), 2) AS meal_label,
       count(*) AS rows
FROM (SELECT DISTINCT * FROM fact_meal_logs) GROUP BY meal_name
"""


# ---------------------------------------------------------------- reference SQL
# DuckDB over the fact tables plus a ``dim_foods`` view holding the food dimension.

_BASE_SQL = """
WITH meals AS (SELECT DISTINCT * FROM fact_meal_logs),
items AS (
  SELECT m.meal_log_id, m.user_id, m.meal_date, m.food_id, m.grams,
         m.grams * f.calories_per_100g / 100 AS calories, m.grams * f.protein_g_per_100g / 100 AS protein_g,
         m.grams * f.carbs_g_per_100g / 100 AS carbs_g, m.grams * f.fat_g_per_100g / 100 AS fat_g,
         m.grams * f.fiber_g_per_100g / 100 AS fiber_g
  FROM meals m LEFT JOIN dim_foods f ON m.food_id = f.food_id),
daily AS (
  SELECT user_id, meal_date, sum(calories) AS calories, sum(protein_g) AS protein_g, sum(carbs_g) AS carbs_g,
         sum(fat_g) AS fat_g, sum(fiber_g) AS fiber_g, count(*) AS items
  FROM items GROUP BY user_id, meal_date),
pooled AS (
  SELECT m.user_id, m.meal_date, sum(m.grams) * avg(f.calories_per_100g) / 100 AS calories,
         sum(m.grams) * avg(f.protein_g_per_100g) / 100 AS protein_g, sum(m.grams) * avg(f.carbs_g_per_100g) / 100 AS carbs_g,
         sum(m.grams) * avg(f.fat_g_per_100g) / 100 AS fat_g, count(*) AS rows
  FROM meals m LEFT JOIN dim_foods f ON m.food_id = f.food_id GROUP BY m.user_id, m.meal_date),
anchor AS (SELECT user_id, max(meal_date) AS latest FROM meals GROUP BY user_id),
wdaily AS (SELECT d.* FROM daily d JOIN anchor a USING (user_id) WHERE d.meal_date >= a.latest - 30),
wpooled AS (SELECT p.* FROM pooled p JOIN anchor a USING (user_id) WHERE p.meal_date >= a.latest - 30),
witems AS (SELECT i.* FROM items i JOIN anchor a USING (user_id) WHERE i.meal_date >= a.latest - 30),
balance AS (SELECT user_id, meal_date, calories, calories - 2250.0 AS balance,
                   CASE WHEN calories - 2250.0 >= 0 THEN 'Surplus' WHEN calories - 2250.0 < 0 THEN 'Deficit' END AS status
            FROM wpooled)
"""

ITEM_NUTRIENTS_SQL = _BASE_SQL + "SELECT * FROM items"
DAILY_NUTRIENTS_SQL = _BASE_SQL + "SELECT * FROM daily"
DAILY_NUTRIENTS_POOLED_SQL = _BASE_SQL + "SELECT user_id, meal_date, calories, protein_g, carbs_g, fat_g FROM pooled"
AVERAGE_DAILY_INTAKE_SQL = _BASE_SQL + """
SELECT user_id, avg(calories) AS avg_daily_calories, avg(protein_g) AS avg_daily_protein_g, count(*) AS days_logged
FROM wdaily GROUP BY user_id"""
CALORIE_BALANCE_SQL = _BASE_SQL + "SELECT * FROM balance"
CALORIE_BALANCE_DISPERSION_SQL = _BASE_SQL + """
SELECT user_id, count(balance) AS n_days, min(balance) AS min_balance, avg(balance) AS mean_balance,
       sum(balance) AS sum_balance, stddev_samp(balance) AS stddev_balance, var_samp(balance) AS var_balance
FROM balance GROUP BY user_id"""
AVERAGE_CALORIE_BALANCE_SQL = _BASE_SQL + """
SELECT user_id, avg(balance) AS avg_balance,
       CASE WHEN avg(balance) >= 0 THEN 'Surplus' WHEN avg(balance) < 0 THEN 'Deficit' END AS status
FROM balance GROUP BY user_id"""
PROTEIN_ADHERENCE_SQL = _BASE_SQL + """
, intake AS (SELECT user_id, avg(protein_g) AS p FROM wdaily GROUP BY user_id)
SELECT i.user_id, i.p AS avg_daily_protein_g, u.start_weight_kg * 2.2 AS protein_target_g,
       i.p / nullif(u.start_weight_kg * 2.2, 0) AS adherence
FROM intake i JOIN dim_users u ON i.user_id = u.user_id"""
MACRO_SPLIT_SQL = _BASE_SQL + """
, e AS (SELECT user_id, sum(protein_g) * 4.0 AS protein_kcal, sum(carbs_g) * 4.0 AS carbs_kcal, sum(fat_g) * 9.0 AS fat_kcal
        FROM witems GROUP BY user_id)
SELECT user_id, protein_kcal, carbs_kcal, fat_kcal,
       protein_kcal / nullif(protein_kcal + carbs_kcal + fat_kcal, 0) AS protein_share,
       carbs_kcal / nullif(protein_kcal + carbs_kcal + fat_kcal, 0) AS carbs_share,
       fat_kcal / nullif(protein_kcal + carbs_kcal + fat_kcal, 0) AS fat_share
FROM e"""
MACRO_TREND_SQL = _BASE_SQL + """
SELECT user_id, meal_date, 'Protein' AS macro, protein_g AS grams FROM wdaily
UNION ALL SELECT user_id, meal_date, 'Carbs', carbs_g FROM wdaily
UNION ALL SELECT user_id, meal_date, 'Fat', fat_g FROM wdaily"""
CALORIE_TREND_SQL = _BASE_SQL + """
, ma AS (SELECT user_id, meal_date, calories,
                avg(calories) OVER (PARTITION BY user_id ORDER BY meal_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7
         FROM wdaily)
SELECT *, avg(moving_avg_7) OVER (PARTITION BY user_id) AS line_mean FROM ma"""
CATEGORY_METRIC_SQL = _BASE_SQL + """
SELECT m.user_id, f.category, sum(m.grams) * avg(f.calories_per_100g) / 100 AS value
FROM meals m JOIN anchor a USING (user_id) LEFT JOIN dim_foods f ON m.food_id = f.food_id
WHERE m.meal_date >= a.latest - 30 GROUP BY m.user_id, f.category"""
TARGET_SCORECARD_SQL = _BASE_SQL + """
, act AS (
  SELECT user_id, 'Calories' AS nutrient, sum(calories * rows) / sum(CASE WHEN calories IS NOT NULL THEN rows END) AS actual, 2250.0::DOUBLE AS target FROM wpooled GROUP BY user_id
  UNION ALL SELECT user_id, 'Protein', sum(protein_g * rows) / sum(CASE WHEN protein_g IS NOT NULL THEN rows END), 50.0::DOUBLE FROM wpooled GROUP BY user_id
  UNION ALL SELECT user_id, 'Carbs', sum(carbs_g * rows) / sum(CASE WHEN carbs_g IS NOT NULL THEN rows END), 100.0::DOUBLE FROM wpooled GROUP BY user_id
  UNION ALL SELECT user_id, 'Fat', sum(fat_g * rows) / sum(CASE WHEN fat_g IS NOT NULL THEN rows END), 20.0::DOUBLE FROM wpooled GROUP BY user_id),
card AS (SELECT user_id, nutrient, actual, target, actual - target AS gap,
                CASE WHEN actual - target >= 0 THEN 'Above Target' WHEN actual - target < 0 THEN 'Below Target' END AS status FROM act)
SELECT c.*, max(CASE WHEN nutrient = 'Calories' THEN status END) OVER (PARTITION BY user_id) AS calorie_status FROM card c"""
