"""Denormalised dashboard extracts and the star-schema export.

Each extract joins a fact table to its dimensions. The calendar dimension spans every fact date by
construction, so calendar attributes are computed from the fact's own date instead of joining the
calendar. The jobs store each extract once (``materialize``) for reuse by many reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import date_parts
from tessera.plans.calendar import build_date_dimension
from tessera.plans.catalogs import NUTRIENTS, exercise_dimension, food_dimension
from tessera.sources.storage import materialize, new_snapshot_path
from tessera.sources.tables import scan_table


def _calendar(date_col: str) -> list:
    p = date_parts(date_col)
    return [p["year"].alias("year"), p["week"].alias("week"), p["day_name"].alias("day_name")]


def meal_star_frame(meals: DataFrame, users: DataFrame, foods: DataFrame) -> DataFrame:
    """Meals LEFT users LEFT calendar LEFT foods; one row per meal row, repeats included."""
    u = users.select("user_id", "user_name", "goal_phase", "tdee_kcal", "start_weight_kg")
    f = foods.select("food_id", "food_name", "category", "calories_per_100g", "protein_g_per_100g",
                     "carbs_g_per_100g", "fat_g_per_100g")
    return meals.join(u, "user_id", "left").join(f, "food_id", "left").select(
        "meal_log_id", "user_id", "meal_date", "meal_name", "food_id", "grams", "user_name", "goal_phase",
        "tdee_kcal", "start_weight_kg", *_calendar("meal_date"), "food_name", "category", "calories_per_100g",
        "protein_g_per_100g", "carbs_g_per_100g", "fat_g_per_100g")


def progress_star_frame(metrics: DataFrame, users: DataFrame) -> DataFrame:
    """Readings INNER users (unknown users dropped) LEFT calendar."""
    u = users.select("user_id", "user_name", "sex", "age", "height_cm", "tdee_kcal", "goal_phase", "diet_preference")
    return metrics.join(u, "user_id", "inner").select(
        "metric_id", "user_id", "metric_date", "weight_kg", "waist_cm", "bodyfat_est_pct", "user_name", "sex", "age",
        "height_cm", "tdee_kcal", "goal_phase", "diet_preference", *_calendar("metric_date"))


def training_star_frame(sessions: DataFrame, sets: DataFrame, exercises: DataFrame, users: DataFrame,
                        feedback: DataFrame) -> DataFrame:
    """Sessions LEFT sets LEFT exercises LEFT users LEFT feedback on (session, exercise); one row per
    combination, so a session without sets gives one row and repeats multiply."""
    s = sessions.select("session_id", "user_id", "session_date", "session_type", "completed")
    st = sets.select("session_id", "set_id", "exercise_id", "set_number", "reps", "load_kg")
    ex = exercises.select("exercise_id", "exercise_name", "muscle_group")
    u = users.select("user_id", "user_name")
    fb = feedback.select("session_id", "exercise_id", "difficulty_1_10", "mmc_1_10")
    return (s.join(st, "session_id", "left").join(ex, "exercise_id", "left").join(u, "user_id", "left")
            .join(fb, ["session_id", "exercise_id"], "left")
            .select("session_id", "user_id", "session_date", "session_type", "completed", "set_id", "exercise_id",
                    "set_number", "reps", "load_kg", (F.col("reps") * F.col("load_kg")).alias("volume"),
                    "exercise_name", "muscle_group", "user_name", "difficulty_1_10", "mmc_1_10"))


def meal_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nutrition extract as a lazy plan."""
    return meal_star_frame(scan_table(spark, data_dir, "fact_meal_logs"), scan_table(spark, data_dir, "dim_users"),
                           food_dimension(spark, data_dir))


def progress_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The body-progress extract as a lazy plan."""
    return progress_star_frame(scan_table(spark, data_dir, "fact_body_metrics"), scan_table(spark, data_dir, "dim_users"))


def training_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training extract as a lazy plan."""
    return training_star_frame(
        scan_table(spark, data_dir, "fact_workout_sessions"), scan_table(spark, data_dir, "fact_workout_sets"),
        exercise_dimension(spark, data_dir), scan_table(spark, data_dir, "dim_users"),
        scan_table(spark, data_dir, "fact_exercise_feedback"))


def meal_star(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Nutrition extract, stored once as a snapshot and read back."""
    return materialize(meal_extract(spark, data_dir), "meal_star", path)


def progress_star(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Body-progress extract, stored once as a snapshot and read back."""
    return materialize(progress_extract(spark, data_dir), "progress_star", path)


def training_star(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Training extract, stored once as a snapshot and read back."""
    return materialize(training_extract(spark, data_dir), "training_star", path)


PROGRESS_STAR_SQL = """
SELECT m.metric_id, m.user_id, m.metric_date, m.weight_kg, m.waist_cm, m.bodyfat_est_pct, u.user_name, u.sex, u.age,
       u.height_cm, u.tdee_kcal, u.goal_phase, u.diet_preference, year(m.metric_date)::INT AS year,
       weekofyear(m.metric_date)::INT AS week, dayname(m.metric_date) AS day_name
FROM fact_body_metrics m JOIN dim_users u ON m.user_id = u.user_id
"""

# Extract statistics ---------------------------------------------------------------------------

# DataSketches HLL size: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14


def distinct_estimates(extract: DataFrame, name: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct non-NULL counts of every column of ``extract`` in one pass.

    One HLL sketch per column (DataSketches, ``2^lg_k`` buckets); sketches merge map-side, so one
    scan with a single-row result covers every column at any table size. Columns of types the
    sketch does not take are hashed as their text form, which is one-to-one for them.
    """
    def sketch(c: str, t: str):
        x = F.col(c) if t in ("bigint", "int", "string", "binary") else F.col(c).cast("string")
        return F.hll_sketch_estimate(F.hll_sketch_agg(x, lg_k)).cast("double").alias(c)

    row = extract.agg(*[sketch(c, t) for c, t in extract.dtypes])
    return row.unpivot([], list(extract.columns), "column_name", "distinct_estimate").select(
        F.lit(name).alias("extract"), "column_name", "distinct_estimate")


def extract_cardinality_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct-value counts for every column of the three dashboard extracts."""
    return (distinct_estimates(meal_extract(spark, data_dir), "meal_star")
            .unionByName(distinct_estimates(progress_extract(spark, data_dir), "progress_star"))
            .unionByName(distinct_estimates(training_extract(spark, data_dir), "training_star")))


# Star-schema export ---------------------------------------------------------------------------

#: The tables of the star schema with their column types; the first column is the key.
STAR_SCHEMA = {
    "dim_users": "user_id bigint, user_name string, sex string, age int, height_cm double, start_weight_kg double, "
                 "start_bodyfat_pct double, training_age_yrs double, tdee_kcal int, goal_phase string, diet_preference string, "
                 "preferred_split string",
    "dim_dates": "date_id date, year int, month int, day int, week int, day_name string",
    "dim_exercises": "exercise_id bigint, exercise_name string, muscle_group string, base_rating double",
    "dim_foods": "food_id bigint, food_name string, category string, " + ", ".join(f"{n} double" for n in NUTRIENTS),
    "fact_workout_sessions": "session_id bigint, user_id bigint, session_date date, session_type string, duration_min int, "
                             "completed int",
    "fact_workout_sets": "set_id bigint, session_id bigint, exercise_id bigint, set_number int, reps int, load_kg double, "
                         "rpe double, rest_sec int",
    "fact_exercise_feedback": "feedback_id bigint, session_id bigint, exercise_id bigint, difficulty_1_10 double, "
                              "mmc_1_10 double, discomfort_1_10 double",
    "fact_meal_logs": "meal_log_id bigint, user_id bigint, meal_date date, meal_name string, food_id bigint, grams double",
    "fact_body_metrics": "metric_id bigint, user_id bigint, metric_date date, weight_kg double, waist_cm double, "
                         "bodyfat_est_pct double",
}

FACT_TABLES = [name for name in STAR_SCHEMA if name.startswith("fact_")]

#: Columns of the fact tables that refer to a key, and that key's table.
REFERENCES = {
    "user_id": "dim_users", "food_id": "dim_foods", "exercise_id": "dim_exercises", "session_id": "fact_workout_sessions",
    "meal_date": "dim_dates", "metric_date": "dim_dates", "session_date": "dim_dates",
}

#: Values come back as they were: edge spaces stay, and quotes are doubled as CSV readers expect.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Quoted line breaks keep a file from being split, so large tables are written as many files.
ROWS_A_FILE = 2_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """One CSV folder with a header row and no index column, columns in the frame's order."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_A_FILE).csv(path)


def read_typed_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A CSV folder as written by ``write_csv``, with declared types. Empty fields are NULL; a value that does not fit
    its type, or another header, is an error rather than a NULL."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False).csv(path)


def write_star_schema(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the nine tables as CSV folders named after them."""
    built = {"dim_dates": build_date_dimension(spark, data_dir), "dim_foods": food_dimension(spark, data_dir),
             "dim_exercises": exercise_dimension(spark, data_dir).drop("muscle_group_norm")}
    for name in STAR_SCHEMA:
        write_csv(built[name] if name in built else scan_table(spark, data_dir, name), f"{out_dir}/{name}")


def export_star_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the nine-table star schema as CSV folders and return the data rows written per table.

    Row counts are read back from the written folders, so they report what was stored.
    """
    out_dir = (out_dir or new_snapshot_path(spark, "star_schema")).rstrip("/")
    write_star_schema(spark, data_dir, out_dir)
    counts = [spark.read.options(**CSV_OPTIONS, multiLine=True).csv(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows") for name in STAR_SCHEMA]
    return reduce(DataFrame.unionByName, counts)


def check_star_schema(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, check_name, value``: rows, repeated keys and references without a match, zeros included.

    References are counted per value before they meet the table they refer to, so a user with a large share of the
    rows is one row by then. A NULL reference has no match.
    """
    checks = []
    for name, table in tables.items():
        key = table.columns[0]
        rows, distinct = F.count(F.lit(1)), F.count_distinct(key)
        checks.append(table.agg(rows.alias("rows"), (rows - distinct).alias(f"{key}_repeated")).unpivot(
            [], ["rows", f"{key}_repeated"], "check_name", "value").select(F.lit(name).alias("table_name"), "check_name", "value"))
        for column in table.columns:
            target = REFERENCES.get(column)
            if name not in FACT_TABLES or target in (None, name):
                continue
            known = tables[target]
            lost = table.groupBy(column).agg(rows.alias("n")).join(
                known.select(F.col(known.columns[0]).alias(column)), column, "left_anti")
            checks.append(lost.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("value")).select(
                F.lit(name).alias("table_name"), F.lit(f"{column}_unmatched").alias("check_name"), "value"))
    return reduce(DataFrame.unionByName, checks)


def load_star_schema(spark: SparkSession, data_dir: str, csv_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Load the nine CSV tables in ``csv_dir`` into typed tables under ``out_dir`` and report what is wrong with them.

    Without ``csv_dir`` the tables of ``data_dir`` are exported first.
    """
    if csv_dir is None:
        csv_dir = new_snapshot_path(spark, "star_schema")
        write_star_schema(spark, data_dir, csv_dir)
    out_dir = (out_dir or new_snapshot_path(spark, "star_tables")).rstrip("/")
    return check_star_schema({name: materialize(read_typed_csv(spark, f"{csv_dir.rstrip('/')}/{name}", schema), name, f"{out_dir}/{name}")
                              for name, schema in STAR_SCHEMA.items()})
