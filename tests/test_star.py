"""Extracts, the calendar, extract statistics, the CSV export and snapshot helpers."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.plans import calendar as K
from tessera.plans import catalogs as C
from tessera.plans import star as S
from tessera.sources.storage import stage_table, temp_table
from tests.compare import assert_matches_sql, assert_matches_sql_with

TRAINING_STAR_SQL = """
SELECT s.session_id, s.user_id, s.session_date, s.session_type, s.completed, st.set_id, st.exercise_id, st.set_number,
       st.reps, st.load_kg, st.reps * st.load_kg AS volume, e.exercise_name, e.muscle_group, u.user_name,
       f.difficulty_1_10, f.mmc_1_10
FROM fact_workout_sessions s LEFT JOIN fact_workout_sets st ON s.session_id = st.session_id
LEFT JOIN dim_exercises e ON st.exercise_id = e.exercise_id LEFT JOIN dim_users u ON s.user_id = u.user_id
LEFT JOIN fact_exercise_feedback f ON st.session_id = f.session_id AND st.exercise_id = f.exercise_id
"""

MEAL_STAR_SQL = """
SELECT m.meal_log_id, m.user_id, m.meal_date, m.meal_name, m.food_id, m.grams, u.user_name, u.goal_phase, u.tdee_kcal,
       u.start_weight_kg, year(m.meal_date)::INT AS year, weekofyear(m.meal_date)::INT AS week,
       dayname(m.meal_date) AS day_name, f.food_name, f.category, f.calories_per_100g, f.protein_g_per_100g,
       f.carbs_g_per_100g, f.fat_g_per_100g
FROM fact_meal_logs m LEFT JOIN dim_users u ON m.user_id = u.user_id LEFT JOIN dim_foods f ON m.food_id = f.food_id
"""


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_stored_extracts(spark, request, which):
    data_dir = request.getfixturevalue(which)
    ex = C.prepare_exercise_catalog(spark, data_dir)
    foods = C.prepare_food_catalog(spark, data_dir)
    assert_matches_sql_with(S.training_star(spark, data_dir), data_dir, TRAINING_STAR_SQL, {"dim_exercises": ex})
    assert_matches_sql_with(S.meal_star(spark, data_dir), data_dir, MEAL_STAR_SQL, {"dim_foods": foods})
    assert_matches_sql(S.progress_star(spark, data_dir), data_dir, S.PROGRESS_STAR_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_calendar(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(K.build_date_dimension(spark, data_dir), data_dir, K.BUILD_DATE_DIMENSION_SQL)
    week = K.build_date_dimension(spark, data_dir, start="2025-01-05", days=3).collect()
    assert [(str(r.date_id), r.week, r.day_name) for r in week] == [
        ("2025-01-05", 1, "Sunday"), ("2025-01-06", 2, "Monday"), ("2025-01-07", 2, "Tuesday")]


def test_cardinality_estimates_within_five_percent(spark, sf001):
    est = {(r.extract, r.column_name): r.distinct_estimate for r in S.extract_cardinality_estimates(spark, sf001).collect()}
    for name, frame in [("meal_star", S.meal_extract(spark, sf001)), ("progress_star", S.progress_extract(spark, sf001)),
                        ("training_star", S.training_extract(spark, sf001))]:
        exact = frame.agg(*[F.count_distinct(c).alias(c) for c in frame.columns]).first().asDict()
        for c, n in exact.items():
            assert abs(est[(name, c)] - n) <= 0.05 * n, (name, c, est[(name, c)], n)


def test_star_export_round_trips(spark, sf001):
    out = tempfile.mkdtemp(prefix="tessera-star-")
    counts = {r.table_name: r.rows for r in S.export_star_schema(spark, sf001, os.path.join(out, "star")).collect()}
    assert len(counts) == 9
    for t in S.FACT_TABLES + ["dim_users"]:
        src = spark.read.parquet(f"{sf001}/{t}.parquet")
        back = spark.read.csv(os.path.join(out, "star", t), header=True)
        assert counts[t] == src.count() and back.columns == src.columns
    foods = spark.read.csv(os.path.join(out, "star", "dim_foods"), header=True)
    assert foods.columns[:3] == ["food_id", "food_name", "category"] and len(foods.columns) == 18
    assert "muscle_group_norm" not in spark.read.csv(os.path.join(out, "star", "dim_exercises"), header=True).columns


def test_snapshot_helpers(spark, sf001):
    src = spark.read.parquet(f"{sf001}/employee_demographics.parquet")
    staged = stage_table(src, "demographics_copy")
    assert sorted(staged.collect()) == sorted(src.collect())
    snap = temp_table(src.filter("age >= 60"), "tessera_old_staff")
    assert spark.table("tessera_old_staff").count() == snap.count() == src.filter("age >= 60").count()
