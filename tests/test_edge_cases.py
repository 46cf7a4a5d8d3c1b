"""Jobs run on a small hand-built data folder whose rows hit each edge case.

All rows below are made up for the tests.
"""

import datetime as dt
import re

import pytest

from tessera.operators import relational
from tessera.plans import layoffs as L
from tessera.plans import nutrition as N
from tessera.plans import progress as P
from tessera.plans.simulation import allocate_meal_budget

D = dt.date


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


LAYOFF_SCHEMA = ("company string, location string, industry string, total_laid_off int, "
                 "percentage_laid_off string, date string, stage string, country string, funds_raised_millions int")


@pytest.fixture(scope="module")
def layoffs_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("layoffs"))
    rows = [
        # equal apart from case: one survives
        ("Acme", "Oslo", "Retail", 10, "0.1", "3/6/2023", "Seed", "Norway", 5),
        ("ACME", "oslo", "retail", 10, "0.1", "3/6/2023", "seed", "norway", 5),
        # differs by a leading space: both survive, trimmed later
        (" Acme", "Oslo", "Retail", 10, "0.1", "3/6/2023", "Seed", "Norway", 5),
        # crypto variants and the country with a dot
        ("Coinly", "NYC", "Crypto Currency", 100, "1", "1/2/2022", "Series A", "United States.", 50),
        ("Tokenize", "NYC", "cryptocurrency", 40, "1.0", "02/03/2022", "Series B", "United States", 900),
        ("Dotty", "Cantor", "Media", 5, "0.5", "2/30/2023", "Seed", "Cantor Rep.", 1),
        # blank industry with two donors takes the smallest; without a donor stays NULL
        ("Multi", "A", "", 7, None, "5/5/2021", "Seed", "Norway", 2),
        ("Multi", "A", "Zeta", 8, None, "5/6/2021", "Seed", "Norway", 2),
        ("multi", "B", "Alpha", 9, None, "5/7/2021", "Seed", "Norway", 2),
        ("Lonely", "C", None, 3, None, None, "Seed", "Norway", 2),
        # both measures NULL: dropped; only one NULL: kept
        ("Ghost", "D", "HR", None, None, "1/1/2024", "Seed", "Norway", 1),
        ("Half", "D", "HR", None, "0.2", "1/1/2024", "Seed", "Norway", 1),
        # 2020: a tie at rank 5
        ("Y1", "E", "X", 60, None, "6/1/2020", "S", "N", 1), ("Y2", "E", "X", 50, None, "6/1/2020", "S", "N", 1),
        ("Y3", "E", "X", 40, None, "6/1/2020", "S", "N", 1), ("Y4", "E", "X", 30, None, "6/1/2020", "S", "N", 1),
        ("Y5", "E", "X", 20, None, "6/1/2020", "S", "N", 1), ("Y6", "E", "X", 20, None, "6/1/2020", "S", "N", 1),
        ("Y7", "E", "X", 10, None, "6/1/2020", "S", "N", 1),
    ]
    _write(spark, folder, "layoffs_raw", rows, LAYOFF_SCHEMA)
    return folder


def test_clean_layoffs_cases(spark, layoffs_dir):
    clean = L.clean_layoffs(spark.read.parquet(f"{layoffs_dir}/layoffs_raw.parquet")).collect()
    acme = [r for r in clean if r.company.lower() == "acme"]
    assert len(acme) == 2 and all(r.company == r.company.strip() for r in acme)
    by = {r.company: r for r in clean}
    assert by["Coinly"].industry == "Crypto" and by["Tokenize"].industry == "Crypto"
    assert by["Coinly"].country == "United States" and by["Dotty"].country == "Cantor Rep."
    assert by["Coinly"].date == D(2022, 1, 2) and by["Tokenize"].date == D(2022, 2, 3) and by["Dotty"].date is None
    multi = sorted((r.location, r.industry) for r in clean if r.company.lower() == "multi")
    assert multi == [("A", "Alpha"), ("A", "Zeta"), ("B", "Alpha")]
    assert by["Lonely"].industry is None
    assert "Ghost" not in by and "Half" in by


def test_shutdowns_and_ties(spark, layoffs_dir):
    shut = [r.company for r in L.layoffs_full_shutdowns(spark, layoffs_dir).collect()]
    assert shut == ["Tokenize", "Coinly"]
    top2020 = {r.company: r.ranking for r in L.layoffs_top_companies_per_year(spark, layoffs_dir).collect()
               if r.year == 2020}
    assert top2020 == {"Y1": 1, "Y2": 2, "Y3": 3, "Y4": 4, "Y5": 5, "Y6": 5}
    years = {r.year for r in L.layoffs_top_companies_per_year(spark, layoffs_dir).collect()}
    assert None not in years
    yearly = {(r.company, r.year) for r in L.layoffs_yearly_company_totals(spark, layoffs_dir).collect()}
    assert ("Lonely", None) in yearly


FOOD_CSV = ("name_food,category,Calories_per_100g,Protein_g_per_100g,Carbs_g_per_100g,Fat_g_per_100g\n"
            "Dense Bar,snacks,1000,10,50,40\nLight Soup,soups,200,5,20,5\nPlain Rice,grains,225,3,45,1\n")


@pytest.fixture(scope="module")
def fitness_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("fitness"))
    _write(spark, folder, "catalog_files",
           [("catalogs/food/foods.csv", dt.datetime(2025, 1, 1), len(FOOD_CSV), bytearray(FOOD_CSV.encode()))],
           "path string, modified timestamp, length long, content binary")
    meals = [
        (1, 1, D(2025, 3, 1), "Lunch", 1, 100.0),                 # a 1,000 kcal day of one row
        (2, 1, D(2025, 3, 2), "Lunch", 2, 1000.0 / 3),            # a 2,000 kcal day of three rows
        (3, 1, D(2025, 3, 2), "Dinner", 2, 1000.0 / 3),
        (4, 1, D(2025, 3, 2), "Snack", 2, 1000.0 / 3),
        (4, 1, D(2025, 3, 2), "Snack", 2, 1000.0 / 3),            # a re-sent copy counts once
        (5, 2, D(2025, 5, 1), "Lunch", 3, 1000.0),                # exactly 2,250 kcal: balance 0
    ]
    _write(spark, folder, "fact_meal_logs", meals,
           "meal_log_id long, user_id long, meal_date date, meal_name string, food_id long, grams double")
    users = [(1, "user_1", "M", 30, 180.0, 80.0, 20.0, 2.0, 2500, "cut", "none", "PPL"),
             (2, "user_2", "F", 40, 165.0, 60.0, 25.0, 4.0, 2000, "bulk", "vegetarian", "UL")]
    _write(spark, folder, "dim_users", users,
           "user_id long, user_name string, sex string, age int, height_cm double, start_weight_kg double, "
           "start_bodyfat_pct double, training_age_yrs double, tdee_kcal int, goal_phase string, "
           "diet_preference string, preferred_split string")
    last = D(2025, 3, 31)
    metrics = [
        (1, 1, last, 80.0, 90.0, 20.0), (2, 1, last, 81.0, 89.0, None),            # two readings on the last day
        (3, 1, last - dt.timedelta(30), 83.0, 92.0, 21.0),                         # 30 days back: kept
        (4, 1, last - dt.timedelta(31), 99.0, 99.0, 29.0),                         # 31 days back: dropped
        (5, 2, D(2025, 2, 15), 60.0, 70.0, 25.0),
        (6, 2, D(2025, 1, 20), 62.0, 71.0, 26.0), (7, 2, D(2025, 1, 20), 61.5, 72.0, 25.5),
        (8, 3, D(2025, 2, 1), 70.0, 80.0, 20.0),                                   # unknown user
    ]
    _write(spark, folder, "fact_body_metrics", metrics,
           "metric_id long, user_id long, metric_date date, weight_kg double, waist_cm double, bodyfat_est_pct double")
    sessions = [(10, 1, D(2025, 1, 5), "Push", 60, 1), (11, 1, D(2025, 1, 6), "Pull", None, 0),
                (12, 1, D(2025, 1, 4), "Legs", 45, 1)]
    _write(spark, folder, "fact_workout_sessions", sessions,
           "session_id long, user_id long, session_date date, session_type string, duration_min int, completed int")
    sets = [(100, 10, 1, 1, 10, 50.0, 8.0, 90), (101, 10, 1, 2, 8, 55.0, 9.0, 90),
            (101, 10, 1, 2, 8, 55.0, 9.0, 90),                                     # a repeated set row
            (102, 12, 2, 1, 12, None, 7.0, 60)]                                    # bodyweight: NULL volume
    _write(spark, folder, "fact_workout_sets", sets,
           "set_id long, session_id long, exercise_id long, set_number int, reps int, load_kg double, rpe double, rest_sec int")
    return folder


def test_day_weighting_versus_row_weighting(spark, fitness_dir):
    intake = {r.user_id: r for r in N.average_daily_intake(spark, fitness_dir).collect()}
    assert intake[1].avg_daily_calories == pytest.approx(1500.0) and intake[1].days_logged == 2
    card = {(r.user_id, r.nutrient): r for r in N.target_scorecard(spark, fitness_dir).collect()}
    assert card[(1, "Calories")].actual == pytest.approx(1750.0)


def test_zero_balance_is_surplus_and_above_target(spark, fitness_dir):
    bal = {r.user_id: r for r in N.calorie_balance(spark, fitness_dir).collect()}
    assert bal[2].balance == pytest.approx(0.0) and bal[2].status == "Surplus"
    card = {(r.user_id, r.nutrient): r for r in N.target_scorecard(spark, fitness_dir).collect()}
    assert card[(2, "Calories")].status == "Above Target" and card[(2, "Protein")].calorie_status == "Above Target"


def test_body_window_ends_and_same_day_readings(spark, fitness_dir):
    latest = {r.user_id: r for r in P.latest_body_values(spark, fitness_dir).collect()}
    assert set(latest) == {1, 2}
    assert latest[1].weight_kg == 81.0 and latest[1].waist_cm == 90.0 and latest[1].bodyfat_est_pct == 20.0
    start = {r.user_id: r for r in P.window_start_body_values(spark, fitness_dir).collect()}
    assert start[1].start_date == D(2025, 3, 1) and start[1].weight_kg == 83.0
    assert start[2].start_date == D(2025, 1, 20) and start[2].weight_kg == 61.5
    change = {r.user_id: r for r in P.body_change(spark, fitness_dir).collect()}
    assert change[1].weight_change == pytest.approx(-2.0) and change[1].weight_label == "-2.0"
    assert change[2].weight_label == "-1.5"


@pytest.mark.parametrize("report, key", [
    (N.item_nutrients, "meal_log_id"),
    (allocate_meal_budget, "meal_log_id"),
])
def test_rows_that_stay_in_memory_are_dealt_by_their_number(spark, fitness_dir, monkeypatch, report, key):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 0.1)
    plan = report(spark, fitness_dir)._jdf.queryExecution().executedPlan().toString()
    parts = [int(n) for n in re.findall(rf"Exchange hashpartitioning\({key}#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan)]
    assert parts and min(parts) > int(spark.conf.get("spark.sql.shuffle.partitions"))
