import pytest

from tessera.plans import catalogs as C
from tessera.plans import nutrition as N
from tessera.sources.tables import scan_table
from tests.compare import assert_matches_sql, assert_matches_sql_with

CASES = [
    (N.item_nutrients, N.ITEM_NUTRIENTS_SQL),
    (N.daily_nutrients, N.DAILY_NUTRIENTS_SQL),
    (N.daily_nutrients_pooled, N.DAILY_NUTRIENTS_POOLED_SQL),
    (N.average_daily_intake, N.AVERAGE_DAILY_INTAKE_SQL),
    (N.calorie_balance, N.CALORIE_BALANCE_SQL),
    (N.calorie_balance_dispersion, N.CALORIE_BALANCE_DISPERSION_SQL),
    (N.average_calorie_balance, N.AVERAGE_CALORIE_BALANCE_SQL),
    (N.protein_adherence, N.PROTEIN_ADHERENCE_SQL),
    (N.macro_split, N.MACRO_SPLIT_SQL),
    (N.macro_trend, N.MACRO_TREND_SQL),
    (N.calorie_trend, N.CALORIE_TREND_SQL),
    (N.category_metric, N.CATEGORY_METRIC_SQL),
    (N.target_scorecard, N.TARGET_SCORECARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    foods = C.prepare_food_catalog(spark, data_dir)
    assert_matches_sql_with(job(spark, data_dir), data_dir, sql, {"dim_foods": foods})


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_targets(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(N.nutrition_targets(spark, data_dir), data_dir, N.NUTRITION_TARGETS_SQL)


def test_pooled_differs_from_exact_on_hand_rows(spark):
    # Made-up rows for the test: 100 g at 50 kcal/100 g and 10 g at 900 kcal/100 g on one day.
    meals = spark.createDataFrame([(1, 7, "2025-01-01", "Lunch", 1, 100.0), (2, 7, "2025-01-01", "Lunch", 2, 10.0)],
                                  "meal_log_id long, user_id long, meal_date string, meal_name string, food_id long, grams double") \
        .selectExpr("meal_log_id", "user_id", "cast(meal_date as date) meal_date", "meal_name", "food_id", "grams")
    foods = spark.createDataFrame([(1, 50.0, 1.0, 1.0, 1.0, 1.0), (2, 900.0, 1.0, 1.0, 1.0, 1.0)],
                                  "food_id long, calories_per_100g double, protein_g_per_100g double, "
                                  "carbs_g_per_100g double, fat_g_per_100g double, fiber_g_per_100g double")
    exact = N.daily_nutrients_frame(N.item_nutrients_frame(meals, foods)).collect()[0]
    pooled = N.daily_pooled_frame(meals, foods).collect()[0]
    assert exact.calories == pytest.approx(140.0)
    assert pooled.calories == pytest.approx(522.5)


def test_window_days_are_validated(spark, sf001):
    with pytest.raises(ValueError):
        N.average_daily_intake(spark, sf001, days=45)


def test_window_splits_a_busy_account(spark, sf001, tmp_path):
    meals = scan_table(spark, sf001, "fact_meal_logs")  # in several files, as one scan task cannot be split
    meals.repartition(8).write.parquet(str(tmp_path / "fact_meal_logs.parquet"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = N.window_meals(spark, str(tmp_path), 30)
        rows.collect()
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "skew=true" in plan
