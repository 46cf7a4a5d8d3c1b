"""Cards from stored extracts, the typed load of exported tables and its checks, and audits of repeated rows and catalogs."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators.cleaning import number_duplicates
from tessera.plans import catalogs as C
from tessera.plans import layoffs as L
from tessera.plans import star as S
from tessera.plans import workforce as W
from tessera.plans.dashboards import refresh_dashboards
from tessera.sources.storage import new_snapshot_path
from tessera.sources.tables import scan_table
from tests.compare import assert_matches_sql


def test_loaded_tables_are_the_exported_ones(spark, sf0001):
    csv, out = new_snapshot_path(spark, "csv"), new_snapshot_path(spark, "tables")
    S.write_star_schema(spark, sf0001, csv)
    got = {(r.table_name, r.check_name): r.value for r in S.load_star_schema(spark, sf0001, csv, out).collect()}
    meals, loaded = scan_table(spark, sf0001, "fact_meal_logs"), spark.read.parquet(f"{out}/fact_meal_logs")
    assert loaded.dtypes == meals.dtypes and loaded.exceptAll(meals).isEmpty() and meals.exceptAll(loaded).isEmpty()
    foods, dim = C.food_dimension(spark, sf0001), spark.read.parquet(f"{out}/dim_foods")
    assert dim.dtypes == foods.dtypes and foods.exceptAll(dim).isEmpty()
    assert got["fact_meal_logs", "rows"] == meals.count()
    assert got["fact_meal_logs", "meal_log_id_repeated"] == meals.count() - meals.select("meal_log_id").distinct().count()
    assert got["fact_meal_logs", "food_id_unmatched"] == meals.join(foods, "food_id", "left_anti").count() > 0
    assert got["fact_workout_sets", "session_id_unmatched"] == 0 and ("fact_workout_sessions", "session_id_unmatched") not in got
    assert len(got) == 9 * 2 + 11


def test_checks_find_planted_faults(spark):
    tables = {name: spark.createDataFrame([], schema) for name, schema in S.STAR_SCHEMA.items()}
    tables["dim_users"] = spark.createDataFrame([(1,), (2,), (2,)], "user_id long")
    tables["fact_body_metrics"] = spark.createDataFrame([(1, 1), (2, 9), (3, 9), (3, None)], "metric_id long, user_id long")
    got = {(r.table_name, r.check_name): r.value for r in S.check_star_schema(tables).where("value > 0").collect()}
    assert got == {("dim_users", "rows"): 3, ("dim_users", "user_id_repeated"): 1, ("fact_body_metrics", "rows"): 4,
                   ("fact_body_metrics", "metric_id_repeated"): 1, ("fact_body_metrics", "user_id_unmatched"): 3}


def test_a_value_of_another_type_stops_the_load(spark):
    path = new_snapshot_path(spark, "bad-csv")
    S.write_csv(spark.createDataFrame([("1", "x")], "a string, b string"), path)
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ|parse"):
        S.read_typed_csv(spark, path, "a int, b int").collect()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_repeated_layoff_rows(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(L.layoffs_repeated_rows(spark, data_dir), data_dir, L.LAYOFFS_REPEATED_ROWS_SQL)
    raw, repeats = L.raw_layoffs(spark, data_dir).select(*L.COLUMNS), L.layoffs_repeated_rows(spark, data_dir)
    left = raw.exceptAll(repeats.drop("row_num"))
    assert L.duplicate_groups(left, L.COLUMNS).isEmpty() and left.count() == L.remove_duplicates(raw, L.COLUMNS).count()


def test_many_exact_copies_are_numbered_without_gaps(spark):
    rows = spark.range(25_000).select(F.lit("b").alias("x")).union(spark.createDataFrame([("B",), ("c",)], "x string"))
    got = number_duplicates(rows).groupBy("x").agg(F.min("row_num"), F.max("row_num"), F.count_distinct("row_num")).collect()
    assert {tuple(r) for r in got} == {("B", 1, 1, 1), ("b", 2, 25_001, 25_000), ("c", 1, 1, 1)}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_payroll_raise_impact(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(W.payroll_raise_impact(spark, data_dir), data_dir, W.PAYROLL_RAISE_IMPACT_SQL)


def test_food_audit_counts_what_the_ingest_drops(spark, sf0001):
    audit = C.food_catalog_audit(spark, sf0001).collect()
    assert sum(r.rows_read - r.repeated_names for r in audit) == C.food_dimension(spark, sf0001).count()
    header = "name_food;category;Protein_g_per_100g;Calories_per_100g"
    texts = {"a.csv": f'{header}\n5" plate;x;1;2\n"7" bowl";x;trace;\n\n Egg ;x;-;NaN\n"Rice; "" wild""";x;;<0.1\n', "b.csv": f"{header}\r\nEgg;x;1;12F\r\negg;x;1;2\r\nEgg;x;1;2\r\n",
             "c.csv": header}
    files = spark.createDataFrame([(f"catalogs/food/{p}", bytearray(t.encode())) for p, t in texts.items()] + [
        ("catalogs/workout/a.csv", bytearray(b"name_exercise\nx"))], "path string, content binary")
    assert {tuple(r) for r in C.audit_food_files(files).collect()} == {
        ("catalogs/food/a.csv", 4, 0, 4), ("catalogs/food/b.csv", 3, 2, 1), ("catalogs/food/c.csv", 0, 0, 0)}
    names = [r.food_name for r in C.food_catalog(files).orderBy("food_id").collect()]
    assert names == ['5" plate', '"7" bowl"', "Egg", 'Rice; " wild"', "egg"]
