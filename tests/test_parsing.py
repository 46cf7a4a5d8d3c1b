"""Exact values from text that is easily misread: CSV records, numbers, dates; and a stream that restarts."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.dates import parse_date
from tessera.operators.cleaning import coerce_numeric
from tessera.operators.sampling import smallest_k, weighted_sample_keys
from tessera.plans.star import CSV_OPTIONS, write_csv
from tessera.sources.catalog_csv import catalog_lines, select_fields
from tessera.sources.storage import new_snapshot_path
from tessera.streaming.payroll_inserts import propagate_salary_inserts


def test_quotes_line_breaks_and_wide_headers(spark):
    header = ",".join([f"c{i}" for i in range(39)] + ["name"])
    rows = ['"Say ""hi"" press"', '"two\nlines"', "plain", '"a,b"']
    text = header + "\r\n" + "\r\n".join("x," * 39 + r for r in rows) + "\r\n"
    files = spark.createDataFrame([("f/1.csv", bytearray(text.encode()))], "path string, content binary")
    got = select_fields(catalog_lines(files, "f/"), [("name", "name"), ("c38", "c38")]).orderBy("line_no").collect()
    assert [(r.name, r.c38) for r in got] == [('Say "hi" press', "x"), ("two\nlines", "x"), ("plain", "x"), ("a,b", "x")]


def test_only_numbers_and_dates_parse(spark):
    df = spark.createDataFrame([("12F", "3/6/+12023"), ("1d", "003/6/2023"), (" .25 ", "3/06/2023"), ("NaN", None)], "n string, d string")
    got = df.select(coerce_numeric("n"), parse_date("d")).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), (0.25, dt.date(2023, 3, 6)), (None, None)]


def test_a_draw_of_zero_ranks_last(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 0.5)], "item string, u double").withColumn("g", F.lit(1))
    df = df.withColumn("key", weighted_sample_keys(F.col("u"), F.lit(1.0)))
    assert smallest_k(df, ["g"], "key", 1, "n").first().item == "b"


def test_csv_export_keeps_values(spark):
    rows = [(" padded ", 'say "hi", you'), (None, "two\nlines")]
    path = new_snapshot_path(spark, "csv-test")
    write_csv(spark.createDataFrame(rows, "a string, b string"), path)
    back = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_payroll_job_runs_again_with_the_same_paths(spark, sf0001):
    target, checkpoint = new_snapshot_path(spark, "live"), new_snapshot_path(spark, "live-checkpoint")
    first = propagate_salary_inserts(spark, sf0001, target, checkpoint).count()
    again = propagate_salary_inserts(spark, sf0001, target, checkpoint)
    assert again.count() == first == again.select("employee_id").distinct().count()
