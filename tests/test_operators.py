"""Generic operators on small hand-written tables with NULLs, ties, blanks and repeats."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.dates import parse_date
from tessera.functions.numeric import clip_round, seeded_uniform
from tessera.functions.text import byte_length, normalize_text
from tessera.operators import predicates as P
from tessera.operators.cleaning import (conform_schema, delete_where, duplicate_groups, impute_from_peers,
                                        remove_duplicates, update_where)
from tessera.operators.ids import assign_ids
from tessera.operators.relational import may_be_among, without_ids
from tessera.operators.windows import bucketed_running_total, ranks_by_value, trailing_window
from tessera.sources import tables as T


@pytest.fixture
def people(spark):
    return spark.createDataFrame([
        (1, "Ann", "Female", 44, 50000), (2, "Bob", "male", 51, 61000), (3, "Äbby", " Male", 30, 50000),
        (4, "Carl", None, None, None), (5, "alex", "MALE", 50, 61000), (6, "", "female", 29, 72000),
    ], "id long, name string, gender string, age int, salary int")


def test_text_filters_ignore_case_and_accents(people):
    assert {r.id for r in P.filter_text(people, "gender", "male").collect()} == {2, 5}
    assert {r.id for r in P.filter_text(people, "gender", "female", negate=True).collect()} == {2, 3, 5}
    assert {r.id for r in P.filter_like(people, "name", "a___").collect()} == {5}


def test_missing_members_and_buckets(people):
    assert {r.id for r in P.filter_missing(people, ["gender", "age"]).collect()} == {4}
    assert {r.id for r in P.filter_missing(people, ["name"], blank=True).collect()} == {6}
    assert {r.id for r in P.filter_members(people, "gender", deny=["Female", "female"]).collect()} == {2, 3, 4, 5}
    b = people.select("id", P.case_bucket([(F.col("age") <= 30, "Young"), (F.col("age").between(31, 50), "old"),
                                           (F.col("age") >= 50, "death")]).alias("b"))
    assert {r.id: r.b for r in b.collect()} == {1: "old", 2: "death", 3: "Young", 4: None, 5: "old", 6: "Young"}


def test_page_and_union(people):
    third = P.page(people, [F.col("age").desc_nulls_last(), F.col("id")], 2, 1).collect()
    assert [r.id for r in third] == [1]
    u = P.labelled_union([(people.filter("age > 40"), "old"), (people.filter("salary > 60000"), "paid")],
                         ["name"], order=["name"])
    assert u.count() == 6


def test_constraints_count_offending_rows(spark):
    df = spark.createDataFrame([(1, "x"), (1, "yy"), (None, None), (2, "zzz")], "k long, v string")
    out = {r.check_name: r.violations for r in P.check_constraints(df, "k", ["v"], {"v": 2}).collect()}
    assert out == {"k_null": 1, "k_repeated": 1, "v_null": 1, "v_too_long": 1}


def test_update_delete_keep_null_conditions(people):
    up = update_where(people, F.col("age") > 45, {"salary": F.lit(0)})
    assert {r.id: r.salary for r in up.collect()}[4] is None
    assert {r.id for r in delete_where(people, F.col("age") >= 50).collect()} == {1, 3, 4, 6}


def test_repeats_and_imputation(spark):
    df = spark.createDataFrame([("Acme", "Crypto"), ("acme", "Crypto"), ("ACME", None), ("Zed", None), (None, "x"),
                                (None, None), ("Acme ", "Retail")], "c string, i string")
    groups = {tuple(r) for r in duplicate_groups(df, ["c", "i"]).collect()}
    assert groups == {("ACME", "Crypto", 2)} or groups == {("Acme", "Crypto", 2)}
    assert remove_duplicates(df, ["c", "i"]).count() == 6
    filled = {(r.c, r.i) for r in impute_from_peers(df, ["c"], "i").collect()}
    assert ("ACME", "Crypto") in filled and ("Zed", None) in filled and (None, None) in filled


def test_gap_free_ids_follow_bucket_then_order(spark):
    df = spark.createDataFrame([("b", 2), ("a", 5), ("a", 1), ("c", 9), ("b", 1)], "f string, n int")
    out = [(r.f, r.n, r.id) for r in assign_ids(df, "f", ["n"], "id").orderBy("id").collect()]
    assert out == [("a", 1, 1), ("a", 5, 2), ("b", 1, 3), ("b", 2, 4), ("c", 9, 5)]


def test_bucketed_running_total_matches_window(spark):
    rows = [(g, i, (i * 37) % 11 if i % 5 else None) for g in ("m", "f", None) for i in range(1, 200)]
    rows += [("m", 50, 4)]  # a tie on the order key shares the running value
    df = spark.createDataFrame(rows, "g string, i long, v int")
    got = {(r.g, r.i, r.v, r.rt) for r in bucketed_running_total(df, ["g"], "i", "v", "rt", bucket_width=16).collect()}
    want = {(r.g, r.i, r.v, r.rt) for r in df.selectExpr(
        "g", "i", "v", "sum(v) over (partition by g order by i) rt").collect()}
    assert got == want


def test_ranks_from_value_counts_match_window(spark):
    rows = [(g, i, [3, 1, 3, None, 2, 2, 2][i % 7]) for g in ("a", None) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, i long, s int")
    got = {(r.g, r.i, r.row_num, r.rank, r.dense_rank)
           for r in ranks_by_value(df, ["g"], "s", True, "i", bucket_width=8).collect()}
    want = {(r.g, r.i, r.rn, r.rk, r.dr) for r in df.selectExpr(
        "g", "i", "row_number() over (partition by g order by s desc nulls last, i) rn",
        "rank() over (partition by g order by s desc nulls last) rk",
        "dense_rank() over (partition by g order by s desc nulls last) dr").collect()}
    assert got == want


def test_row_numbers_are_distinct_when_the_tiebreak_repeats(spark):
    # two lines of one employee with the same salary still get different row numbers
    df = spark.createDataFrame([("m", 1, 50), ("m", 1, 50), ("m", 2, 50), ("m", 3, 60), (None, 4, None)],
                               "g string, i long, s int")
    out = sorted((r.g or "", r.row_num, r.rank) for r in ranks_by_value(df, ["g"], "s", True, "i").collect())
    assert out == [("", 1, 1), ("m", 1, 1), ("m", 2, 2), ("m", 3, 2), ("m", 4, 2)]


def test_trailing_window_is_per_entity_and_inclusive(spark):
    d = dt.date(2025, 3, 31)
    rows = [(1, d), (1, d - dt.timedelta(30)), (1, d - dt.timedelta(31)), (2, d - dt.timedelta(10)),
            (2, d - dt.timedelta(40)), (2, d - dt.timedelta(41))]
    df = spark.createDataFrame(rows, "u long, day date")
    kept = {(r.u, r.day) for r in trailing_window(df, "u", "day", 30).collect()}
    assert kept == {(1, d), (1, d - dt.timedelta(30)), (2, d - dt.timedelta(10)), (2, d - dt.timedelta(40))}


def test_scalar_helpers(spark):
    df = spark.createDataFrame([("3/6/2023", " Quads\t", 2.675), ("2/30/2023", None, None), ("03/06/2023", "é", 900.0)],
                               "s string, t string, x double")
    out = df.select(parse_date("s").alias("d"), normalize_text("t").alias("n"), byte_length("t").alias("b"),
                    clip_round("x", 20, 800, 2).alias("c"), seeded_uniform(42, F.lit(17)).alias("u")).collect()
    assert [r.d for r in out] == [dt.date(2023, 3, 6), None, dt.date(2023, 3, 6)]
    assert [r.n for r in out] == ["quads", None, "é"] and [r.b for r in out] == [7, None, 2]
    assert [r.c for r in out] == [20.0, None, 800.0]
    assert out[0].u == pytest.approx(2470515424 / 2 ** 32)


def test_table_operations(spark, tmp_path):
    from pyspark.sql import types as ST
    schema = ST.StructType([ST.StructField("id", ST.LongType()), ST.StructField("name", ST.StringType()),
                            ST.StructField("age", ST.StringType())])
    t = T.create_table(spark, schema, [(1, "a", "30"), (2, "b", "x")])
    t2 = T.append_rows(t, spark.createDataFrame([(3,)], "id int"))
    assert t2.count() == 3 and t2.filter("id = 3").first().name is None
    t3 = T.alter_columns(t2, {"age": "int"}, ["name"])
    assert t3.columns == ["id", "age"] and sorted([r.age for r in t3.collect()], key=str) == [30, None, None]
    conformed = conform_schema(t3, ST.StructType([ST.StructField("age", ST.LongType()),
                                                  ST.StructField("extra", ST.DoubleType())]))
    assert conformed.dtypes == [("age", "bigint"), ("extra", "double")]
    path = str(tmp_path / "x.csv")
    t.write.csv(path, header=True, sep=";")
    back = T.read_csv(spark, path, schema, sep=";")
    assert sorted(back.collect()) == sorted(t.collect())


def test_duplicate_numbering_and_aliases(spark):
    from tessera.operators.cleaning import find_duplicates, rename_aliases
    df = spark.createDataFrame([("Acme", None, 1), ("ACME", None, 1), ("acme", None, 1), ("Zed", "x", 2)],
                               "c string, l string, n int")
    later = find_duplicates(df, ["c", "l", "n"], ["c"]).collect()
    assert sorted(r.row_num for r in later) == [2, 3] and {r.c for r in later} == {"Acme", "acme"}
    renamed = rename_aliases(df, {"c": "company", "missing": "x"})
    assert renamed.columns == ["company", "l", "n"]


def test_balance_step_and_output_clamps(spark):
    from tessera.operators.balance import bounded_balance
    df = spark.createDataFrame([(1, i, 50.0, d) for i, d in enumerate([2.0, 2.0, -0.5, 10.0], start=1)],
                               "k int, o int, s double, d double")
    out = [r.w for r in bounded_balance(df, ["k"], "o", "s", "d", None, None, "w", step_bounds=(-0.7, 0.7),
                                        output_bounds=(None, 51.5)).orderBy("o").collect()]
    assert out == pytest.approx([50.7, 51.4, 50.9, 51.5])


@pytest.mark.parametrize("kind", ["long", "int", "string"])
def test_rows_without_ids(spark, kind):
    rows = spark.range(20_000).select(F.when(F.col("id") != 7, F.col("id")).cast(kind).alias("key"), F.lit("x").alias("wide"))
    ids = spark.range(0, 20_000, 20).select(F.col("id").cast("string" if kind == "string" else "long").alias("key"))
    maybe, other = may_be_among(rows, ids, "key")
    assert maybe.join(ids, "key", "left_semi").count() == 1000 and maybe.count() < 2000
    assert maybe.count() + other.count() == 20_000
    left = [r.key for r in without_ids(rows, ids, "key").collect()]
    assert len(left) == 19_000 and None in left and not any(int(k) % 20 == 0 for k in left if k is not None)
    assert without_ids(rows, ids.limit(0), "key").count() == 20_000
