"""Catalog ingest checked against a brute-force parse of the same files with Python's csv module."""

import csv
import io
import math

import pytest

from tessera.plans import catalogs as C


def _decode(b: bytes) -> str:
    try:
        return b.decode("utf-8").removeprefix("﻿")
    except UnicodeDecodeError:
        return b.decode("cp1252", errors="replace")


def _num(v):
    try:
        x = float(v.strip())
    except (ValueError, AttributeError):
        return None
    return x if math.isfinite(x) else None


def _header(h: str) -> str:
    h = h.strip().lower()
    for unit in ("âµg", "µg", "μg"):
        h = h.replace(unit, "ug")
    return h


def brute_force(spark, data_dir, prefix, name_col):
    files = spark.read.parquet(f"{data_dir}/catalog_files.parquet").filter(f"path like '{prefix}%'").collect()
    seen, out = set(), []
    for f in sorted(files, key=lambda r: r.path):
        text = _decode(bytes(f.content))
        first = text.splitlines()[0]
        delim = max([";", "\t", ","], key=lambda d: (first.count(d), {";": 2, "\t": 1, ",": 0}[d]))
        rows = list(csv.reader(io.StringIO(text, newline=""), delimiter=delim))
        header = [_header(h) for h in rows[0]]
        for r in rows[1:]:
            if not r:
                continue
            rec = {h: (r[i] if i < len(r) and r[i] != "" else None) for i, h in enumerate(header)}
            name = rec.get(name_col)
            name = name.strip() if name is not None else None
            if not name or name in seen:
                continue
            seen.add(name)
            rec[name_col] = name
            out.append(rec)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_exercise_catalog_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = brute_force(spark, data_dir, C.WORKOUT_PREFIX, "name_exercise")
    got = {r.exercise_id: r for r in C.prepare_exercise_catalog(spark, data_dir).collect()}
    assert sorted(got) == list(range(1, len(expected) + 1))
    for i, rec in enumerate(expected, start=1):
        row = got[i]
        assert row.exercise_name == rec["name_exercise"]
        mg = rec.get("muscle_group")
        assert row.muscle_group == (mg.strip() if mg is not None else None)
        assert row.base_rating == _num(rec.get("rating_exercise"))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_food_catalog_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = brute_force(spark, data_dir, C.FOOD_PREFIX, "name_food")
    got = {r.food_id: r for r in C.prepare_food_catalog(spark, data_dir).collect()}
    assert sorted(got) == list(range(1, len(expected) + 1))
    for i, rec in enumerate(expected, start=1):
        row = got[i]
        assert row.food_name == rec["name_food"]
        assert row.category == (rec["category"].strip().lower() if rec.get("category") else None)
        for n in C.NUTRIENTS:
            assert row[n] == _num(rec.get(n)), (i, n)


def test_synonyms_follow_list_order(spark):
    from tessera.operators.cleaning import map_synonyms
    labels = ["Quadriceps", "Lower Back", " Hamstrings ", "Abdominals", "TRICEPS", None]
    df = spark.createDataFrame([(x,) for x in labels], "m string")
    out = [r.n for r in df.select(map_synonyms("m", C.MUSCLE_SYNONYMS).alias("n")).collect()]
    assert out == ["quads", "back", "hamstrings", "abdominals", "triceps", None]


def test_fill_median_uses_median_for_unusable(spark, sf001):
    foods = {r.food_id: r.calories_per_100g for r in C.prepare_food_catalog(spark, sf001).collect()}
    vals = sorted(v for v in foods.values() if v is not None)
    n = len(vals)
    med = vals[n // 2] if n % 2 else (vals[n // 2 - 1] + vals[n // 2]) / 2
    med = med if med > 0 else 200.0
    for r in C.fill_median_calories(spark, sf001).collect():
        v = foods[r.food_id]
        usable = v is not None and v > 0
        assert r.filled == (not usable)
        assert r.calories_filled == pytest.approx(v if usable else med)


def test_ids_do_not_depend_on_partitioning(spark, sf001):
    a = sorted(C.prepare_exercise_catalog(spark, sf001).collect())
    files = spark.read.parquet(f"{sf001}/catalog_files.parquet").repartition(5)
    b = sorted(C.exercise_catalog(files).collect())
    assert a == b


def test_read_csv_mixed_folder(spark, tmp_path):
    from tessera.sources.catalog_csv import read_csv_mixed, select_fields
    # Made-up catalog files in three dialects and three encodings.
    (tmp_path / "a.csv").write_bytes("﻿name,Vitamin_D_µg\nOat, 1.5\n".encode("utf-8"))
    (tmp_path / "b.csv").write_bytes('"name";"Vitamin_D_µg"\r\n"Crème; brûlée";"2"\r\n"Trace";"trace"\r\n'.encode("cp1252"))
    (tmp_path / "c.tsv").write_bytes("name\tvitamin_d_ug\nÉclair\t3\n".encode("latin-1"))
    lines = read_csv_mixed(spark, str(tmp_path))
    rows = sorted((r.name, r.d) for r in select_fields(lines, [("name", "name"), ("vitamin_d_ug", "d")]).collect())
    assert rows == [("Crème; brûlée", "2"), ("Oat", " 1.5"), ("Trace", "trace"), ("Éclair", "3")]


def test_dimension_is_built_once_until_the_files_change(spark, sf001, tmp_path):
    first = C.food_dimension(spark, sf001)
    assert C.food_dimension(spark, sf001).inputFiles() == first.inputFiles()
    changed = C.catalog_files(spark, sf001).where("path like 'catalogs/food/%'").orderBy("path").limit(1)
    changed.write.parquet(str(tmp_path / "catalog_files.parquet"))
    assert C.food_dimension(spark, str(tmp_path)).count() < first.count()
