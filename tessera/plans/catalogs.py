"""Fitness catalogs: raw exercise and food catalog files to numbered dimensions.

The files of one catalog are read in ascending path order and their rows in file order. Names
lose edge whitespace; the first row of each distinct name (case-sensitive) defines the item, and
items are numbered 1, 2, ... in order of first appearance. These numbers are the ids the fact
tables use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import normalize_text, strip_edges
from tessera.operators.cleaning import coerce_numeric, fill_median, map_synonyms
from tessera.operators.ids import assign_ids
from tessera.sources.catalog_csv import catalog_lines, select_fields
from tessera.sources.storage import materialize, new_snapshot_path, shared_root
from tessera.sources.tables import scan_table

WORKOUT_PREFIX = "catalogs/workout/"
FOOD_PREFIX = "catalogs/food/"

# Muscle-label synonyms, in matching order: (key, normalised label).
MUSCLE_SYNONYMS = [
    ("pec", "chest"), ("pecs", "chest"), ("chest", "chest"),
    ("lat", "back"), ("lats", "back"), ("back", "back"),
    ("delt", "shoulders"), ("delts", "shoulders"), ("shoulder", "shoulders"), ("shoulders", "shoulders"),
    ("tri", "triceps"), ("tricep", "triceps"), ("triceps", "triceps"),
    ("bi", "biceps"), ("bicep", "biceps"), ("biceps", "biceps"),
    ("quad", "quads"), ("quads", "quads"),
    ("ham", "hamstrings"), ("hams", "hamstrings"), ("hamstring", "hamstrings"), ("hamstrings", "hamstrings"),
    ("glute", "glutes"), ("glutes", "glutes"),
    ("calf", "calves"), ("calves", "calves"),
    ("abs", "abs"), ("core", "abs"),
]

# The 15 nutrient columns of the food dimension, in output order.
NUTRIENTS = [
    "protein_g_per_100g", "calories_per_100g", "fat_g_per_100g", "carbs_g_per_100g", "fiber_g_per_100g",
    "vitamin_a_rae", "vitamin_c_mg", "vitamin_d_ug", "vitamin_b12_ug", "calcium_mg", "iron_mg",
    "magnesium_mg", "potassium_mg", "zinc_mg", "calories_per_gram_protein",
]


def first_rows_numbered(rows: DataFrame, name: str, id_name: str) -> DataFrame:
    """The first row (by path, then line) of each distinct non-NULL ``name``, numbered gap-free in that order."""
    cols = [c for c in rows.columns if c not in ("path", "line_no")]
    firsts = rows.filter(F.col(name).isNotNull()).groupBy(name).agg(
        F.min(F.struct("path", "line_no", *[c for c in cols if c != name])).alias("_first"))
    flat = firsts.select(name, *[F.col(f"_first.{c}").alias(c) for c in ["path", "line_no", *cols] if c != name])
    return assign_ids(flat, "path", ["line_no"], id_name)


def exercise_catalog(files: DataFrame) -> DataFrame:
    """Exercise dimension from raw catalog file rows."""
    lines = catalog_lines(files, WORKOUT_PREFIX)
    rows = select_fields(lines, [("name_exercise", "exercise_name"), ("muscle_group", "muscle_group"),
                                 ("rating_exercise", "rating")])
    rows = rows.select("path", "line_no", strip_edges("exercise_name").alias("exercise_name"),
                       strip_edges("muscle_group").alias("muscle_group"), "rating")
    numbered = first_rows_numbered(rows, "exercise_name", "exercise_id")
    return numbered.select(
        "exercise_id", "exercise_name", "muscle_group",
        coerce_numeric("rating").alias("base_rating"),
        map_synonyms("muscle_group", MUSCLE_SYNONYMS).alias("muscle_group_norm"),
    )


def food_rows(files: DataFrame) -> DataFrame:
    """All rows of the food catalog files as text, names without edge whitespace."""
    rows = select_fields(catalog_lines(files, FOOD_PREFIX),
                         [("name_food", "food_name"), ("category", "category")] + [(n, n) for n in NUTRIENTS])
    return rows.withColumn("food_name", strip_edges("food_name"))


def food_catalog(files: DataFrame) -> DataFrame:
    """Food dimension from raw catalog file rows: 18 columns, nutrients as numbers."""
    numbered = first_rows_numbered(food_rows(files), "food_name", "food_id")
    return numbered.select(
        "food_id", "food_name", normalize_text("category").alias("category"),
        *[coerce_numeric(n).alias(n) for n in NUTRIENTS],
    )


def audit_food_files(files: DataFrame) -> DataFrame:
    """Per food catalog file: ``rows_read``, ``repeated_names`` that the ingest drops, and ``unparsed_values``, nutrient
    fields with text that is not a number. Files without rows have zeros."""
    rows = food_rows(files)
    unparsed = sum((F.coalesce((strip_edges(n) != "") & coerce_numeric(n).isNull(), F.lit(False)).cast("long") for n in NUTRIENTS), F.lit(0))
    read = rows.groupBy("path").agg(F.count(F.lit(1)).alias("rows_read"), F.count("food_name").alias("named"),
                                    F.sum(unparsed).alias("unparsed_values"))
    firsts = rows.where("food_name is not null").groupBy("food_name").agg(F.min("path").alias("path")).groupBy("path").agg(
        F.count(F.lit(1)).alias("foods"))
    found = files.where(F.col("path").startswith(FOOD_PREFIX)).select("path").join(read, "path", "left").join(
        firsts, "path", "left").fillna(0)
    return found.select("path", "rows_read", (F.col("named") - F.col("foods")).alias("repeated_names"), "unparsed_values")


def catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "catalog_files")


_stored_paths: dict[tuple, str] = {}


def _stored_once(spark: SparkSession, data_dir: str, name: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``build`` makes of the catalog files, stored on first use and read again while they stay the same."""
    files = catalog_files(spark, data_dir)
    content = files.agg(F.sum(F.xxhash64("path", "content").cast("decimal(38,0)"))).first()[0]
    key = (shared_root(spark), name, content)
    try:
        return spark.read.parquet(_stored_paths[key])
    except (KeyError, AnalysisException):  # not stored yet, or removed since
        path = new_snapshot_path(spark, name)
        stored = materialize(build(files), name, path)
        _stored_paths[key] = path
        return stored


def exercise_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exercise dimension, parsed from the raw files once and shared by all jobs of this process."""
    return _stored_once(spark, data_dir, "dim_exercises", exercise_catalog)


def food_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The food dimension, parsed from the raw files once and shared by all jobs of this process."""
    return _stored_once(spark, data_dir, "dim_foods", food_catalog)


def prepare_exercise_catalog(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Whole ingest job: mixed-dialect exercise catalog files to the numbered exercise dimension,
    written as a new table and read back."""
    return materialize(exercise_catalog(catalog_files(spark, data_dir)), "dim_exercises", path)


def prepare_food_catalog(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Whole ingest job: mixed-dialect food catalog files to the numbered food dimension,
    written as a new table and read back."""
    return materialize(food_catalog(catalog_files(spark, data_dir)), "dim_foods", path)


def food_catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the food ingest reads, drops and cannot parse in each catalog file."""
    return audit_food_files(catalog_files(spark, data_dir))


def fill_median_calories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable calories per 100 g for every food; unusable values take the catalog median (or 200)."""
    foods = food_dimension(spark, data_dir)
    return fill_median(foods, "calories_per_100g", 200.0, "calories_filled", "filled").select(
        "food_id", "calories_filled", "filled")


def catalog_muscle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw muscle labels with their normalised label, exercise count and mean rating."""
    ex = exercise_dimension(spark, data_dir)
    return ex.groupBy("muscle_group").agg(
        F.min("muscle_group_norm").alias("muscle_group_norm"),
        F.count(F.lit(1)).alias("exercises"),
        F.avg("base_rating").alias("mean_rating"),
    )
