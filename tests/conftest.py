"""Shared fixtures: one local Spark session, data folders, and DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]

TABLES = [
    "layoffs_raw", "employee_demographics", "employee_salary", "departments", "catalog_files",
    "dim_users", "fact_body_metrics", "fact_meal_logs", "fact_workout_sessions", "fact_workout_sets",
    "fact_exercise_feedback",
]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tessera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            session.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="tessera-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(DATA_ROOT, "odd")
