import os
import tempfile
import time

from pyspark.sql import functions as F

from tessera.streaming import payroll_inserts as P
from tessera.streaming import retention as R
from tests.compare import assert_matches_sql


def test_propagation_matches_reference(spark, sf001):
    out = P.propagate_salary_inserts(spark, sf001)
    assert_matches_sql(out, sf001, P.PROPAGATE_SALARY_INSERTS_SQL)
    assert out.groupBy("employee_id").count().filter("count > 1").count() == 0


def test_propagation_replay_and_restart_add_nothing(spark, sf001):
    root = tempfile.mkdtemp(prefix="tessera-stream-")
    target, ckpt = os.path.join(root, "target"), os.path.join(root, "ckpt")
    first = P.propagate_salary_inserts(spark, sf001, target, ckpt).count()
    # Restart on the same checkpoint: the stream resumes after the processed input.
    schema = spark.read.parquet(f"{sf001}/employee_salary.parquet").schema
    P.start_propagation(spark, f"{sf001}/{{employee_salary.parquet}}", schema, target, ckpt).awaitTermination()
    assert spark.read.parquet(target).count() == first
    # Replaying processed input with a fresh checkpoint adds nothing either: existing ids are skipped.
    P.start_propagation(spark, f"{sf001}/{{employee_salary.parquet}}", schema, target,
                        os.path.join(root, "ckpt2")).awaitTermination()
    assert spark.read.parquet(target).count() == first


def test_sweep_matches_reference_and_is_idempotent(spark, odd_dir):
    once = R.retention_sweep(spark, odd_dir)
    assert_matches_sql(once, odd_dir, R.RETENTION_SWEEP_SQL)
    twice = R.purge_expired(once)
    assert sorted(twice.collect()) == sorted(once.collect())
    assert once.filter(F.col("age").isNull()).count() == \
        spark.read.parquet(f"{odd_dir}/employee_demographics.parquet").filter(F.col("age").isNull()).count()


def test_scheduled_sweep_writes_snapshots(spark, sf001):
    root = tempfile.mkdtemp(prefix="tessera-sweep-")
    q = R.start_retention_schedule(spark, f"{sf001}/employee_demographics.parquet", os.path.join(root, "snap"),
                                   os.path.join(root, "ckpt"), interval="1 second")
    try:
        deadline = time.time() + 60
        while time.time() < deadline and len(q.recentProgress) < 2:
            time.sleep(0.5)
    finally:
        q.stop()
    snaps = [d for d in os.listdir(os.path.join(root, "snap")) if d.startswith("epoch=")]
    assert snaps
    got = spark.read.parquet(os.path.join(root, "snap", snaps[0]))
    assert got.filter(F.col("age") >= 60).count() == 0
