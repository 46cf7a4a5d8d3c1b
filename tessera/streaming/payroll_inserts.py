"""Propagate new payroll employees into the demographics table as a Structured Streaming job.

Every payroll row arriving on the stream gives its employee a demographics row holding the id and
names, other fields NULL, unless the id is already present. Each micro-batch reduces its rows to one
per id, drops ids the target already holds (anti-join), and appends the rest. Because the check runs
against the target itself, replaying a batch after a failure adds nothing, and the checkpoint lets a
restart resume where it stopped. Delivery is eventual and idempotent; it needs no watermark because
its only state is the checkpoint and the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.storage import new_snapshot_path
from tessera.sources.tables import scan_table, stream_source_path

DEMOGRAPHICS_SCHEMA = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birth_date", T.DateType()),
])


def new_employee_rows(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Demographics rows for the ids of ``batch`` missing from ``target`` (one per id, smallest names)."""
    firsts = batch.groupBy("employee_id").agg(F.min(F.struct("first_name", "last_name")).alias("_n"))
    fresh = firsts.join(target.select("employee_id"), "employee_id", "left_anti")
    return fresh.select(
        F.col("employee_id").cast("long").alias("employee_id"), F.col("_n.first_name").alias("first_name"),
        F.col("_n.last_name").alias("last_name"), F.lit(None).cast("int").alias("age"),
        F.lit(None).cast("string").alias("gender"), F.lit(None).cast("date").alias("birth_date"))


def start_propagation(spark: SparkSession, payroll_source: str, payroll_schema: T.StructType, target_path: str,
                      checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Start the stream from the payroll files at ``payroll_source`` into the Parquet table at ``target_path``."""
    stream = spark.readStream.schema(payroll_schema).parquet(payroll_source).select(
        "employee_id", "first_name", "last_name")

    def append_new(batch: DataFrame, epoch_id: int) -> None:
        target = spark.read.parquet(target_path)
        new_employee_rows(batch, target).write.mode("append").parquet(target_path)

    writer = stream.writeStream.foreachBatch(append_new).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "30 seconds")
    return writer.start()


def propagate_salary_inserts(spark: SparkSession, data_dir: str, target_path: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Streaming job: a copy of ``employee_demographics`` receives every new payroll employee.

    The target starts as a snapshot of the demographics table; payroll is read as a stream of
    inserted rows until all available input is processed; the final target is returned.
    """
    target_path = target_path or new_snapshot_path(spark, "employee_demographics_live")
    checkpoint = checkpoint or new_snapshot_path(spark, "payroll_inserts_checkpoint")
    demographics = scan_table(spark, data_dir, "employee_demographics")
    # A target that is there belongs to an earlier run with the same checkpoint, which now goes on.
    demographics.select(*[F.col(f.name).cast(f.dataType) for f in DEMOGRAPHICS_SCHEMA.fields]).write.mode(
        "ignore").parquet(target_path)
    payroll_schema = scan_table(spark, data_dir, "employee_salary").schema
    q = start_propagation(spark, stream_source_path(data_dir, "employee_salary"), payroll_schema, target_path,
                          checkpoint)
    q.awaitTermination()
    return spark.read.parquet(target_path)


PROPAGATE_SALARY_INSERTS_SQL = """
SELECT * FROM employee_demographics
UNION ALL
SELECT employee_id, min({'f': first_name, 'l': last_name}).f, min({'f': first_name, 'l': last_name}).l,
       NULL::INT, NULL::VARCHAR, NULL::DATE
FROM employee_salary WHERE employee_id NOT IN (SELECT employee_id FROM employee_demographics)
GROUP BY employee_id
"""
