"""Retention sweep: purge employees aged 60 or more, as a snapshot job and on a schedule.

Rows whose age is NULL stay (the delete condition is NULL, not TRUE), so rows created by insert
propagation survive. The sweep is idempotent: running it on its own output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.cleaning import delete_where
from tessera.sources.storage import materialize
from tessera.sources.tables import scan_table

RETIREMENT_AGE = 60


def purge_expired(df: DataFrame, min_age: int = RETIREMENT_AGE) -> DataFrame:
    """Every row except those with ``age >= min_age``."""
    return delete_where(df, F.col("age") >= min_age)


def retention_sweep(spark: SparkSession, data_dir: str, path: str | None = None,
                    min_age: int = RETIREMENT_AGE) -> DataFrame:
    """One sweep of ``employee_demographics`` written as a new snapshot and read back."""
    return materialize(purge_expired(scan_table(spark, data_dir, "employee_demographics"), min_age),
                       "employee_demographics_swept", path)


def start_retention_schedule(spark: SparkSession, table_path: str, snapshot_root: str, checkpoint: str,
                             interval: str = "30 seconds", min_age: int = RETIREMENT_AGE) -> StreamingQuery:
    """Sweep the Parquet table at ``table_path`` on every trigger, every ``interval``.

    The built-in ``rate`` source serves as the clock: each micro-batch carries a tick, and the batch
    function writes ``snapshot_root/epoch=<id>`` from the table's current rows. The ticks themselves
    are not used as data.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def sweep(_ticks: DataFrame, epoch_id: int) -> None:
        purged = purge_expired(spark.read.parquet(table_path), min_age)
        purged.write.mode("overwrite").parquet(f"{snapshot_root.rstrip('/')}/epoch={epoch_id}")

    return (ticks.writeStream.foreachBatch(sweep).option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())


RETENTION_SWEEP_SQL = "SELECT * FROM employee_demographics WHERE NOT coalesce(age >= 60, false)"
