"""Snapshots written to the cluster's shared folder.

Jobs that must persist a stage (a cleaned table, a dashboard extract, a purged snapshot) write it
as Parquet under the folder the session names in ``spark.checkpoint.dir`` and read it back. Reading
back cuts the lineage, so a lost executor recomputes from the snapshot rather than from raw input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; jobs never fall back to a machine-local folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for snapshots")
    return root.rstrip("/")


def new_snapshot_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one snapshot of ``name``."""
    return f"{shared_root(spark)}/tessera/{name}-{uuid.uuid4().hex}"


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return the table read back from it."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Store ``df`` once (as a new snapshot unless ``path`` is given) and return the stored table."""
    spark = df.sparkSession
    return write_snapshot(df, path or new_snapshot_path(spark, name))


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """``CREATE TABLE ... LIKE`` + ``INSERT ... SELECT``: a persisted copy that leaves the input as it is."""
    return materialize(df, name)


def temp_table(df: DataFrame, name: str) -> DataFrame:
    """A session table holding a snapshot of ``df`` (not a live view of its inputs).

    The rows are checkpointed to the shared folder, then registered as temp view ``name``.
    """
    snap = df.checkpoint(eager=True)
    snap.createOrReplaceTempView(name)
    return snap
