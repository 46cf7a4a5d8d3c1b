"""Reproducible shuffle of a table into equal shards."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.documents import mix
from tessera.sources.storage import materialize
from tessera.sources.tables import scan_table

ROUNDS = 6


def permute(x: np.ndarray, n: int, seed: int) -> np.ndarray:
    """A seeded permutation of 0..n-1 applied to ``x``.

    An additive Feistel network permutes a square of side ceil(sqrt(n)), the smallest that holds all
    numbers; results outside 0..n-1 walk on along their cycle until they fall inside.
    """
    side = np.uint64(max(1, math.isqrt(max(0, n - 1)) + 1))
    keys = mix(np.arange(seed, seed + 2 * ROUNDS, dtype=np.uint64) + np.uint64(1))
    out, todo = x.astype(np.uint64), np.arange(len(x))
    while len(todo):
        left, right = np.divmod(out[todo], side)
        for k in range(0, 2 * ROUNDS, 2):
            left = (left + mix(right ^ keys[k]) % side) % side
            right = (right + mix(left ^ keys[k + 1]) % side) % side
        out[todo] = left * side + right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def number_rows(df: DataFrame, order_by: list[str]) -> tuple[DataFrame, int]:
    """Add ``row_number`` 0..n-1 in the order of ``order_by``; also return n.

    Rows are range-partitioned and numbered inside their partition; only one count per partition
    is gathered to place the partitions one after another.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    stored = materialize(ordered.withColumns({
        "row_part": F.spark_partition_id(),
        "row_in_part": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)),
    }), "numbered-rows")
    counts = stored.groupBy("row_part").agg(F.count(F.lit(1)).alias("n"))
    starts = counts.select("row_part", (F.sum("n").over(Window.orderBy("row_part")) - F.col("n")).alias("row_start"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    numbered = stored.join(F.broadcast(starts), "row_part")
    return numbered.withColumn("row_number", F.col("row_start") + F.col("row_in_part")).drop(
        "row_part", "row_in_part", "row_start"), total


def assign_shards(df: DataFrame, order_by: list[str], shards: int = 40, seed: int = 1) -> DataFrame:
    """Shuffle the rows of ``df`` into ``shards`` shards whose row counts differ by at most one.

    The row with number r in the order of ``order_by`` goes to place p = permutation(r), which is slot
    p // shards of shard p % shards. Anyone can so compute where a row went, and a rerun over the same
    rows gives the same shuffle for any partitioning. Adds ``shard`` and ``slot``; columns of these
    names in ``df`` are replaced. Nulls sort first; rows equal in all of ``order_by`` should be equal
    altogether, as their order is open.
    """
    numbered, total = number_rows(df.drop("shard", "slot"), order_by)

    @F.pandas_udf("long")
    def place(rows: pd.Series) -> pd.Series:
        return pd.Series(permute(rows.to_numpy(), total, seed))

    return numbered.withColumn("place", place("row_number")).select(
        *[c for c in numbered.columns if c != "row_number"],
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in slot order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Where each document goes when the corpus is shuffled into ``shards`` files of equal row counts.

    ``size`` is the UTF-8 length of the text plus 16 bytes for the other fields.
    """
    text = F.coalesce("text", F.lit(""))
    docs = scan_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
