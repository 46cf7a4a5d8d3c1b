"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and returns a table that is
stored before the next step reads it; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import benchmark_matches
from tessera.llm.frequent_lines import drop_frequent_lines
from tessera.llm.language import held_out, keep_known_languages
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.packing import placed_pieces
from tessera.operators.relational import without_ids
from tessera.sources.storage import materialize
from tessera.sources.tables import scan_table


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that read like none of the corpus languages; ``lang`` becomes the recognised language."""
    return keep_known_languages(docs, ~held_out())


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that ten or more documents share; documents without text go.

    A document made of such lines only stays whole: it may be one of many copies, of which the next stage keeps one.
    """
    kept = drop_frequent_lines(docs, keep_emptied=True).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept").select("doc_id")
    return without_ids(docs.where("doc_id is not null"), materialize(copies, "near-copies"), "doc_id")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold most of a benchmark item."""
    leaks = benchmark_matches(docs, scan_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return without_ids(docs, materialize(leaks, "benchmark-leaks"), "doc_id")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every token of the remaining documents in sequences of 2048 tokens."""
    return placed_pieces(docs)


STAGES = [
    ("language", keep_languages),
    ("frequent lines", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``; each result is stored and read again."""
    docs = scan_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
