"""What each text filter removes in every possible order, and what it removes that no other filter would."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.storage import materialize
from tessera.sources.tables import scan_table

#: The filters by letter; a text that one of these holds for fails the filter.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer than half of the words are distinct",
    "C": "more than 3 % of the characters are A-Z",
    "D": "holds one of # $ % & * |",
    "E": "the same text as a document of smaller id",
}
REPEATED = 1 << list(FILTERS).index("E")

_UPPER = bytes(range(65, 91))
_SYMBOLS = re.compile(rb"[#$%&*|]")


def failed_by_text(data: bytes, n_chars: int) -> int:
    """One bit for each of the first four filters that the text fails. White space is ``[\\x20\\x09-\\x0D]``."""
    words = data.split()
    return ((len(words) < 200)
            | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * (len(data) - len(data.translate(None, _UPPER))) > 3 * n_chars) << 2
            | (_SYMBOLS.search(data) is not None) << 3)


def text_failures(docs: DataFrame, part_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, part, text_key, fails`` for every document: a digest of its text and the bits of A to D.

    A null text is the empty text, a null part the empty string.
    """
    source = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"),
                         F.coalesce(docs[part_col].cast("string"), F.lit("")).alias("part"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                lengths = pc.utf8_length(batch.column(1)).to_pylist()
                keys, fails = [], []
                for data, n_chars in zip(batch.column(1).cast(pa.large_binary()), lengths):
                    data = data.as_py()
                    keys.append(hashlib.md5(data).digest())
                    fails.append(failed_by_text(data, n_chars))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.array(keys, pa.binary()), pa.array(fails, pa.int32())],
                    ["doc_id", "part", "text_key", "fails"])

    return source.mapInArrow(run, f"doc_id {id_type}, part string, text_key binary, fails int")


def mask_cells(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: ``part, mask, n, good, toxic``.

    All copies of a text fail filter E but the one of smallest id. Copies are counted together before they
    meet, so a text held by very many documents is a few rows by then; its first holder is taken off again.
    """
    judged = labels.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                                          F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    known = failures.join(judged, "doc_id", "left").fillna(False, ["good", "toxic"])
    cell = ["part", "good", "toxic"]
    copies = materialize(known.groupBy("text_key", "fails", *cell).agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_id")), "text-copies")
    holders = copies.groupBy("text_key").agg(
        F.min(F.struct(F.isnull("first_id"), "first_id", "fails", *cell)).alias("holder")).select("holder.*")
    repeated = F.col("fails").bitwiseOR(F.lit(REPEATED)).alias("mask")
    counted = copies.select(*cell, repeated, "n").unionByName(
        holders.select(*cell, repeated, F.lit(-1).cast("long").alias("n"))).unionByName(
        holders.select(*cell, F.col("fails").alias("mask"), F.lit(1).cast("long").alias("n")))
    return counted.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("good"), F.col("n"))), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.when(F.col("toxic"), F.col("n"))), F.lit(0)).alias("toxic")).where("n > 0")


#: Each level adds one unused filter to every order begun so far. Only the cells of the part meet there: at most one
#: row per set of filters, whatever the number of documents.
_STEPS_SQL = """
WITH RECURSIVE steps(part, prefix, applied, bit, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
  SELECT part, '', 0, 0, 0, 0L, 0L, 0L, 0L, 0L, 0L FROM {cells}
  UNION ALL
  SELECT s.part, concat(s.prefix, substr({letters}, f.i + 1, 1)), s.applied | (1 << f.i), 1 << f.i, s.step + 1,
         aggregate(c.cells, 0L, (t, x) -> t + if(x.mask & (s.applied | (1 << f.i)) = 0, x.n, 0L)),
         aggregate(c.cells, 0L, (t, x) -> t + if(x.mask & (1 << f.i) > 0 AND x.mask & s.applied = 0, x.n, 0L)),
         aggregate(c.cells, 0L, (t, x) -> t + if(x.mask & (1 << f.i) > 0 AND x.mask & s.applied > 0, x.n, 0L)),
         aggregate(c.cells, 0L, (t, x) -> t + if(x.mask = 1 << f.i, x.n, 0L)),
         aggregate(c.cells, 0L, (t, x) -> t + if(x.mask & (1 << f.i) > 0 AND x.mask & s.applied = 0, x.good, 0L)),
         aggregate(c.cells, 0L, (t, x) -> t + if(x.mask & (1 << f.i) > 0 AND x.mask & s.applied = 0, x.toxic, 0L))
  FROM steps s JOIN {cells} c ON s.part = c.part
  LATERAL VIEW explode(filter(sequence(0, length({letters}) - 1), i -> s.applied & (1 << i) = 0)) f AS i
)
SELECT * FROM steps WHERE step > 0 LIMIT ALL
"""


def filter_interactions(cells: DataFrame, letters: str = "".join(FILTERS)) -> DataFrame:
    """Every order of the filters applied to the ``cells`` of each part, one row per part, order and step.

    ``cells`` has ``part, mask, n, good, toxic``; bit i of ``mask`` is set where the i-th of ``letters`` fails.
    Each row tells how many documents are ``kept`` after the step, ``removed`` by it, ``redundant`` (its filter
    fails them, but an earlier one took them), ``unique_fails`` (no other filter fails them), how many good
    and toxic ones it removes, and ``shapley``: what its filter removes, summed over all orders.
    """
    spark = cells.sparkSession
    by_part = materialize(cells.groupBy("part").agg(
        F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")), "mask-cells")
    steps = materialize(spark.sql(_STEPS_SQL, cells=by_part, letters=letters), "filter-steps")
    orders = steps.where(F.col("step") == len(letters)).select(
        "part", F.col("prefix").alias("filter_order"), F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    found = orders.withColumn("prefix", F.expr("left(filter_order, step)")).join(steps, ["part", "step", "prefix"])
    totals = found.groupBy("part", "bit").agg(F.sum("removed").alias("shapley"))
    return found.join(totals, ["part", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_interaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the five text filters of ``FILTERS`` overlap in each language of the corpus, for every order of them."""
    failures = text_failures(scan_table(spark, data_dir, "documents"), "lang")
    return filter_interactions(mask_cells(failures, scan_table(spark, data_dir, "labels")))
