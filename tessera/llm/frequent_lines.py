"""Removal of lines that many documents share, found through minimal perfect hash arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import SPACES, id_and_text, mix
from tessera.sources.storage import materialize
from tessera.sources.tables import scan_table

SHARD_KEYS = 1 << 18
SHARD_PROBES = 1 << 22


@dataclass
class LineIndex:
    """A minimal perfect hash over line hashes with a fingerprint and a document count for each.

    Every level holds a bit array. A key owns the first level where its bit belongs to it alone; the
    number of bits set before it is its place in the arrays. About 4 bits a key, plus the arrays.
    """

    levels: list[np.ndarray]
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray) -> LineIndex:
        levels, rest, order = [], np.arange(len(keys)), []
        while len(rest):
            at = mix(keys[rest] + np.uint64(len(levels) + 1)) % np.uint64(2 * len(rest))
            bits = np.bincount(at.astype(np.int64), minlength=2 * len(rest)) == 1
            alone = bits[at]
            owners = rest[alone]
            order.append(owners[np.argsort(at[alone])])
            levels.append(np.packbits(bits))
            rest = rest[~alone]
        order = np.concatenate(order) if order else np.empty(0, np.int64)
        return cls(levels, fingerprints[order], counts[order])

    def document_counts(self, keys: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Documents that hold each line; 0 for lines that are not in the index."""
        found, rest, base, left = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0, len(self.counts)
        for level, packed in enumerate(self.levels):
            bits = np.unpackbits(packed, count=2 * left).astype(bool)
            at = mix(keys[rest] + np.uint64(level + 1)) % np.uint64(2 * left)
            hit = bits[at]
            place = base + np.cumsum(bits)[at[hit]] - 1
            same = self.fingerprints[place] == fingerprints[rest[hit]]
            found[rest[hit][same]] = self.counts[place[same]]
            rest, here = rest[~hit], int(bits.sum())
            base, left = base + here, left - here
        return found


def _hash_lines(texts: list[bytes | None]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
    """The lines of each text; all lines' keys and fingerprints; which lines are not blank.

    A line counts without the white space at its ends and without the case of A-Z.
    """
    lines = [(t or b"").split(b"\n") for t in texts]
    plain = [x.strip(SPACES).lower() for doc in lines for x in doc]
    hashes = np.frombuffer(b"".join([xxhash.xxh3_128_digest(x) for x in plain]), "<u8").reshape(-1, 2)
    return lines, hashes[:, 0], hashes[:, 1], np.array([len(x) > 0 for x in plain], bool)


def line_rows(docs: DataFrame) -> DataFrame:
    """One row for each document and distinct line that is not blank: ``doc_id, key, fingerprint``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 2000):
                batch = whole.slice(first, 2000)
                lines, keys, prints, full = _hash_lines(batch.column(1).cast(pa.binary()).to_pylist())
                row = np.repeat(np.arange(len(lines)), [len(x) for x in lines])[full]
                found = np.unique(np.rec.fromarrays([row, keys[full], prints[full]]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(found.f0)), pa.array(found.f1.view(np.int64)),
                     pa.array(found.f2.view(np.int64))], ["doc_id", "key", "fingerprint"])

    return docs.mapInArrow(run, f"doc_id {id_type}, key long, fingerprint long")


def _index_of(table: pa.Table) -> LineIndex:
    return LineIndex.build(*(table.column(c).to_numpy().view(np.uint64) for c in ("key", "fingerprint")),
                           table.column("documents").to_numpy())


def drop_frequent_lines(docs: DataFrame, min_documents: int = 10, id_col: str = "doc_id",
                        text_col: str = "text", keep_emptied: bool = False) -> DataFrame:
    """Remove every line that stands in at least ``min_documents`` documents, in all of them.

    Lines compare without white space at their ends and without the case of A-Z; blank lines stay.
    Returns the columns of ``docs`` with the kept lines as text, ``n_lines`` and ``n_dropped``
    (replacing columns of these names). A null text is one empty line. ``id_col`` should be unique:
    rows that share an id count as documents of their own. With ``keep_emptied`` a document that would lose
    all its text stays as it is: in a group of whole copies every line is frequent.

    Frequent lines live in hash arrays, never in joined text. Very common lines are few (no more than
    262,144 can make up so large a share of all line rows), so their arrays go to every task. The
    arrays of the other frequent lines are sharded by hash, and the documents' line hashes are sent
    to the shards; none of these lines is common enough to crowd a shard.
    """
    docs = docs.drop("n_lines", "n_dropped")
    rows = materialize(line_rows(id_and_text(docs, id_col, text_col)), "line-rows")
    total = rows.count()
    frequent = materialize(rows.groupBy("key", "fingerprint").agg(F.count(F.lit(1)).alias("documents"))
                           .where(F.col("documents") >= min_documents), "frequent-lines")
    very_common = F.col("documents") * SHARD_KEYS >= total
    common = _index_of(frequent.where(very_common).toArrow())
    others = frequent.where(~very_common)
    n_others = others.count()
    marked = docs
    if n_others:
        shards = max(-(-n_others // SHARD_KEYS), -(-total // SHARD_PROBES))
        marked = docs.join(_probe_shards(rows, others, shards).withColumnRenamed("doc_id", id_col), id_col, "left")
    schema = docs.select("*", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema
    names = docs.columns
    at = names.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 2000):
                batch = whole.slice(first, 2000)
                lines, keys, prints, full = _hash_lines(batch.column(text_col).cast(pa.binary()).to_pylist())
                drop = full & (common.document_counts(keys, prints) > 0)
                ends = np.cumsum([len(x) for x in lines])
                if n_others:
                    for i, hits in enumerate(batch.column("frequent_keys").to_pylist()):
                        if hits:
                            own = slice(ends[i] - len(lines[i]), ends[i])
                            drop[own] |= full[own] & np.isin(keys[own], np.array(hits, np.int64).view(np.uint64))
                kept, dropped, start = [], [], 0
                for doc, end in zip(lines, ends):
                    gone = drop[start:end]
                    if keep_emptied and not (full[start:end] & ~gone).any():
                        gone = np.zeros_like(gone)
                    kept.append(b"\n".join([x for x, g in zip(doc, gone.tolist()) if not g]) if gone.any() else b"\n".join(doc))
                    dropped.append(int(gone.sum()))
                    start = end
                columns = [batch.column(c) for c in names]
                columns[at] = pa.array(kept, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([len(x) for x in lines], pa.int64()), pa.array(dropped, pa.int64())],
                    [*names, "n_lines", "n_dropped"])

    return marked.mapInArrow(run, schema)


def _probe_shards(rows: DataFrame, frequent: DataFrame, shards: int) -> DataFrame:
    """For each document, the keys of its lines that the sharded arrays hold: ``doc_id, frequent_keys``."""
    id_type = rows.schema["doc_id"].dataType.simpleString()
    shard = F.pmod("key", F.lit(shards)).alias("shard")

    def probe(lines: pa.Table, index: pa.Table) -> pa.Table:
        keys, prints = (lines.column(c).to_numpy().view(np.uint64) for c in ("key", "fingerprint"))
        return lines.filter(pa.array(_index_of(index).document_counts(keys, prints) > 0)).select(["doc_id", "key"])

    hits = rows.select("*", shard).groupBy("shard").cogroup(frequent.select("*", shard).groupBy("shard")) \
        .applyInArrow(probe, f"doc_id {id_type}, key long")
    return hits.groupBy("doc_id").agg(F.collect_list("key").alias("frequent_keys"))


def frequent_line_report(spark: SparkSession, data_dir: str, min_documents: int = 10) -> DataFrame:
    """Per document: its lines, how many were boilerplate shared by other documents, and the checksum of the rest."""
    docs = scan_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_frequent_lines(docs, min_documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
