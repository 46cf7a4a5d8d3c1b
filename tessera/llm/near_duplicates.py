"""Near-duplicate documents by word shingles: candidates from an LSH forest, links confirmed on whole sets."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.documents import id_and_text, memory_returned, shingle_set, text_slices, word_hashes
from tessera.operators.relational import may_be_among
from tessera.sources.storage import materialize
from tessera.sources.tables import scan_table

TREES = 24
DEPTH = 4

_factors = (np.random.default_rng(7).integers(0, 2**31, TREES * DEPTH, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    for _, bounds, data in text_slices(batch.column(1)):
        words, firsts = word_hashes(bounds, data)
        for start, end in zip(firsts[:-1], firsts[1:]):
            yield shingle_set(words[start:end], size)


def signatures(docs: DataFrame, words: int = 5) -> DataFrame:
    """Per document: the size and digest of its shingle set, and ``TREES`` groups of ``DEPTH`` minhashes.

    A group of four 32-bit minhashes is two longs, so one tree's order is that of two columns.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in memory_returned(batches):
            for first in range(0, whole.num_rows, 2000):
                batch = whole.slice(first, 2000)
                sizes, digests, minima = [], [], []
                for shingles in _sets(batch, words):
                    sizes.append(len(shingles))
                    digests.append(hashlib.md5(shingles.tobytes()).digest() if len(shingles) else None)
                    folded = (shingles >> np.uint64(32)).astype(np.uint32)
                    low = np.full(len(_factors), 2**32 - 1, np.uint32)
                    for at in range(0, len(folded), 1024):
                        np.minimum(low, np.multiply.outer(_factors, folded[at:at + 1024]).min(axis=1), out=low)
                    minima.append(low)
                keys = np.concatenate(minima).view(np.int64) if minima else np.empty(0, np.int64)
                width = TREES * DEPTH // 2
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(keys) + 1, width, dtype=np.int32)), pa.array(keys))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists],
                    ["doc_id", "n_shingles", "digest", "minima"])

    return docs.mapInArrow(run, f"doc_id {id_type}, n_shingles long, digest binary, minima array<long>")


def prefix_runs(rows: DataFrame) -> DataFrame:
    """Each row of ``tree, k1, k2`` once for two, three and four minhashes of its key, as ``run``.

    Rows with equal ``run`` lie next to each other in the tree's sorted order: they have that prefix in common.
    """
    three = F.shiftright("k2", 32)  # the high half of k2 sorts first
    keys = F.array(*[F.xxhash64("tree", F.lit(depth), "k1", k2.cast("long"))
                     for depth, k2 in ((4, F.col("k2")), (3, three), (2, F.lit(0)))])
    return rows.select(*[c for c in rows.columns if c not in ("tree", "k1", "k2")], F.explode(keys).alias("run"))


def typical_partners(rows: DataFrame) -> DataFrame:
    """Candidate pairs ``a, b`` from the sorted orders of all trees.

    ``rows`` has ``tree, k1, k2, typical, doc_id``. In each tree a document's neighbours are those with a long prefix in
    common, from two minhashes up to the whole key. Of each such run the most typical one speaks for it: in a
    crowded region there are deep and local runs besides the wide one, each with its own.
    Runs are found by a grouped aggregate rather than by scanning a sorted table, so one that spreads over many
    tasks still meets, and pairs grow with the rows, never with their square.
    """
    # One number to order by, with the id's hash to settle ties, keeps the aggregate in a hash table.
    rank = F.shiftleft((F.col("typical") * 1024).cast("long"), 40) + F.shiftrightunsigned(F.xxhash64("doc_id"), 24)
    members = prefix_runs(rows.select("tree", "k1", "k2", "doc_id", rank.alias("rank")))
    heads = materialize(members.groupBy("run").agg(F.max_by("doc_id", "rank").alias("head"), F.count(F.lit(1)).alias("n")).where(
        "n > 1").drop("n"), "prefix-heads")
    found = members.join(heads, "run").where("doc_id <> head")
    return found.select(F.least("doc_id", "head").alias("a"), F.greatest("doc_id", "head").alias("b")).distinct()


def rare_shingles(whole: DataFrame, percent: int) -> DataFrame:
    """The shingles of each set through which it can be similar to a set of another group.

    ``whole`` has ``doc_id, shingles, component``. Returns ``doc_id, n_shingles, component, shingle`` and ``rest``, how many
    shingles of the set stand from this one on.

    Sets with ``percent`` percent in common cannot differ in more than the rest of either. So in any one order of all
    shingles they meet before that many and one more have passed. Here shingles that only one group holds come first:
    they take their places and meet nothing, so they are counted but not moved. The others follow from rare to
    frequent. A text that many groups hold comes last and brings together only those that differ in little else.
    """
    places = whole.select("doc_id", F.size("shingles").alias("n_shingles"), "component", F.explode("shingles").alias("shingle"))
    shared = materialize(places.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n"), F.min("component").alias("least"), F.max("component").alias("most")).where(
        "least <> most").select("shingle", "n"), "shared-shingles")
    ranked = places.join(shared, "shingle").groupBy("doc_id", "n_shingles", "component").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("ranked"))
    first = F.expr(f"n_shingles - cast(ceil(n_shingles * {percent} / 100) as int) + 1 - (n_shingles - size(ranked))")
    return ranked.select("doc_id", "n_shingles", "component", F.size("ranked").alias("size"), F.posexplode(
        F.slice("ranked", 1, F.greatest(first, F.lit(0)))).alias("at", "x")).select(
        "doc_id", "n_shingles", "component", "x.shingle", (F.col("size") - F.col("at")).alias("rest"))


def partners_across_groups(rows: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs ``a, b`` of different groups (``group_a, group_b``) that share a shingle in ``rows``.

    ``rows`` has ``shingle, doc_id, n_shingles, rest, component``. Every such pair counts, unless what either set
    holds from its first common shingle on is too little for a similarity of ``percent``. Members of one group need no more links, so the largest group around a
    shingle is met by the others but never joined with itself.
    """
    members = rows.select("shingle", "doc_id", "n_shingles", "rest", "component")
    mixed = members.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle").agg(
        F.max(F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    smaller = members.join(mixed.select("shingle", F.col("largest.component").alias("largest")), "shingle").where(
        "component <> largest").select("shingle", F.col("doc_id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("rest").alias("rest_a"),
        F.col("component").alias("group_a"))
    found = smaller.join(members.toDF("shingle", "b", "n_b", "rest_b", "group_b"), "shingle").where(
        (F.col("group_a") != F.col("group_b"))
        & ((100 + percent) * F.least("rest_a", "rest_b") >= percent * (F.col("n_a") + F.col("n_b"))))
    one, other = F.struct(F.col("a").alias("id"), F.col("group_a").alias("group")), F.struct(F.col("b").alias("id"), F.col("group_b").alias("group"))
    return found.select(F.least(one, other).alias("x"), F.greatest(one, other).alias("y")).distinct().select(
        F.col("x.id").alias("a"), F.col("x.group").alias("group_a"), F.col("y.id").alias("b"), F.col("y.group").alias("group_b"))


def minhashes(every: int = 1) -> Column:
    """The single minhashes of the packed column ``minima``, or each ``every``-th; 4 leaves the leading one of each tree."""
    low, high = "cast(shiftright(shiftleft(x, 32), 32) as int)", "cast(shiftright(x, 32) as int)"
    return F.expr(f"filter(flatten(transform(minima, x -> array({low}, {high}))), (x, i) -> i % {every} = 0)")


def fewest_common(n: int, percent: int) -> int:
    """How many of ``n`` minhashes two sets with ``percent`` percent in common share, but for one pair in 10 million."""
    missed, common = 0.0, 0
    while common < n:
        missed += math.comb(n, common) * (percent / 100) ** common * (1 - percent / 100) ** (n - common)
        if missed > 1e-7:
            break
        common += 1
    return max(common, 1)


def recurring(sets: DataFrame, elsewhere: Column, fewest: int) -> DataFrame:
    """Documents that may have a partner, with how ``typical`` each is, from ``doc_id`` and ``minhashes``.

    ``elsewhere`` is an aggregate over the rows of ``sets`` with one minhash in common: whether it counts as shared. A document
    with less than ``fewest`` such minhashes has no partner and goes no further. How often they occur also
    tells how typical a document is of its surroundings: an original more than its edited copies.
    """
    places = sets.select(*[c for c in sets.columns if c != "minhashes"], F.posexplode("minhashes").alias("at", "value")).withColumn(
        "place", F.col("at") * F.lit(2**32) + F.col("value")).drop("at", "value")
    shared = places.groupBy("place").agg(F.count(F.lit(1)).alias("n"), elsewhere.alias("elsewhere")).where("elsewhere").select("place", "n")
    return places.select("doc_id", "place").join(shared, "place").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("common"), F.sum(F.log2("n")).alias("typical")).where(F.col("common") >= fewest).drop("common")


def alike(pairs: DataFrame, sets: DataFrame, fewest: int) -> DataFrame:
    """The ``pairs`` of ids ``a`` and ``b`` that have at least ``fewest`` minhashes in common."""
    known = sets.select("doc_id", minhashes().alias("minhashes"))
    common = F.size(F.expr("filter(zip_with(of_a, of_b, (x, y) -> x = y), same -> same)"))
    return pairs.join(known.toDF("a", "of_a"), "a").join(known.toDF("b", "of_b"), "b").where(common >= fewest).select(pairs.columns)


def tree_keys(sets: DataFrame) -> DataFrame:
    """One row per document and tree with the sort key ``k1, k2``; other columns stay."""
    rest = [c for c in sets.columns if c != "minima"]
    return sets.select(*rest, "minima", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select(
        *rest, "tree", F.element_at("minima", F.col("tree") * 2 + 1).alias("k1"),
        F.element_at("minima", F.col("tree") * 2 + 2).alias("k2"))


def shingle_sets(docs: DataFrame, words: int = 5) -> DataFrame:
    """The whole shingle set of every document: ``doc_id, shingles``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in memory_returned(batches):
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                sets = [x.view(np.int64) for x in _sets(batch, words)]
                bounds = np.concatenate(([0], np.cumsum([len(x) for x in sets]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(sets)))],
                    ["doc_id", "shingles"])

    return docs.mapInArrow(run, f"doc_id {id_type}, shingles array<long>")


def confirmed(pairs: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` of ids ``a`` and ``b`` whose whole sets are similar enough; only sets in a pair are moved."""
    ids = materialize(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "paired-ids")
    paired = may_be_among(whole, ids, "doc_id")[0]
    common, n_a, n_b = F.size(F.array_intersect("set_a", "set_b")), F.size("set_a"), F.size("set_b")
    return pairs.join(paired.toDF("a", "set_a"), "a").join(paired.toDF("b", "set_b"), "b").where(
        100 * common >= percent * (n_a + n_b - common)).select(pairs.columns)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` percent.

    Sets hold the distinct runs of ``words`` words, without the case of A-Z; a shorter text is one
    shingle, and a text without words (or null) links with nothing. Returns ``doc_id, n_shingles``,
    ``component_id`` (the smallest id reachable over links, itself included) and ``kept`` (true for that
    document). Ids should be unique.

    Equal sets collapse to their smallest id before anything is compared. Each document is first compared
    with the most typical ones around it, then with all of other groups that share one of its rarest shingles,
    which leaves out no link. Whole sets are large, so minhashes tell beforehand which documents and pairs can be
    similar enough: see ``fewest_common`` for the chance, one in ten million at the threshold, to miss one.
    """
    docs = id_and_text(docs, id_col, text_col)
    some, all_ = fewest_common(TREES, percent), fewest_common(TREES * DEPTH, percent)
    signed = materialize(signatures(docs, words), "signatures")
    sets = signed.where("digest is not null").groupBy("digest").agg(
        F.min(F.struct("doc_id", minhashes(DEPTH).alias("minhashes"))).alias("first"))
    firsts = materialize(sets.select("digest", "first.*"), "distinct-sets")
    typical = materialize(recurring(firsts.select("doc_id", "minhashes"), F.count(F.lit(1)) > 1, some), "recurring-ids")
    likely = materialize(may_be_among(signed.where("digest is not null").select("doc_id", "minima"), typical, "doc_id")[0].join(
        typical, "doc_id"), "recurring-sets")
    pairs = materialize(typical_partners(tree_keys(likely)), "candidate-pairs")
    wanted = materialize(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "wanted-ids")
    # A few sets more than wanted are made, so that no text has to be moved; the joins below drop them.
    whole = materialize(shingle_sets(may_be_among(docs, wanted, "doc_id")[0], words), "shingle-sets")
    components = connected_components(confirmed(materialize(alike(pairs, likely, all_), "alike-pairs"), whole, percent).select("a", "b"))
    members = materialize(wanted.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("component")), "grouped-ids")
    apart = recurring(likely.select("doc_id", minhashes().alias("minhashes")).join(members, "doc_id"),
                      F.min("component") < F.max("component"), all_).select("doc_id")
    apart = materialize(members.join(apart, "doc_id"), "ids-between-groups")
    rare = materialize(rare_shingles(may_be_among(whole, apart, "doc_id")[0].join(apart, "doc_id"), percent), "rare-shingles")
    between = confirmed(materialize(partners_across_groups(rare, percent), "partners"), whole, percent)
    merged = connected_components(between.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
    groups = firsts.select("digest", F.col("doc_id").alias("node")).join(components, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("node")).join(
        merged.withColumnRenamed("component", "merged"), "node", "left").select(
        "digest", F.coalesce("merged", "node").alias("component"))
    out = signed.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      (F.col("doc_id") == component).alias("kept"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents of the corpus are near copies of one another, and which one of each group stays."""
    return near_duplicates(scan_table(spark, data_dir, "documents"))
