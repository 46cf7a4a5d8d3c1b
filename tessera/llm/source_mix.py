"""Mix a corpus to target weights: how much of each document to take, when documents may belong to several sources."""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.sharding import number_rows
from tessera.operators.relational import join_spread
from tessera.sources.storage import materialize
from tessera.sources.tables import scan_table

MOST_REPEATS = 3
WEIGHTS = (5, 2, 1)
RANGES = 4096


def share_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Split the size of the whole corpus over its sources: ``sources`` with a ``target`` each.

    ``sources`` has one row per ``source`` with its ``size``. In the order of their names they weigh ``weights``,
    repeating. A target stops at ``most`` times the source's size, and the others share what is left by
    weight, until none is above. Only sums leave the executors, so there may be any number of sources.
    """
    numbered, n = number_rows(sources, ["source"])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("row_number") % len(weights) + 1).cast("int"))
    held = materialize(numbered.select("source", "size", (F.col("size") * most).alias("limit"), weight.alias("weight")), "source-weights")
    total = held.agg(F.sum("size")).first()[0] or 0
    level, stopped = 0.0, -1
    while n:
        full = F.col("limit") <= F.col("weight") * level
        count, taken, open_weight = held.agg(
            F.count_if(full), F.sum(F.when(full, F.col("limit")).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        if count == stopped or not open_weight:
            break
        level, stopped = (total - taken) / open_weight, count
    return held.select("source", "size", F.least("limit", F.col("weight") * level).cast("double").alias("target"))


def route(capacity: dict[str, int], members: dict[str, list[str]], quota: dict[str, int], most: int = MOST_REPEATS) -> dict[str, int]:
    """The words to take from each pattern so that the quotas of its sources are met at the least cost.

    A min-cost flow from patterns to sources. Every further repetition of a pattern costs more than the one
    before, so all patterns are opened for one use first, then for two, and so on; flow found so far is
    redirected where that makes room, but never taken back from a pattern, which keeps each stage cheapest.
    """
    flow = {p: dict.fromkeys(members[p], 0) for p in capacity}
    holders: dict[str, list[str]] = {}
    for p in sorted(capacity):
        for s in members[p]:
            holders.setdefault(s, []).append(p)
    used, left = dict.fromkeys(capacity, 0), dict(quota)
    dead: set[tuple[str, str]] = set()  # nothing leads from these to a source with room, now or later
    for repeats in range(1, most + 1):
        for start in sorted(capacity):
            while used[start] < repeats * capacity[start] and ("pattern", start) not in dead:
                # Search a way from this pattern to a source with room, through patterns that can swap sources.
                came: dict[tuple[str, str], tuple[str, str] | None] = {("pattern", start): None}
                queue, end = deque(came), None
                while queue and end is None:
                    at = queue.popleft()
                    kind, name = at
                    steps = [("source", s) for s in members[name]] if kind == "pattern" else [
                        ("pattern", p) for p in holders[name] if flow[p][name]]
                    for step in steps:
                        if step not in came and step not in dead:
                            came[step] = at
                            queue.append(step)
                            if step[0] == "source" and left[step[1]] > 0:
                                end = step
                                break
                if end is None:
                    dead |= came.keys()
                    break
                path = [end]
                while came[path[-1]]:
                    path.append(came[path[-1]])
                path.reverse()
                amount = min([repeats * capacity[start] - used[start], left[end[1]]] + [
                    flow[p][s] for (_, s), (_, p) in zip(path[1::2], path[2::2])])
                for (_, p), (_, s) in zip(path[::2], path[1::2]):
                    flow[p][s] += amount
                for (_, s), (_, p) in zip(path[1::2], path[2::2]):
                    flow[p][s] -= amount
                used[start] += amount
                left[end[1]] -= amount
    return used


def pattern_shares(patterns: DataFrame, targets: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """``pattern, take``: words to take of each membership pattern, from ``pattern, size`` and ``source, target``.

    Patterns that share no source, not even through others, are settled in tasks of their own. A task holds
    one row per pattern and source of such a group, never documents.
    """
    names = F.from_json("pattern", "array<string>")
    edges = patterns.select("pattern", "size", names[0].alias("node"), F.explode(names).alias("source"))
    groups = connected_components(edges.select(F.col("node").alias("a"), F.col("source").alias("b")))
    known = edges.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).join(
        targets.select("source", F.round("target").cast("long").alias("quota")), "source")

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = dict(zip(rows["pattern"], rows["size"].tolist()))
        sources = rows.groupby("pattern")["source"].apply(sorted).to_dict()
        take = route(sizes, sources, dict(zip(rows["source"], rows["quota"].tolist())), most)
        return pd.DataFrame({"pattern": list(take), "take": list(take.values())})

    return known.select("component", "pattern", "size", "source", "quota").groupBy("component").applyInPandas(
        settle, "pattern string, take long")


def draw_documents(docs: DataFrame, shares: DataFrame, seed: int = 1, fillers: int = 2) -> DataFrame:
    """Add ``taken``: each document's size times how often the mix uses it.

    ``docs`` has ``doc_id, size, pattern``; ``shares`` has ``pattern, size, take``. Where a pattern's words are taken
    n times and a bit, every document is used n times and some once more: those of the smallest seeded numbers
    that fit in the rest, then ``fillers`` times the largest other one that still fits. The numbers
    are cut into ranges whose sums tell where the rest runs out, so only that range is sorted.
    """
    number = F.xxhash64(F.lit(seed), "doc_id").bitwiseAND(F.lit(2**62 - 1))
    docs = docs.withColumn("number", number).withColumn("range", F.floor(F.col("number") / (2**62 // RANGES)).cast("int"))
    upto = F.sum("words").over(Window.partitionBy("pattern").orderBy("range"))
    sums = docs.groupBy("pattern", "range").agg(F.sum("size").alias("words")).withColumn("upto", upto)
    rest = shares.select("pattern", F.coalesce(F.try_divide("take", "size").cast("long"), F.lit(0)).alias("times"),
                         F.coalesce(F.try_mod("take", "size"), F.lit(0)).alias("room"))
    cuts = sums.join(rest, "pattern").groupBy("pattern", "times", "room").agg(
        F.min(F.when(F.col("upto") > F.col("room"), F.col("range"))).alias("last"),
        F.max(F.when(F.col("upto") <= F.col("room"), F.col("upto"))).alias("before"))
    known = materialize(join_spread(docs, cuts, "pattern", "doc_id"), "document-numbers")
    fits = F.sum("size").over(Window.partitionBy("pattern").orderBy("number")) <= F.col("room") - F.coalesce("before", F.lit(0))
    inside = F.coalesce(F.col("range") == F.col("last"), F.lit(False))
    drawn = known.where(~inside).withColumn("more", F.coalesce(F.col("range") < F.col("last"), F.lit(False))).unionByName(
        known.where(inside).withColumn("more", fits))
    for _ in range(fillers):
        drawn = materialize(drawn, "drawn-documents")
        gaps = drawn.groupBy("pattern").agg((F.max("room") - F.coalesce(F.sum(F.when(F.col("more"), F.col("size"))), F.lit(0))).alias("gap"))
        fillers_found = join_spread(drawn.where("not more and size > 0"), gaps, "pattern", "doc_id").where("size <= gap").groupBy(
            "pattern").agg(F.max(F.struct("size", "number"))["number"].alias("filler"))
        drawn = join_spread(drawn, fillers_found, "pattern", "doc_id", "left").withColumn(
            "more", F.col("more") | F.coalesce(F.col("number") == F.col("filler"), F.lit(False))).drop("filler")
    return drawn.select("doc_id", "size", "pattern", (F.col("size") * (F.col("times") + F.col("more").cast("long"))).alias("taken"))


def mix_sources(docs: DataFrame, targets: DataFrame, most: int = MOST_REPEATS, seed: int = 1) -> DataFrame:
    """How many words of each document a mix takes to bring every source near its target.

    ``docs`` has ``doc_id``, ``size`` in words (null: 0) and ``sources``, an array of all sources it belongs to;
    ``targets`` has ``source`` and ``target`` in words. Returns ``doc_id, size, pattern`` (the document's sources as
    JSON) and ``taken``, its size up to ``most`` times over. What is taken of a document of several sources
    fills the quota of one of them. Documents without a source that has a target are not taken. Rows of one id
    and size are taken alike; a rerun takes the same.
    """
    names = F.array_sort(F.array_distinct(F.array_compact(F.coalesce("sources", F.array().cast("array<string>")))))
    held = materialize(docs.select("doc_id", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                                   F.to_json(names).alias("pattern")), "document-sizes")
    patterns = materialize(held.groupBy("pattern").agg(F.sum("size").alias("size")), "membership-patterns")
    shares = patterns.join(pattern_shares(patterns, targets, most), "pattern", "left").fillna(0, ["take"])
    return draw_documents(held, materialize(shares, "pattern-shares"), seed)


def source_mix_report(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """How often to use each document when the sources of the corpus weigh 5, 2, 1, 5, ... in the order of their names.

    The mix is as long as the corpus and uses no document more than three times. Documents without a source form
    one of their own, the last.
    """
    docs = materialize(scan_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("~")).alias("source")), "document-words")
    targets = materialize(share_targets(docs.groupBy("source").agg(F.sum("size").alias("size"))), "source-targets")
    mixed = mix_sources(docs.withColumn("sources", F.array("source")), targets, seed=seed)
    known = targets.select(F.to_json(F.array("source")).alias("pattern"), F.col("size").alias("source_size"), "target")
    return join_spread(mixed, known, "pattern", "doc_id").select("doc_id", "size", "source_size", "target", "taken")
