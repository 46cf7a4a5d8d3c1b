"""Targets, routing and drawing of a source mix. All documents are made up for these tests."""

import json
import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from tessera.llm.source_mix import mix_sources, route, share_targets


def test_targets_follow_the_weights_up_to_three_times_the_size(spark):
    sizes = {"a": 10, "b": 500, "c": 300, "d": 40, "e": 0, "f": 50}
    weights = dict(zip(sizes, (5, 2, 1, 5, 2, 1)))
    expected, open_names, left = {}, set(sizes), 900.0
    while True:  # share, stop those above their limit, share the rest again
        level = left / sum(weights[s] for s in open_names)
        above = {s for s in open_names if weights[s] * level > 3 * sizes[s]}
        if not above:
            break
        expected |= {s: 3.0 * sizes[s] for s in above}
        left -= sum(3 * sizes[s] for s in above)
        open_names -= above
    expected |= {s: weights[s] * level for s in open_names}
    got = share_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(expected)
    assert share_targets(spark.createDataFrame([], "source string, size long")).count() == 0


def test_routing_is_as_cheap_as_any_split():
    rng = random.Random(3)
    for _ in range(60):
        capacity = {p: rng.randrange(1, 4) for p in ("A", "AB", "BC")}
        quota = {s: rng.randrange(0, 6) for s in "ABC"}
        used = route(capacity, {p: list(p) for p in capacity}, quota)

        def cost(words):
            return sum(max(0, w - r * capacity[p]) for p, w in zip(capacity, words) for r in range(3))

        def routable(words):
            a, ab, bc = words
            return any(a + x <= quota["A"] and ab - x + y <= quota["B"] and bc - y <= quota["C"]
                       for x in range(ab + 1) for y in range(bc + 1))

        ways = [w for w in product(*[range(3 * n + 1) for n in capacity.values()]) if routable(w)]
        most = max(map(sum, ways))
        assert sum(used.values()) == most and routable(used.values())
        assert cost(used.values()) == min(cost(w) for w in ways if sum(w) == most)


def test_overlapping_sources_reach_their_targets(spark):
    rng = random.Random(5)
    rows = [(i, rng.randrange(1, 60), rng.choice([["web"], ["web", "news"], ["books"], ["news", None, "news"]]), 0) for i in range(3000)]
    rows += [(9000, None, ["web"], 0), (9001, 7, None, 0), (9002, 7, [], 0), (9003, 7, ["unknown"], 0), (9004, 0, ["web"], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>, taken int").repartition(6)
    total = {"web": 60000.0, "news": 30000.0, "books": 45000.0}
    targets = spark.createDataFrame(list(total.items()), "source string, target double")
    got = mix_sources(docs, targets).collect()
    assert len(got) == len(rows) and all(r.taken == 0 for r in got if r.doc_id >= 9000)
    assert all(r.size == 0 or r.taken % r.size == 0 and r.taken <= 3 * r.size for r in got)
    by_pattern = defaultdict(int)
    for r in got:
        by_pattern[tuple(json.loads(r.pattern))] += r.taken
    assert by_pattern["books",] == pytest.approx(45000, abs=5)
    assert sum(by_pattern.values()) == pytest.approx(135000, abs=20) and by_pattern["web",] <= 60000
    assert {tuple(r) for r in mix_sources(docs.repartition(3), targets).collect()} == {tuple(r) for r in got}


def test_a_mix_of_nothing_is_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, size long, sources array<string>")
    assert mix_sources(docs, spark.createDataFrame([("a", 5.0)], "source string, target double")).count() == 0
    one = spark.createDataFrame([(1, 10, ["a"])], "doc_id long, size long, sources array<string>")
    assert mix_sources(one, spark.createDataFrame([("a", 25.0)], "source string, target double")).where(F.col("taken") == 20).count() == 1
