"""How much one task holds, whatever the size of a table: on made-up rows."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from tessera.functions.numeric import seeded_uniform
from tessera.operators.sampling import leading_candidates, md5_heads, weighted_sample_keys


def test_md5_heads_of_short_and_long_texts():
    for firsts, lasts in (([b"42:7:", b"42:9:"], [b"1", b"23", b""]), ([b"x" * 40, b"y" * 40], [b"z" * 15, b"z" * 16, b"z" * 90])):
        assert md5_heads(firsts, lasts).tolist() == [[int(hashlib.md5(a + b).hexdigest()[:8], 16) for b in lasts] for a in firsts]


def test_only_leading_candidates_become_rows(spark):
    ids, weights = np.arange(1, 301), np.linspace(0.1, 3, 300)
    sessions = spark.range(50).select("id", F.col("id").cast("string").alias("text"), F.lit("Push").alias("kind"))
    got = leading_candidates(sessions, "text", "kind", {"Push": (ids, weights)}, 7, 4, "item").collect()
    pool = spark.createDataFrame([(int(i), float(w)) for i, w in zip(ids, weights)], "item long, weight double")
    every = sessions.crossJoin(pool).withColumn("key", weighted_sample_keys(seeded_uniform(7, "text", "item"), F.col("weight"))).collect()
    best = {i: sorted((r.key, r.item) for r in every if r.id == i)[:4] for i in range(50)}
    assert {(r.id, r.item) for r in got} == {(i, item) for i, rows in best.items() for _, item in rows}
