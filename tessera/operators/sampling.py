"""Seeded, partition-independent sampling and category assignment.

Every random choice is a function of a seed and the row's own keys (``seeded_uniform``), so results
do not change with partitioning, task retries or lost executors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The published constants of MD5: a summand for each step, and by how many bits it turns.
_SUMMANDS = np.floor(2.0**32 * np.abs(np.sin(np.arange(1, 65)))).astype(np.uint32)
_TURNS = np.repeat([[7, 12, 17, 22], [5, 9, 14, 20], [4, 11, 16, 23], [6, 10, 15, 21]], 4, axis=0).reshape(-1).astype(np.uint32)
_BLOCK_TEXT = 55
_CANDIDATES_AT_ONCE = 1 << 14


def assign_category(u: Column, choices: Sequence[str], probs: Sequence[Column]) -> Column:
    """The first choice whose cumulative probability exceeds ``u``; the last choice otherwise.
    NULL when any probability is NULL."""
    cum = None
    out = F.lit(choices[-1])
    branches = []
    for choice, p in zip(choices, probs):
        cum = p if cum is None else cum + p
        branches.append((cum, choice))
    for cum_p, choice in reversed(branches):
        out = F.when(cum_p > u, F.lit(choice)).otherwise(out)
    any_null = F.lit(False)
    for p in probs:
        any_null = any_null | p.isNull()
    return F.when(any_null | u.isNull(), F.lit(None)).otherwise(out)


def weighted_sample_keys(u: Column, weight: Column) -> Column:
    """Efraimidis-Spirakis key ``-ln(u) / w``: keeping the ``k`` smallest keys draws ``k`` rows without
    replacement with probability proportional to ``w``. NULL, which ranks last, when ``u`` is 0."""
    return -F.log(u) / weight


def smallest_k(df: DataFrame, groups: Sequence[str], key: str, k: int, name: str,
               tiebreak: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the smallest ``key`` per group, numbered 1..k by ascending key.

    The filter on the row number lets Spark insert a partial per-group limit before the shuffle.
    """
    w = Window.partitionBy(*groups).orderBy(F.col(key).asc_nulls_last(), *[F.col(c).asc() for c in tiebreak])
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def md5_heads(firsts: Sequence[bytes], lasts: Sequence[bytes]) -> np.ndarray:
    """The first four bytes of the MD5 of each of ``firsts`` followed by each of ``lasts``, as numbers.

    ``firsts`` have one length. Texts that fill more than one block of MD5 are hashed one by one.
    """
    size = len(firsts[0])
    if size + max(map(len, lasts)) > _BLOCK_TEXT:
        return np.array([[int.from_bytes(hashlib.md5(a + b).digest()[:4], "big") for b in lasts] for a in firsts], np.uint32)
    heads = np.frombuffer(b"".join(a.ljust(64, b"\0") for a in firsts), "<u4").reshape(-1, 16)
    tails = np.frombuffer(b"".join((bytes(size) + b + b"\x80").ljust(56, b"\0") + (8 * (size + len(b))).to_bytes(8, "little")
                                   for b in lasts), "<u4").reshape(-1, 16)
    words = [heads[:, None, i] | tails[None, :, i] if 4 * i < size else tails[None, :, i] for i in range(16)]
    start = np.array([0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476], np.uint32)
    a, b, c, d = (np.full((len(firsts), len(lasts)), x, np.uint32) for x in start)
    for i in range(61):  # the last three steps do not touch these four bytes
        if i < 16:
            mixed, at = d ^ (b & (c ^ d)), i
        elif i < 32:
            mixed, at = c ^ (d & (b ^ c)), (5 * i + 1) % 16
        elif i < 48:
            mixed, at = b ^ c ^ d, (3 * i + 5) % 16
        else:
            mixed, at = c ^ (b | ~d), 7 * i % 16
        mixed += a
        mixed += words[at] + _SUMMANDS[i]
        turned = mixed << _TURNS[i]
        mixed >>= np.uint32(32) - _TURNS[i]
        turned |= mixed
        turned += b
        a, b, c, d = d, turned, b, c
    return (b + start[0]).byteswap()


def leading_candidates(rows: DataFrame, text: str, kind: str, pools: dict[str, tuple[np.ndarray, np.ndarray]], seed: int,
                       k: int, id_name: str) -> DataFrame:
    """Each row once for every candidate that can be among its ``k`` smallest ``weighted_sample_keys``.

    ``pools`` has the ids and weights of the candidates for each value of ``kind``; the uniform of a pair is
    ``seeded_uniform(seed, text, id)``. Adds the columns ``id_name`` and ``weight``. All candidates are compared, in
    arrays inside the task, so that only the few which lead become rows to be sorted. Equal keys all stay.
    """
    names, schema = rows.columns, rows.select("*", F.lit(0).cast("long").alias(id_name), F.lit(0.0).alias("weight")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lasts = {name: [b":%d" % i for i in ids.tolist()] for name, (ids, _) in pools.items()}
        for batch in batches:
            groups: dict[tuple[str, int], list[int]] = {}
            texts = [b"%d" % seed if x is None else f"{seed}:{x}".encode() for x in batch.column(text).to_pylist()]
            for i, (name, first) in enumerate(zip(batch.column(kind).to_pylist(), texts)):
                if name in pools:
                    groups.setdefault((name, len(first)), []).append(i)
            at, ids, weights = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
            for (name, _), members in groups.items():
                own_ids, own_weights = pools[name]
                step = max(1, _CANDIDATES_AT_ONCE // len(own_ids))
                for first in range(0, len(members), step):
                    part = members[first:first + step]
                    with np.errstate(divide="ignore"):
                        keys = -np.log(md5_heads([texts[i] for i in part], lasts[name]) / 2.0**32) / own_weights
                    last = min(k, len(own_ids)) - 1
                    limit = np.partition(keys, last, axis=1)[:, last:last + 1] * (1 + 1e-9)  # logarithms may differ in the last bits
                    row, candidate = np.nonzero(keys <= limit)
                    at.append(np.array(part)[row])
                    ids.append(own_ids[candidate])
                    weights.append(own_weights[candidate])
            kept = batch.take(pa.array(np.concatenate(at)))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(np.concatenate(ids)), pa.array(np.concatenate(weights))],
                                             [*names, id_name, "weight"])

    return rows.mapInArrow(run, schema)


def bernoulli_sample(df: DataFrame, u: Column, p: Column) -> DataFrame:
    """Keep each row with its own probability ``p``."""
    return df.filter(u < p)
