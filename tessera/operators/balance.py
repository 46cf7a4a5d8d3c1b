"""Running balances with a clamped state.

When the state is clamped at every step, the clamped value feeds the next step, so clipping a
cumulative sum is wrong. Each entity's steps are folded in order over its sorted step array; entities are
independent, so the work spreads over all executors and each fold holds one entity's history (one row per day).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import clip

Bounds = tuple[float | None, float | None]

#: Steps folded at a time. A fold appends to an array, which copies it, so it works on short stretches:
#: a history ten times as long costs about ten times as much.
STRETCH = 32


@dataclass(frozen=True)
class Balance:
    """``w_i = clamp(w_(i-1) + clamp(delta_i, step_bounds), state_bounds)`` from ``w_0 = start``.

    The value shown as ``name`` is clamped to ``output_bounds``, the state is not. A NULL ``delta`` adds 0, a NULL
    ``start`` gives NULL throughout. ``start`` must be constant within an entity.
    """

    name: str
    start: Column
    delta: Column
    state_bounds: Bounds = (None, None)
    step_bounds: Bounds = (None, None)
    output_bounds: Bounds = (None, None)


def _states(balance: Balance, steps: Column, start: Column, delta: str) -> Column:
    """The state after every step, from an entity's array of ``steps``."""
    def stretch(done: Column, part: Column) -> Column:
        states = F.aggregate(part, F.array(F.element_at(F.element_at(done, -1), -1)), lambda seen, step: F.array_append(
            seen, clip(F.element_at(seen, -1) + step[delta], *balance.state_bounds)))
        return F.array_append(done, states)

    parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / STRETCH).cast("int")),
                        lambda i: F.slice(steps, i * STRETCH + 1, F.lit(STRETCH)))
    folded = F.aggregate(parts, F.array(F.array(F.lit(None).cast("double"), start)), stretch)
    return F.flatten(F.transform(folded, lambda states: F.slice(states, F.lit(2), F.size(states))))


def bounded_balances(df: DataFrame, keys: Sequence[str], order: str, balances: Sequence[Balance]) -> DataFrame:
    """The running ``balances`` of every entity in the order of the distinct column ``order``: one row per row."""
    deltas = [clip(F.coalesce(b.delta.cast("double"), F.lit(0.0)), *b.step_bounds).alias(f"d{i}") for i, b in enumerate(balances)]
    histories = df.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("at"), *deltas))).alias("_steps"),
        *[F.first(b.start.cast("double")).alias(f"_start{i}") for i, b in enumerate(balances)])
    states = histories.select(*keys, F.col("_steps.at").alias("_at"), *[
        F.slice(_states(b, F.col("_steps"), F.col(f"_start{i}"), f"d{i}"), F.lit(2), F.size("_steps")).alias(f"_w{i}")
        for i, b in enumerate(balances)])
    rows = states.select(*keys, F.explode(F.arrays_zip("_at", *[f"_w{i}" for i in range(len(balances))])).alias("_row"))
    return rows.select(*keys, F.col("_row._at").alias(order), *[
        clip(F.col(f"_row._w{i}"), *b.output_bounds).alias(b.name) for i, b in enumerate(balances)])


def bounded_balance(df: DataFrame, keys: Sequence[str], order: str, start: str, delta: str,
                    lo: float | None, hi: float | None, name: str,
                    step_bounds: Bounds = (None, None), output_bounds: Bounds = (None, None)) -> DataFrame:
    """One running balance over the columns ``start`` and ``delta``, its state clamped to ``lo`` and ``hi``."""
    return bounded_balances(df, keys, order, [
        Balance(name, F.col(start), F.col(delta), (lo, hi), step_bounds, output_bounds)])
