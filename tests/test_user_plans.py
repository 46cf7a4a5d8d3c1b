"""Training and meal plans against plain Python over the same tables."""

import hashlib
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.plans import simulation as S
from tessera.plans.catalogs import exercise_dimension, fill_median_calories
from tessera.plans.nutrition import daily_nutrients, nutrition_targets
from tessera.plans.user_plans import build_meal_plan, build_workout_plan, distinct_positions


def u(*keys):
    return int(hashlib.md5(":".join(map(str, keys)).encode()).hexdigest()[:8], 16) / 2**32


def test_workout_plan_matches_plain_python(spark, sf0001):
    people = {r.user_id: r for r in S.users(spark, sf0001).collect()}
    weights = {r.exercise_id: r.weight for r in S.exercise_sampling_weights(spark, sf0001).collect()}
    names = {r.exercise_id: r.exercise_name for r in exercise_dimension(spark, sf0001).collect()}
    pools = defaultdict(list)
    for r in S.eligible_exercise_pool(spark, sf0001).collect():
        pools[r.session_type].append(r.exercise_id)
    days = {(r.user_id, r.date_id): r.session_type for r in S.training_day_sample(spark, sf0001).collect()}
    got = defaultdict(list)
    for r in build_workout_plan(spark, sf0001).orderBy("user_id", "date_id", "pick").collect():
        got[r.user_id, r.date_id].append(r)
    assert got.keys() == days.keys()
    for (user, day), kind in sorted(days.items())[::7]:
        ranked = sorted(pools[kind], key=lambda e: (-math.log(u(42, user, day, e) or 1e-300) / weights[e], e))
        rows, person = got[user, day], people[user]
        assert [r.exercise_id for r in rows] == ranked[:4 + int(3 * u(42, user, day, "n"))]
        cut = person.goal_phase in ("cut", "intense_cut")
        sets = (3 if cut else 4) + (person.preferred_split == "BRO" and kind in ("Chest", "Back", "Legs"))
        load = None if None in (person.start_weight_kg, person.training_age_yrs) else min(160, max(5, (
            35 * person.start_weight_kg / 80 * (1 + 0.1 * person.training_age_yrs))))
        for i, r in enumerate(rows, 1):
            assert (r.pick, r.session_type, r.sets, r.rep_low, r.rep_high) == (i, kind, sets, 8 if cut else 6, 14 if cut else 12)
            assert r.exercise_name == names[r.exercise_id] and r.load_kg == (load if load is None else pytest.approx(load))


def test_meal_plan_fills_every_day(spark, sf0001):
    targets = {r.user_id: r.calorie_target for r in nutrition_targets(spark, sf0001).collect() if r.calorie_target is not None}
    diets = {r.user_id: r.diet_preference for r in S.users(spark, sf0001).collect()}
    calories = {r.food_id: r.calories_filled for r in fill_median_calories(spark, sf0001).collect()}
    pools = defaultdict(set)
    for r in S.eligible_food_pool(spark, sf0001).collect():
        pools[r.diet_preference].add(r.food_id)
    plan = build_meal_plan(spark, sf0001)
    got = defaultdict(list)
    for r in plan.orderBy("user_id", "date_id", "slot").collect():
        got[r.user_id, r.date_id].append(r)
    first, last = min(d for _, d in got), max(d for _, d in got)
    assert {user for user, _ in got} == set(targets) and len(got) == len(targets) * ((last - first).days + 1)
    for (user, day), rows in got.items():
        n = 6 + int(5 * u(42, user, day, "n"))
        assert [r.slot for r in rows] == list(range(1, n + 1)) and len({r.food_id for r in rows}) == n
        assert {r.food_id for r in rows} <= pools.get(diets[user], calories.keys())
        parts = [-math.log(1 - u(42, user, day, i)) for i in range(1, n + 1)]
        budget = min(4500, max(1200, targets[user]))
        for r, part in zip(rows, parts):
            chance = u(42, user, day, r.slot, "meal")
            assert r.meal_name == next(m for m, p in (("Breakfast", .25), ("Lunch", .55), ("Dinner", .85), ("Snack", 1)) if p > chance)
            assert r.calorie_budget == budget and r.share == pytest.approx(part / sum(parts))
            assert r.grams == pytest.approx(min(800, max(20, budget * r.share / (calories[r.food_id] / 100))))
    assert {tuple(r) for r in build_meal_plan(spark, sf0001).collect()} == {tuple(r) for rows in got.values() for r in rows}


def test_positions_are_distinct_and_equally_likely(spark):
    draws = F.array(*[F.rand(i) for i in range(3)])
    rows = spark.range(12000).select(distinct_positions(draws, F.lit(4)).alias("p")).groupBy("p").count().collect()
    assert len(rows) == 24 and all(len(set(r.p)) == 3 and 380 < r["count"] < 620 for r in rows)
    over = spark.range(50).select(distinct_positions(F.array(*[F.rand(i) for i in range(5)]), F.lit(2)).alias("p")).collect()
    assert all(sorted(r.p[:2]) == sorted(r.p[2:4]) == [1, 2] for r in over)


def test_projected_waist_and_bodyfat_match_a_plain_loop(spark, sf0001):
    people = {r.user_id: r for r in S.users(spark, sf0001).collect()}
    daily = defaultdict(list)
    for r in daily_nutrients(spark, sf0001).orderBy("meal_date").collect():
        daily[r.user_id].append((r.meal_date, r.calories))
    got = {(r.user_id, r.meal_date): r for r in S.projected_waist_bodyfat(spark, sf0001).collect()}
    assert len(got) == sum(len(days) for user, days in daily.items() if user in people)
    for user, person in people.items():
        waist = None if None in (person.tdee_kcal, person.height_cm) else min(130, max(60, 0.45 * person.height_cm))
        fat = None if person.tdee_kcal is None else person.start_bodyfat_pct
        for day, calories in daily[user]:
            kg = 0 if None in (calories, person.tdee_kcal) else (calories - person.tdee_kcal) / 7700
            waist = None if waist is None else waist + min(0.7, max(-0.7, kg * (0.6 if kg > 0 else 0.9)))
            fat = None if fat is None else min(45, max(6, fat + min(0.3, max(-0.3, 0.25 * kg))))
            row = got[user, day]
            assert row.projected_waist_cm == (None if waist is None else pytest.approx(min(160, max(55, waist))))
            assert row.projected_bodyfat_pct == (None if fat is None else pytest.approx(fat))


def test_a_clamped_state_feeds_the_next_stretch(spark):
    days = spark.range(1, 201).select(F.lit(1).alias("k"), "id", F.lit(0.0).alias("s"), F.when(F.col("id") <= 100, 1.0).otherwise(-1.0).alias("d"))
    from tessera.operators.balance import bounded_balance
    got = [r.w for r in bounded_balance(days, ["k"], "id", "s", "d", -5.0, 70.0, "w").orderBy("id").collect()]
    state, expected = 0.0, []
    for i in range(1, 201):
        state = min(70.0, max(-5.0, state + (1 if i <= 100 else -1)))
        expected.append(state)
    assert got == expected
