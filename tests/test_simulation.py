import math

import pytest
from pyspark.sql import functions as F

from tessera.operators.balance import bounded_balance
from tessera.plans import catalogs as C
from tessera.plans import simulation as G
from tests.compare import assert_matches_sql

CASES = [
    (G.goal_phase_shares, G.GOAL_PHASE_SHARES_SQL),
    (G.bodyfat_by_phase, G.BODYFAT_BY_PHASE_SQL),
    (G.rotation_schedule, G.ROTATION_SCHEDULE_SQL),
    (G.training_day_sample, G.TRAINING_DAY_SAMPLE_SQL),
    (G.phase_propensity, G.PHASE_PROPENSITY_SQL),
    (G.assign_goal_phase, G.ASSIGN_GOAL_PHASE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_clamped_state_feeds_next_step(spark):
    df = spark.createDataFrame([(1, 1, 0.0, 5.0), (1, 2, 0.0, 5.0), (1, 3, 0.0, -3.0), (2, 1, None, 1.0)],
                               "k int, o int, s double, d double")
    out = {(r.k, r.o): r.w for r in bounded_balance(df, ["k"], "o", "s", "d", None, 7.0, "w").collect()}
    assert [out[(1, i)] for i in (1, 2, 3)] == [5.0, 7.0, 4.0]
    assert out[(2, 1)] is None


def test_weights_sum_to_one(spark, sf001):
    w = G.exercise_sampling_weights(spark, sf001)
    assert w.agg(F.sum("weight")).first()[0] == pytest.approx(1.0)


def test_exercise_pool_brute_force(spark, sf001):
    ex = C.prepare_exercise_catalog(spark, sf001).collect()
    expected = set()
    for t, muscles in G.SESSION_TARGETS.items():
        ids = {e.exercise_id for e in ex if e.muscle_group_norm in muscles}
        if len(ids) < G.MIN_EXERCISE_POOL:
            expected |= {(t, e.exercise_id, True) for e in ex}
        else:
            expected |= {(t, i, False) for i in ids}
    got = {tuple(r) for r in G.eligible_exercise_pool(spark, sf001).collect()}
    assert got == expected


def test_food_pool_brute_force(spark, sf001):
    foods = C.prepare_food_catalog(spark, sf001).collect()
    prefs = {r.p for r in spark.read.parquet(f"{sf001}/dim_users.parquet")
             .selectExpr("lower(trim(diet_preference)) p").collect() if r.p is not None}
    expected = set()
    for p in prefs:
        if p == "vegetarian":
            ids = {f.food_id for f in foods if f.category is None or f.category not in G.NON_VEGETARIAN}
        elif p == "carnivore":
            ids = {f.food_id for f in foods if f.category in G.CARNIVORE}
        else:
            ids = {f.food_id for f in foods}
        if len(ids) < G.MIN_FOOD_POOL:
            expected |= {(p, f.food_id, True) for f in foods}
        else:
            expected |= {(p, i, False) for i in ids}
    got = {tuple(r) for r in G.eligible_food_pool(spark, sf001).collect()}
    assert got == expected


def test_weighted_sample_brute_force(spark, sf0001):
    import hashlib
    ex = C.prepare_exercise_catalog(spark, sf0001)
    weights = {r.exercise_id: r.weight for r in G.sampling_weights_frame(ex).collect()}
    pool = {}
    for r in G.eligible_exercise_pool_frame(ex).collect():
        pool.setdefault(r.session_type, []).append(r.exercise_id)
    sessions = spark.read.parquet(f"{sf0001}/fact_workout_sessions.parquet").collect()

    def u(*keys):
        return int(hashlib.md5(":".join(str(k) for k in keys).encode()).hexdigest()[:8], 16) / 2 ** 32

    expected = set()
    for s in sessions:
        cands = sorted((-math.log(u(42, s.session_id, e)) / weights[e], e) for e in pool.get(s.session_type, []))
        expected |= {(s.session_id, e, i + 1) for i, (_, e) in enumerate(cands[:5])}
    got = {tuple(r) for r in G.weighted_exercise_sample(spark, sf0001).collect()}
    assert got == expected


def test_budget_shares_sum_to_one_per_day(spark, sf001):
    b = G.allocate_meal_budget(spark, sf001)
    sums = b.groupBy("user_id", "meal_date").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)
    g = b.agg(F.min("grams_planned"), F.max("grams_planned")).first()
    assert g[0] >= 20.0 and g[1] <= 800.0


def test_projected_weight_brute_force(spark, sf001):
    from tessera.plans.nutrition import daily_nutrients
    daily = sorted(daily_nutrients(spark, sf001).select("user_id", "meal_date", "calories").collect())
    users = {r.user_id: r for r in spark.read.parquet(f"{sf001}/dim_users.parquet").collect()}
    expected, w = {}, {}
    for r in daily:
        u = users.get(r.user_id)
        if u is None or u.start_weight_kg is None or u.tdee_kcal is None:
            expected[(r.user_id, r.meal_date)] = None
            continue
        prev = w.get(r.user_id, u.start_weight_kg)
        delta = 0.0 if r.calories is None else (r.calories - u.tdee_kcal) / 7700.0
        w[r.user_id] = min(max(prev + delta, 40.0), 220.0)
        expected[(r.user_id, r.meal_date)] = w[r.user_id]
    got = {(r.user_id, r.meal_date): r.projected_weight_kg for r in G.projected_weight_balance(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert (got[k] is None and v is None) or got[k] == pytest.approx(v)


def test_seeded_draws_do_not_depend_on_partitioning(spark, sf001):
    a = sorted(G.assign_goal_phase(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(G.assign_goal_phase(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
