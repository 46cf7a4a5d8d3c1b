"""Fitness planning operators over the users, catalogs and facts.

These take the user's tables as input and invent no rows: a rotation calendar per user, goal-phase
propensities and seeded draws, exercise sampling weights, eligible pools per session type and diet,
seeded exercise picks per session, seeded training days, a calorie budget split over logged items,
and a projected body weight from energy balance. Seeded choices use ``seeded_uniform`` (MD5 of the
seed and row keys), so they reproduce exactly on any cluster and partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import clip, logistic, seeded_uniform, softmax_stage
from tessera.operators.aggregates import fixed_aggregate, value_shares
from tessera.operators.balance import Balance, bounded_balances
from tessera.operators.relational import spread_by
from tessera.operators.sampling import assign_category, bernoulli_sample, leading_candidates, smallest_k, weighted_sample_keys
from tessera.plans.calendar import fact_date_span
from tessera.plans.catalogs import exercise_dimension, food_dimension
from tessera.plans.nutrition import daily_nutrients, meal_rows, nutrition_targets
from tessera.sources.tables import scan_table
from tessera.operators.cleaning import fill_median

# Split rotations: the slot of day i is rotation[i mod len].
ROTATIONS = {
    "PPL": ["Push", "Pull", "Legs"],
    "UL": ["Upper", "Lower"],
    "BRO": ["Chest", "Back", "Shoulders", "Arms", "Legs"],
}

# Target muscle groups (normalised labels) of each session type.
SESSION_TARGETS = {
    "Push": ["chest", "shoulders", "triceps"],
    "Pull": ["back", "biceps"],
    "Legs": ["quads", "hamstrings", "glutes", "calves"],
    "Upper": ["chest", "back", "shoulders", "biceps", "triceps"],
    "Lower": ["quads", "hamstrings", "glutes", "calves"],
    "Chest": ["chest"],
    "Back": ["back"],
    "Shoulders": ["shoulders"],
    "Arms": ["biceps", "triceps"],
}

PHASES = ["intense_cut", "cut", "maintain", "bulk", "intense_bulk"]

# Training days per week by goal phase.
TRAIN_DAYS = {"intense_cut": 4, "cut": 4, "maintain": 5, "bulk": 5, "intense_bulk": 6}

MIN_EXERCISE_POOL = 6
MIN_FOOD_POOL = 10
# Food categories by diet rule.
NON_VEGETARIAN = ["meat", "fish", "seafood"]
CARNIVORE = ["meat", "eggs", "dairy", "fish", "seafood"]

KCAL_PER_KG = 7700.0
WEIGHT_BOUNDS = (40.0, 220.0)
PLANNED_GRAMS_BOUNDS = (20.0, 800.0)


def _map(d: dict) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.array(*[F.lit(e) for e in v]) if
                                                          isinstance(v, list) else F.lit(v))])


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "dim_users")


# ---------------------------------------------------------------- dimension summaries

def goal_phase_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users in each goal phase, largest first (NULL phases left out)."""
    return value_shares(users(spark, data_dir), "goal_phase", "users", "share")


GOAL_PHASE_SHARES_SQL = """
SELECT goal_phase, count(*) AS users, count(*) / sum(count(*)) OVER () AS share
FROM dim_users WHERE goal_phase IS NOT NULL GROUP BY goal_phase
"""


def bodyfat_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean starting body fat per goal phase, lowest first."""
    u = users(spark, data_dir).filter(F.col("goal_phase").isNotNull())
    return u.groupBy("goal_phase").agg(F.avg("start_bodyfat_pct").alias("mean_bodyfat_pct")).orderBy(
        F.col("mean_bodyfat_pct").asc_nulls_last())


BODYFAT_BY_PHASE_SQL = """
SELECT goal_phase, avg(start_bodyfat_pct) AS mean_bodyfat_pct FROM dim_users WHERE goal_phase IS NOT NULL GROUP BY goal_phase
"""


# ---------------------------------------------------------------- rotation calendar

def rotation_days(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Each user over the fact calendar with the day's split slot: ``user_id, date_id, session_type``, and the
    columns ``keep`` of the user.

    The calendar bounds are scalar subqueries; each user row expands to its own days with
    ``sequence``, so no join pairs users with dates.
    """
    span = fact_date_span(spark, data_dir)
    first, last = span.select("first_date").scalar(), span.select("last_date").scalar()
    rot = _map(ROTATIONS)
    u = users(spark, data_dir).select("user_id", F.element_at(rot, F.col("preferred_split")).alias("_rot"), *keep)
    u = spread_by(u.filter(F.col("_rot").isNotNull()), "user_id")
    days = u.select("user_id", "_rot", *keep, F.posexplode(F.sequence(first, last)).alias("_day_index", "date_id"))
    slot = F.element_at("_rot", (F.pmod(F.col("_day_index"), F.size("_rot")) + 1).cast("int"))
    return days.select("user_id", "date_id", slot.alias("session_type"), *keep)


def rotation_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user over the calendar with the day's split slot and its target muscle groups."""
    days = rotation_days(spark, data_dir)
    return days.select("user_id", "date_id", "session_type",
                       F.explode(F.element_at(_map(SESSION_TARGETS), F.col("session_type"))).alias("target_muscle"))


_ROTATION_SQL = """
WITH span AS (
  SELECT min(d) AS first_date, max(d) AS last_date FROM (
    SELECT meal_date AS d FROM fact_meal_logs UNION ALL SELECT metric_date FROM fact_body_metrics
    UNION ALL SELECT session_date FROM fact_workout_sessions)),
rot(split, slots) AS (VALUES ('PPL', ['Push', 'Pull', 'Legs']), ('UL', ['Upper', 'Lower']),
                             ('BRO', ['Chest', 'Back', 'Shoulders', 'Arms', 'Legs'])),
tg(session_type, muscles) AS (VALUES ('Push', ['chest', 'shoulders', 'triceps']), ('Pull', ['back', 'biceps']),
  ('Legs', ['quads', 'hamstrings', 'glutes', 'calves']), ('Upper', ['chest', 'back', 'shoulders', 'biceps', 'triceps']),
  ('Lower', ['quads', 'hamstrings', 'glutes', 'calves']), ('Chest', ['chest']), ('Back', ['back']),
  ('Shoulders', ['shoulders']), ('Arms', ['biceps', 'triceps'])),
days AS (
  SELECT u.user_id, u.goal_phase, g::DATE AS date_id,
         r.slots[((g::DATE - span.first_date) % len(r.slots)) + 1] AS session_type
  FROM dim_users u JOIN rot r ON u.preferred_split = r.split, span,
       generate_series(span.first_date::TIMESTAMP, span.last_date::TIMESTAMP, INTERVAL 1 DAY) t(g))
"""

ROTATION_SCHEDULE_SQL = _ROTATION_SQL + """
SELECT d.user_id, d.date_id, d.session_type, unnest(tg.muscles) AS target_muscle
FROM days d JOIN tg USING (session_type)
"""


def training_days(spark: SparkSession, data_dir: str, seed: int, adherence: float, keep: Sequence[str] = ()) -> DataFrame:
    """The rotation days on which each user trains, with the columns ``keep`` of the user.

    What a day needs of its user comes along from the start: a join would meet a year of days for each.
    """
    days = rotation_days(spark, data_dir, list(dict.fromkeys(["goal_phase", *keep]))).where("user_id is not null")
    p = F.element_at(_map(TRAIN_DAYS), F.col("goal_phase")) / 7.0 * F.lit(float(adherence))
    u = seeded_uniform(seed, F.col("user_id"), F.date_format("date_id", "yyyy-MM-dd"))
    return bernoulli_sample(days, u, p).select("user_id", "date_id", "session_type", *keep)


def training_day_sample(spark: SparkSession, data_dir: str, seed: int = 42, adherence: float = 1.0) -> DataFrame:
    """Seeded Bernoulli choice of rotation days per user; p = training days per week / 7 * adherence."""
    return training_days(spark, data_dir, seed, adherence)


TRAINING_DAY_SAMPLE_SQL = _ROTATION_SQL + """
, p AS (SELECT *, CASE goal_phase WHEN 'intense_cut' THEN 4 WHEN 'cut' THEN 4 WHEN 'maintain' THEN 5
                                  WHEN 'bulk' THEN 5 WHEN 'intense_bulk' THEN 6 END / 7.0 * 1.0 AS p FROM days)
SELECT user_id, date_id, session_type FROM p
WHERE p IS NOT NULL
  AND ('0x' || substr(md5('42:' || user_id || ':' || strftime(date_id, '%Y-%m-%d')), 1, 8))::UBIGINT / 4294967296.0 < p
"""


# ---------------------------------------------------------------- goal phases

def phase_propensity_frame(u: DataFrame) -> DataFrame:
    """Five goal-phase probabilities per user, NULL when an input is NULL.

    Built in stages (inputs, ``c``, scores, softmax), each a projection of the previous one, so
    every intermediate is computed once instead of being re-inlined into every probability.
    """
    missing = (F.col("start_weight_kg").isNull() | F.col("height_cm").isNull() | F.col("training_age_yrs").isNull()
               | F.col("start_bodyfat_pct").isNull())
    base = u.select("user_id", missing.alias("_missing"),
                    (F.col("start_weight_kg") / F.pow(F.col("height_cm") / 100, 2)).alias("_bmi"),
                    clip(F.col("training_age_yrs") / 8, 0.0, 1.0).alias("_t"), "start_bodyfat_pct")
    with_c = base.select("user_id", "_missing", "_t",
                         logistic(0.45 * (F.col("start_bodyfat_pct") - 18) + 0.25 * (F.col("_bmi") - 27)).alias("_c"))
    c, t = F.col("_c"), F.col("_t")
    scores = with_c.select("user_id", "_missing", *[x.alias(f"_s_{n}") for n, x in zip(PHASES, [
        2.8 * c + 0.2 * (1 - t), 2 * c, 1.2 - 3.2 * F.abs(c - 0.5), 1.7 * (1 - c) * (0.5 + 0.5 * t), 2.4 * (1 - c) * t])])
    probs = softmax_stage(scores, [f"_s_{n}" for n in PHASES], [f"p_{n}" for n in PHASES])
    return probs.select("user_id", *[F.when(~F.col("_missing"), F.col(f"p_{n}")).alias(f"p_{n}") for n in PHASES])


def phase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax probabilities of the five goal phases per user from body fat, BMI and training age."""
    return phase_propensity_frame(users(spark, data_dir))


PHASE_PROPENSITY_SQL = """
WITH b AS (SELECT user_id, start_weight_kg / pow(height_cm / 100, 2) AS bmi, CASE WHEN training_age_yrs IS NOT NULL THEN least(greatest(training_age_yrs / 8, 0), 1) END AS t,
                  start_bodyfat_pct AS bf FROM dim_users),
c AS (SELECT user_id, t, 1 / (1 + exp(-(0.45 * (bf - 18) + 0.25 * (bmi - 27)))) AS c FROM b),
s AS (SELECT user_id, exp(2.8 * c + 0.2 * (1 - t)) AS e1, exp(2 * c) AS e2, exp(1.2 - 3.2 * abs(c - 0.5)) AS e3,
             exp(1.7 * (1 - c) * (0.5 + 0.5 * t)) AS e4, exp(2.4 * (1 - c) * t) AS e5 FROM c)
SELECT user_id, e1 / (e1 + e2 + e3 + e4 + e5) AS p_intense_cut, e2 / (e1 + e2 + e3 + e4 + e5) AS p_cut,
       e3 / (e1 + e2 + e3 + e4 + e5) AS p_maintain, e4 / (e1 + e2 + e3 + e4 + e5) AS p_bulk,
       e5 / (e1 + e2 + e3 + e4 + e5) AS p_intense_bulk
FROM s
"""


def assign_goal_phase(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded draw of one goal phase per user from the propensities."""
    p = phase_propensity(spark, data_dir)
    u = seeded_uniform(seed, F.col("user_id"))
    return p.select("user_id", u.alias("u"),
                    assign_category(u, PHASES, [F.col(f"p_{n}") for n in PHASES]).alias("assigned_phase"))


ASSIGN_GOAL_PHASE_SQL = """
WITH p AS (""" + PHASE_PROPENSITY_SQL + """),
u AS (SELECT *, ('0x' || substr(md5('42:' || user_id), 1, 8))::UBIGINT / 4294967296.0 AS u FROM p)
SELECT user_id, u, CASE WHEN p_intense_cut IS NULL THEN NULL
  WHEN p_intense_cut > u THEN 'intense_cut' WHEN p_intense_cut + p_cut > u THEN 'cut'
  WHEN p_intense_cut + p_cut + p_maintain > u THEN 'maintain'
  WHEN p_intense_cut + p_cut + p_maintain + p_bulk > u THEN 'bulk' ELSE 'intense_bulk' END AS assigned_phase
FROM u
"""


# ---------------------------------------------------------------- exercise pools and sampling

def sampling_weights_frame(ex: DataFrame) -> DataFrame:
    rating = F.coalesce(F.col("base_rating"), F.lit(5.0))
    raw = F.pow(clip(rating + 0.5, 0.1, 10.0), 1.3)
    w = ex.select("exercise_id", rating.alias("rating_filled"), raw.alias("_raw"))
    total = w.select(F.sum("_raw")).scalar()
    return w.select("exercise_id", "rating_filled", (F.col("_raw") / total).alias("weight"))


def exercise_sampling_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling weight of every catalog exercise from its rating, normalised to sum to one."""
    return sampling_weights_frame(exercise_dimension(spark, data_dir))


def _types_by_muscle() -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for t, muscles in SESSION_TARGETS.items():
        for m in muscles:
            out.setdefault(m, []).append(t)
    return out


def eligible_exercise_pool_frame(ex: DataFrame) -> DataFrame:
    """Exercises per session type by normalised muscle; a type with fewer than 6 gets the whole catalog.

    Each exercise row expands to the session types it serves (a literal lookup), so the pool is
    built without joining types to exercises.
    """
    all_types = F.array(*[F.lit(t) for t in SESSION_TARGETS])
    matched = ex.select("exercise_id", F.coalesce(F.element_at(_map(_types_by_muscle()), F.col("muscle_group_norm")),
                                                  F.array().cast("array<string>")).alias("_types"))
    counts = matched.select(F.explode("_types").alias("session_type")).groupBy("session_type").count()
    ok = counts.filter(F.col("count") >= MIN_EXERCISE_POOL).select(
        F.coalesce(F.collect_set("session_type"), F.array().cast("array<string>"))).scalar()
    fallback = F.array_except(all_types, ok)
    own = matched.select("exercise_id", F.explode(F.array_intersect("_types", ok)).alias("session_type"),
                         F.lit(False).alias("fallback"))
    rest = matched.select("exercise_id", F.explode(fallback).alias("session_type"), F.lit(True).alias("fallback"))
    return own.unionByName(rest).select("session_type", "exercise_id", "fallback")


def eligible_exercise_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercises eligible for each of the nine session types."""
    return eligible_exercise_pool_frame(exercise_dimension(spark, data_dir))


def weighted_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eligible exercises of each session type with their sampling weights."""
    ex = exercise_dimension(spark, data_dir)
    weights = sampling_weights_frame(ex)
    return eligible_exercise_pool_frame(ex).join(weights.select("exercise_id", "weight"), "exercise_id").select(
        "session_type", "exercise_id", "weight")


def pick_exercises(sessions: DataFrame, pool: DataFrame, keys: list[str], seed: int, k: int) -> DataFrame:
    """The ``k`` exercises of each session's type with the smallest ``-ln(u) / weight``, as ``pick`` 1, 2, ...

    ``keys`` identify a session; other columns of ``sessions`` stay. ``u`` is drawn from the seed, the keys and the
    exercise. The pool, as small as the catalog, goes to every task. There each session is compared with all its
    exercises, and only those that can be among its ``k`` become rows.
    """
    types: dict[str, list[tuple[int, float]]] = {}
    for session_type, exercise_id, weight in pool.select("session_type", "exercise_id", "weight").collect():
        types.setdefault(session_type, []).append((exercise_id, weight))
    pools = {name: (np.array([x[0] for x in own], np.int64), np.array([x[1] for x in own])) for name, own in types.items()}
    text = F.nullif(F.concat_ws(":", *[F.col(c).cast("string") for c in keys]), F.lit(""))
    dealt = spread_by(sessions.withColumn("_session", text), *keys)
    candidates = leading_candidates(dealt, "_session", "session_type", pools, seed, k, "exercise_id")
    keyed = candidates.withColumn("_key", weighted_sample_keys(seeded_uniform(seed, "_session", "exercise_id"), F.col("weight")))
    return smallest_k(keyed.drop("_session", "weight"), keys, "_key", k, "pick", tiebreak=["exercise_id"]).drop("_key")


def weighted_exercise_sample(spark: SparkSession, data_dir: str, seed: int = 42, k: int = 5) -> DataFrame:
    """Seeded weighted choice of ``k`` distinct exercises per session from its type's pool
    (Efraimidis-Spirakis keys, smallest first)."""
    sessions = scan_table(spark, data_dir, "fact_workout_sessions").select("session_id", "session_type")
    picked = pick_exercises(sessions, weighted_pool(spark, data_dir), ["session_id"], seed, k)
    return picked.select("session_id", "exercise_id", F.col("pick").cast("int"))


# ---------------------------------------------------------------- food pools and budgets

def eligible_food_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foods allowed for each diet preference; a pool under 10 foods falls back to all foods.

    The distinct preferences (a small categorical domain) are one scalar array; each food row keeps
    the preferences whose rule it meets, so no join pairs foods with preferences.
    """
    foods = food_dimension(spark, data_dir).select("food_id", "category")
    prefs = users(spark, data_dir).select(F.lower(F.trim("diet_preference")).alias("p")).filter(F.col("p").isNotNull())
    pref_arr = prefs.select(F.coalesce(F.array_sort(F.collect_set("p")), F.array().cast("array<string>"))).scalar()
    cat = F.col("category")

    def allowed(p):
        veg = cat.isNull() | ~cat.isin(NON_VEGETARIAN)
        carn = cat.isin(CARNIVORE) & cat.isNotNull()
        return F.when(p == "vegetarian", veg).when(p == "carnivore", carn).otherwise(F.lit(True))

    matched = foods.withColumn("_all", pref_arr).select("food_id", F.filter("_all", allowed).alias("_prefs"))
    counts = matched.select(F.explode("_prefs").alias("p")).groupBy("p").count()
    ok = counts.filter(F.col("count") >= MIN_FOOD_POOL).select(
        F.coalesce(F.collect_set("p"), F.array().cast("array<string>"))).scalar()
    own = matched.select("food_id", F.explode(F.array_intersect("_prefs", ok)).alias("diet_preference"),
                         F.lit(False).alias("fallback"))
    rest = matched.select("food_id", F.explode(F.array_except(pref_arr, ok)).alias("diet_preference"),
                          F.lit(True).alias("fallback"))
    return own.unionByName(rest).select("diet_preference", "food_id", "fallback")


def allocate_meal_budget(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Split each user's daily calorie target over the day's logged items by seeded shares, in grams.

    The day's share total is a grouped sum joined back, so one very busy account-day does not land
    in a single window task.
    """
    meals = meal_rows(spark, data_dir).select("meal_log_id", "user_id", "meal_date", "food_id")
    meals = meals.withColumn("_v", seeded_uniform(seed, F.col("meal_log_id")))
    meals = fixed_aggregate(meals, ["user_id", "meal_date"], [F.sum("_v").alias("_v_day")])
    foods = food_dimension(spark, data_dir)
    filled = fill_median(foods, "calories_per_100g", 200.0, "calories_filled").select("food_id", "calories_filled")
    targets = nutrition_targets(spark, data_dir).select("user_id", "calorie_target")
    m = meals.join(filled, "food_id", "left").join(targets, "user_id", "left")
    share = F.coalesce(F.try_divide("_v", "_v_day"), F.lit(1.0))  # a lone item may draw 0
    kcal_per_g = F.coalesce(F.col("calories_filled"), _median_fill(foods)) / 100
    grams = clip(F.col("calorie_target") * share / kcal_per_g, *PLANNED_GRAMS_BOUNDS)
    return m.select("meal_log_id", "user_id", "meal_date", share.alias("share"), grams.alias("grams_planned"))


def _median_fill(foods: DataFrame) -> Column:
    med = foods.select(F.median("calories_per_100g")).scalar()
    return F.when(med.isNull() | (med <= 0), F.lit(200.0)).otherwise(med)


# ---------------------------------------------------------------- projected weight

WAIST_BOUNDS, WAIST_STEP = (55.0, 160.0), (-0.7, 0.7)
START_WAIST_BOUNDS = (60.0, 130.0)
BODYFAT_BOUNDS, BODYFAT_STEP = (6.0, 45.0), (-0.3, 0.3)


def daily_energy_balance(spark: SparkSession, data_dir: str, start_columns: list[str]) -> DataFrame:
    """Per user and logged day: ``kg``, the weight that the day's calories above expenditure amount to (0 for unknown
    calories), and the user's ``start_columns``, NULL where the expenditure is unknown."""
    daily = daily_nutrients(spark, data_dir).select("user_id", "meal_date", "calories")
    u = users(spark, data_dir).select("user_id", "tdee_kcal", *start_columns)
    return daily.join(u, "user_id", "left").select(
        "user_id", "meal_date", F.coalesce((F.col("calories") - F.col("tdee_kcal")) / KCAL_PER_KG, F.lit(0.0)).alias("kg"),
        *[F.when(F.col("tdee_kcal").isNotNull(), F.col(c)).alias(c) for c in start_columns])


def projected_weight_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day projected weight from energy balance, clamped to 40-220 kg at every step."""
    return bounded_balances(daily_energy_balance(spark, data_dir, ["start_weight_kg"]), ["user_id"], "meal_date", [
        Balance("projected_weight_kg", F.col("start_weight_kg"), F.col("kg"), WEIGHT_BOUNDS)])


def projected_waist_bodyfat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day projected waist and body fat of every known user from energy balance.

    The waist starts at 0.45 of the height and moves by at most 0.7 cm a day: 0.6 cm per kg gained, 0.9 cm per kg
    lost. Only what is shown is kept within 55-160 cm. Body fat moves by 0.25 points per kg, at most 0.3 a
    day, and stays within 6-45 %, each day going on from there.
    """
    days = daily_energy_balance(spark, data_dir, ["height_cm", "start_bodyfat_pct"]).join(
        users(spark, data_dir).select("user_id"), "user_id", "left_semi")
    kg = F.col("kg")
    return bounded_balances(days, ["user_id"], "meal_date", [
        Balance("projected_waist_cm", clip(F.col("height_cm") * 0.45, *START_WAIST_BOUNDS), kg * F.when(kg > 0, 0.6).otherwise(0.9),
                step_bounds=WAIST_STEP, output_bounds=WAIST_BOUNDS),
        Balance("projected_bodyfat_pct", F.col("start_bodyfat_pct"), kg * 0.25, BODYFAT_BOUNDS, BODYFAT_STEP)])
