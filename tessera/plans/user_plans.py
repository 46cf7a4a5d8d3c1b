"""Training and meal plans for every user over the calendar.

A plan is a function of a seed, the user and the day, so it does not change with partitioning or retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import clip, seeded_uniform
from tessera.operators.relational import join_spread, spread_by
from tessera.plans.calendar import fact_date_span
from tessera.plans.catalogs import exercise_dimension, fill_median_calories
from tessera.plans.nutrition import nutrition_targets
from tessera.plans.simulation import (
    PLANNED_GRAMS_BOUNDS, eligible_food_pool, pick_exercises, training_days, users, weighted_pool)

LEAST_EXERCISES, MOST_EXERCISES = 4, 6
CUT_PHASES = ["cut", "intense_cut"]
#: Days on which a split by body part trains one large part alone, and so with one more set.
LARGE_PART_DAYS = ["Chest", "Back", "Legs"]
LOAD_BOUNDS_KG = (5.0, 160.0)

LEAST_FOODS, MOST_FOODS = 6, 10
CALORIE_BOUNDS = (1200.0, 4500.0)
#: Meals with their cumulative probabilities.
MEALS = [("Breakfast", 0.25), ("Lunch", 0.55), ("Dinner", 0.85), ("Snack", 1.0)]


def _between(u: Column, least: int, most: int) -> Column:
    """``u`` in [0, 1) spread evenly over the whole numbers from ``least`` to ``most``."""
    return (F.lit(least) + F.floor(u * (most - least + 1))).cast("int")


def build_workout_plan(spark: SparkSession, data_dir: str, seed: int = 42, adherence: float = 1.0) -> DataFrame:
    """The exercises of every user's training days, with sets, repetitions and starting load.

    A day has four to six exercises of its session type, drawn by weight without repetition. Each session keeps
    its best six before the shuffle, then as many as its own day asks for.
    """
    known = ["goal_phase", "preferred_split", "start_weight_kg", "training_age_yrs"]
    wanted = _between(seeded_uniform(seed, "user_id", F.date_format("date_id", "yyyy-MM-dd"), F.lit("n")), LEAST_EXERCISES, MOST_EXERCISES)
    days = training_days(spark, data_dir, seed, adherence, known).withColumn("wanted", wanted)
    picked = pick_exercises(days, weighted_pool(spark, data_dir), ["user_id", "date_id"], seed, MOST_EXERCISES)
    cutting = F.col("goal_phase").isin(CUT_PHASES)
    more = (F.col("preferred_split") == "BRO") & F.col("session_type").isin(LARGE_PART_DAYS)
    load = 35 * F.col("start_weight_kg") / 80 * (1 + 0.10 * F.col("training_age_yrs"))
    names = exercise_dimension(spark, data_dir).select("exercise_id", "exercise_name")
    return picked.where("pick <= wanted").join(F.broadcast(names), "exercise_id").select(
        "user_id", "date_id", "session_type", F.col("pick").cast("int"), "exercise_id", "exercise_name",
        (F.when(cutting, 3).otherwise(4) + F.when(more, 1).otherwise(0)).alias("sets"),
        F.when(cutting, 8).otherwise(6).alias("rep_low"), F.when(cutting, 14).otherwise(12).alias("rep_high"),
        clip(load, *LOAD_BOUNDS_KG).alias("load_kg"))


def distinct_positions(draws: Column, size: Column) -> Column:
    """Turn independent uniform ``draws`` into distinct positions 1..``size``, every order of them equally likely.

    The i-th draw picks one of the positions still free, counted past those taken. Positions come
    up again only once all are used.
    """
    def pick(taken: Column, u: Column) -> Column:
        used = F.pmod(F.size(taken), size).cast("int")
        free = F.floor(u * (size - used)).cast("int") + 1
        current = F.array_sort(F.slice(taken, F.size(taken) - used + 1, used))
        return F.array_append(taken, F.aggregate(current, free, lambda at, other: at + F.when(at >= other, 1).otherwise(0)))

    return F.aggregate(draws, F.array().cast("array<int>"), pick)


def numbered_food_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """``diet, position, food_id, calories_filled``: each diet's foods numbered from 1; the diet '' is any food."""
    foods = fill_median_calories(spark, data_dir).select("food_id", "calories_filled")
    pools = eligible_food_pool(spark, data_dir).select(F.col("diet_preference").alias("diet"), "food_id").union(
        foods.select(F.lit(""), "food_id")).distinct()
    position = F.row_number().over(Window.partitionBy("diet").orderBy("food_id"))
    return pools.join(foods, "food_id").select("diet", position.alias("position"), "food_id", "calories_filled")


def build_meal_plan(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Six to ten foods for every day of each user with a calorie target, in portions that add up to it.

    Foods suit the diet and none comes twice a day. They are drawn as positions in the diet's numbered pool, inside
    the row of the user's day; only the positions drawn then meet the pool.
    """
    pools = numbered_food_pools(spark, data_dir)
    sizes = pools.groupBy("diet").agg(F.count(F.lit(1)).cast("int").alias("foods"))
    span = fact_date_span(spark, data_dir)
    calendar = F.sequence(span.select("first_date").scalar(), span.select("last_date").scalar())
    targets = nutrition_targets(spark, data_dir).where("calorie_target is not null").select(
        "user_id", clip("calorie_target", *CALORIE_BOUNDS).alias("calorie_budget"))
    diets = users(spark, data_dir).select("user_id", F.coalesce(F.lower(F.trim("diet_preference")), F.lit("")).alias("diet"))
    people = join_spread(targets.join(diets, "user_id"), sizes, "diet", "user_id")
    days = spread_by(people, "user_id").select("*", F.explode(calendar).alias("date_id"))

    def u(*keys: Column) -> Column:
        return seeded_uniform(seed, "user_id", F.date_format("date_id", "yyyy-MM-dd"), *keys)

    slots = F.sequence(F.lit(1), _between(u(F.lit("n")), LEAST_FOODS, MOST_FOODS))
    drawn = days.withColumn("slots", slots).select(
        "user_id", "date_id", "diet", "calorie_budget", F.transform("slots", lambda i: -F.log(1 - u(i))).alias("parts"),
        distinct_positions(F.transform("slots", lambda i: u(i, F.lit("food"))), F.col("foods")).alias("positions"))
    total = F.aggregate("parts", F.lit(0.0), lambda a, b: a + b)
    rows = drawn.select("user_id", "date_id", "diet", "calorie_budget", total.alias("total"),
                        F.posexplode(F.arrays_zip("parts", "positions")).alias("at", "item")).select(
        "user_id", "date_id", "diet", "calorie_budget", (F.col("at") + 1).alias("slot"), (F.col("item.parts") / F.col("total")).alias("share"),
        F.col("item.positions").alias("position"))
    meal, chance = F.lit(MEALS[-1][0]), u(F.col("slot"), F.lit("meal"))
    for name, upto in reversed(MEALS[:-1]):
        meal = F.when(chance < upto, name).otherwise(meal)
    grams = F.col("calorie_budget") * F.col("share") / (F.col("calories_filled") / 100)
    return rows.join(pools, ["diet", "position"]).select(
        "user_id", "date_id", "slot", meal.alias("meal_name"), "food_id", "calorie_budget", "share",
        clip(grams, *PLANNED_GRAMS_BOUNDS).alias("grams"))
