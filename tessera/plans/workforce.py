"""Workforce reports over ``employee_demographics``, ``employee_salary`` and ``departments``.

Relational SQL as DataFrame plans: joins, grouped statistics, windows, paging, set union, text and
date functions, a saved query and a parameterised lookup, and constraint checks. Text compares
without regard to case or accents (grouping keys use the ``UNICODE_CI_AI`` collation); a group is
spelled as its smallest member by code points.

Each job takes ``(spark, data_dir, **parameters)``. The ``*_SQL`` constants state the same results
in DuckDB SQL over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import byte_length, ci_ai, text_equals
from tessera.operators.aggregates import fixed_aggregate
from tessera.operators.relational import offset_join, semi_join, with_scalar
from tessera.operators.windows import bucketed_running_total, ranks_by_value
from tessera.sources.tables import scan_table

# Case- and accent-insensitive comparison key in the reference SQL.
# (DuckDB: lower(strip_accents(x)); Spark: the UNICODE_CI_AI collation.)


def _demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "employee_demographics")


def _salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "employee_salary")


def _departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "departments")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (demographics row, payroll line) pair with equal employee_id."""
    d = _demographics(spark, data_dir)
    s = _salary(spark, data_dir)
    return d.join(s.drop("first_name", "last_name"), "employee_id", "inner")


# ---------------------------------------------------------------- joins

def employee_salary_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with both a demographics row and a payroll line, one row per matching pair."""
    return _pairs(spark, data_dir).select(
        "employee_id", "first_name", "last_name", "age", "gender", "occupation", "salary", "dept_id"
    )


EMPLOYEE_SALARY_JOIN_SQL = """
SELECT d.employee_id, d.first_name, d.last_name, d.age, d.gender, s.occupation, s.salary, s.dept_id
FROM employee_demographics d JOIN employee_salary s ON d.employee_id = s.employee_id
"""


def payroll_with_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payroll line, with demographics where the employee has them and NULLs where not."""
    d = _demographics(spark, data_dir).select("employee_id", "age", "gender", "birth_date")
    return _salary(spark, data_dir).join(d, "employee_id", "left").select(
        "employee_id", "first_name", "last_name", "occupation", "salary", "dept_id", "age", "gender", "birth_date"
    )


PAYROLL_WITH_DEMOGRAPHICS_SQL = """
SELECT s.employee_id, s.first_name, s.last_name, s.occupation, s.salary, s.dept_id, d.age, d.gender, d.birth_date
FROM employee_demographics d RIGHT JOIN employee_salary s ON d.employee_id = s.employee_id
"""


def consecutive_id_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs each payroll line with the lines of employee id + 1; gaps in ids break the chain."""
    s = _salary(spark, data_dir).select("employee_id", "first_name", "last_name")
    return offset_join(s, s, "employee_id", 1, b_cols={
        "employee_id": "next_employee_id", "first_name": "next_first_name", "last_name": "next_last_name"})


CONSECUTIVE_ID_PAIRS_SQL = """
SELECT a.employee_id, a.first_name, a.last_name,
       b.employee_id AS next_employee_id, b.first_name AS next_first_name, b.last_name AS next_last_name
FROM employee_salary a JOIN employee_salary b ON a.employee_id + 1 = b.employee_id
"""


def employee_department_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with occupation, salary and department name across all three tables."""
    p = _departments(spark, data_dir).withColumnRenamed("department_id", "dept_id")
    return _pairs(spark, data_dir).join(p, "dept_id", "inner").select(
        "employee_id", "first_name", "last_name", "occupation", "salary", "department_name"
    )


EMPLOYEE_DEPARTMENT_DETAILS_SQL = """
SELECT d.employee_id, d.first_name, d.last_name, s.occupation, s.salary, p.department_name
FROM employee_demographics d JOIN employee_salary s ON d.employee_id = s.employee_id
JOIN departments p ON s.dept_id = p.department_id
"""


def employees_in_department(spark: SparkSession, data_dir: str, department: int = 1) -> DataFrame:
    """Demographics of employees with at least one payroll line in ``department`` (each once)."""
    lines = _salary(spark, data_dir).filter(F.col("dept_id") == department).select("employee_id")
    return semi_join(_demographics(spark, data_dir), lines, "employee_id")


EMPLOYEES_IN_DEPARTMENT_SQL = """
SELECT * FROM employee_demographics
WHERE employee_id IN (SELECT employee_id FROM employee_salary WHERE dept_id = 1)
"""


def salary_vs_overall_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payroll line beside the average salary of all lines."""
    s = _salary(spark, data_dir)
    return with_scalar(s.select("employee_id", "first_name", "salary"), "avg_salary", s,
                       F.avg("salary").cast("double"))


SALARY_VS_OVERALL_AVERAGE_SQL = """
SELECT employee_id, first_name, salary, (SELECT avg(salary) FROM employee_salary)::DOUBLE AS avg_salary
FROM employee_salary
"""


def young_high_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees born after 1985-01-01 joined to their payroll lines paying over 50,000 (two filtered CTEs)."""
    young = _demographics(spark, data_dir).filter(F.col("birth_date") > F.lit("1985-01-01").cast("date"))
    paid = _salary(spark, data_dir).filter(F.col("salary") > 50000)
    return young.join(paid.select("employee_id", "salary"), "employee_id", "inner").select(
        "employee_id", "gender", "birth_date", "salary")


YOUNG_HIGH_EARNERS_SQL = """
WITH young AS (SELECT * FROM employee_demographics WHERE birth_date > DATE '1985-01-01'),
     paid AS (SELECT * FROM employee_salary WHERE salary > 50000)
SELECT y.employee_id, y.gender, y.birth_date, p.salary FROM young y JOIN paid p ON y.employee_id = p.employee_id
"""


# ---------------------------------------------------------------- union, buckets, raises

def labelled_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct union of men over 40, women over 40 and pay over 70,000, sorted by name."""
    d = _demographics(spark, data_dir)
    s = _salary(spark, data_dir)
    men = d.filter((F.col("age") > 40) & text_equals("gender", "male")).select(
        "first_name", "last_name", F.lit("old_man").alias("label"))
    women = d.filter((F.col("age") > 40) & text_equals("gender", "female")).select(
        "first_name", "last_name", F.lit("old_lady").alias("label"))
    paid = s.filter(F.col("salary") > 70000).select(
        "first_name", "last_name", F.lit("Highly Paid Empolyees").alias("label"))
    return men.union(women).union(paid).distinct().orderBy("first_name", "last_name")


LABELLED_SEGMENTS_SQL = """
SELECT first_name, last_name, 'old_man' AS label FROM employee_demographics
  WHERE age > 40 AND lower(strip_accents(gender)) = 'male'
UNION
SELECT first_name, last_name, 'old_lady' FROM employee_demographics
  WHERE age > 40 AND lower(strip_accents(gender)) = 'female'
UNION
SELECT first_name, last_name, 'Highly Paid Empolyees' FROM employee_salary WHERE salary > 70000
"""


def age_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's age bracket: first matching band wins (so 50 is 'old')."""
    age = F.col("age")
    bracket = (F.when(age <= 30, "Young").when(age.between(31, 50), "old").when(age >= 50, "death"))
    return _demographics(spark, data_dir).select(
        "employee_id", "first_name", "last_name", "age", bracket.alias("age_bracket"))


AGE_BRACKETS_SQL = """
SELECT employee_id, first_name, last_name, age,
  CASE WHEN age <= 30 THEN 'Young' WHEN age BETWEEN 31 AND 50 THEN 'old' WHEN age >= 50 THEN 'death' END AS age_bracket
FROM employee_demographics
"""


def raised_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll lines of known departments with ``pay_increase``, the pay after the raise, and ``bonus``."""
    p = _departments(spark, data_dir).withColumnRenamed("department_id", "dept_id")
    s = _salary(spark, data_dir).join(p, "dept_id", "inner")
    sal = F.col("salary").cast("decimal(12,0)")
    raise_ = (F.when(F.col("salary") < 50000, sal * F.lit(Decimal("1.05")))
              .when(F.col("salary") > 50000, sal * F.lit(Decimal("1.07"))))
    bonus = F.when(F.lower("department_name") == "finance", sal * F.lit(Decimal("0.10")))
    return s.withColumns({"pay_increase": raise_.cast("decimal(14,2)"), "bonus": bonus.cast("decimal(14,2)")})


def tiered_raise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay after a tiered raise (+5% below 50,000, +7% above, NULL at exactly 50,000) and a 10%
    Finance bonus, for payroll lines with a known department. Exact decimals."""
    return raised_payroll(spark, data_dir).select(
        "employee_id", "first_name", "last_name", "salary", "department_name", "pay_increase", "bonus")


TIERED_RAISE_SQL = """
SELECT s.employee_id, s.first_name, s.last_name, s.salary, p.department_name,
  CAST(CASE WHEN s.salary < 50000 THEN s.salary * 1.05 WHEN s.salary > 50000 THEN s.salary * 1.07 END AS DECIMAL(14,2)) AS pay_increase,
  CAST(CASE WHEN lower(p.department_name) = 'finance' THEN s.salary * 0.10 END AS DECIMAL(14,2)) AS bonus
FROM employee_salary s JOIN departments p ON s.dept_id = p.department_id
"""


def payroll_raise_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the tiered raise and the Finance bonus cost per department, to the cent. A line without a raise keeps its pay."""
    def money(x: Column) -> Column:
        return F.coalesce(F.sum(x), F.lit(0)).cast("decimal(20,2)")

    costs = raised_payroll(spark, data_dir).groupBy(F.col("dept_id").alias("department_id")).agg(
        F.min("department_name").alias("department_name"), F.count(F.lit(1)).alias("payroll_lines"),
        F.coalesce(F.sum("salary"), F.lit(0)).alias("payroll_before"),
        money(F.coalesce("pay_increase", "salary")).alias("payroll_after"), money(F.col("bonus")).alias("bonus_total"))
    extra = F.col("payroll_after") - F.col("payroll_before") + F.col("bonus_total")
    return costs.withColumn("extra_cost", extra.cast("decimal(20,2)"))


PAYROLL_RAISE_IMPACT_SQL = """
WITH r AS (SELECT s.dept_id, p.department_name, s.salary,
                  CASE WHEN s.salary < 50000 THEN s.salary * 1.05 WHEN s.salary > 50000 THEN s.salary * 1.07 ELSE s.salary END AS after,
                  CASE WHEN lower(p.department_name) = 'finance' THEN s.salary * 0.10 END AS bonus
           FROM employee_salary s JOIN departments p ON s.dept_id = p.department_id),
d AS (SELECT dept_id, min(department_name) AS department_name, count(*) AS n, coalesce(sum(salary), 0)::BIGINT AS before,
             coalesce(sum(after), 0)::DECIMAL(20,2) AS after, coalesce(sum(bonus), 0)::DECIMAL(20,2) AS bonus FROM r GROUP BY dept_id)
SELECT dept_id AS department_id, department_name, n AS payroll_lines, before AS payroll_before, after AS payroll_after,
       bonus AS bonus_total, (after - before + bonus)::DECIMAL(20,2) AS extra_cost FROM d
"""


# ---------------------------------------------------------------- saved and parameterised queries

def high_earners(spark: SparkSession, data_dir: str, threshold: int = 50000) -> DataFrame:
    """Saved, reusable query: payroll lines at or above ``threshold``."""
    return _salary(spark, data_dir).filter(F.col("salary") >= threshold)


HIGH_EARNERS_SQL = "SELECT * FROM employee_salary WHERE salary >= 50000"


def salary_for_employee(spark: SparkSession, data_dir: str, employee: int = 1) -> DataFrame:
    """Parameterised lookup: the salary lines of one employee id (a bound parameter, not spliced text)."""
    _salary(spark, data_dir).createOrReplaceTempView("_tessera_employee_salary")
    return spark.sql(
        "SELECT employee_id, salary FROM _tessera_employee_salary WHERE employee_id = :employee",
        args={"employee": employee},
    )


SALARY_FOR_EMPLOYEE_SQL = "SELECT employee_id, salary FROM employee_salary WHERE employee_id = 1"


# ---------------------------------------------------------------- grouped statistics

def _gender_groups(df: DataFrame) -> DataFrame:
    return df.withColumn("_gender_key", ci_ai("gender"))


def gender_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, oldest, youngest and counted ages per gender (case/accent-insensitive groups)."""
    d = _gender_groups(_demographics(spark, data_dir))
    return d.groupBy("_gender_key").agg(
        F.min("gender").alias("gender"),
        F.avg("age").cast("double").alias("avg_age"),
        F.max("age").alias("max_age"),
        F.min("age").alias("min_age"),
        F.count("age").alias("age_count"),
    ).drop("_gender_key")


GENDER_AGE_STATS_SQL = """
SELECT min(gender) AS gender, avg(age)::DOUBLE AS avg_age, max(age) AS max_age, min(age) AS min_age,
       count(age) AS age_count
FROM employee_demographics GROUP BY lower(strip_accents(gender))
"""


def genders_over_average_age(spark: SparkSession, data_dir: str, min_average: float = 40) -> DataFrame:
    """Genders whose mean age is above ``min_average`` (``HAVING`` on the aggregate)."""
    return gender_age_stats(spark, data_dir).filter(F.col("avg_age") > min_average).select("gender", "avg_age")


GENDERS_OVER_AVERAGE_AGE_SQL = """
SELECT min(gender) AS gender, avg(age)::DOUBLE AS avg_age
FROM employee_demographics GROUP BY lower(strip_accents(gender)) HAVING avg(age) > 40
"""


def manager_salaries_over_threshold(spark: SparkSession, data_dir: str, threshold: float = 70000) -> DataFrame:
    """Manager occupations whose mean salary exceeds ``threshold`` (row filter, group, then ``HAVING``)."""
    s = _salary(spark, data_dir).filter(F.col("occupation").ilike("%manager%"))
    return (s.groupBy(ci_ai("occupation").alias("_k"))
            .agg(F.min("occupation").alias("occupation"), F.avg("salary").cast("double").alias("avg_salary"))
            .filter(F.col("avg_salary") > threshold).select("occupation", "avg_salary"))


MANAGER_SALARIES_OVER_THRESHOLD_SQL = """
SELECT min(occupation) AS occupation, avg(salary)::DOUBLE AS avg_salary
FROM employee_salary WHERE occupation ILIKE '%manager%'
GROUP BY lower(strip_accents(occupation)) HAVING avg(salary) > 70000
"""


def average_of_group_max_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate of a derived table: per gender, the mean of the per-gender maximum age."""
    d = _gender_groups(_demographics(spark, data_dir))
    inner = d.groupBy("_gender_key").agg(F.min("gender").alias("gender"), F.max("age").alias("max_age"))
    return inner.groupBy("_gender_key").agg(
        F.min("gender").alias("gender"), F.avg("max_age").cast("double").alias("avg_max_age")
    ).select("gender", "avg_max_age")


AVERAGE_OF_GROUP_MAX_AGE_SQL = """
SELECT min(gender) AS gender, avg(max_age)::DOUBLE AS avg_max_age FROM (
  SELECT lower(strip_accents(gender)) AS k, min(gender) AS gender, max(age) AS max_age
  FROM employee_demographics GROUP BY lower(strip_accents(gender))) t
GROUP BY k
"""


def salary_stats_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, highest, lowest and counted salaries per gender over the demographics-payroll pairs."""
    p = _gender_groups(_pairs(spark, data_dir))
    return p.groupBy("_gender_key").agg(
        F.min("gender").alias("gender"),
        F.avg("salary").cast("double").alias("avg_salary"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
        F.count("salary").alias("salary_count"),
    ).drop("_gender_key")


SALARY_STATS_BY_GENDER_SQL = """
WITH pairs AS (SELECT d.gender, s.salary FROM employee_demographics d JOIN employee_salary s ON d.employee_id = s.employee_id)
SELECT min(gender) AS gender, avg(salary)::DOUBLE AS avg_salary, max(salary) AS max_salary, min(salary) AS min_salary,
       count(salary) AS salary_count
FROM pairs GROUP BY lower(strip_accents(gender))
"""


# ---------------------------------------------------------------- windows

def gender_salary_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's salary beside its gender's mean salary and a running total by employee id.

    Both are computed without sorting a whole gender in one task: the mean is a grouped aggregate
    joined back, the running total accumulates per id range (see ``bucketed_running_total``).
    """
    p = _gender_groups(_pairs(spark, data_dir)).select(
        "employee_id", "first_name", "last_name", "gender", "salary", "_gender_key")
    p = fixed_aggregate(p, ["_gender_key"], [F.avg("salary").cast("double").alias("gender_avg_salary")])
    p = bucketed_running_total(p, ["_gender_key"], "employee_id", "salary", "running_total")
    return p.select("employee_id", "first_name", "last_name", "gender", "salary", "gender_avg_salary",
                    F.col("running_total").cast("long").alias("running_total"))


GENDER_SALARY_WINDOWS_SQL = """
WITH pairs AS (SELECT d.employee_id, d.first_name, d.last_name, d.gender, s.salary, lower(strip_accents(d.gender)) AS k
               FROM employee_demographics d JOIN employee_salary s ON d.employee_id = s.employee_id)
SELECT employee_id, first_name, last_name, gender, salary,
       avg(salary) OVER (PARTITION BY k)::DOUBLE AS gender_avg_salary,
       sum(salary) OVER (PARTITION BY k ORDER BY employee_id)::BIGINT AS running_total
FROM pairs
"""


def salary_rank_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row number, rank and dense rank of salaries within each gender, highest first, NULLs last."""
    p = _gender_groups(_pairs(spark, data_dir)).select(
        "employee_id", "first_name", "last_name", "gender", "salary", "_gender_key")
    r = ranks_by_value(p, ["_gender_key"], "salary", True, "employee_id",
                       ("row_num", "salary_rank", "salary_dense_rank"))
    return r.select("employee_id", "first_name", "last_name", "gender", "salary",
                    "row_num", "salary_rank", "salary_dense_rank")


SALARY_RANK_BY_GENDER_SQL = """
WITH pairs AS (SELECT d.employee_id, d.first_name, d.last_name, d.gender, s.salary, lower(strip_accents(d.gender)) AS k
               FROM employee_demographics d JOIN employee_salary s ON d.employee_id = s.employee_id)
SELECT employee_id, first_name, last_name, gender, salary,
  row_number() OVER (PARTITION BY k ORDER BY salary DESC NULLS LAST, employee_id)::INT AS row_num,
  rank() OVER (PARTITION BY k ORDER BY salary DESC NULLS LAST)::INT AS salary_rank,
  dense_rank() OVER (PARTITION BY k ORDER BY salary DESC NULLS LAST)::INT AS salary_dense_rank
FROM pairs
"""


def third_oldest_employee(spark: SparkSession, data_dir: str, skip: int = 2) -> DataFrame:
    """Paging (``LIMIT 2, 1``): skip the ``skip`` oldest employees and return the next one."""
    return _demographics(spark, data_dir).orderBy(F.col("age").desc_nulls_last()).offset(skip).limit(1)


# ---------------------------------------------------------------- filters and scalar functions

def employee_filter_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named filters over demographics, text compared without case or accents, as one list."""
    d = _demographics(spark, data_dir)
    fn = F.col("first_name")
    filters = {
        "not_female": ci_ai("gender") != F.lit("female"),
        "male_born_after_1985": (F.col("birth_date") > F.lit("1985-01-01").cast("date")) & text_equals("gender", "male"),
        "four_letter_a": (F.char_length(fn) == 4) & (ci_ai(F.substring(fn, 1, 1)) == F.lit("a")),
        "older_than_40": F.col("age") > 40,
    }
    parts = [d.filter(cond).select(F.lit(name).alias("filter_name"), "employee_id", "first_name", "gender", "birth_date")
             for name, cond in filters.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


EMPLOYEE_FILTER_MATCHES_SQL = """
SELECT 'not_female' AS filter_name, employee_id, first_name, gender, birth_date FROM employee_demographics
  WHERE lower(strip_accents(gender)) <> 'female'
UNION ALL
SELECT 'male_born_after_1985', employee_id, first_name, gender, birth_date FROM employee_demographics
  WHERE birth_date > DATE '1985-01-01' AND lower(strip_accents(gender)) = 'male'
UNION ALL
SELECT 'four_letter_a', employee_id, first_name, gender, birth_date FROM employee_demographics
  WHERE length(first_name) = 4 AND lower(strip_accents(substr(first_name, 1, 1))) = 'a'
UNION ALL
SELECT 'older_than_40', employee_id, first_name, gender, birth_date FROM employee_demographics WHERE age > 40
"""


def employee_name_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte length, case, slices, literal replacement, concatenation and arithmetic over names."""
    d = _demographics(spark, data_dir)
    fn = F.col("first_name")
    bd = F.date_format("birth_date", "yyyy-MM-dd")
    return d.select(
        "employee_id",
        byte_length(fn).alias("name_bytes"),
        F.upper(fn).alias("name_upper"),
        F.lower(fn).alias("name_lower"),
        F.substring(fn, 2, 3).alias("name_slice"),
        F.substring(bd, 6, 2).alias("birth_month"),
        F.replace(fn, F.lit("e"), F.lit("a")).alias("name_e_to_a"),
        F.concat(fn, F.lit(" "), F.col("last_name"), F.lit(" born "), bd).alias("full_name"),
        ((F.col("age") + 10) * 10).alias("age_score"),
    )


EMPLOYEE_NAME_FUNCTIONS_SQL = """
SELECT employee_id, octet_length(encode(first_name))::INT AS name_bytes, upper(first_name) AS name_upper,
  lower(first_name) AS name_lower, substr(first_name, 2, 3) AS name_slice,
  substr(strftime(birth_date, '%Y-%m-%d'), 6, 2) AS birth_month, replace(first_name, 'e', 'a') AS name_e_to_a,
  first_name || ' ' || last_name || ' born ' || strftime(birth_date, '%Y-%m-%d') AS full_name,
  (age + 10) * 10 AS age_score
FROM employee_demographics
"""


# ---------------------------------------------------------------- constraint checks

def check_workforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of declared keys, required columns and text lengths, zero counts included.

    Each table is scanned once with conditional aggregates; the results are unpivoted to rows.
    """
    def too_long(c: str, n: int):
        return F.count_if(F.char_length(c) > n)

    def repeated(key: str):
        # rows minus distinct non-NULL ids minus NULL rows
        return F.count(F.lit(1)) - F.count_distinct(key) - F.count_if(F.col(key).isNull())

    checks = {
        "employee_demographics": (_demographics(spark, data_dir), {
            "employee_id_null": F.count_if(F.col("employee_id").isNull()),
            "employee_id_repeated": repeated("employee_id"),
            "first_name_too_long": too_long("first_name", 50),
            "last_name_too_long": too_long("last_name", 50),
            "gender_too_long": too_long("gender", 10),
        }),
        "employee_salary": (_salary(spark, data_dir), {
            "employee_id_null": F.count_if(F.col("employee_id").isNull()),
            "first_name_null": F.count_if(F.col("first_name").isNull()),
            "last_name_null": F.count_if(F.col("last_name").isNull()),
            "first_name_too_long": too_long("first_name", 50),
            "last_name_too_long": too_long("last_name", 50),
            "occupation_too_long": too_long("occupation", 50),
        }),
        "departments": (_departments(spark, data_dir), {
            "department_id_null": F.count_if(F.col("department_id").isNull()),
            "department_id_repeated": repeated("department_id"),
            "department_name_null": F.count_if(F.col("department_name").isNull()),
            "department_name_too_long": too_long("department_name", 50),
        }),
    }
    out = None
    for table, (df, aggs) in checks.items():
        counts = df.agg(*[v.cast("long").alias(k) for k, v in aggs.items()])
        rows = counts.unpivot([], list(aggs), "check_name", "violations").select(
            F.lit(table).alias("table_name"), "check_name", "violations")
        out = rows if out is None else out.unionByName(rows)
    return out
