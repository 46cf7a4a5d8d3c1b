import pytest

from tessera.plans import workforce as w
from tests.compare import assert_matches_sql

CASES = [
    (w.employee_salary_join, w.EMPLOYEE_SALARY_JOIN_SQL),
    (w.payroll_with_demographics, w.PAYROLL_WITH_DEMOGRAPHICS_SQL),
    (w.consecutive_id_pairs, w.CONSECUTIVE_ID_PAIRS_SQL),
    (w.employee_department_details, w.EMPLOYEE_DEPARTMENT_DETAILS_SQL),
    (w.employees_in_department, w.EMPLOYEES_IN_DEPARTMENT_SQL),
    (w.salary_vs_overall_average, w.SALARY_VS_OVERALL_AVERAGE_SQL),
    (w.young_high_earners, w.YOUNG_HIGH_EARNERS_SQL),
    (w.labelled_segments, w.LABELLED_SEGMENTS_SQL),
    (w.age_brackets, w.AGE_BRACKETS_SQL),
    (w.tiered_raise, w.TIERED_RAISE_SQL),
    (w.high_earners, w.HIGH_EARNERS_SQL),
    (w.salary_for_employee, w.SALARY_FOR_EMPLOYEE_SQL),
    (w.gender_age_stats, w.GENDER_AGE_STATS_SQL),
    (w.genders_over_average_age, w.GENDERS_OVER_AVERAGE_AGE_SQL),
    (w.manager_salaries_over_threshold, w.MANAGER_SALARIES_OVER_THRESHOLD_SQL),
    (w.average_of_group_max_age, w.AVERAGE_OF_GROUP_MAX_AGE_SQL),
    (w.salary_stats_by_gender, w.SALARY_STATS_BY_GENDER_SQL),
    (w.gender_salary_windows, w.GENDER_SALARY_WINDOWS_SQL),
    (w.salary_rank_by_gender, w.SALARY_RANK_BY_GENDER_SQL),
    (w.employee_filter_matches, w.EMPLOYEE_FILTER_MATCHES_SQL),
    (w.employee_name_functions, w.EMPLOYEE_NAME_FUNCTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_third_oldest_is_third_by_age(spark, sf001):
    out = w.third_oldest_employee(spark, sf001).collect()
    ages = sorted([r.age for r in spark.read.parquet(f"{sf001}/employee_demographics.parquet").collect()
                   if r.age is not None], reverse=True)
    assert len(out) == 1 and out[0].age == ages[2]


def test_constraints_report_every_check(spark, sf001):
    out = {(r.table_name, r.check_name): r.violations for r in w.check_workforce_constraints(spark, sf001).collect()}
    assert len(out) == 15
    assert out[("employee_demographics", "employee_id_repeated")] == 0
    assert out[("departments", "department_id_null")] == 0
    assert all(v >= 0 for v in out.values())
