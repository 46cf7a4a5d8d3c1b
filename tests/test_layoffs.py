import pytest

from tessera.plans import layoffs as L
from tests.compare import assert_matches_sql

CASES = [
    (L.layoffs_duplicate_groups, L.LAYOFFS_DUPLICATE_GROUPS_SQL),
    (L.layoffs_industry_candidates, L.LAYOFFS_INDUSTRY_CANDIDATES_SQL),
    (L.layoffs_value_audit, L.LAYOFFS_VALUE_AUDIT_SQL),
    (L.layoffs_full_shutdowns, L.LAYOFFS_FULL_SHUTDOWNS_SQL),
    (L.layoffs_totals_by_company, L.LAYOFFS_TOTALS_BY_COMPANY_SQL),
    (L.layoffs_totals_by_industry, L.LAYOFFS_TOTALS_BY_INDUSTRY_SQL),
    (L.layoffs_totals_by_country, L.LAYOFFS_TOTALS_BY_COUNTRY_SQL),
    (L.layoffs_monthly_rolling_total, L.LAYOFFS_MONTHLY_ROLLING_TOTAL_SQL),
    (L.layoffs_yearly_company_totals, L.LAYOFFS_YEARLY_COMPANY_TOTALS_SQL),
    (L.layoffs_top_companies_per_year, L.LAYOFFS_TOP_COMPANIES_PER_YEAR_SQL),
    (L.layoffs_extremes, L.LAYOFFS_EXTREMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_clean_job_writes_new_table(spark, request, which):
    data_dir = request.getfixturevalue(which)
    out = L.write_clean_layoffs(spark, data_dir)
    assert_matches_sql(out, data_dir, L.CLEAN_LAYOFFS_SQL + "SELECT * FROM clean")
    assert out.inputFiles() and all("layoffs_raw" not in f for f in out.inputFiles())
