import pytest
from tessera.plans import layoffs as L
from tessera.plans import nutrition as N
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("job,sql", [
    (L.layoffs_totals_by_stage, L.LAYOFFS_TOTALS_BY_STAGE_SQL),
    (L.layoffs_yearly_totals, L.LAYOFFS_YEARLY_TOTALS_SQL),
    (N.meal_name_audit, N.MEAL_NAME_AUDIT_SQL),
    (L.layoffs_industry_trend, L.LAYOFFS_INDUSTRY_TREND_SQL),
], ids=["stage", "yearly", "meal_names", "industry_trend"])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_cleaning_audit_is_consistent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    steps = {r.step: r.rows for r in L.layoffs_cleaning_audit(spark, data_dir).collect()}
    raw = spark.read.parquet(f"{data_dir}/layoffs_raw.parquet").count()
    assert steps["raw"] == raw
    assert steps["clean"] == L.write_clean_layoffs(spark, data_dir).count()
    assert steps["clean"] <= steps["repeats"] <= steps["raw"]
    assert steps["unimputed_industry"] <= steps["missing_industry"]
