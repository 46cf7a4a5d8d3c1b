import pytest

from tessera.plans import progress as P
from tessera.plans import star as S
from tests.compare import assert_matches_sql

CASES = [
    (P.latest_body_values, P.LATEST_BODY_VALUES_SQL),
    (P.window_start_body_values, P.WINDOW_START_BODY_VALUES_SQL),
    (P.body_change, P.BODY_CHANGE_SQL),
    (P.user_profile, P.USER_PROFILE_SQL),
    (P.body_metric_trend, P.BODY_METRIC_TREND_SQL),
    (P.body_series_range, P.BODY_SERIES_RANGE_SQL),
    (S.progress_extract, S.PROGRESS_STAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_signed_label(spark):
    from tessera.functions.text import signed_label
    df = spark.createDataFrame([(1.24,), (-0.36,), (0.02,), (-0.04,), (None,)], "x double")
    assert [r.s for r in df.select(signed_label("x").alias("s")).collect()] == ["+1.2", "-0.4", "0.0", "0.0", None]
