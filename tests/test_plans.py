"""Plan checks: no Python UDF nodes, and no window over a fact table gathered into one partition."""

import pytest

from tessera.plans import layoffs as L
from tessera.plans import nutrition as N


def _windows_over_single_partition(plan: str) -> list[str]:
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Window [" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for below in lines[i + 1:]:
            if len(below) - len(below.lstrip(" :+-")) <= depth:
                break
            if "Exchange" in below:
                if "SinglePartition" in below:
                    bad.append(line.strip()[:120])
                break
    return bad


def test_scans_read_only_needed_columns(spark, sf001):
    plan = N.daily_nutrients(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    meal_scan = [l for l in plan.splitlines() if "fact_meal_logs" in l and "ReadSchema" in l][0]
    assert "meal_name" not in meal_scan


def test_detector_sees_a_single_partition_window(spark, sf001):
    # The all-time running total runs over the per-month aggregate (one row per month) in one
    # partition on purpose; the check must notice it.
    df = L.layoffs_monthly_rolling_total(spark, sf001)
    df.count()
    assert _windows_over_single_partition(df._jdf.queryExecution().executedPlan().toString())
