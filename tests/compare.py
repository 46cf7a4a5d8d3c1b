"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same Parquet tables.

Rows are grouped by their exact (non-floating) fields; floating fields are compared with a relative
tolerance, so last-digit differences in summation order do not count as mismatches.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import duckdb

from tests.conftest import TABLES

REL_TOL = 1e-7
ABS_TOL = 1e-6


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _split(row):
    exact, floats = [], []
    for v in row:
        if isinstance(v, float):
            exact.append("<f>")
            floats.append(v)
        elif isinstance(v, dt.datetime):
            exact.append(v.replace(tzinfo=None))
        else:
            exact.append(v)
    return tuple(exact), tuple(floats)


def _close(a: float, b: float) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)


def _grouped(rows):
    g = defaultdict(list)
    for r in rows:
        e, f = _split(r)
        g[e].append(f)
    return g


def _sort_key(fs):
    return tuple((-1e308 if x is None else (1e308 if math.isnan(x) else round(x, 4))) for x in fs)


def compare_rows(got_rows, expected_rows):
    """Return a description of the first differences, or '' when the row multisets agree."""
    got, exp = _grouped(got_rows), _grouped(expected_rows)
    problems = []
    for key in set(got) | set(exp):
        a, b = sorted(got.get(key, []), key=_sort_key), sorted(exp.get(key, []), key=_sort_key)
        if len(a) != len(b):
            problems.append(f"{key}: {len(a)} rows vs {len(b)} expected")
        elif not all(all(_close(x, y) for x, y in zip(fa, fb)) for fa, fb in zip(a, b)):
            problems.append(f"{key}: {a[:3]} vs {b[:3]}")
        if len(problems) >= 5:
            break
    return "; ".join(problems)


def assert_matches_sql_with(df, data_dir: str, sql: str, extra: dict | None = None):
    """Compare ``df`` with DuckDB ``sql``; ``extra`` adds views made from Spark frames (``name -> DataFrame``)."""
    con = duck(data_dir)
    for name, frame in (extra or {}).items():
        con.register(f"_{name}_arrow", frame.toArrow())
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM _{name}_arrow")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = res.fetchall()
    assert df.columns == cols, (df.columns, cols)
    diff = compare_rows([tuple(r) for r in df.collect()], expected)
    assert not diff, diff


def assert_matches_sql(df, data_dir: str, sql: str):
    assert_matches_sql_with(df, data_dir, sql, None)
