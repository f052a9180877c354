"""Helpers to compare Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "trade_lines", "trade_flows", "gdp_series", "population_series", "revenue_elasticity",
    "country_geo", "tariff_rates", "substitution_elasticity",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(root: str, sql: str) -> pd.DataFrame:
    return duck(root).execute(sql).fetchdf()


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.9e}")
    return (1, str(v))


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(None if (x is None or (isinstance(x, float) and math.isnan(x)) or x is pd.NaT or x is pd.NA) else x for x in r)
            for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def _same(a, b, rtol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=1e-9)
    if hasattr(a, "item"):
        a = a.item()
    if hasattr(b, "item"):
        b = b.item()
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Multiset equality of two frames with the same columns, floats within ``rtol``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    ra, re_ = _rows(actual.astype(object)), _rows(expected.astype(object))
    for i, (x, y) in enumerate(zip(ra, re_)):
        bad = [c for c, u, v in zip(actual.columns, x, y) if not _same(u, v, rtol)]
        assert not bad, f"row {i} differs in {bad}: {x} != {y}"


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)
