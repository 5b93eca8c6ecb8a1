"""Run a job and its reference SQL over the same tables and compare results."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "workday_calendar", "forecast_hours", "excluded_dates", "shipped_lines", "outlier_dates",
    "loose_volume", "loose_outliers", "lines_grouped", "case_demand", "tier_forecasts",
]


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in columns:
        s = df[c]
        if pd.api.types.is_bool_dtype(s) or (s.dtype == object and s.dropna().map(type).eq(bool).all() and s.notna().any()):
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else bool(v)).astype(object)
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.astype("float64")
        elif pd.api.types.is_integer_dtype(s) or str(s.dtype).startswith(("Int", "UInt")):
            out[c] = s.astype("float64")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        else:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    cols = list(actual.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    assert len(actual) == len(expected), f"rows {len(actual)} != {len(expected)}"
    a, e = _norm(actual, cols), _norm(expected, cols)
    floats = [c for c in cols if a[c].dtype == "float64"]
    keys = [c for c in cols if c not in floats]

    def order(df):
        k = df.copy()
        for c in floats:
            k[c] = df[c].round(6)
        return df.loc[k.astype(str).sort_values(keys + floats).index].reset_index(drop=True)

    a, e = order(a), order(e)
    for c in keys:
        bad = (a[c].astype(str) != e[c].astype(str))
        assert not bad.any(), f"column {c} differs:\n{a[bad].head()}\n{e[bad].head()}"
    for c in floats:
        x, y = a[c].to_numpy(), e[c].to_numpy()
        both_nan = np.isnan(x) & np.isnan(y)
        close = np.isclose(x, y, rtol=rel, atol=1e-9) | both_nan
        assert close.all(), f"column {c} differs:\n{a[~close].head()}\n{e[~close].head()}"
