"""Comparison helpers for the tests."""

from __future__ import annotations

import glob
import importlib
import os

import duckdb
import numpy as np
import pandas as pd

PLAN_MODULES = ["betting", "feeds", "forecasts", "matches", "models", "ratings", "streams", "teams"]


def job(name: str):
    """The runnable job of a query, looked up by its name."""
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"matchlens.plans.{module}")
        fn = getattr(mod, f"{name}_job", None)
        if fn is not None:
            return fn
    raise KeyError(name)


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
        else:
            out[c] = s.astype(object).where(s.notna(), None)
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6) -> None:
    """Equal as multisets of rows; doubles compare within ``tol``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = _normalize(actual)
    e = _normalize(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    floats = [c for c in a.columns if a[c].dtype == "float64"]
    others = [c for c in a.columns if c not in floats]
    rounded = {c: a[c].round(6) for c in floats}
    key_a = a.assign(**rounded)
    key_e = e.assign(**{c: e[c].round(6) for c in floats})
    order = others + floats
    a_sorted = a.loc[key_a.sort_values(order, na_position="first", kind="mergesort").index].reset_index(drop=True)
    e_sorted = e.loc[key_e.sort_values(order, na_position="first", kind="mergesort").index].reset_index(drop=True)
    for c in a.columns:
        x, y = a_sorted[c], e_sorted[c]
        if c in floats:
            both_nan = x.isna() & y.isna()
            close = np.isclose(x.fillna(0), y.fillna(0), rtol=tol, atol=tol) & (x.isna() == y.isna())
            bad = ~(both_nan | close)
        else:
            bad = ~((x == y) | (x.isna() & y.isna()))
        assert not bad.any(), f"column {c} differs:\n{pd.concat([x[bad], y[bad]], axis=1).head(10)}"
