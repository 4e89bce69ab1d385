"""Comparison helpers for the tests."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["gen_points", "load_points", "countries", "control_areas", "market_documents", "psr_types"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def _norm(col: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(col):
        c = col
        if getattr(c.dt, "tz", None) is not None:
            c = c.dt.tz_convert("UTC").dt.tz_localize(None)
        return c.astype("datetime64[us]")
    return col


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                     rtol: float = 1e-9, atol: float = 1e-6) -> None:
    """Same rows by key; floats within tolerance, nulls in the same places."""
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.copy()
    e = expected[list(actual.columns)].copy()
    for c in a.columns:
        a[c], e[c] = _norm(a[c]), _norm(e[c])
    a = a.sort_values(key).reset_index(drop=True)
    e = e.sort_values(key).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            assert np.array_equal(np.isnan(xv), np.isnan(yv)), f"null pattern differs in {c}"
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"{c}: {int((~ok).sum())} values differ, e.g. {xv[~ok][:3]} vs {yv[~ok][:3]}"
        else:
            xs, ys = x.astype(object).where(x.notna(), None), y.astype(object).where(y.notna(), None)
            bad = [(i, p, q) for i, (p, q) in enumerate(zip(xs, ys)) if p != q and not (pd.isna(p) and pd.isna(q))]
            assert not bad, f"{c}: {len(bad)} values differ, e.g. {bad[:3]}"
