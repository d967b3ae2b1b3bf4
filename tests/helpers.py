"""Comparison helpers for the tests."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["watchlist", "quote_files", "daily_prices", "tick_messages"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _plain(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: bytes(v) if isinstance(v, (bytearray, memoryview)) else v)
    return df


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], tol: float = 1e-9) -> None:
    """Equal as sets of rows keyed by ``keys``; floats within ``tol``."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _plain(actual).sort_values(keys, na_position="first").reset_index(drop=True)
    e = _plain(expected).sort_values(keys, na_position="first").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xf, yf = x.astype(float), y.astype(float)
            bad = ~(np.isclose(xf, yf, rtol=0, atol=tol) | (xf.isna() & yf.isna()))
        else:
            bad = ~((x.astype(str) == y.astype(str)) | (x.isna() & y.isna()))
        assert not bad.any(), f"{c}: {int(bad.sum())} rows differ, e.g. {x[bad].head(3).tolist()} vs {y[bad].head(3).tolist()}"
