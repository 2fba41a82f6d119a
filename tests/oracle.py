"""Helpers that run a DuckDB statement over a table folder and compare results."""

from __future__ import annotations

import datetime
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    """Runs ``sql`` with every ``<name>.parquet`` of the folder registered as view ``name``."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _plain(v):
    if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT:
        return None
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        return str(pd.Timestamp(v))
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return float(v)
    if isinstance(v, (float, np.floating)):
        return float(v)
    return str(v)


def _normalise(df: pd.DataFrame, cols: list[str], digits: int) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in cols:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object).map(lambda v: None if pd.isna(v) else bool(v))
        elif pd.api.types.is_float_dtype(s) or pd.api.types.is_integer_dtype(s):
            vals = pd.to_numeric(s, errors="coerce").astype(float)
            out[c] = pd.Series([None if np.isnan(v) else float(f"{v:.{digits}g}") for v in vals], dtype=object)
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.Series([None if pd.isna(v) else str(pd.Timestamp(v)) for v in s], dtype=object)
        else:
            out[c] = pd.Series([_plain(v) for v in s], dtype=object)
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 9) -> None:
    """Same multiset of rows over the columns of ``expected``, floats to ``digits`` digits."""
    cols = list(expected.columns)
    missing_cols = [c for c in cols if c not in actual.columns]
    assert not missing_cols, f"missing columns {missing_cols}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if len(expected) == 0:
        return
    a = _normalise(actual, cols, digits)
    e = _normalise(expected, cols, digits)
    key = lambda frame: frame.astype(str).agg("|".join, axis=1)
    a_sorted = a.assign(_k=key(a)).sort_values("_k").drop(columns="_k").reset_index(drop=True)
    e_sorted = e.assign(_k=key(e)).sort_values("_k").drop(columns="_k").reset_index(drop=True)
    for c in cols:
        for i, (x, y) in enumerate(zip(a_sorted[c], e_sorted[c])):
            if x is None or y is None:
                assert x is None and y is None, f"{c} row {i}: {x!r} != {y!r}"
                continue
            if isinstance(x, float) and isinstance(y, float):
                assert np.isclose(x, y, rtol=1e-7, atol=1e-9), f"{c} row {i}: {x} != {y}"
            else:
                assert x == y, f"{c} row {i}: {x!r} != {y!r}"
