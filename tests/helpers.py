"""Comparison helpers for query results."""

from __future__ import annotations

from datetime import date

import duckdb
import numpy as np
import pandas as pd

TABLES = ("signal_requests", "asset_catalog", "vendor_bars", "chart_payloads", "quote_payloads", "ticks")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def spark_pdf(df) -> pd.DataFrame:
    return df.toPandas()


def _normalize(pdf: pd.DataFrame, columns) -> pd.DataFrame:
    out = pdf[list(columns)].copy()
    for c in out.columns:
        s = out[c]
        if s.map(type).eq(date).any():
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("float64")
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same multiset of rows, floats equal within tolerance."""
    cols = list(expected.columns)
    assert list(actual.columns) == cols, f"columns {list(actual.columns)} != {cols}"
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = _normalize(actual, cols)
    e = _normalize(expected, cols)
    keys = []
    for c in cols:
        if pd.api.types.is_float_dtype(e[c]):
            a[f"_k_{c}"] = a[c].round(6)
            e[f"_k_{c}"] = e[c].round(6)
            keys.append(f"_k_{c}")
        else:
            keys.append(c)
    a = a.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in cols:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(y):
            xv, yv = x.to_numpy(dtype="float64"), y.to_numpy(dtype="float64")
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rtol, atol=atol) | both_nan
            bad = np.flatnonzero(~close)
            assert not len(bad), f"column {c}: {len(bad)} mismatches, first {xv[bad[0]]} vs {yv[bad[0]]}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            mism = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not mism, f"column {c}: {len(mism)} mismatches, first {xs[mism[0]]!r} vs {ys[mism[0]]!r}"
