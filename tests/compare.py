"""Helpers that compare a Spark result with a pandas or DuckDB result."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("responses", "waves", "margins", "frame_units", "areas", "selection_factors", "coefficients")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def _normalise(df: pd.DataFrame, digits: int) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64")
        elif s.dtype == object and len(s.dropna()) and isinstance(s.dropna().iloc[0], dt.datetime):
            out[c] = s.map(lambda v: None if v is None else int(v.replace(tzinfo=dt.timezone.utc).timestamp() * 1e6)
                           if v.tzinfo is None else int(v.timestamp() * 1e6))
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.round(digits)
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
    return out


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, digits: int = 6) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = _normalise(got, digits)
    w = _normalise(want, digits)
    cols = list(g.columns)
    g = g.sort_values(cols, na_position="first").reset_index(drop=True)
    w = w.sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        a, b = g[c].to_numpy(dtype=object), w[c].to_numpy(dtype=object)
        for i, (x, y) in enumerate(zip(a, b)):
            xn = x is None or (isinstance(x, float) and np.isnan(x)) or x is pd.NA
            yn = y is None or (isinstance(y, float) and np.isnan(y)) or y is pd.NA
            if xn and yn:
                continue
            if isinstance(x, (float, np.floating)) or isinstance(y, (float, np.floating)):
                assert not xn and not yn and abs(float(x) - float(y)) <= 1.5 * 10 ** -digits, (c, i, x, y)
            else:
                assert x == y, (c, i, x, y)
