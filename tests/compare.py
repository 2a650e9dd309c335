"""Order-insensitive comparison of a Spark result with a pandas result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return None if isinstance(v, float) and math.isnan(v) else float(v)
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat() + " 00:00:00.000000"
    if v is pd.NaT:
        return None
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else (str(type(v)), str(v)))
                 if v is not None else (True, "") for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same columns (by name), same number of rows, same values in some order."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a = sorted(_rows(got, cols), key=_key)
    b = sorted(_rows(expected, cols), key=_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, ra, rb)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, ra, rb)
            elif isinstance(x, bool) or isinstance(y, bool):
                assert (None if x is None else bool(x)) == (None if y is None else bool(y)), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
