"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.generic):
        return v.item()
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in pdf.astype(object).itertuples(index=False, name=None)]


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 6)
        elif isinstance(v, dt.datetime) and v == dt.datetime(v.year, v.month, v.day):
            v = v.date()
        out.append((v is not None, str(v)))
    return tuple(out)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.date) and isinstance(b, dt.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame) -> None:
    """Assert equal multisets of rows; columns are matched by name and order."""
    s = spark_df.toPandas()
    assert list(s.columns) == list(duck_pdf.columns), (list(s.columns), list(duck_pdf.columns))
    a = sorted(_rows(s), key=_sort_key)
    b = sorted(_rows(duck_pdf), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for ra, rb in zip(a, b):
        assert all(_same(x, y) for x, y in zip(ra, rb)), f"\n{ra}\n{rb}"
