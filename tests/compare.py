"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (decimal.Decimal, float, np.floating)):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> Counter:
    out: Counter = Counter()
    for rec in frame[columns].itertuples(index=False, name=None):
        out[tuple(_norm(v) for v in rec)] += 1
    return out


def diff(spark_rows: pd.DataFrame, sql_rows: pd.DataFrame, limit: int = 5) -> str:
    """'' when both hold the same rows (as multisets), else a short report."""
    cols = list(spark_rows.columns)
    missing_cols = [c for c in cols if c not in sql_rows.columns]
    if missing_cols:
        return f"columns missing from SQL result: {missing_cols}"
    sql_rows = sql_rows.copy()
    for c in cols:
        sample = spark_rows[c].dropna()
        if len(sample) and type(sample.iloc[0]) is dt.date:
            sql_rows[c] = [None if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v))
                           else pd.Timestamp(v).date() for v in sql_rows[c]]
    a, b = rows_of(spark_rows, cols), rows_of(sql_rows, cols)
    if a == b:
        return ""
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    lines = [f"spark rows {sum(a.values())}, sql rows {sum(b.values())}",
             f"only in spark ({len(only_a)}): {sorted(only_a, key=repr)[:limit]}",
             f"only in sql ({len(only_b)}): {sorted(only_b, key=repr)[:limit]}"]
    return "\n".join(lines)
