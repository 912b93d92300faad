"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm_value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        # Round to a number of significant digits, so engines' summation orders agree.
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.datetime):
        return pd.Timestamp(v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None))
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(pdf: pd.DataFrame, digits: int) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    out = []
    for row in pdf.itertuples(index=False):
        out.append(tuple(_norm_value(v, digits) for v in row))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, duck_con, sql: str, digits: int = 9) -> int:
    """Assert that both results hold the same multiset of rows; returns the row count."""
    left = spark_df.toPandas()
    right = duck_con.sql(sql).df()
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    a = sorted(rows_of(left, digits), key=_sort_key)
    b = sorted(rows_of(right, digits), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row:\n spark  {x}\n duckdb {y}"
    return len(a)
