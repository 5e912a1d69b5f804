"""Comparison of a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    def one(v):
        if isinstance(v, dt.datetime) and v.time() == dt.time(0):
            v = v.date()
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (v is None, "num", f"{float(v):.6f}")
        return (v is None, "other", str(v))
    return tuple(one(v) for v in row)


def _same(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.datetime) != isinstance(b, dt.datetime) and \
            isinstance(a, dt.date) and isinstance(b, dt.date):
        a = a.date() if isinstance(a, dt.datetime) else a
        b = b.date() if isinstance(b, dt.datetime) else b
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def assert_same_rows(spark_df, duck_rel, ordered: bool = False, limit_report: int = 5):
    """Assert that a Spark DataFrame and a DuckDB relation hold the same rows.

    Columns are matched by name; floats compare with a relative tolerance.
    """
    columns = spark_df.columns
    got = rows_of(spark_df.toPandas(), columns)
    want_pdf = duck_rel.df()
    assert list(want_pdf.columns) == columns, f"columns {columns} vs {list(want_pdf.columns)}"
    want = rows_of(want_pdf, columns)
    assert len(got) == len(want), f"row count {len(got)} vs expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not all(_same(a, b) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:limit_report]}"
