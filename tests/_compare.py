"""Order-insensitive comparison of query results with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math
import numbers

import pandas as pd


def _norm(v):
    """A comparable, sortable form: (kind, value). Numbers compare as floats."""
    if v is None or v is pd.NaT:
        return (0, "")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        if v.time() == dt.time(0):
            return (3, v.date().isoformat())
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, bool):
        return (4, str(v))
    if isinstance(v, numbers.Number):
        f = float(v)
        if math.isnan(f):
            return (1, "nan")
        return (2, f)
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    return (4, str(v))


def _sort_key(row):
    return tuple((k, round(v, 3) if k == 2 else v) for k, v in row)


def _rows(df: pd.DataFrame, cols):
    return [tuple(_norm(v) for v in rec) for rec in df[cols].astype(object).itertuples(index=False, name=None)]


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def to_pandas(df) -> pd.DataFrame:
    """Collect a Spark DataFrame keeping NULL integers as None (``toPandas`` makes them NaN)."""
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)


def duck_rows(con, query: str) -> pd.DataFrame:
    """Run a DuckDB query keeping NULL and NaN apart (``.df()`` turns NULL doubles into NaN)."""
    cur = con.execute(query)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols, dtype=object)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ignore=(), ordered: bool = False) -> None:
    """Assert equal columns and equal rows as multisets (or in order)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = [c for c in actual.columns if c not in ignore]
    a, e = _rows(actual, cols), _rows(expected, cols)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
