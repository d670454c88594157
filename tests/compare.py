"""Order-insensitive comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if hasattr(v, "is_integer") and not isinstance(v, int):  # Decimal
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return [tuple(r) for r in df.select(*cols).collect()], cols


def assert_same_rows(df, con, sql, drop=()):
    """The Spark DataFrame (minus ``drop`` columns) and the DuckDB statement
    return the same multiset of rows with the same column names."""
    got, cols = spark_rows(df, drop)
    rel = con.sql(sql)
    expected_cols = [c for c in rel.columns if c not in drop]
    assert expected_cols == cols, f"columns differ: {expected_cols} vs {cols}"
    want = rel.project(", ".join(f'"{c}"' for c in cols)).fetchall()
    g, w = normalize(got), normalize(want)
    if g != w:
        extra = list((g - w).items())[:5]
        missing = list((w - g).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; extra {extra}; missing {missing}")
