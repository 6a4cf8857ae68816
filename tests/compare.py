"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.6g}") if abs(v) > 1e-12 else 0.0
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def as_multiset(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _sorted_raw(rows):
    rows = [tuple(r) for r in rows]
    return sorted(rows, key=lambda r: _key(tuple(_norm(v) for v in r)))


def assert_same_rows(spark_df, duck_con, sql: str):
    """Same multiset of rows; floats equal to nine significant digits."""
    got = _sorted_raw(spark_df.collect())
    want = _sorted_raw(duck_con.execute(sql).fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: width {len(g)} != {len(w)}"
        same = all(_close(a, b) for a, b in zip(g, w))
        assert same, f"row {i}: spark {g} != oracle {w}"
