"""Row-set comparison of a Spark result with rows from DuckDB or Python.

Rows are matched after sorting on a coarse form of each value; floats (and
decimals with a fractional scale, which are derived from doubles) are then
compared with a relative tolerance, everything else exactly.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

REL_TOL = 1e-8


def _is_scaled(v) -> bool:
    return isinstance(v, decimal.Decimal) and v.is_finite() and v.as_tuple().exponent < 0


def _exact(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_exact(x) for x in v)
    if _is_scaled(v):
        return float(v)
    return v


def _is_float(v) -> bool:
    return isinstance(_exact(v), float)


def _group_key(row):
    return tuple((x is None, "" if _is_float(x) else str(_exact(x))) for x in row)


def _float_key(row):
    return tuple((x is None, _exact(x) if _is_float(x) and not math.isnan(_exact(x)) else 0.0) for x in row)


def _close(a, b) -> bool:
    a, b = _exact(a), _exact(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-12)
    return a == b


def _grouped(rows):
    groups: dict = {}
    for r in rows:
        groups.setdefault(_group_key(r), []).append(tuple(r))
    return {k: sorted(v, key=_float_key) for k, v in groups.items()}


def assert_same_rows(got, expected, columns=None):
    """Equal as multisets: exact on all non-float values, floats within a relative tolerance."""
    got, expected = list(got), list(expected)
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    g, e = _grouped(got), _grouped(expected)
    diffs = []
    for key in set(g) | set(e):
        a_rows, b_rows = g.get(key, []), e.get(key, [])
        if len(a_rows) != len(b_rows):
            diffs.append((a_rows[:1] or [None], b_rows[:1] or [None]))
            continue
        for a, b in zip(a_rows, b_rows):
            if not all(_close(x, y) for x, y in zip(a, b)):
                diffs.append(([a], [b]))
    if diffs:
        a, b = diffs[0][0][0], diffs[0][1][0]
        if a is None or b is None:
            raise AssertionError(f"{len(diffs)} groups differ; first: got {a} expected {b}")
        names = columns or range(len(a))
        detail = [(c, _exact(x), _exact(y)) for c, x, y in zip(names, a, b) if not _close(x, y)]
        raise AssertionError(f"{len(diffs)} rows differ; first: {detail}")
