"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime
import math

REL_TOL = 1e-9
ABS_TOL = 1e-12


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "inf" if math.isinf(v) else f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(actual, expected, limit: int = 5) -> list[str]:
    """Differences between two row multisets; empty when they match."""
    act = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    problems = []
    if len(act) != len(exp):
        problems.append(f"row counts differ: {len(act)} vs {len(exp)}")
        act_set = {tuple(map(str, r)) for r in act}
        exp_set = {tuple(map(str, r)) for r in exp}
        problems += [f"only actual: {r}" for r in list(act_set - exp_set)[:limit]]
        problems += [f"only expected: {r}" for r in list(exp_set - act_set)[:limit]]
        return problems
    for ra, re in zip(act, exp):
        if len(ra) != len(re) or not all(_same(x, y) for x, y in zip(ra, re)):
            problems.append(f"{ra} != {re}")
            if len(problems) >= limit:
                break
    return problems
