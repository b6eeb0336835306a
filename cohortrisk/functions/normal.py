"""Two-sided tail of the standard normal distribution as native Spark columns.

Spark has no ``erf``/``erfc``, and a Python UDF would move every row through
Python. The tail ``p = 2·(1 - Φ(|z|))`` is therefore written as a fixed-length fold
(``aggregate`` over ``sequence``) of column arithmetic, which keeps each
expression small however often the optimizer inlines it:

* ``|z| < 3``: the Taylor series of the normal integral (Abramowitz and Stegun
  26.2.10), ``p = 1 - g·z·t`` with ``t = Σ z^2n / (1·3·5···(2n+1))`` in Horner
  form and ``g = sqrt(2/π)·exp(-z²/2)``;
* ``|z| >= 3``: the continued fraction of Mills' ratio (A&S 26.2.14),
  ``p = g / t`` with ``t = z + 1/(z + 2/(z + 3/(z + ...)))``.

The upper branch also yields ``-log10 p`` in log space, so the significance
score stays finite (and exact to ~1e-13 relative) where ``p`` itself
underflows to zero, around ``|z| > 38``.
"""

from __future__ import annotations

import math

# Number of Horner steps of the series below the switch point.
SERIES_TERMS = 30
# Number of levels of the continued fraction above the switch point.
FRACTION_TERMS = 40
# |z| at which the continued fraction replaces the series.
SWITCH_POINT = 3.0

_SQRT_2_OVER_PI = math.sqrt(2.0 / math.pi)
_HALF_LN_2_OVER_PI = 0.5 * math.log(2.0 / math.pi)
_LN_10 = math.log(10.0)


def normal_two_sided_tail_sql(z: str) -> tuple[str, str]:
    """SQL text of ``p = 2·(1 - Φ(|z|))`` and ``logp = -log10 p`` for a column named ``z``.

    NULL in, NULL out. ``logp`` is ``0.0`` (never ``-0.0``) at ``z = 0``, and
    near it keeps its digits by starting from ``1 - p``. Each branch is evaluated
    on an argument clamped to its own range, so none can divide by zero.
    One SQL expression is parsed in a single call, which builds large plans
    much faster than composing the same expression column by column.
    """
    x = f"abs(`{z}`)"
    below = f"least({x}, {SWITCH_POINT}D)"
    above = f"greatest({x}, {SWITCH_POINT}D)"
    series = (
        f"aggregate(sequence({SERIES_TERMS}, 1, -1), 1.0D, "
        f"(t, k) -> 1.0D + {below} * {below} * t / (k * 2.0D + 1.0D))"
    )
    fraction = f"aggregate(sequence({FRACTION_TERMS}, 1, -1), {above}, (t, k) -> {above} + k / t)"
    middle = f"({_SQRT_2_OVER_PI!r}D * exp(-({below} * {below}) / 2.0D) * {below} * {series})"
    p_fraction = f"({_SQRT_2_OVER_PI!r}D * exp(-({above} * {above}) / 2.0D) / {fraction})"
    logp_fraction = f"(({above} * {above} / 2.0D + ln({fraction}) - {_HALF_LN_2_OVER_PI!r}D) / {_LN_10!r}D)"
    p = f"CASE WHEN {x} IS NULL THEN CAST(NULL AS DOUBLE) WHEN {x} < {SWITCH_POINT}D THEN 1.0D - {middle} ELSE {p_fraction} END"
    logp = (
        f"CASE WHEN {x} IS NULL THEN CAST(NULL AS DOUBLE) "
        f"WHEN {x} < {SWITCH_POINT}D THEN (0.0D - log1p(0.0D - {middle})) / {_LN_10!r}D ELSE {logp_fraction} END"
    )
    return p, logp
