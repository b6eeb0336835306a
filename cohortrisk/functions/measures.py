"""Risk ratio and risk difference of a 2×2 table, with their test p-values.

Counts per row: ``a`` subjects with the event in the comparison arm, ``b`` in
the reference arm, ``n1`` and ``n0`` the arm sizes, ``m = a + b`` and
``T = n1 + n0``.

* Risk ratio ``(a/n1) / (b/n0)``, tested with the Mantel-Haenszel statistic
  ``z = (a·n0 - b·n1)/T / sqrt(m·(T-m)·n1·n0 / (T²·(T-1)))``. It is defined when
  ``a`` or ``b`` is zero; ``b = 0 < a`` gives an infinite ratio.
* Risk difference ``a/n1 - b/n0``, tested with the unpooled Wald statistic
  ``z = RD / sqrt(a·(n1-a)/n1³ + b·(n0-b)/n0³)``.

Both report ``p = 2·(1 - Φ(|z|))`` without continuity correction. A zero
variance gives a NULL p-value when the statistic's numerator is zero and a
p-value of 0 (score +Infinity) otherwise. Counts are cast to double before any
product, so no long overflow can occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.normal import normal_two_sided_tail_sql

RISK_RATIO = "Risk Ratio"
RISK_DIFFERENCE = "Risk Difference"

# Accepted spellings of each measure.
MEASURE_NAMES = {
    "RR": RISK_RATIO,
    "Risk Ratio": RISK_RATIO,
    "RD": RISK_DIFFERENCE,
    "Risk Difference": RISK_DIFFERENCE,
}

INFINITY = float("inf")


def resolve_measure(stat: str) -> str:
    """Canonical measure name, or ``ValueError`` for an unsupported one."""
    try:
        return MEASURE_NAMES[stat]
    except (KeyError, TypeError):
        raise ValueError(
            f"unsupported measure {stat!r}; use one of {sorted(MEASURE_NAMES)}"
        ) from None


def default_effect_cutoff(measure: str) -> float:
    """Estimate at which a comparison counts as no effect: 1 for RR, 0 for RD."""
    return 0.0 if resolve_measure(measure) == RISK_DIFFERENCE else 1.0


def _positive(x: str) -> str:
    return f"CASE WHEN {x} > 0 THEN {x} END"


def with_normal_test(df: DataFrame, numerator: str, variance: str) -> DataFrame:
    """Add ``pvalue`` and ``logp`` of ``z = numerator / sqrt(variance)``, both SQL text.

    Both are NULL where the variance isn't positive.
    """
    staged = df.withColumn("_variance", F.expr(variance)).withColumn("_z", F.expr(f"({numerator}) / sqrt({_positive('_variance')})"))
    pvalue, logp = normal_two_sided_tail_sql("_z")
    return staged.withColumns({"pvalue": F.expr(pvalue), "logp": F.expr(logp)}).drop("_variance", "_z")


def with_measure(
    df: DataFrame,
    measure: str,
    a: str = "eventN_comparison",
    b: str = "eventN_ref",
    n1: str = "N_comparison",
    n0: str = "N_ref",
) -> DataFrame:
    """Add ``estimate``, ``pvalue`` and ``logp`` (``-log10 pvalue``) to ``df``.

    The expressions are SQL text parsed once each; ``_z`` is projected on
    its own so the optimizer keeps one copy of it under the p-value folds.
    """
    measure = resolve_measure(measure)
    da, db = f"CAST(`{a}` AS DOUBLE)", f"CAST(`{b}` AS DOUBLE)"
    dn1, dn0 = f"CAST(`{n1}` AS DOUBLE)", f"CAST(`{n0}` AS DOUBLE)"

    if measure == RISK_RATIO:
        m = f"({da} + {db})"
        t = f"({dn1} + {dn0})"
        numerator = f"({da} * {dn0} - {db} * {dn1}) / {_positive(t)}"
        variance = f"{m} * ({t} - {m}) * {dn1} * {dn0} / {_positive(f'{t} * {t} * ({t} - 1.0D)')}"
        estimate = (
            f"CASE WHEN {db} = 0 AND {da} > 0 THEN CAST('Infinity' AS DOUBLE) "
            f"WHEN {db} = 0 THEN CAST(NULL AS DOUBLE) "
            f"ELSE ({da} / {_positive(dn1)}) / ({db} / {_positive(dn0)}) END"
        )
    else:
        estimate = f"{da} / {_positive(dn1)} - {db} / {_positive(dn0)}"
        numerator = estimate
        variance = (
            f"{da} * ({dn1} - {da}) / {_positive(f'{dn1} * {dn1} * {dn1}')} + "
            f"{db} * ({dn0} - {db}) / {_positive(f'{dn0} * {dn0} * {dn0}')}"
        )

    staged = df.withColumns(
        {"estimate": F.expr(estimate), "_numerator": F.expr(numerator), "_variance": F.expr(variance)}
    ).withColumn("_z", F.expr(f"_numerator / sqrt({_positive('_variance')})"))
    p_tail, logp_tail = normal_two_sided_tail_sql("_z")
    pvalue = (
        f"CASE WHEN _variance > 0 THEN {p_tail} "
        "WHEN _variance <= 0 AND _numerator != 0 THEN 0.0D ELSE CAST(NULL AS DOUBLE) END"
    )
    logp = (
        f"CASE WHEN _variance > 0 THEN {logp_tail} "
        "WHEN _variance <= 0 AND _numerator != 0 THEN CAST('Infinity' AS DOUBLE) ELSE CAST(NULL AS DOUBLE) END"
    )
    return staged.withColumns({"pvalue": F.expr(pvalue), "logp": F.expr(logp)}).drop(
        "_numerator", "_variance", "_z"
    )
