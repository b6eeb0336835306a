"""Column expressions: the normal tail, risk measures and row descriptions."""

from cohortrisk.functions.formatting import label, row_description, two_decimals
from cohortrisk.functions.measures import (
    RISK_DIFFERENCE,
    RISK_RATIO,
    default_effect_cutoff,
    resolve_measure,
    with_measure,
    with_normal_test,
)
from cohortrisk.functions.normal import normal_two_sided_tail_sql

__all__ = [
    "RISK_DIFFERENCE",
    "RISK_RATIO",
    "default_effect_cutoff",
    "label",
    "normal_two_sided_tail_sql",
    "resolve_measure",
    "row_description",
    "two_decimals",
    "with_measure",
    "with_normal_test",
]
