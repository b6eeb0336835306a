"""Readable row descriptions of comparisons, built from native string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, FractionalType, StringType


def two_decimals(x: Column) -> Column:
    """Number rounded to two decimals, fixed point, no trailing zeros or point.

    The exact binary value is rounded, halves to even (``0.125`` gives
    ``0.12``); ``-0`` prints as ``0``, +Infinity as ``Inf``, -Infinity as
    ``-Inf`` and NULL or NaN as ``NaN``.
    """
    text = F.regexp_replace(F.call_function("format_number", x, F.lit("0.##")), "^-0$", "0")
    return (
        F.when(x.isNull() | F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(float("inf")), F.lit("Inf"))
        .when(x == F.lit(float("-inf")), F.lit("-Inf"))
        .otherwise(text)
    )


def label(value: Column, kind: DataType) -> Column:
    """An arm or stratum of any type as text; a whole number has no decimals."""
    if isinstance(kind, StringType):
        return value
    text = value.cast("string")
    if isinstance(kind, FractionalType):
        whole = F.abs(value) < F.lit(1e15) if not isinstance(kind, DecimalType) else F.lit(True)
        return F.when(whole & (value == F.floor(value)), F.floor(value).cast("string")).otherwise(text)
    return text


def two_decimals_sql(name: str) -> str:
    """SQL text of :func:`two_decimals` for the column ``name``."""
    x = f"`{name}`"
    return (
        f"CASE WHEN {x} IS NULL OR isnan({x}) THEN 'NaN' "
        f"WHEN {x} = CAST('Infinity' AS DOUBLE) THEN 'Inf' "
        f"WHEN {x} = CAST('-Infinity' AS DOUBLE) THEN '-Inf' "
        f"ELSE regexp_replace(format_number({x}, '0.##'), '^-0$', '0') END"
    )


def row_description(corrected: bool = False) -> Column:
    """Description of a comparison row in the comparison-table columns.

    By default the label reads ``Risk Ratio`` whatever the measure, and both
    arms' counts are shown over ``eventN_total``, as the screening display has
    always shown them. ``corrected=True`` names the actual measure (``stat``)
    and shows each arm's count over its arm size.
    """
    label = "stat" if corrected else "'Risk Ratio'"
    ref_den = "N_ref" if corrected else "eventN_total"
    comp_den = "N_comparison" if corrected else "eventN_total"
    return F.expr(
        "concat('Group:  ', strata, '<br/>', "
        f"{label}, ': ', {two_decimals_sql('estimate')}, '<br/>', "
        f"'P Value: ', {two_decimals_sql('pvalue')}, '<br/>', "
        "CAST(ref_grp AS STRING), ': ', CAST(eventN_ref AS STRING), '/', "
        f"CAST({ref_den} AS STRING), '<br/>', "
        "CAST(comp_grp AS STRING), ': ', CAST(eventN_comparison AS STRING), '/', "
        f"CAST({comp_den} AS STRING), '<br/>')"
    )
