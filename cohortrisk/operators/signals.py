"""Signal classification, emphasis and the effect-versus-significance point table."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.functions.measures import RISK_DIFFERENCE

# Fill colours of downward, upward and non-signals, in that order.
DEFAULT_FILL = ("sienna2", "skyblue2", "grey")
# Emphasis of highlighted and other points.
HIGHLIGHT_ALPHA = 1.0
BASE_ALPHA = 0.7
# Point sizes span this range, by area.
SIZE_RANGE = (2.0, 12.0)


def _effect_cutoff(ecutoff: float | None):
    if ecutoff is not None:
        return F.lit(float(ecutoff))
    return F.when(F.col("stat") == F.lit(RISK_DIFFERENCE), F.lit(0.0)).otherwise(F.lit(1.0))


def classify(stats: DataFrame, pcutoff: float = 0.05, ecutoff: float | None = None, p_col: str = "pvalue") -> DataFrame:
    """Add ``diffexp``: ``UP``/``DOWN`` for significant effects, else ``NO``.

    Significant means that ``p_col`` is below ``pcutoff``; the direction compares the
    estimate with ``ecutoff``, which defaults per row to 0 for a risk
    difference and 1 for a risk ratio. A NULL p-value is ``NO``.
    """
    cut = _effect_cutoff(ecutoff)
    significant = F.col(p_col) < F.lit(float(pcutoff))
    return stats.withColumn(
        "diffexp",
        F.when(significant & (F.col("estimate") >= cut), F.lit("UP"))
        .when(significant & (F.col("estimate") < cut), F.lit("DOWN"))
        .otherwise(F.lit("NO")),
    )


def adjust_pvalues(stats: DataFrame, within: str = "comp_grp") -> DataFrame:
    """Add ``adj_pvalue``, the Benjamini-Hochberg adjustment among the rows of each ``within``.

    Calling all rows below a cutoff signals then keeps the expected share of
    chance findings among them below that cutoff. NULL p-values stay NULL and
    don't count as tests.
    """
    tested = F.col("pvalue").isNotNull()
    ascending = Window.partitionBy(within, tested).orderBy("pvalue")
    raised = stats.withColumn("_raised", F.count("pvalue").over(Window.partitionBy(within)) * F.col("pvalue") / F.row_number().over(ascending))
    # a range frame takes in rows of equal p-value, so they get equal results
    least = F.min("_raised").over(Window.partitionBy(within).orderBy(F.desc("pvalue")).rangeBetween(Window.unboundedPreceding, 0))
    return raised.withColumn("adj_pvalue", F.when(tested, least)).drop("_raised")


def highlight(stats: DataFrame, highlights) -> DataFrame:
    """Add ``alpha``: 1.0 for rows whose stratum is highlighted, 0.7 otherwise.

    ``highlights`` is a list of strata or a one-column DataFrame of strata
    (such as a brushed selection). No row is added or removed: a DataFrame
    selection is de-duplicated and left-joined.
    """
    if highlights is None:
        return stats.withColumn("alpha", F.lit(BASE_ALPHA))
    if isinstance(highlights, DataFrame):
        marks = highlights.select(F.col(highlights.columns[0]).alias("_hl")).distinct()
        joined = stats.join(marks, stats["strata"] == marks["_hl"], "left")
        return joined.withColumn(
            "alpha", F.when(F.col("_hl").isNotNull(), F.lit(HIGHLIGHT_ALPHA)).otherwise(F.lit(BASE_ALPHA))
        ).drop("_hl")
    values = list(highlights) if isinstance(highlights, Iterable) and not isinstance(highlights, str) else [highlights]
    return stats.withColumn(
        "alpha",
        F.when(F.col("strata").isin(values), F.lit(HIGHLIGHT_ALPHA)).otherwise(F.lit(BASE_ALPHA)),
    )


def point_table(
    stats: DataFrame,
    highlights=None,
    pcutoff: float = 0.05,
    ecutoff: float | None = None,
    fill: tuple[str, str, str] = DEFAULT_FILL,
) -> DataFrame:
    """Points of the effect-versus-significance plot, one per comparison row.

    x is ``estimate``, y is ``logp`` and the panel is ``comp_grp``. Adds the
    class (``diffexp``), its ``fill``, emphasis (``alpha``), ``size`` scaled by
    area from ``eventN_total`` over the whole table into 2..12, and the two
    threshold lines ``p_line = -log10(pcutoff)`` and ``e_line``.

    The size range comes from one scalar subquery (min and max of
    ``eventN_total``), which Spark evaluates once and inlines as a literal;
    no row is gathered in one place.
    """
    lo_fill, up_fill, no_fill = fill
    classified = classify(stats, pcutoff, ecutoff)
    bounds = stats.select(F.struct(F.min("eventN_total").alias("lo"), F.max("eventN_total").alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    span = hi - lo
    fraction = F.when(span > 0, (F.col("eventN_total") - lo) / F.when(span > 0, span)).otherwise(F.lit(0.5))
    low, high = SIZE_RANGE
    e_line = _effect_cutoff(ecutoff)
    return highlight(classified, highlights).select(
        "comp_grp",
        "strata",
        "estimate",
        "logp",
        "pvalue",
        "eventN_total",
        "diffexp",
        F.when(F.col("diffexp") == "UP", F.lit(up_fill))
        .when(F.col("diffexp") == "DOWN", F.lit(lo_fill))
        .otherwise(F.lit(no_fill))
        .alias("fill"),
        "alpha",
        (F.lit(low) + F.lit(high - low) * F.sqrt(fraction.cast("double"))).alias("size"),
        F.lit(-math.log10(pcutoff)).alias("p_line"),
        e_line.alias("e_line"),
    )
