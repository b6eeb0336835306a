"""Selections on the effect-versus-significance plot and the listings behind them.

A rectangle (brush) selects strata of one comparison arm; a point (hover)
finds the comparisons near it. Listings then show the comparison rows of
every arm, or the raw event records, of the selected strata.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.functions.formatting import label
from cohortrisk.operators.sizing import size_checked_broadcast
from cohortrisk.sources.roles import col, require_columns

# Largest selection joined to an event table by broadcast; a larger one is
# joined by a shuffle on the stratum, which adaptive execution splits when
# one stratum is hot.
BROADCAST_SELECTION_ROWS = 100_000


def select_region(
    stats: DataFrame,
    xmin: float,
    xmax: float,
    ymin: float,
    ymax: float,
    comp_grp: str,
    x: str = "estimate",
    y: str = "logp",
) -> DataFrame:
    """Distinct strata of one comparison arm inside a closed rectangle.

    Bounds are inclusive; a NULL coordinate is never inside and an infinite
    one is outside any finite bound.
    """
    inside = (
        (F.col("comp_grp") == F.lit(comp_grp))
        & F.col(x).between(F.lit(float(xmin)), F.lit(float(xmax)))
        & F.col(y).between(F.lit(float(ymin)), F.lit(float(ymax)))
    )
    return stats.where(inside).select("strata").distinct()


def nearest_points(
    stats: DataFrame,
    x0: float,
    y0: float,
    x_scale: float,
    y_scale: float,
    radius: float,
    comp_grp: str,
    x: str = "estimate",
    y: str = "logp",
) -> DataFrame:
    """Comparisons of one arm within ``radius`` of (x0, y0), nearest first.

    Distance is ``sqrt(((x - x0)·x_scale)² + ((y - y0)·y_scale)²)``, the
    scales turning data units into display units. Rows with an infinite or
    NULL coordinate are never near. ``rank`` orders by distance, then stratum.
    """
    finite = (
        F.col(x).isNotNull()
        & F.col(y).isNotNull()
        & ~F.col(x).isin(float("inf"), float("-inf"))
        & ~F.col(y).isin(float("inf"), float("-inf"))
        & ~F.isnan(F.col(x))
        & ~F.isnan(F.col(y))
    )
    dist = F.sqrt(
        F.pow((F.col(x) - F.lit(float(x0))) * F.lit(float(x_scale)), 2)
        + F.pow((F.col(y) - F.lit(float(y0))) * F.lit(float(y_scale)), 2)
    )
    near = (
        stats.where((F.col("comp_grp") == F.lit(comp_grp)) & finite)
        .withColumn("distance", dist)
        .where(F.col("distance") <= F.lit(float(radius)))
    )
    w = Window.partitionBy("comp_grp").orderBy("distance", "strata")
    return near.select(
        "comp_grp", "strata", x, y, "distance", F.row_number().over(w).alias("rank"), "tooltip"
    )


def nearest_point_details(near: DataFrame) -> DataFrame:
    """One row: the number of near points and their descriptions in rank order.

    Descriptions are joined with ``<hr>``; ``details`` is NULL when nothing is
    near. The list holds only points within the hover radius.
    """
    ordered = F.array_sort(F.collect_list(F.struct("rank", "tooltip")))
    return near.agg(
        F.count(F.lit(1)).alias("n_points"),
        F.when(F.count(F.lit(1)) > 0, F.array_join(F.transform(ordered, lambda s: s["tooltip"]), "<hr>")).alias(
            "details"
        ),
    )


def _selection_frame(selection, name: str = "strata") -> DataFrame | list:
    if isinstance(selection, DataFrame):
        return selection.select(F.col(selection.columns[0]).alias(name)).distinct()
    if isinstance(selection, str):
        return [selection]
    return list(selection)


def rows_in_strata(table: DataFrame, selection, strata_col: str, large: bool = True) -> DataFrame:
    """Rows of ``table`` whose ``strata_col`` equals a selected stratum.

    ``selection`` is a list of strata (pushed to the scan as an ``IN``
    filter) or a DataFrame whose first column holds strata (a semi join); a
    numeric column matches strata as comparisons write them.
    Rows keep every column and repeats; a NULL stratum never matches.

    When ``table`` is large (a raw event table), a selection DataFrame is
    materialised and broadcast below a row bound, so the table is never
    shuffled on the stratum, whose hottest value may hold a third of all
    rows. A small ``table`` is semi-joined directly.
    """
    require_columns(table, [strata_col], "listed")
    chosen = _selection_frame(selection)
    if isinstance(chosen, list):
        if not chosen:
            return table.where(F.lit(False))
        return table.where(col(strata_col).isin(chosen))
    if large:
        chosen = size_checked_broadcast(chosen, BROADCAST_SELECTION_ROWS)
    return table.join(chosen, label(table[strata_col], table.schema[strata_col].dataType) == chosen["strata"], "left_semi")


def event_listing(events: DataFrame, selection, strata_col: str = "AEBODSYS") -> DataFrame:
    """Every raw event record in the selected strata, all columns, repeats kept."""
    return rows_in_strata(events, selection, strata_col, large=True)


def comparison_listing(stats: DataFrame, selection) -> DataFrame:
    """Comparison rows of every arm in the selected strata, without descriptions."""
    listed = rows_in_strata(stats, selection, "strata", large=False)
    return listed.drop("tooltip") if "tooltip" in listed.columns else listed


def selection_summary(listing: DataFrame, selection) -> DataFrame:
    """Header of a listing: one row with ``n_rows``, ``n_strata`` and ``stratum``.

    ``stratum`` names the selected stratum when exactly one is selected. The
    listing and the selection are stacked and reduced by one global
    aggregate, which always yields exactly one row (0, 0, NULL when empty).
    """
    chosen = _selection_frame(selection)
    spark = listing.sparkSession
    if isinstance(chosen, list):
        chosen = spark.createDataFrame([(s,) for s in dict.fromkeys(chosen)], "strata string")
    stacked = listing.select(F.lit(True).alias("_listed"), F.lit(None).cast("string").alias("_stratum")).unionByName(
        chosen.select(F.lit(False).alias("_listed"), F.col("strata").cast("string").alias("_stratum"))
    )
    n_strata = F.count(F.when(~F.col("_listed"), F.lit(1)))
    return stacked.agg(
        F.count(F.when(F.col("_listed"), F.lit(1))).alias("n_rows"),
        n_strata.alias("n_strata"),
        F.when(n_strata == 1, F.max("_stratum")).alias("stratum"),
    )
