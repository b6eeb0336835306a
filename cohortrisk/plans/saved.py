"""A saved list of comparisons, run together over one read of the tables."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, fields
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.formatting import label
from cohortrisk.functions.measures import resolve_measure
from cohortrisk.operators.incidence import comparison_pairs, contingency_from_incidence
from cohortrisk.operators.selection import event_listing
from cohortrisk.operators.signals import classify
from cohortrisk.plans.compare import finish_comparison
from cohortrisk.sources.roles import check_stratum, col, require_columns
from cohortrisk.sources.sinks import stage_table, write_table


@dataclass(frozen=True)
class SavedComparison:
    """Settings of one comparison: which columns to use and what to compare."""

    name: str
    reference: str | int | float = "Placebo"
    comparison: str | int | float | None = None  # one arm, or every other one
    strata_col: str = "AEBODSYS"
    measure: str = "Risk Ratio"
    id_col: str = "USUBJID"
    arm_col: str = "ARM"


def load_settings(text: str) -> list[SavedComparison]:
    """Settings from JSON: a list of objects with the fields of :class:`SavedComparison`."""
    known = {f.name for f in fields(SavedComparison)}
    runs = []
    for entry in json.loads(text):
        if wrong := set(entry) - known:
            raise ValueError(f"unknown setting(s) {sorted(wrong)}; use {sorted(known)}")
        runs.append(SavedComparison(**entry))
    return runs


def check_settings(subjects: DataFrame, events: DataFrame, runs: Sequence[SavedComparison]) -> None:
    """Raise ``ValueError`` for settings that can't run, before any work starts."""
    names = [r.name for r in runs]
    if not names or len(set(names)) < len(names):
        raise ValueError(f"each comparison needs a name of its own; got {names}")
    for run in runs:
        resolve_measure(run.measure)
        check_stratum(run.strata_col, run.id_col, run.arm_col)
        require_columns(subjects, [run.id_col, run.arm_col], "subject")
        require_columns(events, [run.id_col, run.strata_col], "event")


def compare_saved(subjects: DataFrame, events: DataFrame, runs: Sequence[SavedComparison]) -> DataFrame:
    """The comparison table of every run, with its name in front as ``run``.

    Every event becomes one small row per run, so the event table is read once
    however many runs there are. Rows of different runs never meet: the run is part
    of every key. Arms and strata are compared as text that tells different values
    of any type apart.
    """
    check_settings(subjects, events, runs)

    def text(table: DataFrame, name: str):
        return label(col(name), table.schema[name].dataType)

    def arm(run: SavedComparison):
        own = text(subjects, run.arm_col)
        if run.comparison is None:
            return own
        return F.when(own.isin(str(run.reference), str(run.comparison)), own)

    def event(run: SavedComparison) -> dict:
        """An event that carries the arm counts only under that one."""
        stratum, carried = text(events, run.strata_col), F.lit(None).cast("string")
        if run.arm_col in events.columns:
            carried = text(events, run.arm_col)
            stratum = F.when(carried.isNotNull(), stratum)
        return {"_eid": text(events, run.id_col), "strata": stratum, "_earm": carried}

    members = _for_each(subjects, runs, lambda r: {"_sid": text(subjects, r.id_col), "arm": arm(r)}).where("arm is not null").distinct()
    counted = _for_each(events, runs, event).where("strata is not null").distinct().withColumnRenamed("run", "_run")
    same = (F.col("run") == F.col("_run")) & F.col("_sid").eqNullSafe(F.col("_eid")) & (F.col("_earm").isNull() | (F.col("_earm") == F.col("arm")))
    incidence = members.join(counted, same).groupBy("run", "strata", "arm").agg(F.count(F.lit(1)).alias("event"))

    references = subjects.sparkSession.createDataFrame([(r.name, str(r.reference)) for r in runs], "run string, ref_grp string")
    pairs = comparison_pairs(members.groupBy("run", "arm").agg(F.count(F.lit(1)).alias("N")), references, ["run"])
    counts = stage_table(contingency_from_incidence(incidence, pairs, ["run"]), "saved-comparisons")
    tables = []
    for measure in dict.fromkeys(resolve_measure(r.measure) for r in runs):
        names = [r.name for r in runs if resolve_measure(r.measure) == measure]
        tables.append(finish_comparison(counts.where(F.col("run").isin(names)), measure, ["run"], ordered=False))
    return reduce(DataFrame.union, tables).orderBy("run", "comp_grp", F.desc("eventN_total"), "strata")


def _for_each(table: DataFrame, runs: Sequence[SavedComparison], values) -> DataFrame:
    """One row per row of ``table`` and run, with the run's own values."""
    rows = [F.struct(F.lit(r.name).alias("run"), *[v.alias(k) for k, v in values(r).items()]) for r in runs]
    return table.select(F.explode(F.array(*rows)).alias("_row")).select("_row.*")


def write_signal_events(compared: DataFrame, events: DataFrame, runs: Sequence[SavedComparison], folder: str) -> None:
    """Write the raw event records behind each run's signals to ``folder/<run>``, all columns."""
    signals = classify(compared).where(F.col("diffexp") != F.lit("NO"))
    for run in runs:
        strata = signals.where(F.col("run") == F.lit(run.name)).select("strata")
        write_table(event_listing(events, strata, run.strata_col), f"{folder}/{quote(run.name, safe='')}", compression="zstd")


def run_saved(subjects: DataFrame, events: DataFrame, runs: Sequence[SavedComparison], folder: str) -> DataFrame:
    """Compare every run and write the event records behind its signals under ``folder``."""
    compared = stage_table(compare_saved(subjects, events, runs), "compared")
    write_signal_events(compared, events, runs, folder)
    return compared
