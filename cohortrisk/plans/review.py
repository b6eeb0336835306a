"""The monthly run of a safety review: new data in, changed signals out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.operators.curation import curate, merge_delivery
from cohortrisk.operators.quality import unknown_subject_events
from cohortrisk.operators.roster import checked_roster, clean_roster, set_aside
from cohortrisk.operators.signals import classify
from cohortrisk.plans.compare import compare_arms
from cohortrisk.plans.timeline import load_date
from cohortrisk.sources.roles import col
from cohortrisk.sources.sinks import stage_table, written


def monthly_review(
    subjects: DataFrame,
    trial_arms: DataFrame,
    events: DataFrame,
    folder: str,
    reference: str = "Placebo",
    strata_col: str = "AEBODSYS",
    load_col: str = "LOADTS",
) -> DataFrame:
    """Merge the newest delivery, compare all arms anew and report how signals changed.

    The newest delivery holds the events of the latest load date. The events as
    they stood before are those of earlier loads, each record in its latest
    version. Both states are compared with ``reference`` over the same clean
    roster. Returns ``cut_date, comp_grp, strata, class_before, class_now,
    estimate, pvalue, logp`` for every comparison that is a signal in either; the
    figures are those of now.

    Tables written under ``folder``: ``curated_events``, the merged records;
    ``subjects_set_aside`` with the reason; ``events_without_subject``, whose
    subject is not in the clean roster; ``events_without_stratum``; and
    ``comparison``, every row of the latest comparison.
    """
    latest = events.agg(F.max(load_date(load_col))).first()[0]
    newest = F.lit(latest).cast("date")
    before = stage_table(curate(events.where(load_date(load_col) < newest)), "events-before")
    delivery = events.where(load_date(load_col) == newest)
    now = written(merge_delivery(before, delivery), f"{folder}/curated_events")

    checked = stage_table(checked_roster(subjects, trial_arms), "roster")
    roster = clean_roster(checked)
    written(set_aside(checked), f"{folder}/subjects_set_aside")
    written(unknown_subject_events(now, roster), f"{folder}/events_without_subject")
    written(now.where(col(strata_col).isNull()), f"{folder}/events_without_stratum")

    compared = written(compare_arms(roster, now, reference, strata_col), f"{folder}/comparison")
    key = ["comp_grp", "strata"]
    current = classify(compared).select(*key, F.col("diffexp").alias("_now"), "estimate", "pvalue", "logp")
    earlier = classify(compare_arms(roster, before, reference, strata_col, describe=False, ordered=False)).select(*key, F.col("diffexp").alias("_before"))
    class_before, class_now = (F.coalesce(c, F.lit("NO")) for c in ("_before", "_now"))
    return (
        current.join(earlier, key, "full_outer")
        .select(newest.alias("cut_date"), *key, class_before.alias("class_before"), class_now.alias("class_now"), "estimate", "pvalue", "logp")
        .where("class_before <> 'NO' or class_now <> 'NO'")
    )
