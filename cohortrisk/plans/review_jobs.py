"""Ready-made jobs of a periodic safety review over a data folder.

Each takes the session and the folder of study tables, as the jobs of
:mod:`cohortrisk.plans.jobs` do. Some write further tables beside their result:
under ``tables_dir``, or for the length of the session if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.operators import coding, curation, exposure, onset, roster, signals, sites, summary, term_signals
from cohortrisk.plans import records
from cohortrisk.plans.compare import compare_arms
from cohortrisk.plans.jobs import BODY_SYSTEM, REFERENCE_ARM, TERM
from cohortrisk.plans.pooled import compare_pooled
from cohortrisk.plans.review import monthly_review
from cohortrisk.plans.saved import SavedComparison, run_saved
from cohortrisk.sources.sinks import stage_table, tables_folder, write_table, written
from cohortrisk.sources.tables import read_adverse_events, read_subjects, read_trial_arms

# Comparisons that the review repeats: the main screen, the planned contrast of
# the middle dose by numeric codes, and a screen against the active control.
SAVED_COMPARISONS = (
    SavedComparison("default", REFERENCE_ARM),
    SavedComparison("codes", 0, 3, strata_col="AEPTCD", measure="Risk Difference", arm_col="ARMN"),
    SavedComparison("active", "Active Control", strata_col=TERM),
)
# Dose in mg of the arms that make up the dose range.
DOSES = {REFERENCE_ARM: 0, "Zelvatide 5 mg": 5, "Zelvatide 10 mg": 10, "Zelvatide 20 mg": 20}


def adverse_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each arm's subjects with any event, per body system and per term."""
    return summary.event_summary(read_subjects(spark, data_dir), read_adverse_events(spark, data_dir))


def compare_pooled_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arm against the reference arm over all studies, each subject weighed within its own."""
    return compare_pooled(read_subjects(spark, data_dir), read_adverse_events(spark, data_dir), REFERENCE_ARM)


def exposure_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects with an event per 100 years at risk, every arm against the reference arm."""
    return exposure.exposure_rates(read_subjects(spark, data_dir), read_adverse_events(spark, data_dir), REFERENCE_ARM)


def adjusted_term_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preferred terms that stay signals when p-values allow for the number of terms tested."""
    subjects, events = read_subjects(spark, data_dir), read_adverse_events(spark, data_dir)
    stats = compare_arms(subjects, events, REFERENCE_ARM, TERM, describe=False, ordered=False)
    return signals.classify(signals.adjust_pvalues(stats), p_col="adj_pvalue").select(
        "comp_grp", "strata", "estimate", "pvalue", "adj_pvalue", "diffexp"
    )


def clean_subject_roster(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Subjects with one designed arm; writes the others to ``subjects_set_aside`` with the reason."""
    checked = stage_table(roster.checked_roster(read_subjects(spark, data_dir), read_trial_arms(spark, data_dir)), "roster")
    write_table(roster.set_aside(checked), f"{tables_folder(spark, tables_dir)}/subjects_set_aside")
    return roster.clean_roster(checked)


def monthly_safety_review(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Signals that the newest event delivery brought, kept or ended; writes the curated data and what was set aside."""
    tables = read_subjects(spark, data_dir), read_trial_arms(spark, data_dir), read_adverse_events(spark, data_dir)
    return monthly_review(*tables, tables_folder(spark, tables_dir), REFERENCE_ARM, BODY_SYSTEM)


def run_saved_comparisons(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """The review's saved comparisons; writes the event records behind each one's signals."""
    subjects, events = read_subjects(spark, data_dir), read_adverse_events(spark, data_dir)
    return run_saved(subjects, events, SAVED_COMPARISONS, tables_folder(spark, tables_dir))


def event_onset_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each arm's subjects with a first event per body system by each treatment day."""
    return onset.onset_curves(onset.onset_table(read_subjects(spark, data_dir), read_adverse_events(spark, data_dir)))


def compare_event_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arm against the reference arm by how soon first events occur."""
    table = onset.onset_table(read_subjects(spark, data_dir), read_adverse_events(spark, data_dir))
    return signals.classify(onset.compare_onset(stage_table(table, "onset"), REFERENCE_ARM), ecutoff=1.0)


def dose_trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preferred terms whose risk rises or falls with the dose."""
    trend = term_signals.dose_trend(read_subjects(spark, data_dir), read_adverse_events(spark, data_dir), DOSES, TERM)
    return signals.classify(trend, ecutoff=0.0)


def shrunken_term_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk ratios of preferred terms, steadied by those of their body system."""
    return term_signals.shrunken_ratios(stage_table(adverse_event_summary(spark, data_dir), "event-summary"), REFERENCE_ARM)


def site_reporting_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites that report unusually few or many events for their time on treatment."""
    found = sites.site_reporting(read_subjects(spark, data_dir), read_adverse_events(spark, data_dir))
    return signals.classify(found.withColumn("estimate", F.col("ratio")), ecutoff=1.0).drop("estimate")


def suggest_event_codes(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """A preferred term for each uncoded wording; writes the uncoded records with it to ``uncoded_events``."""
    latest = stage_table(curation.curate(read_adverse_events(spark, data_dir)), "curated_events")
    # equal terms and codes are counted first, so that records don't move to their wording
    counts = latest.groupBy("AETERM", "AEDECOD").agg(F.count(F.lit(1)).alias("records"))
    suggestions = stage_table(coding.code_suggestions(coding.with_wording(counts), "records"), "suggestions")
    offered = suggestions.select("wording", "suggested_term", "n_agree")
    uncoded = coding.with_wording(latest.where("AEDECOD is null"))
    write_table(uncoded.join(offered, "wording", "left"), f"{tables_folder(spark, tables_dir)}/uncoded_events")
    return suggestions


def _records_and_roster(spark: SparkSession, data_dir: str, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    subjects = read_subjects(spark, data_dir)
    latest = written(curation.curate(read_adverse_events(spark, data_dir)), f"{folder}/curated_events")
    checked = roster.checked_roster(subjects, read_trial_arms(spark, data_dir))
    return latest, subjects, stage_table(roster.clean_roster(checked), "roster")


def analysis_ready_events(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """The analysis event table; writes it, the curated records and those set aside with the reason."""
    folder = tables_folder(spark, tables_dir)
    latest, subjects, clean = _records_and_roster(spark, data_dir, folder)
    checked = stage_table(records.checked_records(latest.select(*records.ANALYSED), clean), "checked-records")
    write_table(records.set_aside(latest, checked), f"{folder}/events_set_aside")
    return written(records.analysis_events(checked.where("reason is null"), subjects), f"{folder}/analysis_events")


def serious_event_narratives(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """One event history for each subject who died or had a serious event; writes the curated records."""
    latest, subjects, clean = _records_and_roster(spark, data_dir, tables_folder(spark, tables_dir))
    return records.serious_narratives(latest, subjects, clean)
