"""Ready-made screening jobs over a data folder of study tables.

Each job takes a Spark session and the folder holding ``subjects``,
``adverse_events`` and ``trial_arms`` (see :mod:`cohortrisk.sources.tables`),
reads them with declared schemas and returns a lazy DataFrame. The analysis
parameters of the safety review they serve are named below; every job is a
thin call of the library operators with those parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.functions.measures import RISK_DIFFERENCE, RISK_RATIO
from cohortrisk.operators import approximate, curation, quality, selection, signals, study
from cohortrisk.operators.incidence import contingency_table, incidence_pivot, subject_incidence
from cohortrisk.plans import timeline
from cohortrisk.plans.compare import COMPARISON_COLUMNS, approx_compare_arms, compare_arms, frequency_rank
from cohortrisk.sources.roles import StudyRoles, mapped_events, require_columns
from cohortrisk.sources.sinks import stage_table
from cohortrisk.sources.tables import read_adverse_events, read_country_regions, read_subjects, read_trial_arms

# Reference arm every treatment is compared with.
REFERENCE_ARM = "Placebo"
# Treatment arm of the two-arm comparisons and of the plot selections.
FOCUS_ARM = "Zelvatide 20 mg"
# Body systems and preferred terms chosen for drill-down listings.
DRILLDOWN_BODY_SYSTEMS = ("Dermal conditions", "Eye conditions")
DRILLDOWN_TERMS = ("Head pressure", "Itching")
# Body systems emphasised on the plot.
HIGHLIGHTED_BODY_SYSTEMS = ("Neural and sensory conditions", "Dermal conditions")
# Brushed rectangle on the focus arm's panel: estimate 1.3..5, score 3..1000.
BRUSH = dict(xmin=1.3, xmax=5.0, ymin=3.0, ymax=1000.0, comp_grp=FOCUS_ARM)
# Hover point on the focus arm's panel, display units per data unit, radius.
HOVER = dict(x0=1.2, y0=1.5, x_scale=50.0, y_scale=10.0, radius=5.0, comp_grp=FOCUS_ARM)
# Causality assessments that count an event as related to treatment (a
# reasonable possibility of a causal relationship).
RELATED_ASSESSMENTS = ("POSSIBLE", "PROBABLE")
# Outcome of an event that ended in death.
FATAL_OUTCOME = "FATAL"
# Age at which the older subgroup of the age-band comparison starts.
ELDERLY_AGE = 65
# Stricter classification cutoffs of the review: p below 0.01, ratio 1.5.
STRICT_PCUTOFF = 0.01
STRICT_ECUTOFF = 1.5

ROLES = StudyRoles()
BODY_SYSTEM = ROLES.body_system_col
TERM = ROLES.term_col

MEASURE_COLUMNS = ("comp_grp", "strata", "eventN_comparison", "eventN_ref", "N_comparison", "N_ref", "estimate", "pvalue")
LISTING_COLUMNS = tuple(c for c in COMPARISON_COLUMNS if c != "tooltip")


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_subjects(spark, data_dir), read_adverse_events(spark, data_dir)


def _all_arms(spark, data_dir, measure=RISK_RATIO, strata_col=BODY_SYSTEM, **kw) -> DataFrame:
    subjects, events = _tables(spark, data_dir)
    return compare_arms(subjects, events, REFERENCE_ARM, strata_col, measure, roles=ROLES, **kw)


# ---------------------------------------------------------------- inputs


def mapped_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event table under the role names subject_id, body_system, preferred_term."""
    subjects, events = _tables(spark, data_dir)
    require_columns(subjects, [ROLES.id_col, ROLES.arm_col], "subject")
    return mapped_events(events, ROLES)


def subject_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subject row cut to id and arm."""
    return study.subject_arms(read_subjects(spark, data_dir))


def arm_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject rows of the focus arm and the reference arm, labels exact."""
    return study.arm_filter(read_subjects(spark, data_dir), [FOCUS_ARM, REFERENCE_ARM])


def subject_event_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects left-joined to their events, event-free subjects kept."""
    return study.subject_event_join(*_tables(spark, data_dir))


def drop_missing_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis rows with a known arm and body system."""
    return study.drop_missing_strata(study.subject_event_join(*_tables(spark, data_dir)), BODY_SYSTEM)


def comparison_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arms to compare with the reference arm."""
    return study.comparison_arms(read_subjects(spark, data_dir), REFERENCE_ARM)


def arm_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subjects per arm, event-free subjects included."""
    return study.arm_sizes(read_subjects(spark, data_dir)).select(F.col("arm").alias("ARM"), "N")


def multi_arm_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects listed under more than one arm."""
    return study.multi_arm_subjects(read_subjects(spark, data_dir))


# ---------------------------------------------------------------- counts


def subject_incidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subjects with an event per body system and arm."""
    return subject_incidence(*_tables(spark, data_dir), BODY_SYSTEM)


def incidence_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled incidence of the focus arm beside the reference arm."""
    return incidence_pivot(subject_incidence(*_tables(spark, data_dir), BODY_SYSTEM), FOCUS_ARM, REFERENCE_ARM)


def contingency_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """2×2 counts of every arm against the reference arm per body system."""
    return contingency_table(*_tables(spark, data_dir), REFERENCE_ARM, BODY_SYSTEM)


# ---------------------------------------------------------------- comparisons


def compare_all_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arm against the reference arm per body system, by risk ratio."""
    return _all_arms(spark, data_dir)


def compare_all_arms_risk_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arm against the reference arm per body system, by risk difference."""
    return _all_arms(spark, data_dir, RISK_DIFFERENCE)


def compare_two_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focus arm against the reference arm per body system, by risk ratio."""
    return _all_arms(spark, data_dir, comparison=FOCUS_ARM)


def compare_two_arms_risk_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focus arm against the reference arm per body system, by risk difference."""
    return _all_arms(spark, data_dir, RISK_DIFFERENCE, comparison=FOCUS_ARM)


def compare_by_preferred_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arm against the reference arm per preferred term, by risk ratio."""
    return _all_arms(spark, data_dir, strata_col=TERM)


def compare_by_term_risk_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arm against the reference arm per preferred term, by risk difference."""
    return _all_arms(spark, data_dir, RISK_DIFFERENCE, strata_col=TERM)


def compare_by_custom_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arm against the reference arm per severity grade."""
    return _all_arms(spark, data_dir, strata_col="AESEV")


def compare_serious_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison counting only serious events; arm sizes count everyone."""
    return _all_arms(spark, data_dir, event_filter=F.col("AESER") == F.lit("Y"))


def compare_treatment_emergent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison counting only events that began on or after the first dose."""
    return _all_arms(spark, data_dir, event_filter=F.col("TRTEMFL") == F.lit("Y"))


def compare_related_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison counting only events assessed as related to treatment."""
    return _all_arms(spark, data_dir, event_filter=F.col("AEREL").isin(*RELATED_ASSESSMENTS))


def compare_fatal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison counting only events with a fatal outcome."""
    return _all_arms(spark, data_dir, event_filter=F.col("AEOUT") == F.lit(FATAL_OUTCOME))


def compare_by_actual_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison grouping subjects by the treatment they actually received."""
    subjects, events = _tables(spark, data_dir)
    roles = StudyRoles(arm_col="ACTARM")
    return compare_arms(subjects, events, REFERENCE_ARM, BODY_SYSTEM, RISK_RATIO, roles=roles)


def compare_by_sex_subgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison within each sex subgroup; subjects of several sexes count in each."""
    subjects, events = _tables(spark, data_dir)
    return compare_arms(
        subjects.where(F.col("SEX").isNotNull()), events, REFERENCE_ARM, BODY_SYSTEM, roles=ROLES, by=["SEX"]
    )


def age_band(age_col: str = "AGE"):
    """Age band of a subject: ``<65`` or ``>=65``; NULL when the age is unknown."""
    age = F.col(age_col)
    return (
        F.when(age < F.lit(ELDERLY_AGE), F.lit(f"<{ELDERLY_AGE}"))
        .when(age >= F.lit(ELDERLY_AGE), F.lit(f">={ELDERLY_AGE}"))
    )


def compare_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison within each age band; subjects of unknown age are left out."""
    subjects, events = _tables(spark, data_dir)
    banded = subjects.withColumn("AGEGR", age_band()).where(F.col("AGEGR").isNotNull())
    return compare_arms(banded, events, REFERENCE_ARM, BODY_SYSTEM, roles=ROLES, by=["AGEGR"])


def compare_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison within each region; subjects of countries without a region are left out."""
    subjects, events = _tables(spark, data_dir)
    regions = read_country_regions(spark, data_dir).select("COUNTRY", "REGION").distinct()
    placed = subjects.select(ROLES.id_col, ROLES.arm_col, "COUNTRY").join(regions, "COUNTRY")
    return compare_arms(placed, events, REFERENCE_ARM, BODY_SYSTEM, roles=ROLES, by=["REGION"])


def study_reference_arms(trial_arms: DataFrame) -> DataFrame:
    """Reference arm of each study that flags exactly one: (STUDYID, ref_grp)."""
    flagged = trial_arms.where(F.col("REFFL") == F.lit("Y")).select("STUDYID", "ARMCD", "ARM").distinct()
    return (
        flagged.groupBy("STUDYID")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("ARM").alias("ref_grp"))
        .where(F.col("_n") == 1)
        .select("STUDYID", "ref_grp")
    )


def compare_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each study's arms against that study's own reference arm, all studies at once."""
    subjects, events = _tables(spark, data_dir)
    refs = study_reference_arms(read_trial_arms(spark, data_dir))
    return compare_arms(subjects, events, refs, BODY_SYSTEM, roles=ROLES, by=["STUDYID"])


def compare_per_study_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each study's arms against its own reference arm per preferred term."""
    subjects, events = _tables(spark, data_dir)
    refs = study_reference_arms(read_trial_arms(spark, data_dir))
    return compare_arms(subjects, events, refs, TERM, roles=ROLES, by=["STUDYID"])


def compare_curated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison over the curated events, each record in its latest version.

    The curated table is written to the shared folder and read back, as a
    maintained curated table would be, before it is compared.
    """
    subjects, events = _tables(spark, data_dir)
    curated = stage_table(curation.curate(events), "curated_events")
    return compare_arms(subjects, curated, REFERENCE_ARM, BODY_SYSTEM, roles=ROLES)


def upsert_adverse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated event table: every delivery merged, latest version of each record."""
    return curation.curate(read_adverse_events(spark, data_dir))


# ---------------------------------------------------------------- measures


def risk_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk ratio and p-value per arm and body system."""
    return _all_arms(spark, data_dir, describe=False, ordered=False).select(*MEASURE_COLUMNS)


def risk_ratio_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk ratio per verbatim reported term: many small strata."""
    return _all_arms(spark, data_dir, strata_col="AETERM", describe=False, ordered=False).select(*MEASURE_COLUMNS)


def risk_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk difference and p-value per arm and body system."""
    return _all_arms(spark, data_dir, RISK_DIFFERENCE, describe=False, ordered=False).select(*MEASURE_COLUMNS)


def significance_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """-log10 p-value of every risk ratio comparison."""
    return _all_arms(spark, data_dir, describe=False, ordered=False).select("comp_grp", "strata", "pvalue", "logp")


def row_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable description of each comparison."""
    return _all_arms(spark, data_dir, ordered=False).select("comp_grp", "strata", "tooltip")


def corrected_row_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions naming the actual measure, counts over arm sizes."""
    stats = _all_arms(spark, data_dir, RISK_DIFFERENCE, corrected=True, ordered=False)
    return stats.select("comp_grp", "strata", "tooltip")


def strata_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body systems of each arm ranked by subjects affected."""
    return frequency_rank(_all_arms(spark, data_dir, describe=False, ordered=False))


# ---------------------------------------------------------------- signals and plot


def classify_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """UP, DOWN or NO per comparison at the default cutoffs."""
    stats = _all_arms(spark, data_dir, describe=False, ordered=False)
    return signals.classify(stats).select("comp_grp", "strata", "estimate", "pvalue", "diffexp")


def classify_custom_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """UP, DOWN or NO per comparison at the review's stricter cutoffs."""
    stats = _all_arms(spark, data_dir, describe=False, ordered=False)
    return signals.classify(stats, STRICT_PCUTOFF, STRICT_ECUTOFF).select(
        "comp_grp", "strata", "estimate", "pvalue", "diffexp"
    )


def significant_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the comparisons classified UP or DOWN."""
    stats = signals.classify(_all_arms(spark, data_dir, describe=False, ordered=False))
    return stats.where(F.col("diffexp") != F.lit("NO")).select(
        "comp_grp", "strata", "estimate", "pvalue", "logp", "diffexp"
    )


def signal_event_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event records of every body system that signals in some arm."""
    subjects, events = _tables(spark, data_dir)
    stats = signals.classify(compare_arms(subjects, events, REFERENCE_ARM, BODY_SYSTEM, describe=False, ordered=False))
    signalled = stats.where(F.col("diffexp") != F.lit("NO")).select("strata")
    return selection.event_listing(events, signalled, BODY_SYSTEM)


def highlight_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comparison with emphasis on the highlighted body systems."""
    stats = _all_arms(spark, data_dir, describe=False, ordered=False)
    return signals.highlight(stats, HIGHLIGHTED_BODY_SYSTEMS).select("comp_grp", "strata", "estimate", "logp", "alpha")


def point_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plot points of the risk ratio comparison per body system."""
    return signals.point_table(_all_arms(spark, data_dir, describe=False, ordered=False))


def point_table_risk_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plot points of the risk difference comparison, threshold at zero."""
    return signals.point_table(_all_arms(spark, data_dir, RISK_DIFFERENCE, describe=False, ordered=False))


def point_table_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plot points of the risk ratio comparison per preferred term."""
    return signals.point_table(_all_arms(spark, data_dir, strata_col=TERM, describe=False, ordered=False))


def point_table_with_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plot points with the brushed body systems emphasised in every arm."""
    stats = _all_arms(spark, data_dir, describe=False, ordered=False)
    return signals.point_table(stats, highlights=selection.select_region(stats, **BRUSH))


# ---------------------------------------------------------------- selections and listings


def select_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body systems inside the brushed rectangle of the focus arm."""
    return selection.select_region(_all_arms(spark, data_dir, describe=False, ordered=False), **BRUSH)


def region_comparison_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparisons of every arm for the brushed body systems."""
    stats = _all_arms(spark, data_dir, describe=False, ordered=False)
    return selection.comparison_listing(stats, selection.select_region(stats, **BRUSH)).select(*LISTING_COLUMNS)


def region_event_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event records of the brushed body systems."""
    subjects, events = _tables(spark, data_dir)
    stats = compare_arms(subjects, events, REFERENCE_ARM, BODY_SYSTEM, describe=False, ordered=False)
    return selection.event_listing(events, selection.select_region(stats, **BRUSH), BODY_SYSTEM)


def comparison_selection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header of the brushed comparison listing."""
    stats = _all_arms(spark, data_dir, describe=False, ordered=False)
    chosen = selection.select_region(stats, **BRUSH)
    return selection.selection_summary(selection.comparison_listing(stats, chosen), chosen)


def event_selection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header of the brushed event listing."""
    subjects, events = _tables(spark, data_dir)
    stats = compare_arms(subjects, events, REFERENCE_ARM, BODY_SYSTEM, describe=False, ordered=False)
    chosen = selection.select_region(stats, **BRUSH)
    return selection.selection_summary(selection.event_listing(events, chosen, BODY_SYSTEM), chosen)


def comparison_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparisons of every arm for the drill-down body systems."""
    stats = _all_arms(spark, data_dir, describe=False, ordered=False)
    return selection.comparison_listing(stats, DRILLDOWN_BODY_SYSTEMS).select(*LISTING_COLUMNS)


def event_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event records of the drill-down body systems."""
    events = read_adverse_events(spark, data_dir, wall_clock=True)
    return selection.event_listing(events, DRILLDOWN_BODY_SYSTEMS, BODY_SYSTEM)


def event_drilldown_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event records of the drill-down preferred terms."""
    return selection.event_listing(read_adverse_events(spark, data_dir), DRILLDOWN_TERMS, TERM)


def nearest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparisons of the focus arm near the hover point, nearest first."""
    return selection.nearest_points(_all_arms(spark, data_dir, ordered=False), **HOVER)


def nearest_point_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions of the comparisons near the hover point, in order."""
    return selection.nearest_point_details(nearest_points(spark, data_dir))


# ---------------------------------------------------------------- data quality


def unknown_subject_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event records of subjects missing from the roster."""
    subjects, events = _tables(spark, data_dir)
    return quality.unknown_subject_events(events, subjects)


def uncoded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event records without a preferred term or body system."""
    return quality.uncoded_events(read_adverse_events(spark, data_dir))


# ---------------------------------------------------------------- over time


def compare_by_data_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-arms comparison as it stood at every monthly data cut."""
    return timeline.compare_by_data_cut(*_tables(spark, data_dir), REFERENCE_ARM, BODY_SYSTEM)


def first_signal_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last cut of every body system signal, and how many cuts held it."""
    by_cut = timeline.compare_by_data_cut(*_tables(spark, data_dir), REFERENCE_ARM, BODY_SYSTEM)
    return timeline.first_signal_time(by_cut)


# ---------------------------------------------------------------- approximate


def approx_arm_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct subjects per arm."""
    return approximate.approx_arm_sizes(read_subjects(spark, data_dir))


def approx_subject_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct subjects with an event per body system and arm."""
    return approximate.approx_subject_incidence(*_tables(spark, data_dir), BODY_SYSTEM)


def approx_compare_all_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-arms risk ratio comparison from approximate subject counts."""
    return approx_compare_arms(*_tables(spark, data_dir), REFERENCE_ARM, BODY_SYSTEM)
