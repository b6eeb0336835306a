"""Comparisons replayed at every data cut, and when signals first appeared.

Events arrive in loads; a data cut is a load date. The comparison as it
stood at cut ``c`` uses every event loaded on or before ``c``. Rather than
re-running the comparison once per cut (work growing with cuts × events),
each (subject, stratum) pair is reduced to the first cut that holds it, the
new subjects per (stratum, arm, first cut) are counted, and each count is
carried forward to the later cuts. Only the aggregated counts are expanded
over cuts, so the event table is read and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.measures import resolve_measure
from cohortrisk.operators.incidence import comparison_pairs, contingency_from_incidence, event_arm, same_subject
from cohortrisk.operators.signals import classify
from cohortrisk.operators.study import arm_members, arm_sizes
from cohortrisk.plans.compare import finish_comparison
from cohortrisk.sources.roles import StudyRoles, check_stratum, col, require_columns

_MICROS_PER_DAY = 86_400_000_000


def load_date(load_col: str = "LOADTS"):
    """Calendar date of a load time, as its UTC rendering shows it.

    Computed from epoch microseconds, so it does not depend on the session
    time zone.
    """
    return F.date_from_unix_date(F.floor(F.unix_micros(col(load_col)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def incidence_by_cut(
    subjects: DataFrame,
    events: DataFrame,
    strata_col: str = "AEBODSYS",
    roles: StudyRoles = StudyRoles(),
    load_col: str = "LOADTS",
) -> DataFrame:
    """Distinct subjects with an event per (cut_date, stratum, arm), cumulative.

    Cut dates are the distinct load dates of ``events``; they reach every
    task as one small array from a scalar subquery.
    """
    check_stratum(strata_col, roles.id_col, roles.arm_col)
    require_columns(events, [roles.id_col, strata_col, load_col], "event")
    own_arm = event_arm(events, roles.arm_col)
    first_seen = (
        events.where(col(strata_col).isNotNull())
        .select(col(roles.id_col).alias("_eid"), col(strata_col).alias("strata"), load_date(load_col).alias("_cut"), *own_arm)
        .groupBy("_eid", "strata", *["_earm" for _ in own_arm])
        .agg(F.min("_cut").alias("first_cut"))
    )
    members = arm_members(subjects, roles.id_col, roles.arm_col)
    new_subjects = (
        members.join(first_seen, same_subject(members, first_seen))
        .groupBy("strata", "arm", "first_cut")
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    cuts = events.select(F.sort_array(F.collect_set(load_date(load_col)))).scalar()
    return (
        new_subjects.withColumn("_cuts", cuts)
        .select("strata", "arm", "_new", "first_cut", F.explode("_cuts").alias("cut_date"))
        .where(F.col("cut_date") >= F.col("first_cut"))
        .groupBy("cut_date", "strata", "arm")
        .agg(F.sum("_new").alias("event"))
    )


def compare_by_data_cut(
    subjects: DataFrame,
    events: DataFrame,
    reference: str = "Placebo",
    strata_col: str | None = None,
    measure: str = "Risk Ratio",
    roles: StudyRoles = StudyRoles(),
    load_col: str = "LOADTS",
) -> DataFrame:
    """The comparison of every arm with ``reference`` as it stood at each cut.

    Subjects are complete at every cut, so arm sizes do not change; a
    stratum appears at a cut once either arm of a pair has an event in it.
    Output ``cut_date`` then the comparison columns, without descriptions.
    """
    measure = resolve_measure(measure)
    strata_col = strata_col or roles.body_system_col
    incidence = incidence_by_cut(subjects, events, strata_col, roles, load_col)
    sizes = arm_sizes(subjects, roles.id_col, roles.arm_col)
    pairs = comparison_pairs(sizes, reference)
    counts = contingency_from_incidence(incidence, pairs, within=["cut_date"])
    return finish_comparison(counts, measure, keys=["cut_date"], describe=False)


def first_signal_time(by_cut: DataFrame, pcutoff: float = 0.05, ecutoff: float | None = None) -> DataFrame:
    """When each (arm, stratum) signal first appeared, last held and how often.

    ``by_cut`` holds one row per (cut_date, comp_grp, strata). One row per
    (comp_grp, strata, diffexp) for ``UP`` and ``DOWN``:
    ``first_cut`` is the alert date, ``last_cut`` the latest cut with that
    class and ``n_cuts`` the number of cuts with it.
    """
    signals = classify(by_cut, pcutoff, ecutoff).where(F.col("diffexp").isin("UP", "DOWN"))
    return signals.groupBy("comp_grp", "strata", "diffexp").agg(
        F.min("cut_date").alias("first_cut"),
        F.max("cut_date").alias("last_cut"),
        F.count(F.lit(1)).alias("n_cuts"),
    )
