"""Comparison over several studies, each subject weighed against those of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.measures import with_normal_test
from cohortrisk.operators.incidence import comparison_pairs, contingency_from_incidence, subject_incidence
from cohortrisk.operators.study import arm_sizes
from cohortrisk.sources.roles import StudyRoles


def compare_pooled(
    subjects: DataFrame,
    events: DataFrame,
    reference="Placebo",
    strata_col: str | None = None,
    study_col: str = "STUDYID",
    roles: StudyRoles = StudyRoles(),
) -> DataFrame:
    """Mantel-Haenszel risk ratio of every arm against ``reference`` over all studies.

    A study counts for an arm when it has subjects of both the arm and the
    reference. Output ``comp_grp, ref_grp, strata, n_studies, eventN_comparison,
    eventN_ref, N_comparison, N_ref, estimate, pvalue, logp``. With one study the
    result is that of a plain comparison.

    Studies without an event in a stratum add nothing to the ratio or its test,
    so they enter only through the arm sizes, summed once per arm.
    """
    strata_col = strata_col or roles.body_system_col
    renamed = subjects.withColumnRenamed(study_col, "_study")
    incidence = subject_incidence(renamed, events, strata_col, roles.id_col, roles.arm_col, ["_study"])
    pairs = comparison_pairs(arm_sizes(renamed, roles.id_col, roles.arm_col, ["_study"]), reference, ["_study"])
    counts = contingency_from_incidence(incidence, pairs, ["_study"])

    a, b, m = (f"CAST(eventN_{k} AS DOUBLE)" for k in ("comparison", "ref", "total"))
    n1, n0, t = (f"CAST(N_{k} AS DOUBLE)" for k in ("comparison", "ref", "total"))
    terms = {
        "_over": f"{a} * {n0} / {t}",
        "_under": f"{b} * {n1} / {t}",
        "_excess": f"({a} * {n0} - {b} * {n1}) / {t}",
        "_spread": f"{m} * ({t} - {m}) * {n1} * {n0} / ({t} * {t} * ({t} - 1.0D))",
    }
    summed = counts.groupBy("comp_grp", "ref_grp", "strata").agg(
        F.sum("eventN_comparison").alias("eventN_comparison"),
        F.sum("eventN_ref").alias("eventN_ref"),
        *[F.sum(F.expr(sql)).alias(name) for name, sql in terms.items()],
    )
    sizes = pairs.groupBy(F.col("comp_grp").alias("_arm")).agg(
        F.count(F.lit(1)).alias("n_studies"), F.sum("N_comparison").alias("N_comparison"), F.sum("N_ref").alias("N_ref")
    )
    tested = with_normal_test(summed.join(sizes, F.col("comp_grp") == F.col("_arm")), "_excess", "_spread")
    estimate = F.expr("CASE WHEN _under = 0 THEN CAST('Infinity' AS DOUBLE) ELSE _over / _under END")
    return tested.withColumn("estimate", estimate).select(
        "comp_grp", "ref_grp", "strata", "n_studies", "eventN_comparison", "eventN_ref", "N_comparison", "N_ref", "estimate", "pvalue", "logp"
    )
