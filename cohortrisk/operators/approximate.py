"""Approximate distinct-subject counts for very large event tables.

Exact incidence needs a shuffle of distinct (subject, stratum) pairs.
HyperLogLog++ sketches (``approx_count_distinct``) merge map-side instead, so
the aggregation shuffles one small sketch per group and task. The sketches
skip NULLs; a NULL subject id, which counts as one subject, is added back
exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.operators.incidence import event_arm, same_subject
from cohortrisk.operators.study import arm_members
from cohortrisk.sources.roles import check_stratum, col, require_columns

# Relative standard deviation of the sketches: about 1%, so errors above 5%
# are five standard deviations out.
DEFAULT_RSD = 0.01


def approx_subjects(id_column: Column, rsd: float = DEFAULT_RSD) -> Column:
    """Approximate distinct ids, counting a NULL id as one more subject."""
    has_null = F.max(F.when(id_column.isNull(), F.lit(1)).otherwise(F.lit(0)))
    return (F.approx_count_distinct(id_column, rsd) + has_null).cast("double")


def approx_arm_sizes(
    subjects: DataFrame, id_col: str = "USUBJID", arm_col: str = "ARM", rsd: float = DEFAULT_RSD
) -> DataFrame:
    """Approximate distinct subjects per non-NULL arm: (ARM, N_est)."""
    require_columns(subjects, [id_col, arm_col], "subject")
    return (
        subjects.where(col(arm_col).isNotNull())
        .groupBy(col(arm_col).alias(arm_col))
        .agg(approx_subjects(col(id_col), rsd).alias("N_est"))
    )


def approx_subject_incidence(
    subjects: DataFrame,
    events: DataFrame,
    strata_col: str = "AEBODSYS",
    id_col: str = "USUBJID",
    arm_col: str = "ARM",
    by: Sequence[str] = (),
    rsd: float = DEFAULT_RSD,
) -> DataFrame:
    """Approximate distinct subjects per (by..., stratum, arm): ``subjects_est``.

    Same rows as the exact incidence: events with a NULL stratum or an
    unknown subject count nowhere.
    """
    check_stratum(strata_col, id_col, arm_col)
    require_columns(events, [id_col, strata_col], "event")
    members = arm_members(subjects, id_col, arm_col, by)
    coded = events.where(col(strata_col).isNotNull()).select(
        col(id_col).alias("_eid"), col(strata_col).alias("strata"), *event_arm(events, arm_col)
    )
    joined = coded.join(members, same_subject(members, coded))
    return joined.groupBy(*by, "strata", "arm").agg(approx_subjects(F.col("_eid"), rsd).alias("subjects_est"))
