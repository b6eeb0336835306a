"""Subject-level operators: projections, arm filters, arm discovery, arm sizes
and the subject-to-event join.

Arm labels are compared exactly (case and spaces count) and a NULL arm is not
an arm. Subject ids match NULL-safely, so a NULL id is one subject.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.sources.roles import col, require_columns


def subject_arms(subjects: DataFrame, id_col: str = "USUBJID", arm_col: str = "ARM") -> DataFrame:
    """Subject table cut to subject id and arm; one row per input row."""
    require_columns(subjects, [id_col, arm_col], "subject")
    return subjects.select(col(id_col), col(arm_col))


def arm_filter(
    subjects: DataFrame,
    arms: Iterable[str],
    id_col: str = "USUBJID",
    arm_col: str = "ARM",
) -> DataFrame:
    """Subject rows whose arm is one of ``arms`` exactly, cut to id and arm.

    The predicate is an ``IN`` list, which Parquet scans evaluate as a pushed
    filter.
    """
    arms = list(arms)
    return subject_arms(subjects, id_col, arm_col).where(col(arm_col).isin(arms))


def comparison_arms(subjects: DataFrame, reference: str, arm_col: str = "ARM") -> DataFrame:
    """Distinct non-NULL arms other than ``reference``, as column ``comp_grp``."""
    require_columns(subjects, [arm_col], "subject")
    return (
        subjects.select(col(arm_col).alias("comp_grp"))
        .where(F.col("comp_grp").isNotNull() & (F.col("comp_grp") != F.lit(reference)))
        .distinct()
    )


def arm_members(
    subjects: DataFrame,
    id_col: str = "USUBJID",
    arm_col: str = "ARM",
    by: Sequence[str] = (),
) -> DataFrame:
    """Distinct (by..., subject id, arm) with a known arm.

    Output columns: ``by...``, ``_sid`` and ``arm``. A subject listed under
    two arms is a member of both; repeated roster rows collapse.
    """
    require_columns(subjects, [id_col, arm_col, *by], "subject")
    return (
        subjects.select(*[col(c) for c in by], col(id_col).alias("_sid"), col(arm_col).alias("arm"))
        .where(F.col("arm").isNotNull())
        .distinct()
    )


def arm_sizes(
    subjects: DataFrame,
    id_col: str = "USUBJID",
    arm_col: str = "ARM",
    by: Sequence[str] = (),
) -> DataFrame:
    """Population at risk: distinct subjects per arm, event-free ones included.

    Counts rows after the (id, arm) de-duplication, so a NULL id counts as
    one subject (``count(DISTINCT ..)`` would skip it). Output ``by...``,
    ``arm``, ``N``.
    """
    return (
        arm_members(subjects, id_col, arm_col, by)
        .groupBy(*by, "arm")
        .agg(F.count(F.lit(1)).alias("N"))
    )


def subject_event_join(
    subjects: DataFrame,
    events: DataFrame,
    id_col: str = "USUBJID",
    arm_col: str = "ARM",
) -> DataFrame:
    """Subjects cut to id and arm, left-joined to their events.

    Keys are the id and, when the event table also carries the arm column,
    the arm: an event recorded under another arm than its subject's then
    does not match. Keys match NULL-safely. Subjects without events appear
    once with NULL event columns; events of unknown subjects are absent.
    Columns: id and arm from subjects, then every other event column.

    Subjects with and without events are joined apart: adaptive execution can
    split an id with very many events in an inner join, not in an outer one.
    Events pass by a hash table of the few columns of their subjects, so whole
    event rows are neither sorted nor spilled.
    """
    require_columns(subjects, [id_col, arm_col], "subject")
    require_columns(events, [id_col], "event")
    keys = [id_col] + ([arm_col] if arm_col in events.columns else [])
    left = subjects.select(col(id_col), col(arm_col))
    renamed = {k: f"_event_{i}" for i, k in enumerate(keys)}
    right = events.withColumnsRenamed(renamed)
    cond = [left[k].eqNullSafe(right[renamed[k]]) for k in keys]
    rest = [c for c in events.columns if c not in keys]
    with_events = left.hint("shuffle_hash").join(right, cond).select(left[id_col], left[arm_col], *[right[c] for c in rest])
    known = right.select(*renamed.values()).distinct()
    without = left.join(known, [left[k].eqNullSafe(known[renamed[k]]) for k in keys], "left_anti")
    return with_events.union(without.select("*", *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in rest]))


def drop_missing_strata(
    analysis: DataFrame,
    strata_col: str = "AEBODSYS",
    id_col: str = "USUBJID",
    arm_col: str = "ARM",
) -> DataFrame:
    """Analysis rows with a known arm and a known stratum, cut to id, arm, stratum.

    Drops event-free subjects (no stratum), uncoded events and subjects
    without an arm. The empty string is a stratum. Repeats are kept.
    """
    require_columns(analysis, [id_col, arm_col, strata_col], "analysis")
    return analysis.where(col(arm_col).isNotNull() & col(strata_col).isNotNull()).select(
        col(id_col), col(arm_col), col(strata_col)
    )


def multi_arm_subjects(subjects: DataFrame, id_col: str = "USUBJID", arm_col: str = "ARM") -> DataFrame:
    """Subjects listed under two or more distinct arms, with their sorted arms.

    (id, arm) pairs are de-duplicated first with a map-side partial
    aggregate, so the per-subject list holds at most one entry per distinct
    arm label, however many roster rows a subject (or the NULL id) has.
    """
    require_columns(subjects, [id_col, arm_col], "subject")
    pairs = subjects.select(col(id_col).alias("_sid"), col(arm_col).alias("_arm")).where(
        F.col("_arm").isNotNull()
    ).distinct()
    return (
        pairs.groupBy("_sid")
        .agg(F.count(F.lit(1)).alias("n_arms"), F.sort_array(F.collect_list("_arm")).alias("arms"))
        .where(F.col("n_arms") >= 2)
        .select(F.col("_sid").alias(id_col), "n_arms", "arms")
    )
