"""Comparison of event incidence between arms: the core end-to-end plan.

One lazy plan reads the event table once and compares every arm with the
reference arm (or a single chosen arm), per stratum:

    events ─ distinct (id, stratum) ─┐
                                     ├─ join on id ─ count per (stratum, arm)
    subjects ─ distinct (id, arm) ───┘                    │
    subjects ─ distinct (id, arm) ─ count per arm ─ pairs ─┴─ 2×2 ─ measure

Everything after the join works on tables of strata × arms rows, so the
only shuffles that grow with the data are the two de-duplications and the
id join. Groups (``by``) such as a study or a sex subgroup are extra keys
of the same plan, so all groups still share one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.functions.formatting import label, row_description
from cohortrisk.functions.measures import resolve_measure, with_measure
from cohortrisk.operators.approximate import approx_arm_sizes, approx_subject_incidence
from cohortrisk.operators.incidence import comparison_pairs, contingency_from_incidence, contingency_table
from cohortrisk.sources.roles import StudyRoles, check_stratum, col, require_columns

# Columns of a comparison table, in order.
COMPARISON_COLUMNS = (
    "strata",
    "eventN_comparison",
    "eventN_ref",
    "eventN_total",
    "N_comparison",
    "N_ref",
    "N_total",
    "pvalue",
    "estimate",
    "ref_grp",
    "comp_grp",
    "stat",
    "logp",
    "tooltip",
)


def finish_comparison(
    counts: DataFrame,
    measure: str,
    keys: Sequence[str] = (),
    corrected: bool = False,
    describe: bool = True,
    ordered: bool = True,
) -> DataFrame:
    """Turn 2×2 counts into a comparison table: measure, score, labels, order.

    ``keys`` are leading group columns kept in front of the comparison
    columns. Arms and strata of any type become text. Rows are ordered by group,
    comparison arm, descending ``eventN_total`` and stratum.
    """
    measure = resolve_measure(measure)
    texts = {c: label(F.col(c), counts.schema[c].dataType) for c in ("strata", "ref_grp", "comp_grp")}
    counts = counts.withColumns(texts)
    table = with_measure(counts, measure).withColumn("stat", F.lit(measure))
    if describe:
        table = table.withColumn("tooltip", row_description(corrected))
    columns = [c for c in COMPARISON_COLUMNS if describe or c != "tooltip"]
    table = table.select(*keys, *columns)
    if ordered:
        table = table.orderBy(*keys, "comp_grp", F.desc("eventN_total"), "strata")
    return table


def compare_arms(
    subjects: DataFrame,
    events: DataFrame,
    reference="Placebo",
    strata_col: str | None = None,
    measure: str = "Risk Ratio",
    comparison=None,
    roles: StudyRoles = StudyRoles(),
    by: Sequence[str] = (),
    event_filter: Column | None = None,
    corrected: bool = False,
    describe: bool = True,
    ordered: bool = True,
) -> DataFrame:
    """Compare each arm with the reference arm per stratum.

    ``reference`` is the reference arm, text or a number like the arm column, or a
    DataFrame (by..., ref_grp) giving each group its own reference arm. ``comparison`` limits the
    output to one comparison arm; by default every other non-NULL arm is
    compared. ``strata_col`` defaults to the body-system role. ``by`` splits
    subjects into groups compared separately (each in front of the output).
    ``event_filter`` restricts which events count; arm sizes always count
    every subject. ``measure`` is ``RR``/``Risk Ratio`` or
    ``RD``/``Risk Difference``.

    Everything is validated against the schemas before a job starts: an
    unknown measure, a missing role column or a stratum that is also the
    id or arm column raises ``ValueError``.
    """
    measure = resolve_measure(measure)
    strata_col = strata_col or roles.body_system_col
    check_stratum(strata_col, roles.id_col, roles.arm_col)
    require_columns(subjects, [roles.id_col, roles.arm_col, *by], "subject")
    require_columns(events, [roles.id_col, strata_col], "event")
    if comparison is not None and not isinstance(reference, DataFrame):
        # Only two arms take part: the roster shrinks before the join, and
        # the arm filter reaches the subject scan.
        subjects = subjects.where(col(roles.arm_col).isin(comparison, reference))
    # Group columns travel under internal names, so names holding dots or
    # spaces are never read as nested fields.
    inner = [f"_by{i}" for i in range(len(by))]
    if by:
        subjects = subjects.withColumnsRenamed(dict(zip(by, inner)))
        if isinstance(reference, DataFrame):
            reference = reference.withColumnsRenamed(dict(zip(by, inner)))
    counts = contingency_table(
        subjects,
        events,
        reference=reference,
        strata_col=strata_col,
        id_col=roles.id_col,
        arm_col=roles.arm_col,
        by=inner,
        comparison=comparison,
        event_filter=event_filter,
    )
    table = finish_comparison(counts, measure, inner, corrected, describe, ordered=False)
    if by:
        table = table.select(*[F.col(i).alias(c) for i, c in zip(inner, by)], *table.columns[len(by):])
    if ordered:
        table = table.orderBy(*[F.col(i) for i in _quoted(by)], "comp_grp", F.desc("eventN_total"), "strata")
    return table


def _quoted(names: Sequence[str]) -> list[str]:
    return ["`" + n.replace("`", "``") + "`" for n in names]


def frequency_rank(stats: DataFrame) -> DataFrame:
    """Rank strata within each comparison arm by ``eventN_total`` descending.

    Ties go to the smaller stratum. The window is partitioned by arm, so it
    never gathers the whole table into one task.
    """
    w = Window.partitionBy("comp_grp").orderBy(F.desc("eventN_total"), F.asc("strata"))
    return stats.select("comp_grp", "strata", "eventN_total", F.row_number().over(w).alias("rank"))


def approx_compare_arms(
    subjects: DataFrame,
    events: DataFrame,
    reference: str = "Placebo",
    strata_col: str | None = None,
    measure: str = "Risk Ratio",
    roles: StudyRoles = StudyRoles(),
) -> DataFrame:
    """All-arms comparison from sketched (approximate) distinct-subject counts.

    Incidence and arm sizes come from HyperLogLog++ sketches, rounded to
    whole subjects; the 2×2 tables, measures and descriptions then follow
    the exact plan. Use it when exact de-duplication of a very large event
    table is too costly and a ~1% count error is acceptable for screening.
    """
    measure = resolve_measure(measure)
    strata_col = strata_col or roles.body_system_col
    incidence = approx_subject_incidence(subjects, events, strata_col, roles.id_col, roles.arm_col).select(
        "strata", "arm", F.round("subjects_est").cast("long").alias("event")
    )
    sizes = approx_arm_sizes(subjects, roles.id_col, roles.arm_col).select(
        col(roles.arm_col).alias("arm"), F.round("N_est").cast("long").alias("N")
    )
    # a sketched count may exceed the sketched size of its arm
    limits = sizes.select(F.col("arm").alias("_arm"), "N")
    incidence = incidence.join(limits, F.col("arm") == F.col("_arm")).select("strata", "arm", F.least("event", "N").alias("event"))
    counts = contingency_from_incidence(incidence, comparison_pairs(sizes, reference))
    return finish_comparison(counts, measure)
