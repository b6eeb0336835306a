"""Subject incidence and the 2×2 tables behind every comparison.

Plan shape (one read of the event table for all arms):

1. events → distinct (subject id, stratum) with a non-NULL stratum. The
   partial aggregate runs map-side, so a hot stratum or a hot subject
   collapses before the shuffle, and the shuffle spreads by subject.
2. subjects → distinct (groups, subject id, arm) with a non-NULL arm.
3. Join 1 and 2 on the id (NULL-safe). Each output row is a distinct
   (groups, id, arm, stratum), so a plain count per (groups, stratum, arm)
   is the number of distinct subjects: no second distinct is needed.
4. Route each incidence row to every comparison it takes part in, as the
   comparison arm or as the reference arm, with one equi-join on the arm
   label; one conditional sum per comparison and stratum then gives
   zero-filled ``a`` and ``b``.

Steps 3-4 work on tables of at most strata × arms rows per group; adaptive
execution measures them at run time and broadcasts them when small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.operators.study import arm_members, arm_sizes
from cohortrisk.sources.roles import check_stratum, col, require_columns


def subject_strata(
    events: DataFrame,
    strata_col: str,
    id_col: str = "USUBJID",
    event_filter: Column | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Distinct (subject id, stratum, extra...) of the counted events.

    Output columns ``_eid``, ``strata`` and ``extra...``. Events with a NULL
    stratum or failing ``event_filter`` are not counted.
    """
    require_columns(events, [id_col, strata_col], "event")
    kept = events.where(col(strata_col).isNotNull())
    if event_filter is not None:
        kept = kept.where(event_filter)
    return kept.select(
        col(id_col).alias("_eid"), col(strata_col).alias("strata"), *extra
    ).distinct()


def event_arm(events: DataFrame, arm_col: str) -> list[Column]:
    """The arm that events are recorded under, as ``_earm``, if the table carries it."""
    return [col(arm_col).alias("_earm")] if arm_col in events.columns else []


def same_subject(members: DataFrame, pairs: DataFrame) -> list[Column]:
    """Join condition of arm members and event pairs: the id and, where events carry one, the arm."""
    cond = [members["_sid"].eqNullSafe(pairs["_eid"])]
    return cond + [members["arm"].eqNullSafe(pairs["_earm"])] if "_earm" in pairs.columns else cond


def subject_incidence(
    subjects: DataFrame,
    events: DataFrame,
    strata_col: str = "AEBODSYS",
    id_col: str = "USUBJID",
    arm_col: str = "ARM",
    by: Sequence[str] = (),
    event_filter: Column | None = None,
) -> DataFrame:
    """Distinct subjects with at least one event, per (by..., stratum, arm).

    Events join subjects on the id and, when the event table also carries
    the arm column, on the arm: an event recorded under another arm than its
    subject's then counts nowhere. Only pairs with at least one subject
    appear. Output ``by...``, ``strata``, ``arm``, ``event``.
    """
    check_stratum(strata_col, id_col, arm_col)
    members = arm_members(subjects, id_col, arm_col, by)
    pairs = subject_strata(events, strata_col, id_col, event_filter, event_arm(events, arm_col))
    joined = members.join(pairs, same_subject(members, pairs))
    return joined.groupBy(*by, "strata", "arm").agg(F.count(F.lit(1)).alias("event"))


def with_reference(sizes: DataFrame, reference, by: Sequence[str] = ()) -> DataFrame:
    """Arm sizes with the reference arm of their group as column ``ref_grp``.

    ``reference`` is an arm label shared by every group, taken as a value of the
    arm column's type, or a DataFrame with
    columns (by..., ref_grp) naming each group's reference arm; groups it does
    not name are left out.
    """
    if not isinstance(reference, DataFrame):
        return sizes.withColumn("ref_grp", F.lit(reference).cast(sizes.schema["arm"].dataType))
    if not by:
        raise ValueError("a table of reference arms needs the group columns it is keyed by")
    refs = reference.select(*by, "ref_grp")
    return sizes.join(refs, [sizes[c].eqNullSafe(refs[c]) for c in by]).select(
        *[sizes[c] for c in by], sizes["arm"], sizes["N"], refs["ref_grp"]
    )


def comparison_pairs(
    sizes: DataFrame, reference, by: Sequence[str] = (), comparison=None
) -> DataFrame:
    """Every comparison arm with its reference arm and both sizes.

    Rows only exist for groups whose reference arm has a subject. Output
    (by..., ref_grp, comp_grp, N_comparison, N_ref).

    One aggregate per group over the arm sizes (one row per arm label)
    yields the reference size and the list of comparison arms, which is
    exploded back into rows: the sizes are computed once, and no join or
    cross join is needed to pair every arm with its group's reference.
    """
    labelled = with_reference(sizes, reference, by)
    is_ref = F.col("arm") == F.col("ref_grp")
    compared = ~is_ref if comparison is None else (~is_ref & (F.col("arm") == F.lit(comparison).cast(sizes.schema["arm"].dataType)))
    per_group = labelled.groupBy(*by, "ref_grp").agg(
        F.max(F.when(is_ref, F.col("N"))).alias("N_ref"),
        F.collect_list(F.when(compared, F.struct(F.col("arm").alias("arm"), F.col("N").alias("N")))).alias("_arms"),
    )
    return (
        per_group.where(F.col("N_ref").isNotNull())
        .select(*by, "ref_grp", "N_ref", F.explode("_arms").alias("_arm"))
        .select(
            *by,
            "ref_grp",
            F.col("_arm.arm").alias("comp_grp"),
            F.col("_arm.N").alias("N_comparison"),
            "N_ref",
        )
    )


def arm_roles(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each arm's role in each comparison: two rows per comparison pair.

    One row keyed by the comparison arm (``_is_ref`` false) and one keyed by
    the reference arm (``_is_ref`` true), so a single equi-join on the arm
    label routes every incidence row to every comparison it takes part in.
    """
    cols = [*by, "comp_grp", "ref_grp", "N_comparison", "N_ref"]
    return pairs.select(*cols, F.col("comp_grp").alias("_role_arm"), F.lit(False).alias("_is_ref")).unionByName(
        pairs.select(*cols, F.col("ref_grp").alias("_role_arm"), F.lit(True).alias("_is_ref"))
    )


def paired_sums(
    incidence: DataFrame,
    pairs: DataFrame,
    values: Sequence[str] = ("event",),
    by: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Each value summed for both arms of every pair, per stratum of either.

    ``incidence`` has (by..., within..., strata, arm, values...); ``pairs`` comes
    from :func:`comparison_pairs` and is keyed by ``by`` (groups of subjects).
    ``within`` are further keys of the incidence only, such as a data cut.
    Values of a pair are named ``<value>_comparison`` and ``<value>_ref``.

    The incidence is joined once to :func:`arm_roles` on (by..., arm) and
    summed per comparison with one conditional aggregate, which zero-fills a
    stratum seen in only one arm of a pair.
    """
    roles = arm_roles(pairs, by)
    cond = [incidence[c].eqNullSafe(roles[c]) for c in by] + [incidence["arm"] == roles["_role_arm"]]
    joined = incidence.join(roles, cond).select(
        *[incidence[c] for c in by],
        *[incidence[c] for c in within],
        roles["comp_grp"],
        roles["ref_grp"],
        incidence["strata"],
        roles["N_comparison"],
        roles["N_ref"],
        *[F.when(~roles["_is_ref"], incidence[v]).otherwise(F.lit(0)).alias(f"{v}_comparison") for v in values],
        *[F.when(roles["_is_ref"], incidence[v]).otherwise(F.lit(0)).alias(f"{v}_ref") for v in values],
    )
    sums = [F.sum(f"{v}_{side}").cast("long").alias(f"{v}_{side}") for v in values for side in ("comparison", "ref")]
    return joined.groupBy(*by, *within, "comp_grp", "ref_grp", "strata", "N_comparison", "N_ref").agg(*sums)


def contingency_from_incidence(
    incidence: DataFrame,
    pairs: DataFrame,
    by: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """2×2 counts per (by..., within..., comp_grp, stratum) with a + b > 0; see :func:`paired_sums`."""
    return paired_sums(incidence, pairs, ("event",), by, within).select(
        *by,
        *within,
        "comp_grp",
        "ref_grp",
        "strata",
        F.col("event_comparison").alias("eventN_comparison"),
        F.col("event_ref").alias("eventN_ref"),
        (F.col("event_comparison") + F.col("event_ref")).alias("eventN_total"),
        "N_comparison",
        "N_ref",
        (F.col("N_comparison") + F.col("N_ref")).alias("N_total"),
    )


def contingency_table(
    subjects: DataFrame,
    events: DataFrame,
    reference="Placebo",
    strata_col: str = "AEBODSYS",
    id_col: str = "USUBJID",
    arm_col: str = "ARM",
    by: Sequence[str] = (),
    comparison=None,
    event_filter: Column | None = None,
) -> DataFrame:
    """2×2 counts of every comparison arm against the reference arm, per stratum.

    Columns (by..., comp_grp, ref_grp, strata, eventN_comparison, eventN_ref,
    eventN_total, N_comparison, N_ref, N_total). A stratum appears for a pair
    of arms only when one of them has a subject with an event in it.
    """
    incidence = subject_incidence(subjects, events, strata_col, id_col, arm_col, by, event_filter)
    sizes = arm_sizes(subjects, id_col, arm_col, by)
    pairs = comparison_pairs(sizes, reference, by, comparison)
    return contingency_from_incidence(incidence, pairs, by)


def incidence_pivot(incidence: DataFrame, comparison: str, reference: str) -> DataFrame:
    """Side-by-side zero-filled incidence of two arms, one row per stratum.

    Strata where neither arm has an event do not appear. Conditional sums in
    one aggregate keep this a single pass over the incidence table.
    """
    pair = incidence.where(F.col("arm").isin(comparison, reference))
    return pair.groupBy("strata").agg(
        F.sum(F.when(F.col("arm") == F.lit(comparison), F.col("event")).otherwise(F.lit(0))).cast("long").alias("eventN_comparison"),
        F.sum(F.when(F.col("arm") == F.lit(reference), F.col("event")).otherwise(F.lit(0))).cast("long").alias("eventN_ref"),
    )
