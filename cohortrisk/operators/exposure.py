"""Time on treatment, and event rates over the time at risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.operators.incidence import comparison_pairs, paired_sums
from cohortrisk.sources.roles import StudyRoles, check_stratum, col, require_columns

DAYS_PER_YEAR = 365.25


def treatment_periods(subjects: DataFrame, by: list[str], start_col: str = "TRTSDT", end_col: str = "TRTEDT") -> DataFrame:
    """First and last day of treatment per ``by``, from all rows of a subject.

    Output ``by...``, ``first_day``, ``last_day`` and ``days``, both days counted.
    Subjects that lack either date, or end before they start, are left out.
    """
    require_columns(subjects, [*by, start_col, end_col], "subject")
    periods = subjects.groupBy(*[col(c) for c in by]).agg(F.min(col(start_col)).alias("first_day"), F.max(col(end_col)).alias("last_day"))
    return periods.where(F.col("first_day") <= F.col("last_day")).withColumn("days", F.datediff("last_day", "first_day") + 1)


def first_events(
    subjects: DataFrame, events: DataFrame, strata_col: str, roles: StudyRoles = StudyRoles(), date_col: str = "ASTDT"
) -> tuple[DataFrame, DataFrame]:
    """Treatment periods per arm and subject, and each subject's first event within them.

    The first table has ``arm, _sid, first_day, last_day, days``; the second
    ``arm, _sid, strata, days, day``: the treatment day, from 1, of the first event
    in the stratum. Events without a date or a stratum never count.
    """
    check_stratum(strata_col, roles.id_col, roles.arm_col)
    require_columns(events, [roles.id_col, strata_col, date_col], "event")
    known = subjects.where(col(roles.arm_col).isNotNull()).withColumnsRenamed({roles.arm_col: "arm", roles.id_col: "_sid"})
    periods = treatment_periods(known, ["arm", "_sid"])
    # an id has few different days and strata, however often its records repeat
    dated = (
        events.where(col(strata_col).isNotNull() & col(date_col).isNotNull())
        .select(col(roles.id_col).alias("_eid"), col(strata_col).alias("strata"), col(date_col).alias("_date"))
        .distinct()
    )
    during = periods.join(
        dated, periods["_sid"].eqNullSafe(dated["_eid"]) & F.col("_date").between(F.col("first_day"), F.col("last_day"))
    )
    first = during.groupBy("arm", "_sid", "strata", "first_day", "days").agg(F.min("_date").alias("_date"))
    return periods, first.select("arm", "_sid", "strata", "days", (F.datediff("_date", "first_day") + 1).alias("day"))


def exposure_rates(
    subjects: DataFrame, events: DataFrame, reference="Placebo", strata_col: str = "AEBODSYS", roles: StudyRoles = StudyRoles()
) -> DataFrame:
    """Subjects with an event per 100 years at risk, every arm against ``reference``.

    A subject is at risk from the start of treatment to its first event in the
    stratum, or to the end of treatment. Output ``comp_grp, ref_grp, strata,
    eventN_comparison, eventN_ref, years_comparison, years_ref, rate_comparison,
    rate_ref, rate_ratio``; the ratio is infinite where only the comparison arm
    has events.

    Subjects without an event are never paired with strata: each arm's whole
    time on treatment is summed once, and the time that subjects were no longer at
    risk after a first event is taken off per stratum.
    """
    periods, first = first_events(subjects, events, strata_col, roles)
    pairs = comparison_pairs(periods.groupBy("arm").agg(F.sum("days").alias("N")), reference)
    per_arm = first.groupBy("strata", "arm").agg(F.count(F.lit(1)).alias("eventN"), F.sum(F.col("days") - F.col("day")).alias("after"))
    sums = paired_sums(per_arm, pairs, ("eventN", "after"))
    for side in ("comparison", "ref"):
        sums = sums.withColumn(f"years_{side}", (F.col(f"N_{side}") - F.col(f"after_{side}")) / F.lit(DAYS_PER_YEAR))
        sums = sums.withColumn(f"rate_{side}", F.lit(100.0) * F.col(f"eventN_{side}") / F.col(f"years_{side}"))
    ratio = F.when(F.col("eventN_ref") == 0, F.lit(float("inf"))).otherwise(F.col("rate_comparison") / F.nullif(F.col("rate_ref"), F.lit(0.0)))
    return sums.select(
        "comp_grp", "ref_grp", "strata", "eventN_comparison", "eventN_ref",
        "years_comparison", "years_ref", "rate_comparison", "rate_ref", ratio.alias("rate_ratio"),
    )
