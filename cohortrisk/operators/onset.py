"""When first events begin: cumulative incidence by treatment day, and its comparison between arms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.functions.measures import with_normal_test
from cohortrisk.operators.exposure import first_events
from cohortrisk.sources.roles import StudyRoles


def onset_table(subjects: DataFrame, events: DataFrame, strata_col: str = "AEBODSYS", roles: StudyRoles = StudyRoles()) -> DataFrame:
    """First events and subjects still at risk, for every arm on each day that has a first event in some arm.

    Output ``arm, strata, day, at_risk, events``. A subject is at risk of a stratum
    until its first event there or the end of its treatment.

    Subjects are never paired with strata: the subjects of an arm still on
    treatment are counted by day, and those with an earlier event in the stratum are
    taken off. All tables after the first counts have days × strata × arms rows at most.
    """
    periods, first = first_events(subjects, events, strata_col, roles)
    per_day = periods.groupBy("arm", "days").agg(F.count(F.lit(1)).alias("_n"))
    every_day = per_day.groupBy("arm").agg(F.max("days").alias("_last")).select("arm", F.explode(F.sequence(F.lit(1), "_last")).alias("day"))
    onwards = Window.partitionBy("arm").orderBy(F.desc("day"))
    ends = per_day.withColumnRenamed("days", "day")
    treated = every_day.join(ends, ["arm", "day"], "left").select("arm", "day", F.sum(F.coalesce("_n", F.lit(0))).over(onwards).alias("_treated"))

    counted = first.groupBy("arm", "strata", "day", "days").agg(F.count(F.lit(1)).alias("_n"))
    arms = periods.select(F.sort_array(F.collect_set("arm"))).scalar()
    asked = counted.select("strata", "day").distinct().withColumn("_arms", arms).select(F.explode("_arms").alias("arm"), "strata", "day")
    none = F.lit(0).cast("long")
    # on its day an event takes a subject off; when treatment would have ended, the arm's count drops it as well
    changes = (
        counted.select("arm", "strata", "day", F.col("_n").alias("_events"), F.col("_n").alias("_off"), F.lit(False).alias("_asked"))
        .union(counted.select("arm", "strata", F.col("days").alias("day"), none, -F.col("_n"), F.lit(False)))
        .union(asked.select("arm", "strata", "day", none, none, F.lit(True)))
        .groupBy("arm", "strata", "day")
        .agg(F.sum("_events").alias("events"), F.sum("_off").alias("_off"), F.max("_asked").alias("_asked"))
    )
    earlier = Window.partitionBy("arm", "strata").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    gone = changes.withColumn("_gone", F.coalesce(F.sum("_off").over(earlier), none)).where("_asked")
    at_risk = F.coalesce("_treated", none) - F.col("_gone")
    return gone.join(treated, ["arm", "day"], "left").select("arm", "strata", "day", at_risk.alias("at_risk"), "events")


def onset_curves(onset: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of each arm with a first event by each day.

    One row per arm, stratum and day with a first event: ``arm, strata, day,
    at_risk, events, cum_incidence``.
    """
    so_far = Window.partitionBy("arm", "strata").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    free = F.product(F.lit(1.0) - F.col("events") / F.col("at_risk")).over(so_far)
    return onset.where("events > 0").select("arm", "strata", "day", "at_risk", "events", (F.lit(1.0) - free).alias("cum_incidence"))


def compare_onset(onset: DataFrame, reference: str = "Placebo") -> DataFrame:
    """Log-rank test of every arm against ``reference`` over the whole course of treatment.

    ``estimate`` is the ratio of observed to expected events in the arm over that in
    the reference. Output ``comp_grp, ref_grp, strata, eventN_comparison,
    eventN_ref, expected_comparison, expected_ref, estimate, pvalue, logp``.
    """
    of_ref = onset.where(F.col("arm") == F.lit(reference)).select("strata", "day", F.col("at_risk").alias("r0"), F.col("events").alias("e0"))
    days = (
        onset.where(F.col("arm") != F.lit(reference))
        .select(F.col("arm").alias("comp_grp"), "strata", "day", F.col("at_risk").alias("r1"), F.col("events").alias("e1"))
        .join(of_ref, ["strata", "day"])
        .withColumns({"e": F.expr("CAST(e1 + e0 AS DOUBLE)"), "r": F.expr("CAST(r1 + r0 AS DOUBLE)")})
        .where("e > 0")
    )
    spread = "CASE WHEN r > 1 THEN e * (r - e) * r1 * r0 / (r * r * (r - 1)) ELSE 0.0D END"
    sums = days.groupBy("comp_grp", F.lit(reference).alias("ref_grp"), "strata").agg(
        F.sum("e1").alias("eventN_comparison"),
        F.sum("e0").alias("eventN_ref"),
        F.sum(F.expr("e * r1 / r")).alias("expected_comparison"),
        F.sum(F.expr("e * r0 / r")).alias("expected_ref"),
        F.sum(F.expr(spread)).alias("_spread"),
    )
    estimate = F.expr(
        "CASE WHEN expected_comparison = 0 OR expected_ref = 0 THEN CAST(NULL AS DOUBLE) "
        "WHEN eventN_ref = 0 THEN CAST('Infinity' AS DOUBLE) "
        "ELSE (eventN_comparison / expected_comparison) / (eventN_ref / expected_ref) END"
    )
    return with_normal_test(sums, "eventN_comparison - expected_comparison", "_spread").withColumn("estimate", estimate).select(
        "comp_grp", "ref_grp", "strata", "eventN_comparison", "eventN_ref", "expected_comparison", "expected_ref", "estimate", "pvalue", "logp"
    )
