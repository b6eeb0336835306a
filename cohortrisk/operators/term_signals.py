"""Signals of single terms that use more than one pair of arms or one term at a time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.functions.measures import with_normal_test
from cohortrisk.operators.incidence import subject_incidence
from cohortrisk.operators.study import arm_sizes
from cohortrisk.operators.summary import TERM
from cohortrisk.sources.roles import StudyRoles, col


def dose_trend(
    subjects: DataFrame, events: DataFrame, doses: Mapping[str, float], strata_col: str = "AEDECOD", roles: StudyRoles = StudyRoles()
) -> DataFrame:
    """Cochran-Armitage test for a risk that rises or falls with the dose.

    ``doses`` gives the dose of each arm that takes part. Output ``strata,
    eventN_total, N_total, estimate, pvalue, logp``; ``estimate`` is the change in
    risk per unit of dose.
    """
    dose = F.create_map(*[F.lit(x) for arm, x in doses.items() for x in (arm, float(x))])
    treated = subjects.where(col(roles.arm_col).isin(list(doses)))
    sizes = arm_sizes(treated, roles.id_col, roles.arm_col).withColumn("_x", dose[F.col("arm")])
    totals = sizes.select(F.struct(F.sum("N").alias("n"), F.sum(F.col("N") * F.col("_x")).alias("x"), F.sum(F.col("N") * F.col("_x") ** 2).alias("xx"))).scalar()
    found = subject_incidence(treated, events, strata_col, roles.id_col, roles.arm_col).withColumn("_x", dose[F.col("arm")])
    strata = found.groupBy("strata").agg(F.sum("event").alias("eventN_total"), F.sum(F.col("event") * F.col("_x")).alias("_ax")).withColumn("_t", totals)
    strata = strata.withColumns(
        {
            "N_total": F.expr("_t.n"),
            "_m": F.expr("CAST(eventN_total AS DOUBLE)"),
            "_u": F.expr("_ax - eventN_total * _t.x / _t.n"),
            "_d": F.expr("_t.xx - _t.x * _t.x / _t.n"),
        }
    )
    tested = with_normal_test(strata, "_u", "CASE WHEN N_total > 1 THEN _m * (N_total - _m) * _d / (CAST(N_total AS DOUBLE) * (N_total - 1)) END")
    estimate = F.expr("CASE WHEN _d > 0 THEN _u / _d END")
    return tested.withColumn("estimate", estimate).select("strata", "eventN_total", "N_total", "estimate", "pvalue", "logp")


def shrunken_ratios(summary: DataFrame, reference: str = "Placebo") -> DataFrame:
    """Risk ratios of terms, drawn towards the mean of their body system.

    ``summary`` comes from :func:`cohortrisk.operators.summary.event_summary`. The
    fewer events a term has, the more of its distance from the mean is taken for
    chance (DerSimonian-Laird estimate of the spread between terms). Output
    ``comp_grp, body_system, term, eventN_comparison, eventN_ref, raw_ratio,
    estimate``, where either arm has an event.
    """
    terms = summary.where(F.col("level") == F.lit(TERM))
    key = ["body_system", "term"]
    of_ref = terms.where(F.col("arm") == F.lit(reference)).select(*key, F.col("n").alias("eventN_ref"), F.col("N_arm").alias("_n0"))
    compared = (
        terms.where(F.col("arm") != F.lit(reference))
        .select(F.col("arm").alias("comp_grp"), *key, F.col("n").alias("eventN_comparison"), F.col("N_arm").alias("_n1"))
        .join(of_ref, key)
        .where("eventN_comparison + eventN_ref > 0")
        .withColumns({"_a": F.expr("eventN_comparison + 0.5D"), "_b": F.expr("eventN_ref + 0.5D")})
        .withColumns({"_y": F.expr("ln((_a / (_n1 + 1)) / (_b / (_n0 + 1)))"), "_v": F.expr("1 / _a - 1D / (_n1 + 1) + 1 / _b - 1D / (_n0 + 1)")})
        .withColumn("_w", F.expr("1 / _v"))
    )
    system = Window.partitionBy("comp_grp", "body_system")

    def total(sql: str):
        return F.sum(F.expr(sql)).over(system)

    centred = compared.withColumns({"_k": F.count(F.lit(1)).over(system), "_sw": total("_w"), "_sww": total("_w * _w"), "_m": total("_w * _y") / total("_w")})
    spread = centred.withColumn("_q", total("_w * (_y - _m) * (_y - _m)")).withColumn(
        "_t", F.expr("CASE WHEN _k > 1 THEN greatest((_q - _k + 1) / (_sw - _sww / _sw), 0D) ELSE 0D END")
    )
    return spread.withColumn("_mean", total("_y / (_v + _t)") / total("1 / (_v + _t)")).select(
        "comp_grp", *key, "eventN_comparison", "eventN_ref", F.exp("_y").alias("raw_ratio"), F.expr("exp((_t * _y + _v * _mean) / (_t + _v))").alias("estimate")
    )
