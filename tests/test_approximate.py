"""Sketched counts stay within 5% of the exact ones on every row."""

from __future__ import annotations

from cohortrisk.operators.approximate import approx_arm_sizes, approx_subject_incidence
from cohortrisk.operators.incidence import subject_incidence
from cohortrisk.operators.study import arm_sizes
from cohortrisk.sources.tables import read_adverse_events, read_subjects


def test_sketched_incidence_and_sizes(spark, sf001):
    subjects, events = read_subjects(spark, sf001), read_adverse_events(spark, sf001)
    exact = {(r["strata"], r["arm"]): r["event"] for r in subject_incidence(subjects, events).collect()}
    approx = {(r["strata"], r["arm"]): r["subjects_est"] for r in approx_subject_incidence(subjects, events).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    exact_n = {r["arm"]: r["N"] for r in arm_sizes(subjects).collect()}
    approx_n = {r["ARM"]: r["N_est"] for r in approx_arm_sizes(subjects).collect()}
    assert set(approx_n) == set(exact_n)
    assert all(abs(approx_n[k] - exact_n[k]) <= 0.05 * exact_n[k] for k in exact_n)


def test_null_id_counts_as_one_subject(spark):
    subjects = spark.createDataFrame([(None, "A"), (None, "A"), ("x", "A"), ("y", "B")], "USUBJID string, ARM string")
    got = {r["ARM"]: r["N_est"] for r in approx_arm_sizes(subjects).collect()}
    assert got == {"A": 2.0, "B": 1.0}
