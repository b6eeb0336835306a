"""Random small studies against a brute-force count, and laws of the comparison."""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortrisk.plans.compare import approx_compare_arms, compare_arms
from cohortrisk.sources.tables import read_adverse_events, read_subjects

# Made-up ids, arms and strata, with NULLs, empty strings and label variants.
IDS = st.sampled_from(["s1", "s2", "s3", "s4", "s5", "s6", None])
ARMS = st.sampled_from(["Ref", "A", "B", "ref", None])
STRATA = st.sampled_from(["x", "y", "z", "", None])


def brute_force(subjects, events, reference):
    members = {(i, a) for i, a in subjects if a is not None}
    arms = defaultdict(set)
    for i, a in members:
        arms[a].add(i)
    having = defaultdict(set)
    for i, s in events:
        if s is None:
            continue
        for arm, ids in arms.items():
            if i in ids:
                having[(s, arm)].add(i)
    out = {}
    if reference not in arms:
        return out
    strata = {s for s, _ in having}
    for arm in arms:
        if arm == reference:
            continue
        for s in strata:
            a, b = len(having[(s, arm)]), len(having[(s, reference)])
            if a + b:
                out[(arm, s)] = (a, b, len(arms[arm]), len(arms[reference]))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    subjects=st.lists(st.tuples(IDS, ARMS), min_size=1, max_size=14),
    events=st.lists(st.tuples(IDS, STRATA), max_size=25),
)
def test_counts_match_brute_force(spark, subjects, events):
    s_df = spark.createDataFrame(subjects, "USUBJID string, ARM string")
    e_df = spark.createDataFrame(events, "USUBJID string, AEBODSYS string")
    rows = compare_arms(s_df, e_df, reference="Ref").collect()
    got = {(r["comp_grp"], r["strata"]): (r["eventN_comparison"], r["eventN_ref"], r["N_comparison"], r["N_ref"]) for r in rows}
    assert got == brute_force(subjects, events, "Ref")
    for r in rows:
        a, b, n1, n0 = got[(r["comp_grp"], r["strata"])]
        m, t = a + b, n1 + n0
        var = m * (t - m) * n1 * n0 / (t * t * (t - 1))
        num = a - m * n1 / t
        if var > 0:
            assert math.isclose(r["pvalue"], math.erfc(abs(num) / math.sqrt(var) / math.sqrt(2)), rel_tol=1e-9)
        else:
            assert r["pvalue"] is None if num == 0 else r["pvalue"] == 0.0


def test_laws_on_the_study_tables(spark, sf001):
    subjects, events = read_subjects(spark, sf001), read_adverse_events(spark, sf001)
    stats = compare_arms(subjects, events, reference="Placebo")
    assert stats.where(
        (F.col("eventN_comparison") > F.col("N_comparison")) | (F.col("eventN_ref") > F.col("N_ref"))
    ).count() == 0
    arms = [r[0] for r in stats.select("comp_grp").distinct().collect()]
    union = None
    for arm in arms:
        one = compare_arms(subjects, events, reference="Placebo", comparison=arm, ordered=False)
        union = one if union is None else union.unionByName(one)
    assert union.exceptAll(stats).count() == 0 and stats.exceptAll(union).count() == 0


def test_sketched_comparison_is_close_to_exact(spark, sf001):
    subjects, events = read_subjects(spark, sf001), read_adverse_events(spark, sf001)
    exact = {(r["comp_grp"], r["strata"]): r for r in compare_arms(subjects, events).collect()}
    approx = {(r["comp_grp"], r["strata"]): r for r in approx_compare_arms(subjects, events).collect()}
    assert set(approx) == set(exact)
    for key, row in exact.items():
        for column in ("eventN_comparison", "eventN_ref", "N_comparison", "N_ref"):
            assert abs(approx[key][column] - row[column]) <= max(1, 0.05 * row[column])
