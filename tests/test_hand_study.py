"""Every operator on the hand-sized study, and its edge-case variants.

The variants add made-up subject and event rows to the study.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortrisk.operators import selection, signals, study
from cohortrisk.plans.compare import compare_arms
from study_fixture import EXPECTED_BY_BODY_SYSTEM, SUBJECT_ROWS, EVENT_ROWS, frames

REL = 1e-8


def table(df):
    return {(r["comp_grp"], r["strata"]): r for r in df.collect()}


def close(a, b):
    if math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=REL, abs_tol=1e-12)


@pytest.fixture(scope="module")
def tables(spark):
    return frames(spark)


@pytest.fixture(scope="module")
def rr(tables):
    return compare_arms(*tables, reference="Control", measure="RR")


@pytest.mark.parametrize("measure", ["RR", "Risk Ratio", "RD", "Risk Difference"])
def test_comparison_by_body_system(tables, measure):
    got = table(compare_arms(*tables, reference="Control", measure=measure))
    assert set(got) == set(EXPECTED_BY_BODY_SYSTEM)
    ratio = measure in ("RR", "Risk Ratio")
    for key, (a, b, n1, n0, est_rr, p_rr, est_rd, p_rd) in EXPECTED_BY_BODY_SYSTEM.items():
        row = got[key]
        assert (row["eventN_comparison"], row["eventN_ref"], row["N_comparison"], row["N_ref"]) == (a, b, n1, n0)
        assert row["eventN_total"] == a + b and row["N_total"] == n1 + n0
        assert close(row["estimate"], est_rr if ratio else est_rd)
        assert close(row["pvalue"], p_rr if ratio else p_rd)
        assert close(row["logp"], -math.log10(p_rr if ratio else p_rd))
        assert row["stat"] == ("Risk Ratio" if ratio else "Risk Difference")
        assert row["ref_grp"] == "Control"


def test_output_order_is_arm_then_frequency(rr):
    keys = [(r["comp_grp"], r["strata"]) for r in rr.collect()]
    assert keys == [("High", "Skin"), ("High", "Gut"), ("High", "Nerve"), ("Low", "Gut"), ("Low", "Skin"), ("Low", "Eye")]


def test_by_preferred_term_separates_the_tests(tables):
    rr = table(compare_arms(*tables, reference="Control", strata_col="AEDECOD"))
    rd = table(compare_arms(*tables, reference="Control", strata_col="AEDECOD", measure="RD"))
    assert len(rr) == 8
    itch_rr = signals.classify(compare_arms(*tables, reference="Control", strata_col="AEDECOD"))
    itch_rd = signals.classify(compare_arms(*tables, reference="Control", strata_col="AEDECOD", measure="RD"))
    assert close(rr[("High", "Itch")]["pvalue"], 0.126630458)
    assert close(rd[("High", "Itch")]["pvalue"], 0.0455002639)
    assert table(itch_rr)[("High", "Itch")]["diffexp"] == "NO"
    assert table(itch_rd)[("High", "Itch")]["diffexp"] == "UP"


def test_subject_event_join_keeps_event_free_subjects(tables):
    joined = study.subject_event_join(*tables)
    assert joined.count() == 18
    assert joined.columns == ["USUBJID", "ARM", "AEBODSYS", "AEDECOD"]
    assert joined.where(F.col("USUBJID") == "X9").count() == 0
    assert joined.where((F.col("USUBJID") == "L3") & F.col("AEBODSYS").isNull()).count() == 1


def test_arm_discovery_and_sizes(tables):
    subjects, _ = tables
    arms = sorted(r[0] for r in study.comparison_arms(subjects, "Control").collect())
    sizes = {r["arm"]: r["N"] for r in study.arm_sizes(subjects).collect()}
    assert arms == ["High", "Low"]
    assert sizes == {"Control": 4, "High": 4, "Low": 3}


def test_classes_and_descriptions(rr):
    classes = {k: r["diffexp"] for k, r in table(signals.classify(rr)).items()}
    assert classes.pop(("High", "Skin")) == "UP"
    assert classes.pop(("High", "Gut")) == "DOWN"
    assert set(classes.values()) == {"NO"}
    assert table(rr)[("High", "Skin")]["tooltip"] == (
        "Group:  Skin<br/>Risk Ratio: 4<br/>P Value: 0.04<br/>Control: 1/5<br/>High: 4/5<br/>"
    )


def test_corrected_description_names_measure_and_arm_sizes(tables):
    rd = table(compare_arms(*tables, reference="Control", measure="RD", corrected=True))
    assert rd[("High", "Skin")]["tooltip"] == (
        "Group:  Skin<br/>Risk Difference: 0.75<br/>P Value: 0<br/>Control: 1/4<br/>High: 4/4<br/>"
    )


@pytest.mark.parametrize(
    "arm, xmin, strata, n_comparisons, n_events",
    [
        ("High", 2.0, ["Skin"], 2, 9),
        ("High", 0.0, ["Gut", "Skin"], 4, 13),
        ("Low", 0.0, [], 0, 0),
    ],
)
def test_brush_selection_and_listings(tables, rr, arm, xmin, strata, n_comparisons, n_events):
    _, events = tables
    chosen = selection.select_region(rr, xmin, 5.0, 1.3, 2.0, arm)
    assert sorted(r[0] for r in chosen.collect()) == strata
    comparisons = selection.comparison_listing(rr, chosen)
    listed_events = selection.event_listing(events, chosen, "AEBODSYS")
    assert comparisons.count() == n_comparisons and "tooltip" not in comparisons.columns
    assert listed_events.count() == n_events
    head = selection.selection_summary(comparisons, chosen).collect()
    assert [tuple(r) for r in head] == [(n_comparisons, len(strata), strata[0] if len(strata) == 1 else None)]
    head = selection.selection_summary(listed_events, chosen).first()
    assert (head["n_rows"], head["n_strata"]) == (n_events, len(strata))


def test_highlight_marks_without_removing(rr):
    alphas = sorted(r["alpha"] for r in signals.highlight(rr, ["Skin"]).collect())
    assert alphas == [0.7, 0.7, 0.7, 0.7, 1.0, 1.0]
    assert signals.highlight(rr, ["No such stratum"]).where(F.col("alpha") == 1.0).count() == 0


def test_nearest_points(rr):
    near = selection.nearest_points(rr, 1.3, 0.1, 100.0, 100.0, 5.0, "Low").collect()
    assert [(r["comp_grp"], r["strata"], r["rank"]) for r in near] == [("Low", "Skin", 1)]
    assert math.isclose(near[0]["distance"], 3.673, rel_tol=1e-3)
    details = selection.nearest_point_details(selection.nearest_points(rr, 1.3, 0.1, 100.0, 100.0, 5.0, "Low")).first()
    assert details["n_points"] == 1 and details["details"] == near[0]["tooltip"]
    empty = selection.nearest_point_details(selection.nearest_points(rr, 99.0, 99.0, 1.0, 1.0, 0.1, "Low")).first()
    assert (empty["n_points"], empty["details"]) == (0, None)


def test_point_sizes_span_two_to_twelve(rr):
    sizes = {r["eventN_total"]: r["size"] for r in signals.point_table(rr).collect()}
    assert sizes[1] == pytest.approx(2.0) and sizes[2] == pytest.approx(7.0) and sizes[5] == pytest.approx(12.0)


def test_event_arm_column_joins_too(spark):
    arm_of = dict(SUBJECT_ROWS)
    rows = [(s, arm_of.get(s, "Low") if s != "H4" else "Low", b, t) for s, b, t in EVENT_ROWS]
    subjects, events = frames(spark, event_rows=rows, event_schema="USUBJID string, ARM string, AEBODSYS string, AEDECOD string")
    got = table(compare_arms(subjects, events, reference="Control"))
    assert got[("High", "Skin")]["eventN_comparison"] == 3
    assert got[("Low", "Skin")]["eventN_comparison"] == 1


def test_null_ids_are_one_subject(spark):
    subjects, events = frames(spark, SUBJECT_ROWS + [(None, "High")], EVENT_ROWS + [(None, "Gut", "Nausea")])
    got = table(compare_arms(subjects, events, reference="Control"))
    assert got[("High", "Gut")]["N_comparison"] == 5
    assert got[("High", "Gut")]["eventN_comparison"] == 1


def test_subject_in_two_arms_counts_in_both(spark):
    subjects, events = frames(spark, SUBJECT_ROWS + [("H1", "Low")])
    got = table(compare_arms(subjects, events, reference="Control"))
    assert got[("Low", "Skin")]["N_comparison"] == 4 and got[("Low", "Skin")]["eventN_comparison"] == 2
    assert got[("High", "Skin")]["eventN_comparison"] == 4


def test_arm_without_events_is_zero_filled(spark):
    subjects, events = frames(spark, SUBJECT_ROWS + [("M1", "Mid")])
    got = table(compare_arms(subjects, events, reference="Control"))
    mid = {k[1]: r for k, r in got.items() if k[0] == "Mid"}
    assert set(mid) == {"Gut", "Skin"}
    assert all(r["eventN_comparison"] == 0 and r["estimate"] == 0.0 for r in mid.values())


def test_null_arm_is_not_an_arm(spark, rr):
    subjects, events = frames(spark, SUBJECT_ROWS + [("N1", None)])
    got = compare_arms(subjects, events, reference="Control").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in rr.collect()]


def test_empty_string_is_a_stratum(spark):
    subjects, events = frames(spark, event_rows=EVENT_ROWS + [("L3", "", "Odd")])
    got = table(compare_arms(subjects, events, reference="Control"))
    assert got[("Low", "")]["eventN_comparison"] == 1 and got[("Low", "")]["eventN_ref"] == 0
    assert len(got) == len(EXPECTED_BY_BODY_SYSTEM) + 1


def test_no_rows_without_reference_subjects(tables):
    assert compare_arms(*tables, reference="Nobody").count() == 0


def test_single_comparison_equals_its_slice(tables, rr):
    one = compare_arms(*tables, reference="Control", comparison="Low").collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in rr.where(F.col("comp_grp") == "Low").collect()]


def test_unknown_measure_fails_before_any_job(tables, spark):
    jobs_before = spark.sparkContext.statusTracker().getJobIdsForGroup()
    with pytest.raises(ValueError):
        compare_arms(*tables, reference="Control", measure="OR")
    assert spark.sparkContext.statusTracker().getJobIdsForGroup() == jobs_before


def test_role_checks(tables):
    subjects, events = tables
    with pytest.raises(ValueError):
        compare_arms(subjects, events, reference="Control", strata_col="USUBJID")
    with pytest.raises(ValueError):
        compare_arms(subjects, events, reference="Control", strata_col="AESEV")
    with pytest.raises(ValueError):
        compare_arms(subjects.drop("ARM"), events, reference="Control")


def test_repeating_rows_changes_nothing(tables, rr):
    subjects, events = tables
    again = compare_arms(subjects.unionByName(subjects), events.unionByName(events).repartition(5), reference="Control")
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in rr.collect()]


def test_group_columns_with_dots_and_spaces(tables, rr):
    subjects, events = tables
    grouped = subjects.withColumn("site.group one", F.lit("all"))
    got = compare_arms(grouped, events, reference="Control", by=["site.group one"])
    assert got.columns[0] == "site.group one"
    assert [tuple(r)[1:] for r in got.collect()] == [tuple(r) for r in rr.collect()]
