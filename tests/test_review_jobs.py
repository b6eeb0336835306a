"""The jobs of a safety review against plain-Python counts, on clean and on odd tables."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortrisk.cli import main
from cohortrisk.operators.signals import adjust_pvalues
from cohortrisk.plans import jobs, review_jobs
from cohortrisk.plans.compare import compare_arms
from cohortrisk.plans.pooled import compare_pooled
from cohortrisk.plans.saved import SavedComparison, compare_saved, load_settings, write_signal_events
from plain_study import Study, affected, arms_of, classed, clean_roster, first_events, latest_records, p_value, periods, ratio_test, two_by_two
from rowmatch import diff_rows
from study_fixture import frames


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def study(folder):
    return Study(folder)


def same(found, expected):
    problems = diff_rows([tuple(r) for r in found.collect()], expected)
    assert not problems, "\n".join(problems)


def test_event_summary(spark, folder, study):
    arms = arms_of(study.subjects)
    levels = {
        "ANY": affected(study.adverse_events, lambda e: (None, None)),
        "SYSTEM": affected(study.adverse_events, lambda e: None if e["AEBODSYS"] is None else (e["AEBODSYS"], None)),
        "TERM": affected(study.adverse_events, lambda e: None if e["AEBODSYS"] is None or e["AEDECOD"] is None else (e["AEBODSYS"], e["AEDECOD"])),
    }
    expected = []
    for level, categories in levels.items():
        for (system, term), met in categories.items():
            counts = {a: len(ids & met) for a, ids in arms.items()}
            if level == "ANY" or any(counts.values()):
                expected += [(a, level, system, term, n, len(arms[a]), 100 * n / len(arms[a])) for a, n in counts.items()]
    same(review_jobs.adverse_event_summary(spark, folder), expected)


def test_event_summary_sends_one_row_per_subject(spark, folder):
    """A row becomes one for every level only after the join, so no shuffle of events follows a Generate."""
    plan = review_jobs.adverse_event_summary(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    below_join = plan[plan.rindex("Join Inner") :]
    assert "collect_set" in below_join and "Generate" not in below_join


def test_event_summary_without_events(spark):
    subjects, events = frames(spark)
    found = review_jobs.summary.event_summary(subjects, events.where("false"))
    assert sorted(tuple(r)[:5] for r in found.collect()) == [(a, "ANY", None, None, 0) for a in ("Control", "High", "Low")]


def test_pooled_studies(spark, folder, study):
    sums, sizes = defaultdict(lambda: [0.0] * 6), defaultdict(lambda: [0, 0, 0])
    for name in {s["STUDYID"] for s in study.subjects}:
        own = [s for s in study.subjects if s["STUDYID"] == name]
        members = arms_of(own)
        for arm in members.keys() - {"Placebo"} if "Placebo" in members else ():
            for k, x in enumerate((1, len(members[arm]), len(members["Placebo"]))):
                sizes[arm][k] += x
        for key, (a, b, n1, n0) in two_by_two(own, study.adverse_events).items():
            m, t = a + b, n1 + n0
            terms = a, b, a * n0 / t, b * n1 / t, a - m * n1 / t, m * (t - m) * n1 * n0 / (t * t * (t - 1))
            sums[key] = [x + y for x, y in zip(sums[key], terms)]
    expected = []
    for (arm, stratum), (a, b, over, under, excess, spread) in sums.items():
        p = p_value(excess / math.sqrt(spread) if spread else None)
        expected.append((arm, "Placebo", stratum, sizes[arm][0], int(a), int(b), *sizes[arm][1:], over / under if under else math.inf, p))
    assert expected
    same(review_jobs.compare_pooled_studies(spark, folder).drop("logp"), expected)


def test_one_study_pools_to_the_plain_comparison(spark):
    subjects, events = frames(spark)
    columns = ["comp_grp", "strata", "eventN_comparison", "eventN_ref", "N_comparison", "N_ref", "estimate", "pvalue", "logp"]
    pooled = compare_pooled(subjects.withColumn("STUDYID", F.lit("S")), events, "Control")
    same(pooled.select(columns), [tuple(r) for r in compare_arms(subjects, events, "Control").select(columns).collect()])


def test_exposure_rates(spark, folder, study):
    treated = periods(study, "ARM", "USUBJID")
    first = first_events(study, treated)
    rates = {}
    for stratum in {k[0] for k in first}:
        for arm in {k[0] for k in treated}:
            own = [(start, first.get((stratum, arm, s)), end) for (a, s), (start, end) in treated.items() if a == arm]
            years = sum(((f or end) - start).days + 1 for start, f, end in own) / 365.25
            n = sum(f is not None for _, f, _ in own)
            rates[stratum, arm] = n, years, 100 * n / years
    expected = []
    for (stratum, arm), (n, years, rate) in rates.items():
        n0, years0, rate0 = rates[stratum, "Placebo"]
        if arm != "Placebo" and n + n0:
            expected.append((arm, "Placebo", stratum, n, n0, years, years0, rate, rate0, rate / rate0 if rate0 else math.inf))
    assert expected
    same(review_jobs.exposure_adjusted_rates(spark, folder), expected)


def test_adjusted_signals(spark, folder, study):
    expected = []
    tests = defaultdict(list)
    for (arm, term), counts in two_by_two(study.subjects, study.adverse_events, stratum="AEDECOD").items():
        tests[arm].append((*ratio_test(*counts), term))
    for arm, rows in tests.items():
        k = sum(p is not None for _, p, _ in rows)
        for estimate, p, term in rows:
            # the smallest k * q / rank over tests at or above this p-value, ties at their last rank
            adjusted = None if p is None else min(k * q / sum(r is not None and r <= q for _, r, _ in rows) for _, q, _ in rows if q is not None and q >= p)
            expected.append((arm, term, estimate, p, adjusted, classed(estimate, adjusted)))
    found = review_jobs.adjusted_term_signals(spark, folder)
    same(found, expected)


def test_adjustment_of_ties_and_missing_values(spark):
    rows = [("A", 0.01), ("A", 0.04), ("A", 0.04), ("A", 0.9), ("A", None), ("B", 0.5)]
    found = adjust_pvalues(spark.createDataFrame(rows, "comp_grp string, pvalue double"))
    assert not diff_rows([tuple(r) for r in found.collect()], [
        ("A", 0.01, 0.04), ("A", 0.04, 0.16 / 3), ("A", 0.04, 0.16 / 3), ("A", 0.9, 0.9), ("A", None, None), ("B", 0.5, 0.5)
    ])


def test_clean_roster_and_the_rest(spark, folder, study, tmp_path):
    found = review_jobs.clean_subject_roster(spark, folder, str(tmp_path)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == clean_roster(study) and len(found) == len(clean_roster(study))
    aside = spark.read.parquet(f"{tmp_path}/subjects_set_aside").collect()
    ids = {s["USUBJID"] for s in study.subjects}
    assert sorted([r[0] for r in found] + [r[0] for r in aside]) == sorted(ids)
    assert all(r["reason"] for r in aside)


def test_reasons_for_setting_subjects_aside(spark):
    listed = [("1", "S", "A"), ("1", "S", "A"), ("2", "S", "A"), ("2", "S", "B"), ("3", "S", "A"), ("3", "T", "A"), ("4", "S", "X")]
    design = spark.createDataFrame([("S", "A", "Arm A"), ("S", "A", "Arm A"), ("S", "B", "Arm B"), ("T", "A", "Arm A")], "STUDYID string, ARMCD string, ARM string")
    checked = review_jobs.roster.checked_roster(spark.createDataFrame(listed, "USUBJID string, STUDYID string, ARMCD string"), design)
    reasons = {r["USUBJID"]: (r["reason"], len(r["listed"])) for r in checked.collect()}
    assert reasons == {"1": (None, 1), "2": ("several arms", 2), "3": ("several studies", 2), "4": ("arm not in the study design", 1)}


def test_monthly_review(spark, folder, study, tmp_path):
    found = review_jobs.monthly_safety_review(spark, folder, str(tmp_path))
    roster = clean_roster(study)
    subjects = [{"USUBJID": i, "ARM": arm} for i, (_, _, arm) in roster.items()]
    cuts = sorted({e["LOADTS"].date() for e in study.adverse_events})[-2:]
    states = []
    for cut in cuts:
        records = latest_records([e for e in study.adverse_events if e["LOADTS"].date() <= cut])
        compared = {key: ratio_test(*counts) for key, counts in two_by_two(subjects, records).items()}
        states.append((records, compared, {key: classed(*x) for key, x in compared.items()}))
    (_, _, before), (records, compared, now) = states
    expected = []
    for key in before.keys() | now.keys():
        classes = before.get(key, "NO"), now.get(key, "NO")
        if classes != ("NO", "NO"):
            expected.append((cuts[-1], *key, *classes, *compared.get(key, (None, None))))
    assert expected
    same(found.drop("logp"), expected)

    def rows(name):
        return spark.read.parquet(f"{tmp_path}/{name}")

    assert rows("curated_events").count() == len(records)
    assert rows("events_without_subject").count() == sum(e["USUBJID"] not in roster for e in records)
    assert rows("events_without_stratum").count() == sum(e["AEBODSYS"] is None for e in records)
    assert rows("comparison").count() == len(compared)
    assert rows("subjects_set_aside").count() == len({s["USUBJID"] for s in study.subjects}) - len(roster)


def test_compare_by_region(spark, folder, study):
    expected = []
    for region in {r["REGION"] for r in study.country_regions}:
        countries = {r["COUNTRY"] for r in study.country_regions if r["REGION"] == region}
        own = [s for s in study.subjects if s["COUNTRY"] in countries]
        for (arm, stratum), counts in two_by_two(own, study.adverse_events).items():
            expected.append((region, arm, stratum, *counts, *ratio_test(*counts)))
    columns = ["REGION", "comp_grp", "strata", "eventN_comparison", "eventN_ref", "N_comparison", "N_ref", "estimate", "pvalue"]
    same(jobs.compare_by_region(spark, folder).select(columns), expected)


COUNTS = ["run", "comp_grp", "ref_grp", "strata", "eventN_comparison", "eventN_ref", "N_comparison", "N_ref"]


def saved_counts(study: Study) -> list[tuple]:
    runs = [("default", "Placebo", None, "AEBODSYS", "ARM"), ("codes", 0, 3, "AEPTCD", "ARMN"), ("active", "Active Control", None, "AEDECOD", "ARM")]
    return [
        (run, str(arm), str(reference), str(stratum), *counts)
        for run, reference, only, column, arm_col in runs
        for (arm, stratum), counts in two_by_two(study.subjects, study.adverse_events, reference, column, arm_col).items()
        if only is None or arm == only
    ]


def test_saved_comparisons(spark, folder, study, tmp_path):
    found = review_jobs.run_saved_comparisons(spark, folder, str(tmp_path))
    expected = saved_counts(study)
    assert {r[0] for r in expected} == {"default", "codes", "active"}
    same(found.select(COUNTS), expected)
    tooltip = found.where("run = 'codes'").first()["tooltip"]
    assert "<br/>0: " in tooltip and "<br/>3: " in tooltip
    cutoff = {"default": 1.0, "codes": 0.0, "active": 1.0}
    for run, column in (("default", "AEBODSYS"), ("codes", "AEPTCD"), ("active", "AEDECOD")):
        signals = {r["strata"] for r in found.where(F.col("run") == run).collect() if classed(r["estimate"], r["pvalue"], cutoff[run]) != "NO"}
        listed = spark.read.parquet(f"{tmp_path}/{run}")
        assert listed.count() == sum(str(e[column]) in signals for e in study.adverse_events if e[column] is not None)


def test_saved_comparison_is_the_plain_one(spark):
    subjects, events = frames(spark)
    runs = [SavedComparison("b", "Control", "High"), SavedComparison("a", "Low", measure="RD", strata_col="AEDECOD")]
    for run in runs:
        alone = compare_saved(subjects, events, [run]).drop("run").collect()
        together = compare_saved(subjects, events, runs).where(F.col("run") == run.name).drop("run").collect()
        plain = compare_arms(subjects, events, run.reference, run.strata_col, run.measure, run.comparison).collect()
        assert not diff_rows(alone, plain) and not diff_rows(together, plain)


@pytest.mark.parametrize(
    "setting", [{"arm_col": "NONE"}, {"strata_col": "USUBJID"}, {"strata_col": "ARM"}, {"measure": "Odds"}, {"id_col": "NONE"}, {"strata_col": "NONE"}]
)
def test_wrong_settings_fail_first(spark, setting):
    subjects, events = frames(spark)
    with pytest.raises(ValueError):
        compare_saved(subjects, events, [SavedComparison("x", "Control", **setting)])


def test_names_of_settings(spark):
    subjects, events = frames(spark)
    with pytest.raises(ValueError):
        compare_saved(subjects, events, [SavedComparison("x", "Control"), SavedComparison("x", "Low")])
    with pytest.raises(ValueError):
        load_settings('[{"name": "x", "colour": "red"}]')


def test_settings_on_the_command_line_and_undeclared_columns(spark, sf0001, tmp_path):
    data, out = tmp_path / "data", tmp_path / "out"
    spark.read.parquet(f"{sf0001}/subjects.parquet").write.parquet(f"{data}/subjects.parquet")
    extra = spark.read.parquet(f"{sf0001}/adverse_events.parquet").withColumn("SITE NOTE", F.lit("seen"))
    extra.write.parquet(f"{data}/adverse_events.parquet")
    settings = tmp_path / "runs.json"
    settings.write_text(json.dumps([{"name": "by code", "arm_col": "ARMN", "reference": 0, "comparison": 3}]))
    main(["compare", str(data), str(out), "--settings", str(settings)])
    events = spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/signal_events")
    assert "SITE NOTE" in events.columns and events.count()
    compared = spark.read.parquet(f"{out}/comparisons")
    assert {(r["run"], r["comp_grp"], r["ref_grp"]) for r in compared.collect()} == {("by code", "3", "0")}
    main(["compare", str(data), str(tmp_path / "one"), "--reference", "0", "--comparison", "3", "--arm-column", "ARMN"])
    assert not diff_rows(spark.read.parquet(f"{tmp_path}/one/comparisons").drop("run").collect(), compared.drop("run").collect())
    assert "SITE NOTE" in jobs.event_drilldown(spark, str(data)).columns


def test_numeric_arms(spark, sf0001):
    subjects, events = jobs.read_subjects(spark, sf0001), jobs.read_adverse_events(spark, sf0001)
    found = compare_arms(subjects, events, 0, "AEPTCD", comparison=3, roles=jobs.StudyRoles(arm_col="ARMN"))
    counts = two_by_two(Study(sf0001).subjects, Study(sf0001).adverse_events, 0, "AEPTCD", "ARMN")
    expected = [(str(arm), str(s), *c) for (arm, s), c in counts.items() if arm == 3]
    same(found.select("comp_grp", "strata", "eventN_comparison", "eventN_ref", "N_comparison", "N_ref"), expected)


def test_load_times_are_as_stored_in_every_session_zone(spark, sf0001):
    zone = spark.conf.get("spark.sql.session.timeZone")
    stored = {e["LOADTS"] for e in Study(sf0001).adverse_events if e["AEBODSYS"] in jobs.DRILLDOWN_BODY_SYSTEMS}
    try:
        for name in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            listing = jobs.event_drilldown(spark, sf0001)
            assert dict(listing.dtypes)["LOADTS"] == "timestamp_ntz"
            assert {r["LOADTS"] for r in listing.collect()} == stored
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_signal_events_are_written_compactly(spark, tmp_path):
    events = spark.createDataFrame([("S1", "Skin"), ("S2", "Gut"), ("S2", "Gut")], "USUBJID string, AEBODSYS string")
    compared = spark.createDataFrame([("a", "Gut", 2.0, 0.01, "Risk Ratio"), ("a", "Skin", 2.0, 0.5, "Risk Ratio")], "run string, strata string, estimate double, pvalue double, stat string")
    write_signal_events(compared, events, [SavedComparison("a")], str(tmp_path))
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/a").collect())) == [("S2", "Gut")] * 2
    assert list(tmp_path.glob("a/*.zstd.parquet"))
