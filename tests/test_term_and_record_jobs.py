"""Onset, dose, site, coding and record jobs against plain-Python counts, on clean and on odd tables."""

from __future__ import annotations

import datetime
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from cohortrisk.operators.coding import code_suggestions, plain_wording
from cohortrisk.operators.term_signals import dose_trend
from cohortrisk.plans import records, review_jobs
from cohortrisk.plans.records import analysis_events
from plain_study import Study, affected, arms_of, classed, clean_roster, first_events, latest_records, p_value, periods
from rowmatch import diff_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def study(folder):
    return Study(folder)


def same(found, expected):
    assert expected
    problems = diff_rows([tuple(r) for r in found.collect()], expected)
    assert not problems, "\n".join(problems)


@pytest.fixture(scope="module")
def times(study):
    """``(arm, stratum) -> [(day, whether it is a first event)]`` of every treated subject."""
    treated = periods(study, "ARM", "USUBJID")
    first = first_events(study, treated)
    out = defaultdict(list)
    for stratum in {k[0] for k in first}:
        for (arm, subject), (start, end) in treated.items():
            met = first.get((stratum, arm, subject))
            out[arm, stratum].append((((met or end) - start).days + 1, met is not None))
    return out


def test_onset_curves(spark, folder, times):
    expected = []
    for (arm, stratum), own in times.items():
        free = 1.0
        for day in sorted({d for d, met in own if met}):
            at_risk, events = sum(d >= day for d, _ in own), own.count((day, True))
            free *= 1 - events / at_risk
            expected.append((arm, stratum, day, at_risk, events, 1 - free))
    same(review_jobs.event_onset_curves(spark, folder), expected)


def test_compared_onset(spark, folder, times):
    expected = []
    for (arm, stratum), own in times.items():
        ref = times["Placebo", stratum]
        days = {d for d, met in own + ref if met}
        if arm == "Placebo" or not days:
            continue
        o1 = o0 = 0
        e1 = e0 = spread = 0.0
        for day in days:
            r1, r0 = (sum(d >= day for d, _ in x) for x in (own, ref))
            d1, d0 = own.count((day, True)), ref.count((day, True))
            e, r = d1 + d0, r1 + r0
            o1, o0, e1, e0 = o1 + d1, o0 + d0, e1 + e * r1 / r, e0 + e * r0 / r
            spread += e * (r - e) * r1 * r0 / (r * r * (r - 1)) if r > 1 else 0
        estimate = None if not e1 or not e0 else (o1 / e1) / (o0 / e0) if o0 else math.inf
        p = p_value((o1 - e1) / math.sqrt(spread)) if spread else None
        expected.append((arm, "Placebo", stratum, o1, o0, e1, e0, estimate, p, "NO" if estimate is None else classed(estimate, p)))
    same(review_jobs.compare_event_onset(spark, folder).drop("logp"), expected)


def test_dose_trend(spark, folder, study):
    arms = arms_of(study.subjects)
    n = {x: len(arms[a]) for a, x in review_jobs.DOSES.items() if a in arms}
    total, nx, nxx = sum(n.values()), sum(k * x for x, k in n.items()), sum(k * x * x for x, k in n.items())
    spread, expected = nxx - nx * nx / total, []
    for term, met in affected(study.adverse_events, "AEDECOD").items():
        a = {x: len(arms[arm] & met) for arm, x in review_jobs.DOSES.items() if arm in arms}
        m = sum(a.values())
        if m:
            u = sum(k * x for x, k in a.items()) - m * nx / total
            p = p_value(u / math.sqrt(m * (total - m) * spread / (total * (total - 1)))) if m < total else None
            expected.append((term, m, total, u / spread, p, classed(u / spread, p, 0)))
    same(review_jobs.dose_trend_signals(spark, folder).drop("logp"), expected)


def test_dose_trend_of_one_dose_is_undefined(spark):
    subjects = spark.createDataFrame([("1", "A"), ("2", "A")], "USUBJID string, ARM string")
    events = spark.createDataFrame([("1", "x")], "USUBJID string, AEDECOD string")
    assert [tuple(r) for r in dose_trend(subjects, events, {"A": 5, "B": 10}).collect()] == [("x", 1, 2, None, None, None)]


def test_shrunken_ratios(spark, folder, study):
    arms = arms_of(study.subjects)
    coded = affected(study.adverse_events, lambda e: None if None in (e["AEBODSYS"], e["AEDECOD"]) else (e["AEBODSYS"], e["AEDECOD"]))
    systems = defaultdict(list)
    for (system, term), met in coded.items():
        for arm in arms.keys() - {"Placebo"}:
            a, b, n1, n0 = len(arms[arm] & met), len(arms["Placebo"] & met), len(arms[arm]), len(arms["Placebo"])
            if a + b:
                y = math.log((a + 0.5) / (n1 + 1) / ((b + 0.5) / (n0 + 1)))
                systems[arm, system].append((term, a, b, y, 1 / (a + 0.5) - 1 / (n1 + 1) + 1 / (b + 0.5) - 1 / (n0 + 1)))
    expected = []
    for (arm, system), terms in systems.items():
        w = [1 / v for *_, v in terms]
        mean = sum(x * t[3] for x, t in zip(w, terms)) / sum(w)
        q = sum(x * (t[3] - mean) ** 2 for x, t in zip(w, terms))
        t2 = max(0, (q - len(w) + 1) / (sum(w) - sum(x * x for x in w) / sum(w))) if len(w) > 1 else 0
        centre = sum(y / (v + t2) for *_, y, v in terms) / sum(1 / (v + t2) for *_, v in terms)
        expected += [(arm, system, term, a, b, math.exp(y), math.exp((t2 * y + v * centre) / (t2 + v))) for term, a, b, y, v in terms]
    same(review_jobs.shrunken_term_signals(spark, folder), expected)


def test_site_reporting(spark, folder, study):
    treated = periods(study, "STUDYID", "SITEID", "USUBJID")
    dates, sites = defaultdict(set), defaultdict(lambda: [0, 0, 0])
    for e in study.adverse_events:
        if e["ASTDT"]:
            dates[e["USUBJID"]].add((e["AESEQ"], e["ASTDT"]))
    for (name, site, subject), (start, end) in treated.items():
        events = len({seq for seq, date in dates[subject] if start <= date <= end})
        for k, x in enumerate((1, events, (end - start).days + 1)):
            sites[name, site][k] += x
    expected = []
    for name in {k[0] for k in sites}:
        own = {site: v for (s, site), v in sites.items() if s == name}
        total, days = sum(v[1] for v in own.values()), sum(v[2] for v in own.values())
        if not total:
            continue
        hoped = {s: v[2] * total / days for s, v in own.items()}
        z = {s: (v[1] - hoped[s]) / math.sqrt(hoped[s]) for s, v in own.items()}
        wide = math.sqrt(max(1, sum(x * x for x in z.values()) / len(z)))
        for s, (n, events, length) in own.items():
            p = p_value(z[s] / wide)
            expected.append((name, s, n, events, length / 365.25, hoped[s], events / hoped[s], z[s] / wide, p, classed(events / hoped[s], p)))
    same(review_jobs.site_reporting_check(spark, folder), expected)


def wording(text: str) -> str:
    kinds = [(c, unicodedata.category(c)[0]) for c in unicodedata.normalize("NFD", text)]
    return " ".join("".join(c.lower() if kind in "LN" else " " for c, kind in kinds if kind != "M").split())


def test_code_suggestions(spark, folder, study, tmp_path):
    codes = defaultdict(Counter)
    latest = latest_records(study.adverse_events)
    for e in latest:
        if e["AETERM"] is not None and wording(e["AETERM"]):
            codes[wording(e["AETERM"])][e["AEDECOD"]] += 1
    expected = []
    for text, found in codes.items():
        if found[None]:
            coded = sorted(((n, term) for term, n in found.items() if term), reverse=True)
            clear = coded and (len(coded) == 1 or coded[0][0] > coded[1][0])
            expected.append((text, found[None], sum(n for n, _ in coded), coded[0][1] if clear else None, coded[0][0] if clear else 0))
    same(review_jobs.suggest_event_codes(spark, folder, str(tmp_path)), expected)
    written = spark.read.parquet(f"{tmp_path}/uncoded_events")
    assert written.count() == sum(e["AEDECOD"] is None for e in latest) and "suggested_term" in written.columns


def test_wordings_and_ties(spark):
    assert plain_wording("  Céphalée,\n(SEVERE)_№5 Ⅷ ") == "cephalee severe 5 ⅷ" and plain_wording("?!") == ""
    rows = [("a", None), ("a", "X"), ("a", "Y"), ("b", None), ("b", "X"), ("b", "X"), ("b", "Y"), ("b", ""), ("c", None), ("d", "X"), ("", None)]
    found = code_suggestions(spark.createDataFrame(rows, "wording string, AEDECOD string")).collect()
    assert sorted(map(tuple, found)) == [("a", 1, 2, None, 0), ("b", 1, 3, "X", 2), ("c", 1, 0, None, 0)]
    counted = spark.createDataFrame([("b", None, 4), ("b", "X", 2), ("b", "Y", 3)], "wording string, AEDECOD string, records long")
    assert [tuple(r) for r in code_suggestions(counted, "records").collect()] == [("b", 4, 5, "Y", 3)]


def doses(study: Study) -> dict:
    out = {}
    for s in study.subjects:
        if s["TRTSDT"]:
            out[s["USUBJID"]] = min(out.get(s["USUBJID"], s["TRTSDT"]), s["TRTSDT"])
    return out


def test_analysis_events(spark, folder, study, tmp_path):
    roster, dose = clean_roster(study), doses(study)
    latest = latest_records(study.adverse_events)
    versions = Counter((e["USUBJID"], e["AESEQ"]) for e in latest)
    rows, first = [], {}
    for e in latest:
        key = e["USUBJID"], e["AESEQ"]
        if e["USUBJID"] not in roster or versions[key] > 1:
            continue
        start, began, month = e["ASTDT"], dose.get(e["USUBJID"]), e["ASTDT"] is None and re.fullmatch(r"\d{4}-\d\d", e["AESTDTC"] or "")
        if month:
            start = datetime.date.fromisoformat(e["AESTDTC"] + "-01")
            if began and (began.year, began.month) == (start.year, start.month):
                start = began
        emergent = None if None in (start, began) else start >= began
        if emergent and e["AEDECOD"] is not None:
            term = e["USUBJID"], e["AEDECOD"]
            first[term] = min(first.get(term, (start, key)), (start, key))
        rows.append((key, e, start, bool(month), emergent))
    marked = {key for _, key in first.values()}
    expected = [(*key, roster[key[0]][2], e["AEBODSYS"], e["AEDECOD"], start, month, emergent, key in marked) for key, e, start, month, emergent in rows]
    same(review_jobs.analysis_ready_events(spark, folder, str(tmp_path)), expected)
    aside = spark.read.parquet(f"{tmp_path}/events_set_aside")
    assert aside.count() == len(latest) - len(expected) and aside.where("reason is null").count() == 0
    assert spark.read.parquet(f"{tmp_path}/curated_events").count() == len(latest)


def test_whole_records_set_aside(spark, monkeypatch):
    """Made-up records: one without an id, one of an unknown subject and two versions that conflict."""
    latest = spark.createDataFrame([(None, 1, "a"), ("9", 1, "b"), ("1", 1, "c"), ("1", 1, "d"), ("1", 2, "e")], "USUBJID string, AESEQ long, NOTE string")
    checked = records.checked_records(latest.drop("NOTE"), spark.createDataFrame([("1", "A")], "USUBJID string, ARM string"))
    expected = [("a", records.UNKNOWN_SUBJECT), ("b", records.UNKNOWN_SUBJECT), ("c", records.CONFLICT), ("d", records.CONFLICT)]
    for most in (records.SET_ASIDE_KEYS, 0):
        monkeypatch.setattr(records, "SET_ASIDE_KEYS", most)
        assert sorted((r.NOTE, r.reason) for r in records.set_aside(latest, checked).collect()) == expected


def test_start_dates_known_by_month(spark):
    subjects = spark.createDataFrame([("1", datetime.date(2025, 3, 9))], "USUBJID string, TRTSDT date")
    reported = [("2025-03", 1), ("2025-04", 2), ("2025-13", 3), ("2025", 4), (None, 5), ("2025-02", 6)]
    records = spark.createDataFrame([("1", n, "A", "s", "t", None, text) for text, n in reported], "USUBJID string, AESEQ long, ARM string, AEBODSYS string, AEDECOD string, ASTDT date, AESTDTC string")
    found = {r["AESEQ"]: (str(r["start_date"]), r["date_imputed"], r["emergent"], r["first_of_term"]) for r in analysis_events(records, subjects).collect()}
    unknown = ("None", False, None, False)
    assert found == {1: ("2025-03-09", True, True, True), 2: ("2025-04-01", True, True, False), 3: unknown, 4: unknown, 5: unknown, 6: ("2025-02-01", True, False, False)}


def test_narratives(spark, folder, study):
    roster, dose = clean_roster(study), doses(study)
    died = {s["USUBJID"] for s in study.subjects if s["DTHFL"] == "Y"}
    events = defaultdict(list)
    for e in latest_records(study.adverse_events):
        day = None
        if e["ASTDT"] and e["USUBJID"] in dose:
            day = (e["ASTDT"] - dose[e["USUBJID"]]).days
            day += day >= 0
        term = e["AETERM"] if e["AEDECOD"] is None else e["AEDECOD"]
        line = "; ".join("?" if x is None else str(x) for x in (day, term, e["AESEV"], e["AESER"], e["AEOUT"]))
        events[e["USUBJID"]].append((e["ASTDT"] is None, e["ASTDT"] or datetime.date.min, e["AESEQ"], line, e["AESER"] == "Y"))
    expected = []
    for subject, (name, _, arm) in roster.items():
        own = sorted(events[subject])
        serious = sum(e[4] for e in own)
        if subject in died or serious:
            expected.append((subject, name, arm, subject in died, len(own), serious, "\n".join(e[3] for e in own)))
    same(review_jobs.serious_event_narratives(spark, folder), expected)
