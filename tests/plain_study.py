"""Plain-Python counts over the study tables, written from the definitions and not from the Spark plans."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq


class Study:
    """The tables of a data folder as lists of dictionaries."""

    def __init__(self, folder: str):
        for name in ("subjects", "adverse_events", "trial_arms", "country_regions"):
            setattr(self, name, pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist())


def p_value(z: float | None) -> float | None:
    return None if z is None else math.erfc(abs(z) / math.sqrt(2))


def arms_of(subjects: list[dict], arm: str = "ARM", key: str = "USUBJID") -> dict:
    """Members of each arm."""
    members = defaultdict(set)
    for s in subjects:
        if s[arm] is not None:
            members[s[arm]].add(s[key])
    return members


def affected(events: list[dict], stratum) -> dict:
    """Subjects with an event in each stratum; ``stratum`` names a column or maps a record to one."""
    of = stratum if callable(stratum) else lambda e: e[stratum]
    found = defaultdict(set)
    for e in events:
        if of(e) is not None:
            found[of(e)].add(e["USUBJID"])
    return found


def two_by_two(subjects: list[dict], events: list[dict], reference="Placebo", stratum="AEBODSYS", arm: str = "ARM") -> dict:
    """``(arm, stratum) -> (a, b, n1, n0)`` where either arm has an event."""
    members, strata = arms_of(subjects, arm), affected(events, stratum)
    if reference not in members:
        return {}
    out = {}
    for name, ids in members.items():
        for s, met in strata.items():
            a, b = len(ids & met), len(members[reference] & met)
            if name != reference and a + b:
                out[name, s] = (a, b, len(ids), len(members[reference]))
    return out


def ratio_test(a: int, b: int, n1: int, n0: int) -> tuple[float, float | None]:
    """Risk ratio and its p-value."""
    m, t = a + b, n1 + n0
    spread = m * (t - m) * n1 * n0 / (t * t * (t - 1))
    z = (a - m * n1 / t) / math.sqrt(spread) if spread else None
    return (math.inf if b == 0 else (a / n1) / (b / n0)), p_value(z)


def classed(estimate: float | None, p: float | None, cut: float = 1.0) -> str:
    return "NO" if p is None or not p < 0.05 else "UP" if estimate >= cut else "DOWN"


def latest_records(events: list[dict]) -> list[dict]:
    """Each record in its latest version, equal rows once."""
    last = {}
    for e in events:
        key = e["USUBJID"], e["AESEQ"]
        last[key] = max(last.get(key, e["LOADTS"]), e["LOADTS"])
    rows = {tuple(e.items()) for e in events if e["LOADTS"] == last[e["USUBJID"], e["AESEQ"]]}
    return [dict(r) for r in rows]


def clean_roster(study: Study) -> dict:
    """``subject -> (study, arm code, arm)`` of the subjects listed under one designed arm only."""
    design = {(a["STUDYID"], a["ARMCD"]): a["ARM"] for a in study.trial_arms}
    listed = defaultdict(set)
    for s in study.subjects:
        listed[s["USUBJID"]].add((s["STUDYID"], s["ARMCD"]))
    return {i: (*(pair := next(iter(pairs))), design[pair]) for i, pairs in listed.items() if len(pairs) == 1 and next(iter(pairs)) in design}


def periods(study: Study, *key: str) -> dict:
    """First and last treatment day by ``key`` columns, from all rows."""
    dates = defaultdict(lambda: ([], []))
    for s in study.subjects:
        for k, c in enumerate(("TRTSDT", "TRTEDT")):
            if s[c] is not None and all(s[x] is not None for x in key):
                dates[tuple(s[x] for x in key)][k].append(s[c])
    return {k: (min(a), max(b)) for k, (a, b) in dates.items() if a and b and min(a) <= max(b)}


def first_events(study: Study, treated: dict, column: str = "AEBODSYS") -> dict:
    """First event within treatment by stratum, arm and subject."""
    records, first = defaultdict(list), {}
    for e in study.adverse_events:
        if e[column] is not None and e["ASTDT"] is not None:
            records[e["USUBJID"]].append((e[column], e["ASTDT"]))
    for (arm, subject), (start, end) in treated.items():
        for stratum, date in records[subject]:
            if start <= date <= end:
                key = stratum, arm, subject
                first[key] = min(first.get(key, date), date)
    return first
