"""Curated event table: latest version per record, and the merge laws."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortrisk.operators import curation
from cohortrisk.operators.curation import curate, latest_versions, merge_delivery

SCHEMA = "USUBJID string, AESEQ long, AEBODSYS string, AESEV string, LOADTS timestamp"
T1, T2, T3 = (dt.datetime(2025, m, 1, 6, 0) for m in (1, 2, 3))

# Deliveries of made-up records: a correction, a late coding, a repeat,
# a tie at the latest load time and a record without a subject id.
FIRST = [
    ("S1", 1, None, "MILD", T1),
    ("S1", 2, "Skin", "MILD", T1),
    ("S1", 2, "Skin", "MILD", T1),
    (None, 1, "Gut", "MILD", T1),
    ("S2", 1, "Eye", "MILD", T1),
]
SECOND = [
    ("S1", 1, "Gut", "SEVERE", T2),
    (None, 1, "Gut", "MODERATE", T2),
    ("S2", 1, "Eye", "MILD", T2),
    ("S2", 1, "Eye", "SEVERE", T2),
]
THIRD = [("S3", 1, "Skin", "MILD", T3), ("S1", 2, "Skin", "MILD", T1)]

EXPECTED = {
    ("S1", 1, "Gut", "SEVERE", T2),
    ("S1", 2, "Skin", "MILD", T1),
    (None, 1, "Gut", "MODERATE", T2),
    ("S2", 1, "Eye", "MILD", T2),
    ("S2", 1, "Eye", "SEVERE", T2),
    ("S3", 1, "Skin", "MILD", T3),
}


def rows(df):
    out = [tuple(r) for r in df.collect()]
    assert len(out) == len(set(out)), "exact repeats must collapse"
    return set(out)


def frame(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def test_latest_versions(spark):
    assert rows(latest_versions(frame(spark, FIRST + SECOND + THIRD))) == EXPECTED


def test_merge_is_order_free_and_idempotent(spark):
    first, second, third = (frame(spark, d) for d in (FIRST, SECOND, THIRD))
    empty = frame(spark, [])
    forward = merge_delivery(merge_delivery(merge_delivery(empty, first), second), third)
    backward = merge_delivery(merge_delivery(merge_delivery(empty, third), second), first)
    twice = merge_delivery(merge_delivery(forward, second), second)
    assert rows(forward) == rows(backward) == rows(twice) == EXPECTED


def test_earlier_delivery_never_replaces_later(spark):
    curated = latest_versions(frame(spark, SECOND))
    merged = merge_delivery(curated, frame(spark, [("S1", 1, "Skin", "MILD", T1)]))
    assert ("S1", 1, "Skin", "MILD", T1) not in rows(merged)


def test_whole_rows_are_shuffled_once(spark):
    plan = latest_versions(frame(spark, FIRST))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_records_that_came_once_stay_in_place(spark, monkeypatch):
    """Only rows whose key occurs again are dealt out by key; shared bits change nothing."""
    data = [(f"S{i}", 1, "Skin", "MILD", T1) for i in range(200)] + [("S7", 1, "Gut", "MILD", T2)]
    found = curate(frame(spark, data))
    assert rows(found) == set(data) - {data[7]}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan and "SortMergeJoin" not in plan
    monkeypatch.setattr(curation, "MARKS", 64)
    data += [(None, 1, "Skin", "MILD", T1), (None, 1, "Skin", "MILD", T1), (None, 1, None, "MILD", T1), (None, 2, "Skin", "MILD", T1)]
    assert rows(curate(frame(spark, data))) == set(data) - {data[7]}


def test_merge_leaves_other_records_in_place(spark, monkeypatch):
    """Only records that the delivery holds are dealt out by key; a large delivery merges alike."""
    curated, delivery = latest_versions(frame(spark, FIRST)).localCheckpoint(), frame(spark, SECOND + THIRD)
    merged = merge_delivery(curated, delivery)
    assert "LeftAnti" in merged._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(curation, "DELIVERED_KEYS", 0)
    assert rows(merged) == rows(merge_delivery(curated, delivery)) == EXPECTED


# Made-up records: few keys and load times, so ties, copies and NULL ids occur.
RECORDS = st.tuples(
    st.sampled_from(["S1", "S2", None]),
    st.integers(1, 2),
    st.sampled_from(["Skin", "Gut", None]),
    st.sampled_from(["MILD", "SEVERE"]),
    st.sampled_from([T1, T2, T3]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(first=st.lists(RECORDS, max_size=8), second=st.lists(RECORDS, max_size=8))
def test_merge_matches_brute_force(spark, first, second):
    everything = first + second
    latest = {}
    for row in everything:
        key = (row[0], row[1])
        latest[key] = max(latest.get(key, row[4]), row[4])
    expected = {row for row in everything if row[4] == latest[(row[0], row[1])]}
    merged = merge_delivery(latest_versions(frame(spark, first)), frame(spark, second))
    reverse = merge_delivery(latest_versions(frame(spark, second)), frame(spark, first))
    assert rows(merged) == rows(reverse) == expected
