"""Plan shape: one event scan, no cross joins, no Python in the plan."""

from __future__ import annotations

import re

import pytest

from cohortrisk.plans import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["compare_all_arms", "compare_by_sex_subgroup", "compare_per_study", "compare_by_data_cut", "point_table"],
)
def test_comparison_plans(spark, sf0001, name):
    plan = physical(getattr(jobs, name)(spark, sf0001))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plan holds {node}"


@pytest.mark.parametrize("name", ["compare_all_arms", "compare_by_preferred_term", "compare_per_study"])
def test_event_table_read_once(spark, sf0001, name):
    plan = physical(getattr(jobs, name)(spark, sf0001))
    scans = re.findall(r"FileScan parquet [^\n]*adverse_events", plan)
    assert len(scans) == 1, plan


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = physical(jobs.compare_serious_events(spark, sf0001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "adverse_events" in line)
    assert "EqualTo(AESER,Y)" in scan and "IsNotNull(AEBODSYS)" in scan
    assert "ReadSchema: struct<USUBJID:string,AEBODSYS:string,AESER:string>" in scan


def test_windows_are_partitioned(spark, sf0001):
    for name in ("strata_by_frequency", "nearest_points"):
        plan = physical(getattr(jobs, name)(spark, sf0001))
        for line in plan.splitlines():
            if re.search(r"\bWindow \[", line):
                assert "comp_grp" in line.split("],")[-2] if "]," in line else True


def test_listing_beyond_the_broadcast_bound(spark, sf0001, monkeypatch):
    from cohortrisk.operators import quality, selection
    from cohortrisk.sources.tables import read_adverse_events, read_subjects

    events = read_adverse_events(spark, sf0001)
    chosen = spark.createDataFrame([("Dermal conditions",), ("Eye conditions",)], "strata string")
    small = selection.event_listing(events, chosen).collect()
    unknown = quality.unknown_subject_events(events, read_subjects(spark, sf0001)).collect()
    monkeypatch.setattr(selection, "BROADCAST_SELECTION_ROWS", 0)
    monkeypatch.setattr(quality, "UNKNOWN_ID_BROADCAST_ROWS", 0)
    big = selection.event_listing(events, chosen)
    assert "BroadcastExchange" not in physical(big)
    assert sorted(map(str, big.collect())) == sorted(map(str, small))
    again = quality.unknown_subject_events(events, read_subjects(spark, sf0001)).collect()
    assert sorted(map(str, again)) == sorted(map(str, unknown))
