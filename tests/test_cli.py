"""The command line writes job results and merges deliveries."""

from __future__ import annotations

import os

from cohortrisk.cli import available_jobs, main
from cohortrisk.plans import jobs
from rowmatch import diff_rows


def test_every_job_is_listed():
    names = available_jobs()
    assert "compare_all_arms" in names and "subject_incidence" in names and "streaming_compare_all_arms" in names


def test_run_writes_the_comparison_table(spark, sf0001, tmp_path):
    out = str(tmp_path / "comparisons")
    main(["run", "compare_all_arms", sf0001, out])
    written = spark.read.parquet(out)
    expected = jobs.compare_all_arms(spark, sf0001)
    assert written.columns == expected.columns
    assert not diff_rows(written.collect(), expected.collect())


def test_merge_twice_changes_nothing(spark, sf0001, tmp_path):
    delivery = os.path.join(sf0001, "adverse_events.parquet")
    first, second = str(tmp_path / "curated-1"), str(tmp_path / "curated-2")
    main(["merge", delivery, first])
    main(["merge", delivery, second, "--curated", first])
    assert not diff_rows(spark.read.parquet(second).collect(), spark.read.parquet(first).collect())
    assert spark.read.parquet(first).count() == jobs.upsert_adverse_events(spark, sf0001).count()
