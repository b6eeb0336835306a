"""Streaming incidence and comparison: deliveries in batches, with a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from cohortrisk.operators.incidence import subject_incidence
from cohortrisk.plans.compare import compare_arms
from cohortrisk.sources.tables import read_adverse_events, read_subjects
from cohortrisk.streaming.incidence import maintain_comparison, maintain_incidence
from rowmatch import diff_rows

N_DELIVERIES = 4


@pytest.fixture(scope="module")
def deliveries(sf0001, tmp_path_factory):
    """The events split into deliveries by load time, written in load order."""
    table = pq.read_table(os.path.join(sf0001, "adverse_events.parquet")).sort_by("LOADTS")
    root = tmp_path_factory.mktemp("deliveries")
    step = -(-table.num_rows // N_DELIVERIES)
    paths = []
    for i in range(N_DELIVERIES):
        path = root / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return root, paths


def staged(root, paths, upto, tmp_path):
    """A landing folder holding the first ``upto`` deliveries."""
    landing = tmp_path / "landing"
    landing.mkdir(exist_ok=True)
    for path in paths[:upto]:
        target = landing / path.name
        if not target.exists():
            target.write_bytes(path.read_bytes())
    return str(landing)


def test_incidence_survives_restart(spark, sf0001, deliveries, tmp_path):
    root, paths = deliveries
    subjects = read_subjects(spark, sf0001)
    result, checkpoint = str(tmp_path / "result"), str(tmp_path / "checkpoint")
    landing = staged(root, paths, 2, tmp_path)
    maintain_incidence(spark, landing, subjects, result, checkpoint, max_files_per_trigger=1)
    partial = spark.read.parquet(result).count()
    staged(root, paths, N_DELIVERIES, tmp_path)
    maintain_incidence(spark, landing, subjects, result, checkpoint, max_files_per_trigger=1)
    maintain_incidence(spark, landing, subjects, result, checkpoint, max_files_per_trigger=1)
    expected = subject_incidence(subjects, read_adverse_events(spark, sf0001)).collect()
    got = spark.read.parquet(result).collect()
    assert partial <= len(got)
    assert not diff_rows(got, expected)


def test_comparison_stream_equals_batch(spark, sf0001, deliveries, tmp_path):
    root, paths = deliveries
    subjects = read_subjects(spark, sf0001)
    result, checkpoint = str(tmp_path / "result"), str(tmp_path / "checkpoint")
    landing = staged(root, paths, N_DELIVERIES, tmp_path)
    maintain_comparison(spark, landing, subjects, result, checkpoint, max_files_per_trigger=2)
    expected = compare_arms(subjects, read_adverse_events(spark, sf0001)).collect()
    got = spark.read.parquet(result).select(*compare_arms(subjects, read_adverse_events(spark, sf0001)).columns)
    assert not diff_rows(got.collect(), expected)


def test_redelivered_file_counts_nobody_twice(spark, sf0001, deliveries, tmp_path):
    root, paths = deliveries
    subjects = read_subjects(spark, sf0001)
    result, checkpoint = str(tmp_path / "result"), str(tmp_path / "checkpoint")
    landing = staged(root, paths, N_DELIVERIES, tmp_path)
    maintain_incidence(spark, landing, subjects, result, checkpoint)
    before = spark.read.parquet(result).collect()
    (tmp_path / "landing" / "again-000.parquet").write_bytes(paths[0].read_bytes())
    maintain_incidence(spark, landing, subjects, result, checkpoint)
    assert not diff_rows(spark.read.parquet(result).collect(), before)
