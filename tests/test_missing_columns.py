"""A table that lacks a column stops every job that reads it."""

import pyarrow.parquet as pq
import pytest

from cohortrisk.plans import jobs


@pytest.mark.parametrize(
    ("table", "column", "job"),
    [
        ("adverse_events", "AEBODSYS", jobs.compare_all_arms),
        ("adverse_events", "AEBODSYS", jobs.mapped_events_job),
        ("adverse_events", "USUBJID", jobs.subject_incidence_job),
        ("subjects", "ARM", jobs.compare_all_arms),
        ("subjects", "ARM", jobs.arm_sizes),
    ],
)
def test_missing_column_is_named(spark, sf0001, tmp_path, table, column, job):
    for name in ("subjects", "adverse_events", "trial_arms"):
        rows = pq.read_table(f"{sf0001}/{name}.parquet")
        pq.write_table(rows.drop_columns([column]) if name == table else rows, tmp_path / f"{name}.parquet")
    with pytest.raises(ValueError, match=column):
        job(spark, str(tmp_path))
