"""Every exact job agrees with its DuckDB statement on the sf0.01 tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from cohortrisk.plans import jobs
from cohortrisk.plans.jobs_sql import QUERY_SQL
from cohortrisk.streaming import jobs as stream_jobs
from rowmatch import diff_rows

JOBS = {
    "mapped_events": jobs.mapped_events_job,
    "subject_incidence": jobs.subject_incidence_job,
    "incidence_pivot": jobs.incidence_pivot_job,
    "contingency_table": jobs.contingency_table_job,
    "compare_by_body_system": jobs.compare_all_arms,
    "streaming_subject_incidence": stream_jobs.streaming_subject_incidence,
    "streaming_compare_all_arms": stream_jobs.streaming_compare_all_arms,
}


def job_for(name):
    return JOBS.get(name) or getattr(jobs, name)


def duckdb_over(folder):
    con = duckdb.connect()
    for table in ("subjects", "adverse_events", "trial_arms"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, table)}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_over(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duckdb_over(odd)


def check(spark, folder, con, name):
    df = job_for(name)(spark, folder)
    actual = [tuple(r) for r in df.collect()]
    result = con.execute(QUERY_SQL[name])
    expected = result.fetchall()
    assert [c[0] for c in result.description] == df.columns
    problems = diff_rows(actual, expected)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_job_matches_sql(spark, sf001, duck, name):
    check(spark, sf001, duck, name)


# Tables with NULL keys, repeated rows and repeated keys.
ODD_CASES = sorted(QUERY_SQL)


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_sql_on_odd_rows(spark, odd, duck_odd, name):
    check(spark, odd, duck_odd, name)
