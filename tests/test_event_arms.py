"""Events recorded under another arm than their subject's count nowhere, however they are counted."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from cohortrisk.operators.approximate import approx_subject_incidence
from cohortrisk.operators.incidence import subject_incidence
from cohortrisk.plans.timeline import incidence_by_cut
from cohortrisk.streaming.incidence import streaming_incidence
from study_fixture import frames


def test_every_count_honours_the_arm_of_an_event(spark):
    # made-up records: H1's rash was recorded under both arms, L1's only under the wrong one
    rows = [("H1", "Skin", "High"), ("H1", "Skin", "Low"), ("L1", "Skin", "High"), ("L2", "Gut", "Low"), ("L2", "Gut", None), ("P1", "Skin", "Control")]
    subjects, _ = frames(spark)
    events = spark.createDataFrame(rows, "USUBJID string, AEBODSYS string, ARM string").withColumn("LOADTS", F.lit(datetime.datetime(2025, 1, 2)))
    expected = {("Skin", "High", 1), ("Gut", "Low", 1), ("Skin", "Control", 1)}

    def counts(found, column="event"):
        return {(r["strata"], r["arm"], round(r[column])) for r in found.collect()}

    assert counts(subject_incidence(subjects, events)) == expected
    assert counts(incidence_by_cut(subjects, events)) == expected
    assert counts(streaming_incidence(events, subjects)) == expected
    assert counts(approx_subject_incidence(subjects, events), "subjects_est") == expected
