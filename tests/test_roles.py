"""Role mapping: defaults, custom names and the checks made before any job."""

from __future__ import annotations

import pytest

from cohortrisk.sources.roles import StudyRoles, mapped_events


@pytest.fixture(scope="module")
def events(spark):
    # Made-up event rows, including NULLs that must pass through unchanged.
    return spark.createDataFrame(
        [("s1", "Skin", "Rash"), (None, None, "Itch"), ("s2", "", None)],
        "USUBJID string, AEBODSYS string, AEDECOD string",
    )


def test_defaults_keep_every_row_and_value(events):
    got = mapped_events(events).collect()
    assert [tuple(r) for r in got] == [("s1", "Skin", "Rash"), (None, None, "Itch"), ("s2", "", None)]
    assert mapped_events(events).columns == ["subject_id", "body_system", "preferred_term"]


def test_custom_names(events):
    renamed = events.withColumnsRenamed({"USUBJID": "subject no.", "AEBODSYS": "organ class"})
    roles = StudyRoles(id_col="subject no.", body_system_col="organ class")
    assert mapped_events(renamed, roles).count() == 3


def test_missing_column_fails(events):
    with pytest.raises(ValueError, match="AEDECOD"):
        mapped_events(events.drop("AEDECOD"))


def test_stratum_cannot_be_the_id_or_arm(events):
    with pytest.raises(ValueError):
        mapped_events(events, StudyRoles(term_col="USUBJID"))
    with pytest.raises(ValueError):
        mapped_events(events, StudyRoles(body_system_col="ARM"))
