"""Inputs and outputs: declared schemas, readers, role mapping and sinks."""

from cohortrisk.sources.roles import StudyRoles, mapped_events, require_columns
from cohortrisk.sources.sinks import shared_dir, write_table
from cohortrisk.sources.tables import read_adverse_events, read_subjects, read_trial_arms

__all__ = [
    "StudyRoles",
    "mapped_events",
    "read_adverse_events",
    "read_subjects",
    "read_trial_arms",
    "require_columns",
    "shared_dir",
    "write_table",
]
