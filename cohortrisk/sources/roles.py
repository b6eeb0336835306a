"""Column roles: which input columns play subject id, arm and stratum.

Callers keep their own column names; an analysis names the columns that play
each role. Roles are checked against ``DataFrame.schema`` before any Spark job
runs, so a misspelt column fails fast instead of after a long scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StudyRoles:
    """Role mapping of a study, with the customary defaults.

    ``id_col`` names the subject id in both tables, ``arm_col`` the treatment
    column of the subject table, ``body_system_col`` and ``term_col`` the coarse
    and fine event categories.
    """

    id_col: str = "USUBJID"
    arm_col: str = "ARM"
    body_system_col: str = "AEBODSYS"
    term_col: str = "AEDECOD"


def require_columns(df: DataFrame, columns, table: str) -> None:
    """Raise ``ValueError`` naming every column of ``columns`` absent from ``df``."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{table} table lacks column(s) {missing}; it has {df.columns}")


def check_stratum(strata_col: str, id_col: str, arm_col: str) -> None:
    """A stratum must be an event attribute distinct from the id and arm roles."""
    if strata_col in (id_col, arm_col):
        raise ValueError(
            f"stratum column {strata_col!r} is also the id or arm column; "
            "choose an event attribute such as a body system or term"
        )


def mapped_events(events: DataFrame, roles: StudyRoles = StudyRoles()) -> DataFrame:
    """Event table under fixed role names: subject_id, body_system, preferred_term.

    Values pass through unchanged; one output row per input row.
    """
    check_stratum(roles.body_system_col, roles.id_col, roles.arm_col)
    check_stratum(roles.term_col, roles.id_col, roles.arm_col)
    require_columns(events, [roles.id_col, roles.body_system_col, roles.term_col], "event")
    return events.select(
        F.col(_quote(roles.id_col)).alias("subject_id"),
        F.col(_quote(roles.body_system_col)).alias("body_system"),
        F.col(_quote(roles.term_col)).alias("preferred_term"),
    )


def col(name: str):
    """Column reference that tolerates dots and spaces in user column names."""
    return F.col(_quote(name))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
