"""Data-quality queues: records no comparison can count."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortrisk.operators.sizing import size_checked_broadcast
from cohortrisk.sources.roles import col, require_columns

# Largest set of unknown subject ids matched against the events by broadcast.
UNKNOWN_ID_BROADCAST_ROWS = 2_000_000


def unknown_subject_events(events: DataFrame, subjects: DataFrame, id_col: str = "USUBJID") -> DataFrame:
    """Event records whose subject id is in no subject row (NULL-safe match).

    Two phases keep whole event rows from being shuffled: the distinct event
    ids (partial aggregate map-side) are anti-joined with the distinct roster
    ids, which moves ids only; the unknown ids, normally a small fraction,
    are then broadcast (after a size check) and matched against the event
    table in a semi join. Every event column and repeat is kept.
    """
    require_columns(events, [id_col], "event")
    require_columns(subjects, [id_col], "subject")
    known = subjects.select(col(id_col).alias("_known")).distinct()
    seen = events.select(col(id_col).alias("_unknown")).distinct()
    unknown = seen.join(known, seen["_unknown"].eqNullSafe(known["_known"]), "left_anti")
    unknown = size_checked_broadcast(unknown, UNKNOWN_ID_BROADCAST_ROWS)
    return events.join(unknown, events[id_col].eqNullSafe(unknown["_unknown"]), "left_semi")


def uncoded_events(
    events: DataFrame, term_col: str = "AEDECOD", body_system_col: str = "AEBODSYS"
) -> DataFrame:
    """Event records lacking a preferred term or a body system (NULL, not '')."""
    require_columns(events, [term_col, body_system_col], "event")
    return events.where(col(term_col).isNull() | col(body_system_col).isNull())

