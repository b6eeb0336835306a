"""A hand-sized study, made up for the tests.

Reference arm ``Control``; arms ``High`` and ``Low``. It holds a repeated
subject row (P4), event-free subjects (P4, L3), a repeated event (H1), an
uncoded event (H3), an event of an unknown subject (X9) and strata seen in
one arm only.
"""

from __future__ import annotations

SUBJECT_ROWS = [
    ("P1", "Control"),
    ("P2", "Control"),
    ("P3", "Control"),
    ("P4", "Control"),
    ("P4", "Control"),
    ("H1", "High"),
    ("H2", "High"),
    ("H3", "High"),
    ("H4", "High"),
    ("L1", "Low"),
    ("L2", "Low"),
    ("L3", "Low"),
]

EVENT_ROWS = [
    ("H1", "Skin", "Rash"),
    ("H1", "Skin", "Rash"),
    ("H1", "Skin", "Itch"),
    ("H2", "Skin", "Rash"),
    ("H3", "Skin", "Itch"),
    ("H4", "Skin", "Rash"),
    ("P1", "Skin", "Rash"),
    ("L1", "Skin", "Itch"),
    ("P1", "Gut", "Nausea"),
    ("P2", "Gut", "Nausea"),
    ("P3", "Gut", "Nausea"),
    ("L2", "Gut", "Nausea"),
    ("H2", "Nerve", "Headache"),
    ("L1", "Eye", "Blur"),
    ("H3", None, None),
    ("X9", "Skin", "Rash"),
]

SUBJECT_SCHEMA = "USUBJID string, ARM string"
EVENT_SCHEMA = "USUBJID string, AEBODSYS string, AEDECOD string"

# comp_grp, strata: a, b, n1, n0, RR, RR p, RD, RD p (normal-tail values
# computed independently with Python's math.erfc).
EXPECTED_BY_BODY_SYSTEM = {
    ("High", "Skin"): (4, 1, 4, 4, 4.0, 0.0404239793, 0.75, 0.000532005505),
    ("High", "Gut"): (0, 3, 4, 4, 0.0, 0.0404239793, -0.75, 0.000532005505),
    ("High", "Nerve"): (1, 0, 4, 4, float("inf"), 0.317310508, 0.25, 0.248213079),
    ("Low", "Gut"): (1, 3, 3, 4, 0.444444444, 0.307434166, -0.416666667, 0.230884085),
    ("Low", "Skin"): (1, 1, 3, 4, 1.33333333, 0.823063274, 0.0833333333, 0.810627247),
    ("Low", "Eye"): (1, 0, 3, 4, float("inf"), 0.248213079, 0.333333333, 0.220671362),
}


def frames(spark, subject_rows=None, event_rows=None, event_schema=EVENT_SCHEMA):
    subjects = spark.createDataFrame(subject_rows or SUBJECT_ROWS, SUBJECT_SCHEMA)
    events = spark.createDataFrame(event_rows or EVENT_ROWS, event_schema)
    return subjects, events
