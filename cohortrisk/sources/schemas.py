"""Declared schemas of the study tables.

Reading with a declared schema skips schema inference, fixes the column
types a job relies on, and lets Parquet prune the columns a plan never uses.
Columns that a file has besides these keep the type it gives them.
"""

from __future__ import annotations

from pyspark.sql import types as T

SUBJECTS_SCHEMA = T.StructType(
    [
        T.StructField("USUBJID", T.StringType()),
        T.StructField("STUDYID", T.StringType()),
        T.StructField("SITEID", T.StringType()),
        T.StructField("SUBJID", T.StringType()),
        T.StructField("ARM", T.StringType()),
        T.StructField("ARMCD", T.StringType()),
        T.StructField("ARMN", T.LongType()),
        T.StructField("ACTARM", T.StringType()),
        T.StructField("SEX", T.StringType()),
        T.StructField("AGE", T.IntegerType()),
        T.StructField("RACE", T.StringType()),
        T.StructField("COUNTRY", T.StringType()),
        T.StructField("SAFFL", T.StringType()),
        T.StructField("TRTSDT", T.DateType()),
        T.StructField("TRTEDT", T.DateType()),
        T.StructField("DTHFL", T.StringType()),
    ]
)

ADVERSE_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("USUBJID", T.StringType()),
        T.StructField("STUDYID", T.StringType()),
        T.StructField("AESEQ", T.LongType()),
        T.StructField("TRTA", T.StringType()),
        T.StructField("TRTAN", T.LongType()),
        T.StructField("AETERM", T.StringType()),
        T.StructField("AEDECOD", T.StringType()),
        T.StructField("AEPTCD", T.LongType()),
        T.StructField("AEBODSYS", T.StringType()),
        T.StructField("AESOCCD", T.LongType()),
        T.StructField("AESEV", T.StringType()),
        T.StructField("AESER", T.StringType()),
        T.StructField("AEREL", T.StringType()),
        T.StructField("AEOUT", T.StringType()),
        T.StructField("AESTDTC", T.StringType()),
        T.StructField("ASTDT", T.DateType()),
        T.StructField("AENDT", T.DateType()),
        T.StructField("TRTEMFL", T.StringType()),
        # Load time of the delivery. Files store it as a wall-clock value; it
        # is read as a timestamp whose UTC rendering is that wall clock.
        T.StructField("LOADTS", T.TimestampType()),
    ]
)

TRIAL_ARMS_SCHEMA = T.StructType(
    [
        T.StructField("STUDYID", T.StringType()),
        T.StructField("ARMCD", T.StringType()),
        T.StructField("ARM", T.StringType()),
        T.StructField("ARMN", T.LongType()),
        T.StructField("REFFL", T.StringType()),
        T.StructField("PLANNED_N", T.LongType()),
    ]
)

COUNTRY_REGIONS_SCHEMA = T.StructType([T.StructField("COUNTRY", T.StringType()), T.StructField("REGION", T.StringType())])

EVENT_COLUMNS = tuple(ADVERSE_EVENTS_SCHEMA.fieldNames())
