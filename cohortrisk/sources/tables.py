"""Readers for the study tables of a data folder.

A data folder holds one Parquet dataset per table (``subjects.parquet``,
``adverse_events.parquet``, ``trial_arms.parquet``); each may be a single file
or a directory of part files. Every reader gives the declared columns their declared
types and keeps the file's other columns behind them, so listings show all that a
delivery holds while a comparison still reads only the columns it names. A declared
column that a file lacks is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampNTZType

from cohortrisk.sources.schemas import (
    ADVERSE_EVENTS_SCHEMA,
    COUNTRY_REGIONS_SCHEMA,
    SUBJECTS_SCHEMA,
    TRIAL_ARMS_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet files under declared types, which alone would turn a missing column into NULLs."""
    present = spark.read.parquet(path).schema
    missing = [c for c in schema.names if c not in present.names]
    if missing:
        raise ValueError(f"{path} lacks column(s) {missing}; it has {sorted(present.names)}")
    undeclared = [field for field in present.fields if field.name not in schema.names]
    return spark.read.schema(StructType([*schema.fields, *undeclared])).parquet(path)


def _read(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    return read_declared(spark, table_path(data_dir, name), schema)


def read_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject roster: one row per subject and planned arm, as delivered."""
    return _read(spark, data_dir, "subjects", SUBJECTS_SCHEMA)


def read_adverse_events(spark: SparkSession, data_dir: str, wall_clock: bool = False) -> DataFrame:
    """Raw adverse event records of every delivery, repeats included.

    With ``wall_clock`` the load time is the date and time as stored, the same in
    every session time zone.
    """
    schema = ADVERSE_EVENTS_SCHEMA
    if wall_clock:
        schema = StructType([f if f.name != "LOADTS" else type(f)(f.name, TimestampNTZType()) for f in schema.fields])
    return _read(spark, data_dir, "adverse_events", schema)


def read_trial_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arm design of each study, with its reference-arm flag."""
    return _read(spark, data_dir, "trial_arms", TRIAL_ARMS_SCHEMA)


def read_country_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region of each country."""
    return _read(spark, data_dir, "country_regions", COUNTRY_REGIONS_SCHEMA)
