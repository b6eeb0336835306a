"""Streaming screening jobs over a data folder.

Each job streams the folder's adverse event table against its static subject
table until every record has arrived, keeping its result table current after
each micro-batch, and returns the final result table. State, progress and the
result live in a fresh folder under the session's shared checkpoint folder.
The streaming state is spread over one partition per task slot of the
cluster (``defaultParallelism``), so each slot holds an equal share of the
(subject, stratum) pairs seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.sources.tables import read_subjects, table_path
from cohortrisk.streaming.incidence import maintain_comparison, maintain_incidence, stream_folder

REFERENCE_ARM = "Placebo"
BODY_SYSTEM = "AEBODSYS"


def streaming_subject_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject incidence per body system and arm, maintained from the event stream."""
    run = stream_folder(spark, "subject_incidence")
    maintain_incidence(
        spark,
        table_path(data_dir, "adverse_events"),
        read_subjects(spark, data_dir),
        f"{run}/result",
        f"{run}/checkpoint",
        BODY_SYSTEM,
        state_partitions=spark.sparkContext.defaultParallelism,
    )
    return spark.read.parquet(f"{run}/result")


def streaming_compare_all_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-arms risk ratio comparison, maintained from the event stream."""
    run = stream_folder(spark, "compare_all_arms")
    maintain_comparison(
        spark,
        table_path(data_dir, "adverse_events"),
        read_subjects(spark, data_dir),
        f"{run}/result",
        f"{run}/checkpoint",
        REFERENCE_ARM,
        BODY_SYSTEM,
        state_partitions=spark.sparkContext.defaultParallelism,
    )
    return spark.read.parquet(f"{run}/result")
