"""Subject incidence and comparisons maintained while event records stream in.

The event table is read as a file stream (new delivery files are picked up
as they land). Each micro-batch adds its (subject, stratum) pairs to a
streaming de-duplication, whose state holds every pair seen so far; the
surviving first sightings are joined to the static subject table and counted
per (stratum, arm). No watermark is set: a record loaded late still counts,
and a repeated or re-delivered record never counts a subject twice.

After every batch the complete result is rewritten from the aggregate's
state (``complete`` output mode into ``foreachBatch``), so replaying a batch
after a failure rewrites the same table. Progress and state live in the
query's checkpoint folder, and a restarted query resumes from it without
losing or double counting rows. The result therefore does not depend on
how rows are grouped into batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.functions.measures import RISK_RATIO, resolve_measure
from cohortrisk.operators.incidence import comparison_pairs, contingency_from_incidence, event_arm, same_subject
from cohortrisk.operators.study import arm_members, arm_sizes
from cohortrisk.plans.compare import finish_comparison
from cohortrisk.sources.roles import StudyRoles, check_stratum, col
from cohortrisk.sources.schemas import ADVERSE_EVENTS_SCHEMA
from cohortrisk.sources.sinks import shared_dir


def as_glob(path: str) -> str:
    """``path`` as a glob matching only itself.

    The file stream source treats a glob as a pattern rather than a base
    folder, so the same call streams a folder of delivery files or a single
    Parquet file.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Adverse event deliveries under ``path`` as a stream with the declared schema.

    Files are taken oldest first, which is load order when each delivery
    lands as its own file; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(ADVERSE_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_glob(path))


def streaming_incidence(
    events: DataFrame,
    subjects: DataFrame,
    strata_col: str = "AEBODSYS",
    roles: StudyRoles = StudyRoles(),
) -> DataFrame:
    """Streaming count of distinct subjects per (strata, arm) as ``event``."""
    check_stratum(strata_col, roles.id_col, roles.arm_col)
    pairs = (
        events.where(col(strata_col).isNotNull())
        .select(col(roles.id_col).alias("_eid"), col(strata_col).alias("strata"), *event_arm(events, roles.arm_col))
        .dropDuplicates()
    )
    members = arm_members(subjects, roles.id_col, roles.arm_col)
    joined = pairs.join(members, same_subject(members, pairs))
    return joined.groupBy("strata", "arm").agg(F.count(F.lit(1)).alias("event"))


def _run(incidence: DataFrame, on_batch, checkpoint: str, name: str, state_partitions: int | None) -> None:
    """Start the query, process what is available, and wait for it to stop.

    The number of state partitions is fixed when a query first starts and is
    kept by its checkpoint afterwards; ``state_partitions`` applies to that
    first start only and leaves the session's own setting as it was.
    """
    spark = incidence.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        query = (
            incidence.writeStream.queryName(f"{name}_{uuid.uuid4().hex[:8]}")
            .outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(on_batch)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(key, previous)
    query.awaitTermination()


def maintain_incidence(
    spark: SparkSession,
    events_path: str,
    subjects: DataFrame,
    result_path: str,
    checkpoint: str,
    strata_col: str = "AEBODSYS",
    roles: StudyRoles = StudyRoles(),
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> None:
    """Process every delivery now under ``events_path`` and keep the incidence
    table at ``result_path`` current; returns when all of them are counted.

    Run it again (same ``checkpoint``) after new deliveries land, or after a
    stop, to bring the table up to date. ``state_partitions`` sets how many
    partitions hold the streaming state when the query first starts.
    """
    incidence = streaming_incidence(event_stream(spark, events_path, max_files_per_trigger), subjects, strata_col, roles)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("strata", "arm", "event").write.mode("overwrite").parquet(result_path)

    _run(incidence, write, checkpoint, "subject_incidence", state_partitions)


def maintain_comparison(
    spark: SparkSession,
    events_path: str,
    subjects: DataFrame,
    result_path: str,
    checkpoint: str,
    reference: str = "Placebo",
    strata_col: str = "AEBODSYS",
    measure: str = RISK_RATIO,
    roles: StudyRoles = StudyRoles(),
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> None:
    """Keep the all-arms comparison table at ``result_path`` current.

    Each batch's complete incidence is paired with the (static) arm sizes
    and turned into the comparison table, which replaces the previous one.
    """
    measure = resolve_measure(measure)
    incidence = streaming_incidence(event_stream(spark, events_path, max_files_per_trigger), subjects, strata_col, roles)
    pairs = comparison_pairs(arm_sizes(subjects, roles.id_col, roles.arm_col), reference)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = contingency_from_incidence(batch, pairs)
        finish_comparison(counts, measure, ordered=False).write.mode("overwrite").parquet(result_path)

    _run(incidence, write, checkpoint, "compare_all_arms", state_partitions)


def stream_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one streaming run under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/streams/{name}-{uuid.uuid4().hex}"
