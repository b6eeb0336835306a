"""Event records prepared for analysis and for medical review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.operators.sizing import size_checked_broadcast

# A start date reported as a month only.
MONTH = "^[0-9]{4}-(0[1-9]|1[0-2])$"
UNKNOWN_SUBJECT = "subject not in the clean roster"
CONFLICT = "conflicting versions"
# The columns that decide whether and how a record is analysed.
ANALYSED = ("USUBJID", "AESEQ", "AEBODSYS", "AEDECOD", "AESTDTC", "ASTDT")
# Most keys of records set aside that are sent to every task.
SET_ASIDE_KEYS = 2_000_000


def first_doses(subjects: DataFrame) -> DataFrame:
    """Each subject's earliest dose: ``USUBJID, first_dose``."""
    return subjects.groupBy("USUBJID").agg(F.min("TRTSDT").alias("first_dose"))


def checked_records(records: DataFrame, roster: DataFrame) -> DataFrame:
    """Curated records with the subject's ``ARM`` and the ``reason`` to set them aside, if any.

    ``records`` holds the latest version of each; different rows of one record
    contradict each other.
    """
    known = roster.select(F.col("USUBJID").alias("_id"), F.col("ARM"))
    versions = F.count(F.lit(1)).over(Window.partitionBy("USUBJID", "AESEQ"))
    joined = records.join(known, records["USUBJID"] == known["_id"], "left")
    reason = F.when(F.col("_id").isNull(), F.lit(UNKNOWN_SUBJECT)).when(F.col("_versions") > 1, F.lit(CONFLICT))
    # records of unknown subjects don't gather by key, as very many may lack an id
    apart = joined.where("_id is null").withColumn("_versions", F.lit(1).cast("long"))
    return joined.where("_id is not null").withColumn("_versions", versions).union(apart).withColumn("reason", reason).drop("_id", "_versions")


def set_aside(records: DataFrame, checked: DataFrame) -> DataFrame:
    """Whole ``records`` that :func:`checked_records` found a ``reason`` to set aside, with it."""
    keys = checked.where("reason is not null").select(F.col("USUBJID").alias("_id"), F.col("AESEQ").alias("_seq"), "reason").distinct()
    keys = size_checked_broadcast(keys, SET_ASIDE_KEYS)
    same = records["USUBJID"].eqNullSafe(keys["_id"]) & (records["AESEQ"] == keys["_seq"])
    return records.join(keys, same).drop("_id", "_seq")


def analysis_events(records: DataFrame, subjects: DataFrame) -> DataFrame:
    """One row per record with its start date and flags derived anew.

    A start known only by month becomes the first dose if that lies in the month,
    else the month's first day. ``emergent`` events began on or after the first
    dose; ``first_of_term`` marks each subject's earliest emergent one per preferred term.
    """
    doses = first_doses(subjects).withColumnRenamed("USUBJID", "_id")
    month = F.when(F.col("ASTDT").isNull() & F.col("AESTDTC").rlike(MONTH), F.concat("AESTDTC", F.lit("-01")).cast("date"))
    dated = (
        records.join(doses, F.col("USUBJID") == F.col("_id"), "left")
        .withColumn("_month", month)
        .withColumn("start_date", F.coalesce("ASTDT", F.when(F.trunc("first_dose", "month") == F.col("_month"), F.col("first_dose")), "_month"))
        .withColumn("emergent", F.col("start_date") >= F.col("first_dose"))
    )
    candidate = F.coalesce(F.col("emergent"), F.lit(False)) & F.col("AEDECOD").isNotNull()
    earliest = F.row_number().over(Window.partitionBy("USUBJID", "AEDECOD", candidate).orderBy("start_date", "AESEQ"))
    return dated.select(
        "USUBJID", "AESEQ", "ARM", "AEBODSYS", "AEDECOD", "start_date",
        F.col("_month").isNotNull().alias("date_imputed"), "emergent", (candidate & (earliest == 1)).alias("first_of_term"),
    )


def serious_narratives(records: DataFrame, subjects: DataFrame, roster: DataFrame) -> DataFrame:
    """One chronological history for each subject who died or had a serious event.

    Output ``USUBJID, STUDYID, ARM, died, n_events, n_serious, narrative``. A line
    holds the treatment day, term, severity, seriousness and outcome of an event;
    there is no day 0. A subject's history holds its own records only.
    """
    facts = subjects.groupBy(F.col("USUBJID").alias("_id")).agg(
        F.min("TRTSDT").alias("_dose"), F.coalesce(F.max(F.col("DTHFL") == "Y"), F.lit(False)).alias("died")
    )
    people = roster.join(facts, F.col("USUBJID") == F.col("_id")).drop("_id")
    since = F.datediff("ASTDT", "_dose")
    day = (since + F.when(since < 0, 0).otherwise(1)).cast("string")
    # each event travels to its subject as the end of its line
    parts = [F.coalesce("AEDECOD", "AETERM"), F.col("AESEV"), F.col("AESER"), F.col("AEOUT")]
    told = F.concat_ws("; ", *[F.coalesce(p, F.lit("?")) for p in parts])
    own = records.select(F.col("USUBJID").alias("_id"), "AESEQ", "ASTDT", (F.col("AESER") == "Y").alias("_serious"), told.alias("_told"))
    line = F.concat_ws("; ", F.coalesce(day, F.lit("?")), "_told")
    events = people.select("USUBJID", "_dose").join(own, F.col("USUBJID") == F.col("_id")).groupBy("USUBJID").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("_serious"), F.lit(1))).alias("n_serious"),
        F.sort_array(F.collect_list(F.struct(F.col("ASTDT").isNull().alias("undated"), "ASTDT", "AESEQ", line.alias("line")))).alias("_lines"),
    )
    zero = F.lit(0).cast("long")
    return (
        people.join(events, "USUBJID", "left")
        .select(
            "USUBJID", "STUDYID", "ARM", "died", F.coalesce("n_events", zero).alias("n_events"), F.coalesce("n_serious", zero).alias("n_serious"),
            F.coalesce(F.array_join("_lines.line", "\n"), F.lit("")).alias("narrative"),
        )
        .where("died or n_serious > 0")
    )
