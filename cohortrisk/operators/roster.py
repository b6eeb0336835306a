"""A clean subject roster from raw roster rows and the studies' arm design."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.sources.roles import require_columns

SEVERAL_STUDIES = "several studies"
SEVERAL_ARMS = "several arms"
NOT_DESIGNED = "arm not in the study design"


def checked_roster(subjects: DataFrame, trial_arms: DataFrame) -> DataFrame:
    """One row per ``USUBJID`` with its study and arm, or the reason why they are in doubt.

    Output ``USUBJID, STUDYID, ARMCD, ARM, reason, listed``. ``ARM`` is the label of
    the design, whatever the roster rows say. ``reason`` is NULL for subjects listed
    under one designed arm only; ``listed`` holds every ``study/arm code`` pair of
    the subject.
    """
    require_columns(subjects, ["USUBJID", "STUDYID", "ARMCD"], "subject")
    require_columns(trial_arms, ["STUDYID", "ARMCD", "ARM"], "arm design")
    arms = trial_arms.groupBy("STUDYID", "ARMCD").agg(F.max("ARM").alias("ARM"))
    # repeats collapse first, so a subject's list holds its different arms only
    listed = subjects.select("USUBJID", "STUDYID", "ARMCD").distinct()
    per_subject = listed.groupBy("USUBJID").agg(
        F.min("STUDYID").alias("STUDYID"),
        F.max("STUDYID").alias("_other_study"),
        F.min("ARMCD").alias("ARMCD"),
        F.count(F.lit(1)).alias("_arms"),
        F.sort_array(F.collect_list(F.concat_ws("/", "STUDYID", "ARMCD"))).alias("listed"),
    )
    reason = (
        F.when(F.col("STUDYID") != F.col("_other_study"), F.lit(SEVERAL_STUDIES))
        .when(F.col("_arms") > 1, F.lit(SEVERAL_ARMS))
        .when(F.col("ARM").isNull(), F.lit(NOT_DESIGNED))
    )
    return per_subject.join(arms, ["STUDYID", "ARMCD"], "left").select("USUBJID", "STUDYID", "ARMCD", "ARM", reason.alias("reason"), "listed")


def clean_roster(checked: DataFrame) -> DataFrame:
    """The subjects of :func:`checked_roster` without doubts."""
    return checked.where(F.col("reason").isNull()).select("USUBJID", "STUDYID", "ARMCD", "ARM")


def set_aside(checked: DataFrame) -> DataFrame:
    """The subjects of :func:`checked_roster` in doubt, with the reason."""
    return checked.where(F.col("reason").isNotNull()).select("USUBJID", "reason", "listed")
