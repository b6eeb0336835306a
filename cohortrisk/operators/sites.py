"""Sites whose event reporting stands out from their study."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.functions.measures import with_normal_test
from cohortrisk.operators.exposure import DAYS_PER_YEAR, treatment_periods
from cohortrisk.sources.roles import require_columns


def site_reporting(subjects: DataFrame, events: DataFrame) -> DataFrame:
    """Events of each site during treatment, against what its time on treatment lets expect.

    ``expected`` spreads the study's events over its sites by years of treatment.
    ``score`` is the distance in standard deviations, widened where the sites of a
    study vary more than chance alone lets them. Output ``STUDYID, SITEID,
    n_subjects, events, years, expected, ratio, score, pvalue`` for studies with
    events; a record counts once, however often it was delivered.
    """
    require_columns(events, ["USUBJID", "AESEQ", "ASTDT"], "event")
    site = ["STUDYID", "SITEID"]
    periods = treatment_periods(subjects, [*site, "USUBJID"])
    dated = events.where("ASTDT is not null").select(F.col("USUBJID").alias("_eid"), "AESEQ", "ASTDT").distinct()
    during = periods.join(dated, periods["USUBJID"].eqNullSafe(dated["_eid"]) & F.col("ASTDT").between(F.col("first_day"), F.col("last_day")))
    records = during.select(*site, "USUBJID", "AESEQ").distinct().groupBy(*site).agg(F.count(F.lit(1)).alias("events"))
    sites = (
        periods.groupBy(*site)
        .agg(F.count(F.lit(1)).alias("n_subjects"), (F.sum("days") / F.lit(DAYS_PER_YEAR)).alias("years"))
        .join(records, site, "left")
        .withColumn("events", F.coalesce("events", F.lit(0).cast("long")))
    )
    study = Window.partitionBy("STUDYID")
    expected = F.col("years") * F.sum("events").over(study) / F.sum("years").over(study)
    scored = (
        sites.withColumn("expected", expected)
        .where("expected > 0")
        .withColumn("_z", F.expr("(events - expected) / sqrt(expected)"))
        .withColumn("score", F.col("_z") / F.sqrt(F.greatest(F.avg(F.col("_z") * F.col("_z")).over(study), F.lit(1.0))))
    )
    return with_normal_test(scored, "score", "1.0D").select(
        *site, "n_subjects", "events", "years", "expected", (F.col("events") / F.col("expected")).alias("ratio"), "score", "pvalue"
    )
