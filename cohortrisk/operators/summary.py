"""Incidence at nested levels: any event, body system, and term within it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.operators.study import arm_members, arm_sizes
from cohortrisk.sources.roles import StudyRoles, col, require_columns

ANY, SYSTEM, TERM = "ANY", "SYSTEM", "TERM"


def event_summary(subjects: DataFrame, events: DataFrame, roles: StudyRoles = StudyRoles()) -> DataFrame:
    """Number and share of each arm's subjects with an event, at three levels.

    ``ANY`` counts every event, uncoded ones included; ``SYSTEM`` those of a body
    system, with or without a term; ``TERM`` those of a body system and term.
    Output ``arm, level, body_system, term, n, N_arm, percent``: every arm has a
    row for each category that occurs in some arm, and one for ``ANY``.

    Events are read once. Each subject's travel as one row with the set of their
    codes, and become a row for every level they count at after the join.
    Zero-filling works on the counts: arms of a category are held as a map, which
    is read for every arm, so no arm is crossed with a category by a join.
    """
    require_columns(events, [roles.id_col, roles.body_system_col, roles.term_col], "event")
    system, term = col(roles.body_system_col), col(roles.term_col)
    none = F.lit(None).cast("string")
    at = lambda level, system, term: F.struct(F.lit(level).alias("level"), system.alias("body_system"), term.alias("term"))
    coded = F.filter("_codes", lambda c: c.body_system.isNotNull())
    levels = F.concat(
        F.array(at(ANY, none, none)),
        F.array_distinct(F.transform(coded, lambda c: at(SYSTEM, c.body_system, none))),
        F.transform(F.filter(coded, lambda c: c.term.isNotNull()), lambda c: at(TERM, c.body_system, c.term)),
    )
    category = ["level", "body_system", "term"]
    codes = F.collect_set(F.struct(system.alias("body_system"), term.alias("term"))).alias("_codes")
    counted = events.groupBy(col(roles.id_col).alias("_eid")).agg(codes)
    members = arm_members(subjects, roles.id_col, roles.arm_col)
    joined = members.join(counted, members["_sid"].eqNullSafe(counted["_eid"])).select("arm", F.explode(levels).alias("_at"))
    met = joined.select("_at.*", "arm").groupBy(*category, "arm").agg(F.count(F.lit(1)).alias("n"))

    sizes = arm_sizes(subjects, roles.id_col, roles.arm_col)
    without = sizes.select(F.lit(ANY).alias("level"), none.alias("body_system"), none.alias("term"), "arm", F.lit(0).cast("long").alias("n"))
    by_arm = met.union(without).groupBy(*category, "arm").agg(F.sum("n").alias("n"))
    by_category = by_arm.groupBy(*category).agg(F.map_from_entries(F.collect_list(F.struct("arm", "n"))).alias("_counts"))
    arms = sizes.select(F.collect_list(F.struct("arm", "N"))).scalar()
    n = F.coalesce(F.col("_counts")[F.col("_arm.arm")], F.lit(0))
    return (
        by_category.withColumn("_arms", arms)
        .select(*category, "_counts", F.explode("_arms").alias("_arm"))
        .select(F.col("_arm.arm").alias("arm"), *category, n.alias("n"), F.col("_arm.N").alias("N_arm"), (F.lit(100.0) * n / F.col("_arm.N")).alias("percent"))
    )
