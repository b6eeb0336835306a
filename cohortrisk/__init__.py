"""cohortrisk: compare event incidence between cohorts on Spark.

Given a subject table (id, arm) and an event table (id, category, ...), count
the distinct subjects with each kind of event per arm, compare every arm with
a reference arm by risk ratio or risk difference with p-values, classify the
signals and drill down to the records behind any selection. Every operator
takes and returns Spark DataFrames built from native column expressions.
"""

from cohortrisk.plans.compare import compare_arms, finish_comparison
from cohortrisk.sources.roles import StudyRoles

__all__ = ["StudyRoles", "compare_arms", "finish_comparison"]
