"""Connected components of links that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.sources.sinks import stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` of every id in ``links(a, b)``: the smallest id reachable.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest one it knows, then its smaller ones. The links
    of each step are a written table. No links give an empty result.
    """
    edges = stage_table(_downward(links), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        least = least.select("node", F.least("node", "low").alias("low"))
        large = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stage_table(_downward(large), "links")
        least = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        small = large.join(least, F.col("a") == F.col("node")).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        after = stage_table(_downward(small), "links")
        if _state(after) == _state(edges):
            break
        edges = after
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(roots.select("id", "id"))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger id to its smaller."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
