"""Mix the sources of a corpus by temperature.

A source with the share ``p`` of all tokens gets a weight in proportion to
``p ** exponent``: 1 keeps the corpus as it is, 0 makes all sources equal. The
exponent is found by bisection. Weights become token budgets, and each source
spends its budget in passes over its own blocks, permuted anew for each pass.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.sources.sinks import stage_table

#: Documents in a block, about.
BLOCK_DOCS = 1000


def bisect_exponent(holds: Callable[[float], bool]) -> float:
    """Smallest exponent from 0 to 1 at which ``holds``; it holds above, and at 1 for want of better."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def choose_exponent(tokens: np.ndarray, sources: np.ndarray, max_passes: float, target_entropy: float | None) -> float:
    """Exponent for ``sources`` sources of ``tokens`` tokens each.

    No source is passed over more than ``max_passes`` times while the largest
    is passed over once. With ``target_entropy`` (in nats) the weights are no
    more even than that.
    """
    share = tokens / (tokens * sources).sum()

    def entropy(exponent: float) -> float:
        weight = share**exponent / (sources * share**exponent).sum()
        return float(-(sources * weight * np.log(weight)).sum())

    exponent = bisect_exponent(lambda e: (share.max() / share.min()) ** (1 - e) <= max_passes)
    if target_entropy is not None:
        exponent = max(exponent, bisect_exponent(lambda e: entropy(e) <= target_entropy))
    return exponent


def word_count(text_col: str = "text") -> Column:
    """Number of words of a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def mixing_plan(
    docs: DataFrame, max_passes: float = 2.0, target_entropy: float | None = None, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """When each document is read in a training run that mixes the sources.

    Returns a row for each reading: ``doc_id, source, n_tokens, pass, place,
    weight, passes``. Reading in order of ``place`` (0 to 1) mixes the sources
    at their weights throughout. Every document is read at least once. A null
    source is a source; a source without tokens is read once. Rows that share
    an id and a source move together, as one document.
    """
    sizes = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text_col).cast("long").alias("n_tokens"))
    sizes = stage_table(sizes.groupBy("doc_id", "source").agg(F.sum("n_tokens").alias("n_tokens")), "mixing-sizes")
    totals = stage_table(sizes.groupBy("source").agg(F.sum("n_tokens").alias("total"), F.count("*").alias("docs")), "mixing-sources")

    # sources of about the same size are counted together, so that the driver gets a bounded table
    scale = F.round(F.log("total") * 1000)
    like = totals.where("total > 0").groupBy(scale.alias("scale")).agg(F.avg("total").alias("tokens"), F.count("*").alias("sources")).toPandas()
    exponent = choose_exponent(like["tokens"].to_numpy(), like["sources"].to_numpy(), max_passes, target_entropy) if len(like) else 1.0

    weight = F.when(F.col("total") > 0, F.pow(F.col("total") / F.lit(float(like["tokens"].max() if len(like) else 1)), F.lit(exponent)))
    sums = totals.select(F.sum(weight).alias("all_weights"), F.max("total").alias("largest"))
    shares = totals.crossJoin(F.broadcast(sums)).select(  # one row of sums
        F.col("source").alias("of"),
        "total",
        (F.coalesce(weight, F.lit(0.0)) / F.coalesce("all_weights", F.lit(1.0))).alias("weight"),
        F.when(F.col("total") > 0, F.pow(F.col("largest") / F.col("total"), F.lit(1 - exponent))).otherwise(1.0).alias("passes"),
        F.greatest(F.lit(1), F.ceil(F.col("docs") / BLOCK_DOCS)).alias("blocks"),
    )
    readings = sizes.join(shares, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "n_tokens", "total", "weight", "passes",
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)).alias("pass"),
    )
    turn = ["source", "pass"]
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    shuffled = F.xxhash64("block", "pass", F.lit(seed))
    blocks = readings.groupBy(*turn, "block").agg(F.sum("n_tokens").alias("tokens"))
    blocks = blocks.select(
        *(F.col(c).alias(f"at_{c}") for c in (*turn, "block")),
        F.coalesce(F.sum("tokens").over(before.partitionBy(*turn).orderBy(shuffled, "block")), F.lit(0)).alias("block_start"),
    )
    own = F.sum("n_tokens").over(before.partitionBy(*turn, "block").orderBy(F.xxhash64("doc_id", "pass", F.lit(seed)), "doc_id"))
    placed = readings.withColumn("own_start", F.coalesce(own, F.lit(0))).join(
        blocks, F.col("source").eqNullSafe(F.col("at_source")) & (F.col("pass") == F.col("at_pass")) & (F.col("block") == F.col("at_block"))
    )
    start = F.col("block_start") + F.col("own_start")
    return placed.where((F.col("pass") == 0) | (start < (F.col("passes") - F.col("pass")) * F.col("total"))).select(
        "doc_id", "source", "n_tokens", "pass",
        F.coalesce((F.col("pass") + F.try_divide(start, "total")) / F.col("passes"), F.lit(0.0)).alias("place"),
        "weight", "passes",
    )


def mix_documents(docs: DataFrame, max_passes: float = 2.0, target_entropy: float | None = None, seed: int = 0) -> DataFrame:
    """The documents, all columns as they are, each as often as the mix reads it."""
    plan = mixing_plan(docs, max_passes, target_entropy, seed)
    times = plan.groupBy(F.col("doc_id").alias("__id"), F.col("source").alias("__source")).agg(F.count("*").cast("int").alias("__times"))
    same = docs["doc_id"].eqNullSafe(F.col("__id")) & docs["source"].eqNullSafe(F.col("__source"))
    repeated = docs.join(times, same).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__times"))))
    return repeated.drop("__id", "__source", "__times", "__copy")
