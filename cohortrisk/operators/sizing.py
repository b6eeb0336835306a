"""Broadcast joins with a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.sources.sinks import ensure_checkpoint_dir


def counted(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """A reliable checkpoint of ``df``, and whether it holds at most ``max_rows`` rows."""
    ensure_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return stored, stored.count() <= max_rows


def size_checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    The row count is measured on a reliable checkpoint of ``df`` (stored in
    the session's checkpoint directory), so the broadcast side has a proven
    size and the count does not recompute its lineage. Beyond the bound the
    checkpointed table is returned unmarked and joined by a shuffle.
    """
    stored, small = counted(df, max_rows)
    return F.broadcast(stored) if small else stored
