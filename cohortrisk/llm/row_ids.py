"""An integer id for each row of a table whose own ids may be missing or repeated."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.sources.sinks import stage_table

ROW_ID = "__row_id"


def ids_differ(docs: DataFrame, id_col: str) -> bool:
    """Whether every row has an id of its own."""
    return docs.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.count("*").alias("n")).where("n > 1 or id is null").isEmpty()


def with_row_ids(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with ``ROW_ID``, different for each row and in the order of the ids; rows without one come last.

    Ids that are already different stay as they are. Otherwise the rows are
    numbered and written, so that each keeps its number when it is read again.
    """
    own = F.col(id_col).cast("long")
    if ids_differ(docs, id_col):
        return docs.withColumn(ROW_ID, own)
    # the text's hash spreads an id with very many rows over several tasks
    ordered = docs.sort(own.asc_nulls_last(), F.xxhash64(text_col))
    return stage_table(ordered.withColumn(ROW_ID, F.monotonically_increasing_id()), "numbered-documents")


def in_row_ids(docs: DataFrame, work: Callable[[DataFrame], DataFrame], id_columns: Sequence[str], id_col: str, text_col: str) -> DataFrame:
    """What ``work`` returns for rows numbered with ``ROW_ID``, with the rows' own ids again in ``id_columns``."""
    rows = with_row_ids(docs, id_col, text_col)
    found = work(rows)
    columns = found.columns
    for name in id_columns:
        own = rows.select(F.col(ROW_ID).alias("__row"), F.col(id_col).cast("long").alias("__own"))
        found = found.join(own, F.col(name) == F.col("__row")).drop("__row", name).withColumnRenamed("__own", name)
    return found.select(columns)
