"""Vectors as exact integers, and queries compared with all rows block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.sources.sinks import stage_table

#: Most queries and most rows that one task compares at a time.
QUERIES, ROWS = 512, 32768


def finite(vector: str) -> Column:
    """Whether a vector is there and has neither null nor non-finite components."""
    whole = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole, F.lit(False))


def scaled(vector: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))


def matrix(column: pa.ChunkedArray | pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of integers; components that a shorter one lacks are zero."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    width = max(sizes, default=0) if width is None else width
    rows = np.zeros((len(sizes), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return rows


def exact(*sides: np.ndarray) -> tuple[np.ndarray, ...]:
    """Matrices of integers in a type whose inner products are exact: floating point where it can be, as it is faster."""
    largest = [float(np.abs(m).max(initial=0)) for m in sides]
    if largest[0] * largest[1] * sides[0].shape[1] < 2**53:
        return tuple(m.astype(float) for m in sides)
    return sides


def compare_in_blocks(queries: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``compare`` returns for each block of queries with each block of rows.

    Both tables have a column ``row`` that differs in each of their rows and
    deals them out evenly, whatever their ids and vectors. Blocks have bounded
    size, and there is one for each core at least.
    """
    # a table of its own: Spark confuses the columns of two sides that come from one
    queries = stage_table(queries, "queries")
    cores = rows.sparkSession.sparkContext.defaultParallelism
    many = {"query_block": max(1, -(-queries.count() // QUERIES)), "row_block": max(cores, -(-rows.count() // ROWS))}

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(many[own])).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(many[other] - 1)))
        )

    def both(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return empty
        return compare(left, right)

    blocks = list(many)
    empty = _empty(schema)
    pairs = dealt(queries, *blocks).groupBy(*blocks).cogroup(dealt(rows, *reversed(blocks)).groupBy(*blocks))
    return pairs.applyInArrow(both, schema)


def _empty(schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32()}
    return pa.table({name: pa.array([], kinds[kind]) for name, kind in (field.split(" ") for field in schema.split(", "))})
