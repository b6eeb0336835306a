"""Exact nearest rows by inner product from an impact-ordered index.

A block of rows is indexed by dimension: its rows in order of how much their
component adds to a score, in segments of equal quantised impact. A query takes
segments by descending impact and adds them up for all rows at once. What is
still to come bounds every score from above, so the query stops as soon as that
proves that few rows can be among the best, and scores those exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.llm.vector_blocks import compare_in_blocks, exact, finite, matrix, scaled
from cohortrisk.sources.sinks import stage_table

#: Quantised impacts of a dimension, and the steps in which a query goes down through them.
LEVELS, STEPS = 128, 8
_FOUND = "query long, query_id long, row long, vec_id long, score long"


class ImpactIndex:
    """The rows of a block by dimension, sign of the query's component and impact."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.low, self.high = rows.min(0), rows.max(0)
        self.width = (self.high - self.low) // LEVELS + 1
        self.order, self.level, self.above = [], [], []
        for gains in (rows - self.low, self.high - rows):
            levels = gains // self.width
            order = np.argsort(-levels, 0, kind="stable")
            self.order.append(np.ascontiguousarray(order.T))
            self.level.append(np.ascontiguousarray(np.take_along_axis(levels, order, 0).T))
            # how many rows reach each level
            self.above.append([np.cumsum(np.bincount(c, minlength=LEVELS + 1)[::-1])[::-1] for c in levels.T])

    def search(self, query: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all rows that may be among the best ``n``."""
        weights, down = np.abs(query), (query < 0).astype(int)
        base = int((query * np.where(down, self.high, self.low)).sum())
        least = np.full(len(self.rows), base)  # what the segments taken so far make of each score
        unit = weights * self.width
        taken = np.zeros(len(query), int)
        possible = np.arange(len(self.rows))
        dims = np.flatnonzero(weights)
        top = int((unit * LEVELS).max(initial=0))
        for step in range(STEPS - 1, -1, -1):
            impact = top * step // STEPS
            lowest = np.maximum(-(-impact // np.maximum(unit, 1)), 1)  # level zero adds nothing
            for d in dims:
                side = down[d]
                end = int(self.above[side][d][lowest[d]]) if lowest[d] <= LEVELS else 0
                if end > taken[d]:
                    least[self.order[side][d, taken[d] : end]] += self.level[side][d, taken[d] : end] * unit[d]
                    taken[d] = end
            if len(self.rows) <= n:
                continue
            ahead = int((weights * (np.minimum(lowest, LEVELS + 1) * self.width - 1)).sum())
            bar = np.partition(least, -n)[-n]
            possible = np.flatnonzero(least + ahead >= bar)
            if len(possible) <= 4 * n:
                break
        rows, queries = exact(self.rows[possible], query[None])
        return possible, (rows @ queries[0]).astype(np.int64)


def nearest_rows(embeddings: DataFrame, queries: Column, n: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``n`` rows with the highest inner product with each query, the query left out.

    ``queries`` marks the rows of ``embeddings`` to search for. Components
    become ``floor(scale * x)``, so scores are exact integers; equal scores go
    by the smaller id. Returns ``query_id, rank, vec_id, score``.

    Vectors that are null or hold null or non-finite components take no part;
    components that a shorter vector lacks count as zero. Rows that share an
    id, or have none, are separate. Scores must fit 64 bits.
    """
    usable = embeddings.where(finite(vector_col)).select(
        F.col(id_col).cast("long").alias("id"), scaled(vector_col, scale).alias("vector"), F.coalesce(queries, F.lit(False)).alias("is_query")
    )
    rows = stage_table(usable.withColumn("row", F.monotonically_increasing_id()), "scaled-vectors")

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        width = max(matrix(t["vector"]).shape[1] for t in (left, right))
        index, places = ImpactIndex(matrix(right["vector"], width)), right["row"].to_numpy()
        ids = right["id"].fill_null(np.iinfo(np.int64).max).to_numpy()  # rows without an id come last
        at, scores, sizes = [], [], []
        for own, query in zip(left["row"].to_pylist(), matrix(left["vector"], width), strict=True):
            near, score = index.search(query, n + 1)  # one more, as the query itself may be there
            near, score = near[places[near] != own], score[places[near] != own]
            order = np.lexsort((near, ids[near], -score))[:n]
            at.append(near[order])
            scores.append(score[order])
            sizes.append(len(order))
        rows_at, queries_at = pa.array(np.concatenate(at)), pa.array(np.repeat(np.arange(len(sizes)), sizes))
        columns = [left["row"].take(queries_at), left["id"].take(queries_at), right["row"].take(rows_at), right["id"].take(rows_at), pa.array(np.concatenate(scores))]
        return pa.table(columns, [f.split(" ")[0] for f in _FOUND.split(", ")])

    found = compare_in_blocks(rows.where("is_query").drop("is_query"), rows.drop("is_query"), best, _FOUND)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("query_id", "rank", "vec_id", "score")
