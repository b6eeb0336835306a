"""Hard negatives: rows of another label that score almost as high as a positive.

The anchors of a block are joined by a spanning tree of short edges. A row's
score at an anchor differs from its score at the anchor's parent by at most the
edge's length times the row's norm. Only rows whose possible scores overlap
the window in question are scored again. Two searches go over all rows: one
finds each anchor's positives, the other the negatives just below them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.llm.vector_blocks import compare_in_blocks, exact, finite, matrix, scaled
from cohortrisk.sources.sinks import stage_table

#: Rows scored at a time, which bounds the memory of their bounds at all anchors.
CHUNK = 4096
_FOUND = "anchor long, positive int, row long, id long, score long"


def spanning_tree(anchors: np.ndarray) -> list[tuple[int, int, float]]:
    """``(anchor, parent, edge length)`` of a shortest spanning tree, parents first; the root is its own parent."""
    anchors = anchors.astype(float)
    norms = (anchors**2).sum(1)
    near, parent = np.full(len(anchors), np.inf), np.zeros(len(anchors), int)
    outside, tree, at = np.ones(len(anchors), bool), [(0, 0, 0.0)], 0
    for _ in range(len(anchors) - 1):
        outside[at] = False
        squares = norms + norms[at] - 2 * (anchors @ anchors[at])
        closer = outside & (squares < near)
        near[closer], parent[closer] = squares[closer], at
        at = int(np.where(outside, near, np.inf).argmin())
        tree.append((at, int(parent[at]), float(np.sqrt(max(near[at], 0)))))
    return tree


def _search(anchors: np.ndarray, rows: np.ndarray, wanted: Callable, found: Callable) -> None:
    """Score rows at anchors where needed.

    ``wanted(anchor, part, low, high)`` says which rows of a part may matter, by
    bounds of their scores; ``found(anchor, places, scores)`` takes theirs.
    """
    tree = spanning_tree(anchors)
    for start in range(0, len(rows), CHUNK):
        part = rows[start : start + CHUNK]
        norms = np.sqrt((part.astype(float) ** 2).sum(1))
        low = np.empty((len(anchors), len(part)))
        high = np.empty_like(low)
        for anchor, parent, edge in tree:
            if anchor == parent:
                low[anchor] = high[anchor] = part @ anchors[anchor]
            else:
                reach = edge * norms * (1 + 1e-9) + 1  # more than rounding can take away
                low[anchor], high[anchor] = low[parent] - reach, high[parent] + reach
            places = np.flatnonzero(wanted(anchor, slice(start, start + len(part)), low[anchor], high[anchor]))
            scores = (part[places] @ anchors[anchor]).astype(np.int64)
            low[anchor, places] = high[anchor, places] = scores
            found(anchor, places + start, scores)


class _Best:
    """The best ``n`` rows met so far for each key."""

    def __init__(self, keys: int, n: int, rows: pa.Table):
        self.n, self.rows = n, rows
        self.ids = rows["id"].fill_null(np.iinfo(np.int64).max).to_numpy()  # rows without an id come last
        self.places = [np.zeros(0, int) for _ in range(keys)]
        self.scores = [np.zeros(0, np.int64) for _ in range(keys)]

    def least(self, key: int) -> float:
        """What a further row must score."""
        return float(self.scores[key][-1]) if len(self.scores[key]) == self.n else -np.inf

    def add(self, key: int, places: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least(key)
        places, scores = np.append(self.places[key], places[good]), np.append(self.scores[key], scores[good])
        order = np.lexsort((places, self.ids[places], -scores))[: self.n]
        self.places[key], self.scores[key] = places[order], scores[order]

    def table(self, anchors: np.ndarray, positives: np.ndarray) -> pa.Table:
        sizes, places = [len(p) for p in self.places], np.concatenate(self.places)
        return pa.table(
            {
                "anchor": pa.array(np.repeat(anchors, sizes)),
                "positive": pa.array(np.repeat(positives, sizes), pa.int32()),
                "row": self.rows["row"].take(pa.array(places)),
                "id": self.rows["id"].take(pa.array(places)),
                "score": pa.array(np.concatenate(self.scores)),
            }
        )


def _sides(anchors: pa.Table, rows: pa.Table) -> tuple:
    width = max(int(matrix(t["vector"]).shape[1]) for t in (anchors, rows))
    labels = [t["label"].to_numpy() for t in (anchors, rows)]
    return *exact(matrix(anchors["vector"], width), matrix(rows["vector"], width)), *labels, anchors["row"].to_numpy(), rows["row"].to_numpy()


def hard_negatives(
    embeddings: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """The best-scoring rows of other labels that don't pass a positive's score.

    ``anchors`` marks the rows of ``embeddings`` to mine for. Components become
    ``floor(scale * x)``; a score is the integer inner product with the anchor,
    and equal scores go by the smaller id. An anchor's positives are the
    ``positives`` best rows of its label, itself left out. For each, up to
    ``negatives`` rows of other labels follow whose score is between
    ``least_percent`` % of the positive's and the positive's own.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Rows without a label or a vector, or with null or
    non-finite components, take no part; components that a shorter vector lacks
    count as zero. Rows that share an id, or have none, are separate. Anchors
    without positives or negatives give no rows. Scores must fit 64 bits.
    """
    usable = embeddings.where(finite(vector_col) & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), scaled(vector_col, scale).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor")
    )
    rows = stage_table(usable.withColumn("row", F.monotonically_increasing_id()), "labelled-vectors")
    chosen = rows.where("is_anchor").drop("is_anchor", "id")
    others = rows.drop("is_anchor")

    def best_of_label(left: pa.Table, right: pa.Table) -> pa.Table:
        points, vectors, own, labels, names, places = _sides(left, right)
        best = _Best(len(points), positives, right)

        def wanted(anchor: int, part: slice, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return (labels[part] == own[anchor]) & (places[part] != names[anchor]) & (high >= best.least(anchor))

        _search(points, vectors, wanted, best.add)
        return best.table(names, np.zeros(len(points), int))

    found = compare_in_blocks(chosen, others, best_of_label, _FOUND)
    close = stage_table(_ranked(found, ["anchor"], positives), "positives")
    windows = close.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("positives"))  # a few for each anchor
    windows = chosen.join(windows, F.col("row") == F.col("anchor")).select("row", "label", "vector", F.col("positives.score").alias("scores"))

    def best_in_windows(left: pa.Table, right: pa.Table) -> pa.Table:
        points, vectors, own, labels, names, places = _sides(left, right)
        tops = left["scores"].to_pylist()
        first = np.cumsum([0, *map(len, tops)])
        best = _Best(int(first[-1]), negatives, right)

        def wanted(anchor: int, part: slice, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            open_ = np.zeros(len(low), bool)
            for key, top in enumerate(tops[anchor], first[anchor]):
                open_ |= (low <= top) & (high >= max(-(-least_percent * top // 100), best.least(key)))
            return open_ & (labels[part] != own[anchor])

        def keep(anchor: int, at: np.ndarray, scores: np.ndarray) -> None:
            for key, top in enumerate(tops[anchor], first[anchor]):
                inside = (scores <= top) & (100 * scores >= least_percent * top)
                best.add(key, at[inside], scores[inside])

        _search(points, vectors, wanted, keep)
        numbers = np.concatenate([np.arange(1, len(t) + 1) for t in tops])
        return best.table(np.repeat(names, np.diff(first)), numbers)

    below = _ranked(compare_in_blocks(windows, others, best_in_windows, _FOUND), ["anchor", "positive"], negatives)
    known = close.select("anchor", F.col("rank").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    named = rows.where("is_anchor").select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    return below.join(known, ["anchor", "positive"]).join(named, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _ranked(found: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The best ``n`` of all blocks for each key."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
