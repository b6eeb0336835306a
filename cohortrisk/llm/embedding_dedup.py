"""Near-duplicate embeddings by lattice hashing.

Several tables project the vectors onto eight random directions and name each
by the E8 lattice point nearest to its projection. A vector also visits the
lattice cells next nearest to it. Vectors that share a cell are compared by
exact cosine. A pair that shares several cells counts in the first only, so
links are counted where they are found and never listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.llm.components import connected_components
from cohortrisk.llm.row_ids import ROW_ID, ids_differ, in_row_ids
from cohortrisk.llm.words import mix
from cohortrisk.sources.sinks import stage_table

TABLES = 6
#: Cells that each vector visits in a table, its own included.
VISITED = 3
#: Length of a unit vector's projection, in units of the lattice.
SCALE = 5.0
#: Vectors compared at a time; fuller cells are dealt out as pairs of blocks.
BLOCK = 1000


@cache
def shortest_points() -> np.ndarray:
    """The 240 lattice points next to the origin, doubled to be integers."""
    pairs = np.zeros((112, 8), int)
    for row, ((a, b), (x, y)) in zip(pairs, product(combinations(range(8), 2), product((-2, 2), repeat=2)), strict=True):
        row[a], row[b] = x, y
    halves = np.array([s for s in product((-1, 1), repeat=8) if sum(s) % 4 == 0])
    return np.concatenate([pairs, halves])


def nearest_point(x: np.ndarray) -> np.ndarray:
    """E8 lattice point nearest to each row, doubled to be integers."""

    def even(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        off = y - near
        worst = np.abs(off).argmax(1)
        rows = np.arange(len(y))
        odd = near.sum(1) % 2 != 0
        near[rows[odd], worst[odd]] += np.where(off[rows, worst] >= 0, 1, -1)[odd]
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(1) < ((x - whole) ** 2).sum(1)
    return (2 * np.where(closer[:, None], half, whole)).astype(int)


def cells(unit: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Hashes of the cells that each unit vector visits, never across groups."""
    unit = np.pad(unit, ((0, 0), (0, max(0, 8 - unit.shape[1]))))
    dims, step, found = unit.shape[1], shortest_points(), []
    for table in range(TABLES):
        directions, _ = np.linalg.qr(np.random.default_rng([table, dims]).normal(size=(dims, 8)))
        flat = unit @ directions * SCALE * np.sqrt(dims / 64)
        own = nearest_point(flat)
        gain = (2 * flat - own) @ step.T * 2 - (step**2).sum(1)
        near = np.argsort(-gain, 1, kind="stable")[:, : VISITED - 1]
        points = np.concatenate([own[:, None], own[:, None] + step[near]], 1)
        key = np.full(points.shape[:2], table + 1, np.uint64) + mix(group.view(np.uint64))[:, None]
        for k in range(8):
            key = mix(key * np.uint64(31) + points[:, :, k].astype(np.int64).view(np.uint64))
        found.append(key)
    return np.concatenate(found, 1).view(np.int64)


def _rows(column: pa.ListArray, kind: type) -> np.ndarray:
    return column.flatten().to_numpy().astype(kind).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["vector"].value_lengths().to_numpy()
        for dims in np.unique(sizes):
            part = batch.filter(pa.array(sizes == dims))
            group = part["topic"].to_numpy() + dims
            keys = np.concatenate([cells(_unit(_rows(part["vector"].slice(a, 2000), float)), group[a : a + 2000]) for a in range(0, len(part), 2000)])
            yield pa.record_batch(
                [*part.columns, pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)), pa.array(keys.ravel()))],
                [*part.schema.names, "cells"],
            )


def linked(table: pa.Table, min_cosine: float) -> pa.RecordBatch:
    """Links within one block of a cell, or between two.

    Returns for each vector with links ``id``, the number of vectors linked
    with it here and not in an earlier cell, and ``root``, the smallest id it
    reaches here.
    """
    ids, weight, side = (table[c].to_numpy() for c in ("id", "weight", "side"))
    unit, keys = _unit(_rows(table["vector"].combine_chunks(), float)), _rows(table["cells"].combine_chunks(), np.int64)
    a, b = np.nonzero(np.triu(unit @ unit.T >= min_cosine, 1))
    if table["low"][0] != table["high"][0]:
        a, b = a[side[a] != side[b]], b[side[a] != side[b]]
    first = np.full(len(a), np.iinfo(np.int64).max)
    for k in range(keys.shape[1]):
        shared = (keys[b] == keys[a, k][:, None]).any(1)
        first[shared] = np.minimum(first[shared], keys[a[shared], k])
    here = first == table["cell"][0].as_py()
    a, b = a[here], b[here]
    links = np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
    root, before = ids.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
    found = links > 0
    return pa.record_batch({"id": pa.array(ids[found]), "links": pa.array(links[found].astype(np.int64)), "root": pa.array(root[found])})


def near_duplicate_embeddings(
    embeddings: DataFrame, min_cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Links between vectors of equal label whose cosine is ``min_cosine`` or more.

    Returns ``vec_id, n_links, component_id, kept`` for each row: the vectors
    linked with it, the smallest id reachable by links, and whether that is
    its own. Vectors with a null label, and those that are null, empty, zero
    or hold null or non-finite components, link with nothing. Equal vectors
    are compared as one. Rows that share an id, or have none, are separate; one
    of a group is kept.
    """
    if not ids_differ(embeddings, id_col):
        return in_row_ids(
            embeddings, lambda rows: near_duplicate_embeddings(rows, min_cosine, ROW_ID, vector_col, label_col), ["vec_id", "component_id"], id_col, vector_col
        )
    vector = F.col(vector_col)
    usable = (
        F.col(label_col).isNotNull()
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0)
    )
    rows = embeddings.select(
        F.col(id_col).cast("long").alias("vec_id"), F.xxhash64(label_col).alias("topic"), vector.alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable")
    )
    same = rows.where("usable").groupBy("topic", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    kind = same.schema["vector"].dataType.simpleString()
    distinct = stage_table(same.mapInArrow(_visit, f"topic long, vector {kind}, id long, weight long, cells array<long>"), "vectors")

    visits = distinct.select("id", F.explode("cells").alias("cell"))
    full = visits.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own, other = F.pmod(F.xxhash64("id"), blocks).cast("int"), F.col("other")
    dealt = (
        visits.join(full, "cell").select("id", "cell", own.alias("side"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("id", "cell", "side", F.least("side", other).alias("low"), F.greatest("side", other).alias("high"))
        .join(distinct.select("id", "weight", "vector", "cells"), "id")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            place = np.stack([table[c].to_numpy() for c in ("cell", "low", "high")])
            starts = np.flatnonzero(np.concatenate([[True], (place[:, 1:] != place[:, :-1]).any(0)]))
            for at, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                if end - at > 1:
                    yield linked(table.slice(at, end - at), min_cosine)
            rest = table.slice(int(starts[-1]))
        if rest is not None and len(rest) > 1:
            yield linked(rest, min_cosine)

    order = ["cell", "low", "high"]
    found = stage_table(dealt.repartition(*order).sortWithinPartitions(*order).mapInArrow(compare, "id long, links long, root long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = distinct.select("id", "topic", "vector", "weight").join(links, "id", "left").join(components, "id", "left")
    members = rows.where("usable").join(classes, ["topic", "vector"]).select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    others = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return members.union(others).withColumn("kept", F.col("vec_id") == F.col("component_id"))
