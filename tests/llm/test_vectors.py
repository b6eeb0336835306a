"""The searches over vectors against plain Python arithmetic on a few vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortrisk.llm.clustering import cluster_vectors
from cohortrisk.llm.hard_negatives import hard_negatives, spanning_tree
from cohortrisk.llm.impact_search import ImpactIndex, nearest_rows

SCHEMA = "vec_id long, embedding array<float>, label int, score string, row string"


def vectors(n: int, dims: int = 64, seed: int = 1) -> list[tuple]:
    """Vectors in loose groups by label, some equal, some not usable, with columns named like the results'."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, dims))
    rows = []
    for i in range(n):
        label = int(rng.integers(4))
        v = centres[label] * 0.8 + rng.normal(size=dims)
        rows.append((i, [float(np.float32(x)) for x in v / np.linalg.norm(v)], label, "s", "r"))
    for i in range(5, n, 9):
        rows[i] = (i, rows[i - 1][1], *rows[i][2:])  # a copy
    first = rows[0][1]
    odd = [None, [None, *first[1:]], [math.nan, *first[1:]], [math.inf, *first[1:]]]
    return rows + [(n + i, v, 1, "s", "r") for i, v in enumerate(odd)]


def whole(vector, scale: int) -> list[int] | None:
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(scale * x) for x in vector]


def dot(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b))


def test_clusters_match_plain_arithmetic(spark):
    rows = vectors(300) + [(900, [0.5] * 63, 1, "s", "r"), (901, [0.1] * 64, None, "s", "r")]
    points = {i: v for i, e, *_ in rows if (v := whole(e, 256)) and len(v) == 64}
    order = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centres = [points[i] for i in order[:7]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(3):
        groups = [[] for _ in centres]
        for v in points.values():
            groups[nearest(v)[1]].append(v)
        centres = [[sum(c) // len(g) for c in zip(*g)] if g else centres[k] for k, g in enumerate(groups)]
    placed = {i: nearest(v) for i, v in points.items()}
    total = sum(d for d, _ in placed.values())
    inertia = [sum(d for d, c in placed.values() if c == k) for k in range(len(centres))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    expected = {(i, c, d, inertia[c], total, digests[c]) for i, (d, c) in placed.items()}
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), clusters=7, rounds=3).collect()
    assert len(found) == len(points) and {tuple(r) for r in found} == expected


def test_clusters_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    found = cluster_vectors(few, dims=2).collect()
    assert len(found) == 3 and {r["distance"] for r in found} == {0}
    none = cluster_vectors(few.where("false"), dims=2)
    assert none.columns == cluster_vectors(few, dims=2).columns and none.count() == 0


def test_hard_negatives_match_plain_arithmetic(spark):
    rows = vectors(400) + [(800, [0.1] * 64, None, "s", "r")]
    points = {i: (whole(e, 256), label) for i, e, label, *_ in rows if whole(e, 256) and label is not None}
    expected = set()
    for anchor in (i for i in points if i % 10 == 0):
        own, topic = points[anchor]
        scores = sorted((-dot(own, v), i, label) for i, (v, label) in points.items() if i != anchor)
        for s, positive, _ in [x for x in scores if x[2] == topic][:5]:
            window = [x for x in scores if x[2] != topic and -80 * s <= -100 * x[0] <= -100 * s]
            expected |= {(anchor, positive, rank, i, -s, -t) for rank, (t, i, _) in enumerate(window[:5], 1)}
    mined = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert mined.count() == len(expected)
    found = mined.collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_spanning_tree_is_shortest():
    points = np.array([[0, 0], [10, 0], [1, 0], [11, 0], [5, 0], [5, 0]])
    tree = spanning_tree(points)
    assert sorted(a for a, *_ in tree) == list(range(6))
    assert sum(edge for *_, edge in tree) == pytest.approx(11)
    met = set()
    for anchor, parent, _ in tree:
        assert anchor == parent or parent in met
        met.add(anchor)


@pytest.mark.parametrize("scale", [1024, 10**7])
def test_nearest_rows_match_plain_arithmetic(spark, scale):
    rows = vectors(500)
    points = {i: whole(e, scale) for i, e, *_ in rows if whole(e, scale)}
    expected = set()
    for query in (i for i in points if i % 25 == 0):
        best = sorted((-dot(points[query], v), i) for i, v in points.items() if i != query)[:10]
        expected |= {(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    nearest = nearest_rows(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 25 == 0, scale=scale)
    assert nearest.count() == len(expected)  # counting reads no column of the result
    found = nearest.collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_index_stops_early_with_every_possible_row():
    rng = np.random.default_rng(3)
    rows = rng.integers(-50, 50, (3000, 16))
    rows[:12] = 900  # stands out, so that few segments prove the answer
    index, query = ImpactIndex(rows), np.full(16, 7)
    places, scores = index.search(query, 10)
    assert set(range(12)) <= set(places.tolist()) and len(places) < 100
    assert (scores == rows[places] @ query).all()


def test_searches_with_repeated_or_missing_ids_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (None, [1.0, 0.0], 2), (3, [], 2), (4, [0.5], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = nearest_rows(table, F.col("vec_id") == 0, n=2).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(0, 1, 0, 1 << 20), (0, 2, None, 1 << 20)] * 2, key=str)
    mined = hard_negatives(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in mined] == [(0, 0, 1, None, 65536, 65536)] * 2
    none = table.where("false")
    assert nearest_rows(none, F.lit(True)).count() == 0 and hard_negatives(none, F.lit(True)).count() == 0
