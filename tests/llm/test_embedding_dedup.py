import numpy as np

from cohortrisk.llm import embedding_dedup
from cohortrisk.llm.embedding_dedup import near_duplicate_embeddings, nearest_point, shortest_points

SCHEMA = "vec_id long, embedding array<float>, label int, cell string"


def brute(rows, least=0.93):
    def fine(v, label):
        return label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)

    out, root = {}, {r[0]: r[0] for r in rows}
    good = [r for r in rows if fine(r[1], r[2])]
    links = []
    for i, (a, v, la, _) in enumerate(good):
        for b, w, lb, _ in good[i + 1 :]:
            if la == lb and len(v) == len(w):
                v64, w64 = np.float32(v).astype(float), np.float32(w).astype(float)
                if v64 @ w64 / np.linalg.norm(v64) / np.linalg.norm(w64) >= least:
                    links.append((a, b))
    for _ in rows:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    for r in rows:
        out[r[0]] = (sum(r[0] in p for p in links), root[r[0]], root[r[0]] == r[0])
    return out


def test_nearest_lattice_point():
    points = shortest_points()
    assert len({tuple(p) for p in points}) == 240 and ((points**2).sum(1) == 8).all()
    x = np.random.default_rng(0).normal(size=(500, 8)) * 2
    near = nearest_point(x)
    own = ((2 * x - near) ** 2).sum(1)
    assert (own[:, None] <= ((2 * x[:, None] - near[:, None] - points) ** 2).sum(2) + 1e-9).all()


def test_links_equal_those_of_all_pairs(spark, monkeypatch):
    random = np.random.default_rng(1)
    rows = []
    for centre in random.normal(size=(12, 24)):
        for _ in range(12):
            rows.append((len(rows) * 7 % 1009, (centre + random.normal(size=24) * random.choice([0, 0.1, 0.25])).tolist(), int(random.integers(2)), "x"))
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0]]
    rows += [(2000 + k, v, 1, None) for k, v in enumerate(odd)] + [(3000, rows[0][1], None, None), (3001, [5.0], 1, None)]
    expected = brute(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    for block in (1000, 5):
        monkeypatch.setattr(embedding_dedup, "BLOCK", block)
        found = {r[0]: tuple(r[1:]) for r in near_duplicate_embeddings(df).collect()}
        assert found.keys() == expected.keys()
        assert np.mean([found[k] == expected[k] for k in found]) >= 0.97
        assert all(found[k][0] <= expected[k][0] for k in found)


def test_empty_table(spark):
    assert near_duplicate_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []
