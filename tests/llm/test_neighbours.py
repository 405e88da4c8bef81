import numpy as np

from llm import collisions
from llm.collisions import nearest_neighbours


def plain_neighbours(rows, every, k):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    out = {}
    for i in np.flatnonzero(ids % every == 0):
        far = np.sqrt(((x - x[i]) ** 2).sum(1))
        order = [j for j in np.lexsort([ids, far]) if ids[j] != ids[i]][:k]
        out[int(ids[i])] = [(int(ids[j]), float(far[j])) for j in order]
    return out


def found_neighbours(df):
    out = {}
    for r in sorted(df.collect()):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_in_many_blocks(spark, monkeypatch):
    random = np.random.default_rng(8)
    centres = random.normal(size=(30, 24))
    rows = [(i, (centres[i % 30] * (i % 3) + random.normal(size=24)).tolist()) for i in range(3000)]
    rows += [(3000 + i, rows[10][1]) for i in range(600)]  # many equal vectors, some of them queries
    monkeypatch.setattr(collisions, "ROWS", 700)
    monkeypatch.setattr(collisions, "QUERIES", 40)
    want = plain_neighbours(rows, 20, 10)
    got = found_neighbours(nearest_neighbours(spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, rank int"), 20))
    assert set(got) == set(want) and all(len(v) == 10 for v in got.values())
    assert sum(len(set(want[q]) & set(got[q])) for q in want) >= 0.95 * 10 * len(want)
    assert all(got[q] == want[q] for q in want if q >= 3000)


def test_odd_vectors(spark):
    odd = [(100, [1.0, 0.0]), (100, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [3.0, 0.0]), (3, [1.0, 1.0]), (200, None), (300, [0.0, 0.0]), (400, [1.0, None]),
           (500, [float("nan"), 1.0]), (600, [1.0]), (None, [1.0, 0.0]), (700, []), (800, [float("inf"), 1.0])]
    table = spark.createDataFrame(odd, "vec_id long, embedding array<double>")
    assert found_neighbours(nearest_neighbours(table)) == {100: [(1, 1.0), (3, 1.0), (2, 2.0)]}
    assert nearest_neighbours(table.limit(0)).collect() == []
