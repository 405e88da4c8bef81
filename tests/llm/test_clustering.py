import hashlib
import math

import numpy as np

from llm.pivots import cluster_vectors


def plain_clusters(rows, clusters, rounds):
    """The same clusters from every distance, in Python integers."""
    x = {i: [math.floor(256 * c) for c in v] for i, v in rows}
    order = sorted(x, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [x[i] for i in order[:clusters]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in x.items()}

    for _ in range(rounds):
        near = assign()
        for n in range(len(centroids)):
            own = [x[i] for i in x if near[i][1] == n]
            if own:
                centroids[n] = [sum(c) // len(own) for c in zip(*own)]
    near = assign()
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    inertia = [sum(d for d, n in near.values() if n == c) for c in range(len(centroids))]
    return {(i, n, d, inertia[n], sum(inertia), digest[n]) for i, (d, n) in near.items()}


def test_clusters_equal_those_from_every_distance(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(9, 8))
    rows = [(i, (centres[i % 9] + random.normal(0, 0.4, 8)).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(300)]  # a large group of equal vectors, and ties
    odd = [(5000, None), (5001, [1.0] * 7), (5002, [1.0] * 7 + [None]), (5003, [float("nan")] * 8), (5004, [float("inf")] * 8), (5005, []), (5006, [1e9] * 8)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string")
    got = cluster_vectors(table.repartition(5), clusters=12, rounds=4, width=8, n_pivots=5)
    assert {tuple(r) for r in got.collect()} == plain_clusters(rows, 12, 4)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    two = cluster_vectors(spark.createDataFrame([(1, [0.5, 1.0]), (None, [0.0, 0.0])], schema), width=2).collect()
    assert sorted((r.distance, r.cluster_inertia) for r in two) == [(0, 0), (0, 0)] and len({r.cluster for r in two}) == 2
    assert cluster_vectors(spark.createDataFrame([], schema)).collect() == []
