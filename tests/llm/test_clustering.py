"""Clusters against a plain version in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

from attrition.llm.clustering import cluster_vectors


def plain(rows, k, rounds, dimensions, scale=64):
    rows = [(key, [math.floor(scale * x) for x in v]) for key, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def assigned():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids)) for _, v in rows]

    for _ in range(rounds):
        found = assigned()
        for i in range(len(centroids)):
            own = [v for (_, v), (_, at) in zip(rows, found) if at == i]
            if own:
                centroids[i] = [sum(c) // len(own) for c in zip(*own)]
    found = assigned()
    total = sum(d for d, _ in found)
    return sorted((key, i, d, sum(x for x, at in found if at == i), total,
                   hashlib.sha256(",".join(map(str, centroids[i])).encode()).hexdigest()) for (key, _), (d, i) in zip(rows, found))


def test_clusters_equal_plain_version(spark):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(i % 5 - 2, 0.4) for _ in range(6)]) for i in range(300)]
    rows += [(400 + i, rows[3][1]) for i in range(150)]  # many copies of one vector
    rows += [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 7), (904, [None] * 6), (905, [float("nan")] * 6),
             (906, [float("inf")] + [0.0] * 5), (907, [0.0] * 6), (908, [-0.0] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    for k in (1, 8):
        got = sorted(tuple(r) for r in cluster_vectors(vectors, k, dimensions=6).collect())
        assert got == plain(rows, k, 3, 6)


def test_empty_table_clashing_columns_and_null_ids(spark):
    schema = "vec_id long, embedding array<float>, id string, cluster string, distance int"
    assert cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, [0.5] * 64, "x", None, 1), (1, [0.5] * 64, None, "y", 2), (1, [0.5] * 64, None, "y", 2), (2, [3e38] * 64, "", "", 3)]
    got = cluster_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.vec_id or 0, r.distance, r.inertia) for r in got) == [(0, 0, 0), (1, 0, 0), (1, 0, 0)]
