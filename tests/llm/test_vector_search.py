"""Top-k search against sorting all scores."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from attrition.llm.vector_search import top_k


def test_equals_sorting_all_scores(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice([-1.0, -0.5, 0.0, 0.5, 1.0, 0.013]) for _ in range(4)]) for i in range(150)]
    rows += [(i, [0.5, 0.5, 0.5, 0.5]) for i in range(150, 200)]  # ties
    odd = [(200, None), (205, [1.0, None, 1.0, 1.0]), (210, [1.0, math.nan, 0.0, 0.0]), (215, [math.inf, 1.0, 1.0, 1.0]), (None, [1.0] * 4),
           (220, [1.0, 1.0]), (221, [2.0, -1.0]), (225, [])]
    schema = "vec_id long, embedding array<float>, score int, id string"
    docs = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + odd], schema).repartition(4)
    sound = {i: [math.floor(64 * x) for x in v] for i, v in rows + odd[5:]}
    if 225 in sound:
        del sound[225]
    expected = set()
    as_float = {r.vec_id: r.embedding for r in docs.collect() if r.vec_id in sound}
    sound = {i: [math.floor(64 * x) for x in as_float[i]] for i in sound}
    for q in [i for i in sound if i % 5 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(sound[q], v)), i) for i, v in sound.items() if i != q and len(v) == len(sound[q]))
        expected |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:7])}
    got = [tuple(r) for r in top_k(docs, "id % 5 = 0", 7).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert top_k(docs.where(F.lit(False)), "id % 5 = 0").count() == 0
