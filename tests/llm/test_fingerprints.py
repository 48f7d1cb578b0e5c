"""Fingerprints: equal texts agree, likeness follows the true similarity, and rows find their neighbours."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from attrition.llm.fingerprints import as_text, likeness, with_fingerprint, with_next


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_follows_similarity(spark):
    rng = random.Random(8)
    rows = []
    for i in range(150):
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(rng.choice([3, 20, 60, 200, 900]))]
        kept = int(len(words) * rng.random())
        rows.append((i, " ".join(words), " ".join(words[:kept] + [f"v{rng.randrange(10 ** 6)}" for _ in range(len(words) - kept)])))
    df = spark.createDataFrame(rows, "id long, a string, b string")
    df = with_fingerprint(with_fingerprint(df, "a", "fa"), "b", "fb").select("id", likeness(F.col("fa"), F.col("fb")).alias("x"))
    errors = []
    for r in df.collect():
        a, b = shingles(rows[r.id][1]), shingles(rows[r.id][2])
        errors.append(abs(r.x - len(a & b) / len(a | b)))
    assert sum(errors) / len(errors) < 0.04 and max(errors) < 0.3


def test_odd_texts(spark):
    rows = [(1, "One two"), (2, " one  TWO\n"), (3, None), (4, ""), (5, "other")]
    df = with_fingerprint(spark.createDataFrame(rows, "id long, text string"), "text", "f").withColumn("s", as_text(F.col("f")))
    got = {r.id: r for r in df.collect()}
    assert got[1].s == got[2].s != got[5].s and len(got[1].s) == 256 and got[3].s == got[4].s == ""
    pairs = df.alias("x").join(df.alias("y"), F.expr("x.id < y.id")).select("x.id", "y.id", likeness(F.col("x.f"), F.col("y.f")))
    near = {(a, b): x for a, b, x in pairs.collect()}
    assert near[1, 2] == near[3, 4] == 1 and near[1, 3] == near[4, 5] == 0 and near[1, 5] < 0.3


def test_next_row_goes_round(spark):
    for n in (1, 2, 500):
        ids = random.Random(n).sample(range(10 ** 6), n)
        df = spark.createDataFrame([(i, f"t{i}") for i in ids], "id long, text string").repartition(3)
        order = sorted(ids, reverse=True)
        expected = {a: f"t{b}" for a, b in zip(order, order[1:] + order[:1])}
        assert {r.id: r.next.text for r in with_next(df, "id", ["text"]).collect()} == expected
    assert with_next(df.where(F.lit(False)), "id", ["text"]).count() == 0
