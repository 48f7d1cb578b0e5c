"""Source targets and repetition against a plain computation."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from attrition.llm.mixing import mixed, repeat_to_targets


def expected_targets(sizes):
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    total, full = sum(sizes.values()), set()
    while True:
        rest = [s for s in sizes if s not in full]
        share = total - sum(3 * sizes[s] for s in full)
        targets = {s: 3 * sizes[s] if s in full else share * weights[s] / sum(weights[r] for r in rest) for s in sizes}
        above = {s for s in rest if targets[s] > 3 * sizes[s]}
        if not above:
            return targets
        full |= above


def rows():
    """Invented documents: a large source, small ones, an empty one, null source and null text."""
    out = []
    for i in range(600):
        source = ["b", "é", "Z", "a", None, "big", "none"][min(i % 23, 6) if i % 3 else 5]
        out.append((i, None if source == "none" or i % 50 == 0 else "w " * (i % 37) + "\tend", source))
    return out


def test_targets_and_repeats(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, source string").repartition(5)
    got = {r.doc_id: r for r in mixed(docs).collect()}
    sizes = defaultdict(int)
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows()}
    for i, _, s in rows():
        sizes[s] += words[i]
    targets = expected_targets(dict(sizes))
    taken = defaultdict(int)
    for i, _, s in rows():
        r = got[i]
        assert (r.size, r.source_size) == (words[i], sizes[s])
        assert abs(r.target - targets[s]) < 1e-6 * max(1, targets[s])
        rate = targets[s] / sizes[s] if sizes[s] else 0
        assert r.copies in (int(rate), int(rate) + 1) and r.copies <= 3
        taken[s] += r.copies * r.size
    assert abs(taken["big"] - targets["big"]) < 0.15 * targets["big"]
    again = {r.doc_id: r.copies for r in mixed(docs.repartition(2)).collect()}
    assert again == {i: r.copies for i, r in got.items()}
    repeated = repeat_to_targets(docs.withColumn("size", F.lit("x")))
    assert repeated.columns == ["doc_id", "text", "source", "size"]
    counts = {r[0]: r[1] for r in repeated.groupBy("doc_id").count().collect()}
    assert counts == {i: r.copies if r.size else 1 for i, r in got.items() if r.copies or not r.size}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixed(docs).count() == 0 and repeat_to_targets(docs).count() == 0


def test_repeated_and_null_ids_come_out_as_often_as_their_copies_say(spark):
    schema = "doc_id long, text string, source string, row string, size int, target string"
    rows = [(None, "a b c", "x", "1", 1, None), (None, "d e f", "x", None, 2, ""), (7, "g h", "y", "3", 3, "t"), (7, "g h", "y", "3", 3, "t"),
            (8, "i j k l m", None, "4", 4, None), (9, None, "x", "5", 5, None), (9, " ", "new", "6", 6, None)]
    docs = spark.createDataFrame(rows, schema)
    plan = Counter()
    for r in mixed(docs).collect():
        plan[r.doc_id, r.size] += r.copies if r.size else 1
    got = Counter((r.doc_id, len((r.text or "").split())) for r in repeat_to_targets(docs).collect())
    assert got == +plan
    assert repeat_to_targets(docs).columns == docs.columns
    assert repeat_to_targets(spark.createDataFrame([], schema)).count() == 0
