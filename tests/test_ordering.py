"""Exact positions, running totals and splits agree with brute force and ignore partitioning."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from attrition.operators import metrics, ordered


def test_sums_above_many_buckets(spark):
    rows = [(g, float(v), v % 3, 1) for g in range(3) for v in range(200)]
    df = spark.createDataFrame(rows, "g int, t double, a long, b long")
    got = ordered.sums_above(df, ["g"], "t", ["a", "b"], rows_per_bucket=17).collect()
    for r in got:
        above = [x for x in rows if x[0] == r.g and x[1] > r.t]
        assert r.a_above == sum(x[2] for x in above)
        assert r.b_above == len(above)
        assert r.a_total == sum(x[2] for x in rows if x[0] == r.g)


def test_positions_are_exact_and_gap_free(spark):
    df = spark.range(1000).withColumn("h", F.xxhash64(F.lit(7), F.col("id")))
    pos = ordered.positions(df, "h", ["id"], rows_per_bucket=33).collect()
    assert sorted(r.position for r in pos) == list(range(1000))
    by_pos = sorted(pos, key=lambda r: r.position)
    keys = [(r.h, r.id) for r in by_pos]
    assert keys == sorted(keys)


def test_splits_depend_on_content_only(spark):
    base = spark.range(997).select(F.col("id").alias("User_id"), (F.col("id") % 5).alias("x"), F.lit("a").alias("State=AK"))
    rows = base.unionByName(base.where("User_id = 3").withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(500)))).drop("again"))
    a, b = (ordered.split_train_validation(r, 0.2, seed=3).groupBy("User_id", "x", "split").count().collect()
            for r in (rows, rows.repartition(13)))
    assert sorted(a) == sorted(b) and sum(r["count"] for r in a) == 1497
    assert sum(r["count"] for r in a if r.split == "validation") == math.ceil(0.2 * 1497)
    three = ordered.split_three_way(base, seed=5)
    sizes = {r.split: r["count"] for r in three.groupBy("split").count().collect()}
    assert sizes == {"train": int(0.7 * 997), "eval": int(0.9 * 997) - int(0.7 * 997),
                     "test": 997 - int(0.9 * 997)}
    assert ordered.split_three_way(base.where("x > 9")).count() == 0


def test_a_repeated_row_is_divided_at_every_end(spark):
    one = spark.range(1000).select(F.lit(7).alias("User_id"), F.lit(None).cast("string").alias("State"))
    sizes = {r.split: r["count"] for r in ordered.split_three_way(one).groupBy("split").count().collect()}
    assert sizes == {"train": 700, "eval": 200, "test": 100}
    tiny = ordered.split_train_validation(one.limit(1)).collect()
    assert [r.split for r in tiny] == ["validation"]


def test_slices_follow_the_order_of_hashes(spark):
    base = spark.range(500).select((F.col("id") % 150).alias("User_id"), F.lit("a").alias("State"))
    got = ordered.split_three_way(base, seed=9)
    ranked = got.withColumn("h", ordered.content_hash(base, 9)).select("h", "split").collect()
    place = {"train": 0, "eval": 1, "test": 2}
    assert [place[r.split] for r in sorted(ranked, key=lambda r: (r.h, place[r.split]))] == [0] * 350 + [1] * 100 + [2] * 50


def test_auc_of_billions_of_rows(spark, monkeypatch):
    counts = spark.createDataFrame([(0.9, 4 * 10 ** 9, 10 ** 9), (0.1, 10 ** 9, 5 * 10 ** 9)], "threshold double, pos long, neg long")
    monkeypatch.setattr(metrics, "score_counts", lambda *_: counts)
    assert math.isclose(metrics.roc_auc(counts).first().roc_auc, (1 * 2 + 5 * 4.5) / 30)


def test_sample_exact(spark):
    rows = ordered.with_row_ids(spark.range(50))
    assert ordered.sample_exact(rows, 1000).count() == 50
    assert ordered.sample_exact(rows, 20).count() == 20


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 6)), min_size=2, max_size=40))
def test_auc_equals_pair_counting(spark, data):
    pos = [s for y, s in data if y == 1]
    neg = [s for y, s in data if y == 0]
    df = spark.createDataFrame([(y, float(s)) for y, s in data], "label int, Prob double")
    got = metrics.roc_auc(df).first().roc_auc
    if not pos or not neg:
        assert got is None
        return
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert math.isclose(got, wins / (len(pos) * len(neg)), rel_tol=1e-12)
