"""SHAP against background rows, saved encodings and campaign cut-offs, each against a brute-force version."""

from __future__ import annotations

import json
import math
import os
import random
import tempfile
from itertools import combinations

import pytest

from attrition.functions.trees import Node, TreeModel
from attrition.operators import background, cutoffs
from attrition.plans import jobs
from attrition.spec import SUBSCRIBER_SPEC as S

NAMES = ["a", "b", "c", "unused"]


def made_up_model():
    leaf = lambda i, v: Node(i, None, None, None, None, v, 1)
    one = {0: Node(0, "a", 1.0, 1, 2, None, 4), 1: Node(1, "b", 0.5, 3, 4, None, 2), 2: Node(2, "a", 3.0, 5, 6, None, 2),
           3: leaf(3, 0.7), 4: leaf(4, -1.5), 5: leaf(5, 2.0), 6: leaf(6, -0.25)}
    two = {0: Node(0, "c", 2.0, 1, 2, None, 3), 1: leaf(1, -0.5), 2: Node(2, "b", 1.5, 3, 4, None, 2), 3: leaf(3, 1.0), 4: leaf(4, 0.3)}
    return TreeModel(1, {0: one, 1: two, 2: {0: leaf(0, 0.125)}})


def margin(model, row):
    total = 0.0
    for tree in model.trees.values():
        node = tree[0]
        while node.feature is not None:
            node = tree[node.left if row[NAMES.index(node.feature)] <= node.threshold else node.right]
        total += node.value
    return total


def test_values_equal_brute_force(spark):
    rng, model = random.Random(2), made_up_model()
    row = lambda: [float(rng.randrange(5)) for _ in NAMES]
    others, rows = [row() for _ in range(30)] * 2 + [row()], [row() for _ in range(12)]

    def worth(x, known):
        return sum(margin(model, [x[i] if i in known else z[i] for i in range(4)]) for z in others) / len(others)

    df = spark.createDataFrame(list(enumerate(rows)), "id long, x array<double>").repartition(3)
    table = spark.createDataFrame(others, ", ".join(f"{n} double" for n in NAMES)).repartition(4)
    got = {r.id: r for r in background.explain_against(df, "x", table, model, NAMES).collect()}
    assert len(got) == len(rows)
    for i, x in enumerate(rows):
        assert got[i].base_value == pytest.approx(worth(x, ()))
        for f in range(4):
            rest = [j for j in range(4) if j != f]
            shap = sum(math.factorial(k) * math.factorial(3 - k) / 24 * (worth(x, {f, *s}) - worth(x, set(s))) for k in range(4) for s in combinations(rest, k))
            assert got[i].shap[f] == pytest.approx(shap, abs=1e-12)
        assert got[i].shap[3] == 0
    assert background.explain_against(df, "x", table.where("false"), model, NAMES).count() == 0


def test_request_explanations_add_up(spark, sf001):
    rows = jobs.explain_requests(spark, sf001).collect()
    assert rows and all(len(r.shap) == 66 for r in rows)
    for r in rows:
        assert r.base_value + sum(r.shap) == pytest.approx(math.log(r.churn_prob / (1 - r.churn_prob)), abs=1e-8)


def test_requests_are_encoded_as_subscribers_were(spark, sf001, odd):
    saved = os.path.join(tempfile.mkdtemp(prefix="attrition-encoding-"), "encoding")
    got = {r.request_id: r.features for r in jobs.encode_requests(spark, sf001, saved).collect()}
    subs = spark.read.parquet(os.path.join(sf001, "subscribers.parquet")).select("Area_Code", "State").collect()
    areas = sorted({r.Area_Code or 0 for r in subs})
    states = sorted({r.State for r in subs if r.State is not None}, key=lambda s: s.encode())
    assert [r.name for r in spark.read.parquet(saved).orderBy("position").collect()] == [f"Area_Code_{a}" for a in areas] + [f"State_{s}" for s in states]
    bodies = {r.request_id: r.body for r in spark.read.parquet(os.path.join(sf001, "score_requests.parquet")).collect()}
    assert set(got) == {r.request_id for r in jobs.parse_score_requests(spark, sf001).where("error is null").collect()}
    for key, features in got.items():
        body = json.loads(bodies[key])
        assert features == [float(body[n]) for n in S.numeric_features] + [float(body["Area_Code"] == a) for a in areas] + [float(body["State"] == s) for s in states]
    # Other requests get the same columns from the saved encoding.
    assert {len(r.features) for r in jobs.encoded_requests(spark, odd, saved).collect()} <= {12 + len(areas) + len(states)}


@pytest.mark.parametrize("rows", [
    [], [(0, 0.5)], [(1, 0.5)], [(1, 0.9), (1, 0.8), (0, 0.1)], [(0, 0.9), (1, 0.5), (0, 0.5), (1, 0.2)],
    [(random.Random(i).random() < i % 97 / 97, i % 97 / 100) for i in range(900)]])
def test_cutoffs_equal_a_search_over_all(spark, rows):
    df = spark.createDataFrame([(int(y), float(p)) for y, p in rows], "label int, Prob double").repartition(3)
    table = cutoffs.rounded_table(df)
    points = [(None, 0, 0)] + [(t, sum(y for y, p in rows if p >= t), sum(1 - y for y, p in rows if p >= t)) for t in {p for _, p in rows}]
    want = []
    for t, tp, fp in points:
        low, high = 0.0, math.inf
        for _, x, y in points:
            if x < tp:
                low = max(low, (fp - y) / (tp - x))
            elif x > tp:
                high = min(high, (y - fp) / (x - tp))
            elif y < fp:
                high = -1.0
        if high > low:
            want.append((t, tp, fp, low, None if high == math.inf else high))
    got = [tuple(r) for r in cutoffs.best_cutoffs(table).collect()]
    assert sorted(got, key=lambda r: r[1]) == sorted(want, key=lambda r: r[1])
    corners = sorted(((r.fp, r.tp) for r in cutoffs.curve_corners(table).collect()))
    curve = sorted((fp, tp) for _, tp, fp in points)
    straight = {b for a, b, c in zip(curve, curve[1:], curve[2:]) if (b[1] - a[1]) * (c[0] - b[0]) == (b[0] - a[0]) * (c[1] - b[1])}
    assert corners == [p for p in curve[1:] if p not in straight]
