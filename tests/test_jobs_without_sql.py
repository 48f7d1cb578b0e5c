"""Jobs whose result SQL cannot state: checked against brute force, laws and round trips."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from attrition.functions.trees import load_model
from attrition.operators import explain, scoring
from attrition.operators.encode import distinct_names
from attrition.plans import jobs
from attrition.sources import tables
from attrition.spec import DEFAULT_MODEL_ID
from attrition.spec import SUBSCRIBER_SPEC as S
from tests.conftest import duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantile_rank_bound(spark, request, which):
    folder = request.getfixturevalue(which)
    got = jobs.duration_quantiles_by_type(spark, folder).collect()
    con = duck(folder)
    for r in got:
        n, below, at_or_below = con.execute(
            "SELECT count(*), count(CASE WHEN Duration < ? THEN 1 END), count(CASE WHEN Duration <= ? THEN 1 END) "
            "FROM call_records WHERE Call_type = ? AND Duration IS NOT NULL AND NOT isnan(Duration)",
            [r.value, r.value, r.Call_type]).fetchone()
        target = r.q * n
        lo, hi = below + 1, at_or_below
        nearest = min(max(target, lo), hi)
        # Ranks are integers, so the target rank q * n can be up to one rank from any value's ranks.
        assert abs(nearest - target) <= 0.001 * n + 1.0, (r, n, below, at_or_below)
    assert len(got) == 5 * len({r.Call_type for r in got})


def test_binned_auc_close_to_exact(spark, sf01):
    exact = jobs.roc_auc(spark, sf01).first().roc_auc
    binned = jobs.roc_auc_binned(spark, sf01).first().roc_auc
    assert abs(binned - exact) <= 0.001 * exact


def test_shap_job_adds_up(spark, sf001):
    feats = jobs.feature_table(spark, sf001).withColumn("rid", F.monotonically_increasing_id())
    feats = feats.select("rid", *[F.col(f"`{c}`") for c in S.feature_columns])
    rows = feats.collect()
    df = spark.createDataFrame(rows, feats.schema)
    model = load_model(tables.tree_nodes(spark, sf001), DEFAULT_MODEL_ID)
    shap = explain.shap_values(df, model, S.feature_columns, key="rid")
    sums = {r.rid: r.s for r in shap.groupBy("rid").agg(F.sum("shap").alias("s")).collect()}
    base = jobs.shap_base_value(spark, sf001).where(F.col("model_id") == DEFAULT_MODEL_ID).first().base_value
    probs = {r.rid: r.Prob for r in scoring.score(df, model, ["rid"]).collect()}
    for rid, p in probs.items():
        assert base + sums[rid] == pytest.approx(math.log(p / (1 - p)), abs=1e-9)
    assert shap.count() == len(rows) * 66


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_baseline_and_drift_shares(spark, request, which):
    folder = request.getfixturevalue(which)
    base = jobs.monitoring_baseline(spark, folder)
    shares = base.groupBy("feature").agg(F.sum("share").alias("s"), F.sum("count").alias("n")).collect()
    assert len(shares) == 67
    for r in shares:
        assert r.s == pytest.approx(1.0)
        assert r.n == min(1000, jobs.feature_table(spark, folder).count())
    drift = jobs.feature_drift_by_bin(spark, folder)
    live = drift.groupBy("feature").agg(F.sum("live_share").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in live)
    assert drift.where(F.col("psi") < -1e-12).count() == 0


def test_discovered_encodings(spark, odd):
    out = jobs.one_hot_discovered(spark, odd)
    states = sorted(r.State for r in jobs.distinct_states(spark, odd).collect())
    assert [c for c in out.columns if c.startswith("State_")] == distinct_names([f"State_{s}" for s in states])
    assert "State" not in out.columns and "Area_Code" not in out.columns
    assert out.count() == tables.subscribers(spark, odd).count()
    wide = jobs.usage_pivot_discovered(spark, odd)
    types = sorted(r.Call_type for r in jobs.call_type_counts(spark, odd).collect())
    assert [c for c in wide.columns if "_Mins" in c] == distinct_names([f"{t}_Mins" for t in types])


def test_split_jobs(spark, sf001):
    n = jobs.feature_table(spark, sf001).count()
    split = jobs.split_train_validation(spark, sf001)
    assert split.where("split = 'validation'").count() == math.ceil(0.2 * n)
    three = jobs.split_three_way(spark, sf001)
    assert three.where("split = 'train'").count() == int(0.7 * n)
