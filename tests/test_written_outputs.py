"""Jobs without result SQL: their results can be written, and hold the laws of what they compute."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from attrition.operators import encode, profile
from attrition.plans import jobs, training
from attrition.sources import tables

SMALL_FIT = training.GbtSettings(n_trees=3)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_discovered_columns_survive_writing(spark, folder, request, tmp_path):
    data = request.getfixturevalue(folder)
    for job, name in ((jobs.one_hot_discovered, "states"), (jobs.usage_pivot_discovered, "types")):
        job(spark, data).write.parquet(str(tmp_path / name))
    states = spark.read.parquet(str(tmp_path / "states"))
    wide = states.select([F.sum(F.col(f"`{c}`")).alias(c) for c in states.columns if c.startswith("State_")]).first()
    counts = jobs.preprocessed(spark, data).where("State is not null").groupBy("State").count().collect()
    assert sorted(wide) == sorted(r["count"] for r in counts)
    types = spark.read.parquet(str(tmp_path / "types"))
    wide = types.select([F.sum(F.col(f"`{c}`")) for c in types.columns if "_Calls" in c]).first()
    counts = tables.call_records(spark, data).where("Call_type is not null").groupBy("Call_type").agg(F.count("Duration").alias("n")).collect()
    assert sorted(wide) == sorted(r.n for r in counts)


def test_names_are_distinct_whatever_their_case():
    names = encode.distinct_names(["Day", "day", "DAY", "day_2", "user"], ["User"])
    assert names[0] == "Day" and len({n.lower() for n in names + ["User"]}) == 6


def test_quantiles_equal_the_exact_percentile(spark):
    rows = spark.range(500).select((F.col("id") % 3).alias("g"), F.floor(F.sqrt("id")).cast("double").alias("x"))
    got = {r.g: r.qs for r in profile.exact_quantiles_by_group(rows, "g", "x", (0.25, 0.5, 0.99)).collect()}
    for r in rows.groupBy("g").agg(F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.99))).alias("q")).collect():
        assert got[r.g] == pytest.approx(r.q)


def test_explanations_and_latest_model(spark, sf001):
    top = jobs.top_features(spark, sf001).collect()
    assert len(top) == 10
    assert jobs.global_importance(spark, sf001).count() >= 66
    points = jobs.shap_summary_points(spark, sf001)
    assert points.select("feature").distinct().count() == 10
    scores = jobs.score_with_latest_model(spark, sf001)
    assert scores.where("Prob < 0 or Prob > 1 or Prob is null").count() == 0


def test_trained_model_is_found_by_other_processes(spark, sf001, tmp_path):
    for name in ("subscribers", "call_records"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(str(tmp_path / f"{name}.parquet"))
    run = jobs.training_run(spark, str(tmp_path), SMALL_FIT)
    assert jobs.training_run(spark, str(tmp_path), SMALL_FIT) == run
    script = ("import sys; from pyspark.sql import SparkSession; from attrition.plans import jobs, training\n"
              "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
              ".config('spark.checkpoint.dir', sys.argv[1]).getOrCreate()\n"
              "training.fit_gbt = None\n"
              "print('found', jobs.training_run(spark, sys.argv[2], training.GbtSettings(n_trees=3)).model_path.split('/')[-2])")
    out = subprocess.run([sys.executable, "-c", script, spark.conf.get("spark.checkpoint.dir"), str(tmp_path)], capture_output=True, text=True,
                         timeout=300, env=os.environ | {"PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))})
    assert f"found {run.model_path.split('/')[-2]}" in out.stdout, out.stderr[-2000:]
    spark.read.parquet(os.path.join(sf001, "subscribers.parquet")).limit(40).write.mode("overwrite").parquet(str(tmp_path / "subscribers.parquet"))
    assert jobs.training_run(spark, str(tmp_path), SMALL_FIT) != run


def test_training_jobs(spark, sf001):
    metrics = {r.metric: r.value for r in jobs.train_and_evaluate(spark, sf001).collect()}
    assert set(metrics) == set(jobs.METRIC_NAMES) and all(v is None or 0 <= v <= 1 for v in metrics.values())
    nodes = jobs.train_gbt(spark, sf001)
    inner = nodes.where("feature is not null").alias("p").join(nodes.alias("c"), F.expr(
        "p.tree = c.tree and (c.node = p.left or c.node = p.right)")).groupBy("p.tree", "p.node", "p.cover").agg(F.sum("c.cover").alias("n"))
    assert inner.where("n <> cover").count() == 0
    scores = jobs.batch_score_trained(spark, sf001)
    assert scores.count() == jobs.active_subscriber_count(spark, sf001).first()[0]
    curve = jobs.learning_curve_trained(spark, sf001)
    assert curve.count() == nodes.select("tree").distinct().count()
    assert jobs.shap_values_trained(spark, sf001).where("shap is null").count() == 0
