"""Release log, choice of settings, metrics per tree and the report of a scoring run."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from attrition.functions.trees import load_model
from attrition.operators import metrics, scoring
from attrition.operators.iterations import TRAINING_METRICS, CutoffMetric, RowMetric
from attrition.operators.iterations import metrics_by_iteration
from attrition.plans import jobs, releases, training, tuning
from attrition.spec import DEFAULT_MODEL_ID

SMALL = training.GbtSettings(n_trees=6, min_rows_per_node=1)


def values(df):
    return sorted((r.User_id, r.Prob) for r in df.collect())


def test_only_a_model_that_passes_goes_into_service(spark, sf001):
    folder = tempfile.mkdtemp(prefix="attrition-releases-")
    log = os.path.join(folder, "log")
    old = values(jobs.batch_score_active(spark, sf001))
    failed = releases.retrain_and_release(spark, sf001, log, settings=SMALL, min_accuracy=1.0)
    assert {r.released for r in failed.collect()} == {False}
    assert values(failed) == old
    assert releases.released_model(spark, log) is None
    passed = releases.retrain_and_release(spark, sf001, log, settings=SMALL, min_accuracy=-1.0, min_recall=-1.0, min_precision=-1.0)
    assert {r.released for r in passed.collect()} == {True}
    new = values(passed)
    assert [u for u, _ in new] == [u for u, _ in old] and new != old and all(0 < p < 1 for _, p in new)
    # A later model that fails leaves the released one in service, for another process too.
    assert values(releases.retrain_and_release(spark, sf001, log, settings=SMALL, min_recall=1.0)) == new
    assert [r.released for r in releases.releases(spark, log).orderBy("decided_at").collect()] == [False, True, False]
    code = f"""
from pyspark.sql import SparkSession
from attrition.plans import releases
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", {folder!r}).getOrCreate())
releases.score_in_service(spark, {sf001!r}, {log!r}, output={os.path.join(folder, "scores")!r})
"""
    subprocess.run([sys.executable, "-c", code], check=True, timeout=300, env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)})
    assert values(spark.read.csv(os.path.join(folder, "scores"), jobs.SCORES_SCHEMA, header=True)) == new


def test_the_chosen_model_is_saved_as_its_curve_says(spark, sf001):
    folder = tempfile.mkdtemp(prefix="attrition-tuning-")
    rows = tuning.tune_churn_model(spark, sf001, (0.3, 0.1), (2, 4), SMALL, folder).collect()
    assert [(r.learning_rate, r.num_leaves) for r in rows] == [(0.1, 2), (0.1, 4), (0.3, 2), (0.3, 4)]
    best = min(rows, key=lambda r: (r.eval_log_loss, r.learning_rate, r.num_leaves))
    assert [r for r in rows if r.chosen] == [best] and all(r.test_roc_auc is None for r in rows if r is not best)
    nodes = spark.read.parquet(os.path.join(folder, "tree_nodes"))
    model_id = nodes.first().model_id
    model = load_model(nodes, model_id)
    assert model.n_trees == best.trees
    split = jobs.split_three_way(spark, sf001).where("split = 'eval'").withColumnRenamed("Churn", "label")
    assert metrics.log_loss(scoring.score(split, model, ["label"])).first()[0] == pytest.approx(best.eval_log_loss)


def test_own_metrics_per_tree(spark, sf001):
    own = (RowMetric("Mean score", lambda y, p: F.avg(p)), CutoffMetric("Distinct scores", lambda c: F.count(c["pos"])))
    got = {(r.iteration, r.metric): r.value for r in jobs.metrics_by_iteration(spark, sf001, chosen=TRAINING_METRICS + own).collect()}
    trees = max(k for k, _ in got)
    assert len(got) == 8 * trees
    scored = jobs.evaluated_scores(spark, sf001)
    m = metrics.classification_metrics(scored).first()
    r = metrics.ranking_metrics(scored).first()
    mean, distinct = scored.agg(F.avg("Prob"), F.count_distinct("Prob")).first()
    last = {"Accuracy": m.accuracy, "Precision": m.precision, "Recall": m.recall, "F1 score": m.f1, "ROC AUC": r.roc_auc,
            "Avg precision": r.average_precision, "Mean score": mean, "Distinct scores": distinct}
    assert {name: got[trees, name] for name in last} == pytest.approx(last)
    curve = {r.iteration: r.roc_auc for r in jobs.learning_curve(spark, sf001).collect()}
    assert {k: got[k, "ROC AUC"] for k in curve} == pytest.approx(curve)


def test_metrics_per_tree_without_rows(spark, sf001):
    model = load_model(jobs.tables.tree_nodes(spark, sf001), DEFAULT_MODEL_ID)
    none = jobs.feature_table(spark, sf001).where("false").withColumnRenamed("Churn", "label")
    got = {(r.metric, r.value) for r in metrics_by_iteration(none, model).collect()}
    assert got == {("Accuracy", 0.0), ("Precision", 0.0), ("Recall", 0.0), ("F1 score", 0.0), ("ROC AUC", None), ("Avg precision", None)}


def test_report_equals_a_recount_of_what_was_written(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="attrition-report-"), "scores")
    report = jobs.scoring_run_report(spark, sf001, output=path).first()
    written = spark.read.csv(path, jobs.SCORES_SCHEMA, header=True)
    count, low, mean, high, likely = written.agg(F.count("*"), F.min("Prob"), F.avg("Prob"), F.max("Prob"), F.count_if(F.col("Prob") > 0.5)).first()
    assert (report.written, report.likely_churners) == (count, likely)
    assert (report.min_prob, report.mean_prob, report.max_prob) == pytest.approx((low, mean, high))
    idle = " and ".join(f"{c} = 0" for c in jobs.SUBSCRIBER_SPEC.usage_columns)
    assert report.without_usage == jobs.feature_table(spark, sf001).where("Churn = 0").where(idle).count()
    assert count == jobs.active_subscriber_count(spark, sf001).first()[0]
