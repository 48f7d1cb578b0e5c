"""A small fit: the exported tree table scores like MLlib, survives save and load, and explains exactly."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from attrition.functions.trees import load_model
from attrition.operators import explain, ordered, scoring
from attrition.plans import jobs, training
from attrition.spec import SUBSCRIBER_SPEC as S


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    rows = ordered.with_row_ids(jobs.feature_table(spark, sf001))
    split = ordered.split_train_validation(rows, 0.2, seed=1)
    settings = training.GbtSettings(n_trees=5, min_rows_per_node=1)
    model = training.fit_gbt(split.where("split = 'train'"), S, settings)
    path = os.path.join(tempfile.mkdtemp(prefix="attrition-model-"), "model")
    training.save_model(model, path)
    nodes = training.saved_tree_table(spark, path, 77)
    return split, model, path, nodes


def test_tree_table_scores_like_mllib(spark, fitted):
    split, model, path, nodes = fitted
    tree_model = load_model(nodes, 77)
    a = scoring.score(split, tree_model, ["row_id"], "p_tree")
    b = training.mllib_probability(training.load_pipeline(path), split, ["row_id"], "p_ml")
    worst = a.join(b, "row_id").select(F.max(F.abs(F.col("p_tree") - F.col("p_ml")))).first()[0]
    assert worst < 1e-9
    c = training.mllib_probability(model, split, ["row_id"], "p_fit")
    same = b.join(c, "row_id").select(F.max(F.abs(F.col("p_ml") - F.col("p_fit")))).first()[0]
    assert same == 0.0


def test_tree_table_shape(spark, fitted):
    _, _, _, nodes = fitted
    assert nodes.columns == training.TREE_TABLE_COLUMNS
    assert nodes.select("tree").distinct().count() == 5
    p, l, r = nodes.alias("p"), nodes.alias("l"), nodes.alias("r")
    kids = (p.join(l, (F.col("p.left") == F.col("l.node")) & (F.col("p.tree") == F.col("l.tree")))
            .join(r, (F.col("p.right") == F.col("r.node")) & (F.col("p.tree") == F.col("r.tree"))))
    assert kids.where("p.cover <> l.cover + r.cover").count() == 0
    assert nodes.where("node = 0").count() == 5


def test_trained_shap_adds_up(spark, fitted):
    split, _, _, nodes = fitted
    tree_model = load_model(nodes, 77)
    pdf = split.where("split = 'validation'").toPandas()
    x = pdf[list(S.feature_columns)].to_numpy(dtype=float)
    phi = explain.shap_matrix(x, explain.leaf_paths(tree_model, S.feature_columns))
    base = scoring.base_values(nodes).first().base_value
    margins = (scoring.score_margin(split.where("split = 'validation'"), tree_model, ["row_id"])
               .toPandas().set_index("row_id").loc[pdf["row_id"], "margin"].to_numpy())
    assert np.allclose(base + phi.sum(axis=1), margins, atol=1e-9)
    unused = [i for i, c in enumerate(S.feature_columns) if c not in tree_model.features()]
    assert np.all(phi[:, unused] == 0)


def test_learning_curve_ends_at_full_model(spark, fitted):
    split, _, _, nodes = fitted
    tree_model = load_model(nodes, 77)
    rows = split.withColumnRenamed("Churn", "label")
    curve = {r.iteration: r for r in scoring.learning_curve(rows, tree_model, "label").collect()}
    assert sorted(curve) == list(range(1, 6))
    from attrition.operators import metrics
    full = metrics.ranking_metrics(scoring.score(rows, tree_model, ["label"]), with_log_loss=True).first()
    assert curve[5].roc_auc == pytest.approx(full.roc_auc)
    assert curve[5].log_loss == pytest.approx(full.log_loss)
