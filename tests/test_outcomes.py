"""Retraining on outcomes: which requests and reports count, and what is saved.  All rows here are made up."""

from __future__ import annotations

import datetime as dt
import json

from attrition.functions.trees import load_model
from attrition.operators import scoring
from attrition.plans import outcomes, training
from attrition.sources import tables

JULY, AUGUST, SEPTEMBER, OCTOBER = (dt.datetime(2026, m, 1, tzinfo=dt.timezone.utc) for m in (7, 8, 9, 10))


def test_new_model_is_saved_for_scoring(spark, sf01, tmp_path):
    settings = training.GbtSettings(n_trees=3, learning_rate=0.3)
    got = {r.model: r for r in outcomes.retrain_from_outcomes(spark, sf01, folder=str(tmp_path), settings=settings).collect()}
    new, old = got["new"], got["in service"]
    assert new.trained == old.trained > 0 and new.tested == old.tested > 0
    assert new.roc_auc > 0.6 and old.roc_auc > 0.6
    saved = load_model(spark.read.parquet(str(tmp_path / "tree_nodes")), outcomes.OUTCOME_MODEL_ID)
    found = outcomes.labelled_requests(tables.score_requests(spark, sf01), tables.churn_outcomes(spark, sf01))
    scores = scoring.score(found.testing, saved, ["request_id"])
    assert scores.count() == new.tested and scores.where("Prob between 0 and 1").count() == new.tested
    # Before the first request there is nothing to learn from.
    none = {r.model: r for r in outcomes.retrain_from_outcomes(spark, sf01, cut_off=dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)).collect()}
    assert none["new"].trained == 0 and none["new"].roc_auc is None and none["new"].accuracy is None
    assert none["in service"].tested > old.tested and none["in service"].roc_auc > 0.6
