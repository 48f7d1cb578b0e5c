"""Retraining on served requests once it is known who left."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.functions.columns import keep_where, sigmoid
from attrition.functions.trees import TreeModel, load_model, margin_column
from attrition.operators.metrics import classification_metrics, ranking_metrics
from attrition.operators.requests import feature_columns, parse_requests
from attrition.operators.retention import outcome_labels
from attrition.plans import training
from attrition.session import job_folder, materialize
from attrition.sources import tables
from attrition.sources.sinks import write_parquet
from attrition.spec import DEFAULT_MODEL_ID, SUBSCRIBER_SPEC

CUT_OFF = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
OUTCOME_MODEL_ID = 9000000000002
QUALITY = ("accuracy", "precision", "recall", "f1")


@dataclass(frozen=True)
class LabelledRequests:
    """Served requests with their model inputs and outcome, before and after a point in time."""

    training: DataFrame
    testing: DataFrame


def labelled_requests(requests: DataFrame, outcomes: DataFrame, cut_off: dt.datetime = CUT_OFF) -> LabelledRequests:
    """Valid requests whose outcome is known, with the 66 inputs and the label Churn.

    Training rows use only what was known at ``cut_off``: requests received
    and outcomes reported before it.  Testing rows were received from then
    on, and take their latest outcome.
    """
    def before(column: str) -> Column:
        return F.col(column) < F.lit(cut_off)

    parsed = keep_where(parse_requests(requests.dropDuplicates(["request_id"]), SUBSCRIBER_SPEC), F.col("error").isNull(),
                        ["request_id", "received_at", "features"])
    served = materialize(parsed, "labelled-requests")

    def labelled(rows: DataFrame, reports: DataFrame) -> DataFrame:
        label = F.col("label").alias(SUBSCRIBER_SPEC.label)
        return rows.join(outcome_labels(reports), "request_id").select("request_id", label, *feature_columns(F.col("features"), SUBSCRIBER_SPEC))

    return LabelledRequests(labelled(served.where(before("received_at")), outcomes.where(before("reported_at"))),
                            labelled(served.where(~before("received_at")), outcomes))


def fit_on_outcomes(spark: SparkSession, rows: DataFrame, folder: str, settings: training.GbtSettings = training.GbtSettings()) -> TreeModel | None:
    """Fit a churn model and save it in ``folder``, as a pipeline and as a tree table; None if ``rows`` lack a class.

    The tree table, ``folder``/tree_nodes, is what scoring jobs load.
    """
    if rows.select(SUBSCRIBER_SPEC.label).distinct().count() < 2:
        return None
    training.save_model(training.fit_gbt(rows, SUBSCRIBER_SPEC, settings), os.path.join(folder, "model"))
    nodes = os.path.join(folder, "tree_nodes")
    write_parquet(training.saved_tree_table(spark, os.path.join(folder, "model"), OUTCOME_MODEL_ID), nodes, compression="snappy")
    return load_model(spark.read.parquet(nodes), OUTCOME_MODEL_ID)


def held_out_quality(rows: DataFrame, model: TreeModel, name: str) -> DataFrame:
    """One row: how well a model tells apart those who left; 0, and a null roc_auc, where a class is missing."""
    scored = materialize(rows.select(F.col(SUBSCRIBER_SPEC.label).alias("label"), sigmoid(margin_column(model)).alias("Prob")), "tested-requests")
    auc = F.lit(ranking_metrics(scored).first().roc_auc).cast("double")
    return classification_metrics(scored).select(
        F.lit(name).alias("model"), *[F.coalesce(m, F.lit(0.0)).alias(m) for m in QUALITY], auc.alias("roc_auc"))


def retrain_from_outcomes(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID, cut_off: dt.datetime = CUT_OFF,
                          folder: str | None = None, settings: training.GbtSettings = training.GbtSettings()) -> DataFrame:
    """Train on requests served before ``cut_off`` and compare with the model in service on later ones.

    Returns one row per model, 'new' and 'in service'.  The new model is saved
    in ``folder``.  Its metrics are null if the training requests lack a class.
    """
    found = labelled_requests(tables.score_requests(spark, data_dir), tables.churn_outcomes(spark, data_dir), cut_off)
    train, test = materialize(found.training, "outcome-training"), materialize(found.testing, "outcome-testing")
    new = fit_on_outcomes(spark, train, folder or job_folder(spark, "retrain_from_outcomes"), settings)
    in_service = held_out_quality(test, load_model(tables.tree_nodes(spark, data_dir), model_id), "in service")
    if new is None:
        missing = [F.lit(None).cast("double").alias(m) for m in (*QUALITY, "roc_auc")]
        quality = in_service.select(F.lit("new").alias("model"), *missing).unionByName(in_service)
    else:
        quality = held_out_quality(test, new, "new").unionByName(in_service)
    counts = [F.lit(n).cast("long").alias(name) for name, n in (("trained", train.count()), ("tested", test.count()))]
    return quality.select("model", *counts, *QUALITY, "roc_auc")
