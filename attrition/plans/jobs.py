"""Runnable jobs: each takes a session and the folder holding the tables, and returns a DataFrame.

The folder holds one ``<table>.parquet`` per table (subscribers,
call_records, score_requests, training_runs, tree_nodes).  Jobs that must
persist output write it under the session's checkpoint folder and return
the written table read back.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.functions.columns import keep_where, ratio_or_null, sigmoid
from attrition.functions.trees import TreeModel, load_model, margin_column
from attrition.operators import (
    background, cutoffs, encode, encoding, explain, iterations, metrics, monitor, ordered, profile, requests, retention, scoring, usage)
from attrition.plans import features as feat
from attrition.plans import training
from attrition.session import job_folder, materialize, shared_folder
from attrition.sources import tables
from attrition.sources.sinks import read_csv, write_csv, write_parquet
from attrition.streaming import serving
from attrition.spec import DEFAULT_MODEL_ID, SUBSCRIBER_SPEC

SCORES_SCHEMA = T.StructType([T.StructField("User_id", T.LongType()),
                              T.StructField("Prob", T.DoubleType())])


def preprocessed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocessed subscriber rows, as a lazy plan over the raw tables."""
    return feat.preprocess_subscribers(tables.subscribers(spark, data_dir),
                                       tables.call_records(spark, data_dir), SUBSCRIBER_SPEC)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 68-column feature table, as a lazy plan over the raw tables."""
    return feat.build_feature_table(preprocessed(spark, data_dir), SUBSCRIBER_SPEC)


def preprocess_subscribers(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Preprocess raw subscribers and calls, write gzip Parquet, return the written rows."""
    path = output or job_folder(spark, "preprocess_subscribers")
    write_parquet(preprocessed(spark, data_dir), path, compression="gzip")
    return spark.read.parquet(path)


# Profiling of the raw and preprocessed tables.

def usage_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calling user, minutes and calls for each listed call type, from call records alone."""
    return usage.usage_pivot(tables.call_records(spark, data_dir), SUBSCRIBER_SPEC.call_types)


def usage_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes and calls per call type (as written) and user."""
    return usage.usage_by_type(tables.call_records(spark, data_dir))


def usage_pivot_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes and calls per user for every call type found in the data."""
    return usage.usage_pivot_discovered(tables.call_records(spark, data_dir))


def state_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber records per state code as written, most frequent first."""
    return profile.value_counts(tables.subscribers(spark, data_dir).select("State"), "State")


def call_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call records per call type as written, most frequent first."""
    return profile.value_counts(tables.call_records(spark, data_dir).select("Call_type"), "Call_type")


def churn_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber records per raw churn label, most frequent first."""
    return profile.value_counts(tables.subscribers(spark, data_dir).select("Churn"), "Churn")


def distinct_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct state codes as written: the vocabulary a discovered encoding would use."""
    return profile.distinct_values(tables.subscribers(spark, data_dir), "State")


def active_subscriber_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows that batch scoring scores: label 0, null and misspelt labels included."""
    rows = encode.filter_active(feature_table(spark, data_dir), SUBSCRIBER_SPEC.label)
    return profile.row_count(rows, "n_active")


def duration_histogram_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histogram of call durations per listed call type."""
    values = profile.listed_durations(tables.call_records(spark, data_dir))
    return profile.histogram_by_group(values, "Call_type")


def duration_density_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of call durations per listed call type, 100 grid points."""
    values = profile.listed_durations(tables.call_records(spark, data_dir))
    return profile.density_by_group(values, "Call_type")


def duration_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of duration per listed call type."""
    values = profile.listed_durations(tables.call_records(spark, data_dir))
    return profile.quantiles_by_group(values, "Call_type", [0.01, 0.25, 0.5, 0.75, 0.99])


def state_churn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state with at least one churner: all records and churned records."""
    return profile.segment_churn_counts(tables.subscribers(spark, data_dir), "State", "Churn")


def preview_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five subscriber records with the smallest User_id."""
    return profile.preview(tables.subscribers(spark, data_dir), "User_id", 5)


def one_hot_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocessed rows with State and Area_Code replaced by one indicator per value found."""
    return encode.one_hot_discovered(preprocessed(spark, data_dir), ["Area_Code", "State"])


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row's 66 inputs packed into one positional array."""
    return encode.assemble_features(feature_table(spark, data_dir), SUBSCRIBER_SPEC)


def churn_rate_by_service_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per number of customer-service calls."""
    return profile.churn_rate_by(preprocessed(spark, data_dir), ["CustServ_Calls"])


def churn_rate_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per international and voicemail plan combination."""
    return profile.churn_rate_by(preprocessed(spark, data_dir), ["Intl_Plan", "VMail_Plan"])


def usage_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average usage of churned and active subscribers."""
    return profile.mean_by(preprocessed(spark, data_dir), "Churn", SUBSCRIBER_SPEC.usage_columns)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, sample standard deviation, min and max of the 12 numeric inputs."""
    return profile.summary(feature_table(spark, data_dir), SUBSCRIBER_SPEC.numeric_features)


# Scoring with frozen tree-table models and evaluating the scores.

def _model(spark: SparkSession, data_dir: str, model_id: int) -> TreeModel:
    return load_model(tables.tree_nodes(spark, data_dir), model_id)


def score_all_subscribers(spark: SparkSession, data_dir: str,
                          model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Every feature row scored by model ``model_id``: (User_id, label, Prob)."""
    feats = feature_table(spark, data_dir).withColumnRenamed("Churn", "label")
    return scoring.score(feats, _model(spark, data_dir, model_id), ["User_id", "label"])


def evaluated_scores(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Scored rows written to the checkpoint folder: the boundary between scoring and evaluating.

    Used where evaluation derives new columns from the score and then filters
    and groups by them: reading the scores from a checkpoint keeps the
    compiled model out of those plans, so it is neither copied into several
    operators nor run twice.
    """
    return materialize(score_all_subscribers(spark, data_dir, model_id), "scores")


def threshold_predictions(spark: SparkSession, data_dir: str,
                          model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Scored rows with the predicted class at the 0.5 cut."""
    return encode.threshold_label(score_all_subscribers(spark, data_dir, model_id), "Prob", 0.5)


def active_scores(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID,
                  keep: tuple[str, ...] = ("User_id",)) -> DataFrame:
    """Active feature rows (label 0) scored by model ``model_id``."""
    active = encode.filter_active(feature_table(spark, data_dir), "Churn")
    return scoring.score(active, _model(spark, data_dir, model_id), list(keep))


def batch_score_active(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID,
                       output: str | None = None) -> DataFrame:
    """Score active subscribers, write (User_id, Prob) as CSV with a header, return the written rows."""
    path = output or job_folder(spark, "batch_score_active")
    write_csv(active_scores(spark, data_dir, model_id), path)
    return read_csv(spark, path, SCORES_SCHEMA)


def confusion_matrix(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Actual by predicted class counts at the 0.5 cut."""
    return metrics.confusion_matrix(score_all_subscribers(spark, data_dir, model_id))


def classification_metrics(spark: SparkSession, data_dir: str,
                           model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Accuracy, precision, recall and F1 at the 0.5 cut."""
    return metrics.classification_metrics(score_all_subscribers(spark, data_dir, model_id))


def classification_report(spark: SparkSession, data_dir: str,
                          model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and means."""
    return metrics.classification_report(score_all_subscribers(spark, data_dir, model_id))


def threshold_table(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """TP, FP, FN and TN at every distinct score."""
    return (metrics.threshold_table(score_all_subscribers(spark, data_dir, model_id))
            .select("threshold", "tp", "fp", "fn", "tn"))


def roc_curve(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """ROC points at every distinct score, from the origin."""
    return metrics.roc_curve(score_all_subscribers(spark, data_dir, model_id))


def roc_auc(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Area under the ROC curve, ties counting half."""
    return metrics.roc_auc(score_all_subscribers(spark, data_dir, model_id))


def pr_curve(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Precision-recall points at every distinct score, with recall 0 at precision 1."""
    return metrics.pr_curve(score_all_subscribers(spark, data_dir, model_id))


def average_precision(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Step-wise area under the precision-recall curve."""
    return metrics.average_precision(score_all_subscribers(spark, data_dir, model_id))


def log_loss(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Mean binary cross-entropy of the churn probabilities."""
    return metrics.log_loss(score_all_subscribers(spark, data_dir, model_id))


def hard_label_ranking_metrics(spark: SparkSession, data_dir: str,
                               model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """ROC AUC and average precision of the 0/1 predictions."""
    return metrics.hard_label_ranking_metrics(evaluated_scores(spark, data_dir, model_id))


def roc_auc_binned(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """ROC AUC over finely binned probabilities: bounded work whatever the table size."""
    return metrics.binned_roc_auc(evaluated_scores(spark, data_dir, model_id))


def release_quality_gate(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Whether the model passes recall > 0.7, accuracy > 0.9 and precision > 0.9."""
    return metrics.quality_gate(score_all_subscribers(spark, data_dir, model_id))


def metrics_by_state(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Accuracy, precision, recall and F1 per state as written (null its own group)."""
    rows = feat.build_feature_table(preprocessed(spark, data_dir), SUBSCRIBER_SPEC, extra=["State"])
    scored = scoring.score(rows.withColumnRenamed("Churn", "label"),
                           _model(spark, data_dir, model_id), ["State", "label"])
    return metrics.classification_metrics(scored, group=["State"])


def top_risk_subscribers(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID,
                         k: int = 100) -> DataFrame:
    """The k active subscribers most likely to churn, each at its highest score."""
    return scoring.top_k_by_key(active_scores(spark, data_dir, model_id), "User_id", "Prob", k)


def risk_by_state(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Expected churners among active subscribers per state."""
    rows = feat.build_feature_table(preprocessed(spark, data_dir), SUBSCRIBER_SPEC, extra=["State"])
    active = encode.filter_active(rows, "Churn")
    scored = scoring.score(active, _model(spark, data_dir, model_id), ["State"])
    return scoring.expected_by_group(scored, "State")


def latest_successful_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pipeline, the latest successful run and its artefact."""
    return scoring.latest_successful_run(tables.training_runs(spark, data_dir))


def score_with_latest_model(spark: SparkSession, data_dir: str,
                            pipeline: str = "churn-train-nightly") -> DataFrame:
    """Active subscribers scored by the model of the pipeline's latest successful run."""
    nodes = tables.tree_nodes(spark, data_dir)
    run = scoring.latest_model_run(tables.training_runs(spark, data_dir), nodes, pipeline).first()
    if run is None:
        return spark.createDataFrame([], "User_id bigint, Prob double, model_id bigint")
    model_id = int(run.artefact_id)
    return (active_scores(spark, data_dir, model_id)
            .withColumn("model_id", F.lit(model_id).cast("long")))


def shap_base_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the expected log-odds output over its training rows."""
    return scoring.base_values(tables.tree_nodes(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Log loss and ROC AUC of the model after each tree."""
    feats = feature_table(spark, data_dir).withColumnRenamed("Churn", "label")
    return scoring.learning_curve(feats, _model(spark, data_dir, model_id), "label")


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frozen model compared by ROC AUC, average precision and log loss."""
    feats = feature_table(spark, data_dir).withColumnRenamed("Churn", "label")
    return scoring.compare_models(feats, tables.tree_nodes(spark, data_dir), "label")


# Explanations of frozen models.

def shap_values(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Per feature row and model input, the TreeSHAP value of the model's log-odds."""
    return explain.shap_values(feature_table(spark, data_dir), _model(spark, data_dir, model_id),
                               SUBSCRIBER_SPEC.feature_columns)


def global_importance(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Mean |SHAP| and SHAP-value correlation per class and feature."""
    moments = explain.shap_moments(feature_table(spark, data_dir), _model(spark, data_dir, model_id), SUBSCRIBER_SPEC.feature_columns)
    return explain.global_importance(moments)


def top_features(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """The ten most important class-1 features."""
    return explain.top_features(global_importance(spark, data_dir, model_id), 10)


def shap_summary_points(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """SHAP and input values of the ten most important features, per row."""
    top = materialize(top_features(spark, data_dir, model_id), "top-features")
    chosen = [r.feature for r in top.collect()]
    shap = explain.shap_values(feature_table(spark, data_dir), _model(spark, data_dir, model_id), SUBSCRIBER_SPEC.feature_columns, chosen=chosen)
    return explain.summary_points(shap, top)


# Scoring requests: validation in batch, scoring as streams.

def parse_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct request: its error, or its 66 model inputs."""
    reqs = tables.score_requests(spark, data_dir).dropDuplicates(["request_id"])
    return requests.parse_requests(reqs, SUBSCRIBER_SPEC)


def request_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected requests per error reason."""
    return requests.reject_counts(parse_score_requests(spark, data_dir))


def stream_score_requests(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID,
                          folder: str | None = None,
                          options: serving.StreamOptions = serving.StreamOptions()) -> DataFrame:
    """Score the request table as a stream; return the appended scores (rejects beside them)."""
    folder = folder or job_folder(spark, "stream_score_requests")
    model = _model(spark, data_dir, model_id)
    serving.run_to_end(serving.start_scoring(
        spark, tables.table_path(data_dir, "score_requests"), model, folder, options))
    return spark.read.parquet(os.path.join(folder, "scores"))


def stream_prediction_log(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID,
                          folder: str | None = None,
                          options: serving.StreamOptions = serving.StreamOptions()) -> DataFrame:
    """Log every served prediction as a stream; return the appended log."""
    folder = folder or job_folder(spark, "stream_prediction_log")
    model = _model(spark, data_dir, model_id)
    serving.run_to_end([serving.start_prediction_log(
        spark, tables.table_path(data_dir, "score_requests"), model, folder, options)])
    return spark.read.parquet(os.path.join(folder, "log"))


def stream_live_distributions(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID,
                              folder: str | None = None,
                              options: serving.StreamOptions = serving.StreamOptions()) -> DataFrame:
    """Keep running counts of served inputs and scores; return the latest complete counts."""
    folder = folder or job_folder(spark, "stream_live_distributions")
    model = _model(spark, data_dir, model_id)
    serving.run_to_end([serving.start_live_distributions(
        spark, tables.table_path(data_dir, "score_requests"), model, folder, options)])
    return spark.read.parquet(os.path.join(folder, "counts"))


# Training, scoring with the trained model, and monitoring baselines.

# Model id given to models fitted by these jobs.
TRAINED_MODEL_ID = 9000000000001


@dataclass(frozen=True)
class TrainingRun:
    """Where one fit keeps its outputs: the saved pipeline, its tree table, the split rows."""

    model_path: str
    tree_table_path: str
    split_path: str
    model_id: int


def _features_from_csv(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write the feature table as CSV with a header, as handed to training, and read it back."""
    path = os.path.join(folder, "features_csv")
    write_csv(feature_table(spark, data_dir), path)
    return read_csv(spark, path, feat.feature_table_schema(SUBSCRIBER_SPEC))


def _version(spark: SparkSession, data_dir: str, names: list[str]) -> list[tuple]:
    """What tells one state of the tables' files from another: paths, sizes and times of change."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return [tuple(spark.read.parquet(tables.table_path(data_dir, n)).select(file.alias("file")).distinct()
                  .agg(F.count(F.lit(1)), F.expr("bit_xor(file)")).first()) for n in names]


def training_run(spark: SparkSession, data_dir: str,
                 settings: training.GbtSettings = training.GbtSettings(),
                 model_id: int = TRAINED_MODEL_ID) -> TrainingRun:
    """The saved fit for these tables and settings; fits and saves the model if there is none.

    Models lie in a folder of the checkpoint folder that any process finds.
    Its name follows from the settings and the state of the table files, so
    changed tables lead to a new fit.
    """
    key = repr((settings, model_id, _version(spark, data_dir, ["subscribers", "call_records"])))
    store = shared_folder(spark, "models", hashlib.sha256(key.encode()).hexdigest()[:32])
    finished = os.path.join(store, "finished")
    try:
        return TrainingRun(*spark.read.parquet(finished).first(), model_id)
    except AnalysisException:
        pass  # no finished fit yet
    folder = os.path.join(store, uuid.uuid4().hex)
    split_path = os.path.join(folder, "split")
    write_parquet(ordered.split_train_validation(_features_from_csv(spark, data_dir, folder), 0.2), split_path, compression="snappy")
    split = spark.read.parquet(split_path)
    model = training.fit_gbt(split.where(F.col("split") == "train"), SUBSCRIBER_SPEC, settings)
    model_path = os.path.join(folder, "model")
    training.save_model(model, model_path)
    nodes_path = os.path.join(folder, "tree_nodes")
    write_parquet(training.saved_tree_table(spark, model_path, model_id), nodes_path, compression="snappy")
    paths = spark.createDataFrame([(model_path, nodes_path, split_path)], "model_path string, tree_table_path string, split_path string")
    write_parquet(paths.coalesce(1), finished, compression="snappy")
    return TrainingRun(model_path, nodes_path, split_path, model_id)


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the churn model on the training split; return it as a tree table."""
    run = training_run(spark, data_dir)
    return spark.read.parquet(run.tree_table_path)


def batch_score_trained(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Score active subscribers with the saved trained model, write CSV, return the written rows."""
    run = training_run(spark, data_dir)
    model = load_model(spark.read.parquet(run.tree_table_path), run.model_id)
    active = encode.filter_active(feature_table(spark, data_dir), "Churn")
    path = output or job_folder(spark, "batch_score_trained")
    write_csv(scoring.score(active, model, ["User_id"]), path)
    return read_csv(spark, path, SCORES_SCHEMA)


def shap_values_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """TreeSHAP values of the validation rows under the trained model."""
    run = training_run(spark, data_dir)
    model = load_model(spark.read.parquet(run.tree_table_path), run.model_id)
    validation = spark.read.parquet(run.split_path).where(F.col("split") == "validation")
    return explain.shap_values(validation, model, SUBSCRIBER_SPEC.feature_columns)


METRIC_NAMES = ["Accuracy", "Precision", "Recall", "F1 score", "ROC AUC", "Avg precision"]


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, fit and report six validation metrics; side outputs are written beside the model.

    Side outputs: the saved model and its tree table, SHAP values of the
    validation rows, baseline distributions on a 1,000-row sample, and the
    per-threshold counts of the validation scores.
    """
    run = training_run(spark, data_dir)
    folder = os.path.dirname(run.model_path)
    model = load_model(spark.read.parquet(run.tree_table_path), run.model_id)
    split = spark.read.parquet(run.split_path)
    validation = split.where(F.col("split") == "validation")
    scored = materialize(scoring.score(validation.withColumnRenamed("Churn", "label"), model,
                                       ["User_id", "label"]), "validation-scores")
    m = metrics.classification_metrics(scored).first()
    r = metrics.ranking_metrics(scored).first()
    write_parquet(metrics.threshold_table(scored), os.path.join(folder, "threshold_table"),
                  compression="snappy")
    write_parquet(explain.shap_values(validation, model, SUBSCRIBER_SPEC.feature_columns),
                  os.path.join(folder, "shap_values"), compression="snappy")
    sample = _scored_sample(split.drop("split"), model)
    write_parquet(_distribution(sample, _edges(sample)), os.path.join(folder, "baseline"),
                  compression="snappy")
    values = [m.accuracy, m.precision, m.recall, m.f1, r.roc_auc, r.average_precision]
    rows = [(n, float(v) if v is not None else None) for n, v in zip(METRIC_NAMES, values)]
    path = os.path.join(folder, "metrics")
    write_parquet(spark.createDataFrame(rows, "metric string, value double"), path, compression="snappy")
    return spark.read.parquet(path)


MONITORED = list(SUBSCRIBER_SPEC.feature_columns) + ["churn_prob"]


def _scored_sample(rows: DataFrame, model: TreeModel, sample_size: int = 1000, seed: int = 42) -> DataFrame:
    """A seeded sample of exactly min(n, rows) feature rows with the model's score, written once."""
    sample = ordered.sample_exact(rows, sample_size, seed)
    scored = sample.select(*[F.col(f"`{c}`") for c in SUBSCRIBER_SPEC.feature_columns],
                           sigmoid(margin_column(model)).alias("churn_prob"))
    return materialize(scored, "baseline-sample")


def _edges(sample: DataFrame) -> DataFrame:
    return monitor.bin_edges(monitor.long_values(sample, MONITORED), [*SUBSCRIBER_SPEC.ranged_features, "churn_prob"])


def _distribution(wide: DataFrame, edges: DataFrame) -> DataFrame:
    return monitor.distribution(monitor.long_values(wide, MONITORED), edges)


def monitoring_baseline(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Distribution of each model input and of the score on a 1,000-row sample of the feature rows."""
    sample = _scored_sample(feature_table(spark, data_dir), _model(spark, data_dir, model_id))
    return _distribution(sample, _edges(sample))


def feature_drift_by_bin(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Live share of each baseline bin among served requests against its training-time share."""
    model = _model(spark, data_dir, model_id)
    sample = _scored_sample(feature_table(spark, data_dir), model)
    edges = materialize(_edges(sample), "baseline-edges")
    baseline = _distribution(sample, edges)
    reqs = tables.score_requests(spark, data_dir).dropDuplicates(["request_id"])
    scored = serving.scored_requests(reqs, model, SUBSCRIBER_SPEC)
    served = materialize(keep_where(scored, F.col("error").isNull(), ["features", "churn_prob"]), "served")
    live_wide = served.select(*requests.feature_columns(F.col("features"), SUBSCRIBER_SPEC), "churn_prob")
    live = _distribution(live_wide, edges)
    return monitor.drift(baseline, live)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 68-column feature table: 12 numeric inputs, 54 indicators, label and key."""
    return feature_table(spark, data_dir)


def split_train_validation(spark: SparkSession, data_dir: str, seed: int = 1729) -> DataFrame:
    """Feature rows with ``split``: a random ceil(0.2 n) rows 'validation', the rest 'train'."""
    return ordered.split_train_validation(feature_table(spark, data_dir), 0.2, seed=seed)


def split_three_way(spark: SparkSession, data_dir: str, seed: int = 1729) -> DataFrame:
    """Feature rows cut 70/20/10 into 'train', 'eval' and 'test' by a seeded shuffle."""
    return ordered.split_three_way(feature_table(spark, data_dir), seed=seed)


def call_record_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration anomalies, repeated call ids and late loads per call type as written."""
    return profile.call_record_quality(tables.call_records(spark, data_dir))


def subscriber_record_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated subscriber records and keys that carry conflicting records."""
    return profile.subscriber_record_quality(tables.subscribers(spark, data_dir))


def sample_feature_rows(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) feature rows without replacement, chosen by a seeded hash of the row."""
    return ordered.sample_exact(feature_table(spark, data_dir), n, seed)


def learning_curve_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation log loss and ROC AUC of the trained model after each tree, as training tracks them."""
    run = training_run(spark, data_dir)
    model = load_model(spark.read.parquet(run.tree_table_path), run.model_id)
    validation = (spark.read.parquet(run.split_path).where(F.col("split") == "validation")
                  .withColumnRenamed("Churn", "label"))
    return scoring.learning_curve(validation, model, "label")


# Retention work on calls, campaigns and served scores.

def clean_call_records(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One row per call: usable calls and, in a table of their own, rejected ones with the reason; returns both."""
    folder = output or job_folder(spark, "clean_call_records")
    calls = materialize(retention.clean_calls(tables.call_records(spark, data_dir), SUBSCRIBER_SPEC.call_types), "cleaned-calls")
    usable, rejected = os.path.join(folder, "call_records.parquet"), os.path.join(folder, "rejected_calls.parquet")
    write_parquet(calls.where("reject_reason is null").drop("reject_reason"), usable, compression="snappy")
    write_parquet(calls.where("reject_reason is not null"), rejected, compression="snappy")
    return (spark.read.parquet(usable).withColumn("reject_reason", F.lit(None).cast("string"))
            .unionByName(spark.read.parquet(rejected)))


def campaign_gain_table(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Churners that a campaign reaches per tenth of subscribers, riskiest first."""
    return retention.gain_table(evaluated_scores(spark, data_dir, model_id))


def churn_reasons(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """For every active subscriber, the three inputs that raise the churn score most."""
    model = _model(spark, data_dir, model_id)
    active = encode.filter_active(feature_table(spark, data_dir), "Churn")
    return retention.score_reasons(active.withColumn("Prob", sigmoid(margin_column(model))), model, SUBSCRIBER_SPEC.feature_columns,
                                   ["User_id", "Prob"])


def live_model_metrics(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """How well served churn scores came true, per month."""
    reqs = tables.score_requests(spark, data_dir).dropDuplicates(["request_id"])
    scored = serving.scored_requests(reqs, _model(spark, data_dir, model_id), SUBSCRIBER_SPEC)
    served = materialize(keep_where(scored, F.col("error").isNull(), ["request_id", "received_at", "churn_prob"]), "served")
    return retention.monthly_quality(served, tables.churn_outcomes(spark, data_dir))


def stream_score_trained(spark: SparkSession, data_dir: str, folder: str | None = None,
                         options: serving.StreamOptions = serving.StreamOptions()) -> DataFrame:
    """Score the request table as a stream with the saved trained model; return the appended scores."""
    folder = folder or job_folder(spark, "stream_score_trained")
    run = training_run(spark, data_dir)
    model = load_model(spark.read.parquet(run.tree_table_path), run.model_id)
    serving.run_to_end(serving.start_scoring(spark, tables.table_path(data_dir, "score_requests"), model, folder, options))
    return spark.read.parquet(os.path.join(folder, "scores"))


def metrics_by_iteration(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID,
                         chosen: Sequence[iterations.RowMetric | iterations.CutoffMetric] = iterations.TRAINING_METRICS) -> DataFrame:
    """Each metric of ``chosen`` after each tree of the model, over all feature rows."""
    feats = feature_table(spark, data_dir).withColumnRenamed("Churn", "label")
    return iterations.metrics_by_iteration(feats, _model(spark, data_dir, model_id), chosen)


def scoring_run_report(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID, output: str | None = None) -> DataFrame:
    """Score and write all active subscribers as CSV; return one row that sums up the rows written.

    The figures are observed while the rows are written, so the scores are
    neither computed nor read a second time.
    """
    active = encode.filter_active(feature_table(spark, data_dir), "Churn")
    usage_inputs = SUBSCRIBER_SPEC.usage_columns
    scored = scoring.score(active, _model(spark, data_dir, model_id), ["User_id", *usage_inputs])
    seen = Observation("written scores")
    idle = reduce(Column.__and__, [F.col(c) == 0 for c in usage_inputs])
    observed = scored.observe(seen, F.count(F.lit(1)).alias("written"), F.count(F.when(idle, 1)).alias("without_usage"),
                              F.count(F.when(F.col("Prob") > 0.5, 1)).alias("likely_churners"), F.min("Prob").alias("min_prob"),
                              F.avg("Prob").alias("mean_prob"), F.max("Prob").alias("max_prob"))
    write_csv(observed.select("User_id", "Prob"), output or job_folder(spark, "scoring_run_report"))
    # Spark may drop the observation from a plan that it finds to be empty.
    figures = seen.get or {"written": 0, "without_usage": 0, "likely_churners": 0}
    schema = "written long, without_usage long, likely_churners long, min_prob double, mean_prob double, max_prob double"
    return spark.createDataFrame([tuple(figures.get(f.split()[0]) for f in schema.split(", "))], schema)


def explain_requests(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """(request_id, churn_prob, base_value, shap): how much every input moves a served score from the subscribers' average."""
    model = _model(spark, data_dir, model_id)
    reqs = tables.score_requests(spark, data_dir).dropDuplicates(["request_id"])
    scored = serving.scored_requests(reqs, model, SUBSCRIBER_SPEC)
    served = materialize(keep_where(scored, F.col("error").isNull(), ["request_id", "churn_prob", "features"]), "served")
    return background.explain_against(served, "features", feature_table(spark, data_dir), model, SUBSCRIBER_SPEC.feature_columns).drop("features")


def encode_requests(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """(request_id, features): valid requests with one indicator per area code and state that subscribers have.

    The encoding is learned from the subscribers, saved in the folder ``saved`` and read back from there.
    """
    saved = saved or job_folder(spark, "encode_requests")
    subs = encode.fill_missing(tables.subscribers(spark, data_dir).select("Area_Code", "State"))
    write_parquet(encoding.learn_encoding(subs, ["Area_Code", "State"]), saved, compression="snappy")
    return encoded_requests(spark, data_dir, saved)


def encoded_requests(spark: SparkSession, data_dir: str, saved: str) -> DataFrame:
    """(request_id, features): valid requests in the encoding saved in the folder ``saved``."""
    reqs = tables.score_requests(spark, data_dir).dropDuplicates(["request_id"])
    parsed = requests.parse_requests(reqs, SUBSCRIBER_SPEC, keep_categories=True)
    valid = keep_where(parsed, F.col("error").isNull(), ["request_id", "features", "area", "state"])
    numeric = F.slice("features", 1, len(SUBSCRIBER_SPEC.numeric_features))
    known = encoding.indicators(spark.read.parquet(saved), {"Area_Code": F.col("area"), "State": F.col("state")})
    return valid.select("request_id", F.concat(numeric, known).alias("features"))


def retention_cutoffs(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID, chart: str | None = None) -> DataFrame:
    """The score cut-offs that are best for a campaign, each with the range of churner values for which it is.

    The ROC curve is written to the folder ``chart``, without points on straight lines.
    """
    table = materialize(cutoffs.rounded_table(evaluated_scores(spark, data_dir, model_id)), "threshold-table")
    curve = cutoffs.curve_corners(table).select("threshold", ratio_or_null(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr"),
                                                ratio_or_null(F.col("tp"), F.col("tp") + F.col("fn")).alias("tpr"))
    origin = spark.range(1).selectExpr("cast(null as double) as threshold", "0d as fpr", "0d as tpr")
    write_parquet(curve.unionByName(origin), chart or job_folder(spark, "roc_chart"), compression="snappy")
    return cutoffs.best_cutoffs(table)
