"""Releasing retrained churn models: a gate, a log of its decisions, and scoring with the model in service.

The log is a table with one row per decision.  A decision is one small file
that appears as a whole or not at all, so the switch to a new model is one
step, and every process that reads the log scores with the same model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.functions.trees import TreeModel, load_model
from attrition.operators import encode, metrics, scoring
from attrition.plans import jobs, training
from attrition.session import job_folder
from attrition.sources import tables
from attrition.sources.sinks import read_csv, write_csv
from attrition.spec import DEFAULT_MODEL_ID

LOG_SCHEMA = ("decided_at timestamp, model_id long, tree_table_path string, accuracy double, precision double, recall double, "
              "released boolean")


@dataclass(frozen=True)
class Release:
    """A released model: where its tree table lies."""

    model_id: int
    tree_table_path: str


def releases(spark: SparkSession, log: str) -> DataFrame:
    """All decisions of a release log; none if there is no log yet."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(log)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error.getCondition()):
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def released_model(spark: SparkSession, log: str) -> Release | None:
    """The model released last, or None if none ever was."""
    last = releases(spark, log).where("released").orderBy(F.desc("decided_at"), F.desc("tree_table_path")).first()
    return Release(last.model_id, last.tree_table_path) if last else None


def model_in_service(spark: SparkSession, data_dir: str, log: str, first_model_id: int = DEFAULT_MODEL_ID) -> TreeModel:
    """The model released last; before any release, ``first_model_id`` of the table ``tree_nodes``."""
    release = released_model(spark, log)
    if release:
        return load_model(spark.read.parquet(release.tree_table_path), release.model_id)
    return load_model(tables.tree_nodes(spark, data_dir), first_model_id)


def decide_release(spark: SparkSession, run: jobs.TrainingRun, log: str, **bounds: float) -> bool:
    """Put a fitted model through the quality gate on its validation rows and record the decision.

    ``bounds`` are those of :func:`attrition.operators.metrics.quality_gate`.
    """
    model = load_model(spark.read.parquet(run.tree_table_path), run.model_id)
    validation = spark.read.parquet(run.split_path).where("split = 'validation'").withColumnRenamed("Churn", "label")
    gate = metrics.quality_gate(scoring.score(validation, model, ["label"]), **bounds).first()
    row = spark.range(1).select(
        F.current_timestamp().alias("decided_at"), F.lit(run.model_id).cast("long").alias("model_id"), F.lit(run.tree_table_path).alias("tree_table_path"),
        *[F.lit(float(gate[name])).alias(name) for name in ("accuracy", "precision", "recall")], F.lit(bool(gate.passed)).alias("released"))
    row.coalesce(1).write.mode("append").parquet(log)
    return bool(gate.passed)


def score_in_service(spark: SparkSession, data_dir: str, log: str, first_model_id: int = DEFAULT_MODEL_ID, output: str | None = None) -> DataFrame:
    """Score active subscribers with the model in service, write (User_id, Prob) as CSV, return the written rows."""
    path = output or job_folder(spark, "score_in_service")
    active = encode.filter_active(jobs.feature_table(spark, data_dir), "Churn")
    write_csv(scoring.score(active, model_in_service(spark, data_dir, log, first_model_id), ["User_id"]), path)
    return read_csv(spark, path, jobs.SCORES_SCHEMA)


def retrain_and_release(spark: SparkSession, data_dir: str, log: str | None = None, first_model_id: int = DEFAULT_MODEL_ID,
                        settings: training.GbtSettings = training.GbtSettings(), output: str | None = None, **bounds: float) -> DataFrame:
    """Fit a model, release it if it passes the gate, and score active subscribers with the model then in service.

    Returns (User_id, Prob, released).  ``log`` is the folder of the release
    log; keep it from run to run.  By default each run starts a log of its own, in which
    ``first_model_id`` is in service.
    """
    log = log or job_folder(spark, "releases")
    released = decide_release(spark, jobs.training_run(spark, data_dir, settings), log, **bounds)
    return score_in_service(spark, data_dir, log, first_model_id, output).withColumn("released", F.lit(released))
