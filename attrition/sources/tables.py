"""Explicit schemas and readers for the retention tables.

Reading with a declared schema skips footer inference and fails loudly when a
file drifts; Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from attrition.session import prepare_session

SUBSCRIBERS = T.StructType([
    T.StructField("User_id", T.LongType()),
    T.StructField("State", T.StringType()),
    T.StructField("Area_Code", T.IntegerType()),
    T.StructField("Intl_Plan", T.StringType()),
    T.StructField("VMail_Plan", T.StringType()),
    T.StructField("VMail_Message", T.LongType()),
    T.StructField("CustServ_Calls", T.LongType()),
    T.StructField("Churn", T.StringType()),
])

CALL_RECORDS = T.StructType([
    T.StructField("Call_id", T.LongType()),
    T.StructField("User_id", T.LongType()),
    T.StructField("Call_type", T.StringType()),
    T.StructField("Duration", T.DoubleType()),
    T.StructField("Start_time", T.TimestampType()),
    T.StructField("Loaded_at", T.TimestampType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CHURN_OUTCOMES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("Churn", T.StringType()),
])

TRAINING_RUNS = T.StructType([
    T.StructField("entity_id", T.LongType()),
    T.StructField("pipeline_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("artefact_id", T.LongType()),
])

TREE_NODES = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("cover", T.LongType()),
])

SCHEMAS = {
    "subscribers": SUBSCRIBERS,
    "call_records": CALL_RECORDS,
    "score_requests": SCORE_REQUESTS,
    "churn_outcomes": CHURN_OUTCOMES,
    "training_runs": TRAINING_RUNS,
    "tree_nodes": TREE_NODES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Load a Parquet table, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one of the retention tables from ``data_dir`` with its declared schema.

    Jobs read their tables here first, so this also prepares the session.
    """
    prepare_session(spark)
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS.get(name))


def subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_records")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def churn_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_outcomes")


def training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs")


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_nodes")


def stream_path(path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The stream source watches a folder or a glob.  A single file becomes a
    glob that matches exactly that file, so a one-file table can be replayed
    as a stream as well.
    """
    if os.path.isfile(path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path
