"""Fitting boosted-tree churn models with MLlib and handing them on as tree tables.

The fit is MLlib's distributed gradient-boosted trees.  A fitted model is
saved with MLlib persistence; its saved node data (Parquet) is converted to
the tree-table layout by a DataFrame transformation, so scoring, SHAP and
the learning curve treat trained and frozen models alike.  MLlib bounds
tree depth rather than leaves: depth 4 allows at most 16 leaves.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.spec import LEARNING_RATE, N_TREES, NUM_LEAVES, SUBSCRIBER_SPEC, FeatureSpec

TREE_TABLE_COLUMNS = ["model_id", "tree", "node", "feature", "threshold", "left", "right",
                      "value", "cover"]


@dataclass(frozen=True)
class GbtSettings:
    """Boosting settings; depth follows from the leaf bound."""

    learning_rate: float = LEARNING_RATE
    n_trees: int = N_TREES
    num_leaves: int = NUM_LEAVES
    min_rows_per_node: int = 20
    max_bins: int = 255
    seed: int = 1729

    @property
    def max_depth(self) -> int:
        return max(1, math.ceil(math.log2(self.num_leaves)))


def fit_gbt(train: DataFrame, spec: FeatureSpec = SUBSCRIBER_SPEC,
            settings: GbtSettings = GbtSettings()) -> PipelineModel:
    """Fit assembler + boosted trees of the label on the model inputs."""
    assembler = VectorAssembler(inputCols=list(spec.feature_columns), outputCol="__features",
                                handleInvalid="error")
    gbt = GBTClassifier(featuresCol="__features", labelCol="__label", predictionCol="__prediction",
                        maxIter=settings.n_trees, stepSize=settings.learning_rate,
                        maxDepth=settings.max_depth, minInstancesPerNode=settings.min_rows_per_node,
                        maxBins=settings.max_bins, seed=settings.seed, subsamplingRate=1.0)
    gbt.setProbabilityCol("__probability").setRawPredictionCol("__raw")
    data = train.withColumn("__label", F.col(spec.label).cast("double"))
    return Pipeline(stages=[assembler, gbt]).fit(data)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def saved_tree_table(spark: SparkSession, path: str, model_id: int,
                     spec: FeatureSpec = SUBSCRIBER_SPEC) -> DataFrame:
    """The tree table of a saved pipeline: one row per node, leaf values in log-odds.

    MLlib's probability is the logistic function of twice the weighted sum of
    tree predictions, so a leaf's log-odds value is 2 * weight * prediction.
    Node 0 is the root (saved nodes are numbered in preorder) and ``cover`` is
    the node's training row count.
    """
    # The pipeline holds one boosted-tree stage; a glob finds it on any file system.
    stage = os.path.join(path, "stages", "*GBT*")
    data = spark.read.parquet(os.path.join(stage, "data"))
    meta = spark.read.parquet(os.path.join(stage, "treesMetadata"))
    # Stored as (tree id, metadata, weight); older writers named the columns.
    weights = meta.select(F.col(meta.columns[0]).alias("treeID"), F.col(meta.columns[-1]).alias("weights"))
    names = F.array(*[F.lit(c) for c in spec.feature_columns])
    n = F.col("nodeData")
    leaf = n["leftChild"] < 0
    return (data.join(F.broadcast(weights), on="treeID")
            .select(F.lit(int(model_id)).cast("long").alias("model_id"),
                    F.col("treeID").cast("int").alias("tree"),
                    n["id"].cast("int").alias("node"),
                    F.when(~leaf, F.element_at(names, n["split"]["featureIndex"] + 1)).alias("feature"),
                    F.when(~leaf, F.element_at(n["split"]["leftCategoriesOrThreshold"], 1))
                    .cast("double").alias("threshold"),
                    F.when(~leaf, n["leftChild"]).cast("int").alias("left"),
                    F.when(~leaf, n["rightChild"]).cast("int").alias("right"),
                    F.when(leaf, 2.0 * F.col("weights") * n["prediction"]).alias("value"),
                    n["rawCount"].cast("long").alias("cover")))


def mllib_probability(model: PipelineModel, df: DataFrame, keep: list[str],
                      output: str = "Prob") -> DataFrame:
    """Class-1 probability from the fitted pipeline itself."""
    from pyspark.ml.functions import vector_to_array

    out = model.transform(df)
    return out.select(*keep, vector_to_array(F.col("__probability"))[1].alias(output))
