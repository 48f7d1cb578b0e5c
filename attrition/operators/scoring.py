"""Scoring with tree-table models, model selection from run history, and model-level reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.columns import sigmoid
from attrition.functions.trees import TreeModel, load_models, margin_column, with_running_margins
from attrition.operators.metrics import ranking_metrics


def score(df: DataFrame, model: TreeModel, keep: Sequence[str], output: str = "Prob") -> DataFrame:
    """Keep ``keep`` columns and add the model's class-1 probability as ``output``.

    A narrow projection: no shuffle, and the trees run as generated code.
    """
    return df.select(*[F.col(c) for c in keep], sigmoid(margin_column(model)).alias(output))


def score_margin(df: DataFrame, model: TreeModel, keep: Sequence[str], output: str = "margin") -> DataFrame:
    """Keep ``keep`` columns and add the model's log-odds output."""
    return df.select(*[F.col(c) for c in keep], margin_column(model).alias(output))


def base_values(nodes: DataFrame) -> DataFrame:
    """Per model, the cover-weighted mean leaf value summed over trees: the SHAP base value.

    Computed on the tree table itself: repeated node rows collapse, then one
    aggregation per tree and one per model.
    """
    n = nodes.dropDuplicates(["model_id", "tree", "node"])
    per_tree = (n.groupBy("model_id", "tree")
                .agg(F.sum(F.when(F.col("feature").isNull(), F.col("cover") * F.col("value")))
                     .alias("weighted"),
                     F.max(F.when(F.col("node") == 0, F.col("cover"))).alias("root_cover")))
    return (per_tree.groupBy("model_id")
            .agg(F.sum(F.col("weighted") / F.col("root_cover")).alias("base_value")))


def latest_successful_run(runs: DataFrame, status: str = "Succeeded") -> DataFrame:
    """Per pipeline, the successful run with the greatest ``updated_at``.

    A null time ranks below every time; ties go to the smallest run id, then
    the smallest artefact id with nulls last.  One hash aggregation of a
    max over an ordering struct: partial aggregation keeps a hot pipeline to
    one row per task before the shuffle.
    """
    best = F.max(F.struct(
        F.col("updated_at").alias("t"), (-F.col("entity_id")).alias("e"),
        (-F.col("artefact_id")).alias("a"),
        F.col("entity_id"), F.col("updated_at"), F.col("artefact_id"))).alias("best")
    return (runs.where(F.col("status") == F.lit(status))
            .groupBy("pipeline_id").agg(best)
            .select("pipeline_id", "best.entity_id", "best.updated_at", "best.artefact_id"))


def latest_model_run(runs: DataFrame, nodes: DataFrame, pipeline: str,
                     status: str = "Succeeded") -> DataFrame:
    """The latest successful run of ``pipeline`` whose artefact is a model of the tree table."""
    models = nodes.select(F.col("model_id").alias("artefact_id")).distinct()
    eligible = (runs.where((F.col("pipeline_id") == F.lit(pipeline)) & F.col("artefact_id").isNotNull())
                .join(models, on="artefact_id", how="left_semi"))
    return latest_successful_run(eligible, status)


def learning_curve(df: DataFrame, model: TreeModel, label: str = "label") -> DataFrame:
    """Log loss and ROC AUC after each of the model's trees.

    Each row carries the running margins of the first k trees; exploding them
    gives (iteration, score) rows whose metrics are grouped by iteration.
    """
    running, names = with_running_margins(df.withColumnRenamed(label, "__label"), model)
    per_iter = (running.select(F.col("__label").alias("label"),
                               F.posexplode(F.array(*[F.col(n) for n in names])).alias("i", "m"))
                .select((F.col("i") + 1).cast("int").alias("iteration"), "label",
                        sigmoid(F.col("m")).alias("p")))
    out = ranking_metrics(per_iter, "label", "p", group=["iteration"], with_log_loss=True)
    return out.select("iteration", "log_loss", "roc_auc")


def score_models(df: DataFrame, nodes: DataFrame, label: str = "label") -> DataFrame:
    """Score every row with every model of the tree table: (model_id, label, Prob).

    All models are evaluated in one projection and then unpivoted, so the
    feature rows are read once.
    """
    models = load_models(nodes)
    pairs = F.array(*[F.struct(F.lit(mid).cast("long").alias("model_id"),
                               sigmoid(margin_column(m)).alias("Prob"))
                      for mid, m in sorted(models.items())])
    return (df.select(F.col(label).alias("label"), F.inline(pairs))
            .select("model_id", "label", "Prob"))


def compare_models(df: DataFrame, nodes: DataFrame, label: str = "label") -> DataFrame:
    """Per model: tree count, ROC AUC, average precision and log loss over the labelled rows."""
    scored = score_models(df, nodes, label)
    ranks = ranking_metrics(scored, "label", "Prob", group=["model_id"], with_log_loss=True)
    trees = (nodes.groupBy("model_id")
             .agg(F.count_distinct("tree").cast("int").alias("trees")))
    return (trees.join(ranks, on="model_id", how="left")
            .select("model_id", "trees", "roc_auc", "average_precision", "log_loss"))


def top_k_by_key(df: DataFrame, key: str, score: str, k: int) -> DataFrame:
    """The ``k`` keys with the highest best score, ties to the smaller key, ranked from 1.

    Keys are first reduced to their best score (partial aggregation), then a
    distributed top-k keeps ``k`` rows per task; only those are ranked.
    """
    best = df.groupBy(key).agg(F.max(score).alias(score))
    top = best.orderBy(F.desc(score), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc(score), F.asc(key))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, score)


def expected_by_group(df: DataFrame, group: str, prob: str = "Prob") -> DataFrame:
    """Per group value (null its own group): rows, summed probability and mean probability."""
    return (df.groupBy(group)
            .agg(F.count(F.lit(1)).alias("active"), F.sum(prob).alias("expected_churners"))
            .withColumn("mean_prob", F.col("expected_churners") / F.col("active")))
