"""Choice of training settings on held-out rows."""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from attrition.functions.columns import cross_entropy
from attrition.functions.trees import TreeModel, load_model
from attrition.operators import metrics, ordered, scoring
from attrition.operators.iterations import probabilities_by_iteration
from attrition.plans import jobs, training
from attrition.session import job_folder, materialize
from attrition.sources.sinks import write_parquet

#: Model ids of tuned models count up from here, one per pair of settings.
TUNED_MODEL_ID = 9100000000001


def best_cut(rows: DataFrame, model: TreeModel, label: str = "label") -> tuple[int, float | None]:
    """(trees, log loss): how many leading trees have the least log loss on ``rows``; the fewest on ties.

    One aggregation with a row per tree.  Without rows all trees stay and the loss is None.
    """
    losses = (probabilities_by_iteration(rows, model, label).groupBy("iteration")
              .agg(F.avg(cross_entropy(F.col("label"), F.col("p"))).alias("loss")).orderBy("loss", "iteration").first())
    return (losses.iteration, losses.loss) if losses else (model.n_trees, None)


def cut(model: TreeModel, trees: int) -> TreeModel:
    """The model of the first ``trees`` trees."""
    return TreeModel(model.model_id, {t: model.trees[t] for t in model.tree_ids[:trees]})


def tune_churn_model(spark: SparkSession, data_dir: str, learning_rates: Sequence[float] = (0.05, 0.1), leaves: Sequence[int] = (10, 31),
                     settings: training.GbtSettings = training.GbtSettings(), folder: str | None = None, parallelism: int = 4) -> DataFrame:
    """Fit one model per pair of settings and choose the one with the least log loss on the 'eval' rows.

    Each model is cut to its best number of trees.  The chosen one is saved,
    cut, as ``folder``/tree_nodes, which the scoring jobs load; its quality on
    the 'test' rows, which nothing else has seen, is part of the result.
    ``parallelism`` models are fitted at a time.
    """
    folder = folder or job_folder(spark, "tune_churn_model")
    split = materialize(ordered.split_three_way(jobs.feature_table(spark, data_dir)), "tuning-split")
    part = lambda name: split.where(F.col("split") == name).drop("split").withColumnRenamed("Churn", "label")
    area = lambda name, model: metrics.roc_auc(scoring.score(part(name), model, ["label"])).first()[0]
    train = split.where("split = 'train'")
    pairs = [(float(r), n) for r in sorted(learning_rates) for n in sorted(leaves)]

    @inheritable_thread_target(spark)
    def fit(number: int) -> str:
        rate, bound = pairs[number]
        path = os.path.join(folder, f"fit-{number}")
        training.save_model(training.fit_gbt(train, settings=replace(settings, learning_rate=rate, num_leaves=bound)), path)
        return path

    with ThreadPoolExecutor(parallelism) as pool:
        paths = list(pool.map(fit, range(len(pairs))))
    found = []
    for number, ((rate, bound), path) in enumerate(zip(pairs, paths)):
        model_id = TUNED_MODEL_ID + number
        model = load_model(training.saved_tree_table(spark, path, model_id), model_id)
        trees, loss = best_cut(part("eval"), model)
        model = cut(model, trees)
        found.append((rate, bound, trees, loss, area("eval", model), model, path))
    # Pairs are in order of learning rate and leaves, so the first of equal losses is the one to take.
    best = min(range(len(found)), key=lambda i: float("inf") if found[i][3] is None else found[i][3])
    model, path = found[best][5:]
    write_parquet(training.saved_tree_table(spark, path, model.model_id).where(F.col("tree").isin(model.tree_ids)),
                  os.path.join(folder, "tree_nodes"), compression="snappy")
    rows = [(*row[:5], i == best, area("test", model) if i == best else None) for i, row in enumerate(found)]
    return spark.createDataFrame(rows, "learning_rate double, num_leaves int, trees int, eval_log_loss double, eval_roc_auc double, "
                                       "chosen boolean, test_roc_auc double")
