"""Any evaluation metric after each tree of a model, from one scoring pass.

A metric is an aggregation, so that it runs where the rows are.  Those over
rows see every (label, probability); all of them share one aggregation whose
partial results have one row per tree.  Those over cut-offs see, per distinct
probability, the rows at it and above it, which ranking metrics need.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.functions.columns import ratio, ratio_or_null, sigmoid
from attrition.functions.trees import TreeModel, with_running_margins
from attrition.operators.metrics import score_counts
from attrition.operators.ordered import sums_above


@dataclass(frozen=True)
class RowMetric:
    """``aggregate(label, probability)`` is an aggregate column over all rows; ``empty`` is the value without rows."""

    name: str
    aggregate: Callable[[Column, Column], Column]
    empty: float | None = None


@dataclass(frozen=True)
class CutoffMetric:
    """``aggregate(cutoffs)`` is an aggregate column over the distinct probabilities, highest first.

    ``cutoffs`` names these columns: pos and neg, the label-1 and label-0 rows
    at the cut-off; pos_above and neg_above, those above it; pos_total and neg_total.
    """

    name: str
    aggregate: Callable[[dict[str, Column]], Column]
    empty: float | None = None


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def _accuracy(y: Column, p: Column) -> Column:
    return ratio(_count((y == 1) == (p > 0.5)), F.count(F.lit(1)))


def _precision(y: Column, p: Column) -> Column:
    return ratio(_count((y == 1) & (p > 0.5)), _count(p > 0.5))


def _recall(y: Column, p: Column) -> Column:
    return ratio(_count((y == 1) & (p > 0.5)), _count(y == 1))


def _f1(y: Column, p: Column) -> Column:
    return ratio(2 * _count((y == 1) & (p > 0.5)), _count(p > 0.5) + _count(y == 1))


def _roc_auc(c: dict[str, Column]) -> Column:
    pairs = F.max(c["pos_total"]).cast("double") * F.max(c["neg_total"]).cast("double")
    return ratio_or_null(F.sum(c["neg"] * (c["pos_above"] + c["pos"] / 2.0)), pairs)


def _average_precision(c: dict[str, Column]) -> Column:
    tp, fp = c["pos_above"] + c["pos"], c["neg_above"] + c["neg"]
    return ratio_or_null(F.sum(c["pos"] * ratio(tp, tp + fp)), F.max(c["pos_total"]))


#: The metrics that training reports.
TRAINING_METRICS = (
    RowMetric("Accuracy", _accuracy, 0.0), RowMetric("Precision", _precision, 0.0), RowMetric("Recall", _recall, 0.0),
    RowMetric("F1 score", _f1, 0.0), CutoffMetric("ROC AUC", _roc_auc), CutoffMetric("Avg precision", _average_precision))


def probabilities_by_iteration(df: DataFrame, model: TreeModel, label: str = "label") -> DataFrame:
    """(iteration, label, p): each row's probability from the first k trees, for every k."""
    running, names = with_running_margins(df.withColumnRenamed(label, "__label"), model)
    return (running.select(F.col("__label").alias("label"), F.posexplode(F.array(*[F.col(n) for n in names])).alias("i", "m"))
            .select((F.col("i") + 1).cast("int").alias("iteration"), "label", sigmoid(F.col("m")).alias("p")))


def metrics_by_iteration(df: DataFrame, model: TreeModel, metrics: Sequence[RowMetric | CutoffMetric] = TRAINING_METRICS,
                         label: str = "label") -> DataFrame:
    """(iteration, metric, value) for every tree of ``model`` and every metric over the rows of ``df``.

    Names of metrics must differ.  Without rows each metric has its ``empty`` value.
    """
    if len({m.name for m in metrics}) < len(metrics):
        raise ValueError("two metrics have the same name")
    scored = probabilities_by_iteration(df, model, label)
    out = df.sparkSession.range(1, model.n_trees + 1).select(F.col("id").cast("int").alias("iteration"))
    by_row = [m for m in metrics if isinstance(m, RowMetric)]
    by_cutoff = [m for m in metrics if isinstance(m, CutoffMetric)]
    names = {m.name: f"value{i}" for i, m in enumerate(metrics)}
    if by_row:
        values = [m.aggregate(F.col("label"), F.col("p")).cast("double").alias(names[m.name]) for m in by_row]
        out = out.join(scored.groupBy("iteration").agg(F.lit(True).alias("has_rows"), *values), "iteration", "left")
    if by_cutoff:
        above = sums_above(score_counts(scored, "label", "p", ["iteration"]), ["iteration"], "threshold", ["pos", "neg"])
        columns = {c: F.col(c) for c in ("pos", "neg", "pos_above", "neg_above", "pos_total", "neg_total")}
        values = [m.aggregate(columns).cast("double").alias(names[m.name]) for m in by_cutoff]
        out = out.join(above.groupBy("iteration").agg(F.lit(True).alias("has_cutoffs"), *values), "iteration", "left")
    rows = [F.struct(F.lit(m.name).alias("metric"),
                     F.when(F.col("has_rows" if isinstance(m, RowMetric) else "has_cutoffs"), F.col(names[m.name]))
                     .otherwise(F.lit(m.empty).cast("double")).alias("value")) for m in metrics]
    return out.select("iteration", F.inline(F.array(*rows)))
