"""Evaluation of churn scores: confusion counts, rates, ranking curves and their areas.

Every operator takes a DataFrame of ``(label, score)`` rows, optionally with
group columns, and returns a small DataFrame.  Threshold-based metrics are a
single aggregation.  Ranking metrics first collapse rows to one per distinct
score with label counts, then take exact running totals over the score order
(see :mod:`attrition.operators.ordered`); no step sorts all rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.functions.columns import cross_entropy, keep_where, ratio, ratio_or_null
from attrition.operators.ordered import sums_above
from attrition.spec import GATE_ACCURACY, GATE_PRECISION, GATE_RECALL


def predicted(score: str = "Prob", threshold: float = 0.5) -> Column:
    """Class 1 strictly above the threshold, so exactly the threshold is class 0."""
    return (F.col(score) > F.lit(threshold)).cast("int")


def confusion_counts(df: DataFrame, label: str = "label", score: str = "Prob",
                     threshold: float = 0.5, group: Sequence[str] = ()) -> DataFrame:
    """TP, FP, FN, TN and row count, per group when ``group`` is given."""
    y = F.col(label)
    p = predicted(score, threshold)
    aggs = [F.count(F.when((y == 1) & (p == 1), 1)).alias("tp"),
            F.count(F.when((y == 0) & (p == 1), 1)).alias("fp"),
            F.count(F.when((y == 1) & (p == 0), 1)).alias("fn"),
            F.count(F.when((y == 0) & (p == 0), 1)).alias("tn"),
            F.count(F.lit(1)).alias("rows")]
    return df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)


def confusion_matrix(df: DataFrame, label: str = "label", score: str = "Prob",
                     threshold: float = 0.5) -> DataFrame:
    """Four rows (actual, predicted, count), empty cells included."""
    c = confusion_counts(df, label, score, threshold)
    return c.selectExpr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, count)")


def _rates(tp: Column, fp: Column, fn: Column, tn: Column, rows: Column) -> list[Column]:
    return [ratio(tp + tn, rows).alias("accuracy"),
            ratio(tp, tp + fp).alias("precision"),
            ratio(tp, tp + fn).alias("recall"),
            ratio(2 * tp, 2 * tp + fp + fn).alias("f1")]


def classification_metrics(df: DataFrame, label: str = "label", score: str = "Prob",
                           threshold: float = 0.5, group: Sequence[str] = ()) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1; a zero denominator gives 0."""
    c = confusion_counts(df, label, score, threshold, group)
    tp, fp, fn, tn, rows = (F.col(x) for x in ("tp", "fp", "fn", "tn", "rows"))
    extra = [F.col("rows")] if group else []
    return c.select(*group, *extra, *_rates(tp, fp, fn, tn, rows))


def classification_report(df: DataFrame, label: str = "label", score: str = "Prob",
                          threshold: float = 0.5) -> DataFrame:
    """Per class precision, recall, F1 and support; then accuracy, macro and weighted means."""
    c = confusion_counts(df, label, score, threshold)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "rows"))
    p1, r1, f1 = ratio(tp, tp + fp), ratio(tp, tp + fn), ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0, f0 = ratio(tn, tn + fn), ratio(tn, tn + fp), ratio(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = ratio(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))

    def w(a, b):
        return ratio(a * s0 + b * s1, n)

    rows = F.array(
        row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", w(p0, p1), w(r0, r1), w(f0, f1), n))
    return c.select(F.inline(rows))


def score_counts(df: DataFrame, label: str = "label", score: str = "Prob",
                 group: Sequence[str] = ()) -> DataFrame:
    """One row per distinct score (per group): label-1 rows ``pos`` and label-0 rows ``neg``."""
    y = F.col(label)
    rows = keep_where(df, F.col(score).isNotNull(), [*group, label, score])
    return (rows.groupBy(*group, F.col(score).alias("threshold"))
            .agg(F.count(F.when(y == 1, 1)).alias("pos"), F.count(F.when(y == 0, 1)).alias("neg")))


def threshold_table(df: DataFrame, label: str = "label", score: str = "Prob",
                    group: Sequence[str] = ()) -> DataFrame:
    """TP, FP, FN, TN at every distinct score t, counting score >= t as positive."""
    counts = score_counts(df, label, score, group)
    acc = sums_above(counts, group, "threshold", ["pos", "neg"])
    tp = F.col("pos_above") + F.col("pos")
    fp = F.col("neg_above") + F.col("neg")
    return acc.select(*group, "threshold", "pos", "neg",
                      tp.cast("long").alias("tp"), fp.cast("long").alias("fp"),
                      (F.col("pos_total") - tp).cast("long").alias("fn"),
                      (F.col("neg_total") - fp).cast("long").alias("tn"))


def _origin(df: DataFrame, threshold_type, names_values: list[tuple[str, float]],
            group: Sequence[str] = ()) -> DataFrame:
    base = df.select(*group).distinct() if group else df.sparkSession.range(1)
    return base.select(*group, F.lit(None).cast(threshold_type).alias("threshold"),
                       *[F.lit(v).cast("double").alias(n) for n, v in names_values])


def roc_curve(df: DataFrame, label: str = "label", score: str = "Prob") -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, plus the origin with a null threshold."""
    t = threshold_table(df, label, score)
    pts = t.select("threshold",
                   ratio_or_null(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr"),
                   ratio_or_null(F.col("tp"), F.col("tp") + F.col("fn")).alias("tpr"))
    return pts.unionByName(_origin(df, T.DoubleType(), [("fpr", 0.0), ("tpr", 0.0)]))


def pr_curve(df: DataFrame, label: str = "label", score: str = "Prob") -> DataFrame:
    """(threshold, precision, recall) at every distinct score, plus recall 0 at precision 1."""
    t = threshold_table(df, label, score)
    pts = t.select("threshold",
                   ratio_or_null(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                   ratio_or_null(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))
    return pts.unionByName(_origin(df, T.DoubleType(), [("precision", 1.0), ("recall", 0.0)]))


def ranking_metrics(df: DataFrame, label: str = "label", score: str = "Prob",
                    group: Sequence[str] = (), with_log_loss: bool = False) -> DataFrame:
    """ROC AUC (ties count half) and average precision, per group when given.

    AUC = sum over scores t of neg(t) * (pos above t + pos(t) / 2) / (P * N);
    AP = sum over t of pos(t) * precision(t) / P.  Null when a needed class
    is absent.  With ``with_log_loss`` the score is a probability and the
    mean cross-entropy comes from the same per-score counts, so the rows are
    read once for all three.
    """
    counts = score_counts(df, label, score, group)
    acc = sums_above(counts, group, "threshold", ["pos", "neg"])
    tp = F.col("pos_above") + F.col("pos")
    fp = F.col("neg_above") + F.col("neg")
    auc_num = F.sum(F.col("neg") * (F.col("pos_above") + F.col("pos") / 2.0))
    ap_num = F.sum(F.col("pos") * ratio(tp, tp + fp))
    P = F.max("pos_total")
    N = F.max("neg_total")
    aggs = [ratio_or_null(auc_num, P.cast("double") * N.cast("double")).alias("roc_auc"), ratio_or_null(ap_num, P).alias("average_precision")]
    if with_log_loss:
        t = F.col("threshold")
        ce = F.col("pos") * cross_entropy(F.lit(1), t) + F.col("neg") * cross_entropy(F.lit(0), t)
        aggs.append(ratio_or_null(F.sum(ce), F.sum(F.col("pos") + F.col("neg"))).alias("log_loss"))
    out = acc.groupBy(*group).agg(*aggs) if group else acc.agg(*aggs)
    return out


def roc_auc(df: DataFrame, label: str = "label", score: str = "Prob") -> DataFrame:
    return ranking_metrics(df, label, score).select("roc_auc")


def average_precision(df: DataFrame, label: str = "label", score: str = "Prob") -> DataFrame:
    return ranking_metrics(df, label, score).select("average_precision")


def log_loss(df: DataFrame, label: str = "label", prob: str = "Prob",
             group: Sequence[str] = ()) -> DataFrame:
    """Mean binary cross-entropy with probabilities clipped to [1e-15, 1 - 1e-15]."""
    agg = F.avg(cross_entropy(F.col(label), F.col(prob))).alias("log_loss")
    return df.groupBy(*group).agg(agg) if group else df.agg(agg)


def hard_label_ranking_metrics(df: DataFrame, label: str = "label", score: str = "Prob",
                               threshold: float = 0.5) -> DataFrame:
    """ROC AUC and average precision of the 0/1 predictions instead of the scores."""
    hard = df.select(F.col(label).alias("label"), predicted(score, threshold).cast("double").alias("hard"))
    return ranking_metrics(hard, "label", "hard")


def binned_roc_auc(df: DataFrame, label: str = "label", prob: str = "Prob",
                   bins: int = 1 << 24) -> DataFrame:
    """ROC AUC over probabilities rounded down to ``bins`` equal bins of [0, 1].

    The ranking then runs over at most ``bins`` distinct values whatever the
    table size; only pairs of different scores inside one bin (width 6e-8 by
    default) are counted as ties, which moves the area by far less than 0.1%.
    """
    b = F.least(F.floor(F.col(prob) * bins), F.lit(bins - 1)).cast("double")
    return roc_auc(df.select(F.col(label).alias("label"), b.alias("bin")), "label", "bin")


def quality_gate(df: DataFrame, label: str = "label", score: str = "Prob", threshold: float = 0.5,
                 min_recall: float = GATE_RECALL, min_accuracy: float = GATE_ACCURACY,
                 min_precision: float = GATE_PRECISION) -> DataFrame:
    """Release decision: recall, accuracy and precision must all exceed their bounds, strictly."""
    m = classification_metrics(df, label, score, threshold)
    return m.select(
        "accuracy", "precision", "recall",
        (F.col("recall") > min_recall).alias("recall_ok"),
        (F.col("accuracy") > min_accuracy).alias("accuracy_ok"),
        (F.col("precision") > min_precision).alias("precision_ok"),
        ((F.col("recall") > min_recall) & (F.col("accuracy") > min_accuracy)
         & (F.col("precision") > min_precision)).alias("passed"))
