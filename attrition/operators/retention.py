"""Operators of retention work: usable call records, campaign gains, reasons for a score and outcomes of served scores."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.functions.columns import ratio_or_null
from attrition.functions.trees import TreeModel
from attrition.operators.explain import leaf_paths, shap_matrix
from attrition.operators.metrics import classification_metrics, ranking_metrics, score_counts
from attrition.operators.ordered import sums_above


def call_quality(call_types: Sequence[str]) -> tuple[Column, Column]:
    """The listed spelling of a call's type (null if it is none of ``call_types``), and why the call is unusable (null if it isn't)."""
    plain = F.lower(F.trim("Call_type"))
    listed = F.coalesce(*[F.when(plain == name.lower(), F.lit(name)) for name in call_types])
    duration = F.col("Duration")
    unusable = duration.isNull() | F.isnan(duration) | (duration < 0) | (duration == float("inf"))
    return listed, F.when(listed.isNull(), F.lit("call_type")).when(unusable, F.lit("duration"))


def clean_calls(calls: DataFrame, call_types: Sequence[str]) -> DataFrame:
    """One row per Call_id, the call type in its listed spelling, and ``reject_reason``.

    The row loaded last counts; ties go to the smallest values of the other
    columns, nulls last.  A minimum over an ordering struct is aggregated
    before the shuffle.  reject_reason is null for usable calls, else
    'call_type' (none of ``call_types``) or 'duration' (null, not finite or
    negative).
    """
    order = [(-F.unix_micros("Loaded_at")).alias("o")]
    for i, name in enumerate(("User_id", "Start_time", "Call_type", "Duration")):
        order += [F.col(name).isNull().alias(f"n{i}"), F.col(name)]
    kept = (calls.groupBy("Call_id").agg(F.min(F.struct(*order, "Loaded_at")).alias("r"))
            .select("Call_id", *[f"r.{c}" for c in calls.columns if c != "Call_id"]))
    listed, reason = call_quality(call_types)
    return (kept.withColumn("reject_reason", reason).withColumn("Call_type", F.coalesce(listed, "Call_type"))
            .select(*calls.columns, "reject_reason"))


def gain_table(scored: DataFrame, label: str = "label", score: str = "Prob") -> DataFrame:
    """Per tenth of the rows, highest scores first: churners reached, mean score, churn rate, lift and share captured.

    Rows of equal score share a tenth.  lift and captured are null when no
    row has label 1.
    """
    ranked = sums_above(score_counts(scored, label, score), [], "threshold", ["pos", "neg"])
    rows = F.col("pos") + F.col("neg")
    decile = F.expr("1 + 10 * (pos_above + neg_above) div (pos_total + neg_total)").cast("int")
    tenths = (ranked.groupBy(decile.alias("decile"))
              .agg(F.sum(rows).alias("subscribers"), F.sum("pos").alias("churned"), F.sum(F.col("threshold") * rows).alias("total"),
                   F.max("pos_total").alias("pos_total"), F.max(F.col("pos_total") + F.col("neg_total")).alias("n")))
    so_far = F.sum("churned").over(Window.orderBy("decile"))  # ten rows at most
    rate = F.col("churned") / F.col("subscribers")
    return tenths.select("decile", "subscribers", "churned", (F.col("total") / F.col("subscribers")).alias("mean_prob"),
                         rate.alias("churn_rate"), ratio_or_null(rate, F.col("pos_total") / F.col("n")).alias("lift"),
                         ratio_or_null(so_far, F.col("pos_total")).alias("captured"))


def score_reasons(df: DataFrame, model: TreeModel, feature_names: Sequence[str], keep: Sequence[str], k: int = 3) -> DataFrame:
    """Per input row, the ``k`` inputs with the highest positive SHAP values: ``keep``, rank, feature, value, shap.

    Values are compared after rounding to 9 decimals; ties go to the name
    first in byte order.  Only these rows leave Python, not one per input.
    """
    names = sorted(feature_names, key=lambda n: n.encode())
    paths = leaf_paths(model, names)
    schema = T.StructType([df.schema[c] for c in keep]).add("rank", "integer").add("feature", "string").add("value", "double").add("shap", "double")

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[names].to_numpy(dtype=np.float64)
            phi = shap_matrix(x, paths)
            order = np.argsort(np.where(phi > 0, -np.round(phi, 9), np.inf), axis=1, kind="stable")[:, :k]
            row, place = np.nonzero(np.take_along_axis(phi, order, axis=1) > 0)
            column = order[row, place]
            yield pdf[list(keep)].iloc[row].assign(rank=place + 1, feature=np.array(names, object)[column],
                                                   value=x[row, column], shap=phi[row, column])

    inputs = [F.col(f"`{c}`").cast("double").alias(c) for c in names]
    return df.select(*keep, *inputs).mapInPandas(explain, schema)


def outcome_labels(outcomes: DataFrame) -> DataFrame:
    """(request_id, label): 1 if any of a request's latest reports says exactly 'yes'."""
    left = F.coalesce(F.col("Churn") == "yes", F.lit(False)).cast("int")
    return outcomes.groupBy("request_id").agg(F.max(F.struct("reported_at", left.alias("label"))).alias("last")).select("request_id", "last.label")


def monthly_quality(served: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per UTC month of received_at: requests scored, those with a known outcome, and how well their scores came true.

    ``served`` has request_id, received_at and churn_prob, one row per
    request.  Metrics are 0, and roc_auc is null, for months without outcomes.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    rows = served.withColumn("month", F.trunc(day, "MM")).join(outcome_labels(outcomes), "request_id", "left")
    counts = rows.groupBy("month").agg(F.count(F.lit(1)).alias("scored"), F.count("label").alias("labelled"))
    known = rows.where("label is not null")
    rates = classification_metrics(known, "label", "churn_prob", group=["month"]).drop("rows")
    ranks = ranking_metrics(known, "label", "churn_prob", group=["month"]).select("month", "roc_auc")
    zero = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("accuracy", "precision", "recall", "f1")]
    return counts.join(rates, "month", "left").join(ranks, "month", "left").select("month", "scored", "labelled", *zero, "roc_auc")
