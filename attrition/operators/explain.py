"""SHAP explanations of tree-table models, and the global importance built on them.

Path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018): per tree, the
value of a set S of known features follows the row down the branches of
features in S and averages both branches of the others, weighted by node
cover.  That value is a sum over leaves of the leaf value times a product
over the distinct features on the leaf's path: ``o_f`` (1 when the row
satisfies every split of f on the path, else 0) for known features, ``z_f``
(the product of the path's cover ratios at f's splits) for the others.
Shapley values are linear in the game, so each leaf is a small game over
its path features, solved exactly with the elementary symmetric polynomials
of the ``o`` and ``z``.

The work runs in ``mapInPandas`` over the feature rows: Spark partitions the
rows, and each Arrow batch is explained with vectorised NumPy.  Only the
model travels with the task, and its size is bounded by the model loader.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
import math
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.functions.trees import TreeModel


@dataclass(frozen=True)
class LeafPath:
    """One leaf: its value and, per distinct path feature, its splits and cover ratio."""

    value: float
    features: tuple[int, ...]
    # Per feature: (thresholds, goes_left flags) of its splits on the path.
    splits: tuple[tuple[tuple[float, ...], tuple[bool, ...]], ...]
    zeros: tuple[float, ...]


def leaf_paths(model: TreeModel, feature_names: Sequence[str]) -> list[LeafPath]:
    """Every leaf of every tree with its path decomposed by feature."""
    index = {name: i for i, name in enumerate(feature_names)}
    out: list[LeafPath] = []
    for t in model.tree_ids:
        tree = model.trees[t]
        stack = [(0, [])]
        while stack:
            nid, path = stack.pop()
            # A missing child, or a walk longer than the tree (a cycle), reaches no leaf.
            if nid is None or nid not in tree or len(path) > len(tree):
                continue
            node = tree[nid]
            if node.is_leaf:
                per: dict[int, list] = {}
                for fidx, thr, left, ratio in path:
                    entry = per.setdefault(fidx, [[], [], 1.0])
                    entry[0].append(thr)
                    entry[1].append(left)
                    entry[2] *= ratio
                feats = tuple(per)
                out.append(LeafPath(
                    float(node.value if node.value is not None else 0.0), feats,
                    tuple((tuple(per[f][0]), tuple(per[f][1])) for f in feats),
                    tuple(per[f][2] for f in feats)))
                continue
            if node.feature not in index:
                raise ValueError(f"model splits on {node.feature}, which is not an input")
            fidx = index[node.feature]
            cover = float(node.cover) if node.cover else 0.0
            # A null threshold sends every row right, as in scoring.
            thr = float(node.threshold) if node.threshold is not None else -math.inf
            for child, left in ((node.left, True), (node.right, False)):
                c = tree.get(child) if child is not None else None
                ratio = (float(c.cover) / cover) if (c is not None and cover > 0) else 0.0
                stack.append((child, path + [(fidx, thr, left, ratio)]))
    return out


def _weights(d: int) -> np.ndarray:
    """Shapley weights k! (d - k - 1)! / d! for coalitions of size k = 0 .. d - 1."""
    return np.array([factorial(k) * factorial(d - k - 1) / factorial(d) for k in range(d)])


def shap_matrix(x: np.ndarray, paths: Sequence[LeafPath]) -> np.ndarray:
    """SHAP values (rows x features) of the model in log-odds for a matrix of inputs."""
    n, m = x.shape
    phi = np.zeros((n, m))
    for leaf in paths:
        d = len(leaf.features)
        if d == 0 or leaf.value == 0.0:
            continue
        o = np.ones((n, d))
        for j, f in enumerate(leaf.features):
            col = x[:, f]
            ok = np.ones(n, dtype=bool)
            for thr, left in zip(*leaf.splits[j]):
                ok &= (col <= thr) if left else (col > thr)
            o[:, j] = ok
        z = np.asarray(leaf.zeros)
        w = _weights(d)
        for i in range(d):
            # Coefficients of prod over f != i of (z_f + o_f t), one row per input row.
            c = np.zeros((n, d))
            c[:, 0] = 1.0
            for j in range(d):
                if j == i:
                    continue
                shifted = np.zeros_like(c)
                shifted[:, 1:] = c[:, :-1] * o[:, j:j + 1]
                c = c * z[j] + shifted
            phi[:, leaf.features[i]] += leaf.value * (o[:, i] - z[i]) * (c @ w)
    return phi


def shap_values(df: DataFrame, model: TreeModel, feature_names: Sequence[str],
                key: str = "User_id", chosen: Sequence[str] | None = None) -> DataFrame:
    """Long-form SHAP values: one row per input row and model input (key, feature, value, shap).

    Inputs the model never splits on get 0.  Class-0 values are the negatives.
    With ``chosen`` only these inputs are returned.
    """
    names = list(feature_names)
    paths = leaf_paths(model, names)
    key_type = df.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, feature string, value double, shap double"
    kept = [i for i, name in enumerate(names) if chosen is None or name in chosen]
    kept_names = np.array([names[i] for i in kept], dtype=object)

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[names].to_numpy(dtype=np.float64)
            phi = shap_matrix(x, paths)
            yield pd.DataFrame({
                key: np.repeat(pdf[key].to_numpy(), len(kept)),
                "feature": np.tile(kept_names, len(x)),
                "value": x[:, kept].reshape(-1),
                "shap": phi[:, kept].reshape(-1),
            })

    cols = [F.col(key)] + [F.col(f"`{c}`").cast(T.DoubleType()) for c in names]
    return df.select(*cols).mapInPandas(explain, schema)


def shap_moments(df: DataFrame, model: TreeModel, feature_names: Sequence[str]) -> DataFrame:
    """Sums over SHAP values, one row per model input and Arrow batch of ``df``.

    ``n`` and ``size`` count rows and add up |SHAP|.  The rest is over rows
    whose input isn't null: their number ``pairs``, means ``ms`` and ``mv`` of
    SHAP and input, sums of squared and multiplied deviations from these means
    (``ss``, ``vv``, ``sv``), and the least and greatest of both.
    """
    names = list(feature_names)
    paths = leaf_paths(model, names)
    columns = ["size", "ms", "mv", "ss", "vv", "sv", "least_s", "most_s", "least_v", "most_v"]

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            v = pdf.to_numpy(dtype=np.float64)
            s = shap_matrix(v, paths)
            known = ~np.isnan(v)
            pairs = known.sum(axis=0)
            ms, mv = (np.where(known, x, 0).sum(axis=0) / np.maximum(pairs, 1) for x in (s, v))
            ds, dv = np.where(known, s - ms, 0), np.where(known, v - mv, 0)
            ends = [f(np.where(known, x, empty), axis=0) for x in (s, v) for f, empty in ((np.min, np.inf), (np.max, -np.inf))]
            sums = [np.abs(s).sum(axis=0), ms, mv, (ds * ds).sum(axis=0), (dv * dv).sum(axis=0), (ds * dv).sum(axis=0), *ends]
            yield pd.DataFrame({"feature": names, "n": len(v), "pairs": pairs} | dict(zip(columns, sums)))

    schema = "feature string, n long, pairs long, " + ", ".join(f"{c} double" for c in columns)
    return df.select(*[F.col(f"`{c}`").cast(T.DoubleType()) for c in names]).mapInPandas(moments, schema)


def global_importance(moments: DataFrame) -> DataFrame:
    """Per class and feature, from ``shap_moments``: mean |SHAP| and the Pearson correlation of SHAP with the value.

    The correlation is null when either side is constant.  Class 0 has the
    same importance and the negated correlation.
    """
    pairs = F.sum("pairs")

    def deviations(within: str, a: str, b: str) -> Column:
        between = F.sum(F.col("pairs") * F.col(a) * F.col(b)) - F.sum(F.col("pairs") * F.col(a)) * F.sum(F.col("pairs") * F.col(b)) / pairs
        return F.sum(within) + between

    varied = (F.max("most_s") > F.min("least_s")) & (F.max("most_v") > F.min("least_v"))
    spread = F.greatest(deviations("ss", "ms", "ms") * deviations("vv", "mv", "mv"), F.lit(0.0))
    corr = F.when(varied, F.try_divide(deviations("sv", "ms", "mv"), F.sqrt(spread)))
    one = moments.groupBy("feature").agg((F.sum("size") / F.sum("n")).alias("importance"), corr.alias("correlation"))
    classes = F.explode(F.array(F.lit(1), F.lit(0))).alias("class_label")
    return (one.select(classes, "feature", "importance", "correlation")
            .withColumn("correlation", F.when(F.col("class_label") == 1, F.col("correlation")).otherwise(-F.col("correlation"))))


def top_features(importance: DataFrame, k: int = 10, class_label: int = 1) -> DataFrame:
    """The ``k`` most important features of one class, ties by name, ranked from 1."""
    rows = (importance.where(F.col("class_label") == class_label)
            .orderBy(F.desc("importance"), F.asc("feature")).limit(k))
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return rows.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def summary_points(shap: DataFrame, top: DataFrame, key: str = "User_id") -> DataFrame:
    """SHAP rows of the top features with their rank: the data of a SHAP summary plot."""
    return (shap.join(F.broadcast(top.select("feature", "rank")), on="feature")
            .select(key, "feature", "rank", "value", "shap"))
