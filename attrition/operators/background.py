"""SHAP values that compare a row with a table of background rows.

The game: a set of inputs is worth the model's mean log-odds over the
background rows once those inputs are taken from the explained row.  At a leaf
only one thing about a row matters: which of the path's inputs satisfy their
splits.  So the background rows are counted per leaf and such pattern, in one
pass over them that passes on a few numbers per leaf.  From the counts follows
what each pattern of an explained row gives each input, and explaining a row
is a look-up per leaf.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.functions.trees import TreeModel
from attrition.operators.explain import LeafPath, leaf_paths


def _patterns(x: np.ndarray, leaf: LeafPath) -> np.ndarray:
    """Per row, one bit for each input on the leaf's path: whether it satisfies all its splits there."""
    out = np.zeros(len(x), np.int64)
    for j, feature in enumerate(leaf.features):
        column, fits = x[:, feature], np.ones(len(x), bool)
        for threshold, left in zip(*leaf.splits[j]):
            fits &= (column <= threshold) if left else ~(column <= threshold)
        out |= fits.astype(np.int64) << j
    return out


def pattern_counts(background: DataFrame, paths: Sequence[LeafPath], feature_names: Sequence[str]) -> DataFrame:
    """(leaf, pattern, rows) over the background rows; a task passes on each pattern of a leaf once."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [np.zeros(1 << len(leaf.features), np.int64) for leaf in paths]
        for batch in batches:
            x = batch.to_numpy(np.float64)
            for leaf, counts in zip(paths, found):
                counts += np.bincount(_patterns(x, leaf), minlength=len(counts))
        for i, counts in enumerate(found):
            pattern = np.flatnonzero(counts)
            yield pd.DataFrame({"leaf": i, "pattern": pattern, "rows": counts[pattern]})

    inputs = background.select(*[F.col(f"`{c}`").cast("double") for c in feature_names])
    return inputs.mapInPandas(count, "leaf long, pattern long, rows long").groupBy("leaf", "pattern").agg(F.sum("rows").alias("rows"))


def leaf_table(leaf: LeafPath, shares: dict[int, float]) -> np.ndarray:
    """What a row with each pattern gets for each input on the leaf's path; ``shares`` are those of the background's patterns.

    Inputs that only the row satisfies earn the leaf's value together, those
    that only the background row satisfies withhold it, and the others play no part.
    """
    d = len(leaf.features)
    own = np.arange(1 << d)
    bits = (own[:, None] >> np.arange(d)) & 1
    out = np.zeros((1 << d, d))
    fact = np.array([factorial(i) for i in range(d + 1)], float)
    for other, share in shares.items():
        theirs = (other >> np.arange(d)) & 1
        for_it, against = bits & (1 - theirs), (1 - bits) & theirs
        a, b = for_it.sum(axis=1), against.sum(axis=1)
        reached = ((own | other) == (1 << d) - 1) * leaf.value * share
        earned = reached * fact[np.maximum(a - 1, 0)] * fact[b] / fact[a + b]
        withheld = reached * fact[a] * fact[np.maximum(b - 1, 0)] / fact[a + b]
        out += for_it * earned[:, None] - against * withheld[:, None]
    return out


def explain_against(rows: DataFrame, features: str, background: DataFrame, model: TreeModel, feature_names: Sequence[str]) -> DataFrame:
    """``rows`` with base_value and shap, one value per input in the order of ``feature_names``.

    ``features`` is an array column of the inputs in that order; ``background``
    has a column per input.  base_value is the background's mean log-odds, and
    base_value plus the sum of shap is the row's.  Without background rows
    there are no rows.  What the driver and the tasks hold grows with the model alone: a
    number for each leaf and pattern of its path.
    """
    paths, m = leaf_paths(model, feature_names), len(feature_names)
    counts: list[dict[int, int]] = [{} for _ in paths]
    for leaf, pattern, n in pattern_counts(background, paths, feature_names).toLocalIterator():
        counts[leaf][pattern] = n
    total = sum(counts[0].values()) if counts else 0
    if not total:
        return rows.select("*", F.lit(0.0).alias("base_value"), F.array(F.lit(0.0)).alias("shap")).where("false")
    base = sum(leaf.value * own.get((1 << len(leaf.features)) - 1, 0) / total for leaf, own in zip(paths, counts))
    tables = [leaf_table(leaf, {p: n / total for p, n in own.items()}) for leaf, own in zip(paths, counts)]

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array(batch[features].tolist(), np.float64).reshape(len(batch), m)
            phi = np.zeros((len(x), m))
            for leaf, table in zip(paths, tables):
                phi[:, list(leaf.features)] += table[_patterns(x, leaf)]
            yield batch.assign(base_value=base, shap=list(phi))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInPandas(explain, f"{fields}, base_value double, shap array<double>")
