"""Boosted-tree models held as tree tables, compiled to column expressions.

A tree table has one row per node: ``tree``, ``node`` (0 is the root),
``feature``, ``threshold``, ``left``, ``right`` (a row goes left when its
feature value is <= threshold), ``value`` (leaf log-odds) and ``cover``
(training rows reaching the node).  Scoring compiles each tree into a nested
``CASE WHEN`` on the feature columns, so it runs inside whole-stage codegen
with no Python on the executors.  Only the model itself is brought to the
driver, which has to compile it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    node: int
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    value: float | None
    cover: int

    @property
    def is_leaf(self) -> bool:
        return self.feature is None


@dataclass
class TreeModel:
    """A boosted-tree model: trees of nodes keyed by node number."""

    model_id: int
    trees: dict[int, dict[int, Node]] = field(default_factory=dict)

    @property
    def tree_ids(self) -> list[int]:
        return sorted(self.trees)

    @property
    def n_trees(self) -> int:
        return len(self.trees)

    def features(self) -> set[str]:
        return {n.feature for t in self.trees.values() for n in t.values() if n.feature is not None}


def load_models(nodes: DataFrame, model_ids: list[int] | None = None) -> dict[int, TreeModel]:
    """Bring the listed models (all when ``model_ids`` is None) to the driver.

    Repeated node rows are copies and collapse.
    """
    src = nodes
    if model_ids is not None:
        src = src.where(F.col("model_id").isin([int(m) for m in model_ids]))
    src = src.dropDuplicates(["model_id", "tree", "node"])
    cols = ["model_id", "tree", "node", "feature", "threshold", "left", "right", "value", "cover"]
    rows = src.select(*cols).toLocalIterator()
    models: dict[int, TreeModel] = {}
    for r in rows:
        m = models.setdefault(int(r.model_id), TreeModel(int(r.model_id)))
        m.trees.setdefault(int(r.tree), {})[int(r.node)] = Node(
            int(r.node), r.feature, r.threshold, r.left, r.right, r.value,
            int(r.cover) if r.cover is not None else 0)
    return models


def load_model(nodes: DataFrame, model_id: int) -> TreeModel:
    models = load_models(nodes, [model_id])
    if model_id not in models:
        raise ValueError(f"model {model_id} is not in the tree table")
    return models[model_id]


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def tree_sql(tree: dict[int, Node], node_id: int | None = 0, depth: int = 0) -> str:
    """SQL text of the leaf value a row reaches in one tree, as nested CASE WHEN.

    Damaged trees stay scoreable: a node without a feature is a leaf, a
    null leaf value or a missing child contributes 0, and a null threshold
    (like a null input) sends the row right.  A walk longer than the tree's
    node count is a cycle and contributes 0.
    """
    if node_id is None or node_id not in tree or depth > len(tree):
        return "0.0D"
    node = tree[node_id]
    if node.is_leaf:
        return repr(float(node.value if node.value is not None else 0.0)) + "D"
    thr = "CAST(NULL AS DOUBLE)" if node.threshold is None else repr(float(node.threshold)) + "D"
    return (f"CASE WHEN {_quoted(node.feature)} <= {thr} "
            f"THEN {tree_sql(tree, node.left, depth + 1)} "
            f"ELSE {tree_sql(tree, node.right, depth + 1)} END")


def tree_sqls(model: TreeModel, first: int | None = None) -> list[str]:
    """One leaf-value expression per tree, in tree order; only the first ``first`` trees if given."""
    ids = model.tree_ids if first is None else model.tree_ids[:first]
    return [tree_sql(model.trees[t]) for t in ids]


# Trees are added in chunks of this many: each chunk left to right, then the chunk sums left to right.
SUM_CHUNK = 8


def margin_sql(model: TreeModel, first: int | None = None) -> str:
    """SQL text of the summed leaf values.

    Trees are summed in tree order within chunks of ``SUM_CHUNK``, then the
    chunk sums in order.  The shallow sum keeps each generated method small
    enough for the JIT compiler, several times faster than one long chain.
    """
    parts = [f"({p})" for p in tree_sqls(model, first)]
    if not parts:
        return "0.0D"
    chunks = ["(" + " + ".join(parts[i:i + SUM_CHUNK]) + ")" for i in range(0, len(parts), SUM_CHUNK)]
    return " + ".join(chunks)


def margin_column(model: TreeModel, first: int | None = None) -> Column:
    """Summed leaf values: the model's log-odds output.

    The model is handed to Spark as one SQL expression text, which the JVM
    parses in one call instead of one call per node.  Leaves are double
    literals, so sums keep double precision.
    """
    return F.expr(margin_sql(model, first))


def probability_column(model: TreeModel) -> Column:
    """Churn probability: the logistic function of the margin."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin_column(model)))


def with_running_margins(df: DataFrame, model: TreeModel) -> tuple[DataFrame, list[str]]:
    """Add one column per tree k holding the margin of the first k trees; return them in order.

    Running sums follow the scoring sum: the margin after k trees is the
    total of the chunks before k's chunk plus the trees of k's chunk up to k,
    so the last column equals the full margin exactly.  One projection per
    chunk carries the total forward; within a projection repeated trees are
    evaluated once (common subexpressions), so a row costs O(trees).
    """
    parts = [f"({p})" for p in tree_sqls(model)]
    names: list[str] = []
    carry: str | None = None
    out = df
    for start in range(0, len(parts), SUM_CHUNK):
        chunk = parts[start:start + SUM_CHUNK]
        cols = {}
        for i in range(len(chunk)):
            inner = "(" + " + ".join(chunk[:i + 1]) + ")"
            name = f"__running{start + i}"
            cols[name] = F.expr(inner if carry is None else f"`{carry}` + {inner}")
            names.append(name)
        out = out.withColumns(cols)
        carry = names[-1]
    return out, names
