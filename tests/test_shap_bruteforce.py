"""TreeSHAP equals Shapley values computed from their definition, on random trees."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from attrition.functions.trees import Node, TreeModel
from attrition.operators.explain import leaf_paths, shap_matrix


def random_tree(rng, n_features, depth, first_id=0):
    nodes = {}
    counter = itertools.count(first_id)

    def grow(d, cover):
        nid = next(counter)
        if d == depth or cover < 4 or rng.random() < 0.2:
            nodes[nid] = Node(nid, None, None, None, None, float(rng.normal()), cover)
            return nid
        f = int(rng.integers(n_features))
        thr = float(rng.integers(0, 4)) + 0.5
        left_cover = int(rng.integers(1, cover))
        placeholder = Node(nid, f"f{f}", thr, None, None, None, cover)
        nodes[nid] = placeholder
        left = grow(d + 1, left_cover)
        right = grow(d + 1, cover - left_cover)
        nodes[nid] = Node(nid, f"f{f}", thr, left, right, None, cover)
        return nid

    grow(0, 1000)
    return nodes


def expected_value(tree, x, known):
    def walk(nid):
        n = tree[nid]
        if n.is_leaf:
            return n.value
        f = int(n.feature[1:])
        if f in known:
            return walk(n.left if x[f] <= n.threshold else n.right)
        lc, rc = tree[n.left].cover, tree[n.right].cover
        return (lc * walk(n.left) + rc * walk(n.right)) / n.cover
    return walk(0)


def brute_shap(trees, x, m):
    phi = np.zeros(m)
    for tree in trees:
        for i in range(m):
            others = [j for j in range(m) if j != i]
            for k in range(m):
                for s in itertools.combinations(others, k):
                    w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                    phi[i] += w * (expected_value(tree, x, set(s) | {i}) - expected_value(tree, x, set(s)))
    return phi


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_matches_definition(seed):
    rng = np.random.default_rng(seed)
    m = 4
    trees = [random_tree(rng, m, depth=4) for _ in range(3)]
    model = TreeModel(1, {i: t for i, t in enumerate(trees)})
    names = [f"f{j}" for j in range(m)]
    x = rng.integers(0, 5, size=(6, m)).astype(float)
    phi = shap_matrix(x, leaf_paths(model, names))
    for r in range(x.shape[0]):
        assert np.allclose(phi[r], brute_shap(trees, x[r], m), atol=1e-9)
