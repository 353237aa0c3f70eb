"""Tree Shapley values against the hand-worked tree and brute-force enumeration."""

import itertools
import math
import random

import numpy as np
import pytest

from dropsignal.operators.treeshap import MANY_ROWS, forest_shap, leaves_of_tree, pad, tree_base_value, tree_shap, tree_shap_of_many


def hand_tree():
    # x0 <= 0.5 -> leaf p 0.1 cover 50; else x1 <= 0.5 -> 0.4 cover 30, else 0.9 cover 20.
    return {
        0: {"left": 1, "right": 2, "feature": 0, "threshold": 0.5, "stats": [65.0, 35.0]},
        1: {"left": -1, "right": -1, "feature": -1, "threshold": 0.0, "stats": [45.0, 5.0]},
        2: {"left": 3, "right": 4, "feature": 1, "threshold": 0.5, "stats": [20.0, 30.0]},
        3: {"left": -1, "right": -1, "feature": -1, "threshold": 0.0, "stats": [18.0, 12.0]},
        4: {"left": -1, "right": -1, "feature": -1, "threshold": 0.0, "stats": [2.0, 18.0]},
    }


def test_hand_worked_tree():
    tree = leaves_of_tree(hand_tree())
    assert tree_base_value(tree) == pytest.approx(0.35)
    phi, pred = tree_shap(tree, np.array([[1.0, 1.0]]), 2)
    assert pred[0] == pytest.approx(0.9)
    assert phi[0] == pytest.approx([0.325, 0.225])


def random_tree(rng, n_features, depth):
    nodes = {}
    counter = itertools.count()

    def grow(level, n0, n1):
        nid = next(counter)
        if level == depth or n0 + n1 < 4 or rng.random() < 0.2:
            nodes[nid] = {"left": -1, "right": -1, "feature": -1, "threshold": 0.0, "stats": [n0, n1]}
            return nid
        nodes[nid] = None
        f = rng.randrange(n_features)
        thr = rng.choice([-1.0, 0.0, 0.5, 1.0])
        l0, l1 = rng.uniform(0.1, n0 - 0.1), rng.uniform(0.1, n1 - 0.1)
        left = grow(level + 1, l0, l1)
        right = grow(level + 1, n0 - l0, n1 - l1)
        nodes[nid] = {"left": left, "right": right, "feature": f, "threshold": thr, "stats": [n0, n1]}
        return nid

    grow(0, 60.0, 40.0)
    return nodes


def expected_given(nodes, x, known, nid=0):
    n = nodes[nid]
    if n["left"] < 0:
        return n["stats"][1] / sum(n["stats"])
    f = n["feature"]
    if f in known:
        return expected_given(nodes, x, known, n["left"] if x[f] <= n["threshold"] else n["right"])
    total = sum(n["stats"])
    return sum(sum(nodes[c]["stats"]) / total * expected_given(nodes, x, known, c) for c in (n["left"], n["right"]))


def brute_shap(nodes, x, n_features):
    phi = np.zeros(n_features)
    players = list(range(n_features))
    for i in players:
        others = [j for j in players if j != i]
        for k in range(len(others) + 1):
            for subset in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n_features - k - 1) / math.factorial(n_features)
                s = set(subset)
                phi[i] += w * (expected_given(nodes, x, s | {i}) - expected_given(nodes, x, s))
    return phi


@pytest.mark.parametrize("seed", range(6))
def test_matches_brute_force(seed):
    rng = random.Random(seed)
    n_features = 5
    nodes = random_tree(rng, n_features, depth=6)
    tree = pad(leaves_of_tree(nodes), 9)
    x = np.array([[rng.choice([-2.0, -0.5, 0.2, 0.7, 3.0]) for _ in range(n_features)] for _ in range(7)])
    phi, pred = tree_shap(tree, x, n_features)
    for r in range(x.shape[0]):
        assert phi[r] == pytest.approx(brute_shap(nodes, x[r], n_features), abs=1e-10)
        assert tree_base_value(tree) + phi[r].sum() == pytest.approx(pred[r], abs=1e-10)


def test_forest_adds_up_and_unused_feature_is_zero():
    rng = random.Random(7)
    trees = [leaves_of_tree(random_tree(rng, 3, depth=5)) for _ in range(4)]
    x = np.array([[0.3, -1.0, 2.0, 9.0], [1.5, 0.0, -3.0, -9.0]])
    phi, pred, base = forest_shap(trees, x, 4)
    assert np.allclose(base + phi.sum(axis=1), pred, atol=1e-12)
    assert np.all(phi[:, 3] == 0.0)


def test_looking_patterns_up_gives_the_same_values():
    rng = random.Random(11)
    trees = [pad(leaves_of_tree(random_tree(rng, 5, depth=6)), 9) for _ in range(3)]
    trees.append(leaves_of_tree({0: {"left": -1, "right": -1, "feature": -1, "threshold": 0.0, "stats": [1.0, 3.0]}}))
    x = np.array([[rng.choice([-2.0, -1.0, 0.0, 0.2, 0.5, 1.0, 3.0]) for _ in range(5)] for _ in range(400)])
    for tree in trees:
        for many, each in zip(tree_shap_of_many(tree, x, 5), tree_shap(tree, x, 5), strict=True):
            assert np.allclose(many, each, atol=1e-12)


def test_many_rows_cost_little_more_than_their_patterns():
    import time

    rng = random.Random(3)
    trees = [leaves_of_tree(random_tree(rng, 12, depth=9)) for _ in range(4)]
    x = np.random.default_rng(0).normal(size=(40 * MANY_ROWS, 12))
    start = time.process_time()
    few = [tree_shap(tree, x[:MANY_ROWS], 12)[0] for tree in trees]
    middle = time.process_time()
    phi, _, _ = forest_shap(trees, x, 12)
    assert time.process_time() - middle < 20 * (middle - start)
    assert np.allclose(phi[:MANY_ROWS], np.mean(few, axis=0), atol=1e-12)


def test_neighbouring_leaves_are_looked_up_together(monkeypatch):
    tree = leaves_of_tree(random_tree(random.Random(5), 8, depth=8))
    x = np.random.default_rng(2).integers(-4, 5, size=(20_000, 8)) / 2
    lookups = []
    take = np.take
    monkeypatch.setattr(np, "take", lambda a, i, **kw: lookups.append(np.size(i)) or take(a, i, **kw))
    phi, pred = tree_shap_of_many(tree, x, 8)
    steps = int(((tree.lo > -np.inf) | (tree.hi < np.inf)).sum())
    assert lookups.count(len(x)) < steps / 2
    few_phi, few_pred = tree_shap(tree, x[:300], 8)
    assert np.allclose(phi[:300], few_phi, atol=1e-12) and np.allclose(pred[:300], few_pred, atol=1e-12)
