"""Path-dependent tree Shapley values for a saved MLlib random forest.

Each tree is read from the model's saved node table and turned into one record per
leaf: the leaf's class-1 share ``v``, and for every distinct feature split on the
way to it, the interval of values that follows the path (``lo < x <= hi``) and the
product ``z`` of cover fractions of its splits. For a row, let ``o_j`` be 1 when the
row's value of feature j lies in that interval. The leaf's share of the expected
output given a feature set S is ``v * prod_{j in S} o_j * prod_{j not in S} z_j``;
its exact Shapley value for feature i is

    v * (o_i - z_i) * integral_0^1 prod_{j != i} (z_j (1 - t) + o_j t) dt,

(the Beta-integral form of the Shapley weights). The integrand is a polynomial of
degree below the path length, so Gauss-Legendre quadrature with half as many nodes
is exact. Summed over leaves and averaged over trees this is the path-dependent
tree explainer's answer (cover-weighted, no background data), vectorised over an
Arrow batch of rows. Padding a path with a feature that has ``z = o = 1`` adds a
null player, which changes no value, so all paths share one padded width.

A leaf's values depend on a row only through its ``o``, one of ``2^(path length)``
patterns. With many rows, the values are therefore worked out once for each pattern and
looked up for each row. Neighbouring leaves share most of their path, so their values are
summed up in one table first and looked up together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


# From this number of rows on, looking patterns up is faster than working each row out.
MANY_ROWS = 256
# These bound the tables in memory: at most 64 x 12 x 2^12 values (25 MB).
LEAVES_AT_ONCE = 64
MAX_PATTERN_BITS = 12
# Entries of a table that neighbouring leaves share. It must stay in a core's cache, and
# making it must cost little beside looking up the rows.
SHARED_ENTRIES = 4096
ROWS_PER_ENTRY = 8


@dataclass
class TreeLeaves:
    """Leaf records of one tree, paths padded to ``width`` features."""

    value: np.ndarray  # (L,) class-1 share of the leaf
    cover: np.ndarray  # (L,) cover fraction of the leaf (cover / root cover)
    feature: np.ndarray  # (L, W) feature index per path slot
    lo: np.ndarray  # (L, W) lower bound, exclusive
    hi: np.ndarray  # (L, W) upper bound, inclusive
    zero: np.ndarray  # (L, W) product of cover fractions


def leaves_of_tree(nodes: dict[int, dict], width: int | None = None) -> TreeLeaves:
    """Leaf records of one tree from its nodes keyed by node id (root is 0).

    A node holds ``left``, ``right`` (-1 for a leaf), ``feature``, ``threshold``
    and ``stats`` (weighted class counts). Cover is the weighted count.
    """
    records = []
    root_cover = float(sum(nodes[0]["stats"]))
    stack = [(0, {})]
    while stack:
        nid, path = stack.pop()
        node = nodes[nid]
        cover = float(sum(node["stats"]))
        if node["left"] < 0:
            share = node["stats"][1] / cover if cover > 0 and len(node["stats"]) > 1 else 0.0
            records.append((share, cover / root_cover if root_cover > 0 else 0.0, path))
            continue
        f, thr = node["feature"], node["threshold"]
        for child, is_left in ((node["left"], True), (node["right"], False)):
            c = nodes[child]
            frac = float(sum(c["stats"])) / cover if cover > 0 else 0.0
            lo, hi, z = path.get(f, (-np.inf, np.inf, 1.0))
            lo, hi = (lo, min(hi, thr)) if is_left else (max(lo, thr), hi)
            new_path = dict(path)
            new_path[f] = (lo, hi, z * frac)
            stack.append((child, new_path))
    w = width or max(1, max(len(p) for _, _, p in records))
    n = len(records)
    value = np.zeros(n)
    covers = np.zeros(n)
    feature = np.zeros((n, w), dtype=np.int64)
    lo = np.full((n, w), -np.inf)
    hi = np.full((n, w), np.inf)
    zero = np.ones((n, w))
    for i, (v, c, path) in enumerate(records):
        value[i], covers[i] = v, c
        for k, (f, (a, b, z)) in enumerate(sorted(path.items())):
            feature[i, k], lo[i, k], hi[i, k], zero[i, k] = f, a, b, z
    return TreeLeaves(value, covers, feature, lo, hi, zero)


def pad(tree: TreeLeaves, width: int) -> TreeLeaves:
    """The same leaves with paths padded to ``width`` slots of null players."""
    cur = tree.feature.shape[1]
    if cur >= width:
        return tree
    extra = width - cur
    n = tree.value.shape[0]
    return TreeLeaves(
        tree.value,
        tree.cover,
        np.concatenate([tree.feature, np.zeros((n, extra), dtype=np.int64)], axis=1),
        np.concatenate([tree.lo, np.full((n, extra), -np.inf)], axis=1),
        np.concatenate([tree.hi, np.full((n, extra), np.inf)], axis=1),
        np.concatenate([tree.zero, np.ones((n, extra))], axis=1),
    )


def tree_base_value(tree: TreeLeaves) -> float:
    """Cover-weighted mean of the leaves' class-1 shares."""
    return float(np.dot(tree.value, tree.cover))


def _quadrature(width: int) -> tuple[np.ndarray, np.ndarray]:
    q = width // 2 + 1
    x, w = np.polynomial.legendre.leggauss(q)
    return (x + 1) / 2, w / 2


def tree_shap(tree: TreeLeaves, x: np.ndarray, n_features: int, max_cells: int = 4_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Shapley values (B, n_features) and predictions (B,) of one tree for rows ``x``."""
    b = x.shape[0]
    n_leaves, width = tree.feature.shape
    t, wq = _quadrature(width)
    phi = np.zeros((b, n_features))
    pred = np.zeros(b)
    step = max(1, max_cells // max(1, n_leaves * width * len(t)))
    flat_feature = tree.feature.reshape(-1)
    # Sums each (leaf, slot) contribution into its feature column.
    to_feature = np.zeros((flat_feature.shape[0], n_features))
    to_feature[np.arange(flat_feature.shape[0]), flat_feature] = 1.0
    for s in range(0, b, step):
        xb = x[s : s + step]
        xv = xb[:, tree.feature]  # (b, L, W)
        one = ((xv > tree.lo) & (xv <= tree.hi)).astype(np.float64)
        # Prediction: the one leaf whose every slot is satisfied.
        reached = one.prod(axis=2)
        pred[s : s + step] = reached @ tree.value
        z = tree.zero[None, :, :, None]
        g = z * (1 - t) + one[..., None] * t  # (b, L, W, Q)
        ones = np.ones_like(g[:, :, :1, :])
        prefix = np.cumprod(np.concatenate([ones, g[:, :, :-1, :]], axis=2), axis=2)
        suffix = np.cumprod(np.concatenate([ones, g[:, :, :0:-1, :]], axis=2), axis=2)[:, :, ::-1, :]
        integral = (prefix * suffix) @ wq  # (b, L, W)
        contrib = tree.value[None, :, None] * (one - tree.zero[None]) * integral
        phi[s : s + step] = contrib.reshape(contrib.shape[0], -1) @ to_feature
    return phi, pred


def pattern_values(value: np.ndarray, zero: np.ndarray) -> np.ndarray:
    """Shapley values (L, K, 2^K) of leaves with K features each, for every pattern.

    Bit j of a pattern is ``o_j``. With ``o_i = 0``, the factor ``-z_i`` and the integral
    without feature i give ``- integral prod_j (...) / (1 - t) dt``, the same for each such i.
    """
    k = zero.shape[1]
    t, wq = _quadrature(k)
    product = np.broadcast_to(value[:, None, None], (len(value), len(t), 1))
    for z in zero.T:
        off = (z[:, None] * (1 - t))[:, :, None]
        product = np.concatenate([product * off, product * (off + t[:, None])], axis=2)
    z = zero[:, :, None]
    met = ((1 - z) * wq / (z * (1 - t) + t)) @ product
    unmet = -(wq / (1 - t)) @ product
    bits = (np.arange(1 << k) >> np.arange(k)[:, None]) & 1 == 1
    return np.where(bits, met, unmet[:, None])


def neighbours(paths: list[dict[int, set[int]]], entries: int) -> Iterator[tuple[int, int, dict[int, set[int]]]]:
    """Runs of consecutive leaves whose shared table has at most ``entries`` entries: first
    leaf, end, and for each feature the bounds that tell its values apart.

    Each leaf's path gives its features' bounds."""
    start, bounds = 0, {}
    for leaf, path in enumerate(paths):
        wider = bounds | {f: bounds[f] | cuts if f in bounds else cuts for f, cuts in path.items()}
        if leaf > start and (leaf % LEAVES_AT_ONCE == 0 or math.prod([len(cuts) + 1 for cuts in wider.values()]) > entries):
            yield start, leaf, bounds
            start, wider = leaf, path
        bounds = wider
    yield start, len(paths), bounds


def tree_shap_of_many(tree: TreeLeaves, x: np.ndarray, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """The same as :func:`tree_shap`, by looking up what each row meets at the leaves."""
    b, n_leaves = x.shape[0], len(tree.value)
    phi, pred = np.zeros((n_features, b)), np.zeros(b)
    # Only the place of a value among the tree's thresholds matters.
    used = (tree.lo > -np.inf) | (tree.hi < np.inf)
    low, high = np.zeros(used.shape, dtype=np.int64), np.zeros(used.shape, dtype=np.int64)
    codes, ends = {}, {}
    for f in np.unique(tree.feature[used]).tolist():
        mine = used & (tree.feature == f)
        cuts = np.unique(np.concatenate([tree.lo[mine], tree.hi[mine]]))
        low[mine], high[mine] = np.searchsorted(cuts, tree.lo[mine]), np.searchsorted(cuts, tree.hi[mine])
        codes[f] = np.searchsorted(cuts, x[:, f]).astype(np.min_scalar_type(len(cuts)))
        ends[f] = int(codes[f].min()), int(codes[f].max())
    # Per leaf: feature, and the codes between which a value follows the path.
    steps = [
        list(zip(tree.feature[i, at].tolist(), low[i, at].tolist(), high[i, at].tolist(), strict=True))
        for i, at in enumerate(map(np.flatnonzero, used))
    ]
    paths = [{f: {c for c in pair if ends[f][0] <= c < ends[f][1]} for f, *pair in path} for path in steps]
    lengths = used.sum(axis=1)
    found, values = np.empty(b), {}
    for start, end, bounds in neighbours(paths, min(SHARED_ENTRIES, b // ROWS_PER_ENTRY)):
        if start % LEAVES_AT_ONCE == 0:
            values = {}
            block = np.arange(start, min(start + LEAVES_AT_ONCE, n_leaves))
            for k in np.unique(lengths[block]):
                some = block[lengths[block] == k]
                values |= zip(some.tolist(), pattern_values(tree.value[some], tree.zero[some][used[some]].reshape(len(some), k)), strict=True)
        # A row's place in the table has one digit for each feature: how many bounds are
        # below its value. The largest code with each digit stands for all of them.
        digits = {f: [*sorted(cuts), ends[f][1]] for f, cuts in bounds.items()}
        stride = math.prod([len(d) for d in digits.values()])
        table = np.zeros((len(digits) + 1, stride))
        place = np.zeros(b, dtype=np.min_scalar_type(stride))
        for f, codes_of_digits in digits.items():
            stride //= len(codes_of_digits)
            for c in codes_of_digits[:-1]:
                place += (codes[f] > c) * place.dtype.type(stride)
        row_of = {f: i for i, f in enumerate(digits)}
        for leaf in range(start, end):
            bits = {f: [(lo < d <= hi) << j for d in digits[f]] for j, (f, lo, hi) in enumerate(steps[leaf])}
            pattern = np.zeros(1, dtype=np.intp)
            for f, d in digits.items():
                pattern = np.add.outer(pattern, bits[f]).reshape(-1) if f in bits else np.repeat(pattern, len(d))
            table[[row_of[f] for f in bits]] += np.take(values[leaf], pattern, axis=1)
            table[-1] += tree.value[leaf] * (pattern == (1 << len(bits)) - 1)
        place = place.astype(np.intp)
        for total, column in zip([*(phi[f] for f in digits), pred], table, strict=True):
            np.take(column, place, out=found, mode="clip")
            total += found
    return phi.T, pred


def forest_shap(trees: list[TreeLeaves], x: np.ndarray, n_features: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Mean over trees of Shapley values, predictions and base values."""
    phi = np.zeros((x.shape[0], n_features))
    pred = np.zeros(x.shape[0])
    base = 0.0
    for tree in trees:
        tables = x.shape[0] >= MANY_ROWS and tree.feature.shape[1] <= MAX_PATTERN_BITS
        p, y = (tree_shap_of_many if tables else tree_shap)(tree, x, n_features)
        phi += p
        pred += y
        base += tree_base_value(tree)
    k = max(1, len(trees))
    return phi / k, pred / k, base / k


def trees_from_node_rows(rows) -> list[TreeLeaves]:
    """Leaf records of every tree from saved node rows ``(treeID, nodeData)``."""
    by_tree: dict[int, dict[int, dict]] = {}
    for r in rows:
        nd = r["nodeData"]
        split = nd["split"]
        thr = split["leftCategoriesOrThreshold"]
        by_tree.setdefault(r["treeID"], {})[nd["id"]] = {
            "left": nd["leftChild"],
            "right": nd["rightChild"],
            "feature": split["featureIndex"],
            "threshold": float(thr[0]) if thr else 0.0,
            "stats": list(nd["impurityStats"]),
        }
    return [leaves_of_tree(by_tree[t]) for t in sorted(by_tree)]
