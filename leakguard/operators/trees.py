"""Decision trees grown level by level on one block of rows, many trees at a time.

Features are cut into bins, and a split is found from sums per bin. A tree fits
``g / h`` in every leaf: with ``g = weight * label`` and ``h = weight`` this is
the class-1 share and splits are those of the Gini impurity; with the gradient
and curvature of the log-loss it is a step of boosting. Rows of weight 0 don't
count in any sum but move down the tree, so they are scored as it grows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.linalg import DenseVector, Vectors

BINS = 32
#: Cells (tree, row and tried feature) that are looked at together.
CELLS = 2_000_000


def bin_features(X: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin numbers of all rows and the upper edges of the bins, which are quantiles of the ``known`` rows."""
    edges = np.quantile(X[known], np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower")
    binned = np.stack([np.searchsorted(edges[:, j], X[:, j]) for j in range(X.shape[1])], 1)
    return binned.astype(np.uint8), edges


def grow_trees(
    binned: np.ndarray,
    g: np.ndarray,
    h: np.ndarray,
    rng: np.random.Generator,
    max_depth: int,
    min_leaf: int = 1,
    tries: int | None = None,
    random_cuts: bool = False,
    seen: Callable[[int, np.ndarray], None] | None = None,
) -> dict[str, np.ndarray]:
    """Grow one tree per row of ``g`` and ``h`` (trees x rows).

    ``tries`` features are drawn for every node; ``random_cuts`` draws one cut
    for each of them instead of looking for the best. ``seen(depth, values)`` is
    called after every level with the value that each tree gives each row so far.

    Returns the nodes of all trees: ``tree, left, feature, cut, value, gain``; the right
    child follows the left one, and ``left`` is -1 in leaves.
    """
    trees, n = h.shape
    d = binned.shape[1]
    tries = d if tries is None else max(1, min(tries, d))
    tree, row = np.repeat(np.arange(trees), n), np.tile(np.arange(n), trees)
    node, owner = tree.copy(), np.arange(trees)
    values = np.zeros((trees, n))
    levels, first = [], 0
    for depth in range(max_depth + 1):
        size = len(owner)
        gr, hr = g[tree, row], h[tree, row]
        G, H = (np.bincount(node, x, size) for x in (gr, hr))
        value = np.divide(G, H, out=np.zeros(size), where=H > 0)
        values[tree, row] = value[node]
        if seen:
            seen(depth, values)
        feature, cut, left = np.full(size, -1), np.zeros(size, np.int64), np.full(size, -1)
        gained = np.zeros(size)
        levels.append((owner, left, feature, cut, value, gained))
        if depth == max_depth:
            break
        tried = np.argsort(rng.random((size, d)), 1)[:, :tries] if tries < d else np.broadcast_to(np.arange(d), (size, d))
        counted = hr > 0
        at = (node[counted, None] * tries + np.arange(tries)) * BINS + binned[row[counted, None], tried[node[counted]]]
        shape = (size, tries, BINS)
        sums = [np.bincount(at.ravel(), w, size * tries * BINS).reshape(shape).cumsum(2) for w in (None, *(np.repeat(x[counted], tries) for x in (gr, hr)))]
        count, GL, HL = sums
        total = count[:, :, -1:]
        GR, HR = G[:, None, None] - GL, H[:, None, None] - HL
        fits = (count >= min_leaf) & (total - count >= min_leaf) & (HL > 0) & (HR > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(fits, GL**2 / HL + GR**2 / HR - (G * value)[:, None, None], -1.0)
        if random_cuts:
            low, high = (count > 0).argmax(2), (count == total).argmax(2)
            drawn = (low + rng.random(low.shape) * (high - low)).astype(np.int64)
            best = np.take_along_axis(gain, drawn[:, :, None], 2)[:, :, 0]
        else:
            drawn, best = gain.argmax(2), gain.max(2)
        which = best.argmax(1)
        every = np.arange(size)
        split = best[every, which] > 1e-12
        if not split.any():
            break
        feature[split], cut[split] = tried[every, which][split], drawn[every, which][split]
        gained[split] = best[every, which][split]
        first += size
        left[split] = first + 2 * np.arange(split.sum())
        stays = split[node]
        tree, row, node = tree[stays], row[stays], node[stays]
        right = binned[row, feature[node]] > cut[node]
        node = left[node] - first + right
        owner = np.repeat(owner[split], 2)
    return dict(zip(("tree", "left", "feature", "cut", "value", "gain"), map(np.concatenate, zip(*levels))))


@dataclass
class Forest:
    """Fitted trees as node arrays ``left, right, feat, thr, value, gain``; a row goes left where ``x <= thr``."""

    trees: list[dict]
    n_features: int

    @property
    def featureImportances(self) -> DenseVector:
        """Share of each feature in the impurity decrease, averaged over the trees."""
        total = np.zeros(self.n_features)
        for tree in self.trees:
            own = np.bincount(tree["feat"][tree["left"] >= 0], tree["gain"][tree["left"] >= 0], self.n_features)
            total += own / own.sum() if own.sum() > 0 else 0
        return Vectors.dense(total / total.sum() if total.sum() > 0 else total)

    def predict(self, X: np.ndarray) -> np.ndarray:
        """Mean value of the leaves that each row reaches."""
        out = np.zeros(len(X))
        for tree in self.trees:
            node = np.zeros(len(X), np.int64)
            while (inner := tree["left"][node] >= 0).any():
                at = node[inner]
                node[inner] = np.where(X[inner, tree["feat"][at]] <= tree["thr"][at], tree["left"][at], tree["right"][at])
            out += tree["value"][node]
        return out / len(self.trees)


def single_trees(nodes: dict[str, np.ndarray], edges: np.ndarray) -> list[dict]:
    """Node arrays of each tree by itself, with thresholds in place of bins."""
    out = []
    for own in np.split(np.argsort(nodes["tree"], kind="stable"), np.cumsum(np.bincount(nodes["tree"]))[:-1]):
        left, feat = nodes["left"][own], nodes["feature"][own]
        place = np.where(left >= 0, np.searchsorted(own, left), -1)
        thr = np.where(left >= 0, edges[nodes["cut"][own], feat], 0.0)
        out.append({"left": place, "right": np.where(left >= 0, place + 1, -1), "feat": feat, "thr": thr, "value": nodes["value"][own], "gain": nodes["gain"][own]})
    return out


def forest_votes(
    binned: np.ndarray,
    label: np.ndarray,
    weight: np.ndarray,
    wanted: list[tuple[int, int]],
    rng: np.random.Generator,
    min_leaf: int,
    tries: int,
    randomized: bool,
) -> np.ndarray:
    """Mean class-1 shares of every row for several forests ``(trees, depth)``, all cut out of one forest.

    Trees of a ``randomized`` forest see all rows and draw their cuts; others see bootstrap samples.
    """
    votes = np.zeros((len(wanted), len(label)))
    trees = max(t for t, _ in wanted)
    step = max(1, CELLS // (len(label) * tries))
    for start in range(0, trees, step):
        size = min(step, trees - start)
        known = np.flatnonzero(weight > 0)
        drawn = np.ones((size, len(label)))
        if not randomized:
            drawn = np.stack([np.bincount(rng.choice(known, len(known)), minlength=len(label)) for _ in range(size)])
        latest: dict[int, np.ndarray] = {}

        def keep(depth: int, values: np.ndarray, start=start, latest=latest) -> None:
            for i, (count, deepest) in enumerate(wanted):
                if depth <= deepest:
                    latest[i] = values[: max(0, count - start)].sum(0)

        h = drawn * weight
        grow_trees(binned, h * label, h, rng, max(d for _, d in wanted), min_leaf, tries, randomized, keep)
        for i, sums in latest.items():
            votes[i] += sums
    return votes / np.array([t for t, _ in wanted])[:, None]


def boosted_margins(
    binned: np.ndarray, label: np.ndarray, known: np.ndarray, rounds: list[int], rng: np.random.Generator, rate: float, max_depth: int, subsample: float
) -> np.ndarray:
    """Log-odds of every row after each number of boosting ``rounds``, from one boosted model."""
    share = np.clip(label[known].mean(), 1e-6, 1 - 1e-6)
    margin = np.full(len(label), np.log(share / (1 - share)))
    out = np.zeros((len(rounds), len(label)))
    for done in range(1, max(rounds) + 1):
        p = np.clip(1 / (1 + np.exp(-margin)), 1e-6, 1 - 1e-6)
        used = known & (rng.random(len(label)) < subsample)
        step: list[np.ndarray] = []
        grow_trees(binned, ((label - p) * used)[None], (p * (1 - p) * used)[None], rng, max_depth, seen=lambda _, v, step=step: step.append(v[0].copy()))
        margin = margin + rate * np.clip(step[-1], -10, 10)
        out[[i for i, r in enumerate(rounds) if r == done]] = margin
    return out
