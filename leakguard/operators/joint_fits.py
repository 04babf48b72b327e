"""Held-out results of many parameter settings at once, on blocks of rows.

Rows are dealt into random blocks of bounded size. In every block each setting
is fitted on the block's training rows of a fold and judged on its held-out
rows, and Spark adds up the counts of all blocks. So every row is used, no fitted
model has to travel, and the work grows in proportion to the rows; a model sees at
most one block, which is plenty to rank settings.

Settings of one model share what they have in common: one forest gives all
smaller and shallower ones, one boosted model all smaller numbers of rounds, one
list of neighbours every number of them and both ways to weight their votes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakguard.operators.prepare import PreparationFit
from leakguard.operators.trees import bin_features, boosted_margins, forest_votes

BLOCK_ROWS = 20_000
LANDMARKS = 200
REACH = 5.0
NETWORK_STEPS = 150


@dataclass
class Preparation:
    """What turns raw features into scaled ones, best feature first."""

    positions: np.ndarray
    medians: np.ndarray
    centers: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, fit: PreparationFit, k: int) -> Preparation:
        chosen = fit.selected(k)
        columns = ([fit.medians[p] for p in chosen], [fit.center(p) for p in chosen], [fit.scale(p) for p in chosen])
        return cls(np.array(chosen, int), *(np.array(c, float) for c in columns))

    def apply(self, features: np.ndarray) -> np.ndarray:
        x = features[:, self.positions]
        return (np.where(np.isnan(x), self.medians, x) - self.centers) / self.scales


@dataclass
class Task:
    """Settings of one model to judge on one fold. ``level`` says which of a row's fold numbers counts."""

    level: int
    fold: int
    model: str
    settings: list[dict]
    wanted: list[int]  # which of the settings to report
    first: int  # number of the first setting
    seed: int


Sums = tuple[float, np.ndarray, np.ndarray]


def linear_sums(Z: np.ndarray, sign: np.ndarray, weight: np.ndarray, w: np.ndarray, hinge: bool) -> Sums:
    """Loss, gradient and curvature of weights ``w`` (intercept last), summed over rows: squared hinge or logistic loss."""
    Z = np.column_stack([Z, np.ones(len(Z))])
    margin = sign * (Z @ w)
    if hinge:
        short = np.maximum(0, 1 - margin)
        loss, slope, bend = short**2, -2 * short, 2.0 * (margin < 1)
    else:
        p = 1 / (1 + np.exp(np.clip(margin, -500, 500)))
        loss, slope, bend = np.logaddexp(0, -margin), -p, p * (1 - p)
    return float(weight @ loss), Z.T @ (weight * slope * sign), (Z * (weight * bend)[:, None]).T @ Z


def newton(size: int, C: float, sums: Callable[[np.ndarray], Sums]) -> np.ndarray:
    """Weights that minimise half their squared length (without the intercept) plus ``C`` times the summed loss."""
    ridge = np.ones(size)
    ridge[-1] = 1e-8
    w, step, best = np.zeros(size), np.zeros(size), math.inf
    for _ in range(40):
        loss, slope, bend = sums(w - step)
        total = 0.5 * ridge @ (w - step) ** 2 + C * loss
        if total > best:
            step = step / 2
            if np.abs(step).max() < 1e-9:
                break
            continue
        w, done, best = w - step, total > best - 1e-7 * abs(best), total
        if done:
            break
        step = np.linalg.solve(C * bend + np.diag(ridge), ridge * w + C * slope)
    return w


def fit_linear(Z: np.ndarray, sign: np.ndarray, weight: np.ndarray, C: float, hinge: bool) -> np.ndarray:
    """:func:`newton` for rows at hand."""
    return newton(Z.shape[1] + 1, C, lambda w: linear_sums(Z, sign, weight, w, hinge))


def landmark_features(X: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Coordinates whose inner products approximate the Gaussian kernel, exactly so between landmarks.

    Values more than ``REACH`` from the centre count as ``REACH``; else one wild
    cell would leave a row without any similar one.
    """
    X, landmarks = np.clip(X, -REACH, REACH), np.clip(landmarks, -REACH, REACH)

    def kernel(A: np.ndarray) -> np.ndarray:
        squares = (A**2).sum(1)[:, None] + (landmarks**2).sum(1) - 2 * A @ landmarks.T
        return np.exp(-gamma * np.maximum(squares, 0))

    values, vectors = np.linalg.eigh(kernel(landmarks))
    kept = values > 1e-8 * values[-1]
    return kernel(X) @ (vectors[:, kept] / np.sqrt(values[kept]))


def _network(X: np.ndarray, label: np.ndarray, train: np.ndarray, hidden: str, rng: np.random.Generator) -> np.ndarray:
    """Log-odds of all rows under a small sigmoid network trained by Adam on the training rows."""
    sizes = [X.shape[1], *map(int, hidden.split("_")), 1]
    layers = [rng.normal(0, math.sqrt(2 / (a + b)), (a + 1, b)) for a, b in zip(sizes, sizes[1:])]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in layers]

    def forward(Z: np.ndarray) -> list[np.ndarray]:
        out = [Z]
        for i, w in enumerate(layers):
            Z = Z @ w[:-1] + w[-1]
            if i + 1 < len(layers):
                Z = 1 / (1 + np.exp(-np.clip(Z, -50, 50)))
            out.append(Z)
        return out

    own, target = X[train], label[train]
    for step in range(1, NETWORK_STEPS + 1):
        outs = forward(own)
        delta = (1 / (1 + np.exp(-np.clip(outs[-1], -50, 50))) - target[:, None]) / len(own)
        for i in range(len(layers) - 1, -1, -1):
            slope = np.vstack([outs[i].T @ delta, delta.sum(0)])
            if i:
                delta = delta @ layers[i][:-1].T * outs[i] * (1 - outs[i])
            first, second = moments[i]
            first += 0.1 * (slope - first)
            second += 0.001 * (slope**2 - second)
            layers[i] = layers[i] - 0.03 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return forward(X)[-1][:, 0]


def _neighbour_votes(X: np.ndarray, label: np.ndarray, train: np.ndarray, settings: list[dict], wanted: list[int]) -> dict[int, np.ndarray]:
    """Class-1 share of the neighbours' votes; all settings have the same features and metric."""
    known, metric = np.flatnonzero(train), settings[0]["p"]
    most = min(len(known), max(s["n_neighbors"] for s in settings))
    out = {i: np.zeros(len(X)) for i in wanted}
    rows = np.flatnonzero(~train)
    for part in np.array_split(rows, max(1, len(rows) * len(known) // 4_000_000)):
        far = np.zeros((len(part), len(known)))
        for column in X.T:
            gap = column[part, None] - column[known]
            far += np.abs(gap) if metric == 1 else gap * gap
        near = np.argsort(far, 1, kind="stable")[:, :most]
        far, votes = np.take_along_axis(far, near, 1), label[known][near]
        far = far if metric == 1 else np.sqrt(far)
        for i in wanted:
            k = min(most, settings[i]["n_neighbors"])
            weight = np.ones((len(part), k))
            if settings[i]["weights"] == "distance":
                same = far[:, :k] == 0
                weight = np.where(same.any(1)[:, None], same, 1 / np.where(same, 1, far[:, :k]))
            out[i][part] = (weight * votes[:, :k]).sum(1) / weight.sum(1)
    return out


def _predicted(task: Task, scaled: np.ndarray, label: np.ndarray, train: np.ndarray) -> dict[int, np.ndarray]:
    """Whether each wanted setting, fitted on the training rows, takes each row for class 1."""
    settings, share = task.settings, label[train].mean() if train.any() else 0.0
    if share in (0.0, 1.0):
        return {i: np.full(len(label), share == 1) for i in task.wanted}
    weight = np.where(label == 1, 0.5 / share, 0.5 / (1 - share)) * train
    sign = 2 * label - 1
    k = [min(s["mrmr_k"], scaled.shape[1]) for s in settings]
    shared = np.random.default_rng(task.seed)
    if task.model == "LR":
        fits = {i: fit_linear(scaled[train, : k[i]], sign[train], weight[train], settings[i]["C"], False) for i in task.wanted}
        return {i: scaled[:, : k[i]] @ w[:-1] + w[-1] >= 0 for i, w in fits.items()}
    if task.model == "MLP":
        return {i: _network(scaled[:, : k[i]], label, train, settings[i]["hidden_layer_sizes"], np.random.default_rng(task.seed + i)) >= 0 for i in task.wanted}
    X = scaled[:, : k[0]]
    if task.model == "SVM":
        known = np.flatnonzero(train)
        Z = landmark_features(X, X[shared.choice(known, min(LANDMARKS, len(known)), replace=False)], settings[0]["gamma"])
        fits = {i: fit_linear(Z[train], sign[train], weight[train], settings[i]["C"], True) for i in task.wanted}
        return {i: Z @ w[:-1] + w[-1] >= 0 for i, w in fits.items()}
    if task.model == "KNN":
        return {i: p >= 0.5 for i, p in _neighbour_votes(X, label, train, settings, task.wanted).items()}
    binned, _ = bin_features(X, train)
    if task.model == "GB":
        own = settings[0]
        rounds = [s["n_estimators"] for s in settings]
        margins = boosted_margins(binned, label, train, rounds, shared, own["learning_rate"], own["max_depth"], own["subsample"])
        return {i: margins[i] >= 0 for i in task.wanted}
    tries = {None: k[0], "sqrt": int(math.sqrt(k[0])), "log2": int(math.log2(k[0]))}[settings[0]["max_features"]]
    sizes = [(s["n_estimators"], s["max_depth"]) for s in settings]
    votes = forest_votes(binned, label, weight, sizes, shared, settings[0]["min_samples_leaf"], max(1, tries), task.model == "ET")
    return {i: votes[i] >= 0.5 for i in task.wanted}


def held_out_counts(rows: DataFrame, preparations: dict[tuple[int, int], Preparation], tasks: list[Task], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Counts of held-out predictions: ``level, fold, model, trial_no, tp, fp, tn, fn``.

    ``rows`` has ``row_id``, ``label`` (0 or 1), ``features`` (null where missing) and
    ``folds``, one fold number for each level; rows with 0 take no part in a level.
    A block without held-out rows of a fold adds nothing to it.
    """
    spark = rows.sparkSession
    blocks = max(1, math.ceil(rows.count() / block_rows))
    # Few blocks are copied so that the tasks of each can run side by side; many blocks keep the cluster busy by themselves.
    copies = max(1, min(len(tasks), 4 * spark.sparkContext.defaultParallelism // blocks))
    block = F.pmod(F.xxhash64("row_id", F.lit(17)), F.lit(blocks)).alias("block")
    dealt = rows.select(block, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("part"), "row_id", "label", "features", "folds")

    def judge(table: pa.Table) -> pa.Table:
        table = table.sort_by("row_id").combine_chunks()

        def matrix(name: str) -> np.ndarray:
            cells = table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return cells.reshape(len(table), -1)

        features, folds = matrix("features").astype(float), matrix("folds")
        label = table["label"].to_numpy().astype(float)
        out = []
        for task in tasks[table["part"][0].as_py() :: copies]:
            own = folds[:, task.level] > 0
            held = folds[own, task.level] == task.fold
            scaled = preparations[task.level, task.fold].apply(features[own])
            truth = label[own][held] == 1
            for i, positive in _predicted(task, scaled, label[own], ~held).items() if held.any() else ():
                said = positive[held]
                counts = [int((a & b).sum()) for a, b in ((truth, said), (~truth, said), (~truth, ~said), (truth, ~said))]
                out.append((task.level, task.fold, task.model, task.first + i, *counts))
        return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in out], schema)

    kinds = [pa.int32(), pa.int32(), pa.string(), pa.int32(), *[pa.int64()] * 4]
    schema = pa.schema(list(zip(["level", "fold", "model", "trial_no", "tp", "fp", "tn", "fn"], kinds)))
    counts = dealt.repartition(blocks * copies, "block", "part").groupBy("block", "part").applyInArrow(
        judge, "level int, fold int, model string, trial_no int, tp long, fp long, tn long, fn long"
    )
    return counts.groupBy("level", "fold", "model", "trial_no").agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "tn", "fn")])
