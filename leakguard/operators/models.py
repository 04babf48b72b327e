"""Classifiers trained on prepared feature arrays, scoring rows as ``p`` and/or ``margin``.

All fits are distributed Spark jobs: MLlib for logistic regression, boosted
trees and the perceptron; Newton steps on features that approximate the
RBF kernel for the support vector machine; forests grown in blocks of rows; and a blocked exact nearest-neighbour search in which every task compares one block of query rows
with one block of training rows, so no task ever holds a whole table.

Every model takes a training frame ``row_id, label, features`` (plus ``w``
for weighted models) and returns a function that scores any frame with the
same columns. Randomness always comes from an explicit seed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from leakguard.operators.joint_fits import BLOCK_ROWS, LANDMARKS, landmark_features, linear_sums, newton
from leakguard.operators.trees import CELLS, Forest, bin_features, grow_trees, single_trees

MODELS = ("LR", "SVM", "RF", "ET", "GB", "KNN", "MLP")
WEIGHTED = ("LR", "SVM", "RF", "ET")
VEC = "_vec"


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights ``n / (2 * n_class)`` per label from the training rows."""
    counts = train.groupBy("label").agg(F.count("*").alias("n_rows"))
    total = counts.agg(F.sum("n_rows").alias("_n"))
    return counts.join(total).select(
        F.col("label").cast("int").alias("label"),
        "n_rows",
        (F.col("_n") / (2.0 * F.col("n_rows"))).alias("weight"),
    )


def with_class_weights(train: DataFrame) -> DataFrame:
    """Training rows with the balanced weight of their class in ``w`` (a two-row broadcast table)."""
    w = class_weights(train).select("label", F.col("weight").alias("w"))
    return train.join(F.broadcast(w), "label")


def _vectors(df: DataFrame) -> DataFrame:
    return df.withColumn(VEC, array_to_vector(F.col("features")))


def _positive(col: str) -> F.Column:
    return vector_to_array(F.col(col))[1]


Scorer = Callable[[DataFrame], DataFrame]


def _weight_sum(train: DataFrame) -> float:
    return float(train.agg(F.sum("w")).first()[0])


def fit_logistic_regression(train: DataFrame, C: float = 1.0, max_iter: int = 200) -> Scorer:
    """Weighted L2 logistic regression with intercept; penalty ``1 / C`` on the summed loss."""
    train = with_class_weights(train)
    lr = LogisticRegression(
        featuresCol=VEC,
        labelCol="label",
        weightCol="w",
        regParam=1.0 / (C * _weight_sum(train)),
        elasticNetParam=0.0,
        standardization=False,
        maxIter=max_iter,
        # Relative loss change at which L-BFGS stops; the problem is strictly convex.
        tol=1e-6,
    )
    model = lr.fit(_vectors(train))

    def score(df: DataFrame) -> DataFrame:
        out = model.transform(_vectors(df))
        margin = _positive("rawPrediction")
        return out.withColumn("margin", margin).withColumn("p", 1 / (1 + F.exp(-F.col("margin")))).drop(
            VEC, "rawPrediction", "probability", "prediction"
        )

    return score


def _mapped(features: F.Column, kind, fn: Callable[[np.ndarray], np.ndarray]) -> F.Column:
    """``fn`` of the stacked feature arrays of each Arrow batch."""

    @F.pandas_udf(kind)
    def apply(x: pd.Series) -> pd.Series:
        return pd.Series(list(fn(np.stack(x.to_numpy())))) if len(x) else pd.Series([], dtype=object)

    return apply(features)


def fit_rbf_svm(train: DataFrame, C: float = 1.0, gamma: float = 0.01, seed: int = 42, landmarks: int = LANDMARKS) -> Scorer:
    """Weighted soft-margin classifier (squared hinge loss) on features that approximate the Gaussian kernel.

    The features are similarities to ``landmarks`` training rows, so they lie
    where the data lies. Every Newton step is one pass over the rows, which
    return sums only. Returns a margin (positive means class 1); there is no
    probability.
    """
    train = with_class_weights(train).select("row_id", "label", "w", "features").persist()
    chosen = train.orderBy(F.xxhash64(F.lit(seed), "row_id"), "row_id").limit(landmarks).select("features").collect()
    marks = np.array([r["features"] for r in chosen], float)
    size = landmark_features(marks[:1], marks, gamma).shape[1] + 1

    def sums(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def add(batches):
            for pdf in batches:
                if len(pdf):
                    Z = landmark_features(np.stack(pdf["features"].to_numpy()), marks, gamma)
                    loss, slope, bend = linear_sums(Z, 2 * pdf["label"].to_numpy() - 1, pdf["w"].to_numpy(), w, True)
                    yield pd.DataFrame({"i": np.arange(size + 1), "part": [*bend, slope]}).assign(loss=[0.0] * size + [loss])

        parts = train.mapInPandas(add, "i int, part array<double>, loss double")
        rows = parts.groupBy("i").agg(Summarizer.sum(array_to_vector("part")).alias("part"), F.sum("loss").alias("loss")).orderBy("i").collect()
        table = np.array([r["part"].toArray() for r in rows])
        return rows[-1]["loss"], table[-1], table[:-1]

    weights = newton(size, C, sums)
    train.unpersist()

    def score(df: DataFrame) -> DataFrame:
        margin = _mapped(F.col("features"), DoubleType(), lambda X: landmark_features(X, marks, gamma) @ weights[:-1] + weights[-1])
        return df.withColumn("margin", margin).withColumn("p", F.lit(None).cast("double"))

    return score


def _tree_scorer(model, margin_scale: float | None = None) -> Scorer:
    def score(df: DataFrame) -> DataFrame:
        out = model.transform(_vectors(df))
        if margin_scale is None:
            out = out.withColumn("p", _positive("probability")).withColumn("margin", F.lit(None).cast("double"))
        else:
            out = out.withColumn("margin", margin_scale * _positive("rawPrediction")).withColumn(
                "p", 1 / (1 + F.exp(-F.col("margin")))
            )
        return out.drop(VEC, "rawPrediction", "probability", "prediction")

    score.model = model
    return score


def boosted_scorer(model: GBTClassificationModel) -> Scorer:
    """Scores of boosted trees. MLlib's raw score is half the log-odds, so ``margin`` doubles it."""
    return _tree_scorer(model, margin_scale=2.0)


def forest_scorer(forest: Forest) -> Scorer:
    """Scores of a forest of either kind."""

    def score(df: DataFrame) -> DataFrame:
        return df.withColumn("p", _mapped(F.col("features"), DoubleType(), forest.predict)).withColumn("margin", F.lit(None).cast("double"))

    score.model = forest
    return score


def _fit_forest(train: DataFrame, n_trees: int, max_depth: int, min_leaf: int, max_features: str, seed: int, randomized: bool) -> Scorer:
    """Class-weighted trees; ``p`` is the mean over trees of the leaf's class-1 share.

    Up to ``BLOCK_ROWS`` training rows, every tree has them all to draw from;
    beyond, rows are dealt into random blocks, each of which grows its share of
    the trees.
    """
    train = with_class_weights(train).select("row_id", "label", "w", "features")
    blocks = max(1, min(n_trees, math.ceil(train.count() / BLOCK_ROWS)))

    def grow(table: pa.Table) -> pa.Table:
        table = table.sort_by("row_id")
        block = table["block"][0].as_py()
        X = np.stack(table["features"].to_numpy())
        tries = {"sqrt": int(math.sqrt(X.shape[1])), "log2": int(math.log2(X.shape[1])), "all": X.shape[1]}[max_features]
        binned, edges = bin_features(X, np.ones(len(X), bool))
        weight, rng, out = table["w"].to_numpy(), np.random.default_rng([seed, block]), []
        left = n_trees // blocks + (block < n_trees % blocks)
        while left:
            size = min(left, max(1, CELLS // (len(X) * max(1, tries))))
            h = np.tile(weight, (size, 1))
            if not randomized:
                h *= rng.multinomial(len(X), np.full(len(X), 1 / len(X)), size)
            out += single_trees(grow_trees(binned, h * table["label"].to_numpy(), h, rng, max_depth, min_leaf, tries, randomized), edges)
            left -= size
        return pa.Table.from_pylist([{name: tree[name].tolist() for name in names} for tree in out])

    names = ["left", "right", "feat", "thr", "value", "gain"]
    kinds = "left array<long>, right array<long>, feat array<long>, thr array<double>, value array<double>, gain array<double>"
    dealt = train.withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "row_id"), F.lit(blocks)))
    found = dealt.groupBy("block").applyInArrow(grow, kinds).collect()
    trees = [{name: np.array(row[name]) for name in names} | {"tree": i} for i, row in enumerate(found)]
    return forest_scorer(Forest(trees, len(train.first()["features"])))


def fit_random_forest(
    train: DataFrame, n_trees: int = 200, max_depth: int = 8, min_leaf: int = 2, max_features: str = "sqrt", seed: int = 42
) -> Scorer:
    """Bagged trees: each sees a bootstrap sample and takes the best cut of the features that a node tries."""
    return _fit_forest(train, n_trees, max_depth, min_leaf, max_features, seed, randomized=False)


def fit_randomized_trees(
    train: DataFrame, n_trees: int = 200, max_depth: int = 8, min_leaf: int = 2, max_features: str = "sqrt", seed: int = 42
) -> Scorer:
    """Trees without bootstrap: a node draws one cut for each feature that it tries and keeps the best of them."""
    return _fit_forest(train, n_trees, max_depth, min_leaf, max_features, seed, randomized=True)


def fit_gradient_boosting(
    train: DataFrame, n_trees: int = 100, learning_rate: float = 0.1, max_depth: int = 3, subsample: float = 0.8, seed: int = 42
) -> Scorer:
    """Unweighted stochastic gradient-boosted trees for log-loss."""
    gb = GBTClassifier(
        featuresCol=VEC,
        labelCol="label",
        maxIter=n_trees,
        stepSize=learning_rate,
        maxDepth=max_depth,
        subsamplingRate=subsample,
        seed=seed,
    )
    return boosted_scorer(gb.fit(_vectors(train)))


def parse_hidden_layers(text: str) -> list[int]:
    """Hidden layer sizes written as ``64_32``."""
    return [int(v) for v in str(text).split("_") if v]


def fit_mlp(train: DataFrame, hidden: str = "64_32", seed: int = 42, max_iter: int = 200) -> Scorer:
    """Feed-forward network with sigmoid hidden layers and a two-way softmax output."""
    dim = len(train.select("features").first()[0])
    mlp = MultilayerPerceptronClassifier(
        featuresCol=VEC, labelCol="label", layers=[dim, *parse_hidden_layers(hidden), 2], seed=seed, maxIter=max_iter
    )
    return _tree_scorer(mlp.fit(_vectors(train)))


# ----- exact k nearest neighbours --------------------------------------------------------------

KNN_BLOCK_ROWS = 4096
#: A row is copied for every block of the other side, so beyond this many blocks they grow instead, up to ``KNN_MOST_ROWS`` rows.
KNN_BLOCKS = 8
KNN_MOST_ROWS = 131_072
#: Query and training rows whose distances a task holds at a time, few enough for the processor's cache.
KNN_QUERY_ROWS = 64
KNN_TRAIN_ROWS = 4096
#: Training rows of which one distance stands for all when the k-th smallest is bounded.
KNN_RUN = 64


def _rounded(d: np.ndarray) -> np.ndarray:
    """Distances rounded to 9 significant digits, so near-equal distances tie and fall back to row_id."""
    out = np.zeros_like(d)
    pos = d > 0
    mag = np.floor(np.log10(d[pos]))
    out[pos] = np.round(d[pos] / 10**mag, 8) * 10**mag
    return out


def _distances(Q: np.ndarray, T: np.ndarray, k: int, metric: int, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query and training row numbers and exact distances of all pairs that may be among the ``k`` nearest.

    ``limit`` bounds each query row's k-th nearest (squared, unless ``metric`` is 1); it is lowered to what ``T`` shows.
    """
    if metric == 1:
        far = np.zeros((len(Q), len(T)))
        for q, t in zip(Q.T, T.T):
            far += np.abs(q[:, None] - t)
        slack = 0.0
    else:
        # Squares from inner products are fast but inexact: pairs within the rounding error stay in.
        sizes = (Q * Q).sum(1)[:, None] + (T * T).sum(1)
        far = sizes - 2 * Q @ T.T
        slack = 1e-14 * (Q.shape[1] + 4) * sizes
    if len(T) >= k:
        upper = far + slack
        if (runs := len(T) // KNN_RUN) > k:
            # The k-th smallest of the least distances of runs is no smaller than that of all.
            upper = upper[:, : runs * KNN_RUN].reshape(len(Q), KNN_RUN, runs).min(1)
        np.minimum(limit, np.partition(upper, k - 1, 1)[:, k - 1], out=limit)
    q, t = np.nonzero(far - slack <= (np.maximum(limit, 0) * (1 + 1e-8))[:, None])
    gaps = Q[q] - T[t]
    return q, t, np.abs(gaps).sum(1) if metric == 1 else np.sqrt((gaps * gaps).sum(1))


def _block_neighbours(k: int, metric: int):
    def run(key, train: pd.DataFrame, query: pd.DataFrame) -> pd.DataFrame:
        cols = ["q_row_id", "t_row_id", "t_label", "dist", "dkey"]
        if len(train) == 0 or len(query) == 0:
            return pd.DataFrame({c: [] for c in cols})
        T, ids, labels = np.stack(train["features"].to_numpy()), train["row_id"].to_numpy(), train["label"].to_numpy()
        out = []
        for start in range(0, len(query), KNN_QUERY_ROWS):
            part = query.iloc[start : start + KNN_QUERY_ROWS]
            Q, limit, found = np.stack(part["q_features"].to_numpy()), np.full(len(part), np.inf), []
            for first in range(0, len(T), KNN_TRAIN_ROWS):
                q, t, dist = _distances(Q, T[first : first + KNN_TRAIN_ROWS], min(k, len(T)), metric, limit)
                found.append((q, t + first, dist))
            q, t, dist = map(np.concatenate, zip(*found))
            key = _rounded(dist)
            order = np.lexsort((ids[t], key, q))
            place = np.arange(len(order)) - np.searchsorted(q[order], q[order])
            order = order[place < k]
            t = t[order]
            out.append(pd.DataFrame(dict(zip(cols, (part["q_row_id"].to_numpy()[q[order]], ids[t], labels[t], dist[order], key[order])))))
        return pd.concat(out, ignore_index=True)

    return run


def _knn_blocks(rows: int) -> int:
    """Blocks that a side of so many rows is cut into."""
    size = min(max(KNN_BLOCK_ROWS, math.ceil(rows / KNN_BLOCKS)), KNN_MOST_ROWS)
    return max(1, math.ceil(rows / size))


def knn_classify(
    train: DataFrame, query: DataFrame, k: int = 5, metric: int = 2, weights: str = "uniform"
) -> DataFrame:
    """Exact k-nearest-neighbour vote of every query row against all training rows.

    Both sides are cut into blocks of about ``KNN_MOST_ROWS`` rows at most; each
    (query block, training block) pair is one task that keeps its own k best,
    and the candidates of all training blocks are merged per query row. Equal
    distances (to 9 significant digits) go to the lower training row_id.
    Returns ``row_id, p, pred, nearest_row_id`` per query row.
    """
    bt, bq = _knn_blocks(train.count()), _knn_blocks(query.count())
    t = train.select("row_id", "label", "features", F.pmod(F.xxhash64("row_id"), F.lit(bt)).cast("int").alias("tb"))
    t = t.withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(bq - 1))))
    q = query.select(
        F.col("row_id").alias("q_row_id"),
        F.col("features").alias("q_features"),
        F.pmod(F.xxhash64("row_id"), F.lit(bq)).cast("int").alias("qb"),
    )
    q = q.withColumn("tb", F.explode(F.sequence(F.lit(0), F.lit(bt - 1))))
    cand = (
        t.groupBy("qb", "tb")
        .cogroup(q.groupBy("qb", "tb"))
        .applyInPandas(
            _block_neighbours(k, metric),
            "q_row_id long, t_row_id long, t_label int, dist double, dkey double",
        )
    )
    best = cand.groupBy("q_row_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("dkey", "t_row_id", "t_label", "dist"))), 1, k).alias("nn")
    )
    if weights == "distance":
        zero = F.filter("nn", lambda s: s["dist"] == 0)
        w_all = F.aggregate("nn", F.lit(0.0), lambda a, s: a + 1 / s["dist"])
        w_pos = F.aggregate("nn", F.lit(0.0), lambda a, s: a + F.when(s["t_label"] == 1, 1 / s["dist"]).otherwise(0.0))
        z_pos = F.size(F.filter(zero, lambda s: s["t_label"] == 1))
        p = F.when(F.size(zero) > 0, z_pos / F.size(zero)).otherwise(w_pos / w_all)
    else:
        p = F.size(F.filter("nn", lambda s: s["t_label"] == 1)) / F.size("nn")
    return best.select(
        F.col("q_row_id").alias("row_id"),
        p.cast("double").alias("p"),
        (p > 0.5).cast("int").alias("pred"),
        F.col("nn")[0]["t_row_id"].alias("nearest_row_id"),
    )


def fit_model(name: str, train: DataFrame, params: dict | None = None, seed: int = 42) -> Scorer:
    """Fit one of the study's models by name with its parameters (defaults when absent)."""
    params = dict(params or {})
    params.pop("mrmr_k", None)
    if name == "LR":
        return fit_logistic_regression(train, C=float(params.get("C", 1.0)))
    if name == "SVM":
        return fit_rbf_svm(train, C=float(params.get("C", 1.0)), gamma=float(params.get("gamma", 0.01)), seed=seed)
    if name in ("RF", "ET"):
        fit = fit_random_forest if name == "RF" else fit_randomized_trees
        mf = params.get("max_features", "sqrt")
        return fit(
            train,
            n_trees=int(params.get("n_estimators", 200)),
            max_depth=int(params.get("max_depth", 8)),
            min_leaf=int(params.get("min_samples_leaf", 2)),
            max_features="all" if mf is None else str(mf),
            seed=seed,
        )
    if name == "GB":
        return fit_gradient_boosting(
            train,
            n_trees=int(params.get("n_estimators", 100)),
            learning_rate=float(params.get("learning_rate", 0.1)),
            max_depth=int(params.get("max_depth", 3)),
            subsample=float(params.get("subsample", 0.8)),
            seed=seed,
        )
    if name == "MLP":
        return fit_mlp(train, hidden=str(params.get("hidden_layer_sizes", "64_32")), seed=seed)
    if name == "KNN":
        k = int(params.get("n_neighbors", 5))
        metric = int(params.get("p", 2))
        weights = str(params.get("weights", "uniform"))

        def score(df: DataFrame) -> DataFrame:
            votes = knn_classify(train, df, k, metric, weights)
            return df.join(votes.drop("pred"), "row_id").withColumn("margin", F.lit(None).cast("double"))

        return score
    raise ValueError(f"unknown model {name!r}")


def model_names(models: Sequence[str] | None = None) -> list[str]:
    """Validated model names in the study order."""
    chosen = list(models or MODELS)
    bad = [m for m in chosen if m not in MODELS]
    if bad:
        raise ValueError(f"unknown models: {bad}")
    return chosen
