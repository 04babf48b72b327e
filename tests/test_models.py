"""Model operators on small tables built here: planted signal, brute-force neighbours, Platt scaling."""

from __future__ import annotations

import math

import numpy as np
import pytest

from leakguard.operators import calibration as cal
from leakguard.operators import models as mdl


def _planted(spark, n=600, dim=6, seed=0, shuffle=False):
    rng = np.random.default_rng(seed)
    y = rng.integers(0, 2, n)
    X = rng.normal(size=(n, dim))
    X[:, 0] += 1.5 * y
    if shuffle:
        y = rng.permutation(y)
    rows = [(int(i), int(y[i]), [float(v) for v in X[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "row_id long, label int, features array<double>")


def _auc(pdf, col="p"):
    pos = pdf[pdf.label == 1][col].to_numpy()
    neg = pdf[pdf.label == 0][col].to_numpy()
    return ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))


@pytest.mark.parametrize("name", ["LR", "RF", "GB", "SVM"])
def test_models_find_planted_signal(spark, name):
    train = _planted(spark, seed=1)
    test = _planted(spark, seed=2).withColumn("row_id", __import__("pyspark.sql.functions", fromlist=["col"]).col("row_id") + 10_000)
    params = {"n_estimators": 30} if name in ("RF", "GB") else {}
    out = mdl.fit_model(name, train, params)(test).toPandas()
    col = "margin" if name == "SVM" else "p"
    assert _auc(out, col) > 0.75
    if name == "LR":
        assert np.allclose(out["p"], 1 / (1 + np.exp(-out["margin"])))


def test_shuffled_labels_give_chance(spark):
    from pyspark.sql import functions as F

    train = _planted(spark, seed=1, shuffle=True)
    test = _planted(spark, seed=2).withColumn("row_id", F.col("row_id") + 10_000)
    out = mdl.fit_model("LR", train)(test).toPandas()
    assert _auc(out) < 0.6


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    tr = rng.integers(0, 4, size=(80, 3)).astype(float)  # small integers: many exact distance ties
    q = rng.integers(0, 4, size=(30, 3)).astype(float)
    ytr = rng.integers(0, 2, 80)
    train = spark.createDataFrame(
        [(int(i) * 7 % 80, int(ytr[i]), [float(v) for v in tr[i]]) for i in range(80)],
        "row_id long, label int, features array<double>",
    )
    query = spark.createDataFrame([(1000 + i, [float(v) for v in q[i]]) for i in range(30)], "row_id long, features array<double>")
    got = mdl.knn_classify(train, query, k=5).toPandas().set_index("row_id")
    ids = np.array([int(i) * 7 % 80 for i in range(80)])
    for i in range(30):
        d = np.sqrt(((tr - q[i]) ** 2).sum(1))
        order = np.lexsort((ids, d))[:5]
        assert got.loc[1000 + i, "p"] == pytest.approx(ytr[order].mean())
        assert got.loc[1000 + i, "nearest_row_id"] == ids[order[0]]


def test_platt_matches_newton(spark):
    rng = np.random.default_rng(9)
    s = rng.normal(size=300)
    y = (rng.random(300) < 1 / (1 + np.exp(-2 * s))).astype(int)
    rows = [("m", float(a), int(b)) for a, b in zip(s, y)]
    df = spark.createDataFrame(rows, "model string, s double, label int")
    got = cal.platt_fit(df, ["model"]).first()
    P, N = y.sum(), len(y) - y.sum()
    t = np.where(y == 1, (P + 1) / (P + 2), 1 / (N + 2))
    a, b = 0.0, math.log((N + 1) / (P + 1))
    for _ in range(100):
        q = 1 / (1 + np.exp(a * s + b))
        g = np.array([((t - q) * s).sum(), (t - q).sum()])
        h = q * (1 - q)
        H = np.array([[(h * s * s).sum(), (h * s).sum()], [(h * s).sum(), h.sum()]])
        a, b = np.array([a, b]) - np.linalg.solve(H, g)
    assert got.a == pytest.approx(a, abs=1e-8)
    assert got.b == pytest.approx(b, abs=1e-8)
    assert got.a < 0
