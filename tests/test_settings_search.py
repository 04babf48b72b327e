"""Settings judged together, nested folds and the models' behaviour on planted and shuffled labels."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from leakguard.operators import joint_fits as jf
from leakguard.operators import models as mdl
from leakguard.operators import trees
from leakguard.plans import modeling
from tests.conftest import data_dir


def planted(n=900, dim=12, seed=0):
    """Made-up rows whose first feature tells the class, with one wild cell."""
    rng = np.random.default_rng(seed)
    y = rng.integers(0, 2, n)
    X = rng.normal(size=(n, dim))
    X[:, 0] += 1.6 * y
    X[3, dim - 1] = 1e6
    return X, y


def area(score, y):
    rank = score.argsort().argsort() + 1
    return (rank[y == 1].sum() - y.sum() * (y.sum() + 1) / 2) / (y.sum() * (len(y) - y.sum()))


def test_smaller_forests_are_parts_of_the_largest():
    X, y = planted(300)
    binned, _ = trees.bin_features(X, np.ones(300, bool))
    sizes = [(5, 2), (20, 6), (20, 2)]
    together = trees.forest_votes(binned, y, np.ones(300), sizes, np.random.default_rng(4), 2, 3, True)
    h = np.ones((20, 300))
    seen = []
    trees.grow_trees(binned, h * y, h, np.random.default_rng(4), 6, 2, 3, True, lambda _, v: seen.append(v.copy()))
    assert together[0] == pytest.approx(seen[2][:5].mean(0)) and together[2] == pytest.approx(seen[2].mean(0))
    assert together[1] == pytest.approx(seen[-1].mean(0))


def test_neighbour_settings_match_brute_force():
    rng = np.random.default_rng(6)
    X, y = rng.integers(0, 3, (60, 4)).astype(float), rng.integers(0, 2, 60).astype(float)
    train = np.arange(60) >= 20
    for metric in (1, 2):
        settings = [{"n_neighbors": k, "weights": w, "p": metric} for k in (3, 7) for w in ("uniform", "distance")]
        got = jf._neighbour_votes(X, y, train, settings, [0, 1, 2, 3])
        for i in range(20):
            far = (np.abs(X[i] - X[train]) ** metric).sum(1) ** (1 / metric)
            order = np.argsort(far, kind="stable")
            for j, s in enumerate(settings):
                near = order[: s["n_neighbors"]]
                w = np.ones(len(near)) if s["weights"] == "uniform" else (far[near] == 0) * 1.0 if (far[near] == 0).any() else 1 / far[near]
                assert got[j][i] == pytest.approx((w * y[train][near]).sum() / w.sum())


def grouped_rows(spark, groups=36, per_group=5):
    """Made-up patients; a feature that equals the patient's number would give the class away if a patient were split."""
    rng = np.random.default_rng(9)
    rows = []
    for g in range(groups):
        secret = float(rng.normal())
        rows += [(g * per_group + j, f"g{g}", int(g % 2), [secret, float(rng.normal()), None if j == 2 else float(rng.normal())]) for j in range(per_group)]
    return spark.createDataFrame(rows, "row_id long, group_id string, label int, features array<double>")


def test_blocks_add_up(spark):
    X, y = planted(600)
    rows = spark.createDataFrame([(i, int(c), [float(v) for v in x], [i % 3 + 1]) for i, (x, c) in enumerate(zip(X, y))], "row_id long, label int, features array<double>, folds array<int>")
    one = jf.Preparation(np.arange(12), np.zeros(12), np.zeros(12), np.ones(12))
    tasks = [jf.Task(0, f, "LR", [{"C": 1.0, "mrmr_k": 5}], [0], 0, 1) for f in (1, 2, 3)]
    for size in (10_000, 150):
        got = jf.held_out_counts(rows, {(0, f): one for f in (1, 2, 3)}, tasks, size).collect()
        assert sorted(r.tp + r.fp + r.tn + r.fn for r in got) == [200] * 3
        assert all((r.tp + r.tn) / 200 > 0.7 for r in got)


def test_identical_rows_are_at_distance_zero(spark):
    rng = np.random.default_rng(2)
    X = rng.normal(size=(700, 20)) * 1000
    schema = "row_id long, label int, features array<double>"
    train = spark.createDataFrame([(i, i % 2, [float(v) for v in x]) for i, x in enumerate(X)], schema)
    query = train.withColumn("row_id", F.col("row_id") + 10_000)
    for metric in (1, 2):
        got = mdl.knn_classify(train, query, 3, metric, "distance").collect()
        assert len(got) == 700 and all(r.nearest_row_id == r.row_id - 10_000 and r.p == r.row_id % 2 for r in got)


def test_keys_meet_over_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(mdl, "KNN_BLOCK_ROWS", 40)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    X, y = planted(200, 3)
    frame = spark.createDataFrame([(i, int(c), [float(v) for v in x]) for i, (x, c) in enumerate(zip(X, y))], "row_id long, label int, features array<double>")
    got = {r.row_id: r for r in mdl.knn_classify(frame, frame, 5).collect()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for i in range(200):
        near = np.argsort(((X - X[i]) ** 2).sum(1), kind="stable")[:5]
        assert got[i].p == pytest.approx(y[near].mean()) and got[i].nearest_row_id == i


@pytest.fixture(scope="module")
def prepared(spark):
    train, held = modeling._prepared(spark, data_dir("sf0.1"))
    return train.persist(), held.where(F.col("split") == "test").persist()


@pytest.mark.parametrize("model", ["SVM", "ET"])
def test_areas_with_true_and_shuffled_labels(spark, prepared, model):
    train, test = prepared
    assert test.count() >= 1000
    labels = train.select("row_id", "label").orderBy("row_id").toPandas()
    score = "margin" if model == "SVM" else "p"

    def tested(rows):
        scored = mdl.fit_model(model, rows)(test).select("label", score).toPandas()
        return area(scored[score].to_numpy(), scored.label.to_numpy())

    assert tested(train) >= 0.70
    chance = []
    for seed in range(4):  # patients have many similar rows, so a single shuffle may hit or miss by luck
        mixed = labels.assign(label=labels["label"].sample(frac=1, random_state=seed).to_numpy())
        rows = train.drop("label").join(F.broadcast(spark.createDataFrame(mixed)), "row_id")
        chance.append(tested(rows.withColumn("label", F.col("label").cast("int"))))
    assert np.mean(chance) < 0.60


def test_neighbour_search_copies_rows_a_bounded_number_of_times(spark, monkeypatch):
    assert [mdl._knn_blocks(n) for n in (0, 4_096, 10_000, 300_000, 1_000_000)] == [1, 1, 3, 8, 8]
    monkeypatch.setattr(mdl, "KNN_BLOCK_ROWS", 50)
    monkeypatch.setattr(mdl, "KNN_BLOCKS", 2)
    monkeypatch.setattr(mdl, "KNN_TRAIN_ROWS", 398)
    X, y = planted(1_000, 3)
    frame = spark.createDataFrame([(i, int(c), [float(v) for v in x]) for i, (x, c) in enumerate(zip(X, y))], "row_id long, label int, features array<double>")
    got = {r.row_id: r for r in mdl.knn_classify(frame, frame, 5).collect()}
    assert len(got) == 1_000
    for i in range(0, 1_000, 7):
        near = np.argsort(((X - X[i]) ** 2).sum(1), kind="stable")[:5]
        assert got[i].p == pytest.approx(y[near].mean()) and got[i].nearest_row_id == i
