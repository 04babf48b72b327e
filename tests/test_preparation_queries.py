"""Preparation stages against their SQL statements, and properties of the fit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from leakguard.operators import feature_values as fv
from leakguard.operators import prepare as pr
from leakguard.operators import ranking
from leakguard.plans import modeling, splits
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (modeling, "median_impute", ["feature"]),
    (modeling, "variance_filter", ["feature"]),
    (modeling, "correlation_matrix", ["pos_i", "pos_j"]),
    (modeling, "correlation_filter", ["feature"]),
    (modeling, "robust_scale", ["feature"]),
    (splits, "fold_count", ["requested"]),
    (splits, "stratified_group_kfold", ["group_id"]),
    (splits, "group_holdout_split", ["group_id"]),
    (splits, "split_summary", ["split"]),
    (splits, "split_select", ["row_id"]),
    (splits, "class_weights", ["label"]),
]


@pytest.mark.parametrize("folder", ["sf0.001"])
@pytest.mark.parametrize("module,name,keys", CASES)
def test_matches_sql(spark, folder, module, name, keys):
    d = data_dir(folder)
    got = getattr(module, name)(spark, d).toPandas()
    want = duck(getattr(module, f"{name.upper()}_SQL"), d)
    assert_same_rows(got, want, keys, rel=1e-9, abs_=1e-9)


def test_quartile_edge_case(spark):
    rows = [(i, 0, [v, 0.0, float(v % 2)]) for i, v in enumerate([1.0, 2.0, 3.0, 10.0])]
    df = spark.createDataFrame(rows, "row_id long, label int, features array<double>")
    fit = pr.fit_imputer(df, ["a", "b", "c"])
    assert fit.medians[0] == 2.5
    pr.fit_variance(df, fit)
    assert fit.var_kept == [0, 2]
    pr.fit_correlation(df, fit)
    pr.fit_robust_scale(df, fit)
    assert fit.quartiles[0] == (1.75, 2.5, 4.75)


def test_correlation_filter_is_not_greedy(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=400)
    b = a + 0.25 * rng.normal(size=400)
    c = b + 0.25 * rng.normal(size=400)
    rows = [(i, int(i % 2), [float(a[i]), float(b[i]), float(c[i])]) for i in range(400)]
    df = spark.createDataFrame(rows, "row_id long, label int, features array<double>")
    fit = pr.fit_imputer(df, ["a", "b", "c"])
    pr.fit_variance(df, fit)
    pr.fit_correlation(df, fit, threshold=0.96)
    r = np.corrcoef(np.vstack([a, b, c]))
    assert r[0, 1] > 0.96 and r[1, 2] > 0.96 and r[0, 2] < 0.96
    assert fit.corr_kept == [0]
    assert fit.dropped_by == {0: None, 1: 0, 2: 1}


def test_fit_ignores_held_out_rows(spark):
    d = data_dir("sf0.001")
    rows, feats = modeling.split_rows(spark, d)
    train = rows.where(F.col("split") == "train")
    fit_a = pr.fit_preparation(train, feats, max_k=10)
    changed = rows.withColumn(
        "features",
        F.when(F.col("split") == "train", F.col("features")).otherwise(F.transform("features", lambda x: x * 1000 + 7)),
    )
    fit_b = pr.fit_preparation(changed.where(F.col("split") == "train"), feats, max_k=10)
    assert fit_a.selected(10) == fit_b.selected(10)
    a = fit_a.transform(train, 10).select("row_id", "features").toPandas().sort_values("row_id")
    b = fit_b.transform(changed.where(F.col("split") == "train"), 10).select("row_id", "features").toPandas().sort_values("row_id")
    assert np.allclose(np.stack(a["features"]), np.stack(b["features"]))


def test_mrmr_rule_and_ranking_prefix(spark):
    d = data_dir("sf0.001")
    _, fit = modeling.train_fit(spark, d)
    table = fit.mrmr_table(spark, 12).toPandas()
    assert list(table["rank"]) == list(range(1, 13))
    assert table.loc[0, "mi"] == max(fit.mi[p] for p in fit.corr_kept)
    sel = fit.selected(12)
    idx = {p: fit.var_kept.index(p) for p in fit.corr_kept}
    for r in range(1, 12):
        p = sel[r]
        red = np.mean([fit.abs_r[idx[p], idx[s]] for s in sel[:r]])
        assert table.loc[r, "score"] == pytest.approx(fit.mi[p] - red, abs=1e-12)
    assert fit.selected(5) == sel[:5]


def nearest_neighbour_information(x, y, k=3):
    """Ross's estimate from all pairs, for values without ties."""
    apart = np.abs(x[:, None] - x[None, :])
    radius = np.array([np.sort(apart[i, y == y[i]])[k] for i in range(len(x))])
    within = (apart < radius[:, None]).sum(1)
    sizes = np.array([(y == c).sum() for c in y])

    def psi(n):
        return np.mean([(1 / np.arange(1, m)).sum() - np.euler_gamma for m in np.atleast_1d(n)])

    return max(0.0, psi(len(x)) + psi(k) - psi(sizes) - psi(within))


def test_mutual_information_of_values_far_from_zero(spark):
    rnd = np.random.default_rng(4)
    y = rnd.integers(0, 2, 300)
    x = rnd.normal(size=300) + 1.5 * y
    rows = [(i, p, float(v + shift)) for p, shift in enumerate((0, 1e5)) for i, v in enumerate(x)]
    labels = spark.createDataFrame([(i, int(c)) for i, c in enumerate(y)], "row_id long, label int")
    found = pr.mutual_information(spark.createDataFrame(rows, "row_id long, pos int, x double"), labels).collect()
    expected = nearest_neighbour_information(x, y)
    assert expected > 0.1
    assert {r.pos: r.mi for r in found} == pytest.approx({0: expected, 1: expected}, abs=1e-3)


def test_a_value_repeated_many_times_says_nothing(spark):
    rows = spark.range(400_000).select(F.col("id").alias("row_id"), F.lit(0).alias("pos"), F.lit(1.0).alias("x"))
    labels = rows.select("row_id", (F.xxhash64("row_id") % 2 == 0).cast("int").alias("label"))
    assert pr.mutual_information(rows, labels).first().mi < 0.01


def test_running_totals_of_large_keys_take_wide_decimals(spark, monkeypatch):
    monkeypatch.setattr(ranking, "DIRECT_WINDOW_ROWS", 100)
    order = (F.lit("1" + "0" * 25).cast("decimal(32,0)") * (F.col("id") % 7 - 3) + F.col("id") * 10**15).cast("decimal(35,0)")
    rows = spark.range(1000).select(F.lit(0).alias("pos"), order.alias("key"), F.lit(1).alias("w"))
    found = ranking.running_totals(rows, ["pos"], "key", ["w"], index="idx").orderBy("key").collect()
    assert [(r.cum_w, r.idx) for r in found] == [(i, i) for i in range(1, 1001)]


def test_both_ways_to_fit_agree(spark, monkeypatch):
    """One grouping by feature, and ranges of sorted values as for large tables."""
    rows, feats = modeling.split_rows(spark, data_dir("sf0.001"))
    train = rows.where(F.col("split") == "train").withColumn("features", F.slice("features", 1, 14))
    grouped = pr.fit_preparation(train, feats[:14])
    monkeypatch.setattr(pr, "GROUPED_ROWS", 0)
    ranged = pr.fit_preparation(train, feats[:14])
    assert grouped.n_values == ranged.n_values and grouped.medians == pytest.approx(ranged.medians, nan_ok=True)
    assert grouped.corr_kept == ranged.corr_kept and grouped.selected(14) == ranged.selected(14)
    for p in grouped.corr_kept:
        assert grouped.quartiles[p] == pytest.approx(ranged.quartiles[p])
        assert grouped.mi[p] == pytest.approx(ranged.mi[p], abs=1e-3)


def test_ranges_of_values_give_the_statistics_of_whole_features(spark, monkeypatch):
    """Ties, missing values and a rare class, with the neighbours of many values in another range."""
    rng = np.random.default_rng(5)
    y = (rng.random(3000) < 0.02).astype(int)
    X = np.column_stack([rng.normal(size=3000) + 3 * y, rng.integers(0, 4, 3000), rng.standard_cauchy(3000), np.full(3000, 7.0)])
    X[rng.random(X.shape) < 0.2] = np.nan
    cells = [(i, int(c), [None if np.isnan(v) else float(v) for v in x]) for i, (c, x) in enumerate(zip(y, X))]
    rows = spark.createDataFrame(cells, "row_id long, label int, features array<double>").repartition(5)
    whole = pr.fit_preparation(rows, list("abcd"))
    monkeypatch.setattr(pr, "GROUPED_ROWS", 0)
    monkeypatch.setattr(fv, "RANGE_ROWS", 50)
    ranged = pr.fit_preparation(rows, list("abcd"))
    assert (ranged.n_values, ranged.medians, ranged.quartiles) == (whole.n_values, whole.medians, whole.quartiles)
    assert ranged.variances == pytest.approx(whole.variances) and ranged.corr_kept == [0, 1, 2]
    assert ranged.mi == pytest.approx(whole.mi, abs=1e-4) and ranged.mi[0] > 0.01


def test_large_training_sets_are_not_dealt_cell_by_cell(spark, monkeypatch):
    monkeypatch.setattr(pr, "GROUPED_ROWS", 0)

    def no_cells(*args, **kwargs):
        raise AssertionError("sorts every cell")

    monkeypatch.setattr(pr, "running_totals", no_cells)
    rows = spark.createDataFrame([(i, i % 2, [float(i), float(i * i % 7)]) for i in range(50)], "row_id long, label int, features array<double>")
    assert pr.fit_preparation(rows, ["a", "b"]).quartiles[0] == (12.25, 24.5, 36.75)


def test_stages_are_fitted_on_demand(spark):
    rows = spark.createDataFrame([(i, i % 2, [float(i), 1.0, None]) for i in range(20)], "row_id long, label int, features array<double>")
    fit = pr.fit_preparation(rows, ["a", "b", "c"], upto="impute")
    assert (fit.n_values, fit.medians) == ([20, 20, 0], [9.5, 1.0, None])
    assert not (fit.variances or fit.corr_kept or fit.ranking) and fit.abs_r is None
    assert pr.fit_preparation(rows, ["a", "b", "c"], upto="scale").quartiles == {0: (4.75, 9.5, 14.25)}
