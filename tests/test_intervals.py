"""Metric intervals against plain resampling, and refiled scans against all pairs, on rows made up for the test."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from leakguard.operators import intervals
from leakguard.operators.refiled import refiled_scans
from tests.conftest import assert_same_rows

SCHEMA = "run_id long, model string, group_id string, label int, p double"


def made_up_scores(groups: int, rows: int, seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    group = rng.integers(0, groups, rows)
    label = group % 2
    lean = rng.normal(0, 0.8, groups)[group]
    p = 1 / (1 + np.exp(-(label - 0.5 + lean + rng.normal(0, 0.7, rows))))
    return pd.DataFrame({"run_id": 1, "model": "RF", "group_id": [f"g{g}" for g in group], "label": label, "p": p.round(3)})


def metrics(label: np.ndarray, p: np.ndarray, weight: np.ndarray) -> dict[str, float]:
    score, at = np.unique(-p, return_inverse=True)
    pos, neg = (np.bincount(at, weight * (label == y), len(score)) for y in (1, 0))
    tp, fp = pos.cumsum(), neg.cumsum()
    hit = p >= 0.5
    a, b, c, d = (weight[(label == y) & h].sum() for y, h in ((1, hit), (0, hit), (0, ~hit), (1, ~hit)))
    seen = tp + fp > 0
    return {
        "roc_auc": (neg * (tp - pos / 2)).sum() / (tp[-1] * fp[-1]),
        "pr_auc": (pos[seen] * tp[seen] / (tp + fp)[seen]).sum() / tp[-1],
        "macro_f1": (2 * a / (2 * a + b + d) + 2 * c / (2 * c + b + d)) / 2,
        "balanced_accuracy": (a / (a + d) + c / (b + c)) / 2,
    }


@pytest.mark.parametrize("block_groups", [20_000, 17])
def test_intervals_match_plain_resampling(spark, monkeypatch, block_groups):
    monkeypatch.setattr(intervals, "BLOCK_GROUPS", block_groups)
    rows = made_up_scores(60, 1500, 3)
    label, p = rows["label"].to_numpy(), rows["p"].to_numpy()
    _, group = np.unique(rows["group_id"], return_inverse=True)
    n, rng = group.max() + 1, np.random.default_rng(0)
    plain = pd.DataFrame([metrics(label, p, np.bincount(rng.integers(0, n, n), minlength=n)[group]) for _ in range(4000)])
    found = intervals.metric_intervals(spark.createDataFrame(rows, SCHEMA), ["run_id", "model"]).toPandas().set_index("metric")
    assert set(found.index) == set(plain.columns) and (found["n_groups"] == n).all()
    for name, value in metrics(label, p, np.ones(len(p))).items():
        low, high = plain[name].quantile([0.025, 0.975])
        own = found.loc[name]
        assert own.value == pytest.approx(value)
        assert abs(own.ci_low - low) < 0.15 * (high - low) and abs(own.ci_high - high) < 0.15 * (high - low)


def test_row_order_and_single_groups(spark):
    rows = made_up_scores(20, 300, 5)
    alone = rows.assign(model="one group", group_id="g0")
    single = rows[rows["label"] == 1].assign(model="one class")
    every = pd.concat([rows, alone, single])
    first, again = (
        intervals.metric_intervals(spark.createDataFrame(part, SCHEMA).repartition(k), ["run_id", "model"]).toPandas()
        for part, k in ((every, 2), (every.sample(frac=1, random_state=1), 7))
    )
    assert_same_rows(first, again, ["model", "metric"], rel=0, abs_=0)
    own = first[first["model"] == "one group"]
    assert (own["ci_low"] == own["value"]).all() and (own["ci_high"] == own["value"]).all()
    areas = first[(first["model"] == "one class") & first["metric"].isin(["roc_auc", "pr_auc"])]
    assert len(areas) == 2 and areas[["value", "ci_low", "ci_high"]].isna().all().all()
    known = first.dropna()
    assert ((known["ci_low"] >= 0) & (known["ci_low"] <= known["ci_high"]) & (known["ci_high"] <= 1)).all()


def test_no_scores(spark):
    assert intervals.metric_intervals(spark.createDataFrame([], SCHEMA), ["run_id", "model"]).count() == 0


def test_refiled_scans_match_all_pairs(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(150):
        x = rng.integers(0, 3, 23).astype(float) if i % 3 == 0 or not rows else np.array(rows[rng.integers(0, len(rows))][2], float)
        change = rng.random(23) < 0.06
        x = np.where(change, rng.integers(0, 3, 23), x)
        x[rng.random(23) < [0.0, 0.02, 0.9][i % 7 % 3]] = np.nan
        rows.append((i, f"g{i % 11}", [None if np.isnan(v) else float(v) for v in x]))
    rows += [(900, "g1", [None] * 23), (901, "g2", [None] * 23), (902, "g3", []), (903, "g4", None), (904, "g5", [-0.0] * 23), (905, "g6", [0.0] * 23)]
    want = set()
    for a, ga, x in rows:
        for b, gb, y in rows:
            if a < b and ga != gb and x and y:
                n = sum(u is not None or v is not None for u, v in zip(x, y))
                same = sum(u is not None and u == v for u, v in zip(x, y))
                if n and 10 * same >= 9 * n:
                    want.add((a, b, ga, gb, same / n))
    samples = spark.createDataFrame(rows, "row_id long, group_id string, features array<double>").withColumn("n", F.lit(1))
    found = [tuple(r) for r in refiled_scans(samples).collect()]
    assert len(found) == len(set(found)) and set(found) == want and len(want) > 20
