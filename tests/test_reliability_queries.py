"""Reliability jobs against a plain statement of their result, on regular and odd tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from leakguard.plans import modeling, reliability
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    ("subgroup_performance", ["run_id", "model", "dimension", "subgroup"]),
    ("feature_repeatability", ["feature"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,keys", CASES)
def test_matches_sql(spark, folder, name, keys):
    got = getattr(reliability, name)(spark, data_dir(folder)).toPandas()
    assert len(got) > 0
    assert_same_rows(got, duck(getattr(reliability, f"{name.upper()}_SQL"), data_dir(folder)), keys, rel=1e-7, abs_=1e-9)


def mean_gap(p: np.ndarray, label: np.ndarray) -> float:
    edges = np.quantile(p, np.arange(1, 8) / 8)
    bins = (edges[None, :] < p[:, None] - 1e-9).sum(1)
    return sum(abs(p[bins == b].sum() - label[bins == b].sum()) for b in set(bins)) / len(p)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_calibration_benefit(spark, folder):
    found = reliability.calibration_benefit(spark, data_dir(folder)).toPandas().set_index(["run_id", "model"])
    calibrated = modeling.sigmoid_calibration(spark, data_dir(folder)).where("split = 'test'").toPandas()
    log = duck("SELECT DISTINCT run_id, model, row_id, p FROM model_scores WHERE split = 'test'", data_dir(folder))
    rows = pd.merge(calibrated, log, on=["run_id", "model", "row_id"])
    groups = dict(list(rows.groupby(["run_id", "model"])))
    assert set(groups) == set(found.index) and len(found)
    for key, part in groups.items():
        own = found.loc[key]
        if part["p"].notna().any():
            part = part[part["p"].notna()]
            p, label = part["p"].to_numpy(), part["label"].to_numpy()
            assert np.allclose([own.brier_before, own.gap_before], [np.mean((p - label) ** 2), mean_gap(p, label)])
        else:
            assert np.isnan(own.brier_before) and np.isnan(own.gap_before)
        p, label = part["p_calibrated"].to_numpy(), part["label"].to_numpy()
        assert own.n_rows == len(part)
        assert np.allclose([own.brier_after, own.gap_after], [np.mean((p - label) ** 2), mean_gap(p, label)])
