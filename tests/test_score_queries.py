"""Prediction-log jobs against their SQL statement of the result, on a regular and an odd table set."""

from __future__ import annotations

import pytest

from leakguard.plans import scores
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    ("confusion_matrix", ["run_id", "model", "split", "actual", "predicted"]),
    ("threshold_metrics", ["run_id", "model", "split"]),
    ("brier_score", ["run_id", "model", "split"]),
    ("roc_auc", ["run_id", "model", "split"]),
    ("average_precision", ["run_id", "model", "split"]),
    ("roc_curve", ["run_id", "model", "split", "point"]),
    ("pr_curve", ["run_id", "model", "split", "point"]),
    ("calibration_curve", ["run_id", "model", "split", "bin"]),
    ("classification_report", ["run_id", "model", "split", "row"]),
    ("model_performance", ["run_id", "model", "split"]),
    ("metrics_unpivot", ["run_id", "model", "metric"]),
    ("best_model", ["run_id", "split"]),
    ("top_k_table", ["run_id", "rank"]),
    ("explain_row_pick", ["run_id", "model"]),
    ("positive_score", ["run_id", "model", "row_id"]),
    ("threshold_predict", ["run_id", "model", "row_id"]),
    ("soft_vote", ["run_id", "row_id"]),
    ("weighted_soft_vote", ["run_id", "row_id"]),
    ("ensemble_weight_search", ["run_id"]),
    ("threshold_search", ["run_id", "model"]),
    ("group_leakage_check", ["run_id", "split_a", "split_b"]),
    ("result_csv_roundtrip", ["run_id", "model", "split"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,keys", CASES)
def test_matches_sql(spark, folder, name, keys):
    d = data_dir(folder)
    got = getattr(scores, name)(spark, d).toPandas()
    want = duck(getattr(scores, f"{name.upper()}_SQL"), d)
    assert_same_rows(got, want, keys)
