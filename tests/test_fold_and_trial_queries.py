"""Fold-score and search-log jobs against their SQL statements, plus a known Friedman / Wilcoxon case."""

from __future__ import annotations

import pytest
from tests.conftest import assert_same_rows, data_dir, duck


# Eight models over five folds with a known Friedman statistic and Wilcoxon results.
KNOWN_SCORES = {
    "LR": [0.9454094292803971, 0.7997607531076091, 0.8482758620689655, 0.8075, 0.8815384615384616],
    "SVM": [0.9681818181818183, 0.8111482720178372, 0.9681818181818183, 0.8362282878411911, 0.8952380952380952],
    "RF": [1.0, 0.8653453803555815, 0.930682670667667, 0.8315768542453768, 0.8680753854940034],
    "ET": [0.9759712903729132, 0.8142543859649123, 0.9380032206119162, 0.8116207951070336, 0.8815384615384616],
    "GB": [1.0, 0.8042120391354817, 0.8883572567783093, 0.8382595648912228, 0.8952380952380952],
    "KNN": [1.0, 0.7895049622630297, 0.9838675885187513, 0.7708333333333333, 0.8585858585858586],
    "MLP": [0.9752610441767069, 0.8212370792106573, 0.8883572567783093, 0.8295088566827697, 0.8883572567783093],
    "Ensemble": [0.9759712903729132, 0.9494252873563218, 0.9604945872453953, 0.8521008403361345, 0.645021645021645],
}
KNOWN_WILCOXON = {
    "ET": (5.5, 0.75), "GB": (7.0, 1.0), "KNN": (7.0, 1.0), "LR": (5.0, 0.625),
    "MLP": (5.0, 0.625), "RF": (7.0, 1.0), "SVM": (6.0, 0.8125),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ensemble_cv_scores_match_sql(spark, folder):
    from leakguard.plans import study

    d = data_dir(folder)
    got = study.ensemble_cv_scores(spark, d).toPandas()
    assert_same_rows(got, duck(study.ENSEMBLE_CV_SCORES_SQL, d), ["run_id", "fold"])
