"""Classification metrics as column expressions over confusion counts.

All metrics are derived from the integer counts ``tp, fp, tn, fn`` so they do
not depend on summation order. A zero denominator gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leakguard.functions.columns import ratio

THRESHOLD_METRICS = ("accuracy", "precision", "recall", "f1", "macro_f1", "balanced_accuracy")


def threshold_metric_columns(tp: Column, fp: Column, tn: Column, fn: Column) -> dict[str, Column]:
    """Accuracy, precision, recall, F1 (class 1), macro-F1 and balanced accuracy.

    Macro-F1 averages the per-class F1 over classes present in the truth or the
    predictions; balanced accuracy averages recall over classes present in the truth.
    """
    n = tp + fp + tn + fn
    f1_pos = ratio(2 * tp, 2 * tp + fp + fn)
    f1_neg = ratio(2 * tn, 2 * tn + fn + fp)
    pos_present = (tp + fn + fp) > 0
    neg_present = (tn + fp + fn) > 0
    n_present = pos_present.cast("int") + neg_present.cast("int")
    macro = ratio(
        F.when(pos_present, f1_pos).otherwise(0.0) + F.when(neg_present, f1_neg).otherwise(0.0),
        n_present,
    )
    pos_truth = (tp + fn) > 0
    neg_truth = (tn + fp) > 0
    bal = ratio(
        F.when(pos_truth, ratio(tp, tp + fn)).otherwise(0.0)
        + F.when(neg_truth, ratio(tn, tn + fp)).otherwise(0.0),
        pos_truth.cast("int") + neg_truth.cast("int"),
    )
    return {
        "accuracy": ratio(tp + tn, n),
        "precision": ratio(tp, tp + fp),
        "recall": ratio(tp, tp + fn),
        "f1": f1_pos,
        "macro_f1": macro,
        "balanced_accuracy": bal,
    }


def confusion_count_columns(label: Column, pred: Column) -> dict[str, Column]:
    """Aggregate expressions counting the four confusion cells."""
    return {
        "tp": F.count_if((label == 1) & (pred == 1)),
        "fp": F.count_if((label == 0) & (pred == 1)),
        "tn": F.count_if((label == 0) & (pred == 0)),
        "fn": F.count_if((label == 1) & (pred == 0)),
    }
