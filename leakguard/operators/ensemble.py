"""Soft-vote ensembles and grid searches over stored scores.

Members' probabilities are pivoted into one row per scored row. Grid searches
(vote weights, decision thresholds) evaluate every candidate inside one
aggregation, with one set of count expressions per candidate, so the scored
rows are read once and never multiplied by the grid size.
"""

from __future__ import annotations

from collections.abc import Sequence

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakguard.functions.metrics import THRESHOLD_METRICS, threshold_metric_columns
from leakguard.operators import evaluation as ev

MEMBERS = ("RF", "ET", "GB")


def member_table(scores: DataFrame, members: Sequence[str] = MEMBERS) -> DataFrame:
    """One row per (run_id, split, row_id) scored with a probability by every member.

    Columns: ``run_id, split, row_id, label`` and one probability column per member.
    """
    members = list(members)
    rows = ev.current_scores(scores).where(F.col("model").isin(members) & F.col("p").isNotNull())
    wide = rows.groupBy("run_id", "split", "row_id", "label").pivot("model", members).agg(F.first("p"))
    for m in members:
        if m not in wide.columns:
            wide = wide.withColumn(m, F.lit(None).cast("double"))
    missing = reduce(lambda a, b: a | b, [F.col(m).isNull() for m in members])
    return wide.where(~missing)


def weighted_vote(
    scores: DataFrame, weights: Sequence[float] = (1.0, 8.0, 1.0), members: Sequence[str] = MEMBERS
) -> DataFrame:
    """Weighted mean of member probabilities, weights normalised to sum to one.

    ``pred`` is 1 only when p > 0.5 strictly. Output ``run_id, split, row_id, label, p, pred``.
    """
    total = float(sum(weights))
    if total <= 0 or min(weights) < 0:
        raise ValueError("weights must be non-negative and not all zero")
    # Divided once, at the end, so that an exact tie stays at 0.5.
    p = sum((F.lit(float(w)) * F.col(m) for w, m in zip(weights, members)), F.lit(0.0)) / total
    return member_table(scores, members).select(
        "run_id", "split", "row_id", "label", p.alias("p"), (p > 0.5).cast("int").alias("pred")
    )


def soft_vote(scores: DataFrame, members: Sequence[str] = MEMBERS) -> DataFrame:
    """Plain mean of member probabilities; ``pred`` = p > 0.5 strictly."""
    p = sum((F.col(m) for m in members), F.lit(0.0)) / len(members)
    return member_table(scores, members).select(
        "run_id", "split", "row_id", "label", p.alias("p"), (p > 0.5).cast("int").alias("pred")
    )


def grid_evaluate(
    df: DataFrame,
    keys: Sequence[str],
    candidates: Sequence[tuple[dict, Column, Column | None]],
) -> DataFrame:
    """Confusion counts (and optional Brier score) of many candidate predictors in one pass.

    ``candidates`` holds ``(fields, pred, prob)``: literal fields that name the
    candidate, its 0/1 prediction and optionally its probability. Each row is
    expanded into its candidates inside the scan and immediately folded by the
    partial aggregation, so the expansion is never shuffled or stored. Returns
    one row per key and candidate with the fields, ``n, tp, fp, tn, fn`` and
    ``brier_score`` (null without a probability).
    """
    keys = list(keys)
    names = list(candidates[0][0].keys())
    per_row = F.array(
        *[
            F.struct(
                *[F.lit(v).alias(k) for k, v in fields.items()],
                pred.cast("int").alias("_pred"),
                (prob if prob is not None else F.lit(None).cast("double")).alias("_prob"),
            )
            for fields, pred, prob in candidates
        ]
    )
    expanded = df.select(*keys, "label", F.inline(per_row))
    label, pred = F.col("label"), F.col("_pred")
    err = F.col("_prob") - label
    return expanded.groupBy(*keys, *names).agg(
        F.count("*").alias("n"),
        F.count_if((label == 1) & (pred == 1)).alias("tp"),
        F.count_if((label == 0) & (pred == 1)).alias("fp"),
        F.count_if((label == 0) & (pred == 0)).alias("tn"),
        F.count_if((label == 1) & (pred == 0)).alias("fn"),
        F.avg(err * err).alias("brier_score"),
    )


def threshold_grid_counts(df: DataFrame, keys: Sequence[str], grid: Sequence[float]) -> DataFrame:
    """Confusion counts at every threshold of an ascending grid, predicting 1 when p >= t.

    Each distinct score falls in one grid interval (``i`` = thresholds <= p);
    interval counts are summed from the top, so the work is one aggregation of
    the scores plus a pass over at most ``len(grid) + 1`` rows per key.
    """
    keys = list(keys)
    g = F.array(*[F.lit(float(t)) for t in grid])
    p = F.col("p")
    per_slot = (
        df.withColumn("_slot", F.size(F.filter(g, lambda t: t <= p)))
        .groupBy(*keys, "_slot")
        .agg(F.count_if(F.col("label") == 1).alias("_pos"), F.count_if(F.col("label") == 0).alias("_neg"))
    )
    totals = per_slot.groupBy(*keys).agg(F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"))
    grid_rows = F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(t)).alias("t")) for i, t in enumerate(grid)]))
    cand = totals.select(*keys, "n_pos", "n_neg", grid_rows)
    # Rows with p >= t_i are those in slots above i.
    above = cand.join(per_slot, keys).where(F.col("_slot") > F.col("i")).groupBy(*keys, "i").agg(
        F.sum("_pos").alias("tp"), F.sum("_neg").alias("fp")
    )
    out = cand.join(above, keys + ["i"], "left").select(
        *keys,
        "i",
        "t",
        F.coalesce("tp", F.lit(0)).alias("tp"),
        F.coalesce("fp", F.lit(0)).alias("fp"),
        "n_pos",
        "n_neg",
    )
    return out.select(
        *keys,
        "i",
        "t",
        "tp",
        "fp",
        (F.col("n_neg") - F.col("fp")).alias("tn"),
        (F.col("n_pos") - F.col("tp")).alias("fn"),
    )


def weight_grid(steps: int = 10) -> list[tuple[int, int, int]]:
    """Integer triples (r, e, g) >= 0 with r + e + g = steps, in ascending order."""
    return [(r, e, steps - r - e) for r in range(steps + 1) for e in range(steps + 1 - r)]


def threshold_grid(n: int = 91, low: float = 0.05, high: float = 0.95) -> list[float]:
    """``i * ((high - low) / (n - 1)) + low`` for i = 0..n-1, in double arithmetic."""
    step = (high - low) / (n - 1)
    return [i * step + low for i in range(n)]


def _test_report(rows: DataFrame, keys: Sequence[str], thresholds: DataFrame | None = None) -> DataFrame:
    """Test metrics of probability rows, prefixed ``test_``.

    The threshold is 0.5, or per key from ``thresholds`` (``keys, t``).
    """
    keys = list(keys)
    counts = ev.score_counts(rows, keys).cache()
    if thresholds is None:
        at = ev.counts_at_threshold(counts, keys, 0.5)
    else:
        at = ev.counts_at_threshold(counts.join(thresholds, keys), keys, F.col("t"))
    m = threshold_metric_columns(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    metrics = at.select(
        *keys, *[m[x].alias(f"test_{x}") for x in THRESHOLD_METRICS], F.col("brier_score").alias("test_brier_score")
    )
    areas = ev.areas_from_ranked(ev.rank_score_counts(counts, keys), keys)
    return metrics.join(
        areas.select(*keys, F.col("roc_auc").alias("test_roc_auc"), F.col("pr_auc").alias("test_pr_auc")), keys
    )


def ensemble_weight_search(scores: DataFrame, steps: int = 10, members: Sequence[str] = MEMBERS) -> DataFrame:
    """Best vote weights per run on validation rows; test metrics of the weighted vote.

    Candidates are the integer triples summing to ``steps``; ranking is macro-F1
    (rounded to 9 places) descending, Brier score ascending, then the triple ascending.
    """
    table = member_table(scores, members)
    r, e, g = (F.col(m) for m in members)
    cands = []
    for wr, we, wg in weight_grid(steps):
        p = (F.lit(wr) * r + F.lit(we) * e + F.lit(wg) * g) / F.lit(float(steps))
        cands.append(({"wr": wr, "we": we, "wg": wg}, (p >= 0.5).cast("int"), p))
    val = grid_evaluate(table.where(F.col("split") == "val"), ["run_id"], cands)
    m = threshold_metric_columns(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    val = val.select("run_id", "wr", "we", "wg", m["macro_f1"].alias("macro_f1"), "brier_score")
    order = F.struct(
        (-F.round("macro_f1", 9)).alias("a"), F.col("brier_score").alias("b"), "wr", "we", "wg"
    )
    best = val.groupBy("run_id").agg(F.min_by(F.struct("wr", "we", "wg", "macro_f1", "brier_score"), order).alias("b"))
    best = best.select("run_id", "b.*")
    test = table.where(F.col("split") == "test").join(best.select("run_id", "wr", "we", "wg"), "run_id")
    test = test.select(
        "run_id", "label", ((F.col("wr") * r + F.col("we") * e + F.col("wg") * g) / F.lit(float(steps))).alias("p")
    )
    report = _test_report(test, ["run_id"])
    return best.join(report, "run_id").select(
        "run_id",
        F.lit("WeightedEnsemble").alias("model"),
        (F.col("wr") / steps).alias("rf_weight"),
        (F.col("we") / steps).alias("et_weight"),
        (F.col("wg") / steps).alias("gb_weight"),
        F.col("macro_f1").alias("validation_macro_f1"),
        F.col("brier_score").alias("validation_brier_score"),
        F.lit(0.5).alias("test_threshold"),
        *[f"test_{x}" for x in THRESHOLD_METRICS],
        "test_brier_score",
        "test_roc_auc",
        "test_pr_auc",
    )


def threshold_search(
    rows: DataFrame, keys: Sequence[str] = ("run_id", "model"), grid: Sequence[float] | None = None
) -> DataFrame:
    """Per key, the grid threshold with the best validation macro-F1 (ties to the lowest) and test metrics at it.

    ``rows`` are probability rows with ``split``; only keys with val and test rows are reported.
    """
    keys = list(keys)
    grid = list(grid) if grid is not None else threshold_grid()
    val = threshold_grid_counts(rows.where(F.col("split") == "val"), keys, grid)
    m = threshold_metric_columns(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    val = val.select(*keys, "i", "t", m["macro_f1"].alias("macro_f1"))
    best = val.groupBy(*keys).agg(
        F.min_by(F.struct("t", "macro_f1"), F.struct((-F.round("macro_f1", 9)).alias("a"), "i")).alias("b")
    ).select(*keys, F.col("b.t").alias("best_threshold"), F.col("b.macro_f1").alias("validation_macro_f1"))
    test = rows.where(F.col("split") == "test")
    report = _test_report(test, keys, best.select(*keys, F.col("best_threshold").alias("t")))
    return best.join(report, keys).select(
        *keys,
        "best_threshold",
        "validation_macro_f1",
        *[f"test_{x}" for x in THRESHOLD_METRICS],
        "test_brier_score",
        "test_roc_auc",
        "test_pr_auc",
    )


def runs_with_members(scores: DataFrame, members: Sequence[str] = MEMBERS) -> DataFrame:
    """Run ids whose prediction log holds every member model."""
    return (
        scores.where(F.col("model").isin(list(members)))
        .groupBy("run_id")
        .agg(F.count_distinct("model").alias("_k"))
        .where(F.col("_k") == len(members))
        .select("run_id")
    )


__all__ = [
    "MEMBERS",
    "ensemble_weight_search",
    "grid_evaluate",
    "member_table",
    "runs_with_members",
    "soft_vote",
    "threshold_grid",
    "threshold_search",
    "weight_grid",
    "weighted_vote",
]
