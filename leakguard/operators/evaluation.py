"""Evaluation of scored rows: confusion counts, threshold metrics, ranking curves and areas.

Every operator takes a score table with a ``label`` column (0/1), a score column
(``p`` by default) and any grouping keys, such as ``(run_id, model, split)``, so
one job evaluates many models, runs and folds at once. Ranking curves are
computed on per-score counts, and their running sums use
:func:`leakguard.operators.ranking.running_totals`, so a large key is never
sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakguard.functions.columns import ratio
from leakguard.functions.metrics import (
    THRESHOLD_METRICS,
    confusion_count_columns,
    threshold_metric_columns,
)
from leakguard.operators.ranking import exact_quantiles, running_totals

SCORE_KEYS = ("run_id", "model", "split")

# Fixed model order of the study; an earlier model wins ties in rankings.
MODEL_ORDER = ("LR", "SVM", "RF", "ET", "GB", "KNN", "MLP", "Ensemble")


def current_scores(scores: DataFrame) -> DataFrame:
    """Drop exact repeats of prediction-log rows (rows equal in ``score_id`` are copies)."""
    return scores.dropDuplicates(["score_id"])


def probability_rows(scores: DataFrame, score: str = "p") -> DataFrame:
    """Current prediction rows that carry a probability."""
    return current_scores(scores).where(F.col(score).isNotNull())


def predicted(score: str = "p", threshold: float = 0.5, strict: bool = False):
    """Hard label column: ``score >= threshold`` (or ``>`` when strict)."""
    s = F.col(score)
    cond = s > F.lit(float(threshold)) if strict else s >= F.lit(float(threshold))
    return cond.cast("int")


def confusion_counts(
    df: DataFrame,
    keys: Sequence[str] = SCORE_KEYS,
    threshold: float = 0.5,
    score: str = "p",
    strict: bool = False,
    pred_col: str | None = None,
) -> DataFrame:
    """``keys, n, tp, fp, tn, fn`` per key. Uses ``pred_col`` when given, else thresholds the score."""
    pred = F.col(pred_col) if pred_col else predicted(score, threshold, strict)
    counts = confusion_count_columns(F.col("label"), pred)
    return df.groupBy(*keys).agg(
        F.count("*").alias("n"), *[c.alias(name) for name, c in counts.items()]
    )


def metrics_from_counts(counts: DataFrame, keys: Sequence[str], threshold: float | None = 0.5) -> DataFrame:
    """Threshold metrics from a table of confusion counts."""
    m = threshold_metric_columns(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    thr = [F.lit(float(threshold)).alias("threshold")] if threshold is not None else []
    return counts.select(*keys, *thr, *[m[name].alias(name) for name in THRESHOLD_METRICS])


def confusion_matrix(df: DataFrame, keys: Sequence[str] = SCORE_KEYS, threshold: float = 0.5) -> DataFrame:
    """Four rows per key: ``actual, predicted, n``, empty cells as 0."""
    counts = confusion_counts(df, keys, threshold)
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("n")),
    )
    return counts.select(*keys, F.inline(cells))


def threshold_metrics(
    df: DataFrame, keys: Sequence[str] = SCORE_KEYS, threshold: float = 0.5, strict: bool = False
) -> DataFrame:
    """Accuracy, precision, recall, F1, macro-F1 and balanced accuracy per key."""
    return metrics_from_counts(confusion_counts(df, keys, threshold, strict=strict), keys, threshold)


def brier_score(df: DataFrame, keys: Sequence[str] = SCORE_KEYS, score: str = "p") -> DataFrame:
    """``keys, n, brier_score`` = mean squared error of the probability."""
    err = F.col(score) - F.col("label")
    return df.groupBy(*keys).agg(F.count("*").alias("n"), F.avg(err * err).alias("brier_score"))


def score_counts(df: DataFrame, keys: Sequence[str] = SCORE_KEYS, score: str = "p") -> DataFrame:
    """Positives and negatives per key and distinct score."""
    return df.groupBy(*keys, score).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )


def ranked_counts(df: DataFrame, keys: Sequence[str] = SCORE_KEYS, score: str = "p") -> DataFrame:
    """Per key and distinct score, in descending score order.

    Columns: ``keys, score, pos, neg, tp, fp`` (rows with score >= this one),
    ``idx`` (1 for the highest score), ``n_pos, n_neg`` (class totals) and ``m``
    (distinct scores of the key).
    """
    return rank_score_counts(score_counts(df, keys, score), keys, score)


def rank_score_counts(counts: DataFrame, keys: Sequence[str] = SCORE_KEYS, score: str = "p") -> DataFrame:
    """:func:`ranked_counts` from an existing :func:`score_counts` table."""
    keys = list(keys)
    counts = counts.withColumn("_desc", -F.col(score)).withColumn("_one", F.lit(1))
    cum = running_totals(counts, keys, "_desc", ["pos", "neg", "_one"], index="idx", totals=True)
    return cum.select(
        *keys,
        score,
        "pos",
        "neg",
        F.col("cum_pos").alias("tp"),
        F.col("cum_neg").alias("fp"),
        "idx",
        F.col("total_pos").alias("n_pos"),
        F.col("total_neg").alias("n_neg"),
        F.col("total__one").alias("m"),
    )


def areas_from_ranked(ranked: DataFrame, keys: Sequence[str] = SCORE_KEYS) -> DataFrame:
    """``keys, roc_auc, pr_auc`` from a ranked count table; both null unless both classes occur."""
    keys = list(keys)
    agg = ranked.groupBy(*keys).agg(
        F.sum(F.col("neg") * (2 * F.col("tp") - F.col("pos"))).alias("_twice"),
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_ap"),
        F.first("n_pos").alias("n_pos"),
        F.first("n_neg").alias("n_neg"),
    )
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return agg.select(
        *keys,
        F.when(both, F.col("_twice") / (2.0 * F.col("n_pos") * F.col("n_neg"))).cast("double").alias("roc_auc"),
        F.when(both, F.col("_ap") / F.col("n_pos")).cast("double").alias("pr_auc"),
    )


def roc_auc(df: DataFrame, keys: Sequence[str] = SCORE_KEYS, score: str = "p") -> DataFrame:
    """Probability that a positive outranks a negative, ties counting one half; null for one class."""
    return areas_from_ranked(ranked_counts(df, keys, score), keys).drop("pr_auc")


def average_precision(df: DataFrame, keys: Sequence[str] = SCORE_KEYS, score: str = "p") -> DataFrame:
    """Step-wise area under the precision-recall curve (``pr_auc``); null for one class."""
    return areas_from_ranked(ranked_counts(df, keys, score), keys).drop("roc_auc")


def counts_at_threshold(counts: DataFrame, keys: Sequence[str], threshold, score: str = "p") -> DataFrame:
    """Confusion counts and Brier score from a :func:`score_counts` table (predict 1 when score >= t)."""
    keys = list(keys)
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    s, pos, neg = F.col(score), F.col("pos"), F.col("neg")
    hit = s >= thr
    return counts.groupBy(*keys).agg(
        F.sum(pos + neg).alias("n"),
        F.sum(F.when(hit, pos).otherwise(0)).alias("tp"),
        F.sum(F.when(hit, neg).otherwise(0)).alias("fp"),
        F.sum(F.when(hit, 0).otherwise(neg)).alias("tn"),
        F.sum(F.when(hit, 0).otherwise(pos)).alias("fn"),
        (F.sum(pos * (1 - s) * (1 - s) + neg * s * s) / F.sum(pos + neg)).alias("brier_score"),
    )


def roc_curve(df: DataFrame, keys: Sequence[str] = SCORE_KEYS, score: str = "p") -> DataFrame:
    """ROC points per key with both classes: ``point, threshold, fpr, tpr``.

    Collinear inner points are dropped (both count sequences have zero second
    difference there), then (0, 0) at threshold +Infinity is prepended.
    """
    keys = list(keys)
    r = ranked_counts(df, keys, score).where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    nxt = r.select(*keys, (F.col("idx") - 1).alias("idx"), F.col("pos").alias("_npos"), F.col("neg").alias("_nneg"))
    kept = (
        r.join(nxt, keys + ["idx"], "left")
        .where(
            (F.col("idx") == 1)
            | (F.col("idx") == F.col("m"))
            | (F.col("_npos") != F.col("pos"))
            | (F.col("_nneg") != F.col("neg"))
        )
        .withColumn("_one", F.lit(1))
    )
    numbered = running_totals(kept, keys, "idx", ["_one"], index="point")
    points = numbered.select(
        *keys,
        F.col("point").cast("int").alias("point"),
        F.col(score).cast("double").alias("threshold"),
        (F.col("fp") / F.col("n_neg")).alias("fpr"),
        (F.col("tp") / F.col("n_pos")).alias("tpr"),
    )
    origin = r.select(*keys).distinct().select(
        *keys,
        F.lit(0).alias("point"),
        F.lit(float("inf")).alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(points)


def pr_curve(df: DataFrame, keys: Sequence[str] = SCORE_KEYS, score: str = "p") -> DataFrame:
    """Precision and recall per distinct score for keys with a positive, plus the end row.

    ``point`` numbers rows by ascending threshold from 0; the end row
    (threshold null, recall 0, precision 1) comes last. ``baseline`` = P / rows.
    """
    keys = list(keys)
    r = ranked_counts(df, keys, score).where(F.col("n_pos") > 0)
    baseline = F.col("n_pos") / (F.col("n_pos") + F.col("n_neg"))
    rows = r.select(
        *keys,
        (F.col("m") - F.col("idx")).cast("int").alias("point"),
        F.col(score).cast("double").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / F.col("n_pos")).alias("recall"),
        baseline.alias("baseline"),
    )
    end = r.where(F.col("idx") == 1).select(
        *keys,
        F.col("m").cast("int").alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
        baseline.alias("baseline"),
    )
    return rows.unionByName(end)


def calibration_curve(
    df: DataFrame, keys: Sequence[str] = SCORE_KEYS, score: str = "p", n_bins: int = 8, tolerance: float = 0.0
) -> DataFrame:
    """Mean score and positive rate per quantile bin.

    Edges are the inner ``1/n_bins .. (n_bins-1)/n_bins`` quantiles (linear
    interpolation); ``bin = 1 + edges strictly below the score``, so a score on
    an edge goes to the lower bin and tied scores never split. Scores up to
    ``tolerance`` above an edge count as equal to it. Empty bins are absent.
    """
    keys = list(keys)
    counts = score_counts(df, keys, score)
    probs = [i / n_bins for i in range(1, n_bins)]
    q = exact_quantiles(df, keys, score, probs)
    edges = q.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("q", "quantile"))), lambda s: s["quantile"]).alias("_edges")
    )
    s = F.col(score)
    binned = counts.join(edges, keys).withColumn("bin", 1 + F.size(F.filter("_edges", lambda e: e < s - tolerance)))
    return binned.groupBy(*keys, F.col("bin").cast("int").alias("bin")).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"),
        (F.sum(s * (F.col("pos") + F.col("neg"))) / F.sum(F.col("pos") + F.col("neg"))).alias("mean_predicted"),
        (F.sum("pos") / F.sum(F.col("pos") + F.col("neg"))).alias("fraction_positive"),
    )


def classification_report(df: DataFrame, keys: Sequence[str] = SCORE_KEYS, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support plus accuracy, macro and weighted rows."""
    keys = list(keys)
    c = confusion_counts(df, keys, threshold)
    tp, fp, tn, fn, n = (F.col(x) for x in ("tp", "fp", "tn", "fn", "n"))
    neg = dict(precision=ratio(tn, tn + fn), recall=ratio(tn, tn + fp), f1=ratio(2 * tn, 2 * tn + fn + fp), support=(tn + fp).cast("double"))
    pos = dict(precision=ratio(tp, tp + fp), recall=ratio(tp, tp + fn), f1=ratio(2 * tp, 2 * tp + fp + fn), support=(tp + fn).cast("double"))
    acc = ratio(tp + tn, n)
    nd = n.cast("double")

    def row(name, precision, recall, f1, support):
        return F.struct(
            F.lit(name).alias("row"),
            precision.alias("precision"),
            recall.alias("recall"),
            f1.alias("f1_score"),
            support.alias("support"),
        )

    def weighted(metric):
        return ratio(neg[metric] * neg["support"] + pos[metric] * pos["support"], nd)

    rows = F.array(
        row("negative", neg["precision"], neg["recall"], neg["f1"], neg["support"]),
        row("positive", pos["precision"], pos["recall"], pos["f1"], pos["support"]),
        row("accuracy", acc, acc, acc, acc),
        row(
            "macro avg",
            (neg["precision"] + pos["precision"]) / 2,
            (neg["recall"] + pos["recall"]) / 2,
            (neg["f1"] + pos["f1"]) / 2,
            nd,
        ),
        row("weighted avg", weighted("precision"), weighted("recall"), weighted("f1"), nd),
    )
    return c.select(*keys, F.inline(rows))


def model_performance(
    df: DataFrame, keys: Sequence[str] = SCORE_KEYS, threshold: float = 0.5, score: str = "p"
) -> DataFrame:
    """Nine headline metrics per key: threshold metrics, Brier score, ROC-AUC and PR-AUC.

    All nine come from one per-(key, distinct score) count table, so the raw
    rows are read and shuffled once.
    """
    keys = list(keys)
    counts = score_counts(df, keys, score).cache()
    at = counts_at_threshold(counts, keys, threshold, score)
    m = threshold_metric_columns(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    head = at.select(
        *keys, F.lit(float(threshold)).alias("threshold"), *[m[x].alias(x) for x in THRESHOLD_METRICS], "brier_score"
    )
    return head.join(areas_from_ranked(rank_score_counts(counts, keys, score), keys), keys)


def metrics_unpivot(perf: DataFrame, keys: Sequence[str] = ("run_id", "model")) -> DataFrame:
    """Four headline metrics as ``(keys, display_model, metric, score)`` rows."""
    keys = list(keys)
    long = perf.select(
        *keys,
        *[F.col(m).cast("double").alias(m) for m in ("macro_f1", "roc_auc", "pr_auc", "balanced_accuracy")],
    ).unpivot(keys, ["macro_f1", "roc_auc", "pr_auc", "balanced_accuracy"], "metric", "score")
    display = F.when(F.col("model") == "WeightedEnsemble", F.lit("WeightedEns")).otherwise(F.col("model"))
    return long.select(*keys, display.alias("display_model"), "metric", "score")


def model_rank_column(model: str = "model"):
    """Position of a model in the fixed study order; unknown models come after, by name."""
    order = F.array(*[F.lit(m) for m in MODEL_ORDER])
    pos = F.array_position(order, F.col(model))
    return F.when(pos > 0, pos).otherwise(F.lit(len(MODEL_ORDER) + 1))


def best_model(perf: DataFrame, keys: Sequence[str] = ("run_id", "split")) -> DataFrame:
    """Top model per key by macro-F1 rounded to 9 places; ties to the earlier model in the study order."""
    keys = list(keys)
    cand = perf.select(
        *keys,
        "model",
        "macro_f1",
        F.struct(
            (-F.round(F.col("macro_f1"), 9)).alias("neg_score"),
            model_rank_column().alias("order"),
            F.col("model").alias("name"),
        ).alias("_rank"),
    )
    ranked = cand.groupBy(*keys).agg(F.min_by(F.struct("model", "macro_f1"), "_rank").alias("_best"))
    second = cand.join(ranked.select(*keys, F.col("_best.model").alias("_b")), keys).where(
        F.col("model") != F.col("_b")
    )
    runner = second.groupBy(*keys).agg(F.min_by("model", "_rank").alias("runner_up"))
    return ranked.join(runner, keys, "left").select(
        *keys, F.col("_best.model").alias("model"), F.col("_best.macro_f1").alias("macro_f1"), "runner_up"
    )


def top_k_table(perf: DataFrame, k: int = 3, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Top ``k`` models per key by ROC-AUC (nulls last, ties by name), report columns rounded to 4 places."""
    from pyspark.sql import Window

    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col("roc_auc").desc_nulls_last(), F.col("model").asc())
    ranked = perf.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        *keys,
        F.col("rank").cast("int").alias("rank"),
        "model",
        *[F.round(F.col(c), 4).alias(c) for c in ("macro_f1", "roc_auc", "pr_auc")],
    )


def explain_row_pick(df: DataFrame, keys: Sequence[str] = ("run_id", "model"), threshold: float = 0.5) -> DataFrame:
    """Per key: lowest row_id that is a true positive, else a positive, else any row."""
    keys = list(keys)
    priority = (
        F.when((F.col("label") == 1) & (F.col("p") >= F.lit(threshold)), 0)
        .when(F.col("label") == 1, 1)
        .otherwise(2)
    )
    pick = df.groupBy(*keys).agg(F.min(F.struct(priority.alias("prio"), "row_id", "label", "p")).alias("_pick"))
    reason = F.element_at(F.array(F.lit("true_positive"), F.lit("positive"), F.lit("first")), F.col("_pick.prio") + 1)
    return pick.select(
        *keys,
        F.col("_pick.row_id").alias("row_id"),
        F.col("_pick.label").alias("label"),
        F.col("_pick.p").alias("p"),
        reason.alias("reason"),
    )


def positive_score(scores: DataFrame) -> DataFrame:
    """One ranking score per prediction: probability, else margin, else the hard label."""
    score = F.coalesce(F.col("p"), F.col("margin"), F.col("pred").cast("double"))
    source = (
        F.when(F.col("p").isNotNull(), "probability").when(F.col("margin").isNotNull(), "margin").otherwise("label")
    )
    return scores.select("run_id", "model", "row_id", "split", "label", score.alias("score"), source.alias("source"))


def threshold_predict(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Hard labels at a threshold (``p >= t``) and by argmax (``p > 0.5``, a tie gives class 0)."""
    return df.select(
        "run_id",
        "model",
        "row_id",
        "split",
        "label",
        "p",
        predicted("p", threshold).alias("pred_threshold"),
        predicted("p", 0.5, strict=True).alias("pred_argmax"),
    )
