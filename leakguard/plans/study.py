"""Study-level jobs: cross-validation, tuning, final evaluation, robustness and explanations.

Each job takes ``(spark, data_dir)``, ingests the class exports, applies the
group holdout split and keeps every fit on the rows the contract of that stage
allows (train for tuning and final fits, train plus val for cross-validation
and robustness, never test). Model parameters default to the library
defaults; pass tuned parameters (for example from :func:`tune_models`) to use them.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators import ensemble as ens
from leakguard.operators import evaluation as ev
from leakguard.operators import explain as xp
from leakguard.operators import models as mdl
from leakguard.operators import significance as sig
from leakguard.operators import splitting as sp
from leakguard.operators import tuning as tn
from leakguard.operators.calibration import apply_platt, platt_fit
from leakguard.operators.joint_fits import Preparation
from leakguard.operators.prepare import PreparationFit, fit_preparation, fit_preparations, fold_training_sets
from leakguard.plans.modeling import split_rows, train_fit
from leakguard.session import scratch_path
from leakguard.sources.results import write_csv, write_json_lines
from leakguard.sources.store import VersionedTable
from leakguard.sources.tables import lookup, materialize, read_table

CV_SEED_OFFSET = 10
STABILITY_SEED_OFFSET = 30
NESTED_SEED_OFFSET = 40
TREE_MODELS = ("RF", "ET", "GB")


def _params(models: Sequence[str], params_by_model: dict | None) -> dict[str, dict]:
    params_by_model = params_by_model or {}
    return {m: dict(params_by_model.get(m, tn.default_params(m))) for m in models}


def _train_val(spark: SparkSession, data_dir: str, seed: int):
    rows, feats = split_rows(spark, data_dir, seed)
    return rows.where(F.col("split").isin("train", "val")).select("row_id", "group_id", "label", "features"), feats


# ----- cross-validation and tests -------------------------------------------------------------


def cv_scores(
    spark: SparkSession, data_dir: str, models: Sequence[str] | None = None, params_by_model: dict | None = None, seed: int = 42
) -> DataFrame:
    """Held-out macro-F1 per model and grouped fold of train plus val, preparation refitted per fold."""
    rows, feats = _train_val(spark, data_dir, seed)
    cv = tn.CrossValidation.build(rows, feats, 5, seed + CV_SEED_OFFSET)
    scores = tn.cv_scores(cv, _params(mdl.model_names(models), params_by_model), seed)
    write_csv(scores, scratch_path(spark, "cv_scores_csv"))
    return scores


def ensemble_cv_scores(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Macro-F1 per run and grouped fold of the logged RF/ET/GB soft vote on train plus val rows."""
    scores = read_table(spark, data_dir, "model_scores")
    votes = ens.soft_vote(scores).where(F.col("split").isin("train", "val"))
    gid = ev.current_scores(scores).select("run_id", "row_id", "group_id").dropDuplicates(["run_id", "row_id"])
    v = votes.join(gid, ["run_id", "row_id"])
    groups = v.groupBy("run_id", "group_id").agg(
        F.min_by("label", "row_id").cast("int").alias("label"), F.count_distinct("row_id").alias("n_rows")
    )
    k = groups.groupBy("run_id").agg(
        F.greatest(F.lit(2), F.least(F.lit(5), F.least(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1))))
        .alias("k")
    )
    folds = sp.stratified_group_folds(groups.join(k, "run_id"), F.col("k"), seed + CV_SEED_OFFSET, keys=["run_id"])
    scored = v.join(folds.select("run_id", "group_id", "fold"), ["run_id", "group_id"]).withColumn(
        "pred", (F.col("p") > 0.5).cast("int")
    )
    return tn.macro_f1_table(scored, ["run_id", "fold"]).select(
        "run_id", F.lit("Ensemble").alias("model"), F.col("fold").cast("int").alias("fold"), "macro_f1"
    )


ENSEMBLE_CV_SCORES_SQL = """
WITH sp AS (SELECT DISTINCT ON (score_id) * FROM model_scores),
m AS (SELECT run_id, split, row_id, label,
             max(p) FILTER (WHERE model = 'RF') AS rf, max(p) FILTER (WHERE model = 'ET') AS et,
             max(p) FILTER (WHERE model = 'GB') AS gb
      FROM sp WHERE model IN ('RF', 'ET', 'GB') AND p IS NOT NULL GROUP BY ALL),
v AS (SELECT run_id, row_id, label, (rf + et + gb) / 3 AS p FROM m
      WHERE rf IS NOT NULL AND et IS NOT NULL AND gb IS NOT NULL AND split IN ('train', 'val')),
gid AS (SELECT DISTINCT ON (run_id, row_id) run_id, row_id, group_id FROM sp),
vg AS (SELECT v.*, gid.group_id FROM v JOIN gid USING (run_id, row_id)),
g AS (SELECT run_id, group_id, arg_min(label, row_id)::INT AS label, count(DISTINCT row_id) AS n_rows FROM vg GROUP BY ALL),
k AS (SELECT run_id, greatest(2, least(5, least(count_if(label = 0), count_if(label = 1)))) AS k FROM g GROUP BY run_id),
f AS (SELECT g.run_id, g.group_id,
             ((row_number() OVER (PARTITION BY g.run_id ORDER BY g.label, g.n_rows DESC, md5('52:' || g.group_id)) - 1)
               % k.k + 1)::INT AS fold
      FROM g JOIN k USING (run_id)),
c AS (SELECT run_id, fold, count_if(label = 1 AND p > 0.5) AS tp, count_if(label = 0 AND p > 0.5) AS fp,
             count_if(label = 0 AND p <= 0.5) AS tn, count_if(label = 1 AND p <= 0.5) AS fn
      FROM vg JOIN f USING (run_id, group_id) GROUP BY ALL)
SELECT run_id, 'Ensemble' AS model, fold,
       (CASE WHEN tp + fn + fp > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END
        + CASE WHEN tn + fp + fn > 0 THEN 2.0 * tn / (2 * tn + fn + fp) ELSE 0 END)
       / ((tp + fn + fp > 0)::INT + (tn + fp + fn > 0)::INT) AS macro_f1
FROM c
"""


def cv_model_comparison(
    spark: SparkSession, data_dir: str, models: Sequence[str] | None = None, params_by_model: dict | None = None, seed: int = 42
) -> DataFrame:
    """Fold scores of every model plus the soft vote on the same folds, with Friedman and Wilcoxon tests."""
    rows, feats = _train_val(spark, data_dir, seed)
    cv = tn.CrossValidation.build(rows, feats, 5, seed + CV_SEED_OFFSET)
    params = _params(mdl.model_names(models), params_by_model)
    preds = tn.fold_predictions(cv, params, seed)
    scores = tn.cv_scores(cv, params, seed, preds)
    if all(m in params for m in TREE_MODELS):
        scores = scores.unionByName(tn.ensemble_fold_scores(cv, params, seed, preds))
    for d in preds.values():
        d.unpersist()
    write_csv(scores, scratch_path(spark, "cv_fold_scores_csv"))
    tests = sig.statistical_tests(scores.withColumn("experiment_id", F.lit(0).cast("bigint"))).drop("experiment_id")
    write_csv(tests, scratch_path(spark, "cv_tests_csv"))
    return tests


# ----- tuning ---------------------------------------------------------------------------------


def tune_models(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] | None = None,
    n_trials: int = 50,
    seed: int = 42,
    fast: bool = False,
    log_path: str | None = None,
) -> DataFrame:
    """Search every chosen model on grouped folds of the train rows; trials are logged and resumable.

    ``log_path`` names the trial log; an existing log is resumed. Best
    parameters are written as JSON lines (nulls kept) and the scores as CSV.
    """
    rows, feats = split_rows(spark, data_dir, seed)
    train = rows.where(F.col("split") == "train").select("row_id", "group_id", "label", "features")
    cv = tn.CrossValidation.build(train, feats, 5, seed)
    log = VersionedTable(spark, log_path or scratch_path(spark, "trial_log"))
    best = tn.param_search(cv, mdl.model_names(models), n_trials, seed, fast, log=log)
    write_json_lines(best, scratch_path(spark, "best_params_json"))
    write_csv(best, scratch_path(spark, "best_scores_csv"))
    return best


def param_search(spark: SparkSession, data_dir: str, n_trials: int = 50, models: Sequence[str] | None = None) -> DataFrame:
    """Best mean grouped-fold macro-F1 and parameters per model on the train rows."""
    return tune_models(spark, data_dir, models=models, n_trials=n_trials)


def _tuned(spark: SparkSession, data_dir: str, models: Sequence[str], seed: int) -> tuple[dict[str, dict], dict[str, float]]:
    """Best parameters and scores of a search over ``models``."""
    found = tune_models(spark, data_dir, models, seed=seed).collect()
    return {r["model"]: json.loads(r["best_params"]) for r in found}, {r["model"]: r["best_macro_f1"] for r in found}


# ----- final models ---------------------------------------------------------------------------


def final_score_table(
    spark: SparkSession, data_dir: str, models: Sequence[str] | None = None, params_by_model: dict | None = None, seed: int = 42
) -> DataFrame:
    """Calibrated val and test scores of every model fitted on train: ``score_id, run_id, model, split, row_id, label, p``."""
    rows, fit = train_fit(spark, data_dir, seed)
    params = _params(mdl.model_names(models), params_by_model)
    outs = []

    def one(model: str) -> DataFrame:
        k = int(params[model].get("mrmr_k", 30))
        prepared = fit.transform(rows, k)
        train = prepared.where(F.col("split") == "train").select("row_id", "label", "features")
        held = prepared.where(F.col("split").isin("val", "test")).select("row_id", "split", "label", "features")
        scored = mdl.fit_model(model, train, params[model], seed)(held)
        s = F.col("margin") if model in ("LR", "SVM", "GB") else F.col("p")
        return scored.select(F.lit(model).alias("model"), "row_id", "split", "label", s.alias("s"))

    with_s = None
    for part in tn._parallel([(lambda m=m: one(m)) for m in params]):
        outs.append(part)
    with_s = outs[0]
    for o in outs[1:]:
        with_s = with_s.unionByName(o)
    table = scratch_path(spark, "final_raw_scores")
    with_s.write.parquet(table)
    raw = spark.read.parquet(table)
    fitted = platt_fit(raw.where(F.col("split") == "val"), ["model"])
    cal = apply_platt(raw, fitted, ["model"])
    return cal.select(
        F.xxhash64("model", "row_id").alias("score_id"),
        F.lit(0).cast("bigint").alias("run_id"),
        "model",
        "split",
        "row_id",
        "label",
        F.col("p_calibrated").alias("p"),
        F.lit(None).cast("double").alias("margin"),
        F.lit(0).alias("pred"),
    )


def final_model_evaluation(
    spark: SparkSession, data_dir: str, models: Sequence[str] | None = None, params_by_model: dict | None = None, seed: int = 42
) -> DataFrame:
    """Val and test metrics of every calibrated model, the soft vote and the weight-searched vote.

    Without ``params_by_model``, the models are tuned first (:func:`tune_models`).
    """
    if params_by_model is None:
        params_by_model, _ = _tuned(spark, data_dir, mdl.model_names(models), seed)
    scores = final_score_table(spark, data_dir, models, params_by_model, seed)
    path = scratch_path(spark, "final_scores")
    scores.write.parquet(path)
    scores = spark.read.parquet(path)
    rows = scores.select("run_id", "model", "split", "row_id", "label", "p")
    have = {r[0] for r in scores.select("model").distinct().collect()}
    if all(m in have for m in TREE_MODELS):
        vote = ens.soft_vote(scores).select("run_id", F.lit("Ensemble").alias("model"), "split", "row_id", "label", "p")
        rows = rows.unionByName(vote)
    perf = ev.model_performance(rows, ["model", "split"])
    out = perf
    if all(m in have for m in TREE_MODELS):
        w = ens.ensemble_weight_search(scores)
        weighted = w.select(
            "model",
            F.lit("test").alias("split"),
            F.lit(0.5).alias("threshold"),
            *[F.col(f"test_{m}").alias(m) for m in ("accuracy", "precision", "recall", "f1", "macro_f1", "balanced_accuracy", "brier_score", "roc_auc", "pr_auc")],
        )
        out = perf.unionByName(weighted)
        write_csv(w, scratch_path(spark, "ensemble_weights_csv"))
    out_dir = scratch_path(spark, "final_reports")
    for split in ("val", "test"):
        write_csv(out.where(F.col("split") == split), f"{out_dir}/performance_{split}")
    write_csv(ev.classification_report(rows, ["model", "split"]), f"{out_dir}/classification_report")
    write_csv(ev.roc_curve(rows, ["model", "split"]), f"{out_dir}/roc_curve")
    write_csv(ev.pr_curve(rows, ["model", "split"]), f"{out_dir}/pr_curve")
    write_csv(ev.calibration_curve(rows, ["model", "split"]), f"{out_dir}/calibration_curve")
    write_csv(ens.threshold_search(rows.where(F.col("model") != "Ensemble"), ["model"]), f"{out_dir}/threshold_search")
    return out


# ----- robustness and explanations ------------------------------------------------------------


def feature_stability(
    spark: SparkSession, data_dir: str, mrmr_k: int = 30, seed: int = 42
) -> DataFrame:
    """How many grouped folds of train plus val select each feature when preparation is refitted per fold."""
    rows, feats = _train_val(spark, data_dir, seed)
    groups = sp.group_table(rows)
    k = sp.fold_count(groups, 5)
    folds = lookup(sp.stratified_group_folds(groups, k, seed + STABILITY_SEED_OFFSET).select("group_id", "fold"), "stability_lookup")
    folded = materialize(spark, rows.join(folds, "group_id"), "stability_folds")
    fits = fit_preparations(fold_training_sets(folded), feats, max_k=mrmr_k, seed=seed)
    counts: dict[str, int] = {}
    for fit in fits.values():
        for p in fit.selected(mrmr_k):
            counts[fit.names[p]] = counts.get(fit.names[p], 0) + 1
    out = spark.createDataFrame(
        [(f, c, k, 100.0 * c / k) for f, c in counts.items()],
        "feature string, selection_count int, n_folds int, stability_percent double",
    ).orderBy(F.col("selection_count").desc(), "feature")
    write_csv(out, scratch_path(spark, "feature_stability_csv"))
    return out


def _best_tree_model(rows: DataFrame, feats: Sequence[str], params_by_model: dict | None, seed: int, tuning: dict | None) -> str:
    """The tree ensemble to explain: best tuning score when given, else best validation macro-F1."""
    if tuning:
        return max(TREE_MODELS, key=lambda m: (tuning.get(m, -1.0), -TREE_MODELS.index(m)))
    return _best_on_val(rows, fit_preparation(rows.where(F.col("split") == "train"), feats, seed=seed), params_by_model, seed)


def _best_on_val(rows: DataFrame, fit: PreparationFit, params_by_model: dict | None, seed: int) -> str:
    """The tree ensemble with the best validation macro-F1 when fitted on train rows prepared by ``fit``."""
    params = _params(TREE_MODELS, params_by_model)
    best, best_score = None, -1.0
    for m in TREE_MODELS:
        prepared = fit.transform(rows, int(params[m].get("mrmr_k", 30)))
        train = prepared.where(F.col("split") == "train").select("row_id", "label", "features")
        val = prepared.where(F.col("split") == "val").select("row_id", "label", "features")
        scored = tn.hard_label(m, mdl.fit_model(m, train, params[m], seed)(val))
        score = tn.macro_f1_table(scored.withColumn("_k", F.lit(1)), ["_k"]).first()["macro_f1"]
        if score > best_score:
            best, best_score = m, score
    return best


def _refit_tree(rows: DataFrame, feats: Sequence[str], model: str, params_by_model: dict | None, seed: int, splits=("train", "val")):
    fit_rows = rows.where(F.col("split").isin(*splits))
    params = _params([model], params_by_model)[model]
    fit = fit_preparations(fit_rows.withColumn("fit_id", F.lit("refit")), feats, seed=seed)["refit"]
    k = int(params.get("mrmr_k", 30))
    train = fit.transform(fit_rows, k).select("row_id", "label", "features")
    scorer = mdl.fit_model(model, train, params, seed)
    names = [fit.names[p] for p in fit.selected(k)]
    return scorer.model, names, fit, k


def feature_importance(
    spark: SparkSession, data_dir: str, params_by_model: dict | None = None, tuning: dict | None = None, seed: int = 42
) -> DataFrame:
    """Impurity importance of the selected features from the best-tuned tree ensemble refitted on train plus val.

    Without ``tuning`` (scores by model), the tree ensembles are tuned first.
    """
    if tuning is None:
        params_by_model, tuning = _tuned(spark, data_dir, TREE_MODELS, seed)
    rows, feats = split_rows(spark, data_dir, seed)
    model_name = _best_tree_model(rows, feats, params_by_model, seed, tuning)
    model, names, _, _ = _refit_tree(rows, feats, model_name, params_by_model, seed)
    out = spark.createDataFrame(xp.impurity_importance(model, names), "feature string, importance double").orderBy(
        F.col("importance").desc(), "feature"
    )
    write_csv(out, scratch_path(spark, "feature_importance_csv"))
    return out


def shap_summary(
    spark: SparkSession, data_dir: str, params_by_model: dict | None = None, tuning: dict | None = None, seed: int = 42
) -> DataFrame:
    """Mean absolute tree-path attribution per selected feature over all test rows (best tree ensemble)."""
    rows, feats = split_rows(spark, data_dir, seed)
    model_name = _best_tree_model(rows, feats, params_by_model, seed, tuning)
    model, names, fit, k = _refit_tree(rows, feats, model_name, params_by_model, seed)
    test = fit.transform(rows.where(F.col("split") == "test"), k)
    return xp.mean_abs_attribution(spark, model, test, names).orderBy(F.col("mean_abs_shap").desc(), "feature")


def nested_cv(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] | None = None,
    outer_folds: int = 3,
    inner_folds: int = 3,
    n_trials: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Tuning-inclusive estimate over train plus val rows.

    For each outer grouped fold, all ``models`` are tuned on inner grouped folds
    of the other rows (``n_trials`` each), the winner is refitted on these rows
    and scores the held-out ones. One row per outer fold: ``selected_model``, its
    inner score, and accuracy, macro-F1, balanced accuracy and the areas under
    both curves on the held-out rows.
    """
    rows, feats = _train_val(spark, data_dir, seed)
    return nested_scores(rows, feats, mdl.model_names(models), outer_folds, inner_folds, n_trials, seed)


def nested_scores(
    rows: DataFrame, names: Sequence[str], models: Sequence[str], outer_folds: int, inner_folds: int, n_trials: int, seed: int
) -> DataFrame:
    """:func:`nested_cv` for rows ``row_id, group_id, label, features``."""
    spark = rows.sparkSession
    folded, k, inner = tn.nested_folds(rows, outer_folds, inner_folds, seed + NESTED_SEED_OFFSET)
    rows = materialize(spark, folded, "nested-folds")
    sets = {(0, o): f"0/{o}" for o in range(1, k + 1)} | {(o, i): f"{o}/{i}" for o in range(1, k + 1) for i in range(1, inner + 1)}
    fits = fit_preparations(tn.nested_training_sets(rows, k, inner), names, max_k=tn.MAX_MRMR_K, seed=seed)
    preparations = {key: Preparation.of(fits[name], tn.MAX_MRMR_K) for key, name in sets.items() if key[0]}
    wanted = {(m, t) for m in models for t in range(n_trials)}
    found = tn.trial_scores(rows, preparations, models, range(n_trials), wanted, seed, fast=True)

    def judge(outer: int) -> tuple:
        best = tn.best_trials({(m, t): f for (level, m, t), f in found.items() if level == outer})
        model = max(best, key=lambda m: (round(best[m][0], 9), -models.index(m)))
        params = tn.draw_params(model, best[model][1], seed, fast=True)
        prepared = fits[f"0/{outer}"].transform(rows, params["mrmr_k"]).select("row_id", "label", "features", F.get("folds", 0).alias("fold"))
        scored = mdl.fit_model(model, prepared.where(F.col("fold") != outer), params, seed)(prepared.where(F.col("fold") == outer))
        score, threshold = ("margin", 0.0) if model == "SVM" else ("p", 0.5)
        scored = scored.select("row_id", "label", F.col(score).alias("p"), F.lit(1).alias("_k")).persist()
        m = ev.threshold_metrics(scored, ["_k"], threshold).first()
        a = ev.areas_from_ranked(ev.ranked_counts(scored, ["_k"], "p"), ["_k"]).first()
        scored.unpersist()
        return outer, model, best[model][0], m["accuracy"], m["macro_f1"], m["balanced_accuracy"], a["roc_auc"], a["pr_auc"]

    return spark.createDataFrame(tn._parallel([(lambda o=o: judge(o)) for o in range(1, k + 1)]), NESTED_SCHEMA)


NESTED_SCHEMA = (
    "fold int, selected_model string, inner_best_macro_f1 double, outer_accuracy double, outer_macro_f1 double, "
    "outer_balanced_accuracy double, outer_roc_auc double, outer_pr_auc double"
)


def robustness_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-selection stability and a nested cross-validation, as one report table.

    Rows: ``check`` ('stability' or 'nested_cv'), ``item`` (feature or fold),
    ``value`` (stability percent or outer macro-F1), ``detail``.
    """
    stab = feature_stability(spark, data_dir).select(
        F.lit("stability").alias("check"), F.col("feature").alias("item"), F.col("stability_percent").alias("value"),
        F.concat(F.col("selection_count").cast("string"), F.lit("/"), F.col("n_folds").cast("string")).alias("detail"),
    )
    nested = nested_cv(spark, data_dir).select(
        F.lit("nested_cv").alias("check"), F.col("fold").cast("string").alias("item"), F.col("outer_macro_f1").alias("value"),
        F.col("selected_model").alias("detail"),
    )
    return stab.unionByName(nested)


def explain_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance and mean absolute path attribution per selected feature of the best tree ensemble."""
    seed = 42
    rows, feats = split_rows(spark, data_dir, seed)
    model_name = _best_tree_model(rows, feats, None, seed, None)
    model, names, fit, k = _refit_tree(rows, feats, model_name, None, seed)
    imp = spark.createDataFrame(xp.impurity_importance(model, names), "feature string, importance double")
    test = fit.transform(rows.where(F.col("split") == "test"), k)
    shap = xp.mean_abs_attribution(spark, model, test, names)
    return imp.join(shap, "feature").select(F.lit(model_name).alias("model"), "feature", "importance", "mean_abs_shap")


def study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study as one call; returns the final test metrics, other result tables are written as CSV."""
    from leakguard.plans import scans, splits

    write_csv(scans.dataset_summary(spark, data_dir), scratch_path(spark, "study_dataset_summary"))
    write_csv(splits.split_summary(spark, data_dir), scratch_path(spark, "study_split_summary"))
    tuned = tune_models(spark, data_dir)
    params = tn.best_params_by_model(tuned)
    tuning = {r["model"]: r["best_macro_f1"] for r in tuned.collect()}
    final = final_model_evaluation(spark, data_dir, params_by_model=params)
    write_csv(cv_model_comparison(spark, data_dir, params_by_model=params), scratch_path(spark, "study_tests"))
    write_csv(feature_stability(spark, data_dir), scratch_path(spark, "study_stability"))
    write_csv(feature_importance(spark, data_dir, params, tuning), scratch_path(spark, "study_importance"))
    write_csv(shap_summary(spark, data_dir, params, tuning), scratch_path(spark, "study_attribution"))
    return final.where(F.col("split") == "test")


def lime_explain(spark: SparkSession, data_dir: str, seed: int = 42, n_samples: int = xp.LIME_SAMPLES) -> DataFrame:
    """Quartile-rule surrogate weights for the picked test row of the best tree ensemble.

    The row is the first true positive of the model's test predictions, else
    the first positive, else the first row. Rules are in scaled units.
    """
    rows, fit = train_fit(spark, data_dir, seed)
    model_name = _best_on_val(rows, fit, None, seed)
    k = 30
    prepared = fit.transform(rows, k)
    train = prepared.where(F.col("split") == "train").select("row_id", "label", "features")
    test = prepared.where(F.col("split") == "test").select("row_id", "split", "label", "features")
    scorer = mdl.fit_model(model_name, train, None, seed)
    scored = scorer(test).withColumn("run_id", F.lit(0)).withColumn("model", F.lit(model_name))
    pick = ev.explain_row_pick(scored.where(F.col("p").isNotNull()))
    explain_rows = test.join(pick.select("row_id"), "row_id")
    names = [fit.names[p] for p in fit.selected(k)]
    out = xp.lime_explain(spark, scorer, train, explain_rows, names, n_samples=n_samples, seed=seed)
    return out.select(F.lit(model_name).alias("model"), F.col("row_id").alias("test_index"), "feature_rule", "lime_weight")
