"""Jobs that prepare features on the training split and fit, score and calibrate the models.

The group holdout split assigns every group to train, val or test; every
fitted statistic (medians, variances, correlations, quartiles, mutual
information, selection, model parameters) comes from train rows only, and
val and test rows are only transformed and scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators import models as mdl
from leakguard.operators.calibration import apply_platt, platt_fit
from leakguard.operators.evaluation import current_scores
from leakguard.operators.prepare import PreparationFit, fit_preparation
from leakguard.plans.scans import samples_in_place
from leakguard.plans.splits import _HOLDOUT, holdout_assignment
from leakguard.session import scratch_path
from leakguard.sources.tables import looked_up, read_table

DEFAULT_K = 30


def split_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> tuple[DataFrame, list[str]]:
    """Samples with their holdout split: ``row_id, group_id, label, split, features``."""
    samples, feats = samples_in_place(spark, data_dir)
    assignment = holdout_assignment(spark, samples, seed)
    rows = looked_up(samples, assignment.select("group_id", "split"), "group_id", "split_samples")
    return rows.select("row_id", "group_id", "label", "split", "features"), feats


def train_fit(spark: SparkSession, data_dir: str, seed: int = 42, upto: str = "selection") -> tuple[DataFrame, PreparationFit]:
    """Split rows and the preparation fitted on their train split, as far as stage ``upto``."""
    rows, feats = split_rows(spark, data_dir, seed)
    return rows, fit_preparation(rows.where(F.col("split") == "train"), feats, fit_id="train", seed=seed, upto=upto)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training medians per feature position; features without a training value are dropped."""
    return train_fit(spark, data_dir, upto="impute")[1].impute_table(spark)


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population variance of each imputed feature on train rows; constant features are not kept."""
    return train_fit(spark, data_dir, upto="variance")[1].variance_table(spark)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute Pearson correlation of every pair of variance-kept features on imputed train rows."""
    return train_fit(spark, data_dir, upto="correlation")[1].correlation_table(spark)


def correlation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features dropped for correlation above 0.95 with any earlier feature (not greedy)."""
    return train_fit(spark, data_dir, upto="correlation")[1].correlation_filter_table(spark)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training quartiles and IQR of each correlation-kept feature."""
    return train_fit(spark, data_dir, upto="scale")[1].robust_table(spark)


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-neighbour mutual information of each prepared feature with the label on train rows."""
    return train_fit(spark, data_dir)[1].mi_table(spark)


def mrmr_select(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` features chosen greedily by relevance minus mean redundancy."""
    return train_fit(spark, data_dir)[1].mrmr_table(spark, k)


def selected_features(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Names and scaling of the features in the transformed arrays, in slot order."""
    return train_fit(spark, data_dir)[1].selected_table(spark, k)


def preprocess_fit_transform(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Every samples row as its ``k`` selected, scaled features; the fitted state is stored per fit_id."""
    rows, fit = train_fit(spark, data_dir)
    fit.state_table(spark).write.mode("error").parquet(scratch_path(spark, "preparation_state"))
    return fit.transform(rows, k).select("row_id", "split", "label", "features")


def _prepared(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> tuple[DataFrame, DataFrame]:
    rows, fit = train_fit(spark, data_dir)
    prepared = fit.transform(rows, k).select("row_id", "split", "label", "features")
    return prepared.where(F.col("split") == "train"), prepared.where(F.col("split").isin("val", "test"))


def _score(name: str, spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    train, held = _prepared(spark, data_dir)
    return mdl.fit_model(name, train, params)(held)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted L2 logistic regression (C = 1) scored on val and test rows."""
    return _score("LR", spark, data_dir).select("row_id", "split", "label", "p", "margin")


def rbf_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted RBF-kernel margin classifier (gamma 0.01, C = 1) on val and test rows."""
    out = _score("SVM", spark, data_dir)
    return out.select("row_id", "split", "label", "margin", (F.col("margin") > 0).cast("int").alias("pred"))


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted forest of 200 bootstrap trees (depth 8, leaf 2, sqrt features) on val and test rows."""
    return _score("RF", spark, data_dir).select("row_id", "split", "label", "p")


def randomized_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted forest of 200 subsampled trees without bootstrap on val and test rows."""
    return _score("ET", spark, data_dir).select("row_id", "split", "label", "p")


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (100 rounds, rate 0.1, depth 3, subsample 0.8) on val and test rows."""
    return _score("GB", spark, data_dir).select("row_id", "split", "label", "p", "margin")


def mlp_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward network with hidden layers 64 and 32 on val and test rows."""
    return _score("MLP", spark, data_dir).select("row_id", "split", "label", "p")


def knn_classify(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Vote of the 5 nearest train rows in the robust-scaled space of correlation-kept features."""
    rows, fit = train_fit(spark, data_dir)
    space = fit.transform_all(rows).select("row_id", "split", "label", "features")
    train = space.where(F.col("split") == "train")
    held = space.where(F.col("split").isin("val", "test"))
    votes = mdl.knn_classify(train, held, k=k)
    return held.select("row_id", "split", "label").join(votes, "row_id")


CALIBRATION_KEYS = ["run_id", "model"]


def calibration_input(scores: DataFrame) -> DataFrame:
    """Score to calibrate per row: the margin for LR, SVM and GB, the probability otherwise."""
    s = F.when(F.col("model").isin("LR", "SVM", "GB"), F.col("margin")).otherwise(F.col("p"))
    return current_scores(scores).select("run_id", "model", "row_id", "split", "label", s.alias("s"))


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platt scaling per run and model fitted on val rows, applied to val and test rows."""
    rows = calibration_input(read_table(spark, data_dir, "model_scores")).where(F.col("s").isNotNull())
    params = platt_fit(rows.where(F.col("split") == "val"), CALIBRATION_KEYS)
    held = rows.where(F.col("split").isin("val", "test"))
    return apply_platt(held, params, CALIBRATION_KEYS).select(
        "run_id", "model", "row_id", "split", "label", "s", "a", "b", "p_calibrated"
    )


_TRAIN_LONG = f"""{_HOLDOUT},
tr AS (SELECT s.row_id, s.features FROM s JOIN assign a USING (group_id) WHERE a.split = 'train'),
lg AS (SELECT row_id, (i - 1)::INT AS pos, features[i] AS x FROM tr, range(1, 181) AS t(i)),
med AS (SELECT pos, count(x) AS n_values, quantile_cont(x, 0.5) AS median FROM lg GROUP BY pos),
imp AS (SELECT lg.row_id, lg.pos, coalesce(lg.x, med.median) AS x FROM lg JOIN med USING (pos) WHERE med.n_values > 0),
var AS (SELECT pos, var_pop(x) AS variance, max(x) > min(x) AS kept FROM imp GROUP BY pos),
pairs AS (SELECT a.pos AS pos_i, b.pos AS pos_j, coalesce(abs(corr(a.x, b.x)), 0.0) AS abs_r
          FROM imp a JOIN imp b ON a.row_id = b.row_id AND a.pos < b.pos
          WHERE a.pos IN (SELECT pos FROM var WHERE kept) AND b.pos IN (SELECT pos FROM var WHERE kept)
          GROUP BY a.pos, b.pos),
cf AS (SELECT v.pos, min(p.pos_i) AS by_pos
       FROM var v LEFT JOIN pairs p ON p.pos_j = v.pos AND p.abs_r > 0.95 WHERE v.kept GROUP BY v.pos)"""

MEDIAN_IMPUTE_SQL = f"""
WITH {_TRAIN_LONG}
SELECT printf('feature_%04d', pos) AS feature, pos, n_values, CASE WHEN n_values > 0 THEN median END AS median,
       n_values = 0 AS dropped
FROM med
"""

VARIANCE_FILTER_SQL = f"""
WITH {_TRAIN_LONG}
SELECT printf('feature_%04d', pos) AS feature, variance, kept FROM var
"""

CORRELATION_MATRIX_SQL = f"""
WITH {_TRAIN_LONG}
SELECT pos_i, pos_j, printf('feature_%04d', pos_i) AS feature_i, printf('feature_%04d', pos_j) AS feature_j, abs_r
FROM pairs
"""

CORRELATION_FILTER_SQL = f"""
WITH {_TRAIN_LONG}
SELECT printf('feature_%04d', pos) AS feature, by_pos IS NULL AS kept,
       CASE WHEN by_pos IS NOT NULL THEN printf('feature_%04d', by_pos) END AS dropped_by
FROM cf
"""

ROBUST_SCALE_SQL = f"""
WITH {_TRAIN_LONG},
q AS (SELECT pos, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM imp WHERE pos IN (SELECT pos FROM cf WHERE by_pos IS NULL) GROUP BY pos)
SELECT printf('feature_%04d', pos) AS feature, q1, median, q3, CASE WHEN q3 - q1 = 0 THEN 1.0 ELSE q3 - q1 END AS iqr
FROM q
"""
