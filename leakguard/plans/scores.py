"""Jobs over the prediction log (``model_scores``): metrics, curves, ensembles and grids.

Every job reads ``model_scores`` from ``data_dir``, drops exact repeats (rows
equal in ``score_id``) and evaluates all runs, models and splits in one plan.
The ``*_SQL`` constants state the same results in plain SQL; the tests run them
in DuckDB over the same files and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators import ensemble as ens
from leakguard.operators import evaluation as ev
from leakguard.plans._sql import COUNTS, KEYS, SCORED, areas, metric_exprs, ranked
from leakguard.session import scratch_path
from leakguard.sources.results import read_csv, write_csv
from leakguard.sources.tables import materialize, read_table

KEY_COLS = list(ev.SCORE_KEYS)


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def _prob_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.probability_rows(_scores(spark, data_dir))


def scores_with_ensemble(scores: DataFrame) -> DataFrame:
    """Probability rows plus the unweighted RF/ET/GB soft vote as model ``Ensemble``."""
    rows = ev.probability_rows(scores).select(*KEY_COLS, "row_id", "label", "p")
    vote = ens.soft_vote(scores).select(
        "run_id", F.lit("Ensemble").alias("model"), "split", "row_id", "label", "p"
    )
    return rows.unionByName(vote)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """2 x 2 counts of true against predicted class at 0.5 per run, model and split."""
    return ev.confusion_matrix(_prob_rows(spark, data_dir), KEY_COLS)


CONFUSION_MATRIX_SQL = f"""
WITH {SCORED}, {COUNTS}
SELECT {KEYS}, cell.actual, cell.predicted,
       CASE WHEN cell.actual = 0 AND cell.predicted = 0 THEN tn WHEN cell.actual = 0 THEN fp
            WHEN cell.predicted = 0 THEN fn ELSE tp END AS n
FROM c CROSS JOIN (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cell(actual, predicted)
"""


def threshold_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall, F1, macro-F1 and balanced accuracy at a threshold."""
    return ev.threshold_metrics(_prob_rows(spark, data_dir), KEY_COLS, threshold)


THRESHOLD_METRICS_SQL = f"""
WITH {SCORED}, {COUNTS}
SELECT {KEYS}, 0.5::DOUBLE AS threshold, {metric_exprs()}
FROM c
"""


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of the class-1 probability per run, model and split."""
    return ev.brier_score(_prob_rows(spark, data_dir), KEY_COLS)


BRIER_SCORE_SQL = f"""
WITH {SCORED}
SELECT {KEYS}, count(*) AS n, avg((p - label) * (p - label)) AS brier_score FROM sp GROUP BY {KEYS}
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per run, model and split; null for one class."""
    return ev.roc_auc(_prob_rows(spark, data_dir), KEY_COLS)


ROC_AUC_SQL = f"""
WITH {SCORED}, {areas("sp")}
SELECT {KEYS}, roc_auc FROM a
"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise area under the precision-recall curve per run, model and split."""
    return ev.average_precision(_prob_rows(spark, data_dir), KEY_COLS)


AVERAGE_PRECISION_SQL = f"""
WITH {SCORED}, {areas("sp")}
SELECT {KEYS}, pr_auc FROM a
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per run, model and split with both classes."""
    return ev.roc_curve(_prob_rows(spark, data_dir), KEY_COLS)


ROC_CURVE_SQL = f"""
WITH {SCORED}, {ranked("sp")},
nx AS (SELECT *, lead(pos) OVER w AS npos, lead(neg) OVER w AS nneg FROM r
       WHERE n_pos > 0 AND n_neg > 0 WINDOW w AS (PARTITION BY {KEYS} ORDER BY idx)),
kept AS (SELECT * FROM nx WHERE idx = 1 OR idx = m OR npos <> pos OR nneg <> neg)
SELECT {KEYS}, 0 AS point, 'Infinity'::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
FROM (SELECT DISTINCT {KEYS} FROM kept)
UNION ALL
SELECT {KEYS}, row_number() OVER (PARTITION BY {KEYS} ORDER BY idx) AS point, p AS threshold,
       fp::DOUBLE / n_neg AS fpr, tp::DOUBLE / n_pos AS tpr
FROM kept
"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points per run, model and split with a positive, plus the end row."""
    return ev.pr_curve(_prob_rows(spark, data_dir), KEY_COLS)


PR_CURVE_SQL = f"""
WITH {SCORED}, {ranked("sp")}
SELECT {KEYS}, (m - idx)::INT AS point, p AS threshold, tp::DOUBLE / (tp + fp) AS precision,
       tp::DOUBLE / n_pos AS recall, n_pos::DOUBLE / (n_pos + n_neg) AS baseline
FROM r WHERE n_pos > 0
UNION ALL
SELECT {KEYS}, m::INT AS point, NULL::DOUBLE AS threshold, 1.0::DOUBLE AS precision, 0.0::DOUBLE AS recall,
       n_pos::DOUBLE / (n_pos + n_neg) AS baseline
FROM r WHERE n_pos > 0 AND idx = 1
"""


def calibration_curve(spark: SparkSession, data_dir: str, n_bins: int = 8) -> DataFrame:
    """Mean probability against positive rate in quantile bins per run, model and split."""
    return ev.calibration_curve(_prob_rows(spark, data_dir), KEY_COLS, n_bins=n_bins)


CALIBRATION_CURVE_SQL = f"""
WITH {SCORED},
e AS (SELECT {KEYS}, quantile_cont(p, [0.125, 0.25, 0.375, 0.5, 0.625, 0.75, 0.875]) AS edges
      FROM sp GROUP BY {KEYS}),
b AS (SELECT sp.*, 1 + len(list_filter(e.edges, lambda x: x < sp.p)) AS bin
      FROM sp JOIN e USING (run_id, model, split))
SELECT {KEYS}, bin::INT AS bin, count(*) AS n, avg(p) AS mean_predicted, avg(label) AS fraction_positive
FROM b GROUP BY {KEYS}, bin
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy, macro and weighted rows."""
    return ev.classification_report(_prob_rows(spark, data_dir), KEY_COLS)


CLASSIFICATION_REPORT_SQL = f"""
WITH {SCORED}, {COUNTS},
k AS (
  SELECT *,
    CASE WHEN tn + fn > 0 THEN tn::DOUBLE / (tn + fn) ELSE 0.0 END AS p0,
    CASE WHEN tn + fp > 0 THEN tn::DOUBLE / (tn + fp) ELSE 0.0 END AS r0,
    CASE WHEN 2 * tn + fn + fp > 0 THEN 2.0 * tn / (2 * tn + fn + fp) ELSE 0.0 END AS f0,
    (tn + fp)::DOUBLE AS s0,
    CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END AS p1,
    CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS r1,
    CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
    (tp + fn)::DOUBLE AS s1, (tp + tn)::DOUBLE / n AS acc
  FROM c)
SELECT {KEYS}, 'negative' AS "row", p0 AS precision, r0 AS recall, f0 AS f1_score, s0 AS support FROM k
UNION ALL SELECT {KEYS}, 'positive', p1, r1, f1, s1 FROM k
UNION ALL SELECT {KEYS}, 'accuracy', acc, acc, acc, acc FROM k
UNION ALL SELECT {KEYS}, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::DOUBLE FROM k
UNION ALL SELECT {KEYS}, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f0 * s0 + f1 * s1) / n, n::DOUBLE FROM k
"""


def performance_table(scores: DataFrame) -> DataFrame:
    """Nine metrics per run, model and split, the soft-vote Ensemble included."""
    return ev.model_performance(scores_with_ensemble(scores), KEY_COLS)


def model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine headline metrics for every run, model and split, the Ensemble included.

    The table is stored once on shared storage and also written as one
    headered CSV folder per split.
    """
    perf = materialize(spark, performance_table(_scores(spark, data_dir)), "model_performance")
    out = scratch_path(spark, "model_performance_csv")
    for split in ("train", "val", "test"):
        write_csv(perf.where(F.col("split") == split), f"{out}/{split}")
    return perf


# Ensemble rows: the mean of RF, ET and GB probabilities for rows scored by all three.
_ENSEMBLE_ROWS = """
members AS (
  SELECT run_id, split, row_id, label,
         max(p) FILTER (WHERE model = 'RF') AS rf, max(p) FILTER (WHERE model = 'ET') AS et,
         max(p) FILTER (WHERE model = 'GB') AS gb
  FROM sp WHERE model IN ('RF', 'ET', 'GB') GROUP BY run_id, split, row_id, label),
allp AS (
  SELECT run_id, model, split, row_id, label, p FROM sp
  UNION ALL
  SELECT run_id, 'Ensemble', split, row_id, label, (rf + et + gb) / 3 FROM members
  WHERE rf IS NOT NULL AND et IS NOT NULL AND gb IS NOT NULL)"""

_PERF_CTES = f"""{SCORED}, {_ENSEMBLE_ROWS},
pc AS (
  SELECT {KEYS}, count_if(label = 1 AND p >= 0.5) AS tp, count_if(label = 0 AND p >= 0.5) AS fp,
         count_if(label = 0 AND p < 0.5) AS tn, count_if(label = 1 AND p < 0.5) AS fn,
         avg((p - label) * (p - label)) AS brier_score
  FROM allp GROUP BY {KEYS}),
{areas("allp")},
perf AS (
  SELECT {KEYS}, 0.5::DOUBLE AS threshold, {metric_exprs()}, brier_score, roc_auc, pr_auc
  FROM pc JOIN a USING (run_id, model, split))"""

MODEL_PERFORMANCE_SQL = f"""
WITH {_PERF_CTES}
SELECT * FROM perf
"""


def metrics_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four headline test metrics in long form with a display name."""
    perf = performance_table(_scores(spark, data_dir)).where(F.col("split") == "test")
    return ev.metrics_unpivot(perf)


METRICS_UNPIVOT_SQL = f"""
WITH {_PERF_CTES}
SELECT run_id, model, CASE WHEN model = 'WeightedEnsemble' THEN 'WeightedEns' ELSE model END AS display_model,
       metric, score
FROM (SELECT * FROM perf WHERE split = 'test')
UNPIVOT INCLUDE NULLS (score FOR metric IN (macro_f1, roc_auc, pr_auc, balanced_accuracy))
"""


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top model per run and split by macro-F1; the earlier model in the study order wins a tie."""
    return ev.best_model(performance_table(_scores(spark, data_dir)))


BEST_MODEL_SQL = f"""
WITH {_PERF_CTES},
o AS (SELECT *, row_number() OVER (PARTITION BY run_id, split ORDER BY round(macro_f1, 9) DESC,
        coalesce(list_position(['LR', 'SVM', 'RF', 'ET', 'GB', 'KNN', 'MLP', 'Ensemble'], model), 9), model) AS rk
      FROM perf)
SELECT a.run_id, a.split, a.model, a.macro_f1, b.model AS runner_up
FROM o a LEFT JOIN o b ON a.run_id = b.run_id AND a.split = b.split AND b.rk = 2
WHERE a.rk = 1
"""


def top_k_table(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top ``k`` test models per run by ROC-AUC, report columns rounded to 4 places."""
    perf = performance_table(_scores(spark, data_dir)).where(F.col("split") == "test")
    return ev.top_k_table(perf, k)


TOP_K_TABLE_SQL = f"""
WITH {_PERF_CTES},
o AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY roc_auc DESC NULLS LAST, model) AS rk
      FROM perf WHERE split = 'test')
SELECT run_id, rk::INT AS rank, model, round(macro_f1, 4) AS macro_f1, round(roc_auc, 4) AS roc_auc,
       round(pr_auc, 4) AS pr_auc
FROM o WHERE rk <= 3
"""


def explain_row_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test row to explain per run and model: first true positive, else first positive, else first row."""
    test = _prob_rows(spark, data_dir).where(F.col("split") == "test")
    return ev.explain_row_pick(test)


EXPLAIN_ROW_PICK_SQL = f"""
WITH {SCORED},
o AS (SELECT run_id, model, row_id, label, p,
             CASE WHEN label = 1 AND p >= 0.5 THEN 0 WHEN label = 1 THEN 1 ELSE 2 END AS prio
      FROM sp WHERE split = 'test'),
b AS (SELECT *, row_number() OVER (PARTITION BY run_id, model ORDER BY prio, row_id) AS rk FROM o)
SELECT run_id, model, row_id, label, p,
       CASE prio WHEN 0 THEN 'true_positive' WHEN 1 THEN 'positive' ELSE 'first' END AS reason
FROM b WHERE rk = 1
"""


def positive_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ranking score per prediction: probability, else margin, else hard label."""
    return ev.positive_score(ev.current_scores(_scores(spark, data_dir)))


POSITIVE_SCORE_SQL = """
SELECT run_id, model, row_id, split, label, coalesce(p, margin, pred::DOUBLE) AS score,
       CASE WHEN p IS NOT NULL THEN 'probability' WHEN margin IS NOT NULL THEN 'margin' ELSE 'label' END AS source
FROM (SELECT DISTINCT ON (score_id) * FROM model_scores)
"""


def threshold_predict(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Hard labels at a threshold and by argmax (a tie at 0.5 gives class 0)."""
    return ev.threshold_predict(_prob_rows(spark, data_dir), threshold)


THRESHOLD_PREDICT_SQL = f"""
WITH {SCORED}
SELECT run_id, model, row_id, split, label, p, (p >= 0.5)::INT AS pred_threshold, (p > 0.5)::INT AS pred_argmax
FROM sp
"""


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean RF, ET and GB probability per row scored by all three."""
    return ens.soft_vote(_scores(spark, data_dir))


SOFT_VOTE_SQL = f"""
WITH {SCORED}, {_ENSEMBLE_ROWS}
SELECT run_id, split, row_id, label, (rf + et + gb) / 3 AS p, ((rf + et + gb) / 3 > 0.5)::INT AS pred
FROM members WHERE rf IS NOT NULL AND et IS NOT NULL AND gb IS NOT NULL
"""


def weighted_soft_vote(spark: SparkSession, data_dir: str, weights=(1.0, 8.0, 1.0)) -> DataFrame:
    """Weighted mean of RF, ET and GB probabilities, weights normalised to sum to one."""
    return ens.weighted_vote(_scores(spark, data_dir), weights)


WEIGHTED_SOFT_VOTE_SQL = f"""
WITH {SCORED}, {_ENSEMBLE_ROWS}
SELECT run_id, split, row_id, label, 0.1 * rf + 0.8 * et + 0.1 * gb AS p,
       (0.1 * rf + 0.8 * et + 0.1 * gb > 0.5)::INT AS pred
FROM members WHERE rf IS NOT NULL AND et IS NOT NULL AND gb IS NOT NULL
"""


def ensemble_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """RF/ET/GB vote weights chosen on validation rows, with test metrics of the weighted vote."""
    return ens.ensemble_weight_search(_scores(spark, data_dir))


ENSEMBLE_WEIGHT_SEARCH_SQL = f"""
WITH {SCORED}, {_ENSEMBLE_ROWS},
mem AS (SELECT * FROM members WHERE rf IS NOT NULL AND et IS NOT NULL AND gb IS NOT NULL),
g AS (SELECT r.range AS wr, e.range AS we, 10 - r.range - e.range AS wg
      FROM range(0, 11) r CROSS JOIN range(0, 11) e WHERE r.range + e.range <= 10),
vp AS (SELECT run_id, wr, we, wg, label, (wr * rf + we * et + wg * gb) / 10.0 AS p
       FROM mem CROSS JOIN g WHERE split = 'val'),
vc AS (SELECT run_id, wr, we, wg, count_if(label = 1 AND p >= 0.5) AS tp, count_if(label = 0 AND p >= 0.5) AS fp,
              count_if(label = 0 AND p < 0.5) AS tn, count_if(label = 1 AND p < 0.5) AS fn,
              avg((p - label) * (p - label)) AS brier
       FROM vp GROUP BY ALL),
vm AS (SELECT run_id, wr, we, wg, brier, {metric_exprs()} FROM vc),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id
           ORDER BY round(macro_f1, 9) DESC, brier, wr, we, wg) AS rk FROM vm) WHERE rk = 1),
tp_ AS (SELECT m.run_id, 'WeightedEnsemble' AS model, 'test' AS split, m.label,
               (b.wr * m.rf + b.we * m.et + b.wg * m.gb) / 10.0 AS p
        FROM mem m JOIN best b USING (run_id) WHERE m.split = 'test'),
tc AS (SELECT run_id, count_if(label = 1 AND p >= 0.5) AS tp, count_if(label = 0 AND p >= 0.5) AS fp,
              count_if(label = 0 AND p < 0.5) AS tn, count_if(label = 1 AND p < 0.5) AS fn,
              avg((p - label) * (p - label)) AS test_brier_score
       FROM tp_ GROUP BY run_id),
{areas("tp_", prefix="test_")}
SELECT b.run_id, 'WeightedEnsemble' AS model, b.wr / 10 AS rf_weight, b.we / 10 AS et_weight,
       b.wg / 10 AS gb_weight, b.macro_f1 AS validation_macro_f1, b.brier AS validation_brier_score,
       0.5::DOUBLE AS test_threshold, {metric_exprs(prefix="test_")}, tc.test_brier_score,
       a.test_roc_auc, a.test_pr_auc
FROM best b JOIN tc USING (run_id) JOIN a USING (run_id)
"""


def threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and model, the 91-point grid threshold best on validation, with test metrics at it."""
    return ens.threshold_search(_prob_rows(spark, data_dir).select(*KEY_COLS, "label", "p"))


THRESHOLD_SEARCH_SQL = f"""
WITH {SCORED},
g AS (SELECT range AS i, range * ((0.95::DOUBLE - 0.05::DOUBLE) / 90) + 0.05::DOUBLE AS t FROM range(0, 91)),
vc AS (SELECT run_id, model, i, t, count_if(label = 1 AND p >= t) AS tp, count_if(label = 0 AND p >= t) AS fp,
              count_if(label = 0 AND p < t) AS tn, count_if(label = 1 AND p < t) AS fn
       FROM sp CROSS JOIN g WHERE split = 'val' GROUP BY ALL),
vm AS (SELECT run_id, model, i, t, {metric_exprs()} FROM vc),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, model
           ORDER BY round(macro_f1, 9) DESC, i) AS rk FROM vm) WHERE rk = 1),
tr AS (SELECT sp.run_id, sp.model, 'test' AS split, sp.label, sp.p, b.t
       FROM sp JOIN best b USING (run_id, model) WHERE sp.split = 'test'),
tc AS (SELECT run_id, model, count_if(label = 1 AND p >= t) AS tp, count_if(label = 0 AND p >= t) AS fp,
              count_if(label = 0 AND p < t) AS tn, count_if(label = 1 AND p < t) AS fn,
              avg((p - label) * (p - label)) AS test_brier_score
       FROM tr GROUP BY run_id, model),
{areas("tr", keys="run_id, model", prefix="test_")}
SELECT b.run_id, b.model, b.t AS best_threshold, b.macro_f1 AS validation_macro_f1,
       {metric_exprs(prefix="test_")}, tc.test_brier_score, a.test_roc_auc, a.test_pr_auc
FROM best b JOIN tc USING (run_id, model) JOIN a USING (run_id, model)
"""


def group_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups shared by each pair of splits within a run; any shared group flags a leak."""
    from leakguard.operators.splitting import split_overlap

    rows = ev.current_scores(_scores(spark, data_dir)).select("run_id", "group_id", "split")
    return split_overlap(rows, ["run_id"])


GROUP_LEAKAGE_CHECK_SQL = """
WITH g AS (SELECT DISTINCT run_id, group_id, split FROM model_scores),
pairs AS (SELECT * FROM (VALUES ('train', 'val'), ('train', 'test'), ('val', 'test')) AS t(split_a, split_b)),
runs AS (SELECT DISTINCT run_id FROM model_scores),
shared AS (SELECT a.run_id, a.split AS split_a, b.split AS split_b, count(DISTINCT a.group_id) AS n
           FROM g a JOIN g b ON a.run_id = b.run_id AND a.group_id = b.group_id
           GROUP BY ALL)
SELECT r.run_id, p.split_a, p.split_b, coalesce(s.n, 0) AS shared_groups, coalesce(s.n, 0) > 0 AS leaking
FROM runs r CROSS JOIN pairs p
LEFT JOIN shared s ON s.run_id = r.run_id AND s.split_a = p.split_a AND s.split_b = p.split_b
"""


PERFORMANCE_SCHEMA = (
    "run_id bigint, model string, split string, threshold double, accuracy double, precision double, "
    "recall double, f1 double, macro_f1 double, balanced_accuracy double, brier_score double, "
    "roc_auc double, pr_auc double"
)


def result_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model performance written as a headered CSV folder and read back with its types."""
    perf = performance_table(_scores(spark, data_dir))
    path = write_csv(perf, scratch_path(spark, "model_performance_roundtrip"))
    return read_csv(spark, path, PERFORMANCE_SCHEMA)


RESULT_CSV_ROUNDTRIP_SQL = MODEL_PERFORMANCE_SQL
