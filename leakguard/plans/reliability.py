"""Jobs that tell where models and features can be relied on: subgroups, calibration, repeated scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators import evaluation as ev
from leakguard.operators.intervals import metric_intervals
from leakguard.plans._sql import SCORED, areas, metric_exprs
from leakguard.plans.modeling import sigmoid_calibration
from leakguard.plans.scans import SCAN_INGEST_SQL, raw_union, samples_table
from leakguard.plans.scores import _ENSEMBLE_ROWS, scores_with_ensemble
from leakguard.sources.scans import clean_eye, clean_site
from leakguard.sources.tables import materialize, read_table

SUBGROUP_METRICS = ["recall", "macro_f1", "balanced_accuracy", "brier_score", "roc_auc"]


def subgroup_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of every run and model by acquisition site, eye and year, and over all rows.

    ``roc_auc_gap`` is the subgroup's area minus that of all rows. Scans without
    a site or eye, or missing from the exports, form the subgroup null.
    """
    log = ev.current_scores(read_table(spark, data_dir, "model_scores"))
    patients = log.groupBy("run_id", "row_id").agg(F.min("group_id").alias("group_id"))
    exports = raw_union(spark, data_dir).where("scan_id is not null and patient_index is not null")
    scan = F.max_by(F.struct("site", "eye", "acquired_at"), "exported_at").alias("scan")
    scans = exports.groupBy(F.col("scan_id").alias("row_id")).agg(scan)
    values = {
        "all": F.lit("all"),
        "site": clean_site(F.col("scan.site")),
        "eye": clean_eye(F.col("scan.eye")),
        "year": F.year("scan.acquired_at").cast("string"),
    }
    # No subgroup is named by an empty text, so it can stand for null while rows are matched.
    parts = F.array(*[F.struct(F.lit(k).alias("dimension"), F.coalesce(v, F.lit("")).alias("subgroup")) for k, v in values.items()])
    test = scores_with_ensemble(log).where((F.col("split") == "test") & F.col("p").isNotNull())
    known = test.join(patients, ["run_id", "row_id"]).join(scans, "row_id", "left")
    rows = materialize(spark, known.select("run_id", "model", "group_id", "label", "p", F.inline(parts)), "subgroup_rows")
    keys = ["run_id", "model", "dimension", "subgroup"]
    by_group = rows.groupBy(*keys, "group_id").agg(F.count("*").alias("n"), F.sum("label").alias("positives"))
    sizes = by_group.groupBy(*keys).agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_groups"), F.sum("positives").alias("positives")
    )
    found = sizes.join(ev.model_performance(rows, keys).select(*keys, *SUBGROUP_METRICS), keys)
    whole = found.where("dimension = 'all'").select("run_id", "model", F.col("roc_auc").alias("whole"))
    return found.join(whole, ["run_id", "model"]).select(
        *keys[:3],
        F.nullif(F.col("subgroup"), F.lit("")).alias("subgroup"),
        "n_rows",
        "n_groups",
        "positives",
        *SUBGROUP_METRICS,
        (F.col("roc_auc") - F.col("whole")).alias("roc_auc_gap"),
    )


_PART = "run_id, model, dimension, subgroup"

SUBGROUP_PERFORMANCE_SQL = f"""
WITH {SCORED}, {_ENSEMBLE_ROWS}, samples AS ({SCAN_INGEST_SQL}),
g AS (SELECT run_id, row_id, min(group_id) AS grp FROM model_scores GROUP BY ALL),
t AS (SELECT a.run_id, a.model, a.label, a.p, g.grp, s.site, s.eye, year(s.acquired_at)::VARCHAR AS year
      FROM allp a JOIN g USING (run_id, row_id) LEFT JOIN samples s USING (row_id) WHERE a.split = 'test'),
x AS (SELECT run_id, model, label, p, grp, 'all' AS dimension, 'all' AS subgroup FROM t
      UNION ALL SELECT run_id, model, label, p, grp, 'site', coalesce(site, '') FROM t
      UNION ALL SELECT run_id, model, label, p, grp, 'eye', coalesce(eye, '') FROM t
      UNION ALL SELECT run_id, model, label, p, grp, 'year', coalesce(year, '') FROM t),
c AS (SELECT {_PART}, count(*) AS n_rows, count(DISTINCT grp) AS n_groups, sum(label)::BIGINT AS positives,
             count_if(label = 1 AND p >= 0.5) AS tp, count_if(label = 0 AND p >= 0.5) AS fp,
             count_if(label = 0 AND p < 0.5) AS tn, count_if(label = 1 AND p < 0.5) AS fn,
             avg((p - label) * (p - label)) AS brier_score FROM x GROUP BY {_PART}),
{areas("x", _PART)},
m AS (SELECT *, {metric_exprs()} FROM c JOIN a USING ({_PART}))
SELECT m.run_id, m.model, m.dimension, nullif(m.subgroup, '') AS subgroup, m.n_rows, m.n_groups, m.positives,
       {", ".join(f"m.{c}" for c in SUBGROUP_METRICS)}, m.roc_auc - w.roc_auc AS roc_auc_gap
FROM m JOIN m AS w ON w.run_id = m.run_id AND w.model = m.model AND w.dimension = 'all'
"""


def feature_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each feature's variance lies between patients rather than between scans of one patient.

    ``icc`` is the one-way intraclass correlation: 1 where scans of a patient
    always agree, around 0 or below where they differ as much as scans of
    different patients. It is null for constant features and where no patient,
    or only one, has several values.
    """
    samples, names = samples_table(spark, data_dir)
    cells = samples.select("group_id", F.posexplode("features").alias("pos", "x")).where("x is not null")
    patients = materialize(
        spark,
        cells.groupBy("pos", "group_id").agg(
            F.count("*").alias("n"),
            F.avg("x").alias("mean"),
            (F.var_pop("x") * F.count("*")).alias("inside"),
            F.min("x").alias("low"),
            F.max("x").alias("high"),
        ),
        "patient_means",
    )
    n = F.col("n").cast("double")
    totals = patients.groupBy("pos").agg(
        F.sum("n").alias("n_values"),
        F.count("*").alias("n_patients"),
        (F.sum(n * F.col("mean")) / F.sum("n")).alias("centre"),
        F.sum(n * n).alias("squares"),
        F.sum("inside").alias("inside"),
        (F.min("low") < F.max("high")).alias("varies"),
    )
    # One row per feature is sent to the patients' means.
    off = F.col("mean") - F.col("centre")
    between = patients.join(F.broadcast(totals.select("pos", "centre")), "pos").groupBy("pos").agg(F.sum(n * off * off).alias("between"))
    size, k = F.col("n_values"), F.col("n_patients")
    b, w = F.col("between") / (k - 1), F.col("inside") / (size - k)
    typical = (size - F.col("squares") / size) / (k - 1)
    icc = F.when((k > 1) & (size > k) & F.col("varies"), (b - w) / (b + (typical - 1) * w))
    features = spark.createDataFrame(list(enumerate(names)), "pos int, feature string")
    return features.join(totals, "pos", "left").join(between, "pos", "left").select(
        "feature", F.coalesce(size, F.lit(0)).alias("n_values"), F.coalesce(k, F.lit(0)).alias("n_patients"), icc.alias("icc")
    )


FEATURE_REPEATABILITY_SQL = f"""
WITH s AS ({SCAN_INGEST_SQL}),
c AS (SELECT printf('feature_%04d', i - 1) AS feature, group_id, features[i] AS x FROM s, range(1, 181) AS t(i)),
v AS (SELECT feature, group_id, x, avg(x) OVER (PARTITION BY feature, group_id) AS own, avg(x) OVER (PARTITION BY feature) AS centre
      FROM c WHERE x IS NOT NULL),
g AS (SELECT feature, group_id, count(*)::DOUBLE AS n, sum((x - own) ** 2) AS inside, sum((own - centre) ** 2) AS between_,
             min(x) AS low, max(x) AS high FROM v GROUP BY ALL),
f AS (SELECT feature, sum(n) AS n, count(*) AS k, sum(inside) AS ssw, sum(between_) AS ssb, sum(n * n) AS sq, min(low) < max(high) AS varies
      FROM g GROUP BY feature),
p AS (SELECT *, ssb / (k - 1) AS b, ssw / (n - k) AS w, (n - sq / n) / (k - 1) AS n0 FROM f WHERE k > 1 AND n > k AND varies)
SELECT a.feature, coalesce(f.n, 0)::BIGINT AS n_values, coalesce(f.k, 0) AS n_patients, (p.b - p.w) / (p.b + (p.n0 - 1) * p.w) AS icc
FROM (SELECT DISTINCT feature FROM c) a LEFT JOIN f USING (feature) LEFT JOIN p USING (feature)
"""


def calibration_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared error and calibration gap of every run's and model's test probabilities, before and after calibration.

    The gap is the mean distance between predicted and observed rate of a row's
    quantile bin. A model that logs no probabilities has only the two values
    after calibration.
    """
    keys = ["run_id", "model"]
    log = ev.current_scores(read_table(spark, data_dir, "model_scores")).where("split = 'test'")
    after = sigmoid_calibration(spark, data_dir).where("split = 'test'").select(*keys, "row_id", "label", "p_calibrated")
    both = materialize(spark, after.join(log.select(*keys, "row_id", "p"), [*keys, "row_id"]), "calibrated_scores")
    logged = log.groupBy(*keys).agg((F.count("p") > 0).alias("logged"))
    rows = both.join(F.broadcast(logged), keys).where("p is not null or not logged")
    error = [F.avg((F.col(c) - F.col("label")) ** 2).alias(name) for c, name in (("p", "brier_before"), ("p_calibrated", "brier_after"))]
    found = rows.groupBy(*keys).agg(F.count("*").alias("n_rows"), *error)
    for score, name in (("p", "gap_before"), ("p_calibrated", "gap_after")):
        bins = ev.calibration_curve(rows.where(F.col(score).isNotNull()), keys, score, tolerance=1e-9)
        off = F.abs(F.col("mean_predicted") - F.col("fraction_positive"))
        found = found.join(bins.groupBy(*keys).agg((F.sum(off * F.col("n")) / F.sum("n")).alias(name)), keys, "left")
    return found.select(*keys, "n_rows", "brier_before", "brier_after", "gap_before", "gap_after")


def metric_confidence_intervals(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """95% intervals of four test metrics per run and model, from 1,000 redraws of whole patients."""
    log = ev.current_scores(read_table(spark, data_dir, "model_scores"))
    patients = log.groupBy("run_id", "row_id").agg(F.min("group_id").alias("group_id"))
    test = scores_with_ensemble(log).where((F.col("split") == "test") & F.col("p").isNotNull())
    rows = materialize(spark, test.join(patients, ["run_id", "row_id"]).select("run_id", "model", "group_id", "label", "p"), "interval_rows")
    return metric_intervals(rows, ["run_id", "model"], seed=seed)
