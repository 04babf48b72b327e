"""Jobs that judge whether logged scores and stored models can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators import evaluation as ev
from leakguard.operators.ranking import ordered_positions
from leakguard.plans._sql import SCORED, areas, metric_exprs
from leakguard.plans.scans import SCAN_INGEST_SQL, raw_union, samples_table
from leakguard.plans.scores import _ENSEMBLE_ROWS, scores_with_ensemble
from leakguard.sources.tables import read_table

METRICS = ["accuracy", "precision", "recall", "f1", "macro_f1", "balanced_accuracy", "brier_score", "roc_auc", "pr_auc"]


def patient_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine test metrics per run and model over patients, each with the mean probability of their scans.

    Patients with rows in more than one split of a run are left out and counted
    in ``leaked_patients``.
    """
    log = ev.current_scores(read_table(spark, data_dir, "model_scores"))
    patients = log.groupBy("run_id", "row_id").agg(F.min("group_id").alias("group_id"))
    leaked = log.groupBy("run_id", "group_id").agg((F.min("split") < F.max("split")).alias("leaked"))
    test = scores_with_ensemble(log).where((F.col("split") == "test") & F.col("p").isNotNull())
    judged = (
        test.join(patients, ["run_id", "row_id"])
        .groupBy("run_id", "model", "group_id")
        .agg(F.round(F.avg("p"), 9).alias("p"), F.max("label").alias("label"))
        .join(leaked, ["run_id", "group_id"])
        .persist()
    )
    counts = judged.groupBy("run_id", "model").agg(F.count_if(~F.col("leaked")).alias("patients"), F.count_if("leaked").alias("leaked_patients"))
    metrics = ev.model_performance(judged.where(~F.col("leaked")), ["run_id", "model"])
    return counts.join(metrics, ["run_id", "model"], "left").select("run_id", "model", "patients", "leaked_patients", *METRICS)


PATIENT_PERFORMANCE_SQL = f"""
WITH {SCORED}, {_ENSEMBLE_ROWS},
g AS (SELECT run_id, row_id, min(group_id) AS group_id FROM model_scores GROUP BY ALL),
lk AS (SELECT run_id, group_id, count(DISTINCT split) > 1 AS leaked FROM model_scores GROUP BY ALL),
j AS (SELECT run_id, model, 'test' AS split, group_id, leaked, round(avg(p), 9) AS p, max(label) AS label
      FROM allp JOIN g USING (run_id, row_id) JOIN lk USING (run_id, group_id) WHERE split = 'test' GROUP BY ALL),
ok AS (SELECT * FROM j WHERE NOT leaked),
n AS (SELECT run_id, model, count_if(NOT leaked) AS patients, count_if(leaked) AS leaked_patients FROM j GROUP BY ALL),
pc AS (SELECT run_id, model, split, count_if(label = 1 AND p >= 0.5) AS tp, count_if(label = 0 AND p >= 0.5) AS fp,
              count_if(label = 0 AND p < 0.5) AS tn, count_if(label = 1 AND p < 0.5) AS fn,
              avg((p - label) * (p - label)) AS brier_score FROM ok GROUP BY ALL),
{areas("ok")},
m AS (SELECT run_id, model, {metric_exprs()}, brier_score, roc_auc, pr_auc FROM pc JOIN a USING (run_id, model, split))
SELECT run_id, model, patients, leaked_patients, {", ".join(METRICS)} FROM n LEFT JOIN m USING (run_id, model)
"""


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight checks of every run's prediction log against its configuration and the scans, with the number of failures.

    ``missing_model`` and ``extra_model`` compare the logged models with the
    configured ones; ``missing_score`` counts scan and model pairs of a run without
    a row, ``no_value`` rows without any score, ``unknown_scan`` scored scans that
    don't exist, ``wrong_identity`` those logged with another label or patient,
    ``split_conflict`` scans and ``shared_group`` patients in several splits.
    """
    log = ev.current_scores(read_table(spark, data_dir, "model_scores"))
    runs = read_table(spark, data_dir, "study_runs")
    exports = raw_union(spark, data_dir).where("scan_id is not null and patient_index is not null")
    identity = F.struct(F.col("label").alias("true_label"), F.concat_ws("_", "class_name", "patient_index").alias("true_group"))
    scans = exports.groupBy(F.col("scan_id").alias("row_id")).agg(F.max_by(identity, "exported_at").alias("scan"))
    rows = log.groupBy("run_id", "row_id").agg(
        F.count_distinct("model").alias("models"),
        F.count_if(F.col("p").isNull() & F.col("margin").isNull()).alias("no_value"),
        (F.min("split") < F.max("split")).alias("conflict"),
        *[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("label", "group_id")],
    )
    wrong = [F.col(f"{f}_{c}") != F.col(f"scan.{true}") for f in ("min", "max") for c, true in (("label", "true_label"), ("group_id", "true_group"))]
    by_scan = rows.join(scans, "row_id", "left").groupBy("run_id").agg(
        F.count("*").alias("scans"),
        F.sum("models").alias("pairs"),
        F.sum("no_value").alias("no_value"),
        F.count_if(F.col("scan").isNull()).alias("unknown_scan"),
        F.count_if(wrong[0] | wrong[1] | wrong[2] | wrong[3]).alias("wrong_identity"),
        F.count_if("conflict").alias("split_conflict"),
    )
    groups = log.groupBy("run_id", "group_id").agg((F.min("split") < F.max("split")).alias("shared")).groupBy("run_id").agg(F.count_if("shared").alias("shared_group"))
    logged = log.select("run_id", "model").distinct().withColumn("logged", F.lit(True))
    configured = runs.select("run_id", F.explode("models").alias("model")).where("model is not null").distinct().withColumn("configured", F.lit(True))
    models = logged.join(configured, ["run_id", "model"], "full").groupBy("run_id").agg(
        F.count("logged").alias("models"), F.count_if(F.col("logged").isNull()).alias("missing_model"), F.count_if(F.col("configured").isNull()).alias("extra_model")
    )
    every = runs.select("run_id").union(log.select("run_id")).distinct()
    wide = every.join(by_scan, "run_id", "left").join(groups, "run_id", "left").join(models, "run_id", "left")
    wide = wide.withColumn("missing_score", F.col("scans") * F.col("models") - F.col("pairs"))
    checks = ["missing_model", "extra_model", "missing_score", "no_value", "unknown_scan", "wrong_identity", "split_conflict", "shared_group"]
    long = wide.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in checks]).unpivot("run_id", checks, "check_name", "failures")
    return long.withColumn("passed", F.col("failures") == 0)


RUN_AUDIT_SQL = f"""
WITH samples AS ({SCAN_INGEST_SQL}),
s AS (SELECT DISTINCT ON (score_id) * FROM model_scores),
runs AS (SELECT run_id FROM study_runs UNION SELECT run_id FROM s),
conf AS (SELECT DISTINCT run_id, model FROM (SELECT run_id, unnest(models) AS model FROM study_runs) WHERE model IS NOT NULL),
lm AS (SELECT DISTINCT run_id, model FROM s),
bad AS (
  SELECT 'missing_model' AS check_name, run_id, model AS item FROM (SELECT * FROM conf EXCEPT SELECT * FROM lm)
  UNION ALL SELECT 'extra_model', run_id, model FROM (SELECT * FROM lm EXCEPT SELECT * FROM conf)
  UNION ALL SELECT 'missing_score', run_id, model || row_id FROM (
    SELECT r.run_id, r.row_id, lm.model FROM (SELECT DISTINCT run_id, row_id FROM s) r JOIN lm USING (run_id)
    EXCEPT SELECT run_id, row_id, model FROM s)
  UNION ALL SELECT 'no_value', run_id, score_id::VARCHAR FROM s WHERE p IS NULL AND margin IS NULL
  UNION ALL SELECT DISTINCT 'unknown_scan', run_id, row_id::VARCHAR FROM s WHERE row_id NOT IN (SELECT row_id FROM samples)
  UNION ALL SELECT DISTINCT 'wrong_identity', s.run_id, s.row_id::VARCHAR FROM s JOIN samples x USING (row_id)
            WHERE s.label <> x.label OR s.group_id <> x.group_id
  UNION ALL SELECT 'split_conflict', run_id, row_id::VARCHAR FROM s GROUP BY run_id, row_id HAVING count(DISTINCT split) > 1
  UNION ALL SELECT 'shared_group', run_id, group_id FROM s GROUP BY run_id, group_id HAVING count(DISTINCT split) > 1),
names AS (SELECT unnest(['missing_model', 'extra_model', 'missing_score', 'no_value', 'unknown_scan', 'wrong_identity',
                         'split_conflict', 'shared_group']) AS check_name)
SELECT run_id, check_name, count(item) AS failures, count(item) = 0 AS passed
FROM runs CROSS JOIN names LEFT JOIN bad USING (run_id, check_name) GROUP BY ALL
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature has moved from the first year's values, per later quarter.

    The first year's deciles cut its values into bins, with one more for missing
    cells; ``psi`` is the population stability index of a quarter's shares
    against the first year's, with half a row added to every bin.
    """
    samples, names = samples_table(spark, data_dir)
    day = F.to_date("acquired_at")
    first = samples.agg(F.min(F.year(day))).first()[0]
    period = F.when(F.year(day) > F.lit(first), F.trunc(day, "quarter"))  # null: the first year
    cells = samples.select("row_id", period.alias("quarter"), F.posexplode("features").alias("pos", "x"))
    known = cells.where("quarter is null and x is not null")
    placed = ordered_positions(known, ["pos"], [F.col("x")], [F.col("row_id")], name="place")
    sizes = known.groupBy("pos").agg(F.count("*").alias("size"))  # one row per feature, as all small tables here
    tenths = F.transform(F.sequence(F.lit(1), F.lit(9)), lambda j: F.ceil(j * F.col("size") / 10))
    edges = placed.join(F.broadcast(sizes), "pos").where(F.array_contains(tenths, F.col("place"))).groupBy("pos").agg(F.collect_set("x").alias("edges"))
    features = spark.createDataFrame(list(enumerate(names)), "pos int, feature string").join(edges, "pos", "left")
    features = features.withColumn("edges", F.coalesce("edges", F.array().cast("array<double>"))).withColumn("bins", F.size("edges") + 2)
    number = F.when(F.col("x").isNull(), 0).otherwise(1 + F.size(F.filter("edges", lambda e: e < F.col("x"))))
    counts = cells.join(F.broadcast(features), "pos").groupBy("feature", "bins", "quarter", number.alias("bin")).agg(F.count("*").alias("n"))
    # From here on, one row per feature, quarter and bin.
    shares = counts.groupBy("feature", "bins", "quarter").agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("counts"), F.sum("n").alias("n_rows"))

    def share(side: str, number) -> F.Column:
        found = F.coalesce(F.element_at(F.col(f"{side}.counts"), number), F.lit(0))
        return (found + 0.5) / (F.col(f"{side}.n_rows") + 0.5 * F.col("later.bins"))

    later, base = shares.where("quarter is not null").alias("later"), shares.where("quarter is null").alias("base")
    terms = F.transform(
        F.sequence(F.lit(0), F.col("later.bins") - 1),
        lambda b: (share("later", b) - share("base", b)) * F.log(share("later", b) / share("base", b)),
    )
    missing = F.coalesce(F.element_at(F.col("later.counts"), F.lit(0)), F.lit(0)) / F.col("later.n_rows")
    return later.join(base, F.col("later.feature") == F.col("base.feature")).select(
        "later.feature", "later.quarter", "later.n_rows", missing.alias("missing_share"), F.aggregate(terms, F.lit(0.0), lambda a, t: a + t).alias("psi")
    )


FEATURE_DRIFT_SQL = f"""
WITH s AS ({SCAN_INGEST_SQL}),
c AS (SELECT printf('feature_%04d', i - 1) AS feature, features[i] AS x, year(acquired_at) AS y,
             date_trunc('quarter', acquired_at)::DATE AS quarter FROM s, range(1, 181) AS t(i)),
f AS (SELECT min(y) AS y0 FROM c),
e AS (SELECT feature, list_distinct(quantile_disc(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS edges
      FROM c, f WHERE y = y0 AND x IS NOT NULL GROUP BY feature),
b AS (SELECT c.feature, CASE WHEN y > y0 THEN quarter END AS quarter, coalesce(len(edges), 0) + 2 AS bins,
             CASE WHEN x IS NULL THEN 0 ELSE 1 + coalesce(len(list_filter(edges, lambda v: v < x)), 0) END AS bin
      FROM c CROSS JOIN f LEFT JOIN e ON e.feature = c.feature),
q AS (SELECT feature, quarter, bins, count(*) AS n_rows, count_if(bin = 0) AS nulls FROM b GROUP BY ALL),
d AS (SELECT q.*, t.i AS bin FROM q, range(0, 11) AS t(i) WHERE t.i < q.bins),
n AS (SELECT feature, quarter, bin, count(*) AS n FROM b GROUP BY ALL),
sh AS (SELECT d.*, (coalesce(n.n, 0) + 0.5) / (d.n_rows + 0.5 * d.bins) AS share
       FROM d LEFT JOIN n ON n.feature = d.feature AND n.bin = d.bin AND n.quarter IS NOT DISTINCT FROM d.quarter)
SELECT l.feature, l.quarter, l.n_rows, l.nulls / l.n_rows AS missing_share, sum((l.share - o.share) * ln(l.share / o.share)) AS psi
FROM sh l JOIN sh o ON l.feature = o.feature AND l.bin = o.bin AND o.quarter IS NULL
WHERE l.quarter IS NOT NULL GROUP BY l.feature, l.quarter, l.n_rows, l.nulls
"""
