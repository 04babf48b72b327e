"""Jobs over the hyper-parameter search log (``search_trials``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators import search_log
from leakguard.session import scratch_path
from leakguard.sources.results import read_json_lines, write_json_lines
from leakguard.sources.tables import read_table

BEST_PARAMS_SCHEMA = (
    "study_id bigint, model string, best_trial_no int, best_macro_f1 double, best_params string, "
    "mrmr_k int, n_trials bigint"
)


def best_params_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best completed trial per study and model, exported as JSON lines and read back.

    Null fields are written explicitly; the read-back parameters are parsed
    and must carry the same integer ``mrmr_k``.
    """
    best = search_log.best_trials(read_table(spark, data_dir, "search_trials"))
    path = write_json_lines(best, scratch_path(spark, "best_params_json"))
    back = read_json_lines(spark, path, BEST_PARAMS_SCHEMA)
    parsed = F.from_json("best_params", "map<string,string>")
    return back.withColumn(
        "mrmr_k",
        F.when(
            parsed.getItem("mrmr_k").cast("int") == F.col("mrmr_k"), F.col("mrmr_k")
        ).otherwise(F.raise_error(F.lit("best_params lost its mrmr_k")).cast("int")),
    )


BEST_PARAMS_EXPORT_SQL = """
WITH t AS (
  SELECT *, list_avg(list_filter(fold_f1, lambda x: x IS NOT NULL)) AS mean_f1,
         count(*) OVER (PARTITION BY study_id, model) AS n_trials
  FROM search_trials),
c AS (SELECT *, row_number() OVER (PARTITION BY study_id, model ORDER BY mean_f1 DESC, trial_no) AS rk
      FROM t WHERE state = 'COMPLETE' AND fold_f1 IS NOT NULL AND mean_f1 IS NOT NULL)
SELECT study_id, model, trial_no::INT AS best_trial_no, mean_f1 AS best_macro_f1, params AS best_params,
       json_extract(params, '$.mrmr_k')::INT AS mrmr_k, n_trials
FROM c WHERE rk = 1
"""


def trial_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed, failed and running trials per study and model, with the resume point."""
    return search_log.trial_state_summary(read_table(spark, data_dir, "search_trials"))


TRIAL_STATE_SUMMARY_SQL = """
SELECT study_id, model, count_if(state = 'COMPLETE') AS completed, count_if(state = 'FAIL') AS failed,
       count_if(state = 'RUNNING') AS running, count_if(state = 'RUNNING') > 0 AS stopped,
       coalesce(min(trial_no) FILTER (WHERE state = 'RUNNING'), max(trial_no) + 1)::INT AS resume_trial_no,
       max(started_at) AS last_started_at, sum(duration_ms)::BIGINT AS total_ms
FROM search_trials GROUP BY study_id, model
"""
