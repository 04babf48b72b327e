"""Summaries of the hyper-parameter search log: best trial per study and model, and resume points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["study_id", "model"]


def trial_mean_score(fold_f1) -> F.Column:
    """Mean of the per-fold scores, ignoring null entries; null when none is present."""
    present = F.filter(fold_f1, lambda x: x.isNotNull())
    total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(present) > 0, total / F.size(present))


def best_trials(trials: DataFrame) -> DataFrame:
    """Best completed trial per study and model (highest mean fold score, ties to the lowest trial_no)."""
    mean = trial_mean_score(F.col("fold_f1"))
    ok = (F.col("state") == "COMPLETE") & F.col("fold_f1").isNotNull() & mean.isNotNull()
    cand = F.when(ok, F.struct((-mean).alias("neg"), F.col("trial_no").alias("no"), F.col("params").alias("params")))
    agg = trials.groupBy(*KEYS).agg(F.min(cand).alias("_best"), F.count("*").alias("n_trials"))
    return agg.where(F.col("_best").isNotNull()).select(
        *KEYS,
        F.col("_best.no").cast("int").alias("best_trial_no"),
        (-F.col("_best.neg")).alias("best_macro_f1"),
        F.col("_best.params").alias("best_params"),
        F.get_json_object(F.col("_best.params"), "$.mrmr_k").cast("int").alias("mrmr_k"),
        F.col("n_trials").cast("bigint").alias("n_trials"),
    )


def trial_state_summary(trials: DataFrame) -> DataFrame:
    """Trial counts by state per study and model, and the trial a stopped search must resume from."""
    state = F.col("state")
    agg = trials.groupBy(*KEYS).agg(
        F.count_if(state == "COMPLETE").alias("completed"),
        F.count_if(state == "FAIL").alias("failed"),
        F.count_if(state == "RUNNING").alias("running"),
        F.min(F.when(state == "RUNNING", F.col("trial_no"))).alias("_first_running"),
        F.max("trial_no").alias("_last"),
        F.max("started_at").alias("last_started_at"),
        F.sum("duration_ms").alias("total_ms"),
    )
    return agg.select(
        *KEYS,
        "completed",
        "failed",
        "running",
        (F.col("running") > 0).alias("stopped"),
        F.coalesce(F.col("_first_running"), F.col("_last") + 1).cast("int").alias("resume_trial_no"),
        "last_started_at",
        F.col("total_ms").cast("bigint").alias("total_ms"),
    )
