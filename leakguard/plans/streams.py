"""Streaming jobs run to completion over the study tables, with fresh state folders per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leakguard.session import scratch_path
from leakguard.streaming import jobs


def stream_scan_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples table built by streaming both exports in arrival order."""
    return jobs.ingest_stream(
        spark, data_dir, scratch_path(spark, "stream_samples"), scratch_path(spark, "stream_samples_ckpt")
    )


def stream_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly scan and patient counts per class kept current over the export streams."""
    return jobs.monthly_stream(
        spark, data_dir, scratch_path(spark, "stream_monthly"), scratch_path(spark, "stream_monthly_ckpt")
    )


def stream_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and Brier score per run, model and split over the prediction-log stream."""
    return jobs.score_monitor_stream(
        spark, data_dir, scratch_path(spark, "stream_monitor"), scratch_path(spark, "stream_monitor_ckpt")
    )


STREAM_SCORE_MONITOR_SQL = """
WITH sp AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE p IS NOT NULL)
SELECT run_id, model, split, count(*) AS n, count_if(p >= 0.5 AND label = 1) AS tp,
       count_if(p >= 0.5 AND label = 0) AS fp, count_if(p < 0.5 AND label = 0) AS tn,
       count_if(p < 0.5 AND label = 1) AS fn, avg((p - label) * (p - label)) AS brier_score
FROM sp GROUP BY run_id, model, split
"""

STREAM_DATASET_SUMMARY_SQL = """
WITH u AS (SELECT scan_id, patient_index, acquired_at, 0 AS label, 'negative' AS class_name FROM control_scans
           UNION ALL SELECT scan_id, patient_index, acquired_at, 1, 'positive' FROM case_scans)
SELECT label::INT AS label, date_trunc('month', acquired_at)::DATE AS month, count(DISTINCT scan_id) AS scans,
       count(DISTINCT class_name || '_' || patient_index::VARCHAR) AS groups
FROM u WHERE scan_id IS NOT NULL AND patient_index IS NOT NULL GROUP BY ALL
"""
