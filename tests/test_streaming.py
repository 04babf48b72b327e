"""Streaming jobs: equal to the batch result, independent of micro-batching, and resumable."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from leakguard.plans import scans, streams
from leakguard.streaming import jobs
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_score_monitor_matches_batch(spark, folder):
    d = data_dir(folder)
    got = streams.stream_score_monitor(spark, d).toPandas()
    assert_same_rows(got, duck(streams.STREAM_SCORE_MONITOR_SQL, d), ["run_id", "model", "split"])


@pytest.mark.parametrize("folder", ["odd"])
def test_ingest_stream_matches_batch(spark, folder):
    d = data_dir(folder)
    got = streams.stream_scan_ingest(spark, d).toPandas()
    assert_same_rows(got, duck(scans.SCAN_INGEST_SQL, d), ["row_id"])


@pytest.mark.parametrize("folder", ["odd"])
def test_monthly_stream_matches_batch(spark, folder):
    d = data_dir(folder)
    got = streams.stream_dataset_summary(spark, d).toPandas()
    assert_same_rows(got, duck(streams.STREAM_DATASET_SUMMARY_SQL, d), ["label", "month"])


def _split_table(src_dir: str, table: str, out_dir: str, order: str, pieces: int) -> list[str]:
    """Write ``table`` as ``pieces`` Parquet files in arrival order; return the file paths."""
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM '{src_dir}/{table}.parquet'").fetchone()[0]
    os.makedirs(f"{out_dir}/{table}.parquet", exist_ok=True)
    paths = []
    step = (n + pieces - 1) // pieces
    for i in range(pieces):
        path = f"{out_dir}/staged-{table}-{i}.parquet"
        con.execute(
            f"COPY (SELECT * FROM '{src_dir}/{table}.parquet' ORDER BY {order}, 1 LIMIT {step} OFFSET {i * step}) "
            f"TO '{path}' (FORMAT PARQUET)"
        )
        paths.append(path)
    return paths


def test_monitor_resumes_without_double_counting(spark):
    src = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-resume-")
    staged = _split_table(src, "model_scores", work, "scored_at", 3)
    target = f"{work}/model_scores.parquet"
    ckpt, table = f"{work}/ckpt", f"{work}/table"
    for p in staged[:2]:
        os.rename(p, f"{target}/{os.path.basename(p)}")
    first = jobs.score_monitor_stream(spark, work, table, ckpt).toPandas()
    assert first["n"].sum() < duck(streams.STREAM_SCORE_MONITOR_SQL, src)["n"].sum()
    os.rename(staged[2], f"{target}/{os.path.basename(staged[2])}")
    again = jobs.score_monitor_stream(spark, work, table, ckpt).toPandas()
    assert_same_rows(again, duck(streams.STREAM_SCORE_MONITOR_SQL, src), ["run_id", "model", "split"])


def test_ingest_resumes_and_ignores_batching(spark):
    src = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    for table in ("control_scans", "case_scans"):
        staged = _split_table(src, table, work, "exported_at", 3)
        for p in staged[:2]:
            os.rename(p, f"{work}/{table}.parquet/{os.path.basename(p)}")
    ckpt, store = f"{work}/ckpt", f"{work}/samples"
    jobs.ingest_stream(spark, work, store, ckpt)
    for table in ("control_scans", "case_scans"):
        last = f"{work}/staged-{table}-2.parquet"
        os.rename(last, f"{work}/{table}.parquet/{os.path.basename(last)}")
    got = jobs.ingest_stream(spark, work, store, ckpt).toPandas()
    assert_same_rows(got, duck(scans.SCAN_INGEST_SQL, src), ["row_id"])
