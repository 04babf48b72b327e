"""Choosing latest exports and joining splits leave wide rows where they are."""

from __future__ import annotations

import contextlib
import io
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from leakguard.plans import modeling
from leakguard.sources import scans, tables

EXPORTS = "scan_id long, patient_index long, eye string, site string, acquired_at timestamp, exported_at timestamp, feature_0000 double"


def plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


@pytest.fixture
def no_small_tables(spark):
    """Sizes of files never make Spark broadcast a table by itself."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_only_repeated_scans_are_compared(spark, no_small_tables):
    first, later = datetime(2024, 1, 1), datetime(2024, 2, 1)
    rows = [(1, first, 1.0), (2, first, 2.0), (2, later, 2.5), (3, later, 3.0), (3, later, 3.0), (4, None, 4.0), (5, None, 5.0), (5, first, 5.5)]
    negative = spark.createDataFrame([(i, 7, "OD", "east-01", first, at, x) for i, at, x in rows], EXPORTS)
    positive = spark.createDataFrame([(9, 7, "OS", "east-01", first, first, 9.0)], EXPORTS)
    samples, _, _ = scans.ingest_exports(negative, positive)
    assert "LeftAnti" in plan(samples) and "SortMergeJoin" not in plan(samples)
    found = {r["row_id"]: r["features"] for r in samples.collect()}
    assert found == {1: [1.0], 2: [2.5], 3: [3.0], 4: None, 5: [5.5], 9: [9.0]}
    assert samples.count() == 6


def test_lookup_joins_give_the_same_rows_at_any_size(spark, no_small_tables, monkeypatch):
    wide = spark.range(40).select((F.col("id") % 8).alias("group_id"), F.array("id").alias("features"))
    groups = spark.range(8).select(F.col("id").alias("group_id"), (F.col("id") % 3).alias("fold"))
    small = wide.join(tables.lookup(groups, "groups"), "group_id")
    monkeypatch.setattr(tables, "LOOKUP_ROWS", 7)
    large = wide.join(tables.lookup(groups, "groups"), "group_id")
    assert "BroadcastHashJoin" in plan(small) and "SortMergeJoin" in plan(large)
    assert sorted(small.collect()) == sorted(large.collect())


def test_splits_are_joined_without_storing_wide_rows_again(spark, no_small_tables, monkeypatch):
    stored = tables.materialize(spark, spark.range(40).select((F.col("id") % 8).alias("group_id"), F.array("id").alias("features")), "wide")
    groups = spark.range(8).select(F.col("id").alias("group_id"), (F.col("id") % 3).alias("split"))
    small = tables.looked_up(stored, groups, "group_id", "split")
    assert set(stored.inputFiles()) <= set(small.inputFiles()) and "SortMergeJoin" not in plan(small)
    monkeypatch.setattr(tables, "LOOKUP_ROWS", 7)
    large = tables.looked_up(stored, groups, "group_id", "split")
    assert not set(stored.inputFiles()) & set(large.inputFiles())
    assert sorted(small.collect()) == sorted(large.collect())


def test_split_rows_are_read_from_the_exports(spark, tmp_path, monkeypatch):
    first, later = datetime(2024, 1, 1), datetime(2024, 2, 1)
    for name, start in (("control_scans", 0), ("case_scans", 100)):
        rows = [(start + i, i % 10, "OD", "east-01", first, first, float(i)) for i in range(30)] + [(start, 0, "OD", "east-01", first, later, -1.0)]
        spark.createDataFrame(rows, EXPORTS).write.parquet(f"{tmp_path}/{name}.parquet")
    exports = {f for name in ("control_scans", "case_scans") for f in tables.read_table(spark, str(tmp_path), name).inputFiles()}
    rows, _ = modeling.split_rows(spark, str(tmp_path))
    assert exports <= set(rows.inputFiles())
    found = {r["row_id"]: r["features"] for r in rows.collect()}
    assert found == {start + i: [float(i) if i else -1.0] for start in (0, 100) for i in range(30)}
    monkeypatch.setattr(tables, "LOOKUP_ROWS", 1)
    stored, _ = modeling.split_rows(spark, str(tmp_path))
    assert not exports & set(stored.inputFiles()) and sorted(stored.collect()) == sorted(rows.collect())
