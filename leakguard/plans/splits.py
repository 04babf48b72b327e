"""Jobs that split the samples by group: fold counts, stratified group folds, the holdout split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leakguard.operators import splitting as sp
from leakguard.plans.scans import SCAN_INGEST_SQL, samples_table
from leakguard.session import scratch_path
from leakguard.sources.results import write_csv
from leakguard.sources.tables import materialize

DEFAULT_SEED = 42


def holdout_assignment(spark: SparkSession, samples: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """The stored group-to-split table of the samples, checked for groups in two splits."""
    assignment = materialize(spark, sp.group_holdout(sp.group_table(samples), seed), "group_split")
    sp.check_one_split_per_group(assignment)
    return assignment


def fold_count(spark: SparkSession, data_dir: str, requested: int = 5) -> DataFrame:
    """How many grouped folds the samples allow for a requested count."""
    samples, _ = samples_table(spark, data_dir)
    return sp.fold_count_table(sp.group_table(samples), requested)


def stratified_group_kfold(spark: SparkSession, data_dir: str, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every group of the samples assigned to one of ``k`` class-balanced folds."""
    samples, _ = samples_table(spark, data_dir)
    return sp.stratified_group_folds(sp.group_table(samples), k, seed).select("group_id", "label", "n_rows", "fold")


def group_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups split into train, val and test (about 60/20/20), stored as the assignment table."""
    samples, _ = samples_table(spark, data_dir)
    return holdout_assignment(spark, samples)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and groups per split and class, also written as a headered CSV."""
    samples, _ = samples_table(spark, data_dir)
    summary = sp.split_summary(samples, holdout_assignment(spark, samples))
    write_csv(summary, scratch_path(spark, "split_summary_csv"))
    return summary


def split_select(spark: SparkSession, data_dir: str, splits=("train", "val")) -> DataFrame:
    """Sample rows of the chosen splits (default train plus val), whole groups only."""
    samples, _ = samples_table(spark, data_dir)
    chosen = sp.split_select(samples, holdout_assignment(spark, samples), splits)
    return chosen.select("row_id", "group_id", "label", "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights from the training rows."""
    from leakguard.operators.models import class_weights as weights

    samples, _ = samples_table(spark, data_dir)
    train = sp.split_select(samples, holdout_assignment(spark, samples), ["train"])
    return weights(train)


_GROUPS = f"""
s AS ({SCAN_INGEST_SQL}),
g AS (SELECT group_id, arg_min(label, row_id)::INT AS label, count(*) AS n_rows FROM s GROUP BY group_id)"""


def _folds_sql(source: str, k: str, seed: int, name: str) -> str:
    return f"""{name} AS (
  SELECT group_id, label, n_rows,
         ((row_number() OVER (ORDER BY label, n_rows DESC, md5('{seed}:' || group_id)) - 1) % {k} + 1)::INT AS fold
  FROM {source})"""


def _k_sql(source: str, requested: int) -> str:
    return (
        f"(SELECT greatest(2, least({requested}, least(count_if(label = 0), count_if(label = 1))))::INT "
        f"FROM {source})"
    )


FOLD_COUNT_SQL = f"""
WITH {_GROUPS}
SELECT 5 AS requested, count_if(label = 0) AS negative_groups, count_if(label = 1) AS positive_groups,
       greatest(2, least(5, least(count_if(label = 0), count_if(label = 1))))::INT AS n_folds
FROM g
"""

STRATIFIED_GROUP_KFOLD_SQL = f"""
WITH {_GROUPS}, {_folds_sql("g", "5", 42, "f")}
SELECT * FROM f
"""

_HOLDOUT = f"""{_GROUPS}, {_folds_sql("g", _k_sql("g", 5), 42, "f1")},
rest AS (SELECT group_id, label, n_rows FROM f1 WHERE fold <> 1),
{_folds_sql("rest", _k_sql("rest", 4), 43, "f2")},
assign AS (
  SELECT group_id, label, n_rows, 'test' AS split FROM f1 WHERE fold = 1
  UNION ALL
  SELECT group_id, label, n_rows, CASE WHEN fold = 1 THEN 'val' ELSE 'train' END FROM f2)"""

GROUP_HOLDOUT_SPLIT_SQL = f"""
WITH {_HOLDOUT}
SELECT * FROM assign
"""

SPLIT_SUMMARY_SQL = f"""
WITH {_HOLDOUT},
j AS (SELECT s.group_id, s.label, a.split FROM s JOIN assign a USING (group_id))
SELECT n.split, count(j.group_id) AS rows, count(DISTINCT j.group_id) AS groups,
       count_if(j.label = 0) AS negative_rows, count_if(j.label = 1) AS positive_rows,
       count(DISTINCT CASE WHEN j.label = 0 THEN j.group_id END) AS negative_groups,
       count(DISTINCT CASE WHEN j.label = 1 THEN j.group_id END) AS positive_groups
FROM (VALUES ('train'), ('val'), ('test')) AS n(split) LEFT JOIN j USING (split)
GROUP BY n.split
"""

SPLIT_SELECT_SQL = f"""
WITH {_HOLDOUT}
SELECT s.row_id, s.group_id, s.label, a.split FROM s JOIN assign a USING (group_id) WHERE a.split IN ('train', 'val')
"""

CLASS_WEIGHTS_SQL = f"""
WITH {_HOLDOUT},
t AS (SELECT s.label FROM s JOIN assign a USING (group_id) WHERE a.split = 'train')
SELECT label, count(*) AS n_rows, (SELECT count(*) FROM t) / (2.0 * count(*)) AS weight FROM t GROUP BY label
"""
