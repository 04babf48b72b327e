"""Jobs over the two class exports (``control_scans``, ``case_scans``): ingestion and profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators import profile
from leakguard.operators.ranking import exact_quantiles
from leakguard.session import scratch_path
from leakguard.sources import scans as src
from leakguard.sources import tables
from leakguard.sources.results import write_csv
from leakguard.sources.tables import materialize, read_table


def read_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The negative-class and positive-class export tables."""
    return read_table(spark, data_dir, src.NEGATIVE[0]), read_table(spark, data_dir, src.POSITIVE[0])


def raw_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw export row with its label and class name."""
    return src.label_union(*read_exports(spark, data_dir))


def export_micros() -> Column:
    """exported_at as microseconds since the epoch, independent of the session time zone."""
    return F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', exported_at)")


def median_export(union: DataFrame) -> int:
    """Lower median of exported_at over raw rows, as :func:`export_micros`."""
    us = union.select(export_micros().alias("t"), F.lit(1).alias("k"))
    n = us.count()
    # The lower median sits at position floor((n - 1) / 2); a quantile at that exact position needs no interpolation.
    q = ((n - 1) // 2) / (n - 1) if n > 1 else 0.0
    return int(exact_quantiles(us, ["k"], "t", [q]).first()["quantile"])


def samples_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Ingest both exports and store the samples table on shared storage; returns it and the feature names."""
    neg, pos = read_exports(spark, data_dir)
    samples, quarantine, feats = src.ingest_exports(neg, pos)
    stored = materialize(spark, samples, "samples")
    quarantine.write.mode("error").parquet(scratch_path(spark, "samples_quarantine"))
    return stored, feats


def samples_in_place(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The rows of :func:`samples_table`, cleaned anew by every reader instead of stored once more.

    Only scans that were exported several times are stored, with the export chosen for each.
    If they are too many to be told apart without a shuffle, all samples are stored.
    """
    chosen: list[DataFrame] = []

    def settle(latest: DataFrame) -> DataFrame:
        chosen.append(materialize(spark, latest, "repeated_samples"))
        return chosen[0]

    neg, pos = read_exports(spark, data_dir)
    samples, quarantine, feats = src.ingest_exports(neg, pos, settle=settle)
    quarantine.write.mode("error").parquet(scratch_path(spark, "samples_quarantine"))
    return (samples if chosen[0].count() <= tables.LOOKUP_ROWS else materialize(spark, samples, "samples")), feats


def scan_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The samples table: one cleaned row per scan, its latest export."""
    return src.utc_times(samples_table(spark, data_dir)[0])


def label_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw export row with label and class name (repeats kept)."""
    return raw_union(spark, data_dir).select("scan_id", "patient_index", "exported_at", "label", "class_name")


def group_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per class-qualified patient group with its row and scan counts."""
    return profile.group_key_table(raw_union(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the raw exports, also written as a headered CSV."""
    summary = materialize(spark, profile.dataset_summary(raw_union(spark, data_dir)), "dataset_summary")
    write_csv(summary, scratch_path(spark, "dataset_summary_csv"))
    return summary


def feature_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, NaN and infinite cells per class and feature over the raw exports."""
    return profile.feature_missing_profile(raw_union(spark, data_dir))


def scan_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and re-exported scans in each export before deduplication."""
    neg, pos = read_exports(spark, data_dir)
    return profile.duplicate_report(neg, src.NEGATIVE[0]).unionByName(profile.duplicate_report(pos, src.POSITIVE[0]))


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples in long form, one row per scan and non-null feature."""
    samples, feats = samples_table(spark, data_dir)
    return profile.feature_long(samples, feats)


def non_finite_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current export of each scan with non-finite values nulled and counts of what was cleaned."""
    neg, pos = read_exports(spark, data_dir)
    feats = src.check_export_schema(neg)
    good = src.split_quarantine(src.label_union(neg, pos))[0]
    raw = good.select("scan_id", "exported_at", F.array(*[F.col(c).cast("double") for c in feats]).alias("raw"))
    latest = raw.groupBy("scan_id").agg(F.max_by("raw", "exported_at").alias("raw"))
    return profile.non_finite_report(latest)


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of every feature over the samples table."""
    samples, feats = samples_table(spark, data_dir)
    return profile.approx_feature_quartiles(samples, feats)


def approx_distinct_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patients per acquisition site and class."""
    samples, _ = samples_table(spark, data_dir)
    return profile.approx_distinct_groups(samples)


def _features_sql(alias: str = "") -> str:
    return ", ".join(f"{alias}feature_{i:04d}" for i in range(180))


def _finite_list_sql() -> str:
    return "[" + ", ".join(
        f"CASE WHEN isfinite(feature_{i:04d}) THEN feature_{i:04d} END" for i in range(180)
    ) + "]"


_UNION_SQL = """
u AS (SELECT *, 0 AS label, 'negative' AS class_name FROM control_scans
      UNION ALL BY NAME
      SELECT *, 1 AS label, 'positive' AS class_name FROM case_scans)"""

SCAN_INGEST_SQL = f"""
WITH {_UNION_SQL},
l AS (SELECT DISTINCT ON (scan_id) * FROM u WHERE scan_id IS NOT NULL AND patient_index IS NOT NULL
      ORDER BY scan_id, exported_at DESC)
SELECT scan_id AS row_id, class_name || '_' || patient_index::VARCHAR AS group_id, label::INT AS label, class_name,
       patient_index,
       CASE WHEN upper(trim(eye)) IN ('OD', 'OS') THEN upper(trim(eye)) END AS eye,
       CASE WHEN lower(trim(site)) <> '' THEN lower(trim(site)) END AS site,
       acquired_at, exported_at, {_finite_list_sql()} AS features
FROM l
"""

LABEL_UNION_SQL = f"""
WITH {_UNION_SQL}
SELECT scan_id, patient_index, exported_at, label::INT AS label, class_name FROM u
"""

GROUP_KEY_SQL = f"""
WITH {_UNION_SQL}
SELECT class_name || '_' || patient_index::VARCHAR AS group_id, class_name, patient_index, any_value(label)::INT AS label,
       count(*) AS n_rows, count(DISTINCT scan_id) AS n_scans
FROM u GROUP BY class_name, patient_index
"""

DATASET_SUMMARY_SQL = f"""
WITH {_UNION_SQL},
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM u))
SELECT count(*) AS rows, count(DISTINCT class_name || '_' || patient_index::VARCHAR) AS groups,
       count_if(label = 0) AS negative_rows, count_if(label = 1) AS positive_rows,
       count(DISTINCT CASE WHEN label = 0 THEN class_name || '_' || patient_index::VARCHAR END) AS negative_groups,
       count(DISTINCT CASE WHEN label = 1 THEN class_name || '_' || patient_index::VARCHAR END) AS positive_groups,
       180 AS feature_count,
       sum(len(list_filter([{_features_sql()}], lambda x: x IS NULL OR isnan(x))))::BIGINT AS missing_values,
       count(*) - any_value(d.n) AS duplicate_rows
FROM u, d
"""

FEATURE_MISSING_PROFILE_SQL = f"""
WITH {_UNION_SQL},
l AS (SELECT * FROM (SELECT label, {_features_sql()} FROM u)
      UNPIVOT INCLUDE NULLS (x FOR feature IN ({_features_sql()})))
SELECT label::INT AS label, feature, count(*) AS rows, count_if(x IS NULL) AS null_cells,
       coalesce(count_if(isnan(x)), 0) AS nan_cells, coalesce(count_if(x = 'Infinity'::DOUBLE), 0) AS posinf_cells,
       coalesce(count_if(x = '-Infinity'::DOUBLE), 0) AS neginf_cells, coalesce(count_if(isfinite(x)), 0) AS finite_cells
FROM l GROUP BY label, feature
"""

SCAN_DUPLICATE_REPORT_SQL = """
WITH r AS (SELECT 'control_scans' AS source, * FROM control_scans UNION ALL BY NAME
           SELECT 'case_scans' AS source, * FROM case_scans),
d AS (SELECT DISTINCT * FROM r),
lt AS (SELECT source, scan_id, max(exported_at) AS latest, count(DISTINCT exported_at) AS k FROM r GROUP BY ALL)
SELECT source, (SELECT count(*) FROM r WHERE r.source = s.source) AS rows,
       (SELECT count(*) FROM d WHERE d.source = s.source) AS distinct_rows,
       (SELECT count(*) FROM r WHERE r.source = s.source) - (SELECT count(*) FROM d WHERE d.source = s.source)
         AS repeat_rows,
       (SELECT count(*) FROM lt WHERE lt.source = s.source) AS scans,
       (SELECT count_if(k > 1) FROM lt WHERE lt.source = s.source) AS reexported_scans,
       (SELECT count(*) FROM d JOIN lt USING (source, scan_id) WHERE d.source = s.source AND d.exported_at < lt.latest)
         AS superseded_rows
FROM (VALUES ('control_scans'), ('case_scans')) AS s(source)
"""

FEATURE_PROJECTION_SQL = f"""
WITH s AS ({SCAN_INGEST_SQL})
SELECT row_id, (i - 1)::INT AS pos, printf('feature_%04d', i - 1) AS feature, features[i] AS x, label, group_id
FROM s, range(1, 181) AS t(i) WHERE features[i] IS NOT NULL
"""

NON_FINITE_TO_NULL_SQL = f"""
WITH {_UNION_SQL},
l AS (SELECT DISTINCT ON (scan_id) * FROM u WHERE scan_id IS NOT NULL AND patient_index IS NOT NULL
      ORDER BY scan_id, exported_at DESC)
SELECT scan_id AS row_id, {_finite_list_sql()} AS features,
       len(list_filter([{_features_sql()}], lambda x: isnan(x) OR isinf(x)))::INT AS n_cleaned,
       len(list_filter([{_features_sql()}], lambda x: x IS NULL OR isnan(x) OR isinf(x)))::INT AS n_missing
FROM l
"""

APPROX_DISTINCT_GROUPS_SQL = f"""
WITH s AS ({SCAN_INGEST_SQL})
SELECT site, label, count(*) AS n_rows, count(DISTINCT group_id) AS approx_groups FROM s GROUP BY site, label
"""

