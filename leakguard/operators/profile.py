"""Profiling the raw exports and the samples table.

Per-feature statistics use the *long* shape (one row per row and feature,
built by ``inline`` of an array of structs), so the plan stays the same size
whatever the feature count and partial aggregation folds the long rows
before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakguard.functions.columns import is_non_finite
from leakguard.sources.scans import feature_columns, group_id_column

APPROX_ACCURACY = 10_000


def _one_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put two single-row aggregates side by side."""
    return a.withColumn("_one", F.lit(1)).join(b.withColumn("_one", F.lit(1)), "_one").drop("_one")


def long_features(rows: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per input row and feature column: ``keep..., pos, feature, x`` (raw value)."""
    cells = F.array(
        *[
            F.struct(F.lit(i).alias("pos"), F.lit(c).alias("feature"), F.col(c).cast("double").alias("x"))
            for i, c in enumerate(features)
        ]
    )
    return rows.select(*keep, F.inline(cells))


def dataset_summary(union: DataFrame) -> DataFrame:
    """One row: rows and groups overall and per class, feature count, missing cells, duplicate rows.

    Missing cells are null or NaN (infinities are not missing). Duplicates are
    rows minus distinct rows over every source column plus label and class.
    """
    feats = feature_columns(union)
    gid = group_id_column()
    missing = F.size(F.filter(F.array(*[F.col(c) for c in feats]), lambda x: x.isNull() | F.isnan(x)))
    counts = union.agg(
        F.count("*").alias("rows"),
        F.count_distinct(gid).alias("groups"),
        F.count_if(F.col("label") == 0).alias("negative_rows"),
        F.count_if(F.col("label") == 1).alias("positive_rows"),
        F.count_distinct(F.when(F.col("label") == 0, gid)).alias("negative_groups"),
        F.count_distinct(F.when(F.col("label") == 1, gid)).alias("positive_groups"),
        F.sum(missing).alias("missing_values"),
    )
    distinct_rows = union.distinct().agg(F.count("*").alias("_distinct"))
    return _one_row_join(counts, distinct_rows).select(
        "rows",
        "groups",
        "negative_rows",
        "positive_rows",
        "negative_groups",
        "positive_groups",
        F.lit(len(feats)).cast("int").alias("feature_count"),
        F.coalesce(F.col("missing_values"), F.lit(0)).cast("bigint").alias("missing_values"),
        (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"),
    )


def feature_missing_profile(union: DataFrame) -> DataFrame:
    """Null, NaN, +Infinity, -Infinity and finite cell counts per (label, feature)."""
    feats = feature_columns(union)
    long = long_features(union, feats, ["label"])
    x = F.col("x")
    agg = long.groupBy("label", "feature").agg(
        F.count("*").alias("rows"),
        F.count_if(x.isNull()).alias("null_cells"),
        F.count_if(F.isnan(x)).alias("nan_cells"),
        F.count_if(x == F.lit(float("inf"))).alias("posinf_cells"),
        F.count_if(x == F.lit(float("-inf"))).alias("neginf_cells"),
    )
    return agg.select(
        F.col("label").cast("int").alias("label"),
        "feature",
        "rows",
        "null_cells",
        "nan_cells",
        "posinf_cells",
        "neginf_cells",
        (F.col("rows") - F.col("null_cells") - F.col("nan_cells") - F.col("posinf_cells") - F.col("neginf_cells")).alias(
            "finite_cells"
        ),
    )


def duplicate_report(export: DataFrame, source: str) -> DataFrame:
    """Exact repeats and re-exports of one export table, as one row named ``source``."""
    distinct = export.distinct()
    latest = export.groupBy("scan_id").agg(
        F.max("exported_at").alias("_latest"), F.count_distinct("exported_at").alias("_exports")
    )
    d = distinct.select("scan_id", "exported_at").join(latest, "scan_id")
    per_distinct = d.agg(
        F.count("*").alias("distinct_rows"),
        F.count_if(F.col("exported_at") < F.col("_latest")).alias("superseded_rows"),
    )
    per_scan = latest.agg(
        F.count("*").alias("scans"), F.count_if(F.col("_exports") > 1).alias("reexported_scans")
    )
    rows = export.agg(F.count("*").alias("rows"))
    return _one_row_join(_one_row_join(rows, per_distinct), per_scan).select(
        F.lit(source).alias("source"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeat_rows"),
        "scans",
        "reexported_scans",
        "superseded_rows",
    )


def group_key_table(union: DataFrame) -> DataFrame:
    """One row per (class, patient index): group id, label, input rows and distinct scans."""
    return union.groupBy("class_name", "patient_index").agg(
        F.first("label").cast("int").alias("label"),
        F.count("*").alias("n_rows"),
        F.count_distinct("scan_id").alias("n_scans"),
    ).select(group_id_column().alias("group_id"), "class_name", "patient_index", "label", "n_rows", "n_scans")


def feature_long(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Samples in long form: ``row_id, pos, feature, x, label, group_id`` for non-null cleaned cells."""
    names = F.array(*[F.lit(c) for c in features])
    return samples.select("row_id", "label", "group_id", F.posexplode("features").alias("pos", "x")).where(
        F.col("x").isNotNull()
    ).select(
        "row_id",
        F.col("pos").cast("int").alias("pos"),
        F.element_at(names, F.col("pos") + 1).alias("feature"),
        "x",
        "label",
        "group_id",
    )


def non_finite_report(latest: DataFrame) -> DataFrame:
    """Per current scan (``scan_id, raw``): cleaned array, cells cleaned (NaN or infinite), cells missing after."""
    raw = F.col("raw")
    cleaned = F.transform(raw, lambda x: F.when(~is_non_finite(x) | x.isNull(), x))
    return latest.select(
        F.col("scan_id").alias("row_id"),
        cleaned.alias("features"),
        F.size(F.filter(raw, lambda x: is_non_finite(x))).cast("int").alias("n_cleaned"),
        F.size(F.filter(raw, lambda x: x.isNull() | is_non_finite(x))).cast("int").alias("n_missing"),
    )


def approx_feature_quartiles(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Exact value counts and sketch-based quartiles per feature (rank error about 1e-4)."""
    long = feature_long(samples, features)
    q = long.groupBy("pos").agg(
        F.count("*").alias("n_values"),
        F.percentile_approx("x", [0.25, 0.5, 0.75], APPROX_ACCURACY).alias("_q"),
    )
    names = samples.sparkSession.createDataFrame(list(enumerate(features)), "pos int, feature string")
    return names.join(q, "pos", "left").select(
        "feature",
        F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def approx_distinct_groups(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct groups per (site, label), a null site as its own row."""
    return samples.groupBy("site", "label").agg(
        F.count("*").alias("n_rows"), F.approx_count_distinct("group_id", rsd).alias("approx_groups")
    )
