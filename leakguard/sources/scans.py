"""The two class exports: schema checks, labelling, cleaning and latest-export deduplication.

Each class arrives as its own table (``control_scans`` = label 0, class
``negative``; ``case_scans`` = label 1, class ``positive``) with the same
schema: ids, a few descriptive columns and numeric ``feature_NNNN`` columns.
A scan can be exported more than once; the latest export is the current
version, and rows equal in (scan_id, exported_at) are copies.

The cleaned *samples* table has one row per scan::

    row_id bigint, group_id string, label int, class_name string,
    patient_index bigint, eye string, site string,
    acquired_at timestamp, exported_at timestamp, features array<double>

``group_id`` is ``class_name + '_' + patient_index``, so equal patient numbers
in the two exports stay two groups. Features are packed into one array in
column-name order, with NaN and infinities turned into nulls.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from leakguard.functions.columns import finite_or_null
from leakguard.sources.tables import lookup

FEATURE_PREFIX = "feature_"
NEGATIVE = ("control_scans", 0, "negative")
POSITIVE = ("case_scans", 1, "positive")
SAMPLE_COLUMNS = (
    "row_id",
    "group_id",
    "label",
    "class_name",
    "patient_index",
    "eye",
    "site",
    "acquired_at",
    "exported_at",
    "features",
)


def feature_columns(df: DataFrame, prefix: str = FEATURE_PREFIX) -> list[str]:
    """Feature columns: names starting with the prefix, in name order."""
    return sorted(c for c in df.columns if c.startswith(prefix))


def check_export_schema(df: DataFrame, expected_features: int | None = None) -> list[str]:
    """Raise unless ids are bigint and every feature column is double; return the feature names."""
    types = {f.name: f.dataType for f in df.schema.fields}
    for name in ("scan_id", "patient_index"):
        if not isinstance(types.get(name), LongType):
            raise ValueError(f"{name} must be bigint, found {types.get(name)}")
    feats = feature_columns(df)
    bad = [c for c in feats if not isinstance(types[c], DoubleType)]
    if bad:
        raise ValueError(f"feature columns must be double: {bad[:5]}")
    if expected_features is not None and len(feats) != expected_features:
        raise ValueError(f"expected {expected_features} feature columns, found {len(feats)}")
    return feats


def stamp_class(df: DataFrame, label: int, class_name: str) -> DataFrame:
    """Add the ``label`` and ``class_name`` a class export stands for."""
    return df.withColumns({"label": F.lit(int(label)), "class_name": F.lit(class_name)})


def label_union(negative: DataFrame, positive: DataFrame) -> DataFrame:
    """Both exports stamped with their class and appended by column name, every row kept."""
    return stamp_class(negative, NEGATIVE[1], NEGATIVE[2]).unionByName(
        stamp_class(positive, POSITIVE[1], POSITIVE[2]), allowMissingColumns=True
    )


def group_id_column(class_name: str = "class_name", index: str = "patient_index") -> Column:
    """Class-qualified group id: ``<class_name>_<patient_index>`` in plain decimal."""
    return F.concat(F.col(class_name), F.lit("_"), F.col(index).cast("string"))


def split_quarantine(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Separate rows lacking a scan id or patient index (returned second) from usable rows."""
    bad = F.col("scan_id").isNull() | F.col("patient_index").isNull()
    return rows.where(~bad), rows.where(bad)


def latest_exports(rows: DataFrame) -> DataFrame:
    """One row per ``scan_id``: the row with the latest ``exported_at``.

    A grouped ``max_by`` with partial aggregation, so repeats and re-exports
    of one scan collapse before the shuffle.
    """
    others = [c for c in rows.columns if c != "scan_id"]
    best = rows.groupBy("scan_id").agg(F.max_by(F.struct(*others), "exported_at").alias("_row"))
    return best.select("scan_id", *[F.col(f"_row.{c}").alias(c) for c in others])


def clean_eye(eye: Column) -> Column:
    """Trimmed, upper-cased eye code; null unless ``OD`` or ``OS``."""
    e = F.upper(F.trim(eye))
    return F.when(e.isin("OD", "OS"), e)


def clean_site(site: Column) -> Column:
    """Trimmed, lower-cased site code; null when empty."""
    s = F.lower(F.trim(site))
    return F.when(s != "", s)


def feature_array(features: Sequence[str]) -> Column:
    """The feature columns packed into one array of doubles, non-finite values as null."""
    return F.transform(F.array(*[F.col(c).cast("double") for c in features]), finite_or_null)


def utc_times(df: DataFrame) -> DataFrame:
    """Times without a zone, as the exports hold them, become the moments that they name in UTC."""
    bare = [f.name for f in df.schema.fields if f.dataType.typeName() == "timestamp_ntz"]
    return df.withColumns({c: F.concat(F.col(c).cast("string"), F.lit("Z")).cast("timestamp") for c in bare})


def to_samples(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Project labelled export rows to the samples schema."""
    return rows.select(
        F.col("scan_id").alias("row_id"),
        group_id_column().alias("group_id"),
        F.col("label").cast("int").alias("label"),
        "class_name",
        "patient_index",
        clean_eye(F.col("eye")).alias("eye"),
        clean_site(F.col("site")).alias("site"),
        "acquired_at",
        "exported_at",
        feature_array(features).alias("features"),
    )


def ingest_exports(
    negative: DataFrame,
    positive: DataFrame,
    expected_features: int | None = None,
    settle: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Checked, labelled, cleaned and deduplicated samples; quarantined rows; feature names.

    ``settle`` is handed to :func:`current_samples`.
    """
    feats = check_export_schema(negative, expected_features)
    if check_export_schema(positive, expected_features) != feats:
        raise ValueError("the two exports have different feature columns")
    good, bad = split_quarantine(label_union(negative, positive))
    return current_samples(to_samples(good, feats), settle), bad, feats


def latest_samples(samples: DataFrame) -> DataFrame:
    """One sample row per ``row_id``: its latest export (packed rows, so the aggregate stays narrow)."""
    others = [c for c in samples.columns if c != "row_id"]
    best = samples.groupBy("row_id").agg(F.max_by(F.struct(*others), "exported_at").alias("_row"))
    return best.select("row_id", *[F.col(f"_row.{c}").alias(c) for c in others])


def current_samples(samples: DataFrame, settle: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """:func:`latest_samples` of a large table in which most scans have one row; ids are never null.

    The ids with several rows are found first, so only their rows are sorted and shuffled.
    ``settle`` may store the rows chosen for them, so that later readers see the same ones.
    """
    counts = samples.groupBy("row_id").agg(F.count("*").alias("n"), F.count("exported_at").alias("dated"))
    repeated = lookup(counts.where("n > 1 or dated = 0").select("row_id"), "repeated_scans")
    once = samples.join(repeated, "row_id", "left_anti")
    latest = latest_samples(samples.join(repeated, "row_id", "left_semi"))
    return once.unionByName(settle(latest) if settle else latest)


def merge_latest(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge sample rows by ``row_id``: a row replaces the stored one only when exported later.

    New row ids are inserted and nothing is deleted; merging the same batch
    again, or its pieces in any order, gives the same table.
    """
    both = target.select(*SAMPLE_COLUMNS).unionByName(batch.select(*SAMPLE_COLUMNS))
    return latest_samples(both).select(*SAMPLE_COLUMNS)


def read_export_csv(spark, path: str, label: int, features: Sequence[str]) -> DataFrame:
    """Read a headered CSV export folder: features parsed as double, bad or non-finite text as null.

    Every column is read as text first, so an unparsable cell never fails the read.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    parsed = F.array(*[finite_or_null(F.expr(f"try_cast(`{c}` AS DOUBLE)")) for c in features])
    return raw.select(
        F.expr("try_cast(scan_id AS BIGINT)").alias("row_id"),
        F.lit(int(label)).alias("label"),
        F.expr("try_cast(exported_at AS TIMESTAMP)").alias("exported_at"),
        parsed.alias("features"),
    )
