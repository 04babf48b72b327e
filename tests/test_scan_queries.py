"""Export ingestion and profiling jobs against their SQL statements, plus approximate-result bounds."""

from __future__ import annotations

import pytest

from leakguard.plans import scans
from leakguard.sources import scans as src
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    ("scan_ingest", ["row_id"]),
    ("label_union", ["scan_id", "exported_at", "label"]),
    ("group_key", ["group_id"]),
    ("dataset_summary", ["rows"]),
    ("feature_missing_profile", ["label", "feature"]),
    ("scan_duplicate_report", ["source"]),
    ("feature_projection", ["row_id", "pos"]),
    ("non_finite_to_null", ["row_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,keys", CASES)
def test_matches_sql(spark, folder, name, keys):
    d = data_dir(folder)
    got = getattr(scans, name)(spark, d).toPandas()
    want = duck(getattr(scans, f"{name.upper()}_SQL"), d)
    assert_same_rows(got, want, keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_groups_within_bound(spark, folder):
    d = data_dir(folder)
    got = scans.approx_distinct_groups(spark, d).toPandas()
    want = duck(scans.APPROX_DISTINCT_GROUPS_SQL, d)
    merged = got.merge(want, on=["site", "label"], how="outer", suffixes=("", "_exact"))
    assert len(merged) == len(want) == len(got)
    assert (merged["n_rows"] == merged["n_rows_exact"]).all()
    rel = (merged["approx_groups"] - merged["approx_groups_exact"]).abs() / merged["approx_groups_exact"]
    assert (rel <= 0.05).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quartiles_rank_error(spark, folder):
    import numpy as np

    d = data_dir(folder)
    got = scans.approx_feature_quartiles(spark, d).toPandas().set_index("feature")
    samples = duck(scans.SCAN_INGEST_SQL, d)
    mat = np.array([[np.nan if v is None else v for v in row] for row in samples["features"]], dtype=float)
    assert len(got) == mat.shape[1]
    for j in range(mat.shape[1]):
        vals = np.sort(mat[:, j][~np.isnan(mat[:, j])])
        row = got.loc[f"feature_{j:04d}"]
        assert row.n_values == len(vals)
        if len(vals) == 0:
            assert np.isnan(row.q1) and np.isnan(row["median"]) and np.isnan(row.q3)
            continue
        assert row.q1 <= row["median"] <= row.q3
        for q, v in ((0.25, row.q1), (0.5, row["median"]), (0.75, row.q3)):
            lo = vals[max(0, int(np.floor((q - 0.01) * (len(vals) - 1))))]
            hi = vals[min(len(vals) - 1, int(np.ceil((q + 0.01) * (len(vals) - 1))))]
            assert lo <= v <= hi, (j, q, v, lo, hi)


def test_export_times_are_utc_in_any_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00.000001' AS at, 1 AS n UNION ALL SELECT NULL, 2")
        found = src.utc_times(rows).selectExpr("unix_micros(at) AS at", "n").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(found, key=lambda r: r.n) == [(1710037800000001, 1), (None, 2)]
