"""Audit jobs against their SQL statement of the result, on a regular and an odd table set."""

from __future__ import annotations

import pytest

from leakguard.plans import audit
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    ("patient_performance", ["run_id", "model"]),
    ("run_audit", ["run_id", "check_name"]),
    ("feature_drift", ["feature", "quarter"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,keys", CASES)
def test_matches_sql(spark, folder, name, keys):
    got = getattr(audit, name)(spark, data_dir(folder)).toPandas()
    assert len(got) > 0
    assert_same_rows(got, duck(getattr(audit, f"{name.upper()}_SQL"), data_dir(folder)), keys)
