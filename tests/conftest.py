"""Shared fixtures: one local Spark session, the test tables and a DuckDB comparison helper."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = (
    "control_scans",
    "case_scans",
    "model_scores",
    "fold_scores",
    "search_trials",
    "study_runs",
)


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("leakguard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="leakguard-test-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(sql: str, folder: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every study table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys, rel: float = 1e-9, abs_: float = 1e-12):
    """Compare two frames as row sets keyed by ``keys``; doubles within tolerance, nulls equal."""
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(expected.columns)
    a = actual[cols].sort_values(list(keys), kind="mergesort").reset_index(drop=True)
    e = expected[cols].sort_values(list(keys), kind="mergesort").reset_index(drop=True)
    for c in cols:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            x, y = _norm(x), _norm(y)
            if x is None or y is None:
                assert x is None and y is None, (c, i, x, y, a.iloc[i].to_dict())
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_) or (
                    math.isinf(float(x)) and x == y
                ), (c, i, x, y, a.iloc[i].to_dict())
            elif isinstance(x, list):
                assert len(x) == len(y), (c, i)
                for u, v in zip(x, y):
                    u, v = _norm(u), _norm(v)
                    assert (u is None and v is None) or math.isclose(u, v, rel_tol=rel, abs_tol=abs_), (c, i, u, v)
            elif isinstance(x, datetime.date) != isinstance(y, datetime.date):
                assert False, (c, i, x, y)
            elif isinstance(x, datetime.date) and (type(x) is datetime.date or type(y) is datetime.date):
                xd = x.date() if isinstance(x, datetime.datetime) else x
                yd = y.date() if isinstance(y, datetime.datetime) else y
                assert xd == yd, (c, i, x, y)
            else:
                assert x == y, (c, i, x, y)
