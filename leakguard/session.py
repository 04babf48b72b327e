"""Shared-storage locations for jobs that cut lineage or keep state.

Checkpoints, stream state and intermediate tables go under the folder the
cluster names in ``spark.checkpoint.dir``. A job never invents a
machine-local folder on a cluster: when the setting is missing, only a
``local[...]`` session gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set for local sessions when missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that checkpoint or keep state "
            "need a folder on shared storage"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="leakguard-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the work folder for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
