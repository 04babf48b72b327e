"""Intermediate tables on the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.session import scratch_path

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_freed(spark: SparkSession):
    """Shuffle files of the jobs run inside go when each job ends, not at some later garbage collection."""
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def _written(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    spark = df.sparkSession
    with _shuffles_freed(spark):
        (df.write.partitionBy(partition_by) if partition_by else df.write).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet on shared storage and read it back.

    Later steps then re-read files instead of recomputing the plan when an
    executor is lost, and every consumer sees the same rows.
    """
    return _written(df, scratch_path(df.sparkSession, name), partition_by)


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, for a table that nothing reads after the ``with`` block: its files then go."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    yield _written(df, path)
    spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """UTF-8 bytes of all texts, which the bucket counts of the operators follow."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
