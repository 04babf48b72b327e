"""Reading the study tables and materialising intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.session import scratch_path

#: Rows of a lookup table up to which every executor gets all of it.
LOOKUP_ROWS = 500_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    Cuts the lineage of a result that several consumers read, so a lost
    executor re-reads the file instead of recomputing the whole plan.
    """
    path = scratch_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def looked_up(rows: DataFrame, df: DataFrame, on: str, name: str) -> DataFrame:
    """Stored wide ``rows`` joined with a table of a few short columns by their ``on`` column.

    Where every executor gets the whole table (:func:`lookup`), later readers join it as
    they read the rows, which are not written once more.
    """
    table = materialize(rows.sparkSession, df, f"{name}_lookup")
    if table.count() <= LOOKUP_ROWS:
        return rows.join(F.broadcast(table), on)
    return materialize(rows.sparkSession, rows.join(table, on), name)


def lookup(df: DataFrame, name: str) -> DataFrame:
    """``df``, a table of a few short columns, stored to be joined with wide rows.

    Up to ``LOOKUP_ROWS`` rows it goes to every executor, so that the wide rows stay
    where they are; a larger one is joined like any other table.
    """
    stored = materialize(df.sparkSession, df, name)
    return F.broadcast(stored) if stored.count() <= LOOKUP_ROWS else stored
