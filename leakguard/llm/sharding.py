"""Contiguous shards of near-equal byte size, from prefix sums over per-partition totals.

Documents are put in id order across range partitions. The totals of the
partitions, one row each, give every partition its byte and row offset; a
running sum inside the partition then gives every document its place in the
whole corpus, and equal cuts of the total give the shards. Only ids, sizes and
checksums are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakguard.llm.storage import stored


def balanced_shards(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row of ``docs`` in one of ``shards`` contiguous runs of key order with near-equal bytes.

    Returns ``key``, ``size`` (UTF-8 bytes plus one for the separator; null
    text: 1), ``text_crc32`` (null text: that of the empty text), ``shard``
    (from 0) and ``slot`` (place in the shard, gapless from 0). Sizes of two
    shards differ by less than the two largest documents. Repeated rows are
    placed one by one, null keys come first, an empty table gives no rows, and
    other columns of ``docs`` are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
    )
    order = [F.col(key), F.col("text_crc32"), F.col("size")]
    ranges = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "shard-ranges")

    # One row per partition, so the running totals and the broadcast are as small as the partition list.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranges.join(F.broadcast(offsets), "part").select(
        key,
        "size",
        "text_crc32",
        (F.col("bytes_before") + F.sum("size").over(inside) - F.col("size")).alias("start"),
        (F.col("rows_before") + F.count("*").over(inside) - 1).alias("row"),
        "total",
    )
    placed = placed.withColumn("shard", F.expr(f"int(start * {int(shards)} div total)"))
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        key, "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16, key: str = "doc_id", text: str = "text") -> None:
    """Write ``docs`` (unique, non-null keys) as Parquet under ``path``, one ``shard=N`` folder per shard."""
    places = balanced_shards(docs, shards, key, text).select(F.col(key).alias("_key"), F.col("shard").alias("_shard"))
    whole = docs.drop("shard").join(places, docs[key] == places["_key"]).drop("_key").withColumnRenamed("_shard", "shard")
    whole.repartitionByRange("shard", key).sortWithinPartitions("shard", key).write.partitionBy("shard").parquet(path)
