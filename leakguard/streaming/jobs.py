"""Streaming ingestion of the class exports, monthly counts, and the prediction monitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.functions.columns import ratio
from leakguard.sources import scans as src
from leakguard.sources.store import VersionedTable

SCORE_KEYS = ["run_id", "model", "split"]


def table_stream(spark: SparkSession, source_dir: str, table: str, batch_bytes: int = 256 << 20) -> DataFrame:
    """Stream the Parquet files of ``table`` (``<table>.parquet`` or files in that folder) in arrival order.

    A micro-batch takes files of up to ``batch_bytes`` together, so that many small
    files don't each cost a commit of the whole state.
    """
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(source_dir)


def export_streams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both class exports as one stream of labelled raw rows with usable ids."""
    neg = src.stamp_class(table_stream(spark, source_dir, src.NEGATIVE[0]), src.NEGATIVE[1], src.NEGATIVE[2])
    pos = src.stamp_class(table_stream(spark, source_dir, src.POSITIVE[0]), src.POSITIVE[1], src.POSITIVE[2])
    return src.split_quarantine(neg.unionByName(pos, allowMissingColumns=True))[0]


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str) -> DataFrame:
    """Upsert both export streams into the samples table; each scan keeps its latest export.

    Every micro-batch is cleaned and packed, reduced to the latest export per
    scan and merged into the stored table (a newer export replaces the stored
    row, nothing is deleted). Late exports are never dropped. Returns the table.
    """
    feats = src.check_export_schema(spark.read.parquet(f"{source_dir.rstrip('/')}/{src.NEGATIVE[0]}.parquet"))
    store = VersionedTable(spark, table_path)
    rows = src.to_samples(export_streams(spark, source_dir), feats)

    def upsert(batch: DataFrame, epoch: int) -> None:
        fresh = src.latest_samples(batch)
        current = store.current()
        merged = fresh if current is None else src.merge_latest(current, fresh)
        store.commit(merged.select(*src.SAMPLE_COLUMNS))

    _run(rows.writeStream.foreachBatch(upsert), checkpoint)
    return store.current()


def monthly_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str) -> DataFrame:
    """Distinct scans and groups per class and acquisition month, from the export streams.

    The stored table keeps one row per (label, month, scan, group) seen so far;
    repeats and re-exports add nothing, and no row is dropped as late.
    Returns ``label, month, scans, groups``.
    """
    store = VersionedTable(spark, table_path)
    keys = export_streams(spark, source_dir).select(
        F.col("label").cast("int").alias("label"),
        F.trunc(F.to_date(F.col("acquired_at")), "month").alias("month"),
        "scan_id",
        src.group_id_column().alias("group_id"),
    )

    def upsert(batch: DataFrame, epoch: int) -> None:
        current = store.current()
        merged = batch.distinct() if current is None else current.unionByName(batch).distinct()
        store.commit(merged)

    _run(keys.writeStream.foreachBatch(upsert), checkpoint)
    seen = store.current()
    return seen.groupBy("label", "month").agg(
        F.count_distinct("scan_id").alias("scans"), F.count_distinct("group_id").alias("groups")
    )


def score_monitor_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str) -> DataFrame:
    """Confusion counts and Brier score per run, model and split over the prediction-log stream.

    Repeated rows (same ``score_id``) count once however far apart they
    arrive; rows without a probability are skipped. The running aggregate is
    kept in the streaming state and each micro-batch stores a full snapshot.
    """
    store = VersionedTable(spark, table_path)
    rows = table_stream(spark, source_dir, "model_scores").dropDuplicates(["score_id"]).where(F.col("p").isNotNull())
    hit = F.col("p") >= 0.5
    label = F.col("label")
    agg = rows.groupBy(*SCORE_KEYS).agg(
        F.count("*").alias("n"),
        F.count_if(hit & (label == 1)).alias("tp"),
        F.count_if(hit & (label == 0)).alias("fp"),
        F.count_if(~hit & (label == 0)).alias("tn"),
        F.count_if(~hit & (label == 1)).alias("fn"),
        F.sum((F.col("p") - label) * (F.col("p") - label)).alias("sq"),
    )

    def snapshot(batch: DataFrame, epoch: int) -> None:
        store.commit(batch)

    _run(agg.writeStream.outputMode("complete").foreachBatch(snapshot), checkpoint)
    snap = store.current()
    return snap.select(*SCORE_KEYS, "n", "tp", "fp", "tn", "fn", ratio(F.col("sq"), F.col("n")).alias("brier_score"))
