"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)``, the rows that the stage before
kept, and returns a DataFrame that is written before the next one reads it. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm.jobs import vocabulary
from leakguard.llm.near_duplicates import near_duplicate_classes
from leakguard.llm.packing import pack_documents
from leakguard.llm.quality import quality_verdicts
from leakguard.llm.storage import stored
from leakguard.llm.substrings import drop_repeated_passages
from leakguard.sources.tables import read_table


def keep_natural_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality verdict is good."""
    return quality_verdicts(docs).filter("kept").select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates.

    Different texts under one id are documents of their own, and equal ones are
    kept once. Rows without an id are all kept and compared with nothing.
    """
    keyed = docs.filter("doc_id is not null").withColumn("row_key", F.xxhash64("doc_id", "text"))
    classes = near_duplicate_classes(keyed, shingle_words=5, percent=80, key="row_key").dropDuplicates(["row_key"])
    members = classes.join(keyed.select("row_key", "doc_id"), "row_key")
    chosen = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key")).alias("first")).select("first.row_key")
    kept = keyed.join(chosen, "row_key", "left_semi").dropDuplicates(["row_key"])
    return kept.select(docs.columns).unionByName(docs.filter("doc_id is null"))


def drop_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the 50-word passages of earlier documents; a document that has nothing else goes."""
    rest = drop_repeated_passages(docs, 50).filter("n_removed = 0 or n_removed < n_words")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return rest.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens: where each piece lies, and its ids."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_natural_text),
    ("near duplicates", keep_one_of_each_class),
    ("repeated passages", drop_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
