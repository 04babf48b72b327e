"""Ready-made jobs over a folder of tables; each takes ``(spark, data_dir)`` and covers the whole table.

Vocabulary files are read from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm.collocations import collocations
from leakguard.llm.conversations import maximal_conversations, render_conversations
from leakguard.llm.language_model import train_and_score
from leakguard.llm.licenses import scan_licenses
from leakguard.llm.near_duplicates import near_duplicate_classes
from leakguard.llm.neighbours import nearest_neighbours
from leakguard.llm.packing import pack_documents
from leakguard.llm.pieces import decode_pieces, encode_pieces
from leakguard.llm.quality import quality_verdicts, words_of
from leakguard.llm.repeated_lines import drop_lines, repeated_line_bitmaps
from leakguard.llm.sharding import balanced_shards
from leakguard.llm.substrings import drop_repeated_passages
from leakguard.sources.tables import read_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"), with_ids=False)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances from natural language and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_verdicts(docs).drop("text")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with size and checksum of the text that decoding them gives back."""
    docs = read_table(spark, data_dir, "documents")
    path = vocabulary("piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(docs, path), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_pieces"),
        "ids",
        F.octet_length("text").cast("long").alias("decoded_bytes"),
        F.crc32(F.col("text").cast("binary")).alias("decoded_crc32"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth vector, found among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    found = nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), 10)
    return found.select("query_id", "rank", "vec_id", "score")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and detected licences of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("detections")


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole conversations as training texts, without the snapshots logged on the way."""
    return render_conversations(maximal_conversations(read_table(spark, data_dir, "conversations")))


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document when all are cut into 16 contiguous shards of near-equal bytes."""
    places = balanced_shards(read_table(spark, data_dir, "documents"), 16)
    return places.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document under a model of all one- to three-word sequences in four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model, scores = train_and_score(docs, ~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("plain_score").alias("base_score"),
        "score",
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose sets of four-word shingles overlap by 85 per cent or more."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"), 4, 85)


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document an earlier document has in a 50-word passage, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = F.array_join(words_of(F.col("text")), " ")
    return drop_repeated_passages(docs, 50).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many long lines every document loses because larger ids hold them too, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_lines = (F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1).cast("long")
    kept = drop_lines(docs.withColumn("n_lines", n_lines), repeated_line_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words that hold together best, for every language."""
    return collocations(read_table(spark, data_dir, "documents"))
