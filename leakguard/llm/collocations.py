"""Collocations: phrases that stand together more often than their parts suggest, by dynamic itemset counting.

The corpus is stored in a few shards that are scanned in turn, over and over.
Words are counted from the first shard on. After every shard, a longer phrase
joins the count once both phrases that it consists of (without its last and
without its first word) have been found often enough, and it leaves after one
full cycle, when every shard has been counted once for it. So all lengths are
counted side by side, and phrases with a rare part are never counted.

When a phrase reached the threshold is kept in a table of fixed size, indexed by
hash. Phrases that share a place there may be counted without need, but never
miss a shard, so all counts are exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakguard.llm.storage import stored, text_bytes
from leakguard.llm.words import chunks, mix

#: Shards of the corpus, each scanned up to three times.
SHARDS = 3
#: Places of the table that tells since when phrases count as frequent (one byte each).
PLACE_BITS = 24
PLACES = 1 << PLACE_BITS
BLOCK_BYTES = 4 << 20
#: Text whose phrases one task adds up.
PART_BYTES = 16 << 20
NEVER = 255

PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SEPARATORS = PIECE_ENDS.copy()
SEPARATORS[[0x20, 0x09]] = True


def _distinct(words: list[np.ndarray], kinds: int, n: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray, np.ndarray | None]:
    """Distinct phrases of words numbered below ``kinds``, and their counts.

    Phrases with counts ``n`` of their own are added up, and the third result tells which phrase stands where.
    """
    code, pairs = words[0], None
    if len(words) == 3:
        code = code * kinds + words[1]
        if kinds >= 1 << 21:  # three numbers don't fit into 63 bits
            pairs, code = np.unique(code, return_inverse=True)
    if len(words) > 1:
        code = code * kinds + words[-1]
    if n is None:
        (code, counts), which = np.unique(code, return_counts=True), None
    else:
        code, which = np.unique(code, return_inverse=True)
        counts = np.bincount(which, n, len(code)).astype(np.int64)
    if len(words) == 1:
        return [code], counts, which
    first, last = np.divmod(code, kinds)
    first = first if pairs is None else pairs[first]
    return [*(np.divmod(first, kinds) if len(words) == 3 else [first]), last], counts, which


def _place(words: list[np.ndarray]) -> np.ndarray:
    """Place of a phrase in the table of frequent ones; parts of the counting are ranges of places."""
    key = words[0]
    for word in words[1:]:
        key = mix(key ^ (word >> np.uint64(1)))
    return (key >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


_PACKED = "size int, part long, names binary, words binary, counts binary, texts array<string>"
_FIELDS = ["size", "part", "names", "words", "counts", "texts"]
_KINDS = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.string())]


def _packed(part: int, words: list[np.ndarray], counts: np.ndarray, texts: pa.Array | None) -> tuple:
    """Phrases of one part as a row: each word is named once, and phrases hold the numbers of the names."""
    names, at = np.unique(np.concatenate(words), return_inverse=True)
    return len(words), part, names.tobytes(), at.astype("<u4").tobytes(), counts.astype("<i8").tobytes(), texts


def _rows(rows: list[tuple]) -> list[pa.Array]:
    return [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(_KINDS)]


def _summed(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, pa.Array | None]:
    """Distinct phrases of a group of packed rows, with their counts, and for single words their texts."""
    size = table["size"][0].as_py()
    names = [np.frombuffer(x, np.uint64) for x in table["names"].to_pylist()]
    known, where = np.unique(np.concatenate(names), return_inverse=True)
    ends = np.cumsum([len(x) for x in names])
    rows = [np.frombuffer(x, "<u4").reshape(size, -1) for x in table["words"].to_pylist()]
    words = np.concatenate([where[end - len(own) : end][row] for end, own, row in zip(ends, names, rows)], axis=1)
    counts = np.concatenate([np.frombuffer(x, "<i8") for x in table["counts"].to_pylist()])
    phrases, counts, which = _distinct(list(words), len(known), counts)
    texts = None
    if size == 1:
        first = np.empty(len(counts), np.int64)
        first[which] = np.arange(len(which))
        texts = pa.concat_arrays([x.values for x in table["texts"].combine_chunks()]).take(pa.array(first))
    return [known[p] for p in phrases], counts, texts


def _counted(batches: Iterator[pa.RecordBatch], step: int, shards: int, parts: int, since: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Counts of the words and of all active phrases of a shard, packed by block and part.

    ``since`` holds two compressed tables: from which step on words and pairs are frequent.
    """
    word_since, pair_since = (np.frombuffer(zlib.decompress(table), np.uint8) for table in since)

    def rows(phrases: list[np.ndarray], counts: np.ndarray, texts: pa.Array | None = None) -> pa.RecordBatch:
        part = _place(phrases) * parts >> PLACE_BITS
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
        out = []
        for a, b in zip(cuts, [*cuts[1:], len(order)]):
            own = order[a:b]
            own_texts = None if texts is None else texts.take(pa.array(own))
            out.append(_packed(part[own[0]], [p[own] for p in phrases], counts[own], own_texts))
        return pa.RecordBatch.from_arrays(_rows(out), _FIELDS)

    def active(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        start = np.maximum(first, second).astype(np.int64)
        return (start <= step) & (step < start + shards)

    for batch in batches:
        seeds = batch["seed"].to_numpy().view(np.uint64)
        for part in chunks(batch["body"], SEPARATORS, BLOCK_BYTES):
            if not len(part.starts):
                continue
            text = np.repeat(np.arange(part.first, part.last), part.counts)
            hashes = mix(part.hashes(lower=True) ^ seeds[text])
            names, first, word, n = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            if step < shards:
                body = part.data.tobytes().lower()
                words = [body[a:b] for a, b in zip(part.starts[first].tolist(), part.ends[first].tolist())]
                languages = batch["lang"].take(pa.array(text[first]))
                yield rows([names], n, pc.binary_join_element_wise(languages, pa.array(words, pa.binary()).cast(pa.string()), "\t"))
            piece = np.cumsum(PIECE_ENDS[part.data])[part.starts]
            together = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])
            frequent = word_since[_place([names])][word]
            at = np.flatnonzero(together & active(frequent[:-1], frequent[1:]))
            if len(at):
                pairs, n, _ = _distinct([word[at], word[at + 1]], len(names))
                yield rows([names[p] for p in pairs], n)
            frequent = pair_since[_place([hashes[:-1], hashes[1:]])]
            at = np.flatnonzero(together[1:] & together[:-1] & active(frequent[:-1], frequent[1:]))
            if len(at):
                triples, n, _ = _distinct([word[at], word[at + 1], word[at + 2]], len(names))
                yield rows([names[p] for p in triples], n)


def _mark(since: np.ndarray, counts: DataFrame, least: int, parts: int, step: int) -> None:
    """Note that phrases counted ``least`` times by now are frequent from ``step`` on, unless they were earlier."""

    def first_place(part: int) -> int:
        return -(-part * PLACES // parts)

    def reached(table: pa.Table) -> pa.Table:
        phrases, n, _ = _summed(table)
        part = table["part"][0].as_py()
        marks = np.zeros(first_place(part + 1) - first_place(part), bool)
        marks[_place([p[n >= least] for p in phrases]) - first_place(part)] = True
        return pa.table([pa.array([part]), pa.array([np.packbits(marks).tobytes()], pa.binary())], ["part", "marks"])

    marks = stored(counts.groupBy("part").applyInArrow(reached, "part long, marks binary"), "frequent-phrases")
    for part, bits in marks.collect():  # one bit per place in all
        own = since[first_place(part) : first_place(part + 1)]
        marked = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own)).astype(bool)
        own[marked] = np.minimum(own[marked], step)


def count_phrases(docs: DataFrame, least: int, lang: str = "lang", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """Words, pairs and triples of each language found at least ``least`` times.

    Returns ``a``, ``b``, ``c`` (64-bit hashes of language and word, null beyond
    the phrase's end) and ``n``; for single words also ``lang`` and ``word``. A row
    without ``a`` holds the number of all other words of a language.
    """
    spark = docs.sparkSession
    language = F.coalesce(F.col(lang), F.lit("und"))
    bodies = docs.filter(F.col(text).isNotNull()).select(
        language.alias("lang"), F.xxhash64(language).alias("seed"), F.col(text).alias("body"), F.floor(F.rand(1) * shards).cast("int").alias("shard")
    )
    parts = min(PLACES, max(1, text_bytes(docs, text) // PART_BYTES))
    bodies = stored(bodies, "corpus-shards", partition_by="shard")
    since = [np.full(PLACES, NEVER, np.uint8) for _ in range(2)]

    def add(table: pa.Table) -> pa.Table:
        phrases, counts, texts = _summed(table)
        return pa.table(_rows([_packed(table["part"][0].as_py(), phrases, counts, texts)]), _FIELDS)

    counts: list[DataFrame] = []
    for step in range(3 * shards):
        sent = spark.sparkContext.broadcast([zlib.compress(table.tobytes(), 1) for table in since])
        shard = bodies.filter(F.col("shard") == step % shards).select("lang", "seed", "body")
        found = shard.mapInArrow(lambda batches, step=step, sent=sent: _counted(batches, step, shards, parts, sent.value), _PACKED)
        counts.append(stored(found.groupBy("size", "part").applyInArrow(add, _PACKED), "phrase-counts"))
        sent.destroy()
        together = reduce(DataFrame.unionByName, counts)
        if step < shards:
            _mark(since[0], together.filter("size = 1"), least, parts, step + 1)
        if 0 < step < 2 * shards:
            _mark(since[1], together.filter("size = 2"), least, parts, step + 1)

    def listed(table: pa.Table) -> pa.Table:
        phrases, n, texts = _summed(table)
        often = n >= least
        out = {name: pa.array(p[often].view(np.int64)) for name, p in zip("abc", phrases)} | {"n": pa.array(n[often])}
        if texts is not None:
            languages = pc.replace_substring_regex(texts, "\t[^\t]*$", "")
            out |= {"lang": languages.filter(pa.array(often)), "word": pc.replace_substring_regex(texts.filter(pa.array(often)), "^.*\t", "")}
        out = pa.table(out)
        if texts is not None:
            rare = pa.table([languages.filter(pa.array(~often)), pa.array(n[~often])], ["lang", "n"]).group_by("lang").aggregate([("n", "sum")])
            out = pa.concat_tables([out, rare.rename_columns({"n_sum": "n"})], promote_options="default")
        return pa.table([out[f.name].cast(f.type) if f.name in out.column_names else pa.nulls(len(out), f.type) for f in schema], schema=schema)

    schema = pa.schema([*[(c, pa.int64()) for c in ("a", "b", "c", "n")], ("lang", pa.string()), ("word", pa.string())])
    return stored(together.groupBy("size", "part").applyInArrow(listed, "a long, b long, c long, n long, lang string, word string"), "frequent-phrases")


def collocations(docs: DataFrame, top: int = 2000, least: int = 10, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of two or three words of each language that hold together best.

    Texts are compared with A-Z in lower case and split into pieces at
    punctuation and line ends; a phrase lies within one piece, and its count
    ``a`` includes overlapping places. Its score is ``floor(10^6 a a / (l r))``
    for the cut into a first part found ``l`` times and a rest found ``r`` times
    that gives the lowest score, the earliest such cut on ties. Phrases found
    fewer than ``least`` times are left out, and so are pairs of which half or
    more of the places lie in one triple.

    Returns ``lang, rank, phrase, a, l, r, n, score``, with ``n`` the words of the
    language; ties go to the larger ``a``, then to the smaller phrase. A null
    language counts as ``und``; null and empty texts have no words.
    """
    found = count_phrases(docs, least, lang, text)
    sizes = found.filter("lang is not null").groupBy("lang").agg(F.sum("n").alias("n"))
    known = found.filter("a is not null and b is null")
    pairs = found.filter("b is not null and c is null").select("a", "b", "n")
    triples = found.filter("c is not null").select("a", "b", "c", "n")

    def word(name: str) -> DataFrame:
        return known.select(F.col("a").alias(name), F.col("word").alias(f"word_{name}"), F.col("n").alias(f"n_{name}"))

    def cut(k: int, left: str, right: str) -> Column:
        wide = [F.col(c).cast("decimal(19,0)") for c in ("n", left, right)]
        score = F.call_function("div", wide[0] * wide[0] * 1_000_000, wide[1] * wide[2])
        return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))

    inside = triples.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("c").alias("b")))).alias("pair"), "n")
    inside = inside.groupBy("pair.a", "pair.b").agg(F.max("n").alias("longer"))
    two = pairs.join(inside, ["a", "b"], "left").filter("longer is null or 100 * longer < 50 * n")
    two = two.join(word("a"), "a").join(word("b"), "b").select("a", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), "n", cut(1, "n_a", "n_b").alias("cut"))
    three = (
        triples.join(pairs.withColumnRenamed("n", "n_ab"), ["a", "b"])
        .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("n_bc")), ["b", "c"])
        .join(word("a"), "a")
        .join(word("b"), "b")
        .join(word("c"), "c")
    )
    three = three.select(
        "a", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), "n", F.least(cut(1, "n_a", "n_bc"), cut(2, "n_ab", "n_c")).alias("cut")
    )
    scored = two.unionByName(three).join(known.select("a", "lang"), "a").select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each of many parts first, so that no task ranks a whole language.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = scored.withColumn("place", F.row_number().over(parts)).filter(F.col("place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
