"""Removal of passages that an earlier document already has, found with Aho-Corasick automata.

A passage is a window of consecutive words. From every window one short phrase
is picked by the smallest hash, so two documents with a common window have its
phrase in common too. Phrases found in two or more documents are confirmed as
recurring. Documents and the recurring phrases that they hold are dealt into
buckets of a few megabytes; an automaton is compiled for each bucket and its
documents stream through it, which locates every occurrence. Only windows
around an occurrence are then compared across the corpus: the smallest document
id keeps a window, all others lose it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakguard.llm.storage import stored, text_bytes
from leakguard.llm.words import Words, chunks, range_hashes

BUCKET_BYTES = 8 << 20
PHRASE_WORDS = 8


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :])


def _picked_phrases(part: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the phrases picked from the windows of a chunk, and the rows of their texts."""
    hashes = part.hashes()
    starts, _ = part.windows(hashes, window)
    if not len(starts):
        return starts, starts
    phrases = range_hashes(hashes, np.arange(len(hashes) - PHRASE_WORDS + 1), np.arange(PHRASE_WORDS, len(hashes) + 1))
    width = window - PHRASE_WORDS + 1
    # The place rides along in the low bits, so the smallest value tells where it stands.
    bits = np.uint64(len(phrases).bit_length())
    placed = (phrases >> bits << bits) | np.arange(len(phrases), dtype=np.uint64)
    at = np.unique(_smallest(placed, width)[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return at, np.searchsorted(part.rows, at, "right") - 1


def _phrases(docs: DataFrame, window: int) -> DataFrame:
    """The picked phrases of every document, as text."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(1)):
                at, row = _picked_phrases(part, window)
                words, space = part.spaced()
                body = words.tobytes()
                texts = [body[a + 1 : b] for a, b in zip(space[at].tolist(), space[at + PHRASE_WORDS].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(texts, pa.binary()), batch.column(0).take(pa.array(row + part.first))], ["phrase", "id"]
                )

    return docs.mapInArrow(pick, "phrase binary, id long")


def _located(words: bytes, space: np.ndarray, automaton, window: int) -> np.ndarray:
    """Which windows of a text (one space before each word and at its end) hold a phrase of the automaton."""
    found = [(end - size + 1, 1) for end, size in automaton.iter(words.decode("latin-1"))]
    marks = np.zeros(len(space) + 1, np.int64)
    if found:
        first = np.searchsorted(space, np.array([a for a, _ in found]))
        np.add.at(marks, np.maximum(first + PHRASE_WORDS - window, 0), 1)
        np.add.at(marks, first + 1, -1)
    return np.flatnonzero(np.cumsum(marks)[: max(0, len(space) - window + 1)])


def _runs(places: np.ndarray) -> list[int]:
    """First and last of each run of consecutive numbers, in one list."""
    if not len(places):
        return []
    cut = np.flatnonzero(np.diff(places) != 1)
    return np.stack([places[np.r_[0, cut + 1]], places[np.r_[cut, len(places) - 1]]], 1).ravel().tolist()


def _occurrences(docs: DataFrame, window: int) -> DataFrame:
    """For each document with a recurring phrase: runs of windows that hold one, and their hashes.

    Of equal windows in one bucket, only the smallest id lists the hash.
    """
    buckets = max(1, text_bytes(docs, "body") // BUCKET_BYTES)
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("bucket")
    # However common a phrase is, it has one row per bucket from here on.
    spread = _phrases(docs, window).groupBy("phrase", bucket).agg(F.min("id").alias("low"), F.max("id").alias("high"))
    phrases = stored(spread, "picked-phrases")
    recurring = phrases.groupBy("phrase").agg(F.min("low").alias("low"), F.max("high").alias("high")).filter("low < high")
    needed = phrases.join(recurring.select("phrase"), "phrase", "left_semi").select("bucket", "phrase")

    def locate(documents: pa.Table, listed: pa.Table) -> pa.Table:
        import ahocorasick

        out = {"id": [], "runs": [], "hashes": []}
        if listed.num_rows:
            automaton = ahocorasick.Automaton()
            for phrase in listed["phrase"].to_pylist():
                pattern = b" " + phrase + b" "
                automaton.add_word(pattern.decode("latin-1"), len(pattern))
            automaton.make_automaton()
            documents = documents.sort_by("id")
            seen = np.zeros(0, np.uint64)
            for batch in documents.combine_chunks().to_batches():
                ids = batch["id"].to_pylist()
                for part in chunks(batch["body"]):
                    words, space = part.spaced()
                    hashes = part.hashes()
                    found, text = [], []
                    for row, (a, b) in enumerate(zip(part.rows, part.rows[1:])):
                        if b - a >= window:
                            own = words[space[a] : space[b]].tobytes() + b" "
                            at = _located(own, space[a:b] - space[a], automaton, window)
                            if len(at):
                                found.append(at + a)
                                text.append(row)
                    if not found:
                        continue
                    at = np.concatenate(found)
                    keys = range_hashes(hashes, at, at + window)
                    fresh = np.zeros(len(keys), bool)
                    fresh[np.unique(keys, return_index=True)[1]] = True
                    fresh &= ~np.isin(keys, seen)
                    seen = np.concatenate([seen, keys[fresh]])
                    end = 0
                    for row, own in zip(text, found):
                        start, end = end, end + len(own)
                        out["id"].append(ids[part.first + row])
                        out["runs"].append(_runs(own - part.rows[row]))
                        out["hashes"].append(keys[start:end][fresh[start:end]].view(np.int64))
        return pa.table(
            [
                pa.array(out["id"], pa.int64()),
                pa.array(out["runs"], pa.list_(pa.int32())),
                pa.array(out["hashes"], pa.list_(pa.int64())),
            ],
            ["id", "runs", "hashes"],
        )

    dealt = docs.select(bucket, "id", "body").groupBy("bucket")
    return dealt.cogroup(needed.groupBy("bucket")).applyInArrow(locate, "id long, runs array<int>, hashes array<long>")


def drop_repeated_passages(docs: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Take from every text the words of passages that a document with a smaller id has too.

    A passage is ``window`` consecutive words (runs of non-white characters),
    equal whatever white space parts them. Documents are compared as they come
    in, not as they are left. Returns the columns of ``docs`` with ``text``
    shortened, ``n_words`` (of the whole text) and ``n_removed``; earlier
    columns of these two names are replaced. Kept words keep the white space
    after them.

    ``key`` must be an integer that identifies a document. Repeated rows count
    as one document and get the same result each; repeats inside one document
    stay. Rows with a null key are left as they are, a null text stays null
    and has no words. Windows are compared by 64-bit hashes.
    """
    own = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    bodies = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("body"))
    found = stored(_occurrences(bodies.filter("id is not null and body is not null"), window), "recurring-windows")
    # One row per distinct window and task reaches the exchange, however many documents hold it.
    owners = found.select("id", F.explode("hashes").alias("hash")).groupBy("hash").agg(F.min("id").alias("id"))
    owned = owners.groupBy("id").agg(F.collect_list("hash").alias("_owned"))
    runs = found.groupBy("id").agg(F.max("runs").alias("_runs"))
    marks = runs.join(owned, "id", "left").withColumnRenamed("id", "_id")
    joined = docs.select(*own).join(marks, F.col(key).cast("long") == F.col("_id"), "left").drop("_id")
    schema = docs.select(*own).schema.add("n_words", "long").add("n_removed", "long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies, counts, removed = [], [], []
            runs, owned = batch["_runs"], batch["_owned"]
            for part in chunks(batch[text]):
                marked = [i for i in range(part.first, part.last) if runs[i].is_valid]
                hashes = part.hashes() if marked else None
                gone = np.zeros(len(part.starts) + 1, np.int64)
                if marked:
                    places, kept = [], []
                    for i in marked:
                        edges = runs[i].values.to_numpy().reshape(-1, 2) + part.rows[i - part.first]
                        places.append(np.concatenate([np.arange(a, b + 1) for a, b in edges]))
                        kept.append(owned[i].values.to_numpy() if owned[i].is_valid else np.zeros(0, np.int64))
                    at = np.concatenate(places)
                    keys = range_hashes(hashes, at, at + window).view(np.int64)
                    ends = np.cumsum([len(x) for x in places])
                    lost = at[np.concatenate([~np.isin(keys[e - len(x) : e], own) for e, x, own in zip(ends, places, kept)])]
                    np.add.at(gone, lost, 1)
                    np.add.at(gone, lost + window, -1)
                gone = np.cumsum(gone)[:-1] > 0
                removed.append(np.add.reduceat(np.r_[gone, False], part.rows[:-1]) * (part.counts > 0))
                counts.append(part.counts)
                # A word goes with the white space up to the next word or the end of its text.
                stay = np.ones(len(part.data) + 1, np.int8)
                if gone.any():
                    after = np.r_[part.starts[1:], len(part.data)]
                    last = part.rows[1:][part.counts > 0] - 1
                    after[last] = part.bounds[1:][part.counts > 0]
                    flips = np.zeros(len(part.data) + 1, np.int64)
                    np.add.at(flips, part.starts[gone], 1)
                    np.add.at(flips, after[gone], -1)
                    stay = np.cumsum(flips) == 0
                body = part.data
                for low, high in zip(part.bounds, part.bounds[1:]):
                    bodies.append(body[low:high][stay[low:high].astype(bool)].tobytes() if gone.any() else body[low:high].tobytes())
            texts = pa.array(bodies, pa.binary()).cast(pa.string())
            if batch[text].null_count:
                texts = pa.compute.if_else(batch[text].is_null(), None, texts)
            columns = [texts if c == text else batch[c] for c in own]
            numbers = [pa.array(np.concatenate(x).astype(np.int64) if x else [], pa.int64()) for x in (counts, removed)]
            yield pa.RecordBatch.from_arrays([*columns, *numbers], [*own, "n_words", "n_removed"])

    return joined.mapInArrow(cut, schema)
