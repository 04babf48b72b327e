"""Packing of tokenised documents into training sequences by minimum bin slack.

Documents are cut at the sequence length; full pieces are sequences of their
own. The last pieces are packed: the longest one left opens a sequence, and a
subset-sum over the multiset of lengths left, held as the bits of one integer,
finds the pieces that fill the rest most closely. Equal lengths are
interchangeable, so a filling is a count per length and is used as often as
the counts allow.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakguard.llm.byte_tokens import byte_tokenizer

#: Pieces packed together. It bounds a task's memory; only the last sequences of such a group have padding.
GROUP_PIECES = 8192


def fill(space: int, counts: dict[int, int]) -> list[int]:
    """Lengths, each used at most ``counts`` times, whose sum comes closest to ``space`` without passing it."""
    full, reach, steps = (1 << (space + 1)) - 1, 1, []
    for length in sorted((n for n in counts if n <= space), reverse=True):
        for _ in range(min(counts[length], space // length)):
            more = reach | (reach << length) & full
            if more == reach:
                break
            steps.append((length, reach))
            reach = more
        if reach >> space:
            break
    left, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen.append(length)
            left -= length
    return chosen


def minimum_slack_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` (1 to ``capacity`` each) by bin."""
    places: dict[int, list[int]] = {}
    for i, n in enumerate(lengths):
        places.setdefault(n, []).append(i)
    counts = {n: len(p) for n, p in places.items()}
    bins = []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = [longest, *fill(capacity - longest, counts)]
        counts[longest] += 1
        used = {n: chosen.count(n) for n in set(chosen)}
        times = min(counts[n] // k for n, k in used.items())
        for n, k in used.items():
            counts[n] -= k * times
            if not counts[n]:
                del counts[n]
        bins += [[places[n].pop() for n in chosen] for _ in range(times)]
    return bins


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    key: str = "doc_id",
    text: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens, one row per piece.

    A document is its token ids followed by ``end_id``; a null or empty text is
    that id alone. Returns ``key``, ``start`` (ids of the document before the
    piece), ``length``, ``ids_crc32`` (of the piece's ids as little-endian
    unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` (unique, not
    gapless), ``offset`` in the sequence (gapless from 0) and, with
    ``with_ids``, the ``ids`` themselves. Repeated rows are packed one by one;
    an empty table gives no rows; other columns of ``docs`` are ignored.

    Sequences are filled inside a task, so nothing is shuffled. Sequence ids
    follow from the partition and the order of its rows, which a rerun of a
    lost task repeats.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    schema += ", ids array<int>" if with_ids else ""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_path)
        next_id = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        types = None

        def packed() -> pa.RecordBatch:
            nonlocal next_id
            sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
            for members in minimum_slack_bins([r[2] for r in rows], capacity):
                at = 0
                for i in members:
                    sequence[i], offset[i] = next_id, at
                    at += rows[i][2]
                next_id += 1
            columns = [pa.array([r[0] for r in rows], types)]
            columns += [pa.array([r[k] for r in rows], pa.int64()) for k in (1, 2, 3, 4)]
            columns += [pa.array(sequence), pa.array(offset)]
            names = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                columns.append(pa.array([r[5] for r in rows], pa.list_(pa.int32())))
                names.append("ids")
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            types = batch.column(0).type
            for doc, body in zip(batch.column(0), batch.column(1)):
                ids = np.append(tokenizer.encode(body.as_py() or ""), np.uint32(end_id)).astype("<u4", copy=False)
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append((doc.as_py(), start, len(piece), zlib.crc32(piece.tobytes()), len(ids), piece if with_ids else None))
                    if len(rows) == GROUP_PIECES:
                        yield packed()
        if rows:
            yield packed()

    return docs.select(F.col(key), F.col(text)).mapInArrow(pack, schema)
