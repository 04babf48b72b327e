"""Removal of long lines that many documents share.

Long lines are hashed, and the hashes are range-partitioned and sorted by
document (largest id first) and place. A task streams through its range: the
first document of a hash keeps the line, the others lose it once enough
documents have been seen. Ranges may cut through one hash, so a line that very
many documents hold is spread over many tasks; what such a task can't decide
alone is settled with the document counts of the at most two hashes per range
that reach over its borders. The result is a bitmap per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakguard.llm.storage import stored

BLANK = b" \t\r\x0b\x0c"
_LOW = (1 << 32) - 1


def _line_keys(docs: DataFrame, least_chars: int) -> DataFrame:
    """Hash (two words), document and place of every long line; a place is the text's CRC-32 and the line number."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, ids, places = [], [], []
            for doc, text in zip(batch["id"].to_pylist(), batch["body"]):
                data = text.as_buffer().to_pybytes()
                crc = zlib.crc32(data) << 32
                for number, line in enumerate(data.lower().split(b"\n")):  # bytes.lower changes A-Z alone
                    line = line.strip(BLANK)
                    size = len(line)
                    if size >= least_chars and (size >= 4 * least_chars or line.isascii() or len(line.decode()) >= least_chars):
                        digests.append(xxhash.xxh3_128_digest(line))
                        ids.append(doc)
                        places.append(crc | number)
            words = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            columns = [np.ascontiguousarray(words[:, 0]), np.ascontiguousarray(words[:, 1]), np.array(ids, np.int64), np.array(places, np.uint64).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "id", "place"])

    return docs.mapInArrow(read, "a long, b long, id long, place long")


def _decide(batches: Iterator[pa.RecordBatch], least_docs: int) -> Iterator[pa.RecordBatch]:
    """Lines to drop from one sorted range.

    Rows without ``a`` are decided. Rows with it belong to the first or last
    hash of the range: with ``docs``, how many documents hold it here and the
    largest of them; else a line that goes if enough documents hold the hash and
    one of them is larger.
    """
    names = ["a", "b", "id", "place"]

    def rows(a, b, ids, places, docs=None) -> pa.RecordBatch:
        n = len(ids)
        columns = [pa.nulls(n, pa.int64()) if c is None else pa.array(c, pa.int64()) for c in (a, b, ids, places, docs)]
        return pa.RecordBatch.from_arrays(columns, [*names, "docs"])

    first = True  # whether the open hash is the first of the range
    open_hash, seen, top, last = None, 0, None, None
    held: list[tuple[np.ndarray, np.ndarray]] = []  # its lines beyond the largest document, while too few documents hold it
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, ids, places = (batch[c].to_numpy() for c in names)
        cut = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
        starts, ends = np.r_[0, cut], np.r_[cut, len(a)]
        if open_hash is not None and (a[0], b[0]) != open_hash:
            if first:
                yield rows([open_hash[0]], [open_hash[1]], [top], None, [seen])
            first, open_hash, held = False, None, []
        changed = np.r_[True, ids[1:] != ids[:-1]]
        changed[starts] = True
        carried = 0
        if open_hash is not None:
            changed[0] = ids[0] != last
            carried = seen
        number = np.cumsum(changed)
        before = np.r_[-carried, number[starts[1:]] - 1] if changed[0] or carried else np.r_[0, number[starts[1:]] - 1]
        rank = number - np.repeat(before, ends - starts)  # of the document among those with the hash, from 1
        docs = rank[ends - 1]
        free = np.ones(len(a), bool)
        if first:  # earlier ranges may hold this hash too
            free[: ends[0]] = False
            yield rows(a[: ends[0]], b[: ends[0]], ids[: ends[0]], places[: ends[0]])
        elif held and docs[0] >= least_docs:
            for ids_held, places_held in held:
                yield rows(None, None, ids_held, places_held)
            held = []
        gone = free & (rank > 1) & np.repeat(docs >= least_docs, ends - starts)
        if gone.any():
            yield rows(None, None, ids[gone], places[gone])
        if len(starts) > 1:
            if first:
                yield rows([a[0]], [b[0]], [ids[0] if open_hash is None else top], None, [docs[0]])
            first, open_hash, held = False, None, []
        at = starts[-1]
        if open_hash is None:
            top = ids[at]
        open_hash, seen, last = (a[-1], b[-1]), docs[-1], ids[-1]
        if not first and seen < least_docs:
            rest = slice(at + int(np.searchsorted(rank[at:], 2)), None)
            held.append((ids[rest], places[rest]))
    if open_hash is not None:
        yield rows([open_hash[0]], [open_hash[1]], [top], None, [seen])
        for ids_held, places_held in held:
            yield rows(np.full(len(ids_held), open_hash[0]), np.full(len(ids_held), open_hash[1]), ids_held, places_held)


def repeated_line_bitmaps(docs: DataFrame, least_chars: int = 40, least_docs: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Which lines documents keep when a long line stays in the largest document that holds it.

    Lines are parted by ``\\n`` and compared without white space at both ends
    and with A-Z in lower case. Those of at least ``least_chars`` characters
    that at least ``least_docs`` documents hold go from all documents but one.

    Returns ``id``, ``text_crc32``, ``n_dropped`` and ``keep`` for each text that
    loses lines. ``keep`` is a zlib-compressed bitmap, first line in the highest
    bit; lines beyond its end stay. Repeated rows share one row of the result,
    and different texts under one id count as one document. Rows with a null key
    or text are neither counted nor changed.
    """
    bodies = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("body")).filter("id is not null and body is not null")
    lines = stored(_line_keys(bodies, least_chars), "line-keys")
    order = ["a", "b", F.desc("id")]
    ranges = lines.repartitionByRange(*order).sortWithinPartitions(*order, "place")
    found = ranges.mapInArrow(lambda batches: _decide(batches, least_docs), "a long, b long, id long, place long, docs long")
    found = stored(found, "line-decisions")
    # At most two hashes per range, so this table is small enough to send everywhere.
    borders = found.filter("docs is not null").groupBy("a", "b").agg(F.sum("docs").alias("all_docs"), F.max("id").alias("top"))
    undecided = found.filter("docs is null and a is not null").join(F.broadcast(borders.filter(F.col("all_docs") >= least_docs)), ["a", "b"])
    drops = found.filter("a is null").select("id", "place").unionByName(undecided.filter("id < top").select("id", "place"))
    number = F.col("place").bitwiseAND(_LOW).cast("int")
    grouped = drops.groupBy("id", F.shiftrightunsigned("place", 32).alias("text_crc32")).agg(F.collect_set(number).alias("lines"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for lines in batch["lines"]:
                lines = lines.values.to_numpy()
                keep = np.ones(lines.max() // 8 * 8 + 8, bool)
                keep[lines] = False
                maps.append(zlib.compress(np.packbits(keep).tobytes()))
            counts = pa.compute.list_value_length(batch["lines"]).cast(pa.int64())
            columns = [batch["id"], batch["text_crc32"], counts, pa.array(maps, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text_crc32", "n_dropped", "keep"])

    return grouped.mapInArrow(pack, "id long, text_crc32 long, n_dropped long, keep binary")


def drop_lines(docs: DataFrame, bitmaps: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``text`` cut down to the lines that ``repeated_line_bitmaps`` keeps, and ``n_dropped``.

    An earlier column ``n_dropped`` is replaced. A null text stays null.
    """
    own = [c for c in docs.columns if c != "n_dropped"]
    free = max(map(len, own)) * "_"  # makes a name longer than that of any column
    marks = bitmaps.select(*[F.col(c).alias(free + c) for c in bitmaps.columns])
    same = (F.col(key).cast("long") == F.col(f"{free}id")) & (F.crc32(F.col(text).cast("binary")) == F.col(f"{free}text_crc32"))
    joined = docs.select(*own).join(marks, same, "left").select(*own, F.coalesce(f"{free}n_dropped", F.lit(0)).alias("n_dropped"), f"{free}keep")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps, bodies = batch.column(len(own) + 1), batch[text]
            if maps.null_count < len(maps):
                texts = bodies.to_pylist()
                for i, bits in enumerate(maps.to_pylist()):
                    if bits is not None:
                        lines = texts[i].split("\n")
                        keep = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8)).tolist()
                        texts[i] = "\n".join([x for x, stay in zip(lines, keep) if stay] + lines[len(keep) :])
                bodies = pa.array(texts, bodies.type)
            columns = [bodies if c == text else batch[c] for c in own]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(len(own))], [*own, "n_dropped"])

    return joined.mapInArrow(cut, docs.select(*own).schema.add("n_dropped", "long"))
