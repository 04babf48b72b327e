"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie, with byte fallback.

Pieces and scores come from a model file. Texts are cut where no piece can
reach across: before a space that follows another character, and around line
ends. The distinct cuts of a chunk of texts are segmented together, all one
position further at a time, so the search runs on whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakguard.llm.words import chunks, range_hashes

MARK = "▁"
ENCODED_BYTES = 1 << 20
DECODED_TOKENS = 1 << 18


@dataclass
class PieceModel:
    """Piece scores and bytes by id, ids of the 256 byte pieces, and the trie over piece bytes."""

    scores: np.ndarray
    data: np.ndarray
    bounds: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    longest: int
    unknown: float


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trie as ``base``, ``check`` and value arrays: the child of state s by byte c is ``base[s] + c`` if its check is s."""
    children: dict[bytes, list[int]] = {b"": []}
    for word in sorted(words):
        for i in range(len(word)):
            if word[: i + 1] not in children:
                children[word[: i + 1]] = []
                children[word[:i]].append(word[i])
    size = 2 * len(children) + 1024
    base, check, value = np.zeros(size, np.int64), np.full(size, -1, np.int64), np.full(size, -1, np.int64)
    check[0] = 0
    state, free, wide = {b"": 0}, 257, 257
    for node, codes in children.items():
        s = state[node]
        value[s] = words.get(node, -1)
        if codes:
            at = np.array(codes)
            while check[free] >= 0:
                free += 1
            # Several children need a gap that fits, so their search goes on where the last one ended.
            first = (free if len(codes) == 1 else wide) - codes[0]
            while (check[first + at] >= 0).any():
                first += 1
            if len(codes) > 1:
                wide = max(wide, first + codes[0])
            base[s] = first
            check[first + at] = s
            state.update((node + bytes([c]), first + c) for c in codes)
            if max(state[node + bytes([codes[-1]])], first) + 512 > size:
                grow = size
                base, check, value = (np.r_[x, np.full(grow, fill)] for x, fill in ((base, 0), (check, -1), (value, -1)))
                size += grow
    return base, check, value


def read_pieces(path: str) -> PieceModel:
    """Read a SentencePiece model file with byte pieces.

    Files of the BPE kind hold merge ranks in place of log scores; a rank is
    turned into the log probability that Zipf's law gives it.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    ids = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    texts = {i: model.id_to_piece(i).replace(MARK, " ").encode() for i in ids}
    if any(b" " in t.lstrip(b" ") or (b"\n" in t and len(t) > 1) for t in texts.values()):
        raise ValueError("the model has pieces that reach over a space or a line end")
    scores = np.zeros(n)
    scores[ids] = [model.get_score(i) for i in ids]
    own = scores[ids]
    if (own == np.round(own)).all():
        scores[ids] = -np.log(1 - own) - np.log(np.log(len(ids)) + 0.5772)
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    texts |= {int(i): bytes([b]) for b, i in enumerate(byte_ids)}
    parts = [texts.get(i, b"") for i in range(n)]
    base, check, piece = double_array({texts[i]: i for i in ids})
    return PieceModel(
        scores,
        np.frombuffer(b"".join(parts), np.uint8),
        np.r_[0, np.cumsum([len(t) for t in parts])],
        byte_ids,
        base,
        check,
        piece,
        max(len(texts[i]) for i in ids),
        float(scores[ids].min()) - 10,
    )


def segment(model: PieceModel, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of each byte range of ``data``: all ids in order, and the bounds of each range's."""
    sizes = ends - starts
    counts, found = np.zeros(len(sizes), np.int64), []
    # Ranges of like length go together, so short ones don't wait for long ones.
    kinds = np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    for kind in np.unique(kinds):
        rows = np.flatnonzero(kinds == kind)
        width = int(sizes[rows].max())
        best = np.full((width + 1, len(rows)), -np.inf)
        back, used = np.zeros((width + 1, len(rows)), np.int32), np.zeros((width + 1, len(rows)), np.int32)
        best[0] = 0
        for i in range(width):
            at = np.flatnonzero((sizes[rows] > i) & (best[i] > -np.inf))
            first, score = data[starts[rows[at]] + i], best[i, at]
            letter = np.where(first < 0x80, 1, np.where(first < 0xE0, 2, np.where(first < 0xF0, 3, 4)))
            bare = np.ones(len(at), bool)
            live, state = np.arange(len(at)), np.zeros(len(at), np.int64)
            for j in range(i, min(width, i + model.longest)):
                live_rows = at[live]
                inside = sizes[rows[live_rows]] > j
                live, state = live[inside], state[inside]
                step = model.base[state] + data[starts[rows[at[live]]] + j]
                good = (model.check[step] == state) & (step > 0)
                live, state = live[good], step[good]
                if not len(live):
                    break
                piece = model.piece[state]
                full = piece >= 0
                who, piece = live[full], piece[full]
                bare[who[letter[who] == j - i + 1]] = False
                total = score[who] + model.scores[piece]
                better = total > best[j + 1, at[who]]
                to = at[who[better]]
                best[j + 1, to], back[j + 1, to], used[j + 1, to] = total[better], piece[better], j - i + 1
            # A letter without a piece is spelled in bytes: its first byte pays, the others follow free.
            rest = (first & 0xC0) == 0x80
            total = score + np.where(rest, 0.0, model.unknown)
            better = (bare | rest) & (total > best[i + 1, at])
            to = at[better]
            best[i + 1, to], back[i + 1, to], used[i + 1, to] = total[better], model.byte_ids[first[better]], 1
        left, column = sizes[rows].copy(), np.arange(len(rows))
        while len(column):
            ids = back[left[column], column]
            found.append((rows[column], counts[rows[column]].copy(), ids))
            counts[rows[column]] += 1
            left[column] -= used[left[column], column]
            column = column[left[column] > 0]
    bounds = np.r_[0, np.cumsum(counts)]
    out = np.zeros(bounds[-1], np.int32)
    for row, place, ids in found:
        out[bounds[row + 1] - 1 - place] = ids
    return out, bounds


def _gather(bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ranges ``which`` one after another, and the bounds of each in that list."""
    sizes = (bounds[1:] - bounds[:-1])[which]
    ends = np.cumsum(sizes)
    return np.repeat(bounds[which] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0), np.r_[0, ends]


def encode_pieces(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Piece ids of every text: ``key`` and ``ids``.

    One space is put before a text, as SentencePiece does, and spaces are the
    whitespace mark of the pieces. A null or empty text has no pieces; repeated
    rows are encoded one by one; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(model_path))  # as large as the vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in chunks(batch.column(1), size=ENCODED_BYTES):
                full = np.diff(part.bounds) > 0
                data = np.insert(part.data, part.bounds[:-1][full], 32)
                texts = part.bounds + np.r_[0, np.cumsum(full)]
                before = np.r_[0, data[:-1]].astype(np.uint8)
                cut = ((data == 32) & (before != 32)) | (data == 10) | (before == 10)
                cut[texts[:-1][full]] = True
                starts = np.flatnonzero(cut)
                ends = np.r_[starts[1:], len(data)].astype(np.int64) if len(starts) else starts
                _, first, which = np.unique(range_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends), return_index=True, return_inverse=True)
                ids, bounds = segment(model, data, starts[first], ends[first])
                places, edges = _gather(bounds, which)
                rows = edges[np.searchsorted(starts, texts)]
                lists = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(ids[places]))
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.first : part.last], lists], [key, "ids"])

    return docs.select(F.col(key), F.col(text)).mapInArrow(encode, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids array<int>")


def decode_pieces(encoded: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add the text that the ``ids`` of each row spell; null ids give an empty text.

    Byte pieces are joined to letters, marks become spaces, and the space that
    encoding puts first is taken off.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_pieces(model_path))  # as large as the vocabulary
    own = [c for c in encoded.columns if c != text]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            sizes = pa.compute.fill_null(pa.compute.list_value_length(batch["ids"]), 0).to_numpy().astype(np.int64)
            ids, rows = batch["ids"].flatten().to_numpy(), np.r_[0, np.cumsum(sizes)]
            first, texts = 0, []
            while first < len(sizes):
                last = max(first + 1, int(np.searchsorted(rows, rows[first] + DECODED_TOKENS, "right")) - 1)
                places, edges = _gather(model.bounds, ids[rows[first] : rows[last]])
                body = model.data[places].tobytes()
                cuts = edges[rows[first : last + 1] - rows[first]].tolist()
                texts += [body[a + 1 : b] for a, b in zip(cuts, cuts[1:])]
                first = last
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in own), pa.array(texts, pa.binary()).cast(pa.string())], [*own, text])

    return encoded.select(*own).mapInArrow(decode, encoded.select(*own).schema.add(text, "string"))
