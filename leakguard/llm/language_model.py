"""Katz back-off language model of three-word sequences: training on a corpus and scoring of texts.

The probability of a token after its history is its Good-Turing discounted
relative frequency if the n-gram is in the model, else the back-off weight of
the history times the probability after the shorter history. Back-off weights
are normalised exactly over the vocabulary plus one unknown type.

Words are numbered by falling frequency. There are few distinct frequencies
(at most the square root of twice the corpus), so a short table of them gives
any word's count from its number, wherever it is needed. N-grams are counted
and looked up in parts by their middle word, where everything that a
probability depends on lies together; frequent middle words are spread over
several parts by the word before them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakguard.llm.storage import stored, stored_meanwhile, text_bytes
from leakguard.llm.words import chunks, mix

#: Counts up to this one get their own Good-Turing discount.
DISCOUNTED = 5
#: Text whose n-grams lie in one part, in bytes, and tokens that are read together.
PART_BYTES = 8 << 20
BLOCK_TOKENS = 500_000
#: Occurrences of a middle word for which it gets one part more.
SPREAD = 500_000
END = np.array([0x2545F4914F6CDD1D], np.uint64)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, all lowest bytes first, then the next higher ones."""
    values = np.ascontiguousarray(values, "<u8")
    width = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    data = values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return np.array([width, len(values)], "<i8").tobytes() + pa.compress(data, "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    width, size = np.frombuffer(data[:16], "<i8").tolist()
    out = np.zeros((size, 8), np.uint8)
    if size:
        out[:, :width] = np.frombuffer(pa.decompress(data[16:], width * size, "zstd"), np.uint8).reshape(width, size).T
    return out.view("<i8").ravel()


def _unpacked(table: pa.Table, column: str) -> np.ndarray:
    return np.concatenate([_unpack(x) for x in table[column].to_pylist()] or [np.zeros(0, np.int64)])


def _order(*columns: np.ndarray) -> np.ndarray:
    """Order by the first column, then the next; columns that fit into 64 bits together are sorted as one."""
    keys, free = [], 0
    for column in reversed(columns):
        bits = int(column.max()).bit_length() if len(column) else 0
        if bits > free:
            keys.append(column.astype(np.uint64))
            free = 64 - bits
        else:
            keys[-1] = keys[-1] | column.astype(np.uint64) << np.uint64(64 - free)
            free -= bits
    return np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys) if keys else np.arange(len(columns[0]))


def _heads(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = False
        for column in columns:
            new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _dealt(part: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Stable order that brings equal parts together, and ``(part, from, to)`` in that order."""
    order = np.argsort(part.astype(np.min_scalar_type(int(part.max()) if len(part) else 0)), kind="stable")
    first = _heads(part[order])
    return order, list(zip(part[order[first]].tolist(), first.tolist(), [*first[1:].tolist(), len(part)]))


def _key(*columns: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each combination of values."""
    key = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        key = mix(key * np.uint64(3) + column.astype(np.uint64) + np.uint64(1))
    return key


class _Table:
    """Values by key; looks up many keys at once."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], [v[order] for v in values]

    def find(self, keys: np.ndarray, *missing: float) -> list[np.ndarray]:
        """For each column the keys' values, or ``missing`` where a key is not there."""
        if not len(self.keys):
            return [np.full(len(keys), m) for m in missing]
        order = np.argsort(keys)  # neighbouring keys are found in neighbouring places
        at = np.empty(len(keys), np.int64)
        at[order] = np.minimum(np.searchsorted(self.keys, keys[order]), len(self.keys) - 1)
        known = self.keys[at] == keys
        return [np.where(known, v[at], m) for v, m in zip(self.values, missing)]


@dataclass
class Frequencies:
    """Counts by word number: ``counts`` fall, and ``first`` holds the first number of each; unknown words follow."""

    counts: np.ndarray
    first: np.ndarray
    off: list[float]
    often: int  # occurrences for which a middle word gets one part more

    @property
    def tokens(self) -> int:
        return int(np.sum(self.counts[:-1] * np.diff(self.first)))

    @property
    def types(self) -> int:
        return int(self.first[-1])

    def count(self, words: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first, words, "right") - 1]

    def _by_count(self, values: np.ndarray, words: np.ndarray) -> np.ndarray:
        return values[np.searchsorted(self.first, words, "right") - 1]

    def plain(self, words: np.ndarray) -> np.ndarray:
        """Log10 probabilities with half an occurrence added to every word and to the unknown one."""
        return self._by_count(np.log10((self.counts + 0.5) / (self.tokens + 0.5 * (self.types + 1))), words)

    def probability(self, words: np.ndarray) -> np.ndarray:
        """Discounted relative frequencies; unknown words get what is left over."""
        if not self.tokens:
            return np.ones(len(words))
        p = _less(self.counts, self.off) / self.tokens
        left = 1 - np.sum(p[:-1] * np.diff(self.first))
        p[-1] = max(left, 0.5 / (self.tokens + 0.5 * (self.types + 1)))
        return self._by_count(p, words)

    def spread(self, words: np.ndarray) -> np.ndarray:
        """Over how many parts the n-grams around a middle word lie."""
        rare = self.first[np.searchsorted(-self.counts, -self.often, "right")]
        parts = np.ones(len(words), np.int64)
        frequent = np.flatnonzero(words < rare)
        parts[frequent] += self.count(words[frequent]) // self.often
        return parts


@dataclass
class KatzModel:
    """``words`` holds names and numbers of words by part, ``grams`` the counts of longer n-grams by part."""

    words: DataFrame
    grams: DataFrame
    parts: int
    least: int
    frequencies: Frequencies
    off: dict[int, list[float]]

    @property
    def tokens(self) -> int:
        return self.frequencies.tokens


def discounts(types: dict[int, int]) -> list[float]:
    """How much is taken off counts 1 to ``DISCOUNTED``, and off all larger ones, given the number of types by count.

    Katz's renormalised Good-Turing estimate; where the type counts are too
    few or too uneven for it to lie between 0 and 1, half an occurrence.
    """
    n = [types.get(r, 0) for r in range(DISCOUNTED + 2)]
    tail = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    off = []
    for r in range(1, DISCOUNTED + 1):
        ratio = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if n[r] and tail < 1 else 0.0
        off.append(r * (1 - ratio) if 0 < ratio < 1 else 0.5)
    return [*off, off[-1]]


def _less(count: np.ndarray, off: list[float]) -> np.ndarray:
    return count - np.array([0.0, *off])[np.minimum(count, DISCOUNTED + 1)]


def _word_blocks(docs: DataFrame, key: str, text: str, learn: Column) -> DataFrame:
    """About half a million tokens of whole texts a row.

    ``sizes`` and ``learn`` have one number per text, ``names`` and ``counts``
    (in texts to learn from) one per word, and ``places`` tells each token's word.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, learned, tokens, sizes = [], [], [], []

        def block() -> pa.RecordBatch:
            names, place, count = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
            size, use = np.concatenate(sizes), np.concatenate(learned)
            taught = np.bincount(place, np.repeat(use, size), len(names)).astype(np.int64)
            order = np.argsort(-count)  # small places for frequent words take less room
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            texts = pa.ListArray.from_arrays(pa.array([0, sum(map(len, ids))], pa.int32()), pa.concat_arrays(ids))
            data = [_pack(size), _pack(use), names[order].tobytes(), _pack(taught[order]), _pack(rank[place])]
            columns = [pa.array([number], pa.int64()), texts, *[pa.array([x], pa.binary()) for x in data]]
            return pa.RecordBatch.from_arrays(columns, ["block", "ids", "sizes", "learn", "names", "counts", "places"])

        for batch in batches:
            for part in chunks(batch["body"]):
                ids.append(batch["id"][part.first : part.last])
                learned.append(batch["learn"][part.first : part.last].to_numpy())
                tokens.append(np.insert(part.hashes(lower=True), part.rows[1:], END[0]))
                sizes.append(part.counts + 1)
                if sum(map(len, tokens)) >= BLOCK_TOKENS:
                    yield block()
                    number += 1
                    ids, learned, tokens, sizes = [], [], [], []
        if tokens:
            yield block()

    use = F.coalesce(learn, F.lit(False)).cast("int").alias("learn")
    bodies = docs.select(F.col(key).cast("long").alias("id"), use, F.col(text).alias("body"))
    kinds = "block long, ids array<long>, sizes binary, learn binary, names binary, counts binary, places binary"
    return bodies.mapInArrow(read, kinds)


def _names_by_part(blocks: DataFrame, parts: int, least: int) -> DataFrame:
    """Names and counts of every block's words, by the part of the vocabulary that they belong to."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, names, counts in zip(*[batch[c].to_pylist() for c in ("block", "names", "counts")]):
                names, counts = np.frombuffer(names, np.uint64), _unpack(counts)
                names, counts = names[counts >= least], counts[counts >= least]
                order, ranges = _dealt(names % np.uint64(parts))
                rows = [(p, block, names[order[a:b]].tobytes(), _pack(counts[order[a:b]])) for p, a, b in ranges]
                kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
                columns = [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "block", "names", "counts"])

    return blocks.select("block", "names", "counts").mapInArrow(deal, "part int, block long, names binary, counts binary")


def _vocabulary(blocks: DataFrame, parts: int) -> tuple[DataFrame, Frequencies]:
    """All words numbered by falling count, ``(part, names, numbers)``, and their counts."""

    def total(table: pa.Table) -> pa.Table:
        names = np.concatenate([np.frombuffer(x, np.uint64) for x in table["names"].to_pylist()])
        order = np.argsort(names)
        first = _heads(names[order])
        counts = np.add.reduceat(_unpacked(table, "counts")[order], first)
        kinds, sizes = np.unique(counts, return_counts=True)
        columns = [[table["part"][0].as_py()], [names[order[first]].tobytes()], [_pack(counts)], [kinds], [sizes]]
        types = [pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["part", "names", "counts", "kinds", "sizes"])

    kinds = "part int, names binary, counts binary, kinds array<long>, sizes array<long>"
    counted = stored(_names_by_part(blocks, parts, 1).groupBy("part").applyInArrow(total, kinds), "word-counts")
    sizes = counted.select("part", F.inline(F.arrays_zip("kinds", "sizes"))).toDF("part", "count", "size")
    found = sorted(map(tuple, sizes.groupBy("count").agg(F.sum("size")).collect()), reverse=True)
    counts = np.array([c for c, _ in found] + [0], np.int64)
    first = np.cumsum([0] + [n for _, n in found])
    frequencies = Frequencies(counts, first, discounts(dict(found)), SPREAD)
    earlier = Window.partitionBy("count").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("start", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    starts = starts.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("count", "start"))).alias("starts"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = []
            for i in range(len(batch)):
                own = _unpack(batch["counts"][i].as_py())
                order = np.argsort(own, kind="stable")
                head = _heads(own[order])
                start = batch["starts"][i].values.field("start").to_numpy() + first[np.searchsorted(-counts, -own[order[head]])]
                out = np.empty(len(own), np.int64)
                out[order] = np.arange(len(own)) + np.repeat(start - head, np.diff(np.r_[head, len(own)]))
                numbers.append(_pack(out))
            yield pa.RecordBatch.from_arrays([batch["part"], batch["names"], pa.array(numbers, pa.binary())], ["part", "names", "numbers"])

    listed = counted.select("part", "names", "counts").join(starts, "part").select("part", "names", "counts", "starts")
    return stored(listed.mapInArrow(number, "part int, names binary, numbers binary"), "vocabulary"), frequencies


def _numbered(blocks: DataFrame, words: DataFrame, parts: int, unknown: int) -> DataFrame:
    """The blocks with the number of every token's word, or ``unknown`` for those not in ``words``."""

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        names = np.concatenate([np.frombuffer(x, np.uint64) for x in known["names"].to_pylist()] or [np.zeros(0, np.uint64)])
        table = _Table(names, _unpacked(known, "numbers"))
        numbers = [_pack(table.find(np.frombuffer(x, np.uint64), unknown)[0]) for x in asked["names"].to_pylist()]
        return pa.table([asked["part"], asked["block"], pa.array(numbers, pa.binary())], ["part", "block", "numbers"])

    def fill(own: pa.Table, answers: pa.Table) -> pa.Table:
        names = np.frombuffer(own["names"][0].as_py(), np.uint64)
        order, _ = _dealt(names % np.uint64(parts))
        numbers = np.empty(len(names), np.int64)
        numbers[order] = _unpacked(answers.sort_by("part"), "numbers")
        tokens = pa.array([_pack(numbers[_unpack(own["places"][0].as_py())])], pa.binary())
        return own.select(["block", "ids", "sizes", "learn"]).append_column("tokens", tokens)

    asked = _names_by_part(blocks, parts, 0).drop("counts").groupBy("part")
    answers = asked.cogroup(words.groupBy("part")).applyInArrow(answer, "part int, block long, numbers binary")
    kinds = "block long, ids array<long>, sizes binary, learn binary, tokens binary"
    filled = blocks.drop("counts").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(fill, kinds)
    return stored(filled, "numbered-words")


def _each_block(blocks: DataFrame, work: Callable[..., pa.Table], kinds: str) -> DataFrame:
    """``work(block, ids, sizes, learn, tokens)`` for every block of numbered words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                numbers = [_unpack(batch[c][i].as_py()) for c in ("sizes", "learn", "tokens")]
                yield from work(batch["block"][i].as_py(), batch["ids"][i].values, *numbers).to_batches()

    return blocks.mapInArrow(run, kinds)


def _part(middle: np.ndarray, share: np.ndarray, parts: int) -> np.ndarray:
    return (_key(middle, share) % np.uint64(parts)).astype(np.int64)


def _counted(middle: np.ndarray, before: np.ndarray, last: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Distinct n-grams in order, with the sums of their counts."""
    order = _order(middle, before, last)
    middle, before, last = middle[order], before[order], last[order]
    first = _heads(middle, before, last)
    return [middle[first], before[first], last[first], np.add.reduceat(counts[order], first) if len(first) else counts]


_GRAMS = ["size", "part", "middle", "before", "last", "counts"]


def _gram_rows(size: int, part: np.ndarray, columns: list[np.ndarray]) -> list[tuple]:
    order, ranges = _dealt(part)
    middle, *rest = [c[order] for c in columns]
    return [(size, p, _pack(np.diff(middle[a:b], prepend=0)), *[_pack(c[a:b]) for c in rest]) for p, a, b in ranges]


def _gram_table(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
    return pa.table([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], _GRAMS)


def _read_grams(table: pa.Table) -> list[np.ndarray]:
    middle = [np.cumsum(_unpack(x)) for x in table["middle"].to_pylist()]
    return [np.concatenate(middle or [np.zeros(0, np.int64)]), *[_unpacked(table, c) for c in _GRAMS[3:]]]


def _learn(blocks: DataFrame, words: DataFrame, frequencies: Frequencies, parts: int, least: int) -> KatzModel:
    """The model of the texts marked ``learn`` in blocks of numbered words."""

    def deal(block: int, ids: pa.Array, sizes: np.ndarray, learn: np.ndarray, tokens: np.ndarray) -> pa.Table:
        tokens, sizes = tokens[np.repeat(learn == 1, sizes)], sizes[learn == 1]
        first = np.zeros(len(tokens), bool)
        first[np.cumsum(sizes) - sizes] = True
        at = np.flatnonzero(~first)
        pairs = _counted(tokens[at - 1], np.zeros(len(at), np.int64), tokens[at], np.ones(len(at), np.int64))
        at = at[~first[at - 1]]
        triples = _counted(tokens[at - 1], tokens[at - 2], tokens[at], np.ones(len(at), np.int64))
        rows = []
        for size, grams, by in ((2, pairs, pairs[2]), (3, triples, triples[1])):
            rows += _gram_rows(size, _part(grams[0], by % frequencies.spread(grams[0]), parts), grams)
        return _gram_table(rows)

    def add(table: pa.Table) -> pa.Table:
        size, part = table["size"][0].as_py(), table["part"][0].as_py()
        grams = _counted(*_read_grams(table))
        small = np.bincount(np.minimum(grams[3], DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]
        if size == 3:
            rows = _gram_rows(size, np.full(len(grams[0]), part), grams)
        else:
            # Every part that shares a middle word gets all words after it.
            spread, rows = frequencies.spread(grams[0]), []
            for share in range(int(spread.max())):
                own = [c[spread > share] for c in grams]
                rows += _gram_rows(size, _part(own[0], np.full(len(own[0]), share), parts), own)
        kinds = pa.list_(pa.int64())
        return _gram_table(rows).append_column("small", pa.array([small, *[None] * (len(rows) - 1)], kinds))

    kinds = "size int, part int, middle binary, before binary, last binary, counts binary"
    dealt = _each_block(blocks, deal, kinds)
    grams = stored(dealt.groupBy("size", "part").applyInArrow(add, f"{kinds}, small array<long>"), "katz-counts")
    small = grams.select("size", F.posexplode("small")).groupBy("size", "pos").agg(F.sum("col")).collect()
    off = {size: discounts({r[1] + 1: r[2] for r in small if r[0] == size}) for size in (2, 3)}
    return KatzModel(words, grams.drop("small"), parts, least, frequencies, off)


class _Lookup:
    """Probabilities after one or two words, from the counts of one part."""

    def __init__(self, grams: pa.Table, model: dict):
        self.frequencies, least, off = model["frequencies"], model["least"], model["off"]
        size = grams["size"].to_numpy()
        middle, _, last, count = _read_grams(grams.filter(pa.array(size == 2)))
        known = count >= least
        middle, last, count = middle[known], last[known], count[known]
        p = _less(count, off[2]) / self.frequencies.count(middle)
        self.pairs = _Table(_key(middle, last), p)
        self.after_one = self._left([middle], p, self.frequencies.probability(last))

        middle, before, last, count = _read_grams(grams.filter(pa.array(size == 3)))
        first = _heads(middle, before)
        seen = np.repeat(np.add.reduceat(count, first), np.diff(np.r_[first, len(count)])) if len(first) else count
        known = count >= least
        middle, before, last, count, seen = (x[known] for x in (middle, before, last, count, seen))
        p = _less(count, off[3]) / seen
        self.triples = _Table(_key(middle, before, last), p)
        self.after_two = self._left([middle, before], p, self.pairs.find(_key(middle, last), 0.0)[0])

    def _left(self, history: list[np.ndarray], p: np.ndarray, backed: np.ndarray) -> _Table:
        """Back-off weights: what a history's own n-grams leave over, shared out by the shorter history's estimates."""
        if not len(p):
            return _Table(np.zeros(0, np.uint64), p)
        order = _order(*history)
        history = [h[order] for h in history]
        first = _heads(*history)
        left, share = (1 - np.add.reduceat(x[order], first) for x in (p, backed))
        return _Table(_key(*[h[first] for h in history]), left / share)

    def probability(self, middle: np.ndarray, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        (p,) = self.triples.find(_key(middle, before, last), 0.0)
        rest = np.flatnonzero(p == 0)
        middle, before, last = middle[rest], before[rest], last[rest]
        (lower,) = self.pairs.find(_key(middle, last), 0.0)
        new = np.flatnonzero(lower == 0)
        lower[new] = self.after_one.find(_key(middle[new]), 1.0)[0] * self.frequencies.probability(last[new])
        p[rest] = self.after_two.find(_key(middle, before), 1.0)[0] * lower
        return p


def _score(blocks: DataFrame, model: KatzModel) -> DataFrame:
    """Scores of all texts in blocks of numbered words."""
    frequencies, parts = model.frequencies, model.parts
    unknown = frequencies.types
    state = {"frequencies": frequencies, "least": model.least, "off": model.off}
    sums = [("ids", pa.int64()), ("tokens", pa.int64()), ("known", pa.int64()), ("plain", pa.float64()), ("score", pa.float64())]
    own = ", ".join(f"{c} array<{'long' if k == pa.int64() else 'double'}>" for c, k in sums)

    def deal(block: int, ids: pa.Array, sizes: np.ndarray, learn: np.ndarray, tokens: np.ndarray) -> pa.Table:
        """What single tokens tell, in one row, and the places to look up in every part."""
        starts = np.cumsum(sizes) - sizes
        first = np.zeros(len(tokens), bool)
        first[starts] = True
        before = np.r_[0, tokens[:-1]]
        alone = first | (before == unknown)
        single = np.zeros(len(tokens))
        single[alone] = np.log10(frequencies.probability(tokens[alone]))
        totals = [np.add.reduceat(x, starts) for x in ((tokens != unknown).astype(np.int64), frequencies.plain(tokens), single)]
        at = np.flatnonzero(~alone)
        # The word before the second word of a text is one that no n-gram has.
        earlier = np.where(first[at - 1], unknown + 1, tokens[at - 2])
        middle, texts = tokens[at - 1], np.repeat(np.arange(len(sizes)), sizes)[at]
        order, ranges = _dealt(_part(middle, earlier % frequencies.spread(middle), parts))
        columns = [c[order] for c in (middle, earlier, tokens[at], texts)]
        rows = [(p, *[_pack(c[a:b]) for c in columns[:3]], _pack(np.diff(columns[3][a:b], prepend=0))) for p, a, b in ranges]
        rows.append((-1 - block % parts, *[None] * 4))
        kinds = [pa.int64(), *[pa.binary()] * 4]
        listed = [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]
        single = [pa.array([None] * (len(rows) - 1) + [x], pa.list_(k)) for x, (_, k) in zip((ids, sizes, *totals), sums)]
        names = ["block", "part", "middle", "before", "last", "texts", *[c for c, _ in sums]]
        return pa.table([pa.array([block] * len(rows), pa.int64()), *listed, *single], names)

    def look_up(listed: pa.Table, grams: pa.Table) -> pa.Table:
        """Sums of log probabilities by text, with the texts' numbers in their block."""
        if listed.num_rows and listed["part"][0].as_py() < 0:
            return listed.select(["block", "texts", *[c for c, _ in sums]])
        lookup = _Lookup(grams, state) if listed.num_rows else None
        texts, scores = [], []
        for row in listed.select(["middle", "before", "last", "texts"]).to_batches(max_chunksize=1):
            middle, before, last, steps = (_unpack(c[0].as_py()) for c in row.columns)
            which = np.cumsum(steps)
            head = _heads(which)
            texts.append(_pack(np.diff(which[head], prepend=0)))
            scores.append(np.add.reduceat(np.log10(lookup.probability(middle, before, last)), head))
        empty = [pa.nulls(len(texts), pa.list_(k)) for _, k in sums[:-1]]
        columns = [listed["block"], pa.array(texts, pa.binary()), *empty, pa.array(scores, pa.list_(pa.float64()))]
        return pa.table(columns, ["block", "texts", *[c for c, _ in sums]])

    def add(table: pa.Table) -> pa.Table:
        """The sums of a block's texts over all parts."""
        single = table.filter(table["ids"].is_valid())
        columns = [single[c].combine_chunks().flatten() for c, _ in sums]
        score = columns[-1].to_numpy().copy()
        for row in table.filter(table["ids"].is_null()).select(["texts", "score"]).to_batches(max_chunksize=1):
            score[np.cumsum(_unpack(row["texts"][0].as_py()))] += row["score"][0].values.to_numpy()
        return pa.table([*columns[:-1], pa.array(score)], ["doc", "n_tokens", "n_known", "plain_score", "score"])

    listed = f"block long, part long, middle binary, before binary, last binary, texts binary, {own}"
    places = _each_block(blocks, deal, listed)
    grams = model.grams.withColumn("part", F.col("part").cast("long"))
    found = places.groupBy("part").cogroup(grams.groupBy("part")).applyInArrow(look_up, f"block long, texts binary, {own}")
    columns = "doc long, n_tokens long, n_known long, plain_score double, score double"
    return stored(found.groupBy("block").applyInArrow(add, columns), "text-scores")


def train_and_score(
    docs: DataFrame, learn: Column, least: int = 1, key: str = "doc_id", text: str = "text"
) -> tuple[KatzModel, DataFrame]:
    """:func:`train_katz` on the rows where ``learn`` is true, and :func:`score_texts` of all rows, reading texts once."""
    parts = max(1, text_bytes(docs, text) // PART_BYTES)
    with stored_meanwhile(_word_blocks(docs, key, text, learn), "word-blocks") as blocks:
        words, frequencies = _vocabulary(blocks, parts)
        numbered = _numbered(blocks, words, parts, frequencies.types)
    model = _learn(numbered, words, frequencies, parts, least)
    return model, _score(numbered, model).withColumnRenamed("doc", key).withColumn(key, F.col(key).cast(docs.schema[key].dataType))


def train_katz(docs: DataFrame, least: int = 1, text: str = "text") -> KatzModel:
    """Learn a model of one- to three-word sequences from all texts of ``docs``.

    Tokens are lower-case (A-Z) runs of non-white characters and one end per
    text. N-grams of two tokens or more that occur fewer than ``least`` times
    are left to the back-off; every occurrence still counts in the totals and
    the Good-Turing estimate. A null text counts as empty; an empty table gives
    a model that knows no token.
    """
    parts = max(1, text_bytes(docs, text) // PART_BYTES)
    bodies = docs.select(F.lit(0).alias("doc"), F.col(text).alias("body"))
    with stored_meanwhile(_word_blocks(bodies, "doc", "body", F.lit(True)), "word-blocks") as blocks:
        words, frequencies = _vocabulary(blocks, parts)
        numbered = _numbered(blocks, words, parts, frequencies.types)
    return _learn(numbered, words, frequencies, parts, least)


def score_texts(docs: DataFrame, model: KatzModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all texts, one row per row of ``docs``.

    Returns ``key``, ``n_tokens`` (words and the end), ``n_known`` (of those,
    found in training), ``plain_score`` (from single-token counts with half an
    occurrence added to each) and ``score`` (the model's). A null text counts
    as empty and has its end alone. ``key`` must be an integer or null; each
    row is scored by its own text, also where ids repeat. Other columns of
    ``docs`` are ignored.
    """
    with stored_meanwhile(_word_blocks(docs, key, text, F.lit(False)), "word-blocks") as blocks:
        numbered = _numbered(blocks, model.words, model.parts, model.frequencies.types)
    return _score(numbered, model).withColumnRenamed("doc", key).withColumn(key, F.col(key).cast(docs.schema[key].dataType))
