"""Exact Jaccard join on word shingles: size-banded tiles, bitmap bounds, sorted-array intersection.

Two sets that are similar enough differ in a limited number of shingles. If
the shingles are dealt into more segments than that, the rest of the segments
are the same in both sets. So every document lists the hashes of its segments for
the two size bands in which a partner can lie, and only documents with a common
segment can be linked. Of the groups of documents that a document has segments
in common with, the largest are left out as long as any partner must turn up in
another one. The others form tiles, in which the differing bits of two hashed
bitmaps bound the overlap from above; this sorts out those that only share a
passage. Sets that the bound leaves together are intersected exactly.

Equal sets count as one from the start. Links are wanted for the classes they
form, so a pair that is already connected is not compared again: a group of
near copies costs about one comparison per member, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakguard.llm.components import connected_components
from leakguard.llm.storage import stored, text_bytes
from leakguard.llm.words import Words, chunks, mix, range_hashes

#: Shingles that one task compares at a time, about 7 MB of text.
TILE_SHINGLES = 1 << 20
#: Bytes of text whose segment hashes one task gathers.
PART_BYTES = 8 << 20
#: Bytes of text whose shingles a task holds at a time.
CHUNK_BYTES = 1 << 20
#: Counters that shingles are counted in, by hash.
COUNTERS = 1 << 20
#: 64-bit words of bitmaps that are compared with each other at a time, 2 MB.
BLOCK_WORDS = 1 << 18
#: Bits in which the documents to compare are marked by hash.
MARKS = 1 << 23


def shingle_sets(part: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of the texts of a chunk, sorted within each text, and their bounds.

    A text with fewer words than ``length`` has its whole word sequence as its one shingle.
    """
    words = part.hashes(lower=True)
    at, hashes = part.windows(words, length)
    text = np.searchsorted(part.rows, at, "right") - 1
    short = np.flatnonzero((part.counts > 0) & (part.counts < length))
    if len(short):
        text = np.r_[text, short]
        hashes = np.r_[hashes, range_hashes(words, part.rows[short], part.rows[short + 1])]
    order = np.argsort(hashes)
    # Few texts fit in 16 bits, which are sorted fastest.
    order = order[np.argsort(text[order].astype(np.min_scalar_type(len(part.counts))), kind="stable")]
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    text, hashes = text[new], hashes[new]
    return hashes, np.searchsorted(text, np.arange(len(part.counts) + 1))


def set_names(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash per set, the same for equal sets."""
    return range_hashes(mix(hashes), bounds[:-1], bounds[1:]).view(np.int64)


def bitmap_words(sizes: np.ndarray) -> np.ndarray:
    """64-bit words of the bitmap of a set of each size: a power of two with at least two bits per shingle."""
    return 1 << np.ceil(np.log2(np.maximum(sizes, 32) / 32)).astype(np.int64)


def bitmaps(hashes: np.ndarray, bounds: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Bitmaps of all sets, one after another, each with its own number of ``words``.

    A shingle flips one bit. So two bitmaps differ in no more bits than the sets
    do in shingles, and long sets don't fill theirs.
    """
    first = np.cumsum(words) - words
    sizes = np.diff(bounds)
    bit = np.repeat(first * 64, sizes) + (hashes & np.repeat(words * 64 - 1, sizes).astype(np.uint64)).astype(np.int64)
    return np.packbits(np.bincount(bit, minlength=int(words.sum()) * 64).astype(np.uint8) & 1).view(np.uint64)


def folded(bits: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The bitmaps as rows of equal width, the smallest among them; wider ones are folded upon themselves."""
    width = int(words.min())
    first = np.cumsum(words) - words
    return np.bitwise_xor.reduceat(bits.reshape(-1, width), first // width)


class Bands:
    """Size bands such that similar sets lie in the same band or in neighbouring ones."""

    def __init__(self, percent: int, largest: int):
        self.low = [1]
        while self.low[-1] <= largest:
            self.low.append(self.low[-1] * 100 // percent + 1)
        self.low.append(self.low[-1] * 100 // percent + 1)
        low = np.array(self.low)
        #: Most shingles in which two similar sets of band i and band i or i + 1 can differ.
        self.differing = (100 - percent) * (low[1:-1] + low[2:] - 2) // (100 + percent)
        self.low = low

        #: Segments that two similar sets have in common at least; more segments than needed make this more than one.
        self.common = self.differing // 6 + 1

    def needed(self, sizes: np.ndarray) -> np.ndarray:
        """Segments that a set of each size must share with others to have a partner."""
        return self.common[np.maximum(self.of(sizes) - 1, 0)]

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.low, sizes, "right") - 1


def counter_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COUNTERS)).astype(np.int64)


def _frequent(docs: DataFrame, length: int) -> np.ndarray:
    """Which counters hold far more shingles than others, as those of a passage that many documents share do.

    The result has a fixed size. It only saves work: leaving the same shingles
    out of all sets can't make two sets differ in more places.
    """
    width = COUNTERS // 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int32)
        for batch in batches:
            for part in chunks(batch["body"], size=CHUNK_BYTES):
                total += np.bincount(counter_of(part.windows(part.hashes(lower=True), length)[1]), minlength=COUNTERS).astype(np.int32)
        rows = [total[i : i + width].tobytes() for i in range(0, COUNTERS, width)]
        yield pa.RecordBatch.from_arrays([pa.array(range(16), pa.int32()), pa.array(rows, pa.binary())], ["part", "counts"])

    def add(part: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            for row in batch["counts"]:
                total += np.frombuffer(row.as_buffer(), np.int32)
        full = np.flatnonzero(total > 4 * total.mean() + 16)
        yield pa.RecordBatch.from_arrays([pa.array(full + part[0].as_py() * width)], ["counter"])

    found = docs.mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(add, "counter long")
    frequent = np.zeros(COUNTERS, bool)
    frequent[[r[0] for r in found.collect()]] = True
    return frequent


def segment_hashes(
    hashes: np.ndarray, bounds: np.ndarray, percent: int, frequent: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the segments of each set and the set of each, for both tiles of its band.

    Segments with fewer than two shingles say little and are left out, where
    enough others remain to find every partner. Frequent shingles are left out
    too; sets that they make up for the most part list their segments with them
    as well, to find each other. Of equal sets only the first lists its segments.
    """
    sizes = np.diff(bounds)
    if not len(hashes):
        return hashes, np.zeros(0, np.int64)
    bands = Bands(percent, int(sizes.max()))
    band, owner = bands.of(sizes), np.repeat(np.arange(len(sizes)), sizes)
    spread, values = mix(hashes ^ np.uint64(0x5DEECE66D)) >> np.uint64(32), mix(hashes + np.uint64(1))
    telling = ~frequent[counter_of(hashes)]
    single = np.zeros(len(sizes), bool)
    single[np.unique(set_names(hashes, bounds), return_index=True)[1]] = True
    found, sets = [], []
    for shift in (0, 1):
        tile = band - shift
        differing = np.where((tile >= 0) & (sizes > 0), bands.differing[np.maximum(tile, 0)], 0)
        wanted = differing + bands.common[np.maximum(tile, 0)]
        # Sets that can differ in nothing are linked by being equal.
        segments = np.where(single & (differing > 0), wanted + (wanted + 11) // 12, 0)
        for whole in (False, True):
            first = np.r_[0, np.cumsum(segments)]
            member = (segments[owner] > 0) & (telling | whole)
            own = owner[member]
            place = first[own] + (spread[member] * segments[own].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            total = np.zeros(first[-1], np.uint64)
            np.add.at(total, place, values[member])
            count = np.bincount(place, minlength=first[-1])
            own = np.repeat(np.arange(len(sizes)), segments)
            poor = np.bincount(own, count >= 2, minlength=len(sizes)) < wanted
            listed = (count >= 2) | (poor[own] & whole)
            number = np.arange(first[-1]) - first[own]
            salt = mix((tile[own].astype(np.uint64) << np.uint64(40)) + np.uint64(2) * number.astype(np.uint64) + np.uint64(whole))
            found.append(mix(total ^ salt)[listed])
            sets.append(own[listed])
            segments = np.where(poor, segments, 0)
    return np.concatenate(found), np.concatenate(sets)


def _named_sets(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Name, size, bitmap and least number of shared segments of every document's shingle set."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch["body"], size=CHUNK_BYTES):
                hashes, bounds = shingle_sets(part, length)
                sizes = np.diff(bounds)
                words = bitmap_words(sizes)
                bits = pa.array(bitmaps(hashes, bounds, words).view(np.int64))
                maps = pa.ListArray.from_arrays(np.r_[0, np.cumsum(words)].astype(np.int32), bits)
                needed = Bands(percent, max(1, int(sizes.max()))).needed(sizes)  # blank texts alone have no shingle
                columns = [batch["id"][part.first : part.last], *map(pa.array, (set_names(hashes, bounds), sizes, needed)), maps]
                yield pa.RecordBatch.from_arrays(columns, ["id", "name", "size", "needed", "bits"])

    return docs.mapInArrow(name, "id long, name long, size long, needed long, bits array<long>")


def _candidates(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Names of sets that share a segment: ``(name, centre, common)``.

    All sets with the same segment get the smallest of their names as their
    centre, that set too. ``common`` adds up to the number of segments that a
    set shares with any other.
    """
    parts = max(1, text_bytes(docs, "body") // PART_BYTES)
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(docs, length))  # one byte per counter

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["body"], size=CHUNK_BYTES):
                sets, bounds = shingle_sets(chunk, length)
                names = set_names(sets, bounds)
                found, own = segment_hashes(sets, bounds, percent, frequent.value)
                part = (found % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                found, own, part = found[order], own[order], part[order]
                cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else part
                rows: list[tuple] = []
                for a, b in zip(cuts, np.r_[cuts[1:], len(part)]):
                    used, place = np.unique(own[a:b], return_inverse=True)
                    rows.append((int(part[a]), found[a:b].tobytes(), place.astype("<u4").tobytes(), names[used].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], kind) for i, kind in enumerate([pa.int64(), *[pa.binary()] * 3])],
                    ["part", "hashes", "places", "names"],
                )

    def meet(table: pa.Table) -> pa.Table:
        hashes, names = [], []
        for found, place, own in zip(*(table[c].to_pylist() for c in ("hashes", "places", "names"))):
            hashes.append(np.frombuffer(found, np.uint64))
            names.append(np.frombuffer(own, np.int64)[np.frombuffer(place, "<u4")])
        found, name = np.concatenate(hashes), np.concatenate(names)
        order = np.lexsort((name, found))
        found, name = found[order], name[order]
        new = np.r_[True, (found[1:] != found[:-1]) | (name[1:] != name[:-1])]
        found, name = found[new], name[new]
        first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
        size = np.diff(np.r_[first, len(found)])
        least, size = np.repeat(name[first], size), np.repeat(size, size)
        pairs, common = np.unique(np.stack([name, least], 1)[size > 1], axis=0, return_counts=True)
        return pa.table([pa.array(x) for x in (pairs[:, 0], pairs[:, 1], common)], ["name", "centre", "common"])

    dealt = docs.mapInArrow(deal, "part long, hashes binary, places binary, names binary")
    return dealt.groupBy("part").applyInArrow(meet, "name long, centre long, common long")


def close_bitmaps(bits: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs that connect all sets that may be similar by their bitmaps and sizes.

    A set is compared only with those that nothing has reached yet, so many
    copies of one text cost one comparison each.
    """
    links = []
    rest, reached = np.arange(len(bits)), []
    while len(rest):
        if not reached:
            reached, rest, rest_bits, rest_sizes = [rest[0]], rest[1:], bits[rest[1:]], sizes[rest[1:]]
        i = reached.pop()
        apart = np.bitwise_count(rest_bits ^ bits[i]).sum(1, dtype=np.int64)
        apart = np.maximum(apart, np.abs(rest_sizes - sizes[i]))
        near = (100 + percent) * apart <= (100 - percent) * (rest_sizes + sizes[i])
        if near.any():
            links.append((np.full(near.sum(), i), rest[near]))
            reached.extend(rest[near])
            rest, rest_bits, rest_sizes = rest[~near], rest_bits[~near], rest_sizes[~near]
    return links


def _meeting_centres(candidates: DataFrame, needed: DataFrame) -> DataFrame:
    """Rows ``(name, centre)`` such that sets with as many common segments as both need still have a common centre.

    A set's centres are taken from the one with the most sets around it down.
    Those that together hold fewer segments than the set needs can't hold all
    that it shares with a partner, so the two also meet at a smaller one.
    """
    own = Window.partitionBy("name")
    shared = candidates.groupBy("name", "centre").agg(F.sum("common").alias("common"))
    able = shared.withColumn("total", F.sum("common").over(own)).join(needed, "name").filter("total >= needed")
    able = stored(able.select("name", "centre", "common", "needed"), "able-centres")
    around = able.groupBy("centre").agg(F.count("*").alias("n")).filter("n > 1")
    held = F.sum("common").over(own.orderBy(F.desc("n"), F.desc("centre")))
    return able.join(around, "centre").withColumn("held", held).filter("held >= needed").select("name", "centre")


def _plausible(candidates: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all candidates which neither the shared segments nor the bitmaps rule out."""
    met = _meeting_centres(candidates, distinct.select("name", "needed"))
    sets = stored(met.join(distinct.select("name", "size", "bits"), "name"), "able-sets")
    around = sets.groupBy("centre").agg(F.count("*").alias("n"), F.sum(F.size("bits")).alias("words")).filter("n > 1")
    blocks = F.ceil(F.col("words") / BLOCK_WORDS)
    bins = max(1, (around.agg(F.sum("words")).first()[0] or 0) // BLOCK_WORDS)
    # Few sets around a centre share a tile with others. Many are cut into blocks, and each two blocks make a tile.
    own, other = F.pmod(F.xxhash64("name"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tile = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("centre"), F.lit(bins))).otherwise(
        F.xxhash64("centre", F.least("own", "other"), F.greatest("own", "other"))
    )
    tiles = sets.join(around.select("centre", blocks.alias("blocks")), "centre").withColumn("own", own).withColumn("other", other)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("centre", "ascending"), ("name", "ascending")]).combine_chunks()
        names, centre, sizes = (table[c].to_numpy() for c in ("name", "centre", "size"))
        bits = table["bits"].combine_chunks()
        words, bits = bits.value_lengths().to_numpy(), bits.flatten().to_numpy().view(np.uint64)
        start = np.r_[0, np.cumsum(words)]
        cuts = np.flatnonzero(np.r_[True, centre[1:] != centre[:-1]])
        links = [np.zeros((2, 0), np.int64)]
        for a, b in zip(cuts, np.r_[cuts[1:], len(centre)]):
            links += [np.stack(x) + a for x in close_bitmaps(folded(bits[start[a] : start[b]], words[a:b]), sizes[a:b], percent)]
        a, b = np.concatenate(links, 1)
        return pa.table([pa.array(names[a]), pa.array(names[b])], ["a", "b"])

    tiles = tiles.select(tile.alias("tile"), "centre", "name", "size", "bits")
    return tiles.groupBy("tile").applyInArrow(compare, "a long, b long")


def link_sets(sets: list[np.ndarray], classes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sorted ``sets`` that similar pairs connect; ``classes`` tells what is connected already.

    Sets are taken in the given order, so a set that many others are close to should come first.
    """
    classes, links = classes.copy(), []
    sizes = np.array([len(s) for s in sets])
    words = np.full(len(sets), bitmap_words(sizes.mean()))
    maps = bitmaps(np.concatenate(sets), np.r_[0, np.cumsum(sizes)], words).reshape(len(sets), -1)
    for i, own in enumerate(sets):
        if (classes == classes[i]).all():
            break
        other = np.flatnonzero(classes != classes[i])
        total = sizes[other] + sizes[i]
        differing = np.bitwise_count(maps[other] ^ maps[i]).sum(1, dtype=np.int64)
        differing = np.maximum(differing, np.abs(sizes[other] - sizes[i]))
        possible = (100 + percent) * differing <= (100 - percent) * total
        for j in other[possible]:
            if classes[j] == classes[i]:
                continue
            at = np.searchsorted(own, sets[j])
            common = int((own[np.minimum(at, len(own) - 1)] == sets[j]).sum())
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                classes[classes == classes[j]] = classes[i]
                links.append((i, int(j)))
    return links


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is in ``ids``, and a few others, found without a shuffle of the texts.

    The marks are sent to all tasks, in ``MARKS / 64`` rows at most. More ids than marks let more of the others pass.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    word, bit = F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    marks = ids.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("marks"))
    found = docs.withColumn("word", word).join(F.broadcast(marks), "word")
    return found.filter(F.col("marks").bitwiseAND(bit) != 0).select(docs.columns)


def _linked(docs: DataFrame, tiles: DataFrame, length: int, percent: int) -> DataFrame:
    """Edges between documents from comparing the rows ``(id, tile, cluster, class, first)`` of each tile and cluster."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("first", "descending"), ("id", "ascending")])
        sets = []
        for batch in table.select(["body"]).combine_chunks().to_batches():
            for part in chunks(batch["body"], size=CHUNK_BYTES):
                hashes, bounds = shingle_sets(part, length)
                sets += [hashes[a:b] for a, b in zip(bounds, bounds[1:])]
        ids, cluster, classes = (table[c].to_numpy() for c in ("id", "cluster", "class"))
        edges = []
        cuts = np.flatnonzero(np.r_[True, cluster[1:] != cluster[:-1]])
        for a, b in zip(cuts, np.r_[cuts[1:], len(cluster)]):
            edges += [(ids[a + i], ids[a + j]) for i, j in link_sets(sets[a:b], classes[a:b], percent)]
        return pa.table([pa.array([e[i] for e in edges], pa.int64()) for i in (0, 1)], ["a", "b"])

    return _marked(docs, tiles).join(tiles, "id").groupBy("tile").applyInArrow(compare, "a long, b long")


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Classes of documents that chains of similar pairs connect, one row per row of ``docs``.

    A document's set holds its distinct lower-case (A-Z) shingles of
    ``shingle_words`` words; one with fewer words has its whole sequence as
    its one shingle. Two documents are linked when the intersection of their
    sets is at least ``percent`` per cent of the union. Returns ``key``,
    ``n_shingles`` and ``component_id``, the smallest id of the class.

    ``key`` must be a non-null integer id. Null, empty and blank texts have no
    shingles and are linked with nothing. Repeated rows fall in one class.
    Other columns of ``docs`` are ignored. Shingles are compared by 64-bit
    hashes.
    """
    bodies = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("body"))
    named = stored(_named_sets(bodies, shingle_words, percent), "shingle-sets")
    distinct = stored(
        named.filter("size > 0")
        .groupBy("name")
        .agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("size", "needed", "bits")]),
        "distinct-sets",
    )
    candidates = stored(_candidates(bodies.filter("body is not null"), shingle_words, percent), "candidates")
    clusters = connected_components(_plausible(candidates, distinct, percent)).withColumnRenamed("id", "name").withColumnRenamed("component", "cluster")
    # The set that shares most of its segments stands closest to the rest of its cluster.
    common = candidates.groupBy("name").agg(F.sum("common").alias("common"))
    members = clusters.join(distinct, "name").join(common, "name", "left")
    members = stored(members.select("id", "size", "cluster", F.coalesce(F.col("common") / F.col("size"), F.lit(0.0)).alias("first")), "clusters")
    sizes = members.groupBy("cluster").agg(F.sum("size").alias("total"), F.max_by("id", "first").alias("hub"))
    everything = members.agg(F.sum("size")).first()[0] or 0
    bins = max(1, everything // TILE_SHINGLES)

    # Small clusters share a tile. A large one is cut into blocks, each with the hub.
    blocks = F.ceil(F.col("total") / TILE_SHINGLES)
    placed = members.join(sizes, "cluster").withColumn("blocks", blocks)
    own = F.pmod(F.xxhash64("id"), "blocks")
    numbers = F.when(F.col("id") == F.col("hub"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(own))
    tile = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(F.xxhash64("cluster", "block"))
    tiles = placed.withColumn("block", F.explode(numbers)).select("id", tile.alias("tile"), "cluster", F.col("id").alias("class"), "first")
    tiles = stored(tiles, "tiles")
    links = stored(_linked(bodies, tiles, shingle_words, percent), "links")

    large = placed.filter("blocks > 1")
    if not large.isEmpty():
        # What a large cluster's hub has not drawn in is compared with every block of the cluster.
        classes = connected_components(links)
        large = large.join(classes, "id", "left").withColumn("class", F.coalesce("component", "id")).drop("component")
        heads = large.filter("id = hub").select("cluster", F.col("class").alias("main"))
        large = stored(large.join(heads, "cluster"), "large-clusters")
        apart = large.filter("class != main")
        groups = apart.groupBy("cluster").agg(F.ceil(F.sum("size") / TILE_SHINGLES).alias("groups"))
        pair = F.xxhash64("cluster", "group", "block").alias("tile")
        shown = ["id", pair, "cluster", "class", "first"]
        group, block = F.pmod(F.xxhash64("id", F.lit(1)), "groups"), F.pmod(F.xxhash64("id"), "blocks")
        every = large.join(groups, "cluster").withColumn("block", block)
        every = every.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1))).select(shown)
        left = apart.join(groups, "cluster").withColumn("group", group)
        left = left.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(shown)
        more = _linked(bodies, every.unionByName(left).distinct(), shingle_words, percent)
        links = links.unionByName(stored(more, "links"))

    classes = connected_components(links)
    heads = distinct.join(classes, "id", "left").select("name", F.coalesce("component", "id").alias("component"))
    alone = F.col("size") == 0
    result = named.join(heads, "name", "left")
    return result.select(
        F.col("id").cast(docs.schema[key].dataType).alias(key),
        F.col("size").alias("n_shingles"),
        F.when(alone, F.col("id")).otherwise(F.col("component")).alias("component_id"),
    )
