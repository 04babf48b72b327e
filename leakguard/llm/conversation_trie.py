"""The tree of shared conversation beginnings, from radix trees over ranges of sorted conversations.

Every turn gets a 16-byte big-endian id, so a conversation is a byte string.
Distinct conversations are sorted and cut into ranges, and one adaptive radix
tree is built per range: single-child paths are compressed, and nodes grow from
a short list of bytes to an index and to a full table. Only byte depths where a
turn ends are nodes of the result.

A beginning that lies across the border of two ranges is found in both trees.
All figures of a node are sums over its conversations in sorted order, so the
trees return parts of these sums and a grouping adds them up. A beginning that
very many conversations share is thereby spread over as many ranges as it takes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakguard.llm.storage import stored

TURN_BYTES = 16
#: Turns of distinct conversations that one radix tree holds.
TREE_TURNS = 100_000
#: Conversation ids are joined in spans of this many before they are digested.
SPAN = 1 << 16

_NODES = (
    "part int, node binary, parent binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, turn_id binary"
)


class RadixNode:
    """A node with the bytes that lead to it, the branching one first."""

    __slots__ = ("path", "index", "children", "row")

    def __init__(self, path: bytes, row: int | None = None):
        self.path, self.row = path, row
        self.index: bytearray | None = bytearray()
        self.children: list[RadixNode | None] = []

    def slot(self, byte: int) -> int:
        """Where the child for ``byte`` stands, or -1."""
        if self.index is None:
            return byte if self.children[byte] else -1
        return self.index.find(byte) if len(self.index) < 256 else self.index[byte] - 1

    def add(self, child: RadixNode) -> None:
        """Up to 16 children are searched by byte, up to 48 have an index over all bytes, more a place for every byte."""
        byte = child.path[0]
        if self.index is None:
            self.children[byte] = child
            return
        self.children.append(child)
        if len(self.children) <= 16:
            self.index.append(byte)
        elif len(self.children) <= 48:
            if len(self.index) < 256:
                slots = bytearray(256)
                for i, known in enumerate(self.index):
                    slots[known] = i + 1
                self.index = slots
            self.index[byte] = len(self.children)
        else:
            table: list[RadixNode | None] = [None] * 256
            for node in self.children:
                table[node.path[0]] = node
            self.index, self.children = None, table


def _common(a: bytes, b: bytes) -> int:
    """Length of the common beginning of two byte strings."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return int(np.argmax(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)))


def radix_tree(keys: list[bytes]) -> RadixNode:
    """The tree of distinct keys; nodes where key ``i`` ends have ``row = i``."""
    root = RadixNode(b"")
    for row, key in enumerate(keys):
        node, at = root, 0
        while at < len(key):
            slot = node.slot(key[at])
            if slot < 0:
                node.add(RadixNode(key[at:], row))
                break
            child = node.children[slot]
            same = _common(child.path, key[at : at + len(child.path)])
            if same < len(child.path):
                upper = RadixNode(child.path[:same])
                child.path = child.path[same:]
                upper.add(child)
                node.children[slot] = child = upper
            node, at = child, at + same
        else:
            node.row = row
    return root


def _tree_rows(paths: list[bytes], chars: list[list[int]], count: list[int], low: list[int], ends: list[str], before: bytes | None, after: bytes | None):
    """Result rows of one range of sorted paths, given the neighbouring paths of the ranges around it.

    A row with a ``node`` is a part of a beginning that reaches into another
    range; one with a ``parent`` has such a beginning above it.
    """
    rows: list[list] = []
    done: dict[int, tuple] = {}
    stack = [(radix_tree(paths), 0, False)]
    while stack:
        node, start, visited = stack.pop()
        end = start + len(node.path)
        children = [c for c in node.children if c]
        if not visited:
            stack.append((node, start, True))
            stack += [(c, end, False) for c in children]
            continue
        below = [done.pop(id(c)) for c in children]
        one = node.row if node.row is not None else below[0][0]  # any conversation that passes here
        members = sum(b[1] for b in below)
        first = min((b[2] for b in below), default=None)
        fresh, leaves, saved = (sum(b[i] for b in below) for i in (3, 4, 5))
        open_rows = [r for b in below for r in b[6]]  # rows that wait for the node above them
        ended = None
        if node.row is not None:
            members += count[one]
            first = low[one] if first is None else min(first, low[one])
            ended = ends[one]
        left = -1 if before is None else _common(paths[one], before) // TURN_BYTES
        right = -1 if after is None else _common(paths[one], after) // TURN_BYTES
        if not below and end // TURN_BYTES > right:
            leaves = 1
        last = 0 if not node.path else start // TURN_BYTES + 1
        for depth in range(end // TURN_BYTES, last - 1, -1):
            key = paths[one][: depth * TURN_BYTES]
            name = hashlib.md5(key).digest() if depth <= max(left, right) else None
            for row in open_rows:
                row[2 if name else 5] = name or first
            new = depth > left  # else an earlier range has counted this node
            size = chars[one][depth - 1] if depth else 0
            saved += (members - new) * size
            here = ended if depth * TURN_BYTES == end else None
            row = [0, name, None, first, depth, None, members, fresh, leaves, saved, here, key[-TURN_BYTES:] if depth else None]
            rows.append(row)
            open_rows, fresh = [row], int(new)
        done[id(node)] = (one, members, first, fresh, leaves, saved, open_rows)
    return rows


def _digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of every ``path_id``, streamed span by span."""
    spans = members.groupBy("path_id", F.floor(F.col("conv_id") / SPAN).alias("span")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            out = []
            for path, ids in zip(batch["path_id"].to_pylist(), batch["ids"].to_pylist()):
                if path == current:
                    state.update(b",")
                else:
                    if current is not None:
                        out.append((current, state.hexdigest()))
                    current, state = path, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], pa.binary()), pa.array([r[1] for r in out], pa.string())], ["path_id", "ends"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([state.hexdigest()])], ["path_id", "ends"])

    return spans.repartition("path_id").sortWithinPartitions("path_id", "span").mapInArrow(digest, "path_id binary, ends string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``), from the empty one.

    Turns are ordered by ``turn``, null first, and equal numbers by a hash of
    role and text; a null role or text counts as empty, and repeated rows are
    turns of their own. ``conversations`` may name all ``conv_id``, also those
    without turns. Rows with a null ``conv_id`` are left out; other columns are
    ignored. Without any conversation the result is empty.

    One row per beginning: ``conv_id`` (the smallest one that starts with it),
    ``depth`` in turns, ``parent_conv_id`` (``conv_id`` of the beginning one turn
    shorter), ``n_convs`` that start with it, ``n_children`` (beginnings one
    turn longer), ``n_leaves`` below it or itself that nothing continues,
    ``saved_tokens`` (characters not stored again if it and all below it are
    kept once), ``ends_sha256`` (digest of the ids that end here, ascending and
    joined by commas) and ``turn_id`` (MD5 of its last turn, see ``turn_ids``).
    """
    sequences = (
        turns.filter("conv_id is not null")
        .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", turn_ids().alias("id"), F.coalesce(F.length("text"), F.lit(0)).alias("chars"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "id", "chars"))).alias("turns"))
    )
    if conversations is not None:
        known = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
        sequences = known.join(sequences, "conv_id", "left")
    path = F.coalesce(F.unhex(F.array_join("turns.id", "")), F.lit(b""))
    members = stored(
        sequences.select("conv_id", path.alias("path"), F.coalesce("turns.chars", F.array().cast("array<int>")).alias("chars"))
        .withColumn("path_id", F.unhex(F.md5("path"))),
        "conversation-paths",
    )
    distinct = members.groupBy("path_id").agg(
        F.first("path").alias("path"), F.first("chars").alias("chars"), F.count("*").alias("count"), F.min("conv_id").alias("low")
    )
    distinct = stored(distinct.join(_digests(members.select("path_id", "conv_id")), "path_id"), "distinct-conversations")
    trees = max(1, (distinct.agg(F.sum(F.size("chars") + 1)).first()[0] or 0) // TREE_TURNS)
    ranges = distinct.repartitionByRange(trees, "path").withColumn("part", F.spark_partition_id())
    ranges = stored(ranges.drop("path_id"), "conversation-ranges")
    # One row per range: the last path before it and the first one after it.
    order = Window.orderBy("part")
    borders = ranges.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    borders = borders.select("part", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))

    def build(own: pa.Table, border: pa.Table) -> pa.Table:
        own = own.sort_by("path")
        around = [border[c][0].as_py() for c in ("before", "after")]
        rows = _tree_rows(*[own[c].to_pylist() for c in ("path", "chars", "count", "low", "ends")], *around)
        part = own["part"][0].as_py()
        for row in rows:
            row[0] = part
        kinds = [pa.int32(), pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string(), pa.binary()]
        names = [field.split()[0] for field in _NODES.split(", ")]
        return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    nodes = stored(ranges.groupBy("part").cogroup(borders.groupBy("part")).applyInArrow(build, _NODES), "trie-nodes")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    split = nodes.filter("node is not null")
    whole = split.groupBy("node").agg(
        F.min("part").alias("part"), F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in sums], F.max("ends_sha256").alias("ends_sha256"), F.min("turn_id").alias("turn_id"),
    )
    whole = stored(whole, "shared-beginnings")
    # Each range looks up the beginnings that it shares in its own short list, so a common one is no hot key.
    above = split.select("part", "node").join(whole.select("node", F.col("conv_id").alias("parent_conv_id")), "node")
    above = above.withColumnRenamed("node", "parent")
    rest = nodes.filter("node is null").drop("node")
    below = rest.filter("parent is not null").drop("parent_conv_id").unionByName(whole.drop("node")).join(above, ["part", "parent"], "left")
    return rest.filter("parent is null").unionByName(below).select(
        "conv_id", "depth", "parent_conv_id", *sums,
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"), "turn_id",
    )


def turn_ids(role: str = "role", text: str = "text"):
    """Hexadecimal id of a turn: MD5 of the length of its role, the role and the text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
