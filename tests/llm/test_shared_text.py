"""Shared lines, conversation beginnings and collocations against plain Python versions, on small invented rows."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest

from leakguard.llm import collocations, conversation_trie, repeated_lines

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def in_small_batches(spark, partitions: int):
    """Many small partitions and batches, so that equal keys lie across their borders."""
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)


@pytest.fixture(params=["whole", "cut up"])
def session(spark, request):
    names = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.execution.arrow.maxRecordsPerBatch"]
    before = {name: spark.conf.get(name) for name in names}
    if request.param == "cut up":
        in_small_batches(spark, 13)
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value)


def made_up_lines() -> list[tuple]:
    """Invented documents: one line that a third of them hold, some that few hold, and odd rows."""
    rnd = random.Random(3)
    common = [f"{c} " + "naïve line of some length " * 2 for c in "abcdefgh"]
    rows = []
    for i in range(150):
        lines = [rnd.choice(common[: 1 + i % 8]) for _ in range(rnd.randint(0, 4))] + ["short"] * rnd.randint(0, 2)
        lines += ["\t" + common[0].upper() + "\r"] if i % 3 == 0 else [f"a line of its own with number {i} and more words"]
        rnd.shuffle(lines)
        rows.append((i, "\n".join(lines), "x"))
    return rows + [(500, None, "x"), (501, "", None), (None, common[0], "x"), (502, "\n\n", "x"), (503, "é" * 39, "x"), (504, "y" * 70_000, "x")]


def test_long_lines_stay_in_the_largest_document(session):
    rows = made_up_lines()
    docs = session.createDataFrame(rows, "doc_id long, text string, _keep string").repartition(5)
    holders = collections.defaultdict(set)
    for doc, text, _ in rows:
        for line in (text or "").split("\n") if doc is not None else []:
            holders[line.strip(" \t\r\v\f").translate(LOWER)].add(doc)

    def stays(line: str, doc: int) -> bool:
        key = line.strip(" \t\r\v\f").translate(LOWER)
        return doc is None or len(key) < 40 or len(holders[key]) < 5 or max(holders[key]) == doc

    expected = {(i, t if t is None else "\n".join(x for x in t.split("\n") if stays(x, i)), k) for i, t, k in rows}
    bitmaps = repeated_lines.repeated_line_bitmaps(docs)
    got = repeated_lines.drop_lines(docs, bitmaps).collect()
    assert {(r.doc_id, r.text, r._keep) for r in got} == expected and len(got) == len(rows)
    lost = {i: t.count("\n") - s.count("\n") for i, t, _ in rows for j, s, _ in expected if i == j and t and s and i is not None}
    assert all(r.n_dropped == lost[r.doc_id] for r in got if lost.get(r.doc_id))
    assert bitmaps.count() == sum(r.n_dropped > 0 for r in got) > 50


def test_repeated_rows_and_ids_count_as_one_document(session):
    line = "a line that is long enough to be compared at all"
    rows = [(i, line) for i in (1, 2, 3, 4, 4, 4)] + [(4, "other text\n" + line)]
    docs = session.createDataFrame(rows, "doc_id long, text string")
    assert repeated_lines.repeated_line_bitmaps(docs).count() == 0
    more = docs.union(session.createDataFrame([(0, "first\n" + line), (0, "first\n" + line)], docs.schema))
    got = repeated_lines.drop_lines(more, repeated_lines.repeated_line_bitmaps(more))
    assert sorted(r.text for r in got.collect()) == sorted(["first"] * 2 + [""] * 3 + [line] * 3 + ["other text\n" + line])
    assert repeated_lines.repeated_line_bitmaps(docs.limit(0)).count() == 0


def plain_trie(sequences: dict) -> set:
    """Figures of every beginning of the given conversations, by definition."""
    members, ends, children = (collections.defaultdict(list) for _ in range(3))
    for i in sorted(sequences):
        turns = tuple(sequences[i])
        ends[turns].append(i)
        for depth in range(len(turns) + 1):
            if depth and turns[:depth] not in members:
                children[turns[: depth - 1]].append(turns[:depth])
            members[turns[:depth]].append(i)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(node) and (len(members[node]) - 1) * len(node[-1][1]))
    return {
        (m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children[p]), leaves[p], saved[p],
         hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest())
        for p, m in members.items()
    }


@pytest.mark.parametrize("turns_per_tree", [100_000, 40])
def test_beginnings_of_conversations(session, monkeypatch, turns_per_tree):
    """Made-up chats that share openings; one opening is in a third of them, and one chat is very long."""
    monkeypatch.setattr(conversation_trie, "TREE_TURNS", turns_per_tree)
    rnd = random.Random(8)
    opening = [("user", "hello"), ("assistant", "Grüße"), ("user", "")]
    chats = {i: [(rnd.choice("ua"), rnd.choice("xyz") * rnd.randint(0, 2)) for _ in range(rnd.randint(1, 5))] for i in range(120)}
    chats |= {i: opening + chats[i] for i in range(0, 120, 3)} | {i: opening for i in range(200, 230)} | {7: [("u", "w")] * 300, 300: []}
    rows = [(i, None if n == 0 else n, role, text or None, 1) for i, turns in chats.items() for n, (role, text) in enumerate(turns)]
    turns = session.createDataFrame([*rows, (None, 1, "u", "x", 1)], "conv_id long, turn long, role string, text string, node int")
    ids = session.createDataFrame([(i,) for i in chats], "conv_id long")
    got = conversation_trie.conversation_trie(turns, ids).drop("turn_id").collect()
    assert {tuple(r) for r in got} == plain_trie(chats) and len(got) == len(plain_trie(chats))
    assert conversation_trie.conversation_trie(turns.limit(0)).count() == 0


def test_radix_nodes_grow():
    keys = sorted({bytes([a, b % 7, b]) for a in range(256) for b in (1, 9, a)} | {b"\x01", b"\x01\x01"})
    root = conversation_trie.radix_tree(keys)
    found, stack = {}, [(root, b"")]
    while stack:
        node, path = stack.pop()
        path += node.path
        if node.row is not None:
            found[path] = node.row
        stack += [(c, path) for c in node.children if c]
    assert found == {key: i for i, key in enumerate(keys)}


def plain_collocations(rows: list[tuple], top: int, least: int) -> set:
    counts, words = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            counts[lang or "und"].update(tuple(own[i : i + k]) for k in (1, 2, 3) for i in range(len(own) - k + 1))
    out = set()
    for lang, found in counts.items():
        scored = []
        for phrase, a in found.items():
            longer = [n for p, n in found.items() if len(p) == 3 and n >= least and phrase in (p[:2], p[1:])]
            if len(phrase) > 1 and a >= least and not any(100 * n >= 50 * a for n in longer):
                score, k = min((10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return out


@pytest.mark.parametrize("top", [2000, 15])
def test_collocations(session, top):
    """Invented texts over few words, so that phrases repeat; two languages, one of them null."""
    rnd = random.Random(2)
    vocabulary = ["New", "york", "city", "ÉTÉ", "the", "the", "the", "of", "a", "b", "日本"]
    rows = [(" ".join(rnd.choices(vocabulary, k=30)) + rnd.choice([". ", "\n", "\t"]) + "new York  City", rnd.choice(["en", None])) for _ in range(60)]
    rows += [(None, "en"), ("", "en"), ("the " * 500, "en"), (" .,; ", "xx"), ("x" * 50_000, "und")]
    docs = session.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(4)
    got = collocations.collocations(docs, top, 10).collect()
    assert {tuple(r) for r in got} == plain_collocations(rows, top, 10) and len(got) == len(plain_collocations(rows, top, 10))
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_a_late_phrase_is_counted_in_every_shard(spark):
    """A pair that becomes frequent in the last shard only still gets its full count."""
    docs = spark.createDataFrame([("alpha beta gamma", "en")] * 11, "text string, lang string")
    found = collocations.count_phrases(docs, 10, shards=4).collect()
    assert [r.n for r in found] == [11] * 6 and sum(r.c is not None for r in found) == 1
