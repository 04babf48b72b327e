"""Document operators against plain Python versions, on small invented texts with odd rows among them."""

from __future__ import annotations

import collections
import functools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leakguard.llm import jobs, language_model, licenses, near_duplicates, packing, pieces, quality, sharding, substrings

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
SCHEMA = "doc_id long, text string, shard string"


def made_up_texts() -> list[tuple]:
    """Invented word salad with copies, near copies, a shared passage, repeats and odd rows."""
    rnd = random.Random(5)
    vocabulary = ["the", "of", "and", "Über", "naïve", "x|y", "日本語", *("w%d" % i for i in range(400))]
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.randint(3, 300))) for _ in range(60)]
    passage = " ".join(rnd.choices(vocabulary, k=70))
    texts += [texts[3], texts[3].upper(), texts[5].replace(" ", "\n\t"), texts[8] + " more", "new " + texts[8]]
    texts += [f"{t} {passage} {t}" for t in texts[:6]] + [passage, "a b c a b c a b", "same line\nsame line\n \nsame line"]
    texts += [None, "", " \n ", "one", "one", "x" * 50_000, "<|endoftext|> CC-BY, all\nrights reserved"]
    return [(i, t, "old") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_packing_keeps_every_id_once(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path, capacity=64).collect()
    tokenizer, places = Tokenizer.from_file(path), collections.defaultdict(list)
    for i, text, _ in made_up_texts():
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [x for r in own for x in r.ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.doc_tokens == len(ids) for r in own)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(empty, path).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_fill_comes_closest(seed):
    rnd = random.Random(seed)
    lengths = [rnd.randint(1, 30) for _ in range(9)]
    sums = {0}
    for n in lengths:
        sums |= {s + n for s in sums}
    chosen = packing.fill(40, dict(collections.Counter(lengths)))
    assert sum(chosen) == max(s for s in sums if s <= 40)
    assert not collections.Counter(chosen) - collections.Counter(lengths)


def test_quality_counts_and_verdict(spark, docs, empty):
    found = by_id(quality.quality_verdicts(docs))
    for i, text, _ in made_up_texts():
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        again = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        r, symbols = found[i], len(re.findall(r"[#*$%&|<>]", text or ""))
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), symbols)
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert not (r.kept and r.base_failed)
    assert quality.quality_verdicts(empty).count() == 0
    # Made-up prose with the common words of English, and the same words dressed up as junk.
    rnd, common = random.Random(1), quality.COMMON_WORDS["en"]
    names = ["".join(rnd.choices("aeionrst", k=6)) for _ in range(400)]
    chosen = [rnd.choices([*common, n], [*common.values(), 100 - sum(common.values())])[0] for n in names]
    prose = " ".join(w.capitalize() if i % 12 == 0 else w + "." * (i % 12 == 11) for i, w in enumerate(chosen))
    junk = " ".join(f"{w.upper()}!!$$" for w in prose.split())
    verdict = by_id(quality.quality_verdicts(spark.createDataFrame([(1, prose, ""), (2, junk, "")], SCHEMA)))
    assert verdict[1].kept and not verdict[2].kept
    # A made-up key of 80 characters after a few lines of the same prose.
    short = " ".join(prose.split()[:54]) + " " + "7Q4X" * 20
    assert by_id(quality.quality_verdicts(spark.createDataFrame([(1, short, "")], SCHEMA)))[1].kept


def test_licenses_find_phrases_and_versions(docs, empty):
    found = by_id(licenses.scan_licenses(docs))
    last = max(found)
    assert (found[last].n_base, found[last].first_word, found[last].last_word) == (2, 1, 3)
    assert found[last].base_labels == "cc-by,reserved"
    for i, text, _ in made_up_texts():
        plain = (text or "").translate(LOWER)
        assert found[i].n_words == len(re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", plain))
    assert licenses.scan_licenses(empty).count() == 0
    text = b" this work is licensed under the gnu general public license version 3 "
    assert [r.label for *_, r in licenses.detections(text)] == ["gpl-3.0"]


def test_shards_are_contiguous_and_even(docs, empty):
    rows = sorted(sharding.balanced_shards(docs, 4).collect(), key=lambda r: r.doc_id)
    assert [r.size for r in rows] == [len((t or "").encode()) + 1 for _, t, _ in made_up_texts()]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for shard in {r.shard for r in rows}:
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
    assert sharding.balanced_shards(empty, 4).count() == 0


def test_passages_go_from_later_documents(docs, empty):
    owner: dict[tuple, int] = {}
    rows = [(i, WORD.findall(t or "")) for i, t, _ in made_up_texts()]
    for i, words in rows:
        for k in range(len(words) - 49):
            owner.setdefault(tuple(words[k : k + 50]), i)
    found = by_id(substrings.drop_repeated_passages(docs))
    for i, words in rows:
        gone = {j for k in range(len(words) - 49) if owner[tuple(words[k : k + 50])] < i for j in range(k, k + 50)}
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
        assert WORD.findall(found[i].text or "") == [w for j, w in enumerate(words) if j not in gone]
    assert sum(r.n_removed for r in found.values()) > 0 and found[0].shard == "old"
    assert substrings.drop_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("tile", [near_duplicates.TILE_SHINGLES, 200])
def test_classes_match_all_pairs(docs, empty, tile, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile)
    sets = {}
    for i, text, _ in made_up_texts():
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    found = by_id(near_duplicates.near_duplicate_classes(docs, 4, 85))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(s), component[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_blank_texts_alone_are_classes_of_their_own(spark):
    blank = spark.createDataFrame([(1, None, ""), (2, "", ""), (3, " \n ", "")], SCHEMA).coalesce(1)
    found = by_id(near_duplicates.near_duplicate_classes(blank))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {1: (0, 1), 2: (0, 2), 3: (0, 3)}


def test_near_duplicate_stage_keeps_rows_without_id_and_texts_that_share_one(spark):
    texts = [t for _, t, _ in made_up_texts()[:4]]
    rows = [(3, texts[0], ""), (5, texts[0], ""), (5, texts[1], ""), (5, texts[1], ""), (7, texts[2], ""), (None, texts[3], ""), (None, texts[0], "")]
    kept = corpus_pipeline.keep_one_of_each_class(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert collections.Counter(map(tuple, kept)) == collections.Counter([rows[0], rows[2], *rows[4:]])


def test_sets_meet_at_small_centres_only(spark):
    """Sets 1 and 2 share the segments of centres 10 and 20, and all sets those of centre 99."""
    rows = [(n, 99, 2) for n in range(1, 41)] + [(n, c, 2) for n in (1, 2) for c in (10, 20)] + [(n, 30, 1) for n in (3, 4, 5)]
    candidates = spark.createDataFrame(rows, "name long, centre long, common long")
    needed = spark.createDataFrame([(n, 3) for n in range(1, 41)], "name long, needed long")
    found = {tuple(r) for r in near_duplicates._meeting_centres(candidates, needed).collect()}
    # Sets 3 to 5 can only be partners with all that they share, the rest not at all.
    assert found == {(1, 10), (2, 10), (1, 20), (2, 20), (3, 30), (4, 30), (5, 30)}


def test_copies_list_their_segments_once():
    rnd = np.random.default_rng(3)
    own, other = (np.sort(rnd.integers(0, 1 << 63, 60, np.uint64)) for _ in range(2))
    frequent = np.zeros(near_duplicates.COUNTERS, bool)
    found, sets = near_duplicates.segment_hashes(np.r_[own, other, own, own], np.arange(5) * 60, 85, frequent)
    assert set(sets) == {0, 1}
    assert set(found) == set(near_duplicates.segment_hashes(np.r_[own, other], np.arange(3) * 60, 85, frequent)[0])


def katz_recursion(texts: list[list[str]], least: int):
    """Token counts of ``texts`` and the probability of a word after up to two others, straight from the definition."""
    counts = [collections.Counter(tuple(w[i : i + k]) for w in texts for i in range(len(w) - k + 1)) for k in (1, 2, 3)]
    total = sum(counts[0].values())
    off = [language_model.discounts(collections.Counter(c.values())) for c in counts]
    follows = collections.defaultdict(list)
    for c in counts[1:]:
        for gram, n in c.items():
            if n >= least:
                follows[gram[:-1]].append(gram[-1])

    def less(gram):
        n = counts[len(gram) - 1][gram]
        return n - off[len(gram) - 1][min(n, 6) - 1]

    @functools.cache
    def left(history):
        own = follows.get(history, [])
        return (1 - sum(p(w, history) for w in own)) / (1 - sum(p(w, history[1:]) for w in own)) if own else 1

    @functools.cache
    def p(word, history):
        if not history:
            return less((word,)) / total if (word,) in counts[0] else 1 - sum(map(less, counts[0])) / total
        if word in follows.get(history, []):
            return less((*history, word)) / counts[len(history) - 1][history]
        return left(history) * p(word, history[1:])

    return counts[0], p


def katz_words(text: str | None) -> list[str]:
    return [*WORD.findall((text or "").translate(LOWER)), ""]


def katz_score(words: list[str], p) -> float:
    return sum(math.log10(p(w, tuple(words[max(0, j - 2) : j]))) for j, w in enumerate(words))


@pytest.mark.parametrize("least", [1, 2])
def test_katz_scores_match_the_recursion(docs, empty, least):
    model = language_model.train_katz(docs, least=least)
    texts = {i: katz_words(t) for i, t, _ in made_up_texts()}
    single, p = katz_recursion(list(texts.values()), least)
    assert math.isclose(sum(p(w, ("the",)) for (w,) in single) + p("never seen", ("the",)), 1)
    found = by_id(language_model.score_texts(docs, model))
    for i, words in texts.items():
        assert found[i].n_tokens == found[i].n_known == len(words)
        assert math.isclose(found[i].score, katz_score(words, p), rel_tol=1e-6, abs_tol=1e-6)
    assert language_model.score_texts(empty, language_model.train_katz(empty)).count() == 0


def test_katz_scores_stay_the_same_when_frequent_words_are_spread(docs, monkeypatch):
    whole = by_id(language_model.score_texts(docs, language_model.train_katz(docs)))
    monkeypatch.setattr(language_model, "PART_BYTES", 2000)
    monkeypatch.setattr(language_model, "SPREAD", 5)
    model = language_model.train_katz(docs)
    assert model.parts > 2 and model.frequencies.spread(np.array([0]))[0] > 2
    spread = by_id(language_model.score_texts(docs, model))
    assert spread.keys() == whole.keys()
    for i, row in whole.items():
        assert math.isclose(row.score, spread[i].score, rel_tol=1e-9, abs_tol=1e-9)


def test_scoring_job_knows_sequences_seen_once(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = by_id(jobs.language_model_scores(spark, str(tmp_path)))
    texts = {i: katz_words(t) for i, t, _ in made_up_texts()}
    _, p = katz_recursion([w for i, w in texts.items() if not found[i].held_out], least=1)
    assert {r.held_out for r in found.values()} == {True, False}
    for i, words in texts.items():
        assert math.isclose(found[i].score, katz_score(words, p), rel_tol=1e-6, abs_tol=1e-6)


def test_pieces_round_trip(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = by_id(pieces.decode_pieces(pieces.encode_pieces(docs, path), path))
    assert {i: r.text for i, r in decoded.items()} == {i: t or "" for i, t, _ in made_up_texts()}
    assert pieces.encode_pieces(empty, path).count() == 0


def test_repeated_rows_get_equal_results(docs):
    twice = docs.union(docs.filter("doc_id < 9"))
    assert near_duplicates.near_duplicate_classes(twice).count() == twice.count()
    assert substrings.drop_repeated_passages(twice).filter("doc_id < 3").agg(F.sum("n_removed")).first()[0] == 0
    scores = language_model.score_texts(twice, language_model.train_katz(docs)).groupBy("doc_id").agg(F.count_distinct("score"))
    assert scores.agg(F.max("count(DISTINCT score)")).first()[0] == 1


@pytest.mark.parametrize("size", [1, 40, 700, 9000])
def test_bitmaps_differ_in_no_more_bits_than_sets(size):
    rnd = np.random.default_rng(size)
    own = rnd.integers(0, 1 << 63, size, np.uint64)
    other = np.r_[own[size // 5 :], rnd.integers(0, 1 << 63, size, np.uint64)]
    bounds = np.array([0, size, size + len(other)])
    words = near_duplicates.bitmap_words(np.diff(bounds))
    a, b = near_duplicates.folded(near_duplicates.bitmaps(np.r_[own, other], bounds, words), words)
    assert 0 < np.bitwise_count(a ^ b).sum() <= size // 5 + size
