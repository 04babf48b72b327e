"""Licence detection: ordered signature rules behind a keyword filter, with overlapping detections resolved.

Texts are reduced to lower-case words with single spaces. A rule's expression
runs only on texts that hold its keyword. A detection is dropped when it lies
inside one of higher priority, or inside a longer one of equal priority, so a
licence named with its version suppresses the shorter name in the same place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakguard.llm.license_rules import PHRASES, Rule, signature_rules
from leakguard.llm.words import chunks

# Word characters are ASCII digits and letters and everything beyond ASCII.
_BREAKS = np.ones(256, bool)
_BREAKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def normalised(column: pa.Array) -> Iterator[tuple[bytes, int]]:
    """Each text as its lower-case words with one space around each, and its word count."""
    for part in chunks(column, _BREAKS):
        words, at = part.spaced()
        words = _LOWER[words]
        for first, last in zip(part.rows, part.rows[1:]):
            yield words[at[first] : at[last]].tobytes() + b" ", int(last - first)


@lru_cache(maxsize=1)
def _compiled() -> dict[bytes, list[tuple[Rule, re.Pattern]]]:
    """Rules by keyword, with expressions that start and end at word bounds."""
    rules: dict[bytes, list[tuple[Rule, re.Pattern]]] = {}
    for rule in signature_rules():
        rules.setdefault(rule.keyword.encode(), []).append((rule, re.compile(rf"(?<= )(?:{rule.pattern})(?= )".encode())))
    return rules


def resolve(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Drop detections inside another of higher priority, or inside a longer one of equal priority."""
    kept: list[tuple[int, int, Rule]] = []
    for start, end, rule in sorted(found, key=lambda x: (-x[2].priority, x[0] - x[1], x[0], x[2].label)):
        if not any(a <= start and end <= b for a, b, _ in kept):
            kept.append((start, end, rule))
    return sorted(kept, key=lambda x: x[:2])


def detections(text: bytes) -> list[tuple[int, int, Rule]]:
    """Resolved detections in a normalised text, as byte ranges."""
    found = []
    for keyword, rules in _compiled().items():
        if keyword in text:
            found += [(*m.span(), rule) for rule, pattern in rules for m in pattern.finditer(text)]
    return resolve(found)


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence findings of every row of ``docs``.

    Returns ``key``, ``n_words``, ``n_base`` (places of the phrases that are
    always reported), ``first_word`` and ``last_word`` (smallest and largest
    start of those, in words from 0; null without one), ``base_labels``,
    ``labels`` (those and the rules' own; both sorted and comma-joined, empty
    without one), ``score`` (0 to 1: chance that a licence applies, detections
    taken as independent) and ``detections`` (label, first word, number of
    words). A null text counts as empty; repeated rows are judged one by one;
    other columns of ``docs`` are ignored.
    """
    schema = (
        f"`{key}` {docs.schema[key].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double, detections array<struct<label:string,first_word:long,words:long>>"
    )
    phrases = {label: f" {phrase} ".encode() for label, phrase in PHRASES.items()}
    detection = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("words", pa.int64())])

    def places(body: bytes, phrase: bytes) -> list[int]:
        out, at = [], body.find(phrase)
        while at >= 0:
            out.append(body.count(b" ", 0, at))
            at = body.find(phrase, at + 1)
        return out

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for body, words in normalised(batch.column(1)):
                base = {label: at for label, phrase in phrases.items() if (at := places(body, phrase))}
                starts = [x for at in base.values() for x in at]
                kept = detections(body)
                doubt = 1.0
                for label in {r.label for *_, r in kept}:
                    doubt *= 1 - max(r.weight for *_, r in kept if r.label == label)
                if starts:
                    doubt *= 0.5
                own = {r.label for *_, r in kept}
                spans = [{"label": r.label, "first_word": body.count(b" ", 0, a) - 1, "words": body.count(b" ", a, b) + 1} for a, b, r in kept]
                edge = (min(starts), max(starts)) if starts else (None, None)
                out.append((words, len(starts), *edge, ",".join(sorted(base)), ",".join(sorted(own | set(base))), 1 - doubt, spans))
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(detection)]
            columns = [pa.array([r[i] for r in out], kind) for i, kind in enumerate(types)]
            names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [key, *names])

    return docs.select(F.col(key), F.col(text)).mapInArrow(scan, schema)
