"""Quality verdicts from how far a document's histograms lie from those of natural language.

Two histograms are taken of every text: its character classes and its most
common words. Each is compared with language references by the Jensen-Shannon
distance, against the language that the text's common words point to. Short
texts may lie further off, since a single key or address weighs more in them.
Everything is built from column expressions on one row, so a run is a single
scan without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of each character class among the non-blank characters of ordinary prose.
CLASS_SHARES = {"upper": 0.03, "digit": 0.005, "mark": 0.029, "symbol": 0.001, "letter": 0.935}
CLASS_PATTERNS = {"upper": r"\p{Lu}", "digit": r"\p{N}", "mark": r"[.,;:!?'\"()-]", "symbol": r"[^\p{L}\p{N}.,;:!?'\"()-]"}
PLAIN = r"[\p{Ll}\p{Lo}\p{M}\x20\x09-\x0D]+"

#: Share of the most common words among all words of ordinary prose, in per cent.
COMMON_WORDS = {
    "en": {"the": 6.0, "of": 3.2, "and": 2.8, "to": 2.6, "in": 2.1, "a": 2.1, "is": 1.1, "that": 1.0, "for": 0.9, "it": 0.9},
    "de": {"der": 3.3, "die": 3.2, "und": 2.6, "in": 1.7, "den": 1.2, "von": 1.1, "zu": 1.0, "das": 1.0, "mit": 0.8, "ist": 0.8},
    "fr": {"de": 4.9, "la": 2.9, "le": 2.3, "et": 2.1, "les": 1.9, "des": 1.7, "en": 1.4, "un": 1.1, "du": 1.1, "que": 0.9},
    "es": {"de": 5.7, "la": 3.7, "que": 2.8, "el": 2.7, "en": 2.6, "y": 2.5, "a": 1.9, "los": 1.6, "se": 1.1, "un": 1.0},
}

WHITE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The runs of characters between ASCII white space; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE + "+"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_window_words(words: Column, length: int = 3) -> Column:
    """Words that lie in a window of ``length`` words found at least twice in the text.

    Windows are sorted by hash with their place in the low bits, so equal ones
    stand side by side; the cost stays near-linear for very long texts.
    """

    def counted(hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(hashes)))

        def keyed(first: Column, i: Column) -> Column:
            # Runs cut short by the end of the text have fewer words and so match no window.
            window = F.xxhash64(first, *[F.get(hashes, i + k) for k in range(1, length)])
            return F.call_function("shiftleft", window, bits).bitwiseOR(i)

        def covered(key: Column) -> Column:
            place = key.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)
            return F.sequence(place, place + length - 1)

        def found_twice(rows: Column) -> Column:
            def same(j: Column) -> Column:
                return F.call_function("shiftright", F.get(rows, j).bitwiseXOR(F.get(rows, j + 1)), bits) == 0

            pairs = F.filter(F.sequence(F.lit(0), F.size(rows) - 2), same)
            words = F.transform(pairs, lambda j: F.concat(covered(F.get(rows, j)), covered(F.get(rows, j + 1))))
            return F.size(F.array_distinct(F.flatten(words)))

        return F.when(F.size(hashes) <= length, 0).otherwise(_let(F.sort_array(F.transform(hashes, keyed)), found_twice))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), counted)


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 equal, 1 disjoint) of two distributions given as arrays over the same bins."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))

    parts = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def _class_distance(text: Column, word_chars: Column) -> Column:
    """Distance of the character classes from ordinary prose; null without a word."""

    def shares(counts: Column) -> Column:
        letters = word_chars - F.aggregate(counts, F.lit(0), lambda a, x: a + x)
        return F.transform(F.concat(counts, F.array(letters)), lambda x: x / word_chars)

    def distance(marked: Column) -> Column:
        counts = F.array(*[F.regexp_count(marked, F.lit(p)) for p in CLASS_PATTERNS.values()])
        return jensen_shannon(_let(counts, shares), F.array(*[F.lit(s) for s in CLASS_SHARES.values()]))

    # Lower-case letters make up nearly all of a text: without them the counts run over little.
    return F.when(word_chars > 0, _let(F.regexp_replace(text, PLAIN, ""), distance))


def _count_of(words: Column, listed: dict[str, float]) -> Column:
    return F.size(F.filter(words, lambda w: w.isin(*listed)))


def _word_distance(words: Column) -> Column:
    """Distance of the common words from those of the language that they point to; null without a word."""
    every = sorted({w for ref in COMMON_WORDS.values() for w in ref})
    lists = F.array(*[F.array(*[F.lit(w) for w in ref]) for ref in COMMON_WORDS.values()])
    shares = F.array(
        *[F.array(*[F.lit(s / 100) for s in ref.values()], F.lit(1 - sum(ref.values()) / 100)) for ref in COMMON_WORDS.values()]
    )

    def distance(hits: Column) -> Column:
        found = F.array(*[_count_of(hits, ref) for ref in COMMON_WORDS.values()])
        language = F.array_position(found, F.array_max(found)).cast("int") - 1

        def against(at: Column) -> Column:
            counts = F.transform(F.get(lists, at), lambda k: F.size(F.filter(hits, lambda w: w == k)) / F.size(words))
            full = _let(counts, lambda c: F.concat(c, F.array(1 - F.aggregate(c, F.lit(0.0), lambda a, x: a + x))))
            return jensen_shannon(full, F.get(shares, at))

        return _let(language, against)

    return F.when(F.size(words) > 0, _let(F.filter(words, lambda w: w.isin(*every)), distance))


def quality_verdicts(
    docs: DataFrame,
    text: str = "text",
    min_words: int = 50,
    max_repeated: int = 50,
    max_divergence: float = 0.22,
) -> DataFrame:
    """Add counts, distances and verdicts to every row of ``docs``.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under ``min_words`` words, or over
    ``max_repeated`` per cent of them in repeated three-word windows),
    ``class_distance``, ``word_distance`` and ``kept`` (the base rules hold and
    the mean of the two distances is at most ``max_divergence`` plus the share of
    one word in the text). Columns of ``docs`` with these names are replaced. A
    null text counts as one without words: it fails the base rules and has null
    distances. Repeated rows get the same verdict each.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance", "word_distance", "kept"]

    def measured(words: Column) -> Column:
        chars = F.length(F.array_join(words, ""))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            chars.cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            repeated_lines(body).cast("long").alias("n_dup_lines"),
            repeated_window_words(words).cast("long").alias("n_repeat_words"),
            _let(chars, lambda n: _class_distance(body, n)).alias("class_distance"),
            _word_distance(words).alias("word_distance"),
        )

    own = [c for c in docs.columns if c not in names or c == text]
    found = docs.select(*own, _let(words_of(F.col(text)), measured).alias("_found")).select(*own, "_found.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    natural = F.col("class_distance") + F.col("word_distance") <= 2 * (max_divergence + 1 / F.greatest("n_words", F.lit(1)))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & F.coalesce(natural, F.lit(False)))
