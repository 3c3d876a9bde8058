"""Quality rules that judge lines first and documents by what their lines lose.

Every line is tested by itself: is it punctuated like prose, is it a menu, a
row of symbols, a stutter of repeated words or a stock notice? Lines that fail
go. A document is rejected when it lost too large a part of its words, or when
it is too short or repeats itself too much as a whole. All of it is built from
Spark expressions on single rows, so nothing is shuffled.

A null text counts as empty; an empty text has no words and is too short.
Columns that :func:`judge` adds replace those of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# A line of prose ends in one of these, closing quotes and brackets aside.
SENTENCE_END = r"[.!?:;…。！？।؟۔][\p{Pe}\p{Pf}\p{Pi}\"'*_]*[\s\p{Z}]*\z"
SENTENCE_INSIDE = r"[.!?…。！？।؟۔][\p{Pe}\p{Pf}\p{Pi}\"'*_]*[\s\p{Z}]"
# A sign that parts the entries of a menu when it stands alone, and a word that is followed by itself.
SEPARATOR = r"(?:\A|[\x20\x09-\x0D])[|/\\>»›•·–-]+(?![^\x20\x09-\x0D])"
STUTTER = r"(?:\A|[\x20\x09-\x0D])([^\x20\x09-\x0D]++)(?=[\x20\x09-\x0D]+\1(?![^\x20\x09-\x0D]))"
# Notices that pages repeat, in lower case.
NOTICES = (
    "all rights reserved",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "we use cookies",
    "uses cookies",
    "accept cookies",
    "enable javascript",
    "click here to",
    "sign up for our newsletter",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "tous droits réservés",
    "politique de confidentialité",
    "todos los derechos reservados",
    "política de privacidad",
)

MIN_WORDS = 50
# Shares of a line's words: separators, symbols and words followed by themselves.
MOST_SEPARATORS = 0.2
MOST_SYMBOLS = 0.5
MOST_STUTTERS = 0.3
# Share of a document's words that may go with its lines, and that repeated three-word windows may cover.
MOST_LOST = 0.5
MOST_REPEATED = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD))


def _characters_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def is_prose(line: Column) -> Column:
    """True for lines that end like a sentence, or that were cut off but hold two whole sentences."""
    end = F.substring(F.rtrim(line, F.lit(SPACES)), -6, 6)
    return end.rlike(SENTENCE_END) | (F.regexp_count(line, F.lit(SENTENCE_INSIDE)) >= 2)


def _often(line: Column, pattern: str, most: float) -> Column:
    """True when the pattern is found more than ``most`` times a word; lines without it need no count."""
    return line.rlike(pattern) & (F.regexp_count(line, F.lit(pattern)) > most * _words(line))


def is_menu(line: Column) -> Column:
    return _often(line, SEPARATOR, MOST_SEPARATORS)


def is_symbols(line: Column) -> Column:
    return _often(line, f"[{SYMBOLS}]", MOST_SYMBOLS)


def is_stutter(line: Column) -> Column:
    return _often(line, STUTTER, MOST_STUTTERS)


def is_notice(line: Column) -> Column:
    return F.lower(line).rlike(rf"(?:\A|[^a-z])(?:{'|'.join(NOTICES)})")


def is_good_line(line: Column) -> Column:
    """True for lines that pass every rule; lines without words pass, since they lose nothing."""
    fails = ~is_prose(line) | is_menu(line) | is_symbols(line) | is_stutter(line) | is_notice(line)
    return ~line.rlike(WORD) | ~fails


def sorted_windows(words: Column) -> Column:
    """(hash, start) of every window of three words, equal ones side by side; empty if no window occurs twice."""
    n = F.size(words) - 2
    windows = F.transform(
        F.arrays_zip(F.slice(words, 1, n).alias("a"), F.slice(words, 2, n).alias("b"), F.slice(words, 3, n).alias("c")),
        lambda w: F.xxhash64(w["a"], w["b"], w["c"]),
    )

    def pairs(hashes: Column) -> Column:
        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeats, F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))))

    # Binding the hashes to a lambda's variable computes them once.
    found = F.transform(F.array(windows), pairs)[0]
    return F.when(n > 1, found)


def repeated_words(pairs: Column) -> Column:
    """How many words lie in windows that occur more than once, given the :func:`sorted_windows`."""

    def with_equal_neighbour(hashes: Column) -> Column:
        same = lambda p, i: p["hash"].eqNullSafe(F.get(hashes, i - 1)) | p["hash"].eqNullSafe(F.get(hashes, i + 1))
        return F.filter(pairs, same)

    again = F.transform(F.array(pairs["hash"]), with_equal_neighbour)[0]
    covered = F.flatten(F.transform(again["start"], lambda start: F.sequence(start, start + 2)))
    return F.coalesce(F.size(F.array_distinct(covered)), F.lit(0))


def judge(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with counts, verdicts and what is left of every text.

    Adds n_words, word_chars (characters in words), n_symbols, n_dup_lines
    (lines equal to an earlier one), n_repeat_words (words in three-word windows
    that occur twice or more; windows are compared by 64-bit hashes),
    base_failed (too short or too repetitive), kept, and cleaned_text, the good
    lines. ``documents`` is read once and keeps its rows.
    """
    added = (*COUNTS, "base_failed", "kept", "cleaned_text")
    others = [c for c in documents.columns if c not in added]
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(whole, "\n", -1)
    split = documents.select(
        *others,
        whole.alias("_text"),
        F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)).alias("_words"),
        F.filter(lines, lambda line: line.rlike(WORD)).alias("_worded"),
        F.array_join(F.filter(lines, is_good_line), "\n").alias("cleaned_text"),
    )
    counted = split.select(
        *others,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("_text", SPACES, "")).cast("long").alias("word_chars"),
        _characters_of(F.col("_text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("_worded") - F.size(F.array_distinct("_worded"))).cast("long").alias("n_dup_lines"),
        sorted_windows(F.col("_words")).alias("_windows"),
        "cleaned_text",
    )
    measured = counted.select(
        *others, *COUNTS[:-1], repeated_words(F.col("_windows")).cast("long").alias("n_repeat_words"), "cleaned_text"
    )
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    enough = _words(F.col("cleaned_text")) >= (1 - MOST_LOST) * F.col("n_words")
    return measured.select(*others, *COUNTS, failed.alias("base_failed"), (~failed & enough).alias("kept"), "cleaned_text")
