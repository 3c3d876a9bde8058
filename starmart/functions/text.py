"""Text cleaning expressions.

Every function maps a ``Column`` to a ``Column`` built only from JVM-side
built-ins, so cleaning stays inside whole-stage code generation (or, for the
title-case lambda, at least inside the JVM) and never round-trips through
Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a CSV export writes for "no value"; compared exactly, case included.
NULL_TOKENS: tuple[str, ...] = ("NA", "N/A", "null", "NaN", "None", "nan", "-")

# Unicode whitespace (the White_Space property): tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, Ogham
# space mark, en quad through hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic
# space. Spark's plain trim() removes only the ASCII space.
WHITESPACE_CHARS = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Blank test as a Java regular expression; (?U) makes \s the same Unicode
# whitespace set. A regex match is cheaper than trimming and comparing.
BLANK_PATTERN = r"(?U)^\s*$"
HIDDEN_CHAR_PATTERN = r"[\p{Cc}\p{Cf}]"
LETTER_RUNS_PATTERN = r"\p{L}+|\P{L}+"
# A letter right after something other than a letter or a plain space: the
# only place where per-run title case differs from Spark's initcap.
INNER_RUN_START_PATTERN = r"[^\p{L} ]\p{L}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for empty or whitespace-only text (null stays null)."""
    return _col(c).rlike(BLANK_PATTERN)


def is_null_token(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    return _col(c).isin(*tokens)


def null_if_missing(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null for empty, whitespace-only or null-token text; other text unchanged.

    The first character tells for most texts that they are neither blank nor a token.
    """
    c = _col(c)
    suspects = {"", *WHITESPACE_CHARS, *(token[:1] for token in tokens)}
    missing = F.left(c, F.lit(1)).isin(*sorted(suspects)) & (is_blank(c) | is_null_token(c, tokens))
    return F.when(~missing, c)


def null_if_empty(c: Column | str) -> Column:
    """Null for zero-length text."""
    c = _col(c)
    return F.when(F.length(c) > 0, c)


def trim_text(c: Column | str) -> Column:
    """Strip leading and trailing whitespace of any Unicode kind."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def rtrim_text(c: Column | str) -> Column:
    """Strip trailing whitespace of any Unicode kind."""
    return F.rtrim(_col(c), F.lit(WHITESPACE_CHARS))


def strip_hidden(c: Column | str) -> Column:
    """Remove control (Cc) and format (Cf) characters such as tabs' kin and zero-width spaces."""
    return F.regexp_replace(_col(c), HIDDEN_CHAR_PATTERN, "")


def title_case(c: Column | str) -> Column:
    """Capitalise the first letter of every run of letters and lower the rest.

    ``o'neil ana-maría 3m`` becomes ``O'Neil Ana-María 3M``; Spark's ``initcap``
    only restarts after a space and would give ``O'neil Ana-maría 3m``. Text
    where a letter follows anything but a letter or a space is cut into
    alternating letter and non-letter runs, each run is capitalised, and the
    runs are joined again; all other text gets the same result from the much
    cheaper ``initcap``.
    """
    c = _col(c)
    runs = F.regexp_extract_all(c, F.lit(LETTER_RUNS_PATTERN), 0)
    # initcap on a single run title-cases its first character and lowers the rest.
    cased = F.transform(runs, lambda r: F.initcap(r))
    return F.when(c.rlike(INNER_RUN_START_PATTERN), F.array_join(cased, "")).otherwise(F.initcap(c))


def map_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace whole values by their synonyms; values not in the mapping pass through."""
    c = _col(c)
    out = c
    for src, dst in mapping.items():
        out = F.when(c == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def fill_text(c: Column | str, label: str) -> Column:
    return F.coalesce(_col(c), F.lit(label))
