"""Text expressions: normalisation, word counts, analyser tokens, n-grams, removal.

All functions return Spark Column expressions, so they run inside whole-stage
codegen on the executors. Java's ``\\w``, ``\\s`` and ``\\d`` are ASCII-only,
so the character classes are spelt with Unicode properties to keep letters of
every script.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything before and including the first line feed (a dateline, byline or headline).
FIRST_LINE = r"^[^\n]*\n"
# Left and right single curly quotes and the backtick become an ASCII apostrophe.
APOSTROPHES = "[‘’`]"
# Decimal digits and anything that is not a letter, a number, an underscore or an apostrophe.
SEPARATORS = r"[^\p{L}\p{Nl}\p{No}_']+"
# Analyser tokens: maximal runs of two or more letters, numbers or underscores.
ANALYSER_TOKEN = r"[\p{L}\p{N}_]{2,}"
WORD_CHAR = r"\p{L}\p{N}_"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Normalise a text for word statistics; never null ('' for null)."""
    x = F.coalesce(_col(c), F.lit(""))
    x = F.regexp_replace(x, FIRST_LINE, "")
    x = F.lower(x)
    x = F.regexp_replace(x, APOSTROPHES, "'")
    return F.trim(F.regexp_replace(x, SEPARATORS, " "))


def collapse_spaces(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, " {2,}", " "))


def words(clean: str | Column) -> Column:
    """Space-separated pieces of a cleaned text; empty text gives an empty array.

    A cleaned text has no leading, trailing or repeated spaces, so the only
    empty piece is the one ``split`` returns for the empty text.
    """
    return F.array_remove(F.split(_col(clean), " "), "")


def word_count(clean: str | Column) -> Column:
    """Number of space-separated tokens of a cleaned text (0 for '')."""
    return F.size(words(clean))


def analyser_tokens(clean: str | Column) -> Column:
    """Vectoriser tokens of a cleaned text, in order."""
    return F.regexp_extract_all(_col(clean), F.lit(ANALYSER_TOKEN), 0)


def without_words(tokens: str | Column, stop: Iterable[str]) -> Column:
    """Drop every element equal to one of ``stop`` (a small literal list).

    ``isin`` looks a token up in a hash set, so its cost does not depend on the length of the list.
    """
    stop = list(stop)
    if not stop:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(stop))


def bigrams(tokens: str | Column) -> Column:
    """Adjacent pairs joined by one space; empty for fewer than two tokens.

    Pass a column reference: the array is zipped with itself shifted by one, so
    each input array is read a fixed number of times, never once per element.
    """
    t = _col(tokens)
    m = F.greatest(F.size(t) - 1, F.lit(0))
    return F.zip_with(F.slice(t, 1, m), F.slice(t, 2, m), lambda a, b: F.concat_ws(" ", a, b))


def ngrams(tokens: str | Column, ngram: str) -> Column:
    """Terms for an n-gram range: '1-1' unigrams, '1-2' unigrams then bigrams."""
    if ngram == "1-1":
        return _col(tokens)
    if ngram == "1-2":
        return F.concat(_col(tokens), bigrams(tokens))
    raise ValueError(f"unknown n-gram range {ngram!r}")


def _regex_quote(term: str) -> str:
    out = []
    for ch in term:
        out.append("\\" + ch if not (ch.isalnum() or ch == "_" or ch == " ") else ch)
    return "".join(out)


def whole_word_pattern(terms: Iterable[str]) -> str | None:
    """Regex matching any term as whole words (no letter, number or _ on either side)."""
    alts = sorted({t for t in terms if t}, key=lambda t: (-len(t), t))
    if not alts:
        return None
    body = "|".join(_regex_quote(t) for t in alts)
    return f"(?<![{WORD_CHAR}])(?:{body})(?![{WORD_CHAR}])"


def remove_words(clean: str | Column, terms: Iterable[str]) -> Column:
    """Replace whole-word occurrences of the terms by a space, then collapse spaces."""
    pattern = whole_word_pattern(terms)
    x = _col(clean)
    if pattern is None:
        return x
    return collapse_spaces(F.regexp_replace(x, pattern, " "))


def literal_pattern(term: str) -> str:
    """Regex that matches ``term`` literally."""
    return r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E"
