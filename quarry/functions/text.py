"""Splitting rules for text lines, written as Spark column expressions.

The jobs reproduce Java's ``String.split`` semantics: empty strings before a leading
separator and between two separators are kept, while the run of empty strings at the end
is dropped. An empty input gives one empty token and an input made only of separators
gives none. Spark's ``split`` keeps trailing empty strings, so each helper drops them from
the array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters other than ASCII letters, digits and underscore, as Java's \W matches them.
NON_WORD = "[^A-Za-z0-9_]"
# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"
# Line terminators: CR LF, CR or LF.
LINE_BREAK = "\\r\\n|\\r|\\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(c: Column | str, sep_regex: str) -> Column:
    """Split like Java's ``String.split(regex)`` for a separator that matches one or more chars.

    The value is split once; the empty tokens at its end are then dropped from the array, so
    a long run of separators takes linear time.
    """
    s = _col(c)
    parts = F.split(s, sep_regex, -1)
    trailing = F.array_position(F.reverse(F.transform(parts, lambda t: t != "")), True) - 1
    kept = F.when(trailing < 0, F.lit(0)).otherwise(F.size(parts) - trailing).cast("int")
    return (
        F.when((F.length(s) == 0) | (F.element_at(parts, -1) != ""), parts)
        .when(s.isNotNull(), F.slice(parts, F.lit(1), kept))
    )


def split_lines(c: Column | str) -> Column:
    """Cut a text value into lines at CR LF, CR or LF.

    A terminator at the very end of the value starts no further line; an empty value is
    one empty line.
    """
    s = _col(c)
    parts = F.split(s, LINE_BREAK, -1)
    return F.when(
        (F.size(parts) > 1) & (F.element_at(parts, -1) == ""),
        F.slice(parts, 1, F.size(parts) - 1),
    ).otherwise(parts)


def space_tokens(c: Column | str) -> Column:
    """Tokens of one line split on the space character only (Java split semantics)."""
    return java_split(c, " ")


def word_tokens(c: Column | str) -> Column:
    """Lower-cased ASCII words of one line, split at runs of non-word characters."""
    return F.transform(java_split(c, f"{NON_WORD}+"), lambda w: F.lower(w))


def whitespace_tokens(c: Column | str) -> Column:
    """Tokens of one line split at runs of Java white space."""
    return java_split(c, f"{WHITESPACE}+")


def lines_then(c: Column | str, tokenizer) -> Column:
    """Cut a text value into lines, tokenize each line and concatenate the token arrays."""
    return F.flatten(F.transform(split_lines(c), tokenizer))


def hashtags(c: Column | str) -> Column:
    """Space-delimited tokens that start with '#', kept exactly; null text gives an empty array."""
    s = _col(c)
    return F.when(s.isNull(), F.array().cast("array<string>")).otherwise(
        F.filter(F.split(s, " ", -1), lambda t: t.startswith("#"))
    )


def java_trim(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020, as Java's ``String.trim`` does."""
    return F.regexp_replace(_col(c), "^[\\x00-\\x20]+|[\\x00-\\x20]+$", "")
