"""Splitting text into lines and words with built-in (JVM) expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: space, tab, carriage return, line feed.
WORD_SEPARATORS = r"[ \t\r\n]+"

# Line ends: CRLF (one end), a lone CR, or a lone LF.
LINE_END = r"\r\n|\r|\n"


def lines_of(text: Column) -> Column:
    """Array of the lines of ``text``, without their line ends.

    Text after the last line end is a line only when it is not empty, so
    ``"a\\nb\\n"`` has two lines and ``""`` has none. Everything else in a
    line (spaces, tabs, case, a byte-order mark) is kept.
    """
    parts = F.split(text, LINE_END, -1)
    return F.when(
        F.element_at(parts, -1) == F.lit(""), F.slice(parts, F.lit(1), F.size(parts) - 1)
    ).otherwise(parts)


def words_of(text: Column) -> Column:
    """Array of the words of ``text``: maximal runs of non-separator characters.

    The split leaves an empty first or last element when the text starts or
    ends with a separator; ``filter`` drops them inside the same expression.
    """
    return F.filter(F.split(text, WORD_SEPARATORS, -1), lambda w: w != F.lit(""))


def blank(text: Column) -> Column:
    """True when ``text`` is empty or holds white space only."""
    return text.rlike(r"^\s*$")
