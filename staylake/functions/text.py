"""Whitespace stripping and capitalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's White_Space property under (?U)) plus the
# information separators U+001C..U+001F that Python also treats as space.
_WS = r"[\s\x{1C}-\x{1F}]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+\z"

# A title-case word starts after white space or punctuation/symbols, but
# never after an apostrophe.
_WORD_BREAK = r"(?U)(?<=[\s\x{1C}-\x{1F}]|[\p{P}\p{S}&&[^']])"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of every kind."""
    return F.regexp_replace(col, _STRIP, "")


def upper_first(col: Column) -> Column:
    """Upper-case the first character and keep the rest as it is."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.substring(col, 2, 1 << 30))


def title_case(col: Column) -> Column:
    """Title case of an already lower-cased text.

    ``mary-jane`` becomes ``Mary-Jane``, ``o'dell`` becomes ``O'dell``.
    Splitting on a zero-width look-behind keeps the delimiters; each piece
    gets its first character upper-cased.
    """
    pieces = F.split(col, _WORD_BREAK)
    return F.when(col.isNotNull(), F.array_join(F.transform(pieces, upper_first), ""))


def capitalize(col: Column) -> Column:
    """Trim, upper-case the first character and lower-case the rest."""
    s = strip_ws(col)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def nullif_empty(col: Column) -> Column:
    """Null when the text is exactly empty."""
    return F.when(col == F.lit(""), None).otherwise(col)
