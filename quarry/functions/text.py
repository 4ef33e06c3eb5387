"""String column helpers with Python-compatible white-space and line semantics.

Spark's ``trim`` removes only spaces and Java's ``\\s`` is ASCII-only, while
the text rules of this library follow Python's ``str.strip``/``str.split``/
``str.splitlines``.  Everything here is a native column expression, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python treats as white space (str.isspace), in code-point order.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regex character class.
WS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# Line boundaries of Python's str.splitlines, as a Java regex.
LINE_BREAK = "\\r\\n|[\\n\\r\\x0B\\f\\x1C\\x1D\\x1E\\x{85}\\x{2028}\\x{2029}]"


def col_or_name(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """``str.strip()``: remove white space from both ends."""
    return F.btrim(col_or_name(c), F.lit(WS_CHARS))


def urstrip(c) -> Column:
    """``str.rstrip()``."""
    return F.rtrim(col_or_name(c), F.lit(WS_CHARS))


def ulstrip(c) -> Column:
    """``str.lstrip()``."""
    return F.ltrim(col_or_name(c), F.lit(WS_CHARS))


def collapse_ws(c) -> Column:
    """Turn every run of white space into one space."""
    return F.regexp_replace(col_or_name(c), WS + "+", " ")


def squash(c) -> Column:
    """``" ".join(s.split())``: collapse white-space runs and strip."""
    return ustrip(collapse_ws(c))


def words(c) -> Column:
    """``s.split()``: words separated by white-space runs, no empty words."""
    s = ustrip(c)
    return F.when(s == "", F.array().cast("array<string>")).otherwise(F.split(s, WS + "+"))


def splitlines(c) -> Column:
    """``s.splitlines()``: lines without their breaks, no empty line after a final break."""
    s = col_or_name(c)
    parts = F.split(s, LINE_BREAK)
    n = F.size(parts)
    trimmed = F.when(
        (n > 0) & (F.try_element_at(parts, F.lit(-1)) == ""), F.slice(parts, 1, F.greatest(n - 1, F.lit(0)))
    ).otherwise(parts)
    return F.when(F.coalesce(s, F.lit("")) == "", F.array().cast("array<string>")).otherwise(trimmed)


def null_as_empty(c) -> Column:
    return F.coalesce(col_or_name(c), F.lit(""))


def space_before_punct_removed(c) -> Column:
    """Remove white space directly before , . ! ? ; :"""
    return F.regexp_replace(col_or_name(c), WS + "+([,.!?;:])", "$1")


def sentence_per_line(c) -> Column:
    """Replace white space after . ! ? or the Devanagari danda with one newline."""
    return F.regexp_replace(col_or_name(c), "([.!?\\x{0964}])" + WS + "+", "$1\n")


def utf8_lenient(c) -> Column:
    """Decode binary as UTF-8, dropping invalid bytes (Python's ``errors="ignore"``).

    Valid content is taken as is, so a genuine U+FFFD survives; otherwise
    ``make_valid_utf8`` marks each bad sequence with U+FFFD, which is removed.
    """
    s = col_or_name(c).cast("string")
    return F.when(F.is_valid_utf8(s), s).otherwise(
        F.regexp_replace(F.make_valid_utf8(s), "\\x{FFFD}", "")
    )
