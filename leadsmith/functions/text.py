"""Whitespace, slug and name-scrubbing expressions.

Spark's ``trim`` only removes ASCII spaces, so stripping uses a Unicode-aware regex: a "strip" here
removes every Unicode whitespace character (including no-break spaces, tabs and newlines) at both
ends, plus the information separators U+001C..U+001F that Python also treats as whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ustrip(col) -> Column:
    """Remove Unicode whitespace at both ends; null stays null."""
    return F.regexp_replace(_c(col), _STRIP, "")


def collapse_spaces(col) -> Column:
    """Turn every run of Unicode whitespace into one plain space."""
    return F.regexp_replace(_c(col), rf"(?U){_WS}+", " ")


def word_count(col) -> Column:
    """Number of whitespace-separated words, as ``len(text.split())`` counts them."""
    parts = F.split(ustrip(col), rf"(?U){_WS}+")
    return F.size(F.filter(parts, lambda w: w != ""))


def slugify(col) -> Column:
    """Sector text to unit slug: lower-case, runs of non letters/digits become ``_``, edges trimmed.

    An empty result becomes ``secteur``; accents are kept (``Café `` gives ``café``).
    """
    s = F.lower(ustrip(col))
    s = F.regexp_replace(s, r"[^\p{L}\p{N}]+", "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.when(s == "", F.lit("secteur")).otherwise(s)


def scrub_name(col) -> Column:
    """Officer-name scrub: collapse whitespace, drop all but letters, digits, ``_``, ``-`` and space, strip.

    Double spaces can remain (``Hugo & Remi`` gives ``Hugo  Remi``) and the result can be empty.
    """
    s = collapse_spaces(col)
    s = F.regexp_replace(s, r"[^\p{L}\p{N}_ \-]", "")
    return ustrip(s)
