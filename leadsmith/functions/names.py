"""Officer-field expressions: boilerplate removal, the person-name test and the pick of one name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadsmith.profile import DEFAULT_PROFILE, NAME_LOWER, NAME_UPPER
from leadsmith.functions.text import _c, ustrip

# One name word: an accepted capital, then letters, apostrophes and hyphens with at least one letter.
_WORD = rf"[{NAME_UPPER}]['\-]*[{NAME_LOWER}{NAME_UPPER}][{NAME_LOWER}{NAME_UPPER}'\-]*"
# A whole name: two or more such words separated by plain spaces.
PERSON_NAME = rf"\A{_WORD}(?: +{_WORD})+\z"


def _quote(text: str) -> str:
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def strip_boilerplate(col, phrases=DEFAULT_PROFILE.boilerplate) -> Column:
    """Delete each phrase, in order, ignoring case; nothing else changes."""
    out = _c(col)
    for phrase in phrases:
        out = F.regexp_replace(out, "(?iu)" + _quote(phrase), "")
    return out


def is_person_name(col, excluded=DEFAULT_PROFILE.excluded_words) -> Column:
    """True when the text, as is, looks like a person's name.

    5 to 60 characters, two or more words of an accepted capital followed by letters, apostrophes or
    hyphens, single plain spaces or runs of them between words, and no word (lower-cased) in the
    excluded list.  Particles such as ``de`` and letters such as ``ñ`` fail.
    """
    c = _c(col)
    words = F.split(F.lower(c), " ")
    bad = F.arrays_overlap(words, F.array(*[F.lit(w) for w in excluded]))
    return (
        c.isNotNull()
        & F.length(c).between(5, 60)
        & c.rlike(PERSON_NAME)
        & ~F.coalesce(bad, F.lit(False))
    )


def pick_officer(col, phrases=DEFAULT_PROFILE.boilerplate, excluded=DEFAULT_PROFILE.excluded_words) -> Column:
    """Reduce an officer field to its first valid person name, with space runs collapsed, else ``''``."""
    s = strip_boilerplate(ustrip(F.coalesce(_c(col), F.lit(""))), phrases)
    pieces = F.transform(F.split(s, r"[;\n]"), lambda p: ustrip(p))
    valid = F.filter(pieces, lambda p: is_person_name(p, excluded))
    first = F.get(valid, 0)
    return F.coalesce(F.regexp_replace(first, r"(?U)\s+", " "), F.lit(""))
