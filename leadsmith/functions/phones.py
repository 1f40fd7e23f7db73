"""Phone expressions: find the number in free text and normalise it to French national digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadsmith.functions.text import _c, ustrip

# First run that looks like a phone number inside free text such as "Tél : 04 65 71 00 01".
PHONE_IN_TEXT = r"(?U)(\+?\d[\d\s\-.()]+)"
# A phone number shown inside a contact block: a digit, 6 to 14 digits/spaces/dots/dashes, a digit.
PHONE_IN_CONTACT = r"(?U)(\d[\d\s.\-]{6,14}\d)"


def phone_in_text(col) -> Column:
    """The first phone-looking run of the stripped text, or the whole stripped text when none."""
    s = F.coalesce(ustrip(col), F.lit(""))
    m = F.regexp_extract(s, PHONE_IN_TEXT, 1)
    return F.when(m != "", m).otherwise(s)


def normalize_phone(col, extract: bool = True) -> Column:
    """Digits of the phone with ``+33``/``0033`` turned into ``0``; ``''`` when fewer than 8 digits.

    With ``extract`` the number is first located in the text; there is no upper length limit, so
    two numbers in one run are kept together, and ``+33 (0)4…`` keeps its extra zero.
    """
    s = phone_in_text(col) if extract else F.coalesce(_c(col), F.lit(""))
    kept = F.regexp_replace(s, r"(?U)[^\d+]", "")
    kept = F.regexp_replace(kept, r"^(?:\+33|0033)", "0")
    digits = F.regexp_replace(kept, r"(?U)\D", "")
    return F.when(F.length(digits) >= 8, digits).otherwise(F.lit(""))
