"""Address expressions: split a card address into street, postcode and city."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadsmith.functions.text import _c, ustrip

# A postcode: exactly five digits standing alone between word boundaries.
POSTCODE = r"(?U)\b(\d{5})\b"


def split_address(col) -> Column:
    """Struct ``(street, postcode, city)``.

    ``Voir le plan`` is removed and the text stripped.  The postcode is the first standalone run of
    five digits; the text is split on that substring wherever it occurs, street is piece one and city
    piece two (later pieces are lost).  Without a postcode the whole text is the street.
    """
    a = ustrip(F.replace(F.coalesce(_c(col), F.lit("")), F.lit("Voir le plan"), F.lit("")))
    pc = F.regexp_extract(a, POSTCODE, 1)
    has = pc != ""
    street = F.when(has, ustrip(F.split_part(a, pc, F.lit(1)))).otherwise(a)
    city = F.when(has, ustrip(F.split_part(a, pc, F.lit(2)))).otherwise(F.lit(""))
    return F.struct(street.alias("street"), pc.alias("postcode"), city.alias("city"))


def derive_department(postcode, searched_dept) -> Column:
    """First two postcode characters, else the searched department."""
    pc = F.coalesce(_c(postcode), F.lit(""))
    return F.when(pc != "", F.substring(pc, 1, 2)).otherwise(_c(searched_dept))
