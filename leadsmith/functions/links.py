"""Link expressions: decode the base64 ``data-pjlb`` attribute and make hrefs absolute."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadsmith.functions.text import _c


def decode_pjlb(col, base_url: str) -> Column:
    """JSON attribute -> ``url`` key -> base64 -> UTF-8, prefixed by ``base_url``; any failure gives ``''``.

    Like a lenient base64 decoder, characters outside the base64 alphabet are skipped, but the
    remaining text must be correctly padded.  The attribute is parsed inside a frame whose last member is
    read back: the JSON parser stops at the end of a value, and text behind it must not pass unseen.
    """
    framed = F.try_parse_json(F.concat(F.lit('{"value":'), _c(col), F.lit(',"end":1}')))
    raw = F.when(F.try_variant_get(framed, "$.end", "int") == 1, F.try_variant_get(framed, "$.value.url", "string"))
    b64 = F.regexp_replace(raw, r"[^A-Za-z0-9+/=]", "")
    well_formed = (F.length(b64) % 4 == 0) & b64.rlike(r"^[A-Za-z0-9+/]*={0,2}$")
    decoded = F.try_validate_utf8(F.try_to_binary(b64, F.lit("base64")).cast("string"))
    ok = raw.isNotNull() & (raw != "") & well_formed & decoded.isNotNull()
    return F.when(ok, F.concat(F.lit(base_url), decoded)).otherwise(F.lit(""))


def absolutize(col, base_url: str) -> Column:
    """A leading ``/`` gets ``base_url``; a leading ``http`` is kept; anything else gives ``''``."""
    c = _c(col)
    return (
        F.when(c.startswith("/"), F.concat(F.lit(base_url), c))
        .when(c.startswith("http"), c)
        .otherwise(F.lit(""))
    )
