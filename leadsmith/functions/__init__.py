"""Column expressions: pure JVM-side functions of existing columns, usable in any select."""

from leadsmith.functions.text import ustrip, slugify, scrub_name, word_count, collapse_spaces
from leadsmith.functions.phones import normalize_phone, phone_in_text
from leadsmith.functions.names import strip_boilerplate, is_person_name, pick_officer
from leadsmith.functions.links import decode_pjlb, absolutize
from leadsmith.functions.addresses import split_address, derive_department

__all__ = [
    "ustrip", "slugify", "scrub_name", "word_count", "collapse_spaces",
    "normalize_phone", "phone_in_text",
    "strip_boilerplate", "is_person_name", "pick_officer",
    "decode_pjlb", "absolutize",
    "split_address", "derive_department",
]
