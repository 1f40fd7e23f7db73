"""Page-parsing jobs: one narrow pass of a Python function per page kind.

Each pass walks the HTML tree once per page and returns only raw strings and flags; every rule
applied to those strings (phone pick, link decoding, label reconciliation, name filters) is a Column
expression in the operator modules.  The ``html`` column is consumed here, so nothing downstream
ships page bodies through a shuffle.  A page that cannot be parsed gets ``parse_error`` set instead
of failing the task, and a card that cannot be parsed is dropped and counted in ``card_errors``.
"""

from __future__ import annotations

import re

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadsmith.operators import _html

# The tree walker runs in executor Python workers: ship these two modules with the task closures so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(_html)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CARD_TYPE = T.StructType([
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("card_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("raw_activity", T.StringType()),
    T.StructField("raw_address", T.StringType()),
    T.StructField("has_link", T.BooleanType()),
    T.StructField("link_has_pjlb", T.BooleanType()),
    T.StructField("link_pjlb", T.StringType()),
    T.StructField("link_href", T.StringType()),
    T.StructField("phone_arcep", T.StringType()),
    T.StructField("phone_contact", T.StringType()),
    T.StructField("phone_tel_href", T.StringType()),
    T.StructField("has_phone_button", T.BooleanType()),
    T.StructField("phone_revealed", T.StringType()),
])

LISTING_FIELDS = [
    T.StructField("html_null", T.BooleanType()),
    T.StructField("parse_error", T.StringType()),
    T.StructField("n_cards", T.IntegerType()),
    T.StructField("card_errors", T.IntegerType()),
    T.StructField("next_exists", T.BooleanType()),
    T.StructField("next_class", T.StringType()),
    T.StructField("next_aria", T.StringType()),
    T.StructField("next_pjlb", T.StringType()),
    T.StructField("cards", T.ArrayType(CARD_TYPE)),
]
LINK_FIELDS = [
    T.StructField("pjlb_attrs", T.ArrayType(T.StringType())),
    T.StructField("anchor_hrefs", T.ArrayType(T.StringType())),
]

DETAIL_FIELDS = [
    T.StructField("parse_error", T.StringType()),
    T.StructField("siret_label", T.StringType()),
    T.StructField("naf_label", T.StringType()),
    T.StructField("type_label", T.StringType()),
    T.StructField("siren_label", T.StringType()),
    T.StructField("form_label", T.StringType()),
    T.StructField("created_label", T.StringType()),
    T.StructField("other_label", T.StringType()),
]

SEARCH_FIELDS = [
    T.StructField("parse_error", T.StringType()),
    T.StructField("company_href", T.StringType()),
]

COMPANY_FIELDS = [
    T.StructField("parse_error", T.StringType()),
    T.StructField("section_texts", T.ArrayType(T.StringType())),
    T.StructField("link_texts", T.ArrayType(T.StringType())),
    T.StructField("page_text", T.StringType()),
]


# ---------------------------------------------------------------------------------------------
# Per-page tree walks (private helpers; pure Python, one call per page)

def _has_class(e, name):
    return name in e.cls


def _card(li, pos):
    """Raw fields of one card from a single document-order walk of its subtree.

    Each field takes the first element matching its selector, exactly as a separate search per
    selector would, but the card is walked once.
    """
    name_el = act = addr = denom_link = pros_link = arcep = contact = tel = button = shown = None
    for e in li.iter():
        cls, tag = e.cls, e.tag
        if name_el is None and (tag == "h3" or "bi-denomination" in cls):
            name_el = e
        if act is None and "bi-activity-unit" in cls:
            act = e
        if addr is None and "bi-address" in cls:
            addr = e
        if tag == "a":
            href = e.get("href", "")
            if denom_link is None and "bi-denomination" in cls:
                denom_link = e
            if pros_link is None and "/pros/" in href:
                pros_link = e
            if tel is None and href.startswith("tel:"):
                tel = e
        if arcep is None and "num-arcep" in cls and any("bi-fantomas" in a.cls for a in e.ancestors()):
            arcep = e
        if contact is None and "number-contact" in cls:
            contact = e
        raw_cls = e.get("class", "")
        if button is None and tag == "button" and ("tel" in raw_cls or "phone" in raw_cls):
            button = e
        if shown is None and ("number-contact" in cls or "numero" in raw_cls):
            shown = e
    link = denom_link if denom_link is not None else pros_link
    revealed = None
    if button is not None and shown is not None:
        revealed = shown.get("href") or shown.text()
    return {
        "card_pos": pos,
        "card_id": li.get("id"),
        "name": name_el.text() if name_el is not None else "",
        "raw_activity": act.text() if act is not None else None,
        "raw_address": addr.text() if addr is not None else None,
        "has_link": link is not None,
        "link_has_pjlb": link is not None and "data-pjlb" in link.attrs,
        "link_pjlb": link.get("data-pjlb") if link is not None else None,
        "link_href": link.get("href", "") if link is not None else None,
        "phone_arcep": arcep.text() if arcep is not None else None,
        "phone_contact": contact.text() if contact is not None else None,
        "phone_tel_href": tel.get("href") if tel is not None else None,
        "has_phone_button": button is not None,
        "phone_revealed": revealed,
    }


def _listing(html, with_links):
    out = {"html_null": html is None, "parse_error": None, "n_cards": None, "card_errors": None,
           "next_exists": None, "next_class": None, "next_aria": None, "next_pjlb": None, "cards": None}
    if with_links:
        out["pjlb_attrs"] = None
        out["anchor_hrefs"] = None
    if html is None:
        return out
    try:
        root = _html.parse(html)
        elements = list(root.iter())
    except Exception as exc:  # a page that cannot be parsed ends its unit, it does not fail the job
        out["parse_error"] = type(exc).__name__
        return out
    lis = [e for e in elements if e.tag == "li" and "bi" in e.cls]
    cards, errors = [], 0
    for pos, li in enumerate(lis):
        try:
            cards.append(_card(li, pos))
        except Exception:
            errors += 1
    nxt = next((e for e in elements if e.get("id") == "pagination-next"), None)
    out.update(n_cards=len(lis), card_errors=errors, cards=cards, next_exists=nxt is not None)
    if nxt is not None:
        out.update(next_class=nxt.get("class"), next_aria=nxt.get("aria-disabled"), next_pjlb=nxt.get("data-pjlb"))
    if with_links:
        out["pjlb_attrs"] = [e.attrs["data-pjlb"] for e in elements if "data-pjlb" in e.attrs]
        out["anchor_hrefs"] = [e.attrs["href"] for e in elements if e.tag == "a" and "href" in e.attrs]
    return out


_DETAIL_LABELS = (
    ("info-etablissement", (("SIRET", "siret_label", False), ("NAF", "naf_label", False),
                            ("Typologie", "type_label", False))),
    ("info-entreprise", (("SIREN", "siren_label", False), ("Forme juridique", "form_label", False),
                         ("Création", "created_label", False), ("Autres dénominations", "other_label", True))),
)


def _detail(html):
    out = {k.name: None for k in DETAIL_FIELDS}
    if html is None:
        return out
    try:
        root = _html.parse(html)
        for dl_class, labels in _DETAIL_LABELS:
            dl = root.first(lambda e: e.tag == "dl" and dl_class in e.cls)
            if dl is None:
                continue
            for label, key, prefer_value in labels:
                dt = dl.first(lambda e: e.tag == "dt" and label in str(e.sole_string()))
                if dt is None:
                    continue
                siblings = dt.parent.children
                dd = next((s for s in siblings[siblings.index(dt) + 1:]
                           if isinstance(s, _html.Element) and s.tag == "dd"), None)
                if dd is None:
                    continue
                strong = None
                if prefer_value:
                    strong = dd.first(lambda e: e.tag == "strong" and "value" in e.cls)
                if strong is None:
                    strong = dd.first(lambda e: e.tag == "strong")
                if strong is not None:
                    out[key] = strong.text()
    except Exception as exc:
        out = {k.name: None for k in DETAIL_FIELDS}
        out["parse_error"] = type(exc).__name__
    return out


def _search(html):
    out = {"parse_error": None, "company_href": None}
    if html is None:
        return out
    try:
        root = _html.parse(html)
        a = root.first(lambda e: e.tag == "a" and "/entreprise/" in e.get("href", ""))
        out["company_href"] = a.get("href") if a is not None else None
    except Exception as exc:
        out["parse_error"] = type(exc).__name__
    return out


_HEADING = re.compile(r"Dirigeant|Beneficiaire|Representant", re.IGNORECASE)
_NAME_CLASS = re.compile(r"nom|name|dirigeant|personne", re.IGNORECASE)
_PERSON_HREF = re.compile(r"/dirigeant/|/personne/", re.IGNORECASE)


def _company(html):
    out = {"parse_error": None, "section_texts": None, "link_texts": None, "page_text": None}
    if html is None:
        return out
    try:
        root = _html.parse(html)
        elements = list(root.iter())
        sections = []
        for h in elements:
            if h.tag not in ("h2", "h3", "h4"):
                continue
            s = h.sole_string()
            if s is None or not _HEADING.search(s):
                continue
            parent = next((a for a in h.ancestors() if a.tag in ("div", "section")), None)
            if parent is None:
                continue
            for e in parent.iter():
                if e.tag in ("a", "span", "div") and _NAME_CLASS.search(e.get("class", "")):
                    sections.append(e.text())
        links = [e.text() for e in elements if e.tag == "a" and _PERSON_HREF.search(e.get("href", ""))]
        out.update(section_texts=sections, link_texts=links, page_text=root.raw_text())
    except Exception as exc:
        out["parse_error"] = type(exc).__name__
    return out


# ---------------------------------------------------------------------------------------------
# One pass over a page table

def _map_pages(df: DataFrame, fields, page_fn) -> DataFrame:
    """Replace ``html`` by the parsed ``fields``; every other input column passes through.

    Spark hands a plain Python function a hundred pages at a time, where an Arrow batch holds thousands, so the
    memory of a task does not grow with the table.  The function is declared nondeterministic because Spark then
    calls it once per page, also where later filters use what it returns.
    """
    parsed = F.udf(page_fn, T.StructType(list(fields)), useArrow=False).asNondeterministic()
    keep = [name for name in df.columns if name != "html"]
    return df.select(*keep, parsed("html").alias("_parsed")).select(*keep, "_parsed.*")


def parse_listing_pages(pages: DataFrame, with_links: bool = False) -> DataFrame:
    """Listing pages -> one row per capture with card structs and next-link attributes."""
    fields = LISTING_FIELDS + (LINK_FIELDS if with_links else [])
    return _map_pages(pages, fields, lambda h: _listing(h, with_links))


def parse_detail_pages(pages: DataFrame) -> DataFrame:
    """Detail pages -> labelled values of the two definition lists (null when absent)."""
    return _map_pages(pages, DETAIL_FIELDS, _detail)


def parse_search_pages(pages: DataFrame) -> DataFrame:
    """Registry search captures -> the first anchor href pointing at a company page."""
    return _map_pages(pages, SEARCH_FIELDS, _search)


def parse_company_pages(pages: DataFrame) -> DataFrame:
    """Company pages -> raw officer candidates of headed sections and person links, and page text."""
    return _map_pages(pages, COMPANY_FIELDS, _company)
