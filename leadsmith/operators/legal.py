"""Detail-page jobs: identifier scan, labelled legal fields, and the legal enrichment join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.functions import ustrip
from leadsmith.operators.parsing import parse_detail_pages
from leadsmith.profile import LEGAL_FIELDS

# Standalone runs of exactly 14 or 9 ASCII digits: no letter, digit or underscore on either side.  The digits come
# first, so that the character before them is looked up only where they stand, not everywhere in the page.
TOKEN14 = r"[0-9]{14}(?<![\p{L}\p{N}_][0-9]{14})(?![\p{L}\p{N}_])"
TOKEN9 = r"[0-9]{9}(?<![\p{L}\p{N}_][0-9]{9})(?![\p{L}\p{N}_])"


def scan_identifiers(detail_pages: DataFrame) -> DataFrame:
    """Every 14- and 9-digit token of the raw html (scripts and attributes included), and the first."""
    html = F.coalesce(F.col("html"), F.lit(""))
    return detail_pages.select(
        "url", "fetched_at",
        F.regexp_extract_all(html, F.lit(TOKEN14), 0).alias("tokens14"),
        F.regexp_extract_all(html, F.lit(TOKEN9), 0).alias("tokens9"),
    ).withColumns({
        "first14": F.coalesce(F.get("tokens14", 0), F.lit("")),
        "first9": F.coalesce(F.get("tokens9", 0), F.lit("")),
    })


def extract_legal_fields(detail_pages: DataFrame) -> DataFrame:
    """Seven legal values per capture: labelled values reconciled with the scanned identifiers.

    A labelled value that exists overrides the scanned token even when empty; a SIREN without SIRET
    takes the first scanned 14-digit token that starts with it; all values are stripped and an
    absent value is ``''``.  The scan runs JVM-side on the raw html in the same stage as the parse.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    scanned = detail_pages.select(
        "url", "fetched_at", "html",
        F.regexp_extract_all(html, F.lit(TOKEN14), 0).alias("tokens14"),
        F.regexp_extract_all(html, F.lit(TOKEN9), 0).alias("tokens9"),
    )
    p = parse_detail_pages(scanned)
    siret0 = F.coalesce(F.col("siret_label"), F.get("tokens14", 0), F.lit(""))
    siren = F.coalesce(F.col("siren_label"), F.get("tokens9", 0), F.lit(""))
    by_prefix = F.get(F.filter("tokens14", lambda t: t.startswith(siren)), 0)
    siret = F.when((siren != "") & (siret0 == ""), F.coalesce(by_prefix, F.lit(""))).otherwise(siret0)
    values = {
        "siret": siret, "naf_code": F.col("naf_label"), "establishment_type": F.col("type_label"),
        "siren": siren, "legal_form": F.col("form_label"), "created_text": F.col("created_label"),
        "other_names": F.col("other_label"),
    }
    return p.select("url", "fetched_at", *[F.coalesce(ustrip(v), F.lit("")).alias(k) for k, v in values.items()])


def latest_legal(legal: DataFrame) -> DataFrame:
    """One row per stripped url: the fields of its latest capture (partially aggregated ``max_by``)."""
    key = ustrip("url").alias("url_key")
    best = F.max_by(F.struct(*LEGAL_FIELDS), F.col("fetched_at")).alias("v")
    return legal.groupBy(key).agg(best).select("url_key", "v.*")


def join_key(col, *salt_cols) -> "F.Column":
    """Join key that is the value itself, or a unique never-matching key when the value is empty.

    Rows without a key are spread over the shuffle by their own columns instead of all hashing to the
    partition of the empty (or null) key.
    """
    v = F.coalesce(col, F.lit(""))
    return F.when(v != "", v).otherwise(F.concat_ws("\u0000", F.lit(""), *salt_cols))


def legal_enrichment(leads: DataFrame, latest: DataFrame, salt=("dept", "sector_slug", "page_no", "card_pos")) -> DataFrame:
    """Add the seven legal columns to lead rows by their stripped ``detail_url``; row count unchanged."""
    keyed = leads.withColumn("_k", join_key(ustrip("detail_url"), *salt))
    out = keyed.join(latest.withColumnRenamed("url_key", "_k"), "_k", "left").drop("_k")
    return out.fillna("", subset=list(LEGAL_FIELDS))
