"""Registry jobs: company URL resolution, officer extraction and the officer enrichment join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.functions import is_person_name, scrub_name, strip_boilerplate, ustrip, word_count, pick_officer
from leadsmith.operators.legal import join_key
from leadsmith.operators.parsing import parse_company_pages, parse_search_pages
from leadsmith.profile import DEFAULT_PROFILE, NAME_LOWER, NAME_UPPER, SiteProfile

# Fallback officer pattern over the page text: an upper-case word, whitespace, a word of letters.
TEXT_NAME = rf"(?U)\b([{NAME_UPPER}]{{2,}}\s+[{NAME_UPPER}{NAME_LOWER}]{{2,}})\b"


def resolve_company_url(search_pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per search capture: the landing URL when it is a company page, else the first company link.

    A capture that landed on a company page needs no parse: its html is not handed to the parser.
    """
    landed = F.col("final_url").contains("/entreprise/")
    src = search_pages.select("lookup_key", "final_url", "fetched_at",
                              F.when(~landed, F.col("html")).alias("html"))
    p = parse_search_pages(src)
    href = F.col("company_href")
    url = (F.when(F.col("final_url").contains("/entreprise/"), F.col("final_url"))
           .when(href.startswith("/"), F.concat(F.lit(profile.registry_base), href))
           .when(href.isNotNull(), href)
           .otherwise(F.lit("")))
    return p.select("lookup_key", "fetched_at", url.alias("company_url"))


def officer_candidates(company_pages: DataFrame) -> DataFrame:
    """Per company page, the candidate lists of the three sources after their own filters.

    ``from_sections``: texts of name elements under officer headings with 2+ words, under 100
    characters and an upper-case letter.  ``from_links``: texts of person links with 2+ words and
    under 100 characters.  ``from_text``: only when both are empty, the first five upper-case-word
    matches of the page text, minus repeats and those of 50 or more characters.
    """
    p = parse_company_pages(company_pages.select("url", "fetched_at", "html"))

    def base_ok(x: Column) -> Column:
        return (x != "") & (word_count(x) >= 2) & (F.length(x) < 100)

    sections = F.filter(F.coalesce("section_texts", F.array()), lambda x: base_ok(x) & x.rlike(r"\p{IsUppercase}"))
    links = F.filter(F.coalesce("link_texts", F.array()), base_ok)
    found = F.slice(F.regexp_extract_all(F.coalesce("page_text", F.lit("")), F.lit(TEXT_NAME), 1), 1, 5)
    text = F.filter(F.array_distinct(found), lambda x: F.length(x) < 50)
    return p.select("url", "fetched_at", sections.alias("from_sections"), links.alias("from_links"), text.alias("_text")) \
        .withColumn("from_text", F.when((F.size("from_sections") + F.size("from_links")) == 0, F.col("_text"))
                    .otherwise(F.array().cast("array<string>"))).drop("_text")


def merge_officers(candidates: DataFrame) -> DataFrame:
    """Scrub every candidate, drop repeats keeping the first, and join with `` ; ``."""
    allc = F.concat("from_sections", "from_links", "from_text")
    officers = F.array_distinct(F.transform(allc, lambda x: scrub_name(x)))
    return candidates.select("url", "fetched_at", officers.alias("officers")) \
        .withColumn("officer_text", F.array_join("officers", " ; "))


def extract_officers(company_pages: DataFrame) -> DataFrame:
    return merge_officers(officer_candidates(company_pages)).select("url", "officers", "officer_text")


def officer_sources(company_pages: DataFrame) -> DataFrame:
    c = officer_candidates(company_pages)
    return c.select("url", F.size("from_sections").alias("from_sections"), F.size("from_links").alias("from_links"),
                    F.size("from_text").alias("from_text"))


def scrub_names(company_pages: DataFrame) -> DataFrame:
    """One row per raw candidate (sections, then links, then text; before repeats are removed)."""
    c = officer_candidates(company_pages)
    allc = F.concat("from_sections", "from_links", "from_text")
    return c.select("url", F.posexplode(allc).alias("pos", "raw")).withColumn("scrubbed", scrub_name("raw"))


def flag_person_names(officers: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    return officers.select("url", F.posexplode("officers").alias("pos", "name")) \
        .withColumn("is_person", is_person_name("name", profile.excluded_words))


def strip_boilerplate_job(officers: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    return officers.select("url", strip_boilerplate("officer_text", profile.boilerplate).alias("cleaned"))


def pick_officer_job(officers: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    return officers.select("url", pick_officer("officer_text", profile.boilerplate, profile.excluded_words)
                           .alias("officer"))


def lookup_key(siren, siret) -> Column:
    """SIREN when non-empty else SIRET, stripped, spaces removed; ``''`` unless all ASCII digits.

    A non-empty but malformed SIREN does not fall back to the SIRET.
    """
    siren, siret = ustrip(F.coalesce(siren, F.lit(""))), ustrip(F.coalesce(siret, F.lit("")))
    cand = F.replace(F.when(siren != "", siren).otherwise(siret), F.lit(" "), F.lit(""))
    return F.when(cand.rlike(r"^[0-9]+$"), cand).otherwise(F.lit(""))


def derive_lookup_keys(legal: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    key = lookup_key(F.col("siren"), F.col("siret"))
    return legal.select("url", "fetched_at", key.alias("lookup_key")).withColumn(
        "search_url", F.when(F.col("lookup_key") != "", F.concat(F.lit(profile.search_prefix), "lookup_key"))
        .otherwise(F.lit("")))


def latest_company_urls(resolved: DataFrame) -> DataFrame:
    """Per lookup key: the company URL of its latest search capture (partially aggregated ``max_by``)."""
    return resolved.groupBy("lookup_key").agg(F.max_by("company_url", "fetched_at").alias("company_url"))


def attach_officers(company_urls: DataFrame, merged: DataFrame) -> DataFrame:
    """Add to each ``(lookup_key, company_url)`` the merged officer list of the company page with that url.

    Company pages are unique per url, so the join cannot fan out; keys without a url get a unique,
    never-matching join key instead of piling up on the empty one.
    """
    officers = merged.select(F.col("url").alias("_k"), F.col("officer_text").alias("officer"))
    keyed = company_urls.withColumn("_k", join_key(F.col("company_url"), F.col("lookup_key")))
    return keyed.join(officers, "_k", "left").select(
        "lookup_key", "company_url", F.coalesce("officer", F.lit("")).alias("officer"))


def lookup_officers(search_pages: DataFrame, company_pages: DataFrame,
                    profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per lookup key: the company URL of its latest search capture and that page's officer list."""
    return attach_officers(latest_company_urls(resolve_company_url(search_pages, profile)), extract_officers(company_pages))


def officer_enrichment(leads: DataFrame, lookups: DataFrame,
                       salt=("dept", "sector_slug", "page_no", "card_pos")) -> DataFrame:
    """Add ``lookup_key``, ``company_url`` and the joined ``officer`` list; row count unchanged."""
    keyed = leads.withColumn("lookup_key", lookup_key(F.col("siren"), F.col("siret"))) \
        .withColumn("_k", join_key(F.col("lookup_key"), *salt))
    right = lookups.withColumnRenamed("lookup_key", "_k")
    out = keyed.join(right, "_k", "left").drop("_k")
    return out.fillna("", subset=["company_url", "officer"])
