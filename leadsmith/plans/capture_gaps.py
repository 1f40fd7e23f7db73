"""What is left to capture: pages that were never captured, and finished units with newer pages.

Both reports follow the same links.  A card leads to its detail page, that page's identifiers lead to a
registry search, and the search leads to a company page.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.functions import ustrip
from leadsmith.operators import ledger, listings, officers
from leadsmith.plans.build import UNIT, Captures, listing_stage
from leadsmith.plans.parsed import parse
from leadsmith.profile import DEFAULT_PROFILE, SiteProfile
from leadsmith.session import WorkTables

UNFINISHED = ("failed_load", "gap", "end")  # reasons that leave a unit's next results page to be captured


def linked_pages(c: Captures, profile: SiteProfile = DEFAULT_PROFILE) -> dict[str, DataFrame]:
    """Per kind of page, in the order links lead to them: one row per captured page.

    ``next_key`` is the page that the latest capture leads to (empty or null when it names none) and
    ``fetched_at`` the time of that capture.  Parsed pages are written once, as narrow rows.
    """
    work = WorkTables(c.detail.sparkSession, "linked-pages")

    def latest(captures: DataFrame, key, next_key) -> DataFrame:
        return captures.groupBy(key.alias("page_key")).agg(
            F.max_by(next_key, "fetched_at").alias("next_key"), F.max("fetched_at").alias("fetched_at"))

    keys = officers.derive_lookup_keys(parse(c.detail, "detail"), profile)
    companies = parse(c.search, "search", profile)
    return {
        "detail": work.write(latest(keys, ustrip("url"), F.col("lookup_key")), "detail"),
        "search": work.write(latest(companies, F.col("lookup_key"), F.col("company_url")), "search"),
        "company": latest(c.company, F.col("url"), F.lit("")),
    }


def _card_links(reach: DataFrame, profile: SiteProfile) -> DataFrame:
    """The detail page of every card on the given pages, with the card's unit."""
    url = listings.card_detail_link(F.col("card"), profile)["detail_url"]
    return listings.explode_cards(reach, keep=UNIT).select(*UNIT, ustrip(url).alias("page_key")).filter("page_key != ''")


def capture_backlog(c: Captures, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every page to capture before all listed businesses can be full leads: ``kind``, ``page_key``, ``waiting``.

    ``waiting`` counts the cards that need the page; it is null for results pages, whose cards are unknown.
    Blocked units are left out.  Cards are counted per page before each join, so a page that very many
    cards link to is one row there.
    """
    stage = listing_stage(c.listing, profile)
    following = F.concat_ws("|", *UNIT, (F.col("last_page") + 1).cast("string"))
    missing = [stage.chain.filter(~F.col("blocked") & F.col("reason").isin(*UNFINISHED)).select(
        F.lit("listing").alias("kind"), following.alias("page_key"), F.lit(None).cast("long").alias("waiting"))]
    wanted = _card_links(stage.reach.filter(~F.col("blocked")), profile).groupBy("page_key").agg(
        F.count(F.lit(1)).alias("waiting"))
    for kind, captured in linked_pages(c, profile).items():
        found = wanted.join(captured, "page_key", "left")
        missing.append(found.filter("fetched_at is null").select(F.lit(kind).alias("kind"), "page_key", "waiting"))
        wanted = found.filter("next_key != ''").groupBy(F.col("next_key").alias("page_key")).agg(
            F.sum("waiting").alias("waiting"))
    return reduce(DataFrame.unionByName, missing)


def stale_units(c: Captures, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Units recorded as done that use pages captured after that record, with the number of such pages.

    Later runs skip these units although their pages may have changed.  Blocked units count too.
    """
    done = ledger.upsert_ledger(c.ledger_events).filter("status = 'done'").select(*UNIT, "updated_at")
    stage = listing_stage(c.listing, profile, done)
    used = [stage.latest.select(*UNIT, F.lit("listing").alias("kind"), "fetched_at")]
    wanted = _card_links(stage.reach, profile).distinct()
    for kind, captured in linked_pages(c, profile).items():
        found = wanted.join(captured, "page_key")
        used.append(found.select(*UNIT, F.lit(kind).alias("kind"), "fetched_at"))
        wanted = found.filter("next_key != ''").select(*UNIT, F.col("next_key").alias("page_key")).distinct()
    newer = reduce(DataFrame.unionByName, used).join(done, UNIT).filter("fetched_at > updated_at")
    return newer.groupBy(*UNIT, "updated_at").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"new_{kind}") for kind in ("listing", "detail", "search", "company")],
        F.max("fetched_at").alias("newest_capture"))
