"""Listing-page jobs: cards, next links, the page chain of each unit and the blocked-unit gate.

The unit (``dept``, ``sector_slug``) is the grain of the page chain.  A unit can hold a large share of
all pages, so nothing here partitions by unit alone: the latest capture is chosen by aggregating on
``(unit, page_no)``, and the chain rules (first stop, gaps, no-phone streak) are evaluated by one
aggregation on ``(unit, page_no)`` followed by a partially aggregated ``groupBy(unit)``, so a hot unit
is combined map-side instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.functions import absolutize, decode_pjlb, derive_department, split_address, ustrip
from leadsmith.functions.phones import PHONE_IN_CONTACT
from leadsmith.operators.parsing import parse_listing_pages
from leadsmith.profile import DEFAULT_PROFILE, SiteProfile

UNIT = ["dept", "sector_slug"]


# ---------------------------------------------------------------------------------------------
# Card-level expressions (work on a card struct, inside ``transform``/``filter`` or after explode)

def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def phone_sources(card: Column) -> list:
    """The four phone candidates of a card, in priority order (``''`` or null when a source is empty)."""
    s1 = F.coalesce(card["phone_arcep"], F.lit(""))
    s2 = ustrip(F.regexp_extract(F.coalesce(card["phone_contact"], F.lit("")), PHONE_IN_CONTACT, 1))
    s3 = ustrip(F.replace(card["phone_tel_href"], F.lit("tel:"), F.lit("")))
    revealed = ustrip(F.replace(F.replace(card["phone_revealed"], F.lit("tel:"), F.lit("")), F.lit("Tél :"), F.lit("")))
    s4 = F.when(card["has_phone_button"], F.coalesce(s3, revealed))
    return [s1, s2, s3, s4]


def card_raw_phone(card: Column) -> Column:
    """First non-empty phone source, else ``''``."""
    return F.coalesce(*[_nonempty(s) for s in phone_sources(card)], F.lit(""))


def card_phone_source(card: Column) -> Column:
    """1 to 4: which source gave the raw phone; null when none did."""
    out = F.lit(None).cast("int")
    for i, s in reversed(list(enumerate(phone_sources(card), start=1))):
        out = F.when(F.coalesce(s, F.lit("")) != "", F.lit(i)).otherwise(out)
    return out


def card_detail_link(card: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Struct ``(detail_url, link_kind)``: card id, else encoded link, else plain link."""
    digits = F.regexp_extract(F.coalesce(card["card_id"], F.lit("")), r"(?U)^bi-(\d+)\z", 1)
    from_id = F.when(digits != "", F.concat(F.lit(profile.directory_base + "/pros/"), digits))
    encoded = F.when(card["link_has_pjlb"], decode_pjlb(card["link_pjlb"], profile.directory_base))
    plain = absolutize(card["link_href"], profile.directory_base)
    url = F.coalesce(_nonempty(from_id), _nonempty(encoded), _nonempty(plain), F.lit(""))
    kind = (F.when(F.coalesce(from_id, F.lit("")) != "", "id")
            .when(F.coalesce(encoded, F.lit("")) != "", "encoded")
            .when(F.coalesce(plain, F.lit("")) != "", "href")
            .otherwise("none"))
    return F.struct(url.alias("detail_url"), kind.alias("link_kind"))


def has_next_expr(df_cols=None) -> Column:
    cls = F.coalesce(F.col("next_class"), F.lit(""))
    return (F.coalesce(F.col("next_exists"), F.lit(False))
            & ~cls.contains("disabled")
            & (F.coalesce(F.col("next_aria"), F.lit("")) != "true"))


# ---------------------------------------------------------------------------------------------
# Page-level jobs

def parse_listings(listing_pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                   with_links: bool = False) -> DataFrame:
    """Parse every capture once; adds ``has_next``, ``next_url`` and the per-page phone count.

    Only the columns the later jobs need reach the parser, and ``html`` does not leave it.
    """
    cols = ["page_id", "dept", "sector", "sector_slug", "page_no", "fetched_at", "html"]
    parsed = parse_listing_pages(listing_pages.select(*cols), with_links=with_links)
    ok = ~F.col("html_null") & F.col("parse_error").isNull()
    return parsed.withColumns({
        "loaded": ok,
        "has_next": ok & has_next_expr(),
        "next_url": F.when(ok & F.col("next_pjlb").isNotNull(),
                           decode_pjlb(F.col("next_pjlb"), profile.directory_base)).otherwise(F.lit("")),
        "n_phone_cards": F.when(ok, F.size(F.filter("cards", lambda c: card_raw_phone(c) != ""))),
    })


def extract_next_page(parsed: DataFrame) -> DataFrame:
    """Per capture with html: ``has_next``, decoded ``next_url`` (``''`` when it fails), ``n_cards``."""
    return parsed.filter(~F.col("html_null")).select(
        "page_id", "has_next", "next_url", F.coalesce("n_cards", F.lit(0)).alias("n_cards"))


def explode_cards(pages: DataFrame, keep=("page_id",)) -> DataFrame:
    """One row per parsed card, with the page columns in ``keep``."""
    return pages.select(*keep, F.explode("cards").alias("card"))


def extract_cards(parsed: DataFrame) -> DataFrame:
    """One row per card of every capture with html (repeated captures each give their cards)."""
    c = F.col("card")
    return explode_cards(parsed.filter(F.col("loaded"))).select(
        "page_id", c["card_pos"].alias("card_pos"), c["name"].alias("name"),
        c["raw_activity"].alias("raw_activity"), c["raw_address"].alias("raw_address"),
        c["card_id"].alias("card_id"), c["has_link"].alias("has_link"), card_raw_phone(c).alias("raw_phone"))


def latest_listing_pages(parsed: DataFrame) -> DataFrame:
    """Per ``(unit, page_no)`` the capture with the latest ``fetched_at``, then the larger ``page_id``.

    ``max_by`` is partially aggregated, so repeated captures are reduced before the shuffle.
    """
    payload = [c for c in parsed.columns if c not in UNIT + ["page_no"]]
    best = F.max_by(F.struct(*payload), F.struct("fetched_at", "page_id")).alias("p")
    return parsed.groupBy(*UNIT, "page_no").agg(best).select(*UNIT, "page_no", "p.*")


def unit_chain(latest: DataFrame, n_block: int = DEFAULT_PROFILE.blocked_streak) -> DataFrame:
    """Per unit: the last reachable page, why reading stopped, and the blocked gate.

    Walking ``page_no`` from 1, a page is reachable when every earlier page exists, loaded, has cards
    and a next link.  A failed load or a gap ends the unit before it; an empty page or a page without
    next link is reachable and last.  The streak of pages with cards but no raw phone is counted over
    reachable pages; the unit is blocked at the first page where it reaches ``n_block``.

    Each page sends a copy of its flags to the page numbers that need them (``page_no - 1`` learns it
    has a successor, ``page_no + k`` learns page ``page_no`` had no phone), so one aggregation on
    ``(unit, page_no)`` sees every neighbour it needs without a window over the whole unit.
    """
    p = F.col("page_no")
    nophone = F.col("loaded") & (F.col("n_cards") > 0) & (F.col("n_phone_cards") == 0)
    own = F.when(~F.col("loaded"), F.struct((p - 1).alias("cand"), F.lit("failed_load").alias("why"))) \
        .when(F.col("n_cards") == 0, F.struct(p.alias("cand"), F.lit("empty_page").alias("why"))) \
        .when(~F.col("has_next"), F.struct(p.alias("cand"), F.lit("no_next").alias("why")))
    msgs = [F.struct(p.alias("q"), F.lit(0).alias("k"), nophone.alias("np"), own.alias("own"),
                     F.col("loaded").alias("loaded"), F.col("has_next").alias("nx"))]
    msgs.append(F.struct((p - 1).alias("q"), F.lit(-1).alias("k"), F.lit(False).alias("np"),
                         F.lit(None).cast("struct<cand:int,why:string>").alias("own"),
                         F.lit(None).cast("boolean").alias("loaded"), F.lit(None).cast("boolean").alias("nx")))
    for k in range(1, n_block):
        msgs.append(F.struct((p + k).alias("q"), F.lit(k).alias("k"), nophone.alias("np"),
                             F.lit(None).cast("struct<cand:int,why:string>").alias("own"),
                             F.lit(None).cast("boolean").alias("loaded"),
                             F.lit(None).cast("boolean").alias("nx")))
    m = latest.select(*UNIT, F.explode(F.array(*msgs)).alias("m")).select(*UNIT, "m.*")
    per_q = m.groupBy(*UNIT, "q").agg(
        F.max(F.col("k") == 0).alias("present"),
        F.max(F.col("k") == -1).alias("has_succ"),
        F.first(F.when(F.col("k") == 0, F.col("own")), ignorenulls=True).alias("own"),
        F.max(F.when(F.col("k") == 0, F.col("loaded") & F.col("nx"))).alias("continues"),
        *[F.max(F.when(F.col("k") == k, F.col("np"))).alias(f"np{k}") for k in range(n_block)],
    ).filter("present")
    succ_missing = F.when(F.col("continues") & ~F.col("has_succ"),
                          F.struct(F.col("q").alias("cand"), F.lit("succ_missing").alias("why")))
    stop = F.coalesce(F.col("own"), succ_missing)
    streak = F.lit(True)
    for k in range(n_block):
        streak = streak & F.coalesce(F.col(f"np{k}"), F.lit(False))
    units = per_q.groupBy(*UNIT).agg(
        F.min("q").alias("first_page"),
        F.max("q").alias("max_page"),
        F.min_by(F.struct(stop["why"].alias("why"), F.col("q").alias("at")),
                 F.when(stop.isNotNull(), F.struct(stop["cand"], F.col("q")))).alias("stop"),
        F.min(stop["cand"]).alias("cut"),
        F.min(F.when(streak, F.col("q"))).alias("streak_at"),
    )
    missing_first = F.col("first_page") > 1
    last = F.when(missing_first, F.lit(0)).otherwise(F.col("cut"))
    why = F.when(missing_first, F.lit("gap")) \
        .when(F.col("stop.why") == "succ_missing",
              F.when(F.col("stop.at") == F.col("max_page"), F.lit("end")).otherwise(F.lit("gap"))) \
        .otherwise(F.col("stop.why"))
    blocked = F.coalesce(F.col("streak_at") <= last, F.lit(False))
    return units.select(
        *UNIT,
        last.cast("int").alias("last_page"),
        why.alias("reason"),
        blocked.alias("blocked"),
        F.when(blocked, F.col("streak_at")).cast("int").alias("blocked_at"),
        F.col("max_page").cast("int").alias("max_page"),
    )


def reachable(latest: DataFrame, chain: DataFrame) -> DataFrame:
    """Latest captures of each unit up to its last reachable page (all of them have html).

    ``chain`` has one row per unit; the join is planned adaptively, as a broadcast once its real size
    is known to be small and as a skew-split sort-merge join otherwise.
    """
    return latest.join(chain, UNIT, "inner").filter(F.col("page_no") <= F.col("last_page"))


def unit_stop_reasons(latest: DataFrame, chain: DataFrame) -> DataFrame:
    beyond = latest.join(chain.select(*UNIT, "last_page"), UNIT).groupBy(*UNIT).agg(
        F.count_if(F.col("page_no") > F.col("last_page")).alias("ignored_pages"))
    return chain.join(beyond, UNIT).select(
        *UNIT, F.when(F.col("last_page") > 0, F.col("last_page")).alias("last_page"), "reason",
        F.col("ignored_pages").cast("long"))


def page_coverage(reach: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    return reach.select(
        *UNIT, "page_no",
        F.col("n_cards").cast("long").alias("cards"),
        F.size(F.filter("cards", lambda c: card_detail_link(c, profile)["detail_url"] != "")).cast("long")
        .alias("with_link"),
        F.col("n_phone_cards").cast("long").alias("with_phone"),
    )


def raw_listing_rows(reach: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Raw 8-field listing rows of reachable pages of units that are not blocked (no de-duplication)."""
    cards = explode_cards(reach.filter(~F.col("blocked")), keep=("dept", "sector", "sector_slug", "page_no", "page_id"))
    c = F.col("card")
    addr = split_address(c["raw_address"])
    link = card_detail_link(c, profile)
    out = cards.select(
        "dept", "sector", "sector_slug", "page_no", c["card_pos"].alias("card_pos"), "page_id",
        F.coalesce(c["name"], F.lit("")).alias("name"),
        F.coalesce(c["raw_activity"], F.col("sector")).alias("activity"),
        card_raw_phone(c).alias("phone"),
        addr["street"].alias("street"), addr["postcode"].alias("postcode"), addr["city"].alias("city"),
        derive_department(addr["postcode"], F.col("dept")).alias("address_dept"),
        link["detail_url"].alias("detail_url"),
    )
    return out
