"""The page chain of each unit (reachable pages, stop reason, blocked gate) against a plain walk.

Units are generated from a seeded random source: pages with or without cards and phones, next links
present, missing, disabled or undecodable, failed loads (null html), gaps and repeated captures.
The names and phone numbers are made up for the test.
"""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from leadsmith.functions import slugify
from leadsmith.operators import listings

NEXT_FORMS = {
    "ok": '<a id="pagination-next" class="link" href="#" data-pjlb=\'{"url":"L3BhZ2UvMg=="}\'>Suivant</a>',
    "bad": '<a id="pagination-next" class="link" data-pjlb="not json">Suivant</a>',
    "disabled": '<a id="pagination-next" class="link disabled" href="#">Suivant</a>',
    "aria": '<span id="pagination-next" aria-disabled="true">Suivant</span>',
    "none": "",
}


def page_html(phones, nxt):
    cards = []
    for i, has_phone in enumerate(phones):
        phone = '<div class="bi-fantomas"><span class="num-arcep">01 23 45 67 8%d</span></div>' % i if has_phone else ""
        cards.append(f'<li class="bi" id="bi-{1000 + i}"><h3>Maison Test {i}</h3>{phone}</li>')
    return f"<html><body><ul>{''.join(cards)}</ul><nav>{NEXT_FORMS[nxt]}</nav></body></html>"


def make_units(seed=7, n_units=120):
    rnd = random.Random(seed)
    rows, truth, pid = [], {}, 0
    t0 = datetime(2026, 3, 1)
    for u in range(n_units):
        dept = f"{u + 1:03d}"
        sector = rnd.choice(["boulangerie", "Plombier ", "bar / tabac"])
        n_pages = rnd.randint(1, 9)
        latest = {}
        for p in range(1, n_pages + 1):
            if rnd.random() < 0.1:
                continue  # a gap
            captures = 1 + (rnd.random() < 0.2)
            for c in range(captures):
                pid += 1
                if rnd.random() < 0.08:
                    html, state = None, ("null",)
                else:
                    n_cards = 0 if rnd.random() < 0.08 else rnd.randint(1, 4)
                    no_phone_page = rnd.random() < 0.6
                    phones = [False if no_phone_page else rnd.random() < 0.7 for _ in range(n_cards)]
                    if not no_phone_page and n_cards and not any(phones):
                        phones[0] = True
                    nxt = rnd.choice(["ok"] * 12 + ["bad", "disabled", "aria", "none"])
                    html = page_html(phones, nxt)
                    state = ("page", n_cards, sum(phones), nxt in ("ok", "bad"))
                fetched = t0 + timedelta(days=rnd.randint(0, 90), seconds=c)
                rows.append((pid, dept, sector, p, f"https://annuaire.example/p/{pid}", html, fetched))
                key = (fetched, pid)
                if p not in latest or key > latest[p][0]:
                    latest[p] = (key, state, pid)
        truth[(dept, sector)] = latest
    return rows, truth


def walk(latest):
    """Plain walk: last reachable page, stop reason, blocked page (or None), reachable page ids."""
    last, reason, p, reach = 0, None, 1, []
    while True:
        if p not in latest:
            reason = "gap" if any(q > p for q in latest) else "end"
            break
        _, state, pid = latest[p]
        if state[0] == "null":
            reason = "failed_load"
            break
        last = p
        reach.append((p, pid))
        if state[1] == 0:
            reason = "empty_page"
            break
        if not state[3]:
            reason = "no_next"
            break
        p += 1
    streak, blocked_at = 0, None
    for page, _ in reach:
        state = latest[page][1]
        streak = streak + 1 if state[1] > 0 and state[2] == 0 else 0
        if streak >= 3 and blocked_at is None:
            blocked_at = page
    return last, reason, blocked_at, reach


def test_chain_matches_plain_walk(spark):
    rows, truth = make_units()
    df = spark.createDataFrame(
        rows, "page_id bigint, dept string, sector string, page_no int, url string, html string, fetched_at timestamp_ntz")
    df = df.withColumn("sector_slug", slugify("sector"))
    parsed = listings.parse_listings(df)
    latest = listings.latest_listing_pages(parsed).cache()
    chain = listings.unit_chain(latest, 3).cache()
    reach = listings.reachable(latest, chain)

    slug_of = {r["sector"]: r["sector_slug"] for r in df.select("sector", "sector_slug").distinct().collect()}
    got_chain = {(r["dept"], r["sector_slug"]): r for r in chain.collect()}
    got_reach = {(r["dept"], r["sector_slug"], r["page_no"]): r["page_id"] for r in reach.collect()}
    got_stops = {(r["dept"], r["sector_slug"]): (r["last_page"], r["reason"], r["ignored_pages"])
                 for r in listings.unit_stop_reasons(latest, chain).collect()}
    want_reach = {}
    for (dept, sector), latest_pages in truth.items():
        if not latest_pages:
            continue
        unit = (dept, slug_of[sector])
        last, reason, blocked_at, pages = walk(latest_pages)
        r = got_chain[unit]
        assert (r["last_page"], r["reason"]) == (last, reason), (unit, latest_pages)
        assert r["blocked"] == (blocked_at is not None), unit
        assert r["blocked_at"] == blocked_at, unit
        for page, pid in pages:
            want_reach[unit + (page,)] = pid
        ignored = sum(1 for p in latest_pages if p > last)
        assert got_stops[unit] == (last or None, reason, ignored), unit
    assert got_reach == want_reach


def test_streak_examples(spark):
    """Phones per page 5,0,0,0,4 block at page 4; 5,0,0,4,0 do not block."""
    rows = []
    for u, counts in enumerate([(5, 0, 0, 0, 4), (5, 0, 0, 4, 0)]):
        for p, n in enumerate(counts, start=1):
            phones = [True] * n if n else [False, False]
            rows.append((u * 10 + p, f"0{u + 1}", "boulangerie", p, "u", page_html(phones, "ok"), datetime(2026, 4, 1)))
    df = spark.createDataFrame(
        rows, "page_id bigint, dept string, sector string, page_no int, url string, html string, fetched_at timestamp_ntz")
    df = df.withColumn("sector_slug", F.col("sector"))
    latest = listings.latest_listing_pages(listings.parse_listings(df))
    got = {r["dept"]: (r["blocked"], r["blocked_at"], r["reason"]) for r in listings.unit_chain(latest, 3).collect()}
    assert got == {"01": (True, 4, "end"), "02": (False, None, "end")}


def test_latest_capture_ties_go_to_the_larger_page_id(spark):
    t = datetime(2026, 4, 1)
    rows = [(5, "01", "boulangerie", 1, "u", page_html([True], "none"), t),
            (9, "01", "boulangerie", 1, "u", page_html([True, True, False], "none"), t),
            (7, "01", "boulangerie", 1, "u", page_html([True, True], "none"), t - timedelta(hours=1))]
    df = spark.createDataFrame(
        rows, "page_id bigint, dept string, sector string, page_no int, url string, html string, fetched_at timestamp_ntz")
    latest = listings.latest_listing_pages(listings.parse_listings(df.withColumn("sector_slug", F.col("sector"))))
    got = [(r["page_id"], r["n_cards"]) for r in latest.collect()]
    assert got == [(9, 3)]
