"""Reports on pages still to be captured, with expected rows worked out by hand.

All pages, identifiers and times below are made up for the test.
"""

from datetime import datetime

import pytest

from leadsmith.plans import jobs

RECORDED = datetime(2026, 4, 1, 12, 0, 0)
BEFORE, AFTER = RECORDED.replace(hour=11), RECORDED.replace(hour=13)
PROS, FIRMS = "https://annuaire.example/pros/", "https://registre.example/entreprise/"


def _listing(*ids, more=False):
    cards = "".join(f'<li class="bi" id="bi-{i}"><h3>Maison</h3><span class="num-arcep">0493000001</span></li>' for i in ids)
    return f"<html><ul>{cards}</ul>" + ('<a id="pagination-next" href="/p">Suivant</a>' if more else "") + "</html>"


def _silent(number):
    return f'<html><ul><li class="bi" id="bi-{number}"><h3>Maison</h3></li></ul><a id="pagination-next" href="/p">x</a></html>'


LISTING = [
    # Finished unit: card 1 is complete, 2 lacks its search page, 3 its company page, 9 (twice) its detail page.
    (1, "06", "Boulangerie", 1, _listing(1, 2, 3, 9, 9, more=True), BEFORE),
    (2, "06", "Boulangerie", 2, _listing(1), BEFORE),
    (3, "06", "Boulangerie", 2, _listing(1), AFTER),
    # Its second page was never captured.
    (4, "06", "Plombier", 1, _listing(9, more=True), BEFORE),
    # The first page failed to load.
    (5, "75", "Plombier", 1, None, BEFORE),
    # Three pages in a row without a phone: blocked, so nothing waits for its pages.
    (6, "75", "Fleuriste", 1, _silent(50), BEFORE),
    (7, "75", "Fleuriste", 2, _silent(51), BEFORE),
    (8, "75", "Fleuriste", 3, _silent(52), BEFORE),
    # Finished, and nothing newer.
    (9, "75", "Boulangerie", 1, _listing(4), BEFORE),
]
DETAIL = [
    (PROS + "1 ", "<p>111111111</p>", BEFORE), (PROS + "1", "<p>111111111</p>", AFTER),
    (PROS + "2", "<p>222222222</p>", BEFORE), (PROS + "3", "<p>333333333</p>", BEFORE),
    (PROS + "4", "<p>no identifier</p>", BEFORE),
]
SEARCH = [("111111111", FIRMS + "111111111", "<p>ok</p>", AFTER), ("333333333", FIRMS + "333333333", "<p>ok</p>", BEFORE)]
COMPANY = [(FIRMS + "111111111", "<p>ok</p>", AFTER)]
LEDGER = [(1, "06", "boulangerie", "done", 6, RECORDED), (2, "06", "plombier", "failed", 0, BEFORE),
          (3, "75", "boulangerie", "done", 1, RECORDED)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("gaps"))
    time = "fetched_at timestamp_ntz"
    tables = {
        "listing_pages": ([(i, d, s, n, "u", html, t) for i, d, s, n, html, t in LISTING],
                          f"page_id bigint, dept string, sector string, page_no int, url string, html string, {time}"),
        "detail_pages": (DETAIL, f"url string, html string, {time}"),
        "search_pages": (SEARCH, f"lookup_key string, final_url string, html string, {time}"),
        "company_pages": (COMPANY, f"url string, html string, {time}"),
        "ledger_events": (LEDGER, "seq bigint, dept string, sector_slug string, status string, rows bigint, "
                                  "updated_at timestamp_ntz"),
        "dept_lines": ([(0, "06"), (1, "75")], "pos int, line string"),
        "sector_lines": ([(0, "Boulangerie")], "pos bigint, line string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_every_missing_page_is_listed_with_its_waiting_cards(spark, root):
    assert sorted(map(tuple, jobs.capture_backlog(spark, root).collect()), key=repr) == sorted([
        ("listing", "06|plombier|2", None), ("listing", "75|plombier|1", None),
        ("detail", PROS + "9", 3), ("search", "222222222", 1), ("company", FIRMS + "333333333", 1)], key=repr)


def test_finished_units_with_newer_pages(spark, root):
    assert [tuple(r) for r in jobs.stale_units(spark, root).collect()] == [
        ("06", "boulangerie", RECORDED, 1, 1, 1, 1, AFTER)]
