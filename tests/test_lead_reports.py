"""Lead rows and their reports on two sectors of one department, with expected rows worked out by hand.

All businesses, people, phones and identifiers below are made up for the test.
"""

from datetime import datetime

import pytest

from leadsmith.plans import jobs

TIME = datetime(2026, 5, 1, 12)
PROS, FIRMS = "https://annuaire.example/pros/", "https://registre.example/entreprise/"


def _card(number, name, phone=None):
    tel = f'<a href="tel:{phone}">Appeler</a>' if phone else ""
    return f'<li class="bi" id="bi-{number}"><h3>{name}</h3>{tel}</li>'


NEXT = '<a id="pagination-next" href="/p">Suivant</a>'
LISTING = [("Boulangerie", 1, _card(1, "Maison Un", "0493000001") + _card(2, "")),
           ("Plombier", 1, _card(3, "Plomb", "04 93 00 00 03") + NEXT), ("Plombier", 2, _card(1, "Maison Un", "0493000001"))]
# Business 1 has a SIREN and an officer, 2 a SIRET and a SIREN, 3 nothing.
DETAIL = [("1", "<p>111111111</p>"), ("2", "<p>22222222200022 222222222</p>"), ("3", "<p>rien</p>")]
COMPANY = [("111111111", '<a href="/dirigeant/1">Ana Bertin</a>'), ("222222222", "<p>rien</p>")]
EXPORTS = [
    (1, "exports/06/bar/input.csv", f"Nom de l'entreprise,Lien détaillé\nUn,{PROS}1\nDeux,{PROS}2\nTrois,\nQuatre,{PROS}9\n"),
    (2, "exports/06/bar/output_enriched.csv", "SIREN;Remarque;Nom de l'entreprise\n111111111;extra;Un\n;;Deux\n"),
    (3, "exports/75/bar/input.csv", "Nom de l'entreprise,Lien détaillé\n"),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    time = "fetched_at timestamp_ntz"
    tables = {
        "listing_pages": ([(i, "06", s, n, "u", html, TIME) for i, (s, n, html) in enumerate(LISTING)],
                          f"page_id bigint, dept string, sector string, page_no int, url string, html string, {time}"),
        "detail_pages": ([(PROS + n, html, TIME) for n, html in DETAIL], f"url string, html string, {time}"),
        "search_pages": ([(k, FIRMS + k, "<p></p>", TIME) for k, _ in COMPANY], f"lookup_key string, final_url string, html string, {time}"),
        "company_pages": ([(FIRMS + k, html, TIME) for k, html in COMPANY], f"url string, html string, {time}"),
        "ledger_events": ([], "seq bigint, dept string, sector_slug string, status string, rows bigint, updated_at timestamp_ntz"),
        "dept_lines": ([(0, "06")], "pos int, line string"),
        "sector_lines": ([(0, "Plombier"), (1, "Boulangerie")], "pos bigint, line string"),
        "lead_exports": (EXPORTS, "file_id bigint, path string, body string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


B, P = ("06", "boulangerie"), ("06", "plombier")
EXPECTED = {
    "number_leads": [(*B, 1, 0, 1, "Maison Un"), (*B, 1, 1, 2, "Entreprise #2"), (*P, 1, 0, 1, "Plomb"), (*P, 2, 0, 2, "Maison Un")],
    # The sector list has Plombier first.
    "union_sectors": [("06", 1, "plombier", 1, 0, "Plomb", PROS + "3"), ("06", 2, "plombier", 2, 0, "Maison Un", PROS + "1"),
                      ("06", 3, "boulangerie", 1, 0, "Maison Un", PROS + "1"), ("06", 4, "boulangerie", 1, 1, "", PROS + "2")],
    "legal_coverage": [(*B, 2, 1, 2, 2, 50.0, 100.0, 100.0), (*P, 2, 0, 1, 1, 0.0, 50.0, 50.0)],
    "officer_coverage": [(*B, 2, 1, 1, 50.0), (*P, 2, 1, 1, 50.0)],
    "filter_valid_phone": [(*B, 1, 0, "0493000001"), (*P, 1, 0, "0493000003"), (*P, 2, 0, "0493000001")],
    "filter_valid_officer": [(*B, 1, 0, "Ana Bertin"), (*P, 2, 0, "Ana Bertin")],
    "preview_enriched_leads": [(*B, 1, "Maison Un", "", "111111111", "Ana Bertin"), (*B, 2, "", "22222222200022", "222222222", ""),
                               (*P, 1, "Plomb", "", "", ""), (*P, 2, "Maison Un", "", "111111111", "Ana Bertin")],
    "company_contacts": [("111111111", "Maison Un", "", "", "", ["0493000001"], ["Ana Bertin"], 2, 2)],
    "write_stage": [(2, 1, "Un", "", "111111111", ""), (2, 2, "Deux", "", "", "")],
    "file_enrichment_coverage": [(1, 4, 1, 2, 2, 1, 3, 25.0, 50.0, 50.0, 25.0), (3, 0, 0, 0, 0, 0, 0, None, None, None, None)],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_rows_worked_out_by_hand(spark, root, job):
    assert sorted(map(tuple, getattr(jobs, job)(spark, root).collect())) == EXPECTED[job]
