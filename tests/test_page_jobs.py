"""Golden cases for the page jobs: handmade captures written as tables, read back by the named jobs.

Every business name, phone number, identifier and person below is made up for the test.
"""

from datetime import datetime

import pytest

from leadsmith.plans import jobs

T0 = datetime(2026, 4, 1, 10, 0, 0)

CARDS = [
    # id link, no activity element, address with map label, phone in the arcep element
    '<li class="bi" id="bi-123"><h3>  Boulangerie  &amp; Fils </h3>'
    '<div class="bi-address"><a href="#map">12 rue Haute 06000 Nice</a> <span>Voir le plan</span></div>'
    '<div class="bi-fantomas"><span class="num-arcep">04 93 00 00 01</span></div></li>',
    # encoded link, empty activity, box number taken as postcode, phone in contact text
    '<li class="bi"><a class="bi-denomination pj-link" href="/ignored" data-pjlb=\'{"url":"L3Byb3MvNDI="}\'>'
    '<span>Atelier</span> <span>Nord</span></a><div class="bi-activity-unit"></div>'
    '<div class="bi-address">BP 12345 06000 Nice</div>'
    '<div class="number-contact">Tél : 04.93.00.00.02 (standard)</div></li>',
    # id that is not all digits, plain /pros/ link, no postcode, tel: link
    '<li class="bi" id="bi-x9"><div class="bi-denomination">Plomberie Sud</div>'
    '<a href="/pros/77">voir</a><div class="bi-activity-unit">plombier</div>'
    '<div class="bi-address">Place du Marché</div><a href="tel: 0493000003 ">appeler</a></li>',
    # no usable link, phone revealed behind a button, no address
    '<li class="bi"><h3>Garage Central</h3><a href="pros/9">fiche</a>'
    '<button class="btn-tel">Afficher</button><span class="numero-x">+33 4 93 00 00 04</span></li>',
    # undecodable encoded link falls back to the absolute href; no phone at all
    '<li class="bi"><a class="bi-denomination" data-pjlb="%%%" href="https://other.example/pros/5">Chez Iñigo</a></li>',
]

LISTING = ("<html><body><ul>" + "".join(CARDS) + "</ul>"
           '<nav><a id="pagination-next" class="link" href="#" '
           'data-pjlb=\'{"url":"L2FubnVhaXJlL3BhZ2UvMg=="}\'>Suivant</a></nav></body></html>')
LAST = ('<html><body><ul><li class="bi" id="bi-9"><h3>Seul</h3></li></ul>'
        '<nav><a id="pagination-next" class="disabled" href="#">Suivant</a></nav></body></html>')

DETAIL_FULL = """<html><body><p>ref 99999999999999 and 888888888</p>
<dl class="info-etablissement"><dt>SIRET</dt><dd><strong> 12345678900011 </strong></dd>
<dt>Code NAF</dt><dd><strong>10.71C</strong></dd><dt>Typologie</dt><dd><strong>Siège</strong></dd></dl>
<dl class="info-entreprise"><dt>SIREN</dt><dd><strong>123456789</strong></dd>
<dt>Forme juridique</dt><dd><strong>SARL</strong></dd><dt>Création</dt><dd><strong>1 mars 2001</strong></dd>
<dt>Autres dénominations</dt><dd><strong>old</strong><strong class="value">Aux Bons Pains</strong></dd></dl>
</body></html>"""
# An empty labelled SIRET blanks the decoy token, then the SIREN prefix recovers the right one.
DETAIL_EMPTY_SIRET = """<html><body><script>var x = "11111111111111";</script>
<p>établissement 98765432100027</p>
<dl class="info-etablissement"><dt>SIRET</dt><dd><strong></strong></dd></dl>
<dl class="info-entreprise"><dt>SIREN</dt><dd><strong>987654321</strong></dd></dl></body></html>"""
# No lists at all: the scanned tokens are the values.
DETAIL_TEXT_ONLY = "<html><body><p>SIRET 55555555500015, SIREN 555555555, tel 0493000000</p></body></html>"

SEARCH_DIRECT = "<html><body>ok</body></html>"
SEARCH_LIST = ('<html><body><a href="/aide">aide</a><a href="/entreprise/123456789">A</a>'
               '<a href="/entreprise/2">B</a></body></html>')
SEARCH_NONE = "<html><body><p>Aucun résultat</p></body></html>"

COMPANY = """<html><body><section><h2>Dirigeants</h2>
<div class="dirigeant-card"><span class="nom">HUGO  Valtier</span></div>
<a class="name" href="/x">Ana</a></section>
<a href="/personne/remi-durand">Rémi Durand</a><a href="/Dirigeant/1">Hugo D'Ormel</a>
<p>Voir plus</p></body></html>"""
COMPANY_TEXT = "<html><body><p>Gérance assurée par MARTIN Claire et par DUPONT Jean, puis MARTIN Claire.</p></body></html>"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("captures"))
    listing = [(1, "06", "Boulangerie ", 1, "https://annuaire.example/r?p=1", LISTING, T0),
               (2, "06", "Boulangerie ", 2, "https://annuaire.example/r?p=2", LAST, T0),
               (3, "06", "Boulangerie ", 3, "https://annuaire.example/r?p=3", None, T0)]
    spark.createDataFrame(listing, "page_id bigint, dept string, sector string, page_no int, url string, "
                                   "html string, fetched_at timestamp_ntz").write.parquet(f"{folder}/listing_pages.parquet")
    detail = [("https://annuaire.example/pros/1 ", DETAIL_FULL, T0),
              ("https://annuaire.example/pros/2", DETAIL_EMPTY_SIRET, T0),
              ("https://annuaire.example/pros/3", DETAIL_TEXT_ONLY, T0)]
    spark.createDataFrame(detail, "url string, html string, fetched_at timestamp_ntz") \
        .write.parquet(f"{folder}/detail_pages.parquet")
    search = [("123456789", "https://registre.example/entreprise/123456789", SEARCH_DIRECT, T0),
              ("987654321", "https://registre.example/recherche?q=987654321", SEARCH_LIST, T0),
              ("555555555", "https://registre.example/recherche?q=555555555", SEARCH_NONE, T0)]
    spark.createDataFrame(search, "lookup_key string, final_url string, html string, fetched_at timestamp_ntz") \
        .write.parquet(f"{folder}/search_pages.parquet")
    company = [("https://registre.example/entreprise/123456789", COMPANY, T0),
               ("https://registre.example/entreprise/2", COMPANY_TEXT, T0)]
    spark.createDataFrame(company, "url string, html string, fetched_at timestamp_ntz") \
        .write.parquet(f"{folder}/company_pages.parquet")
    head = "Nom de l'entreprise,Activité,Téléphone,Adresse,Code Postal,Ville,Département,Lien détaillé"
    body = "\ufeff" + head + "\n" + "\n".join([
        "Aux Bons Pains,boulangerie,0493000001,,06000,Nice,06,https://annuaire.example/pros/1",
        "Nord,boulangerie,,,,,06, https://annuaire.example/pros/2 ",
        "Texte,boulangerie,,,,,06,https://annuaire.example/pros/3",
        "Sans Lien,boulangerie,,,,,06,"]) + "\n"
    spark.createDataFrame([(7, "exports/06/boulangerie/input.csv", body)], "file_id bigint, path string, body string") \
        .write.parquet(f"{folder}/lead_exports.parquet")
    return folder


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_extract_cards(spark, root):
    got = _rows(jobs.extract_cards(spark, root).filter("page_id = 1"),
                "card_pos", "name", "raw_activity", "raw_address", "card_id", "has_link", "raw_phone")
    assert got == [
        (0, "Boulangerie  & Fils", None, "12 rue Haute 06000 NiceVoir le plan", "bi-123", False, "04 93 00 00 01"),
        (1, "AtelierNord", "", "BP 12345 06000 Nice", None, True, "04.93.00.00.02"),
        (2, "Plomberie Sud", "plombier", "Place du Marché", "bi-x9", True, "0493000003"),
        (3, "Garage Central", None, None, None, False, "+33 4 93 00 00 04"),
        (4, "Chez Iñigo", None, None, None, True, ""),
    ]


def test_card_fields(spark, root):
    assert _rows(jobs.pick_phone(spark, root).filter("page_id = 1"), "card_pos", "source") == [
        (0, 1), (1, 2), (2, 3), (3, 4), (4, None)]
    assert _rows(jobs.normalize_phones(spark, root).filter("page_id = 1"), "card_pos", "phone") == [
        (0, "0493000001"), (1, "0493000002"), (2, "0493000003"), (3, "0493000004"), (4, "")]
    assert _rows(jobs.resolve_detail_urls(spark, root).filter("page_id = 1"), "card_pos", "detail_url", "link_kind") == [
        (0, "https://annuaire.example/pros/123", "id"),
        (1, "https://annuaire.example/pros/42", "encoded"),
        (2, "https://annuaire.example/pros/77", "href"),
        (3, "", "none"),
        (4, "https://other.example/pros/5", "href")]
    assert _rows(jobs.split_addresses(spark, root).filter("page_id = 1"),
                 "card_pos", "street", "postcode", "city", "address_dept") == [
        (0, "12 rue Haute", "06000", "Nice", "06"),
        (1, "BP", "12345", "06000 Nice", "12"),
        (2, "Place du Marché", "", "", "06"),
        (3, "", "", "", "06"),
        (4, "", "", "", "06")]
    assert _rows(jobs.default_activity(spark, root).filter("page_id = 1"), "card_pos", "activity") == [
        (0, "Boulangerie "), (1, ""), (2, "plombier"), (3, "Boulangerie "), (4, "Boulangerie ")]


def test_next_links_and_chain(spark, root):
    assert _rows(jobs.extract_next_page(spark, root), "page_id", "has_next", "next_url", "n_cards") == [
        (1, True, "https://annuaire.example/annuaire/page/2", 5), (2, False, "", 1)]
    assert _rows(jobs.reachable_pages(spark, root), "sector_slug", "page_no", "n_cards") == [
        ("boulangerie", 1, 5), ("boulangerie", 2, 1)]
    assert _rows(jobs.unit_stop_reasons(spark, root), "dept", "last_page", "reason", "ignored_pages") == [
        ("06", 2, "no_next", 1)]
    assert _rows(jobs.page_coverage(spark, root), "page_no", "cards", "with_link", "with_phone") == [
        (1, 5, 4, 4), (2, 1, 1, 0)]


def test_links(spark, root):
    decoded = _rows(jobs.decode_links(spark, root), "page_id", "elem_no", "url")
    assert decoded == [(1, 0, "https://annuaire.example/pros/42"), (1, 1, ""),
                       (1, 2, "https://annuaire.example/annuaire/page/2")]
    hrefs = {(r["page_id"], r["href"]): r["url"] for r in jobs.absolutize_links(spark, root).collect()}
    assert hrefs[(1, "#map")] == ""
    assert hrefs[(1, "/pros/77")] == "https://annuaire.example/pros/77"
    assert hrefs[(1, "pros/9")] == ""
    assert hrefs[(1, "tel: 0493000003 ")] == ""
    assert hrefs[(1, "https://other.example/pros/5")] == "https://other.example/pros/5"


def test_legal_fields(spark, root):
    got = {r["url"]: tuple(r)[2:] for r in jobs.extract_legal_fields(spark, root).collect()}
    assert got["https://annuaire.example/pros/1 "] == (
        "12345678900011", "10.71C", "Siège", "123456789", "SARL", "1 mars 2001", "Aux Bons Pains")
    assert got["https://annuaire.example/pros/2"] == ("98765432100027", "", "", "987654321", "", "", "")
    assert got["https://annuaire.example/pros/3"] == ("55555555500015", "", "", "555555555", "", "", "")
    keys = {r["url"]: (r["lookup_key"], r["search_url"]) for r in jobs.derive_lookup_keys(spark, root).collect()}
    assert keys["https://annuaire.example/pros/2"] == ("987654321", "https://registre.example/recherche?q=987654321")


def test_registry_pages(spark, root):
    urls = {r["lookup_key"]: r["company_url"] for r in jobs.resolve_company_url(spark, root).collect()}
    assert urls == {"123456789": "https://registre.example/entreprise/123456789",
                    "987654321": "https://registre.example/entreprise/123456789",
                    "555555555": ""}
    officers = {r["url"]: (list(r["officers"]), r["officer_text"]) for r in jobs.extract_officers(spark, root).collect()}
    assert officers["https://registre.example/entreprise/123456789"] == (
        ["HUGO Valtier", "Rémi Durand", "Hugo DOrmel"], "HUGO Valtier ; Rémi Durand ; Hugo DOrmel")
    assert officers["https://registre.example/entreprise/2"] == (
        ["MARTIN Claire", "DUPONT Jean"], "MARTIN Claire ; DUPONT Jean")
    sources = {r["url"]: tuple(r)[1:] for r in jobs.officer_sources(spark, root).collect()}
    # the heading's section holds two name elements (one nested in the other); the one-word "name"
    # link is not a candidate
    assert sources["https://registre.example/entreprise/123456789"] == (2, 2, 0)
    assert sources["https://registre.example/entreprise/2"] == (0, 0, 2)
    picked = {r["url"]: r["officer"] for r in jobs.pick_officer(spark, root).collect()}
    assert picked == {"https://registre.example/entreprise/123456789": "HUGO Valtier",
                      "https://registre.example/entreprise/2": "MARTIN Claire"}
    lookups = {r["lookup_key"]: r["officer"] for r in jobs.lookup_officers(spark, root).collect()}
    assert lookups["987654321"] == "HUGO Valtier ; Rémi Durand ; Hugo DOrmel"
    assert lookups["555555555"] == ""


def test_failed_card_is_dropped_and_page_kept(monkeypatch):
    from leadsmith.operators import parsing

    real = parsing._card

    def flaky(li, pos):
        if pos == 1:
            raise ValueError("made-up failure of one card")
        return real(li, pos)

    monkeypatch.setattr(parsing, "_card", flaky)
    out = parsing._listing(LISTING, False)
    assert out["n_cards"] == 5 and out["card_errors"] == 1
    assert [c["card_pos"] for c in out["cards"]] == [0, 2, 3, 4]
    assert out["next_exists"] is True


def test_enrich_only_run(spark, root):
    rows = {r["row_no"]: r for r in jobs.enrich_lead_files(spark, root).collect()}
    officers = "HUGO Valtier ; Rémi Durand ; Hugo DOrmel"
    assert (rows[1]["siret"], rows[1]["siren"], rows[1]["other_names"], rows[1]["officer"]) == (
        "12345678900011", "123456789", "Aux Bons Pains", officers)
    assert (rows[2]["siret"], rows[2]["siren"], rows[2]["officer"]) == ("98765432100027", "987654321", officers)
    assert (rows[3]["siret"], rows[3]["siren"], rows[3]["officer"]) == ("55555555500015", "555555555", "")
    assert all(rows[4][c] == "" for c in ("siret", "naf_code", "siren", "officer"))
    assert [rows[n]["name"] for n in sorted(rows)] == ["Aux Bons Pains", "Nord", "Texte", "Sans Lien"]


def test_latest_detail_capture_per_stripped_url(spark):
    from leadsmith.operators import legal

    older = DETAIL_FULL
    newer = DETAIL_FULL.replace("12345678900011", "12345678900029")
    df = spark.createDataFrame(
        [("https://annuaire.example/pros/1 ", older, T0),
         ("https://annuaire.example/pros/1", newer, T0.replace(hour=11))],
        "url string, html string, fetched_at timestamp_ntz")
    got = [(r["url_key"], r["siret"]) for r in legal.latest_legal(legal.extract_legal_fields(df)).collect()]
    assert got == [("https://annuaire.example/pros/1", "12345678900029")]


def test_latest_search_capture_decides(spark):
    from leadsmith.operators import officers

    df = spark.createDataFrame(
        [("123456789", "https://registre.example/entreprise/123456789", SEARCH_DIRECT, T0),
         ("123456789", "https://registre.example/recherche?q=123456789", SEARCH_NONE, T0.replace(hour=11)),
         ("987654321", "https://registre.example/recherche?q=987654321", SEARCH_NONE, T0),
         ("987654321", "https://registre.example/recherche?q=987654321", SEARCH_LIST, T0.replace(hour=11))],
        "lookup_key string, final_url string, html string, fetched_at timestamp_ntz")
    got = {r["lookup_key"]: r["company_url"] for r in officers.latest_company_urls(officers.resolve_company_url(df)).collect()}
    assert got == {"123456789": "", "987654321": "https://registre.example/entreprise/123456789"}
