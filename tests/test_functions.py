"""Golden values for the Column expressions (inputs invented in the shapes the pages use)."""

import base64

import pytest
from pyspark.sql import functions as F

from leadsmith import functions as LF

NBSP = " "


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


# One made-up text for each limit of the phone rule.
PHONES = [
    # Eight digits are the fewest; there is no most.
    ("1234567", ""), ("12345678", "12345678"), ("7" * 40, "7" * 40),
    # Only a leading +33 or 0033 becomes a 0, and a zero in brackets stays.
    ("+33123456789", "0123456789"), ("0033123456789", "0123456789"), ("33123456789", "33123456789"),
    ("+32123456789", "32123456789"), ("+33(0)123456789", "00123456789"),
    # Digits may be parted by white space, dots, dashes and brackets; anything else ends the number.
    (f"1{NBSP}2\t3.4-5(6)7 8", "12345678"), ("1234/5678", ""), ("1234,5678", ""),
    # The first run of two characters or more decides, whatever stands before or after it.
    ("standard: 12345678 (matin)", "12345678"), ("porte 12, 12345678", ""), ("a1b12345678", "12345678"),
    ("aucun", ""), ("", ""), (None, ""),
]


def test_normalize_phone(spark):
    got = _apply(spark, [p for p, _ in PHONES], LF.normalize_phone)
    assert got == [e for _, e in PHONES]


# One made-up officer field for each limit of the name rule and each form it rejects.
OFFICERS = [
    # 5 to 60 characters.
    ("Al Bo", "Al Bo"), ("Al B" + "o" * 56, "Al B" + "o" * 56), ("Al B" + "o" * 57, ""),
    # Two words or more, each with a capital first and a letter after it.
    ("Albo", ""), ("al Bo", ""), ("Al bo", ""), ("Al de Bo", ""), ("Al B", ""), ("Al B'", ""), ("Al B'o", "Al B'o"),
    ("Al-Bo Éci", "Al-Bo Éci"), ("Ñal Bo", ""), ("Al Boñ", ""), ("Al Bo3", ""),
    # Runs of plain spaces become one; another white space between the words is not accepted.
    ("Al    Bo", "Al Bo"), (f"Al{NBSP}Bo", ""),
    # No role, title or company word in any case; without its accent it is another word.
    ("Madame Bo", ""), ("Al SCI Bo", ""), ("GÉRANT Bo", ""), ("Gerant Bo", "Gerant Bo"),
    # The first valid name of several, after set phrases are cut out.
    ("Albo ; Al Bo\nCy Du", "Al Bo"), ("Tous les\nAl Bo", "Al Bo"), ("VOIR PLUS Al Bo", "Al Bo"),
    ("Dirigeants Al Bo", ""), (" ; \n", ""), ("", ""), (None, ""),
]


def test_pick_officer(spark):
    got = _apply(spark, [o for o, _ in OFFICERS], LF.pick_officer)
    assert got == [e for _, e in OFFICERS]


ADDRESSES = [
    ("3 rue des Ifs 06000 Nice", ("3 rue des Ifs", "06000", "Nice")),
    ("Le Bourg", ("Le Bourg", "", "")),
    ("", ("", "", "")),
    ("BP 12345 06000 Nice", ("BP", "12345", "06000 Nice")),
    ("130001 route Haute 30001 Nîmes", ("1", "30001", "route Haute")),
    ("3 rue des Ifs06000 Nice", ("3 rue des Ifs06000 Nice", "", "")),
    ("rue du Marché06000 Nice", ("rue du Marché06000 Nice", "", "")),
    ("20000 Ajaccio", ("", "20000", "Ajaccio")),
    ("12 rue Haute 06000 Nice Voir le plan", ("12 rue Haute", "06000", "Nice")),
]


def test_split_address(spark):
    got = _apply(spark, [a for a, _ in ADDRESSES], LF.split_address)
    assert [tuple(r) for r in got] == [e for _, e in ADDRESSES]


SLUGS = [("salle de sport", "salle_de_sport"), ("Café ", "café"), ("bar__/ tabac", "bar_tabac"), ("!!!", "secteur"),
         ("# secteurs", "secteurs"), ("Boulangerie", "boulangerie")]


def test_slugify(spark):
    got = _apply(spark, [s for s, _ in SLUGS], LF.slugify)
    assert got == [e for _, e in SLUGS]


SCRUBS = [("Hugo D'Ormel", "Hugo DOrmel"), ("Hugo & Remi", "Hugo  Remi"),
          ("M." + NBSP + "Éloi  Ormel,", "M Éloi Ormel"), ("* *", "")]


def test_scrub_name(spark):
    got = _apply(spark, [s for s, _ in SCRUBS], LF.scrub_name)
    assert got == [e for _, e in SCRUBS]


BOILER = [("Dirigeants Hugo", "s Hugo"), ("VOIR PLUS Jean Dupont", " Jean Dupont"),
          ("Il sagit du nom de naissance", "")]


def test_strip_boilerplate(spark):
    got = _apply(spark, [s for s, _ in BOILER], LF.strip_boilerplate)
    assert got == [e for _, e in BOILER]


def test_ustrip(spark):
    vals = [NBSP + " a b\t\n", "", "　x ", None]
    assert _apply(spark, vals, LF.ustrip) == ["a b", "", "x", None]


LINKS = [
    ('{"url":"L3Byb3MvNDI="}', "https://annuaire.example/pros/42"),
    ("not json", ""),
    ('{"ucod":"x"}', ""),
    ('{"url":"/w=="}', ""),
    ('{"url":"L3Byb3MvNDI"}', ""),
    (None, ""),
]


# A link of 200,000 characters, and what it is encoded as.
LONG_PATH = "/pros/" + "4" * 199_994
LONG_LINK = base64.b64encode(LONG_PATH.encode()).decode()


def test_decode_long_and_nested_links(spark):
    link = '"url":"L3Byb3MvNDI="'
    cases = [
        ('{"url":"%s"}' % LONG_LINK, LONG_PATH), ('{"a":{"b":{"c":[{"d":1}]}},%s}' % link, "/pros/42"),
        ("{'url':'L3Byb3MvNDI='}", None), ("{%s} more" % link, None), ("{%s}}" % link, None),
        ('{%s},"end":1' % link, None), ("[{%s}]" % link, None), ('{"in":{%s}}' % link, None),
    ]
    got = _apply(spark, [attribute for attribute, _ in cases], lambda c: LF.decode_pjlb(c, "https://annuaire.example"))
    assert got == ["https://annuaire.example" + path if path else "" for _, path in cases]


def test_decode_pjlb(spark):
    got = _apply(spark, [s for s, _ in LINKS], lambda c: LF.decode_pjlb(c, "https://annuaire.example"))
    assert got == [e for _, e in LINKS]


def test_absolutize(spark):
    vals = ["#", "pros/42", "/pros/42", "https://x.example/a", "tel:0102", None, ""]
    got = _apply(spark, vals, lambda c: LF.absolutize(c, "https://annuaire.example"))
    assert got == ["", "", "https://annuaire.example/pros/42", "https://x.example/a", "", "", ""]


@pytest.mark.parametrize("name,ok", [("Al Bo", True), ("Gerant Valtier", True), ("GÉRANT Valtier", False),
                                     ("Jean  Dupont", True), ("SARL MELRET", False), ("Hugo", False)])
def test_is_person_name(spark, name, ok):
    assert _apply(spark, [name], LF.is_person_name) == [ok]


def test_preview_top_rows_and_widths(spark):
    from leadsmith.operators.ranking import CLEANED_PREVIEW, ENRICHED_PREVIEW, preview

    # Made-up lead rows: one unit with seven rows (a name longer than every width), one with two.
    rows = [("75", "boulangerie", p, c, "N" * 50, "0493000000123", "Hugo Valtier " * 4)
            for p in (2, 1) for c in (3, 0, 1, 2) if (p, c) != (2, 3)]
    rows += [("06", "plombier", 1, 0, "Court", "", ""), ("06", "plombier", 1, 1, "Bref", "", "")]
    df = spark.createDataFrame(rows, "dept string, sector_slug string, page_no int, card_pos int, "
                                     "name string, phone string, officer string")
    n, widths = CLEANED_PREVIEW
    got = preview(df, n, widths).collect()
    big = sorted((r["rank"], len(r["name"]), len(r["phone"]), len(r["officer"])) for r in got if r["dept"] == "75")
    assert big == [(k, 35, 12, 25) for k in range(1, 6)]
    assert sorted(r["name"] for r in got if r["dept"] == "06") == ["Bref", "Court"]
    n, widths = ENRICHED_PREVIEW
    enriched = df.withColumns({"siret": F.lit("12345678900011"), "siren": F.lit("123456789")})
    assert sorted(r["rank"] for r in preview(enriched, n, widths).collect() if r["dept"] == "75") == [1, 2, 3]


def test_empty_lists_are_errors(spark):
    from leadsmith.operators import ledger
    from leadsmith.sources import lists

    lines = spark.createDataFrame([(0, "# only a comment"), (1, "   ")], "pos int, line string")
    sectors = spark.createDataFrame([(0, "boulangerie")], "pos bigint, line string")
    with pytest.raises(lists.EmptyListError):
        lists.read_departments(lines)
    with pytest.raises(lists.EmptyListError):
        ledger.work_grid(lists.read_departments(lines, check=False), lists.read_sectors(sectors))
    with pytest.raises(lists.EmptyListError):
        lists.read_sectors(spark.createDataFrame([(0, " ")], "pos bigint, line string"))
