"""Identifiers in pages stand alone: no letter, digit or underscore touches them."""

from datetime import datetime

from leadsmith.operators.legal import scan_identifiers


def test_only_standalone_runs_of_digits_count(spark):
    siret, siren = "12345678901234", "123456789"
    pages = {  # made-up page texts
        f"{siret}": ([siret], []),
        f"<b>{siren}</b> {siret}-{siren}": ([siret], [siren, siren]),
        f"é{siret} _{siren} {siret}a {siren}_ ٣{siren}": ([], []),
        f"{siret}5 {siret}\n{siret} 0{siren}": ([siret, siret], []),
        "": ([], []),
        None: ([], []),
    }
    rows = [(str(i), html, datetime(2026, 1, 1)) for i, html in enumerate(pages)]
    got = scan_identifiers(spark.createDataFrame(rows, "url string, html string, fetched_at timestamp")).collect()
    assert {r.url: (r.tokens14, r.tokens9) for r in got} == {str(i): found for i, found in enumerate(pages.values())}
