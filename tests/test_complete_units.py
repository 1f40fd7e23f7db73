"""Units are announced once, with the page that completes them, whatever the order of arrival.

All pages below are made up for the test.
"""

from datetime import datetime

import pytest

from leadsmith.streaming.complete_units import announce_complete_units

SCHEMA = "page_id bigint, dept string, sector string, page_no int, url string, html string, fetched_at timestamp_ntz"
CARD = '<li class="bi" id="bi-1"><h3>Maison</h3></li>'
ON, LAST, EMPTY = f'{CARD}<a id="pagination-next" href="/p">x</a>', CARD, '<a id="pagination-next" href="/p">x</a>'
# The files of pages in order of arrival, and the units announced with each.
FILES = [
    ([("06", "Bar", 3, LAST), ("06", "Bar", 1, ON), ("75", "Bar", 1, None), ("13", "Bar", 1, ON)], []),
    ([("06", "BAR", 2, ON), ("75", "Bar", 2, LAST), ("13", "Bar", 3, LAST), ("2A", "Bar", 1, EMPTY)], [("06", "bar"), ("2A", "bar")]),
    ([("06", "Bar", 3, LAST), ("06", "Bar", 4, ON), ("13", "Bar", 1, LAST), ("2A", "Bar", 1, ON)], [("13", "bar")]),
    ([("75", "Bar", 1, ON), ("99", "Bar", 1, ON), ("98", "Bar", 0, LAST)], [("75", "bar")]),
]


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 2, 1, 0]])
def test_each_unit_is_announced_once(spark, tmp_path, order):
    source, folder = str(tmp_path / "pages"), str(tmp_path / "announced")
    expected = []
    for k in order:
        rows, units = FILES[k]
        table = [(10 * k + i, d, s, n, "u", html, datetime(2026, 5, 1)) for i, (d, s, n, html) in enumerate(rows)]
        spark.createDataFrame(table, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        expected += units
        got = sorted((r.dept, r.sector_slug) for r in announce_complete_units(spark, source, folder, 1).collect())
        if order[0] == 0:
            assert got == sorted(expected)
    assert got == sorted(expected)
