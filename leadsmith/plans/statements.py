"""DuckDB statements that state what some jobs return, over the tables registered as views by name.

They are an independent check of the Spark jobs: each is written from the job's definition, not from
its plan, and the tests run both over the same tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources

# Job name -> statement file in the ``sql`` folder beside this module.
STATEMENTS = {
    "read_departments": "department_list.sql",
    "read_sectors": "sector_list.sql",
    "slugify_sectors": "sector_slugs.sql",
    "work_grid": "work_grid.sql",
    "upsert_ledger": "current_ledger.sql",
    "ledger_summary": "ledger_summary.sql",
    "status_board": "status_board.sql",
    "pending_units": "pending_units.sql",
    "scan_identifiers": "identifier_tokens.sql",
    "latest_captures": "latest_captures.sql",
    "read_ledger": "ledger_snapshot_entries.sql",
    "read_pages": "listing_page_rows.sql",
    "ledger_live_state": "ledger_state.sql",
}


def statement(job: str) -> str:
    """The SQL text stating ``job``'s result."""
    return resources.files("leadsmith.plans").joinpath("sql", STATEMENTS[job]).read_text(encoding="utf-8")
