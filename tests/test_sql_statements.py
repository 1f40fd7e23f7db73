"""Each job that plain SQL can state is compared with its DuckDB statement over the same tables."""

import os
from collections import Counter
from datetime import datetime

import duckdb
import pytest

from leadsmith.plans import jobs
from leadsmith.plans.statements import STATEMENTS, statement

TABLES = ("listing_pages", "detail_pages", "search_pages", "company_pages", "dept_lines", "sector_lines",
          "ledger_events", "ledger_snapshots", "lead_exports", "unit_arrivals")


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_dir, folder, job):
    root = os.path.join(data_dir, folder)
    df = getattr(jobs, job)(spark, root)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    names, rows = _duck(root, statement(job))
    want = Counter(tuple(_norm(v) for v in r) for r in rows)
    assert df.columns == names
    assert got == want, (job, list((got - want).items())[:3], list((want - got).items())[:3])
