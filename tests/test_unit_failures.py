"""A unit whose pages break the run is recorded as failed; the other units are built and published."""

import os
from dataclasses import replace

from pyspark.sql import functions as F

from leadsmith.operators import ledger
from leadsmith.plans import build as B
from leadsmith.sources import store

UNIT = ["dept", "sector_slug"]


def test_failing_unit_leaves_the_others_alone(spark, data_dir, tmp_path):
    run = str(tmp_path)
    c = B.Captures.from_folder(spark, os.path.join(data_dir, "sf0.01"))
    units = B.pending(c, retry_failed=True).join(c.listing.select(*UNIT).distinct(), UNIT, "left_semi")
    units = units.orderBy(*UNIT).limit(3).select(*UNIT)
    names = [tuple(r) for r in units.collect()]
    assert len(names) == 3
    good = B.build_leads(spark, c, f"{run}/good/store", f"{run}/good", f"{run}/good/ledger", units=units)
    want = {(r["dept"], r["sector_slug"]): tuple(r) for r in good.outcomes.collect()}
    bad = max(names, key=lambda unit: want[unit][5])

    broken = (F.col("dept") == bad[0]) & (F.col("sector_slug") == bad[1])
    listing = c.listing.withColumn("html", F.when(broken, F.raise_error(F.lit("made-up fault"))).otherwise(F.col("html")))
    result = B.build_leads(spark, replace(c, listing=listing), f"{run}/store", run, f"{run}/ledger", units=units)
    got = {(r["dept"], r["sector_slug"]): tuple(r) for r in result.outcomes.collect()}
    assert got == want | {bad: (*bad, "failed", "error", None, 0)}
    kept = good.leads.filter(~((F.col("dept") == bad[0]) & (F.col("sector_slug") == bad[1])))
    rows = sorted(map(tuple, kept.collect()))
    assert sorted(map(tuple, result.leads.collect())) == rows
    assert sorted(map(tuple, store.read_store(spark, f"{run}/store").select(*B.BUILD_COLUMNS).collect())) == rows
    records = ledger.upsert_ledger(ledger.read_ledger_table(spark, f"{run}/ledger")).collect()
    assert {(r["dept"], r["sector_slug"]): (r["status"], r["rows"]) for r in records} == {
        unit: (o[2], o[4]) for unit, o in got.items()}
