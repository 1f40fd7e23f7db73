"""Whole-run properties on the sf0.01 captures, retrying failed units so that units are rebuilt.

Enrichment never changes the row count, the cleaning funnel adds up, every kept row is published
exactly once, each processed unit gets one outcome, and a rerun over the new ledger has nothing left.
"""

import os

import pytest
from pyspark.sql import functions as F

from leadsmith.operators import cleaning, ledger
from leadsmith.plans import build as B
from leadsmith.sources import store

UNIT = ["dept", "sector_slug"]


@pytest.fixture(scope="module")
def captures(spark, data_dir):
    return B.Captures.from_folder(spark, os.path.join(data_dir, "sf0.01"))


def test_enrichment_keeps_rows_and_funnel_adds_up(spark, captures):
    raw = B.scrape_listings(captures, retry_failed=True)
    enriched = B.enrich(raw, captures)
    cleaned = cleaning.clean_leads(enriched)
    n = raw.count()
    assert n > 0
    assert enriched.count() == n
    assert cleaned.count() == n
    funnel = cleaning.cleaning_funnel(cleaned).collect()
    assert sum(r["total"] for r in funnel) == n
    for r in funnel:
        assert r["total"] == r["no_phone"] + r["no_officer"] + r["kept"]
        assert 0 <= r["names_changed"] <= r["kept"]


def test_build_publishes_kept_rows_once(spark, captures, data_dir, tmp_path):
    run = str(tmp_path)
    res = B.build_leads(spark, captures, f"{run}/store", run, f"{run}/ledger", retry_failed=True)
    leads = res.leads
    kept_n = leads.count()
    assert kept_n > 0
    nulls = leads.select([F.count_if(F.col(c).isNull()).alias(c) for c in leads.columns]).first()
    assert all(v == 0 for v in nulls)

    published = store.read_store(spark, f"{run}/store")
    assert published.count() == kept_n
    assert published.select(*B.ROW_KEY).distinct().count() == kept_n

    per_unit = {(r["dept"], r["sector_slug"]): r["count"] for r in leads.groupBy(*UNIT).count().collect()}
    outcomes = res.outcomes.collect()
    assert outcomes
    for r in outcomes:
        unit = (r["dept"], r["sector_slug"])
        if r["status"] == "done":
            assert r["reason"] is None and r["kept_rows"] == per_unit[unit] > 0
        else:
            assert r["reason"] in ("blocked", "no_rows", "no_valid_rows") and unit not in per_unit

    records = ledger.read_ledger_table(spark, f"{run}/ledger")
    by_status = {r["status"]: r["count"] for r in records.groupBy("status").count().collect()}
    assert by_status.pop("in_progress") == sum(by_status.values()) == len(outcomes)
    assert records.select("seq").distinct().count() == records.count()

    # Store reports: inventory per unit in order with a last total row; lookups by department.
    inventory = [tuple(r) for r in store.published_inventory(published).collect()]
    assert inventory[-1] == (None, None, kept_n)
    assert inventory[:-1] == sorted((d, s, n) for (d, s), n in per_unit.items())
    some_dept = inventory[0][0]
    lookup = {r["sector_slug"]: r["records"] for r in store.department_lookup(spark, f"{run}/store", some_dept).collect()}
    assert lookup == {s: n for (d, s), n in per_unit.items() if d == some_dept}
    assert store.department_lookup(spark, f"{run}/store", "zz").count() == 0
    files = store.read_published(spark, f"{run}/store").collect()
    assert {(r["dept"], r["sector_slug"]) for r in files} == set(per_unit)
    assert all(r["size_bytes"] > 0 for r in files)

    # Publishing the same rows again replaces each unit instead of adding to it.
    store.publish_leads(res.leads, f"{run}/store")
    assert store.read_store(spark, f"{run}/store").count() == kept_n

    # Over the new ledger, every unit that now has a record is done or failed: nothing captured is pending.
    again = B.Captures.from_folder(spark, os.path.join(data_dir, "sf0.01"), ledger_paths=[f"{run}/ledger"])
    captured = again.listing.select(*UNIT).distinct()
    assert B.pending(again, False).join(captured, UNIT, "left_semi").count() == 0



def test_raw_listing_csv_round_trip(spark, captures, tmp_path):
    """Raw rows written per unit as BOM-marked CSV read back field for field, in page and card order."""
    from leadsmith.operators.ranking import positions
    from leadsmith.sources.lead_files import read_lead_csv_files

    rows = B.scrape_listings(captures, retry_failed=True)
    # Made-up awkward names: quotes, delimiters and a newline inside one field.
    odd = rows.withColumn("name", F.when(F.col("card_pos") == 0, F.concat(F.lit('Le "Petit", Four;\n'), "name"))
                          .otherwise(F.col("name")))
    path = str(tmp_path / "raw")
    store.write_raw_listings(odd, path)
    back = read_lead_csv_files(spark, path)
    assert back.select("path").distinct().count() == odd.select(*UNIT).distinct().count()  # one file per unit
    unit = r"/dept=([^/]*)/sector_slug=([^/]*)/[^/]*$"
    back = back.select(F.regexp_extract("path", unit, 1).alias("dept"), F.regexp_extract("path", unit, 2).alias("sector_slug"),
                       "path", F.col("row_no").alias("r"), "name", "phone", "detail_url", "postcode")
    got = positions(back, UNIT, ["path", "r"], name="n").select(*UNIT, "n", "name", "phone", "detail_url", "postcode")
    want = positions(odd, UNIT, ["page_no", "card_pos"], name="n").select(*UNIT, "n", "name", "phone", "detail_url", "postcode")
    assert want.count() > 0
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
