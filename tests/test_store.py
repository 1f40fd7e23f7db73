"""The result store and the ledger when runs stop half-way or run at once.  All rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from leadsmith.operators import ledger
from leadsmith.plans.build import outcome_records
from leadsmith.sources import store


def _leads(spark, name, units, rows=3):
    leads = spark.createDataFrame([(d, s, n) for d, s in units for n in range(rows)], "dept string, sector_slug string, card_pos int")
    texts = {c: F.lit(name if c == "name" else "") for c in store.STORE_COLUMNS if c not in ("page_no", "card_pos")}
    return leads.withColumns({**texts, "page_no": F.lit(1)})


def _seen(spark, root):
    return sorted((r.dept, r.sector_slug, r.name, r["count"]) for r in
                  store.read_store(spark, root).groupBy("dept", "sector_slug", "name").count().collect())


def test_readers_see_whole_old_units_until_the_switch(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    store.publish_leads(_leads(spark, "old", [("06", "bar"), ("2A", "bar")]), root)
    old = [("06", "bar", "old", 3), ("2A", "bar", "old", 3)]
    assert _seen(spark, root) == old

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(store, "switch_versions", stop)
        with pytest.raises(KeyboardInterrupt):
            store.publish_leads(_leads(spark, "new", [("06", "bar")], rows=5), root)
    assert _seen(spark, root) == old and store.read_published(spark, root).count() == 2

    store.publish_leads(_leads(spark, "new", [("06", "bar")], rows=5), root)
    assert _seen(spark, root) == [("06", "bar", "new", 5), old[1]]
    assert store.read_published(spark, root).count() == 2
    store.publish_leads(_leads(spark, "none", [("06", "bar")]).limit(0), root)
    assert _seen(spark, root) == [("06", "bar", "new", 5), old[1]]


def test_runs_at_once_get_different_record_numbers(spark, tmp_path):
    path = str(tmp_path / "ledger")
    events = spark.createDataFrame([(7, "06", "bar", "failed", None, None)], ledger.LEDGER_SCHEMA)
    outcomes = spark.createDataFrame([("06", "bar", "done", 1), ("75", "bar", "done", 2)], "dept string, sector_slug string, status string, rows long")
    for records in [outcome_records(outcomes, events, path) for _ in range(3)]:  # all numbered before any is written
        store.write_ledger(records, path)
    written = ledger.read_ledger_table(spark, path)
    assert written.count() == written.select("seq").distinct().count() == 6 and written.filter("seq <= 7").isEmpty()
