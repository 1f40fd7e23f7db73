"""The ledger's state from a snapshot and later records equals the state from all records.  Rows are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from leadsmith.operators import ledger
from leadsmith.plans import build as B
from leadsmith.plans import jobs
from leadsmith.sources import store
from leadsmith.sources.ledger_snapshots import recent_records, snapshot_ledger
from leadsmith.sources.pages import table_path


def _append(spark, path, *rows):
    records = spark.createDataFrame([(seq, "06", unit, status, n, None) for seq, unit, status, n in rows], ledger.LEDGER_SCHEMA)
    store.write_ledger(records.coalesce(1), path)


def _state(records):
    return sorted((r.sector_slug, r.status, r.rows, r.seq) for r in ledger.upsert_ledger(records).collect())


def test_snapshots_and_later_records_give_the_whole_state(spark, tmp_path):
    path, snapshots = str(tmp_path / "ledger"), str(tmp_path / "snapshots")
    _append(spark, path, (1, "bar", "in_progress", None), (9, "bar", "done", 4), (3, "spa", "failed", 0))
    assert recent_records(ledger.read_ledger_table(spark, path), snapshots).count() == 3  # no snapshot yet
    snapshot_ledger(spark, path, snapshots)
    covered = [n for n in os.listdir(path) if n.startswith("part-")]

    # A late record with an early number, one that replaces, and a new unit.
    _append(spark, path, (2, "bar", "failed", 0), (12, "spa", "done", None), (13, "gym", "done", 1))
    want = [("bar", "done", 4, 9), ("gym", "done", 1, 13), ("spa", "done", None, 12)]
    assert _state(ledger.read_ledger_table(spark, path)) == want
    for name in covered:  # files in the snapshot are not opened any more
        open(f"{path}/{name}", "w").close()
    assert _state(recent_records(ledger.read_ledger_table(spark, path), snapshots)) == want
    snapshot_ledger(spark, path, snapshots)
    assert _state(recent_records(ledger.read_ledger_table(spark, path), snapshots)) == want


def test_a_snapshot_that_stops_half_way_changes_nothing(spark, tmp_path):
    path, snapshots = str(tmp_path / "ledger"), str(tmp_path / "snapshots")
    _append(spark, path, (1, "bar", "in_progress", None))
    snapshot_ledger(spark, path, snapshots)
    _append(spark, path, (2, "bar", "done", 4))
    state = ledger.read_ledger_table(spark, path).withColumn("version", F.lit(2**62))
    state.write.mode("append").partitionBy("version").parquet(f"{snapshots}/state")  # and no list of files
    assert _state(recent_records(ledger.read_ledger_table(spark, path), snapshots)) == [("bar", "done", 4, 2)]


def test_an_empty_ledger_has_an_empty_state(spark, tmp_path):
    path, snapshots = str(tmp_path / "ledger"), str(tmp_path / "snapshots")
    store.write_ledger(spark.createDataFrame([], ledger.LEDGER_SCHEMA), path)
    for _ in range(2):
        snapshot_ledger(spark, path, snapshots)
        assert _state(recent_records(ledger.read_ledger_table(spark, path), snapshots)) == []


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_the_job_gives_the_ledgers_state(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    got, want = jobs.snapshot_ledger(spark, root), jobs.upsert_ledger(spark, root)
    assert got.schema == want.schema and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_a_run_that_starts_from_a_snapshot_has_the_same_pending_units(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    snapshot_ledger(spark, table_path(root, "ledger_events"), str(tmp_path))
    got, want = (B.pending(B.Captures.from_folder(spark, root, snapshots=folder)) for folder in (str(tmp_path), None))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []
