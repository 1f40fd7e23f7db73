"""Streams: the arrival-driven refresh gives the batch build's rows and resumes without repeats; the
streamed ledger state equals the batch upsert whatever the order and batch split."""

import os

from pyspark.sql import functions as F

from leadsmith.functions import slugify
from leadsmith.operators import ledger
from leadsmith.plans import build as B
from leadsmith.sources import store
from leadsmith.sources.pages import table_path
from leadsmith.streaming.ledger_state import run_ledger_state
from leadsmith.streaming.refresh import refresh_leads

UNIT = ["dept", "sector_slug"]


def test_refresh_matches_build_and_resumes(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    run = str(tmp_path / "refresh")
    store_root = refresh_leads(spark, root, table_path(root, "unit_arrivals"), run, retry_failed=True)
    got = sorted(map(tuple, store.read_store(spark, store_root).select(*B.BUILD_COLUMNS).collect()))

    b = str(tmp_path / "build")
    res = B.build_leads(spark, B.Captures.from_folder(spark, root), f"{b}/store", b, f"{b}/ledger", retry_failed=True)
    arrived = spark.read.parquet(table_path(root, "unit_arrivals")).select(
        "dept", slugify("sector").alias("sector_slug")).distinct()
    want = sorted(map(tuple, res.leads.join(arrived, UNIT, "left_semi").select(*B.BUILD_COLUMNS).collect()))
    assert want and got == want

    records = ledger.read_ledger_table(spark, f"{run}/ledger").count()
    statuses = {r["status"] for r in ledger.read_ledger_table(spark, f"{run}/ledger").collect()}
    assert statuses >= {"in_progress", "done"}
    # A restart on the same checkpoint handles nothing again: same rows, no new ledger records.
    refresh_leads(spark, root, table_path(root, "unit_arrivals"), run, retry_failed=True)
    assert sorted(map(tuple, store.read_store(spark, store_root).select(*B.BUILD_COLUMNS).collect())) == got
    assert ledger.read_ledger_table(spark, f"{run}/ledger").count() == records


def test_ledger_stream_equals_upsert(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    events = ledger.read_ledger_table(spark, table_path(root, "ledger_events"))
    # Split the records over several files in reverse seq order, so higher seqs arrive first.
    src = str(tmp_path / "events")
    ordered = events.withColumn("_part", (F.col("seq") % 5)).orderBy(F.desc("seq"))
    for part in range(5):
        ordered.filter(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(src)
    state = run_ledger_state(spark, src, str(tmp_path / "state"), str(tmp_path / "ck"), max_files_per_trigger=1)
    want = ledger.upsert_ledger(events).select(*UNIT, "status", "rows", "seq")
    assert sorted(map(tuple, state.collect())) == sorted(map(tuple, want.collect()))


def test_waiting_ledger_files_are_handled_in_one_batch(spark, tmp_path):
    src, checkpoint = str(tmp_path / "events"), tmp_path / "ck"
    for seq in (3, 1, 2):
        spark.sql(f"select {seq}L seq, '75' dept, 'café' sector_slug, 's{seq}' status, {seq}L rows, "
                  "timestamp_ntz '2026-03-01 10:00:00' updated_at").write.mode("append").parquet(src)
    state = run_ledger_state(spark, src, str(tmp_path / "state"), str(checkpoint))
    assert [tuple(r) for r in state.collect()] == [("75", "café", "s3", 3, 3)]
    assert [f.name for f in (checkpoint / "commits").iterdir() if f.name.isdigit()] == ["0"]
