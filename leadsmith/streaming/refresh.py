"""Arrival-driven refresh: build and publish each unit as soon as its capture is complete.

``unit_arrivals`` is read as a stream; each micro-batch names finished units.  Only complete units
arrive, and their pages are read in batch, so one unit is never split across micro-batches and the
stream needs no watermark or state.  Per micro-batch (``foreachBatch``):

1. arrivals are matched to the work grid by ``(dept, slug of sector)``; others are ignored;
2. units whose current ledger status is done (or failed, unless retrying) are skipped, so a unit
   that arrives again after it was published is not rebuilt;
3. the remaining units are marked ``in_progress`` in the ledger, built, published (replacing only
   those units) and given their outcome.  A unit that fails is recorded as failed; the others are built.

Captured pages are parsed once: each batch parses only the page files that arrived since the one before.

The checkpoint records which arrivals were handled, so a restart neither loses nor repeats a unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadsmith.functions import slugify
from leadsmith.operators import ledger
from leadsmith.plans import build as B
from leadsmith.profile import DEFAULT_PROFILE, SiteProfile
from leadsmith.session import WorkTables, stream_source
from leadsmith.sources import store

UNIT = ["dept", "sector_slug"]
ARRIVAL_SCHEMA = T.StructType([
    T.StructField("arrival_id", T.LongType()), T.StructField("dept", T.StringType()),
    T.StructField("sector", T.StringType()), T.StructField("arrived_at", T.TimestampNTZType()),
])


def refresh_leads(spark: SparkSession, root: str, arrivals_path: str, run_folder: str,
                  retry_failed: bool = False, profile: SiteProfile = DEFAULT_PROFILE,
                  max_files_per_trigger: int | None = None) -> str:
    """Run the refresh stream until every arrival so far is handled; returns the store root.

    All waiting notices are handled in one batch unless
    ``max_files_per_trigger`` asks for smaller ones.
    """
    store_root, ledger_path = f"{run_folder}/store", f"{run_folder}/ledger"
    spark.createDataFrame([], ledger.LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)
    store.ensure_store(spark, store_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        c = B.Captures.from_folder(spark, root, ledger_paths=[ledger_path], parsed=f"{run_folder}/parsed")
        arrived = batch.select("dept", slugify("sector").alias("sector_slug")).distinct()
        todo = B.pending(c, retry_failed).join(arrived, UNIT, "left_semi")
        todo = WorkTables(spark, "arrived-units").write(todo, "units")
        if not todo.isEmpty():
            B.build_leads(spark, c, store_root, f"{run_folder}/batches/{batch_id}", ledger_path,
                          profile=profile, units=todo)

    folder, options = stream_source(spark, arrivals_path)
    if max_files_per_trigger:
        options = options | {"maxFilesPerTrigger": max_files_per_trigger}
    stream = spark.readStream.schema(ARRIVAL_SCHEMA).options(**options).parquet(folder)
    query = (stream.writeStream.option("checkpointLocation", f"{run_folder}/checkpoint")
             .foreachBatch(handle).trigger(availableNow=True).start())
    query.awaitTermination()
    return store_root
