"""Ledger records read as a stream and kept as the current state per unit.

A streaming aggregation keeps, per unit, the record with the highest ``seq`` (``max_by`` state in the
state store), so records may arrive in any order and any batch split, and repeated records change
nothing.  The state and the source offsets live in the checkpoint, so a restarted query resumes
without counting a record twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.operators.ledger import LEDGER_SCHEMA
from leadsmith.session import stream_source

UNIT = ["dept", "sector_slug"]


def live_state(events: DataFrame) -> DataFrame:
    rec = F.struct("status", "rows", "seq")
    return events.groupBy(*UNIT).agg(F.max_by(rec, F.col("seq")).alias("r"))


def run_ledger_state(spark: SparkSession, source: str, state_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the ledger records under ``source`` into ``state_path`` and return the current state.

    All waiting files are handled in one batch unless ``max_files_per_trigger`` asks for smaller ones: every
    batch saves the whole state and reports each of its tasks to the driver, however few records it brings.
    """
    folder, options = stream_source(spark, source)
    if max_files_per_trigger:
        options = options | {"maxFilesPerTrigger": max_files_per_trigger}
    stream = spark.readStream.schema(LEDGER_SCHEMA).options(**options).parquet(folder)

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.select(*UNIT, "r.status", "r.rows", "r.seq").write.mode("overwrite").parquet(state_path)

    query = (live_state(stream).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
             .foreachBatch(save).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(state_path)
