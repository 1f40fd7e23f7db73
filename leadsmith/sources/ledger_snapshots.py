"""Snapshots of the ledger, so that runs need not read its whole history.

A snapshot holds each unit's current record and the names of the record files that it covers.  Readers take
the last snapshot and only the files that it does not name.  Coverage goes by file and not by number, because
a run that claimed its numbers early may write them late.  The ledger itself is never changed, and earlier
snapshots stay until their owner removes them.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadsmith.operators.ledger import LEDGER_SCHEMA, read_ledger_table, upsert_ledger

VERSION = T.StructField("version", T.LongType())
STATE = T.StructType([*LEDGER_SCHEMA.fields, VERSION])
COVERED = T.StructType([T.StructField("file_name", T.StringType()), VERSION])


def _last_snapshot(spark: SparkSession, snapshots: str) -> tuple[int, list[str]] | None:
    """The last complete snapshot's version and the files it covers; the list of files is written last."""
    try:
        files = spark.read.schema(COVERED).parquet(f"{snapshots}/files")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    version = files.agg(F.max("version")).first()[0]
    return version and (version, [r.file_name for r in files.filter(F.col("version") == version).collect()])


def recent_records(records: DataFrame, snapshots: str) -> DataFrame:
    """Each unit's record in the last snapshot, and those of ``records`` (a ledger as read) written since.

    ``upsert_ledger`` gives the same state for these rows as for all records.  Without a snapshot they are all
    records.
    """
    spark = records.sparkSession
    last = _last_snapshot(spark, snapshots)
    if last is None:
        return records
    version, covered = last
    state = spark.read.schema(STATE).parquet(f"{snapshots}/state").filter(F.col("version") == version).drop("version")
    # Spark applies a filter on file names when it lists the files, so covered ones are never opened.
    return state.unionByName(records.filter(~F.col("_metadata.file_name").isin(covered)))


def snapshot_ledger(spark: SparkSession, ledger_path: str, snapshots: str) -> None:
    """Save the ledger's current state below ``snapshots``, from the last snapshot and the records since.

    A run that stops half-way leaves the last snapshot in force.  An empty ledger gives a snapshot without rows.
    """
    records = read_ledger_table(spark, ledger_path)
    state = upsert_ledger(recent_records(records, snapshots)).select(*LEDGER_SCHEMA.names)
    covered = spark.createDataFrame([(path.rsplit("/", 1)[-1],) for path in records.inputFiles()], "file_name string")
    version = F.lit(time.time_ns()).alias("version")
    for rows, name in ((state, "state"), (covered, "files")):
        rows.select("*", version).write.mode("append").partitionBy("version").parquet(f"{snapshots}/{name}")
