"""Session settings the jobs rely on, and the shared work folder taken from the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that keep plans adaptive: AQE re-plans joins from runtime sizes (a small side becomes a
# broadcast only once its real size is known) and splits skewed shuffle partitions.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_settings(spark: SparkSession) -> SparkSession:
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for run outputs: ``spark.checkpoint.dir`` where the session has one.

    Else it is a folder named like the session's warehouse on the cluster's default file system, which
    every executor reaches; a ``file:`` warehouse is not used as such, because on a cluster each machine
    would write to its own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        checkpoint = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = checkpoint.get() if checkpoint.isDefined() else None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
        files = spark.sparkContext._jvm.org.apache.hadoop.fs
        default = files.FileSystem.get(spark.sparkContext._jsc.hadoopConfiguration())
        root = default.makeQualified(files.Path(f"{warehouse.rstrip('/')}/_leadsmith_work")).toString()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared work root for one run's outputs."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


class WorkTables:
    """Tables that one run writes for itself, all below one new folder of the shared work root.

    A written table cuts the lineage: later steps read its files instead of computing it again, and a
    lost executor does not send recovery back to the start.  ``drop`` removes a table that no later step
    reads; ``remove`` removes the whole folder, once the run's result has been saved elsewhere.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = new_run_folder(spark, label)
        self._written: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return the written table."""
        path = f"{self.folder}/{len(self._written)}-{name}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._written.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        for written, path in self._written:
            if any(written is table for table in tables):
                self._delete(path)

    def remove(self) -> None:
        self._delete(self.folder)

    def _delete(self, path: str) -> None:
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


def write_through(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a work folder of its own and return the written table."""
    return WorkTables(df.sparkSession, label).write(df, "table")


def stream_source(spark: SparkSession, path: str) -> tuple[str, dict]:
    """``(folder, options)`` to stream a table that may be a folder of files or one file.

    A file stream needs a folder; a table stored as a single file is streamed from its folder with
    a file-name filter.
    """
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        is_file = fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
    except Exception:  # without a local SparkContext the path is taken as a folder
        return path, {}
    if is_file:
        return str(hpath.getParent().toString()), {"pathGlobFilter": hpath.getName()}
    return path, {}
