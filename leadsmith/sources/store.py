"""Sinks and the published result store.

The store is a CSV dataset partitioned by ``dept`` and ``sector_slug``, with a folder for each version of a
unit.  A publish writes new versions of the units in its frame and then one small file that makes them the
current ones.  Readers follow these records, so they see each unit as it was before the publish or as it is
after it, wherever a run stops.  A unit with no rows writes nothing, and its earlier output stays.  Earlier
versions stay in place until the store's owner removes them.  Schemas are explicit, so codes such as ``06``
keep their zero.
"""

from __future__ import annotations

import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadsmith.profile import LEAD_FIELDS, LEAD_HEADERS, RAW_FIELDS

UNIT = ["dept", "sector_slug"]

CSV_WRITE = {
    "header": "true", "escape": '"', "quote": '"', "emptyValue": "", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
CSV_READ = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"', "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

STORE_COLUMNS = ["sector", "page_no", "card_pos"] + list(LEAD_FIELDS)
STORE_SCHEMA = T.StructType(
    [T.StructField("sector", T.StringType()), T.StructField("page_no", T.IntegerType()),
     T.StructField("card_pos", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in LEAD_FIELDS]
    + [T.StructField(c, T.StringType()) for c in [*UNIT, "version"]])
VERSIONS = "dept string, sector_slug string, version string"


PAGES_IN_FILE = 10_000  # results pages of one unit that share a file


def _by_unit(rows: DataFrame) -> DataFrame:
    """``rows`` in page and card order, dealt so that each unit is written as one file.

    A unit of more than ``PAGES_IN_FILE`` results pages gets several, which in name order keep its order.
    """
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.floor(F.col("page_no") / PAGES_IN_FILE)
    return rows.repartitionByRange(slices, *UNIT, part).sortWithinPartitions(*UNIT, "page_no", "card_pos")


def publish_leads(leads: DataFrame, root: str) -> None:
    """Replace the published output of every unit present in ``leads``; leave other units alone.

    Each unit is one file in page and card order.  ``leads`` is read twice.
    """
    version = f"{time.time_ns():020}-{uuid.uuid4().hex[:8]}"
    (_by_unit(leads.select(*STORE_COLUMNS, *UNIT)).withColumn("version", F.lit(version)).write.mode("append")
     .partitionBy(*UNIT, "version").options(**CSV_WRITE).csv(root))
    switch_versions(leads.select(*UNIT).distinct(), version, root)


def switch_versions(units: DataFrame, version: str, root: str) -> None:
    """Make ``version`` the current one of all ``units`` at once: the records are one file."""
    units.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(f"{root}/_versions")


def current_versions(spark: SparkSession, root: str) -> DataFrame:
    """``(dept, sector_slug, version)``: the last version recorded for each unit."""
    return spark.read.schema(VERSIONS).parquet(f"{root}/_versions").groupBy(*UNIT).agg(F.max("version").alias("version"))


def ensure_store(spark: SparkSession, root: str) -> None:
    """Create an empty store at ``root`` (a no-op when it exists), so readers never miss the folder."""
    empty = spark.createDataFrame([], STORE_SCHEMA)
    empty.write.mode("append").partitionBy(*UNIT, "version").options(**CSV_WRITE).csv(root)
    switch_versions(empty.select(*UNIT), "", root)


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """Published lead rows (CSV records, quoted newlines included), with ``dept`` and ``sector_slug``."""
    df = spark.read.schema(STORE_SCHEMA).options(**CSV_READ).csv(root)
    df = df.join(current_versions(spark, root), [*UNIT, "version"], "left_semi").select(*STORE_COLUMNS, *UNIT)
    return df.fillna("", subset=list(LEAD_FIELDS) + ["sector"])


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """One row per data file of the store's current units: its unit (from the file's location), path and size."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.csv").load(root).select("path", "length"))
    unit = r"/dept=([^/]*)/sector_slug=([^/]*)/version=([^/]*)/[^/]*$"
    found = files.select(*[F.url_decode(F.regexp_extract("path", unit, i)).alias(c) for i, c in enumerate([*UNIT, "version"], start=1)],
                         "path", F.col("length").cast("long").alias("size_bytes"))
    return found.join(current_versions(spark, root), [*UNIT, "version"], "left_semi").select(*UNIT, "path", "size_bytes")


def published_inventory(store: DataFrame) -> DataFrame:
    """Records per published unit, ordered by unit, with a last total row (unit columns null)."""
    per = store.groupBy(*UNIT).agg(F.count(F.lit(1)).alias("records"), F.lit(0).alias("_total"))
    total = store.agg(F.count(F.lit(1)).alias("records")).select(
        F.lit(None).cast("string").alias("dept"), F.lit(None).cast("string").alias("sector_slug"), "records",
        F.lit(1).alias("_total"))
    return per.unionByName(total).orderBy("_total", "dept", "sector_slug").drop("_total")


def department_lookup(spark: SparkSession, root: str, dept: str) -> DataFrame:
    """Published units of one department with their record counts; nothing for an unknown code.

    The filter on the partition column prunes the scan to that department's folders.
    """
    df = read_store(spark, root).filter(F.col("dept") == dept)
    return df.groupBy(*UNIT).agg(F.count(F.lit(1)).alias("records"))


def write_raw_listings(rows: DataFrame, root: str) -> None:
    """Each unit's raw rows as headed UTF-8 CSV with a byte-order mark and the eight French headers.

    A unit's output is replaced as a whole (dynamic partition overwrite) and is one file in page and card order.
    """
    heads = [h for h, _ in LEAD_HEADERS[:8]]
    cols = [F.col(c).alias(("\ufeff" + h) if i == 0 else h) for i, (h, c) in enumerate(zip(heads, RAW_FIELDS))]
    (_by_unit(rows).select(*cols, *UNIT).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*UNIT)
     .options(**CSV_WRITE).csv(root))


def write_stage(rows: DataFrame, path: str, columns, headers: bool = True) -> DataFrame:
    """Project ``rows`` onto exactly ``columns`` (extra dropped, missing filled ``''``) and save as CSV."""
    present = set(rows.columns)
    proj = [F.coalesce(F.col(c), F.lit("")).alias(c) if c in present else F.lit("").alias(c) for c in columns]
    staged = rows.select(*proj)
    staged.write.mode("overwrite").options(**CSV_WRITE).option("header", str(headers).lower()).csv(path)
    return staged


def write_ledger(records: DataFrame, ledger_path: str) -> None:
    """Append flat ledger records (parquet); the ledger is never rewritten in place."""
    records.write.mode("append").parquet(ledger_path)


def claim_numbers(spark: SparkSession, ledger_path: str, after: int) -> int:
    """A number above ``after`` that starts a range of 2**32 record numbers no other run gets.

    A run claims a range by creating a file that must not exist, so of two runs at once only one succeeds and
    the other takes the next range.
    """
    spark_files = spark.sparkContext._jvm.org.apache.hadoop.fs
    number = (after >> 32) + 1
    while True:
        claim = spark_files.Path(f"{ledger_path}/_claims/{number}")
        try:
            claim.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(claim, False).close()
            return number << 32
        except Py4JJavaError as error:
            if "AlreadyExists" not in error.java_exception.getClass().getName():
                raise
        number += 1


def write_ledger_json(docs: DataFrame, path: str) -> None:
    """Save the per-department JSON documents as one JSON-lines dataset."""
    docs.select("dept", "doc").write.mode("overwrite").json(path)
