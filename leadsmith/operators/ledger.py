"""Run-state jobs: the ledger of unit outcomes, the work grid and the units still to run.

The ledger is an append-only table of records ``(seq, dept, sector_slug, status, rows, updated_at)``;
the current state of a unit is its record with the highest ``seq``, found with a partially aggregated
``max_by`` (storage order and ``updated_at`` do not decide).  Saved JSON ledger files are read and
written at the boundary only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadsmith.functions import slugify
from leadsmith.operators.ranking import positions
from leadsmith.profile import DEFAULT_PROFILE, SiteProfile

UNIT = ["dept", "sector_slug"]

LEDGER_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("dept", T.StringType()),
    T.StructField("sector_slug", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])


def read_ledger_table(spark, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def whole_seconds(time: Column) -> Column:
    """A local time cut to whole seconds; no session time zone takes part, so no hour is skipped or repeated."""
    return F.to_timestamp_ntz(F.substring(time.cast("string"), 1, 19))


def upsert_ledger(events: DataFrame) -> DataFrame:
    """Current state: per unit the whole record with the highest ``seq`` (a null ``rows`` wins too)."""
    rec = F.struct("status", "rows", whole_seconds(F.col("updated_at")).alias("updated_at"),
                   "seq")
    return events.groupBy(*UNIT).agg(F.max_by(rec, F.col("seq")).alias("r")).select(*UNIT, "r.*")


def ledger_summary(state: DataFrame) -> DataFrame:
    """Done and failed counts per department, plus a total row with ``dept`` null."""
    agg = state.rollup("dept").agg(
        F.count_if(F.col("status") == "done").alias("done"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(~F.col("status").isin("done", "failed")).alias("in_progress"),
        F.grouping("dept").alias("_total"),
    )
    return agg.select(F.when(F.col("_total") == 1, F.lit(None)).otherwise(F.col("dept")).alias("dept"),
                      "done", "failed", "in_progress")


def work_grid(departments: DataFrame, sectors: DataFrame) -> DataFrame:
    """Every listed department with every listed sector, each unit once, in list order.

    A repeated department keeps its first position; sectors sharing a slug keep the first line's text.
    An empty department list is an error.
    """
    depts = departments.groupBy("dept").agg(F.min("pos").cast("int").alias("dept_pos"))
    if depts.isEmpty():
        from leadsmith.sources.lists import EmptyListError

        raise EmptyListError("the department list is empty")
    secs = sectors.withColumn("sector_slug", slugify("sector")).groupBy("sector_slug").agg(
        F.min_by("sector", "pos").alias("sector"), F.min("pos").cast("long").alias("sector_pos"))
    return depts.crossJoin(secs).select("dept", "sector_slug", "sector", "dept_pos", "sector_pos")


def skip_statuses(retry_failed: bool):
    return ["done", "failed"] if not retry_failed else ["done"]


def pending_units(grid: DataFrame, state: DataFrame, retry_failed: bool = False) -> DataFrame:
    """Grid units whose current status is not done (nor failed unless retrying); others always stay."""
    skip = state.filter(F.col("status").isin(skip_statuses(retry_failed))).select(*UNIT)
    return grid.join(skip, UNIT, "left_anti")


def status_board(grid: DataFrame, state: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every grid unit with its position, status, rows and time; ``à faire`` when never recorded."""
    placed = positions(grid.withColumn("_all", F.lit(0)), ["_all"], ["dept_pos", "sector_pos"]).drop("_all")
    joined = placed.join(state.select(*UNIT, "status", "rows", "updated_at"), UNIT, "left")
    return joined.select("position", *UNIT, F.coalesce("status", F.lit(profile.todo_status)).alias("status"),
                         "rows", "updated_at")


def ledger_documents(state: DataFrame) -> DataFrame:
    """One nested JSON document per department: ``{"secteurs": {slug: {status, rows, updated_at}}}``.

    Built with ``map_from_entries(collect_list)`` per department; a department holds one entry per
    sector, so the collected group is bounded by the sector list.
    """
    entry = F.struct(
        F.col("sector_slug").alias("key"),
        F.struct("status", "rows", F.replace(F.substring(F.col("updated_at").cast("string"), 1, 19), F.lit(" "), F.lit("T")).alias("updated_at"))
        .alias("value"))
    docs = state.groupBy("dept").agg(F.map_from_entries(F.collect_list(entry)).alias("secteurs"))
    return docs.select("dept", F.to_json(F.struct("secteurs"), {"ignoreNullFields": "false"}).alias("doc"))


SNAPSHOT_LEAF = T.MapType(T.StringType(), T.StringType())


def read_ledger_snapshots(snapshots: DataFrame) -> DataFrame:
    """Flatten saved ledger files into one row per ``(snapshot_id, dept, sector_slug)``.

    Empty or invalid bodies give nothing; a department in the old flat form (a ``status`` key and no
    ``secteurs`` key) gives nothing.  Leaves are read as strings so one odd entry cannot null a file.
    """
    body = F.from_json(F.col("body"), T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType())),
                       {"mode": "PERMISSIVE"})
    depts = snapshots.select("snapshot_id", F.explode(body).alias("dept", "entry"))
    new_form = F.map_contains_key("entry", "secteurs")
    sectors = depts.filter(new_form).select(
        "snapshot_id", "dept",
        F.explode(F.from_json(F.col("entry")["secteurs"], T.MapType(T.StringType(), T.StringType())))
        .alias("sector_slug", "leaf"))
    leaf = F.from_json("leaf", SNAPSHOT_LEAF)
    rows = leaf["rows"].try_cast("bigint")
    written = F.when(leaf["updated_at"].rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$"), leaf["updated_at"])
    return sectors.select(
        F.col("snapshot_id").cast("long"), "dept", "sector_slug", leaf["status"].alias("status"),
        rows.alias("rows"), written.try_cast("timestamp_ntz").alias("updated_at"))
