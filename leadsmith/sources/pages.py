"""Scans of the captured-page tables with fixed schemas (no inference, codes keep leading zeros)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from leadsmith.functions import slugify

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*cols):
    return T.StructType([T.StructField(n, t) for n, t in cols])


PAGE_SCHEMAS = {
    "listing": _schema(("page_id", L), ("dept", S), ("sector", S), ("page_no", I), ("url", S), ("html", S),
                       ("fetched_at", TS)),
    "detail": _schema(("url", S), ("html", S), ("fetched_at", TS)),
    "search": _schema(("lookup_key", S), ("final_url", S), ("html", S), ("fetched_at", TS)),
    "company": _schema(("url", S), ("html", S), ("fetched_at", TS)),
}
PAGE_TABLES = {"listing": "listing_pages", "detail": "detail_pages", "search": "search_pages",
               "company": "company_pages"}


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_pages(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Scan one captured-page table (``kind`` is listing, detail, search or company).

    Rows come back unchanged, repeats and null html included; listing pages gain ``sector_slug``.
    ``path`` is the table itself; the parquet scan prunes columns and pushes filters.
    """
    df = spark.read.schema(PAGE_SCHEMAS[kind]).parquet(path)
    if kind == "listing":
        df = df.withColumn("sector_slug", slugify("sector"))
    return df


def read_table(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """``read_pages`` on the table of that kind inside the folder ``root``."""
    return read_pages(spark, table_path(root, PAGE_TABLES[kind]), kind)

