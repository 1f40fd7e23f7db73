"""Parsed captures, kept between runs: every file of a page table is parsed once.

A page table is a folder that captures add files to.  Here it is read as a file stream whose progress is kept
beside the parsed rows, so a run parses only the files that are new since the last one, and a run that stops
half-way goes on where it stopped.  Files must not be changed in place.

Parsed results pages lie in a folder for each unit, so a build of a few units reads only theirs.  All parsed
tables are narrow: page bodies stay in the capture tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.functions import slugify
from leadsmith.operators import legal, listings, officers
from leadsmith.profile import DEFAULT_PROFILE, SiteProfile
from leadsmith.session import stream_source
from leadsmith.sources.pages import PAGE_SCHEMAS, PAGE_TABLES, table_path

UNIT = ["dept", "sector_slug"]
PAGES_IN_FILE = 1000  # results pages of one unit that share a file


def parse(pages: DataFrame, kind: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The narrow rows that later steps need of captured pages; pages that are parsed already stay as they are."""
    if "html" not in pages.columns:
        return pages
    if kind == "listing":
        return listings.parse_listings(pages, profile)
    if kind == "detail":
        return legal.extract_legal_fields(pages)
    if kind == "search":
        return officers.resolve_company_url(pages, profile)
    return officers.merge_officers(officers.officer_candidates(pages))


def parsed_table(spark: SparkSession, root: str, kind: str, folder: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Parse the files that the page table below ``root`` gained since the last call, and return all parsed rows.

    ``folder`` keeps the rows and the progress; one call at a time may use it.
    """
    source, options = stream_source(spark, table_path(root, PAGE_TABLES[kind]))
    pages = spark.readStream.schema(PAGE_SCHEMAS[kind]).options(**options).parquet(source)
    if kind == "listing":
        pages = pages.withColumn("sector_slug", slugify("sector"))
    rows = parse(pages, kind, profile)
    schema, writer = rows.schema, rows.writeStream
    if kind == "listing":
        writer = rows.repartition(*UNIT, F.floor(F.col("page_no") / PAGES_IN_FILE)).writeStream.partitionBy(*UNIT)
    writer.option("checkpointLocation", f"{folder}/{kind}-progress").trigger(availableNow=True).start(
        f"{folder}/{kind}").awaitTermination()
    return spark.read.schema(schema).parquet(f"{folder}/{kind}").select(*schema.names)
