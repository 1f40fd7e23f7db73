"""Parsing tasks keep few pages in memory, whatever the table's size, and parse each page once."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadsmith.operators.parsing import _map_pages


def test_memory_does_not_follow_the_number_of_pages(spark):
    def resident_mb(html):
        with open("/proc/self/statm") as f:
            return {"mb": int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") // 2**20}

    def most(n):
        pages = spark.range(0, n, 1, 1).select("id", F.repeat(F.lit("x"), 30_000).alias("html"))
        return _map_pages(pages, [T.StructField("mb", T.IntegerType())], resident_mb).agg(F.max("mb")).first()[0]

    assert most(3_000) - most(50) < 30


def test_a_filter_on_parsed_fields_does_not_parse_pages_again(spark):
    calls = spark.sparkContext.accumulator(0)

    def length(html):
        calls.add(1)
        return {"n": len(html)}

    pages = spark.range(40).select("id", F.repeat(F.lit("x"), F.col("id").cast("int")).alias("html"))
    parsed = _map_pages(pages, [T.StructField("n", T.IntegerType())], length)
    assert parsed.filter("n >= 10").select("id", "n").count() == 30
    assert calls.value == 40
