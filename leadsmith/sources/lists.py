"""The department and sector lists, read from line tables or from plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadsmith.functions import ustrip


class EmptyListError(ValueError):
    """Raised when a list file leaves no usable entry."""


def lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """``(pos, line)`` rows of text files, pos counting lines from 0 within each file."""
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("pos", "line"))


def _require_rows(df: DataFrame, what: str) -> DataFrame:
    if df.limit(1).count() == 0:
        raise EmptyListError(f"the {what} list is empty")
    return df


def read_departments(lines: DataFrame, check: bool = True) -> DataFrame:
    """Department codes: each line cut at its first ``#``, stripped, blanks dropped; order kept.

    A code listed twice gives two rows.  Codes stay text (``06``, ``2A``).  An empty result raises.
    """
    dept = ustrip(F.substring_index(F.col("line"), "#", 1))
    out = lines.select(F.col("pos").cast("int").alias("pos"), dept.alias("dept")).filter(F.col("dept") != "")
    return _require_rows(out, "department") if check else out


def read_sectors(lines: DataFrame, check: bool = True) -> DataFrame:
    """Sector texts: lines stripped, blanks dropped; ``#`` is ordinary text; case and repeats kept."""
    out = lines.select(F.col("pos").cast("long").alias("pos"), ustrip("line").alias("sector")).filter(
        F.col("sector") != "")
    return _require_rows(out, "sector") if check else out


def read_line_table(spark: SparkSession, path: str, pos_type: str) -> DataFrame:
    schema = T.StructType([T.StructField("pos", T.IntegerType() if pos_type == "int" else T.LongType()),
                           T.StructField("line", T.StringType())])
    return spark.read.schema(schema).parquet(path)
