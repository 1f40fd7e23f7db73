"""Lead CSV files: parse headed UTF-8 CSV bodies of any stage into lead records.

Each file is parsed by one task (a file is one row of the input), with the standard-library CSV
reader: the delimiter is chosen from the header line only (tab, else ``;``, else ``,``), a leading
byte-order mark is ignored, quoted fields may hold delimiters, doubled quotes and newlines, empty
lines are not records, and a short record gets ``''`` for its missing fields.  Values are kept as
written.  Files may come from a table of bodies or from CSV files on storage.
"""

from __future__ import annotations

import csv
import io
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadsmith.profile import LEAD_HEADERS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BOM = "\ufeff"
FIELD_BY_HEADER = dict(LEAD_HEADERS)
FIELDS = [c for _, c in LEAD_HEADERS]
RECORDS_AT_ONCE = 10_000


def sniff_delimiter(body: str) -> str:
    first = body.split("\n", 1)[0]
    if "\t" in first:
        return "\t"
    if ";" in first:
        return ";"
    return ","


def parse_body(body):
    """``(header, records)``: the header names and each record as a list of fields."""
    if body is None:
        return [], []
    if body.startswith(_BOM):
        body = body[1:]
    csv.field_size_limit(2**31 - 1)  # a field may hold the rest of a file, as after an unclosed quote
    reader = csv.reader(io.StringIO(body, newline=""), delimiter=sniff_delimiter(body))
    header = None
    records = []
    for rec in reader:
        if not rec:
            continue
        if header is None:
            header = rec
        else:
            records.append(rec)
    return header or [], records


def _parse_files(batches, key_name, arrow_schema):
    for batch in batches:
        for key, path, body in zip(batch.column(key_name), batch.column("path"), batch.column("body"), strict=True):
            header, records = parse_body(body.as_py())
            index = {FIELD_BY_HEADER[h]: i for i, h in reversed(list(enumerate(header))) if h in FIELD_BY_HEADER}
            for start in range(0, len(records), RECORDS_AT_ONCE):
                part = records[start: start + RECORDS_AT_ONCE]
                out = {key_name: [key.as_py()] * len(part), "path": [path.as_py()] * len(part),
                       "row_no": list(range(start + 1, start + 1 + len(part))), "columns": [header] * len(part),
                       "cells": [(rec + [""] * (len(header) - len(rec)))[:len(header)] for rec in part]}
                for f in FIELDS:
                    i = index.get(f)
                    out[f] = [rec[i] if i is not None and i < len(rec) else "" for rec in part]
                yield pa.RecordBatch.from_pydict({f.name: out[f.name] for f in arrow_schema}, schema=arrow_schema)


def _record_schema(key_name: str, key_type, cells: bool) -> T.StructType:
    texts = T.ArrayType(T.StringType())
    return T.StructType(
        [T.StructField(key_name, key_type), T.StructField("path", T.StringType()),
         T.StructField("row_no", T.IntegerType()), T.StructField("columns", texts)]
        + [T.StructField("cells", texts)] * cells + [T.StructField(f, T.StringType()) for f in FIELDS])


def read_lead_files(files: DataFrame, key: str = "file_id", cells: bool = False) -> DataFrame:
    """One row per CSV record of every ``(key, path, body)`` file, with ``row_no`` from 1.

    Every lead field of the 16-column record is present (``''`` when the file lacks it).  ``columns`` is the
    file's own header and ``cells``, if asked for, the record's value under each of its columns, so that a
    file can be written back with all of them in order.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = _record_schema(key, files.schema[key].dataType, cells)
    arrow_schema = to_arrow_schema(schema)
    src = files.select(key, "path", "body")
    return src.mapInArrow(lambda b: _parse_files(b, key, arrow_schema), schema)


def read_lead_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Every ``*.csv`` file under the folder ``path``, parsed with the same rules; keyed by ``path``."""
    raw = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(
        path, wholetext=True).select(
        F.input_file_name().alias("path"), F.col("value").alias("body"))
    return read_lead_files(raw.withColumn("file", F.col("path")), key="file")


def exports_ending(exports: DataFrame, suffix: str) -> DataFrame:
    """Lead export files whose path ends with ``suffix`` (``input.csv``, ``output_final.csv``...)."""
    return exports.filter(F.col("path").endswith(suffix))
