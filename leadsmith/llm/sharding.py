"""Stable shards by jump consistent hashing.

A row's key and the number of shards decide its shard; no table of ranges is kept.  When shards are
appended, only the rows that go into the new ones move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.llm.positions import running_start

BLOCKS = 1024


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key, by the jump consistent hash of Lamping and Veach."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    at = np.arange(len(keys))
    while len(at):
        state[at] = state[at] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[at] >> np.uint64(33)).astype(np.float64) + 1)
        ahead = ((shard[at] + 1) * step).astype(np.int64)
        at, ahead = at[ahead < shards], ahead[ahead < shards]
        shard[at] = ahead
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard (from 0) of a long key; a null key counts as 0."""
    def shard(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64), shards), dtype="int32")

    return F.pandas_udf(shard, "int")(F.coalesce(key.cast("long"), F.lit(0)))


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes (null: none) plus 16 for the row itself; ``slot`` numbers a shard's
    rows from 0 without gaps, in a fixed order; ``grown_shard`` is the shard once one more is appended.
    Rows with one doc_id share a shard and get a slot each.  No shard is gathered into one task.
    """
    key = F.col("doc_id")
    rows = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(key, shards).alias("shard"), shard_of(key, shards + 1).alias("grown_shard"))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS))
    placed = running_start(rows, ["shard"], block, ["doc_id", "text_crc32", "size"], 1, "slot")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt into 40 shards."""
    return assign_shards(spark.read.parquet(f"{root}/documents.parquet"))
