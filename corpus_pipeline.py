"""The corpus pipeline: from raw documents to packed training windows.

Each stage takes the session, the rows that the stage before it kept, and the folder of the side tables
(``labels``, ``benchmark``).  All but the last return rows with the columns of ``documents``; further columns stay.

Null, empty and blank texts pass every stage unchanged and are packed as an end token alone.  Of rows that are
repeated whole, one stays; rows that share a doc_id with different texts all stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadsmith.llm import benchmark_leaks, near_duplicates, packing, similar_lines, toxicity
from leadsmith.llm.language import held_out
from leadsmith.session import WorkTables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject; a quarter of the labels stays unseen for tests."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out())
    model = toxicity.fit_classifier(docs, labels)
    return toxicity.without_toxic(docs, model)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many documents share."""
    return similar_lines.drop_boilerplate(docs, WorkTables(spark, "boilerplate"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id, and it only once."""
    work, compared = WorkTables(spark, "near-duplicates"), WorkTables(spark, "compared-sets")
    groups = work.write(near_duplicates.near_duplicates(docs, compared, percent=80), "groups")
    compared.remove()
    kept = docs.join(groups.filter("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
    repeated = work.write(groups.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(
        kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).distinct())


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return benchmark_leaks.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in windows that hold every source in proportion."""
    return packing.pack(docs, WorkTables(spark, "packing"), packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read again."""
    work = WorkTables(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    before = None
    for name, stage in STAGES[:-1]:
        kept = work.write(stage(spark, docs, sf_dir), name)
        if before is not None:
            work.drop(before)
        docs = before = kept
    return STAGES[-1][1](spark, docs, sf_dir)
