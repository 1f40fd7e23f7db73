"""The mix of sources against a plain version, on small tables made up here."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from leadsmith.llm import mixing


def shares(sizes, weights=(5, 2, 1), most=3):
    """Targets by source: what is cut at a source's maximum is shared again, until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        above = {s for s in names if target[s] > most * sizes[s]}
        if not above - full:
            return target
        full |= above


@pytest.fixture
def docs(spark, work):
    rng = random.Random(1)
    counts = {"a": 3, "b": 400, "c": 90, "d": 40, "é": 1, None: 25, "empty": 4}
    rows = [(s, rng.randint(1, 60) if s != "empty" else 0, rng.choice([0.5, 1.0, 2.0])) for s, n in counts.items() for _ in range(n)]
    rows = [(i, *row, "x", "y") for i, row in enumerate(rows)]
    return work.write(spark.createDataFrame(
        [*rows, rows[5], rows[5]], "doc_id long, source string, size long, weight double, target string, _key string"), "docs")


def test_mix_equals_a_plain_version(docs, work):
    rows = docs.withColumn("key", mixing.sampling_key(F.col("doc_id"), F.col("weight"), 0)).collect()
    sources = defaultdict(list)
    for r in rows:
        sources[r.source].append((r.key, r["size"], r.doc_id))
    sizes = {s: sum(size for _, size, _ in found) for s, found in sources.items()}
    wanted = []
    for source, target in shares(sizes).items():
        epochs = int(target // sizes[source]) if sizes[source] else 0
        rest, end = target - epochs * sizes[source], 0
        for key in sorted({key for key, _, _ in sources[source]}):
            together = [(size, doc_id) for k, size, doc_id in sources[source] if k == key]
            end += sum(size for size, _ in together)
            drawn = rest > 0 and end - sum(size for size, _ in together) / 2 < rest
            wanted += [(doc_id, sizes[source], pytest.approx(target), epochs + drawn) for size, doc_id in together if size]
    got = mixing.mix_sources(docs, work).filter("size > 0").select("doc_id", "source_size", "target", "copies").collect()
    assert sorted(map(tuple, got)) == sorted(wanted)


def test_reruns_agree_and_good_documents_come_first(spark, work):
    docs = work.write(spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "b").otherwise("a").alias("source"), F.lit(10).cast("long").alias("size"),
        F.when(F.col("id") % 2 == 0, 4.0).otherwise(1.0).alias("weight")), "even")
    first = mixing.mix_sources(docs, work).select("doc_id", "copies").toPandas().sort_values("doc_id")
    again = mixing.mix_sources(docs.repartition(7), work).select("doc_id", "copies").toPandas().sort_values("doc_id")
    assert first.copies.tolist() == again.copies.tolist() and first.copies.sum() == 3000
    drawn = first[(first.doc_id >= 0) & (first.doc_id < 2000) & (first.copies == 1)]
    assert (drawn.doc_id % 2 == 0).mean() > 0.65


def test_words_are_runs_between_white_space(spark):
    texts = ["a b", "  x\xa0y \x0b\x1cz\r\n", "", None, "\t"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    assert [r[0] for r in rows.orderBy("i").select(mixing.count_words(F.col("text"))).collect()] == [2, 2, 0, 0, 0]


def test_no_documents(spark, work):
    none = work.write(spark.createDataFrame([], "doc_id long, source string, size long, weight double"), "none")
    assert mixing.mix_sources(none, work).isEmpty()
