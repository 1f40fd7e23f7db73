"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a target number of words.  As many whole epochs of the source as fit come first; what is
left of the target is filled with documents drawn by Efraimidis-Spirakis sampling: each document has an
exponential key, divided by its quality weight, and the smallest keys are taken until their words reach the
rest.  So a source's selection is one threshold on the key, and documents are never sorted as a whole: sums
per block of keys find the block that holds the threshold, and only that block is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadsmith.session import WorkTables

WEIGHTS = (5, 2, 1)       # of the sources in order of their names, repeating
MOST_EPOCHS = 3           # a source is repeated so many times at most
BLOCKS = 4096             # ranges of keys for each source
RATED = {1: 2.0, 0: 0.5}  # quality weight of documents by their label; those without one weigh 1


def count_words(text: Column) -> Column:
    """Runs of characters other than space and the control characters 9 to 13; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def sampling_key(identity: Column, weight: Column, seed: int) -> Column:
    """An exponential key with the rate ``weight``: the smaller, the earlier a row is drawn."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), identity), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / weight


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``: the sizes' total shared by weight.

    Sources take the weights in order of their names, null last, again from the start when they run out.  No
    target exceeds ``most_epochs`` times its source's size; what is cut there is shared by weight among the
    others, until none is above.  There is one small row for each source, so they are ordered in one task.
    """
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    cap = most_epochs * F.col("source_size")
    rows = sizes.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(number, F.lit(len(weights)))))
    # In order of cap to weight, the sources that stop at their cap come first.
    order = Window.orderBy(cap / F.col("_weight"), F.asc_nulls_last("source"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    rows = rows.withColumns({"_level": left / F.sum("_weight").over(after), "_at": F.row_number().over(order)})
    first = F.min(F.when(F.col("_level") * F.col("_weight") <= cap, F.struct("_at", "_level"))).over(everything)
    return rows.withColumn("_level", first["_level"]).select(
        *sizes.columns, F.least(cap.cast("double"), F.col("_level") * F.col("_weight")).alias("target"))


def mix_sources(docs: DataFrame, work: WorkTables, weights: tuple[float, ...] = WEIGHTS,
                most_epochs: int = MOST_EPOCHS, seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, how often the mix takes each document.

    ``docs`` has ``doc_id``, ``source``, ``size`` (words, not null) and ``weight`` (above 0); further columns
    stay, but for earlier ones with the names of the new.  It is read three times and must give the same rows
    each time, as a written table does.  Documents are taken whole, so a source misses its target by half a
    document at most.  Rows that repeat a doc_id within a source are drawn together; a null source is a source
    of its own.  The result depends on the rows and ``seed`` alone.
    """
    keyed = docs.drop("source_size", "target", "copies").select(
        F.struct("*").alias("_doc"), "source", "size", sampling_key(F.col("doc_id"), F.col("weight"), seed).alias("_key"))
    keyed = keyed.withColumn("_block", F.floor((1 - F.exp(-F.col("_key"))) * BLOCKS).cast("int"))
    blocks = work.write(keyed.groupBy("source", "_block").agg(F.sum("size").alias("_sum")), "blocks")
    sources = source_targets(blocks.groupBy("source").agg(F.sum("_sum").alias("source_size")), weights, most_epochs)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    sources = work.write(sources.withColumn("_epochs", epochs).withColumn(
        "_rest", F.col("target") - F.col("_epochs") * F.col("source_size")), "sources").withColumnRenamed("source", "_source")

    own = F.col("source").eqNullSafe(F.col("_source"))
    up_to = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edge = (blocks.withColumn("_before", F.sum("_sum").over(up_to) - F.col("_sum")).join(sources, own)
            .filter("_before < _rest and _rest <= _before + _sum")
            .select("_source", F.col("_block").alias("_edge"), "_before", "_rest"))
    drawn = Window.partitionBy("source").orderBy("_key")  # a range: rows with the same key count together
    within = keyed.select("source", "size", "_key", "_block").join(edge, own & (F.col("_block") == F.col("_edge")))
    within = within.withColumns({"_end": F.col("_before") + F.sum("size").over(drawn),
                                 "_own": F.sum("size").over(Window.partitionBy("source", "_key"))})
    last = within.filter(F.col("_end") - F.col("_own") / 2 < F.col("_rest")).groupBy("source").agg(F.max("_key").alias("_last"))
    last = edge.join(last.withColumnRenamed("source", "_of"), F.col("_source").eqNullSafe(F.col("_of")), "left").select(
        F.col("_source").alias("_of"), "_edge", "_last")
    plan = work.write(sources.join(last, F.col("_source").eqNullSafe(F.col("_of")), "left").drop("_of", "_rest"), "plan")
    taken = (F.col("_block") < F.col("_edge")) | (F.col("_key") <= F.col("_last"))
    return keyed.join(plan, own).select(
        "_doc.*", "source_size", "target", (F.col("_epochs") + F.coalesce(taken, F.lit(False)).cast("int")).alias("copies"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes.

    Documents labelled as good are drawn sooner than those without a label, and these sooner than bad ones.
    """
    work = WorkTables(spark, "mixing")
    rated = F.create_map(*[F.lit(x) for pair in RATED.items() for x in pair])
    labels = spark.read.parquet(f"{root}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    docs = work.write(docs.join(labels, "doc_id", "left").select(
        "doc_id", "source", "size", F.coalesce(F.try_element_at(rated, F.col("quality")), F.lit(1.0)).alias("weight")), "sizes")
    return mix_sources(docs, work).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
