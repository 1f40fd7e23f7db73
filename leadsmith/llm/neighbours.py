"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns all vectors by three rounds of random signs and a Hadamard transform, and files a vector
under its largest signed axis.  A query looks under its ``probes`` nearest axes in every table; the vectors
found there are ranked by their exact inner product with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadsmith.session import WorkTables

TABLES, PROBES = 10, 10
BLOCK_ROWS, BLOCK_QUERIES = 4096, 1024  # about so many of a cell are compared at once
RANKED_QUERIES = 64  # so many queries of a block are ranked at once


def pseudo_rotation(vectors: np.ndarray, table: int) -> np.ndarray:
    """The vectors turned by the table's rotation, padded with zeros to a power of two."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    out = np.zeros((size, len(vectors)))  # a row for each component, so that sums run along all vectors
    out[: vectors.shape[1]] = vectors.T
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        out *= flip[:, None]
        half = 1
        while half < size:
            pair = out.reshape(-1, 2, half, len(vectors))
            out = np.stack([pair[:, 0] + pair[:, 1], pair[:, 0] - pair[:, 1]], axis=1).reshape(size, len(vectors))
            half *= 2
    return out.T


def nearest_axis(turned: np.ndarray) -> np.ndarray:
    """The nearest signed axis of each row."""
    return np.concatenate([turned, -turned], axis=1).argmax(axis=1)


def nearest_axes(turned: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest signed axes of each row, nearest first."""
    both = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :count]


def _filed(tables: int, probes: int):
    """File every vector under its axis in each table, and every query under its nearest ones."""
    def file(batches):
        for batch in batches:
            sizes = pc.list_value_length(batch["v"])
            for dim in pc.unique(sizes).to_pylist():
                part = batch.filter(pc.equal(sizes, dim))
                vectors = part["v"].flatten().to_numpy().reshape(-1, dim)
                ids, asks = part["id"].to_numpy(), part["asks"].to_numpy(zero_copy_only=False)
                at = np.flatnonzero(asks)
                for table in range(tables):
                    turned = pseudo_rotation(vectors, table)
                    axes = nearest_axes(turned[at], probes)
                    rows = np.concatenate([np.arange(len(ids)), np.repeat(at, axes.shape[1])])
                    axis = np.concatenate([nearest_axis(turned), axes.ravel()])
                    query = np.arange(len(rows)) >= len(ids)
                    for k in range(0, len(rows), 10_000):
                        s = slice(k, k + 10_000)
                        yield pa.RecordBatch.from_arrays([
                            pa.array(np.full(len(rows[s]), dim, np.int32)), pa.array(np.full(len(rows[s]), table, np.int32)),
                            pa.array(axis[s].astype(np.int32)), pa.array(query[s]),
                            part["id"].take(pa.array(rows[s])), part["v"].take(pa.array(rows[s]))],
                            ["dim", "tab", "axis", "query", "id", "v"])
    return file


def in_blocks(cells: DataFrame) -> DataFrame:
    """Deal the vectors and the queries of large cells into blocks; each query meets each vector in one block.

    There is one size for each axis of each table, whatever the number of vectors, so the sizes are broadcast.
    """
    cell = ["dim", "tab", "axis"]
    sizes = cells.groupBy(*cell).agg(F.ceil(F.count_if(~F.col("query")) / BLOCK_ROWS).alias("x"),
                                     F.ceil(F.count_if("query") / BLOCK_QUERIES).alias("q"))
    sizes = sizes.select(*cell, F.greatest("x", F.lit(1)).alias("x"), F.greatest("q", F.lit(1)).alias("q"))

    def numbers(count: str, whole: F.Column) -> F.Column:
        return F.when(whole, F.sequence(F.lit(0).cast("long"), F.col(count) - 1)).otherwise(F.array(F.pmod(F.xxhash64("id"), count)))

    dealt = cells.join(F.broadcast(sizes), cell)
    dealt = dealt.withColumn("x", F.explode(numbers("x", F.col("query")))).withColumn("q", F.explode(numbers("q", ~F.col("query"))))
    return dealt.select(*cell, F.col("x").alias("block"), F.col("q").alias("query_block"), "query", "id", "v")


def best_columns(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The columns of the ``k`` largest scores of each row (all, if there are fewer), ties in order of ``ids``.

    Only scores that reach the k-th largest of their row are sorted.
    """
    k = min(k, len(ids))
    row, column = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, -k, None])
    order = np.lexsort((ids[column], -scores[row, column], row))
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return column[order][place < k].reshape(len(scores), k)


def _ranked(k: int):
    """The best ``k`` vectors of a block for each of its queries."""
    def rank(cell: pa.Table) -> pa.Table:
        found, asked = cell.filter(pc.invert(cell["query"])), cell.filter(cell["query"])
        if not len(found) or not len(asked):
            return pa.table({"q": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        dim = cell["dim"][0].as_py()
        x, q = (t["v"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, dim) for t in (found, asked))
        scores, ids = q @ x.T, found["id"].to_numpy()
        order = np.concatenate([best_columns(scores[i: i + RANKED_QUERIES], ids, k) for i in range(0, len(scores), RANKED_QUERIES)])
        return pa.table({"q": np.repeat(asked["id"].to_numpy(), order.shape[1]), "id": ids[order].ravel(),
                         "score": np.take_along_axis(scores, order, axis=1).ravel()})
    return rank


def nearest_neighbours(vectors: DataFrame, work: WorkTables, is_query: F.Column, k: int = 20, tables: int = TABLES,
                       probes: int = PROBES) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the largest inner product for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``.  A query never finds itself; ties go to the smaller vec_id.
    Vectors that are null, empty or zero, or that hold null or non-finite components, take no part, and
    vectors of different lengths are not compared.  Equal vectors are filed once and share what they find.
    """
    v = F.col("embedding")
    usable = v.isNotNull() & F.exists(v, lambda x: x != 0) & F.forall(
        v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select("vec_id", is_query.alias("asks"), v.alias("v")).filter(usable)
    classes = work.write(rows.groupBy("v").agg(F.min("vec_id").alias("id"), F.max("asks").alias("asks")), "classes")
    members = work.write(rows.join(classes.select("v", "id"), "v").select("id", "vec_id", "asks"), "members")

    best = Window.partitionBy("q").orderBy(F.desc("score"), "id")

    def ranked(cells: DataFrame) -> DataFrame:
        pairs = in_blocks(cells).groupBy("dim", "tab", "axis", "block", "query_block").applyInArrow(
            _ranked(k + 1), "q long, id long, score double").groupBy("q", "id").agg(F.max("score").alias("score"))
        return work.write(pairs.withColumn("r", F.row_number().over(best)).filter(F.col("r") <= k + 1), "found")

    found = ranked(classes.mapInArrow(_filed(tables, probes), "dim int, tab int, axis int, query boolean, id long, v array<float>"))
    # Queries whose cells hold too few vectors are compared with all of them.
    full = found.groupBy("q").count().filter(F.col("count") > k).select(F.col("q").alias("id"))
    short = work.write(classes.filter("asks").join(full, "id", "left_anti").select("id", "v"), "short")
    if not short.isEmpty():
        sides = [rows.select(F.size("v").alias("dim"), F.lit(-1).alias("tab"), F.lit(0).alias("axis"), F.lit(query).alias("query"), "id", "v")
                 for rows, query in ((classes, False), (short, True))]
        found = found.join(short.select(F.col("id").alias("q")), "q", "left_anti").unionByName(ranked(sides[0].union(sides[1])))

    by_id = Window.partitionBy("id").orderBy("vec_id")
    first = members.withColumn("r", F.row_number().over(by_id)).filter(F.col("r") <= k + 1).select("id", "vec_id")
    near = found.select("q", "id", "score").join(first, "id")
    best = Window.partitionBy("q").orderBy(F.desc("score"), "vec_id")
    near = near.withColumn("r", F.row_number().over(best)).filter(F.col("r") <= k + 1).select("q", "vec_id", "score")

    asked = members.filter("asks").select(F.col("id").alias("q"), F.col("vec_id").alias("query_id"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(near, "q").filter("query_id <> vec_id").withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), WorkTables(spark, "neighbours"),
                              F.col("vec_id") % 20 == 0)
