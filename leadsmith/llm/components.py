"""Connected components of a link table, by union-find within tasks and star rounds between them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.session import WorkTables


def find(parent: dict[int, int], x: int) -> int:
    """The root of ``x`` in a union-find forest; a new ``x`` is its own."""
    while parent.setdefault(x, x) != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def join(parent: dict[int, int], a: int, b: int) -> None:
    """Connect ``a`` and ``b``; the smaller root stays."""
    a, b = find(parent, a), find(parent, b)
    parent[max(a, b)] = min(a, b)


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a task reduced to (member, root) by union-find; the smaller id becomes the root."""
    parent: dict[int, int] = {}
    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            join(parent, a, b)
    found = np.array([(x, find(parent, x)) for x in parent], np.int64).reshape(-1, 2)
    found = found[found[:, 0] != found[:, 1]]
    for k in range(0, len(found), 10_000):
        yield pa.RecordBatch.from_arrays([pa.array(found[k: k + 10_000, c]) for c in (0, 1)], ["a", "b"])


def _settled(edges: DataFrame) -> bool:
    """Whether every id hangs on one root that hangs on nothing."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up")).union(edges.select("b", F.lit(0)).distinct())
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.count("*").alias("n")).filter("up > 0 and n > 1").isEmpty()


def components(links: DataFrame, work: WorkTables) -> DataFrame:
    """``(id, component)`` of every id that occurs in ``links`` (long columns ``a`` and ``b``).

    ``component`` is the smallest id that can be reached.  Tasks first reduce their own links by union-find.
    Then each round hangs the larger neighbours of every id below its smallest neighbour, does the same for
    the smaller ones, and stops once all hang on their component's smallest id; the number of rounds grows
    with the logarithm of the longest chain.  Links stay distributed and are written to ``work`` each round.
    """
    edges = work.write(links.filter("a <> b").select("a", "b").repartition("a").mapInArrow(_forest, "a long, b long")
                       .repartition("b").mapInArrow(_forest, "a long, b long"), "links")
    while not _settled(edges):
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = small.union(least.select("a", "m")).filter("a <> b").distinct()
        star = work.write(small.mapInArrow(_forest, "a long, b long"), "links")
        work.drop(edges)
        edges = star
    return edges.toDF("id", "component").union(edges.select("b", "b").distinct())
