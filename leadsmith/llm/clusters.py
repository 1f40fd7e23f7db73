"""Clusters of vectors around centroids, with distance bounds that spare most comparisons.

Each vector keeps the distance to its own centroid, a lower bound for all others, and the round in which both
were measured.  The centroids of all rounds are kept.  In a later round the two distances are loosened by how far
the centroids stand from where they stood in that round, not by the sum of their steps since.  If the own
centroid is still nearer than any other can be, the vector stays; else it is compared with all centroids again.
So the result is that of comparing every vector with every centroid in every round.

Components are integers, and so are sums and squared distances: the result is the same in any order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.session import WorkTables

SCALE = 256             # steps that a component of 1.0 has
LARGEST = 1 << 27       # integers beyond this count as this, so that squared distances fit 64 bits
EXACT = 1 << 20         # up to here double precision holds every sum of products exactly
CHUNK = 4096
STATE = "id long, v array<int>, before int, cluster int, upper double, lower double, seen int"


def whole_vectors(vectors: DataFrame, dims: int, scale: int = SCALE) -> DataFrame:
    """``(id, v)``: the vectors of ``(vec_id, embedding)`` with ``dims`` finite components, in whole steps.

    Others, null ones included, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    steps = F.transform("embedding", lambda x: F.greatest(F.least(
        F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    return vectors.filter((F.size("embedding") == dims) & finite).select(F.col("vec_id").cast("long").alias("id"), steps.alias("v"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors (all, if fewer) whose ids have the smallest hashes with ``seed``, in that order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(F.asc_nulls_last(drawn), "v").limit(k).select("v").collect()
    return np.array([r.v for r in rows], np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to each centroid, as integers."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) <= EXACT:
        x, c = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((x * x).sum(axis=1)[:, None] - 2 * x @ c.T + (c * c).sum(axis=1)[None, :]).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def assign(vectors: np.ndarray, state: dict[str, np.ndarray], history: list[np.ndarray]) -> dict[str, np.ndarray]:
    """The vectors' new state; ``history`` holds the centroids of every round, the last are the current ones."""
    now, last = history[-1].astype(np.float64), len(history) - 1
    moved = np.stack([np.sqrt(((now - h) ** 2).sum(axis=1)) for h in history])
    others = np.where(np.eye(len(now), dtype=bool)[None], 0.0, moved[:, None, :]).max(axis=2)
    seen, own = np.maximum(state["seen"], 0), np.maximum(state["cluster"], 0)
    upper, lower = state["upper"] + moved[seen, own], state["lower"] - others[seen, own]
    open_ = np.flatnonzero((state["seen"] < 0) | (upper * (1 + 1e-9) >= lower * (1 - 1e-9)))
    out = {name: values.copy() for name, values in state.items()} | {"before": state["cluster"]}
    for at in (open_[i: i + CHUNK] for i in range(0, len(open_), CHUNK)):
        found = squared_distances(vectors[at], history[-1])
        out["cluster"][at] = found.argmin(axis=1)
        two = np.sort(np.partition(found, 1, axis=1)[:, :2], axis=1) if len(now) > 1 else found
        out["upper"][at] = np.sqrt(two[:, 0])
        out["lower"][at] = np.sqrt(two[:, 1]) if len(now) > 1 else np.inf
        out["seen"][at] = last
    return out


def _rows(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dims)


def _assign_all(history: list[np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state = {name: batch[name].to_numpy(zero_copy_only=False) for name in ("cluster", "upper", "lower", "seen")}
            new = assign(_rows(batch["v"], history[-1].shape[1]), state, history)
            columns = [batch["id"], batch["v"], *(pa.array(new[c], pa.int32()) for c in ("before", "cluster")),
                       *(pa.array(new[c], pa.float64()) for c in ("upper", "lower")), pa.array(new["seen"], pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "v", "before", "cluster", "upper", "lower", "seen"])
    return run


def _changes(state: DataFrame, k: int, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """How the last round changed every cluster's sum and count; only vectors that changed cluster are read."""
    moves = state.filter("before <> cluster").select("v", F.explode(F.array(
        F.struct(F.col("cluster").alias("c"), F.lit(1).alias("sign")), F.struct(F.col("before").alias("c"), F.lit(-1).alias("sign")))).alias("m"))
    rows = moves.filter("m.c >= 0").groupBy("m.c").agg(
        F.sum("m.sign").alias("n"), F.array(*[F.sum(F.col("v")[i] * F.col("m.sign").cast("long")) for i in range(dims)]).alias("sums"))
    sums, counts = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
    for row in rows.collect():  # one row for each cluster
        sums[row.c], counts[row.c] = row.sums, row.n
    return sums, counts


def cluster_vectors(vectors: DataFrame, work: WorkTables, centroids: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Assign whole vectors ``(id, v)`` to the nearest centroid, after ``rounds`` rounds of moving the centroids.

    Each round moves every centroid to the mean of its vectors, rounded down; one without vectors stays.  Ties
    go to the smaller number.  Returns ``(id, v, cluster)`` and the final centroids.  No vectors give no rows.
    """
    unseen = {"before": F.lit(-1), "cluster": F.lit(-1), "upper": F.lit(0.0), "lower": F.lit(0.0), "seen": F.lit(-1)}
    state = vectors.withColumns(unseen)
    if not len(centroids):
        return state.select("id", "v", "cluster"), centroids
    k, dims = centroids.shape
    history, sums, counts = [centroids], np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
    for step in range(rounds + 1):
        new = work.write(state.mapInArrow(_assign_all(history), STATE), "assigned")
        work.drop(state)
        state = new
        if step < rounds:
            change, moved = _changes(state, k, dims)
            sums, counts = sums + change, counts + moved
            history.append(np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], history[-1]))
    return state.select("id", "v", "cluster"), history[-1]


def _measure(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = centroids[batch["cluster"].to_numpy()]
            far = ((_rows(batch["v"], centroids.shape[1]) - near) ** 2).sum(axis=1) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["cluster"], pa.array(far, pa.int64())], ["vec_id", "cluster", "distance"])
    return run


def embedding_clusters(spark: SparkSession, root: str, k: int = 40, dims: int = 64, rounds: int = 5, seed: int = 2) -> DataFrame:
    """The cluster of every embedding, with its squared distance and the inertia of its cluster and of all.

    An inertia beyond a 64-bit integer is null.
    """
    work = WorkTables(spark, "clusters")
    vectors = work.write(whole_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), dims), "vectors")
    placed, centroids = cluster_vectors(vectors, work, first_centroids(vectors, k, seed), rounds)
    if not len(centroids):
        return placed.selectExpr("id as vec_id", "cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256")
    placed = work.write(placed.mapInArrow(_measure(centroids), "vec_id long, cluster int, distance long"), "measured")
    names = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    inertia = placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = placed.agg(F.try_sum("distance")).first()[0]
    named = spark.createDataFrame(list(enumerate(names)), "cluster int, centroid_sha256 string")
    return placed.join(F.broadcast(inertia.join(named, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")
