"""Clusters with distance bounds against comparing every vector with every centroid, on vectors made up here."""

import hashlib

import numpy as np
import pytest

from leadsmith.llm import clusters


def plain(vectors, centroids, rounds):
    for step in range(rounds + 1):
        far = ((vectors[:, None, :] - centroids[None]) ** 2).sum(axis=2)
        own = far.argmin(axis=1)
        if step < rounds:
            centroids = np.array([vectors[own == c].sum(axis=0) // max(1, (own == c).sum()) if (own == c).any() else centroids[c]
                                  for c in range(len(centroids))])
    return own, far.min(axis=1), centroids


@pytest.mark.parametrize("spread", [40, 3_000_000])
def test_bounds_never_change_the_result(spread):
    rng = np.random.default_rng(spread)
    vectors = (rng.integers(-spread, spread, (12, 5))[rng.integers(0, 12, 3000)] + rng.integers(-9, 9, (3000, 5)))
    history = [vectors[:10]]
    state = {"cluster": np.full(3000, -1), "upper": np.zeros(3000), "lower": np.zeros(3000), "seen": np.full(3000, -1)}
    kept = 0
    for step in range(8):
        state = clusters.assign(vectors, state, history)
        kept += int((state["seen"] < step).sum())
        own, _, _ = plain(vectors, history[-1], 0)
        assert (state["cluster"] == own).all()
        history.append(np.array([vectors[own == c].sum(axis=0) // max(1, (own == c).sum()) if (own == c).any() else history[-1][c]
                                 for c in range(10)]))
    assert kept > 3000


def test_embeddings_equal_a_plain_version(spark, tmp_path):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(700, 6)).astype(np.float32)
    vectors[100:300] = vectors[100]
    rows = [(i * 3, v.tolist(), "clash", 1) for i, v in enumerate(vectors)]
    odd = [(1, None), (2, []), (4, [1.0] * 5), (5, [float("nan")] * 6), (7, [float("inf"), *[0.0] * 5]), (8, [None, *[0.0] * 5])]
    spark.createDataFrame([*rows, *[(i, v, None, None) for i, v in odd]], "vec_id long, embedding array<float>, cluster string, v int"
                          ).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = clusters.embedding_clusters(spark, str(tmp_path), k=9, dims=6, rounds=4).toPandas().sort_values("vec_id")
    whole = np.floor(vectors.astype(float) * 256).astype(np.int64)
    order = sorted(range(700), key=lambda i: hashlib.sha256(f"2:{i * 3}".encode()).hexdigest())
    own, far, centroids = plain(whole, whole[order[:9]], 4)
    assert got.vec_id.tolist() == [i * 3 for i in range(700)]
    assert got.cluster.tolist() == own.tolist() and got.distance.tolist() == far.tolist()
    assert got.cluster_inertia.tolist() == [far[own == c].sum() for c in own] and set(got.inertia) == {far.sum()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    assert got.centroid_sha256.tolist() == [names[c] for c in own]


@pytest.mark.parametrize("vectors", [[], [[3e38, -3e38]], [[1.0, 2.0]] * 3])
def test_few_and_huge_vectors(spark, tmp_path, vectors):
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = clusters.embedding_clusters(spark, str(tmp_path), dims=2).collect()
    assert [(r.cluster, r.distance) for r in got] == [(0, 0)] * len(vectors)
