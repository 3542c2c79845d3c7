"""Exact clustering against plain distances to every centroid."""

import hashlib

import numpy as np
import pytest

from farebox.llm.centroid_clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, rest int"


def _expected(rows: list[tuple[int, list[float]]], clusters: int, rounds: int) -> list[tuple]:
    ids = [i for i, _ in rows]
    vectors = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 64).astype(int)
    order = sorted(range(len(ids)), key=lambda k: (hashlib.sha256(f"1:{ids[k]}".encode()).hexdigest(), vectors[k].tolist()))
    centroids = vectors[order[:clusters]]
    for _ in range(rounds):
        near = np.argmin([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=0)
        centroids = np.array([vectors[near == i].sum(axis=0) // (near == i).sum() if (near == i).any() else c
                              for i, c in enumerate(centroids)])
    apart = np.array([((vectors - c) ** 2).sum(axis=1) for c in centroids])
    near, least = apart.argmin(axis=0), apart.min(axis=0)
    hashes = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    return sorted((i, int(c), int(d), int(least[near == c].sum()), int(least.sum()), hashes[c])
                  for i, c, d in zip(ids, near, least))


@pytest.mark.parametrize("spread", [0.05, 1, 3000])
def test_clusters_match_plain_distances(spark, spread):
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(5, 64)) * spread
    vectors = [(middles[i % 5] + rng.normal(size=64) * spread / 3).tolist() for i in range(400)]
    # A third of all rows are one and the same vector, and some rows come twice.
    rows = [(i, vectors[0] if i % 3 == 0 else v) for i, v in enumerate(vectors)]
    rows += rows[:7]
    odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [1.0] * 63 + [None]), (904, [float("nan")] * 64),
           (905, [float("inf")] * 64), (906, [3e38] * 64), (None, [1.0] * 64)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows + odd], SCHEMA).repartition(3)
    assert sorted(tuple(r) for r in cluster_vectors(table).collect()) == _expected(rows, 16, 3)


def test_few_or_no_vectors(spark):
    rows = [(1, [0.5] * 64), (2, [0.5] * 64), (3, [-0.01] * 64)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    assert sorted(tuple(r) for r in cluster_vectors(table).collect()) == _expected(rows, 3, 3)
    assert cluster_vectors(table.limit(0)).count() == 0
